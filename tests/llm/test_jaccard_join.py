"""The n-gram Jaccard join against all pairs compared by brute force."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from churnwise.llm import jaccard_join


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    by_size = sorted(ids, key=lambda i: len(sets[i]))
    for k, a in enumerate(by_size):
        for b in by_size[k + 1:]:
            if 80 * len(sets[b]) > 100 * len(sets[a]):
                break
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def edited(words, rng, share):
    return [rng.choice("xyzuvw") + w if rng.random() < share else w for w in words]


def made_up_corpus(seed, n=250):
    """Invented texts: near copies of few originals, a passage that most texts share, odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    passage = [word() for _ in range(60)]
    original = [word() for _ in range(150)]
    texts = ["", None, "one", "ONE", "one two three four", "one two three four five", " \t\n", "é" * 5000]
    for k in range(n):
        kind = k % 4
        if kind == 0:
            texts.append(" ".join(edited(original, rng, rng.choice([0, 0.004, 0.012, 0.025, 0.05]))))
        elif kind == 1:
            texts.append(" ".join([word() for _ in range(rng.randint(5, 80))] + passage))
        elif kind == 2:
            texts.append("\n".join(edited(passage, rng, 0.02)))
        else:
            texts.append(" ".join(word() for _ in range(rng.randint(1, 40))))
    rng.shuffle(texts)
    return [(7 * i - 50, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("one_in", [1, 16])
def test_links_equal_brute_force(spark, monkeypatch, one_in):
    monkeypatch.setattr(jaccard_join, "SAMPLED_ONE_IN", one_in)
    rows = made_up_corpus(one_in)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found(jaccard_join.similar_documents(df)) == brute_force(rows)


def test_family_with_more_members_than_tokens_equals_brute_force(spark):
    """Invented copies with one to three changed words, some just too unlike all others."""
    rng = random.Random(3)
    original = [f"w{k}" for k in range(60)]
    rows = []
    for i in range(260):
        words = list(original)
        for place in rng.sample(range(60), rng.choice([1, 1, 1, 2, 3])):
            words[place] = f"{rng.choice('abc')}{place}"
        rows.append((i, " ".join(words[rng.randint(0, 4):])))
    rows.append((999, " ".join(original)))
    expected = brute_force(rows)
    assert 1 < len({component for _, component in expected.values()}) < 200
    assert found(jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))) == expected


def test_given_documents_equal_brute_force(spark, sf_small):
    df = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
    assert found(jaccard_join.similar_documents(df)) == brute_force(rows)


def test_odd_rows(spark):
    text = "a b c d e f g h"
    df = spark.createDataFrame([(None, text, 1), (4, text, 2), (4, text, 3), (4, "other words", 4), (9, text, 5)],
                               "doc_id long, text string, tokens int")
    rows = sorted(map(tuple, jaccard_join.similar_documents(df).collect()), key=str)
    assert rows == [(4, 1, 4), (4, 4, 4), (4, 4, 4), (9, 4, 4), (None, 4, None)]
    kept = jaccard_join.keep_one_of_similar(df)
    assert kept.columns == ["doc_id", "text", "tokens"]
    assert sorted(r.tokens for r in kept.collect()) == [1, 2, 3, 4]
    assert jaccard_join.similar_documents(df.limit(0)).count() == 0


def test_sketches_never_count_more_tokens_apart_than_there_are():
    rng = np.random.default_rng(5)
    for size, changed in ((0, 0), (1, 1), (300, 20), (300, 300), (20_000, 500)):
        one = rng.integers(0, 2**64, size, np.uint64)
        two = np.concatenate([one[changed:], rng.integers(0, 2**64, changed, np.uint64)])
        apart = np.bitwise_count((jaccard_join.odd_sketch(one) ^ jaccard_join.odd_sketch(two)).view(np.uint64)).sum()
        assert apart <= len(np.setxor1d(one, two))
        if size == 300:
            assert apart > changed
