"""The model against one built word by word, and on texts it has not seen; all texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from churnwise.llm import language_model

DOC = "doc_id long, text string, held_out string, kind int"


def tokens(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), "</end>"]


def expected(train, texts):
    """Scores by the textbook rule, with counts in dictionaries."""
    words, pairs = Counter(), Counter()
    for text in train:
        found = tokens(text)
        words.update(found)
        pairs.update(zip(["<start>", *found], found))
    after, before = defaultdict(list), defaultdict(list)
    for (v, w), n in pairs.items():
        after[v].append(n)
        before[w].append(v)
    times = lambda counts: [sum(c == n for c in counts) for n in (1, 2, 3, 4)]
    high = language_model.discounts(*times(pairs.values()))
    low = language_model.discounts(*times([len(b) for b in before.values()]))
    off = lambda n, by: by[min(n, 3) - 1] if n else 0
    share = sum(off(len(b), low) for b in before.values()) / max(len(pairs), 1) if pairs else 1
    for text in texts:
        score = base = 0
        found = tokens(text)
        for v, w in zip(["<start>", *found], found):
            n = len(before.get(w, []))
            p = (n - off(n, low)) / max(len(pairs), 1) + share / (len(words) + 1)
            if v in after:
                p = (pairs[v, w] - off(pairs[v, w], high) + sum(off(c, high) for c in after[v]) * p) / sum(after[v])
            score += math.log10(p)
            base += math.log10((words[w] + 0.5) / (sum(words.values()) + 0.5 * (len(words) + 1)))
        yield len(found), sum(w in words for w in found), sum(words.values()), base, score


@pytest.fixture(scope="module")
def rows():
    """Sentences of a small grammar, and odd rows."""
    rng = random.Random(4)
    parts = [["the", "a", "The"], [f"noun{i}" for i in range(40)], ["sees", "likes"], ["the", "a"], [f"noun{i}" for i in range(40)]]
    text = lambda n: " ".join(rng.choice(p) for _ in range(n) for p in parts)
    rows = [(i, text(rng.randint(1, 9))) for i in range(400)]
    return rows + [(400, None), (401, ""), (402, " \n"), (403, "É é  the\tnoun1"), (404, text(9000)), (None, "a noun1"),
                   (5, rows[5][1]), (5, rows[5][1])]


def test_scores_equal_a_model_built_by_hand(spark, rows):
    held_out = F.col("doc_id") % 5 == 1
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOC)
    out = lambda r: r[0] is not None and r[0] % 5 == 1
    key = lambda i: (i is not None, i or 0)
    want = sorted((key(r[0]), out(r), *s) for r, s in zip(rows, expected([t for i, t in rows if not out((i, t))], [t for _, t in rows])))
    got = sorted((key(r[0]), *r[1:]) for r in language_model.score_texts(docs, held_out).collect())
    assert [g[:5] for g in got] == [w[:5] for w in want]
    for g, w in zip(got, want):
        assert g[5:] == pytest.approx(w[5:], rel=1e-6)
    unseen = [g for g in got if g[1]]
    assert sum(g[6] for g in unseen) > 0.8 * sum(g[5] for g in unseen)


def test_no_training_texts_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1)], DOC)
    row = language_model.score_texts(docs, F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
