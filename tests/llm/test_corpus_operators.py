"""Packing, mixing, rollups, fingerprints, exact copies and classifiers on small made-up tables."""

from __future__ import annotations

import base64
import os
import pathlib
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnwise.llm import exact_dedup, mixing, packing, quality, spotsigs, token_rollup, tokens, toxicity

DOC = "doc_id long, source string, lang string, text string, size string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents with nulls, repeated rows, odd white space and one very long text."""
    rng = random.Random(5)
    text = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))
    rows = [(i, rng.choice(["a", "b", "b", "b", None]), "en", text(rng.randint(1, 60)), "x") for i in range(200)]
    same = text(9)
    rows += [(300, "a", "en", None, "x"), (301, "b", None, "", "x"), (None, "a", "en", same, "x"), (303, "a", "en", same, "x"),
             (302, "a", "en", same.replace(" ", "\n\t"), "x"), (302, "a", "en", same.replace(" ", "\n\t"), "x"),
             (304, "c", "en", "it's  odd  \n text\r\n" + "é" * 3000 + text(2500), "x")]
    return spark.createDataFrame(rows, DOC)


def test_packing_is_an_exact_round_trip(docs, vocabulary):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary.replace(".tiktoken", ".json"))
    rows = packing.pack_documents(docs, vocabulary, capacity=128).collect()
    whole = {}
    for r in docs.where("doc_id is not null").collect():
        whole[r.doc_id] = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
    for r in rows:
        if r.doc_id is not None:
            assert crc32(whole[r.doc_id][r.start:r.start + r.length]) == r.ids_crc32
    lengths = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths.get(r.sequence_id, 0)
        lengths[r.sequence_id] = r.offset + r.length
    assert max(lengths.values()) <= 128
    assert sum(r.length for r in rows if r.doc_id == 304) == len(whole[304])
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0


def test_added_tokens_keep_their_ids(vocabulary):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary.replace(".tiktoken", ".json"))
    encoding = tokens.encoder(tokens.read_vocabulary(vocabulary))
    for text in ("one <|endoftext|> two", "<|endoftext|><|endoftext|>\n", "<|endoftext", "<|other|>"):
        assert tokens.token_ids(encoding, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(1)
    for high in (30, 60, 100):
        lengths = rng.integers(1, high, 400)
        bins = packing.best_fit_decreasing(lengths, 100)[2]
        assert lengths.sum() / 100 <= packing.lower_bound(lengths, 100) <= len(bins)
    assert packing.lower_bound(np.array([51] * 7), 100) == 7


def test_mixing_meets_targets(docs):
    docs = docs.where("source is null or source <> 'c'")  # a source of one long document cannot meet a target
    rows = mixing.mix_documents(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    for target in {r.target for r in rows}:
        taken = sum(r.taken for r in rows if r.target == target)
        assert taken == pytest.approx(target, abs=0.02 * target + 2)
    assert sorted(map(str, mixing.mix_documents(docs.repartition(7)).collect())) == sorted(map(str, rows))
    assert mixing.mixed_rows(docs).columns == docs.columns
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_rows_with_repeated_or_no_ids_are_mixed_one_by_one(spark):
    rows = [(i % 7 or None, "ab"[i % 2], " ".join(["w"] * (i % 9 + 1)) + f" {i}") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    count = lambda df: sorted((r.doc_id or 0, len(r.text.split())) for r in df.collect())
    expected = sorted((r.doc_id or 0, r["size"]) for r in mixing.mix_documents(docs).collect() for _ in range(r.copies))
    assert count(mixing.mixed_rows(docs)) == expected
    assert sorted(mixing.mixed_rows(docs.repartition(5)).collect(), key=str) == sorted(mixing.mixed_rows(docs).collect(), key=str)


def test_targets_are_capped_and_flow_prefers_few_copies():
    assert mixing.capped_targets({"a": 10, "b": 90}, {"a": 1, "b": 1}) == {"a": 30, "b": 70}
    # The pattern in both sources gives only what the others cannot without being repeated.
    assert mixing.route([("a",), ("b",), ("a", "b")], [10, 10, 10], {"a": 15, "b": 15}) == [10, 10, 10]
    assert mixing.route([("a",)], [10], {"a": 100}) == [30]


def test_rollup_counts_each_batch_once(spark, docs, vocabulary, tmp_path):
    root = str(tmp_path)
    counts = token_rollup.count_tokens(docs, vocabulary, "v1")
    insert = counts.select(F.lit("insert").alias("op"), "source", "lang", "tokenizer", "tokens", F.lit(0).alias("old_tokens"))
    assert token_rollup.totals(spark, root).count() == 0
    assert token_rollup.apply_batch(insert, root, "one")
    assert not token_rollup.apply_batch(insert, root, "one")
    # A batch that was stopped before its commit record is not counted.
    token_rollup.differences(insert).withColumn("attempt", F.lit("stopped")).write.partitionBy("attempt").mode("append").parquet(f"{root}/deltas")
    expected = {(r.source, r.lang): (r.n, r.t) for r in
                counts.groupBy("source", "lang").agg(F.count("*").alias("n"), F.sum("tokens").alias("t")).collect()}
    assert {(r.source, r.lang): (r.documents, r.tokens) for r in token_rollup.totals(spark, root).collect()} == expected
    removed = insert.select(F.lit("delete").alias("op"), "source", "lang", "tokenizer", F.lit(0).alias("tokens"),
                            F.col("tokens").alias("old_tokens"))
    token_rollup.apply_batch(removed, root, "two")
    assert token_rollup.totals(spark, root).count() == 0


def test_exact_copies(docs):
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert {(302, 302, 3, True), (303, 302, 3, False), (None, 302, 3, False), (300, 300, 2, True), (301, 300, 2, False)} <= rows
    assert len(rows) == 206
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "a"), (2, "a"), (2, "only here"), (3, "b"), (3, "b"), (3, "b "), (None, "a"), (None, "c"), (None, "c"),
            (None, "d"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, "a"), (2, "only here"), (3, "b"), (3, "b "), (None, "c"), (None, "d"), (4, None)], key=str)


def test_texts_under_one_digest_are_told_apart(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, "b"), (5, "c")], "doc_id long, text string")
    found = exact_dedup.exact_duplicates(rows, digest=lambda text: F.substring(F.sha2(text, 256), 1, 0))
    assert {(r.doc_id, r.keep_id) for r in found.collect()} == {(1, 1), (2, 2), (3, 1), (4, 2), (5, 5)}


def test_state_is_kept_between_runs(spark, tmp_path):
    one = spark.createDataFrame([(5, "a  b"), (6, "c")], "doc_id long, text string")
    two = spark.createDataFrame([(7, "a b"), (8, "d")], "doc_id long, text string")
    exact_dedup.exact_duplicates(one, str(tmp_path))
    found = exact_dedup.exact_duplicates(two, str(tmp_path), earlier=one).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in found} == {(7, 5, False), (8, 8, True)}


def test_earlier_texts_are_read_where_the_state_has_them(spark, tmp_path):
    def stored(name, rows):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    def half_digest(text):  # texts of one length collide
        return F.length(text).cast("string")

    state = f"{tmp_path}/state"
    exact_dedup.exact_duplicates(stored("first part", [(5, "a  b"), (6, "c")]), state, digest=half_digest)
    found = exact_dedup.exact_duplicates(stored("second", [(7, "a b"), (8, "d")]), state, digest=half_digest).collect()
    assert {(r.doc_id, r.keep_id) for r in found} == {(7, 5), (8, 8)}
    # Texts that are in no file cannot be compared later, and then no copy is claimed.
    lost = f"{tmp_path}/lost"
    exact_dedup.exact_duplicates(spark.createDataFrame([(1, "a")], "doc_id long, text string"), lost)
    with pytest.raises(ValueError, match="earlier"):
        exact_dedup.exact_duplicates(spark.createDataFrame([(2, "a")], "doc_id long, text string"), lost)


def test_columns_with_clashing_names_are_kept(spark):
    clashing = ["mix_row", "mix_copies", "copies", "mark", "row", "copy_id", "copy_sha256", "copy_kept", "kept",
                "text_sha256", "print", "sources", "size"]
    rows = spark.createDataFrame([(i, "web", f"some words {i // 2}", *[f"{c}-{i}" for c in clashing]) for i in range(6)],
                                 ["doc_id", "source", "text", *clashing])
    given = {tuple(r) for r in rows.collect()}
    mixed = mixing.mixed_rows(rows)
    assert mixed.columns == rows.columns and {tuple(r) for r in mixed.collect()} == given
    assert mixing.mix_documents(rows).count() == 6
    single = exact_dedup.drop_exact_duplicates(rows)
    assert single.columns == rows.columns
    assert {tuple(r) for r in single.collect()} == {r for r in given if r[0] % 2 == 0}
    printed = rows.withColumn("fingerprint", spotsigs.fingerprint("text")).withColumn("class_id", F.lit("old"))
    classes = spotsigs.with_classes(printed)
    assert classes.columns == printed.columns
    assert {tuple(r)[:-2] for r in classes.collect()} == given
    assert {r.class_id for r in classes.collect()} == {0}  # numbers are no words, so all have one fingerprint


def test_fingerprints(spark):
    base = "the quick fox is by the old barn and a red hen of that house was on the green hill with some corn in it"
    rows = spark.createDataFrame([(1, base), (2, base), (3, base + " for new friends"), (4, "no chain here"), (5, None), (6, "")],
                                 "doc_id long, text string").withColumn("fingerprint", spotsigs.fingerprint("text"))
    prints = {r.doc_id: r.fingerprint for r in rows.collect()}
    assert prints[1] == prints[2] != prints[3] and prints[5] == prints[6] == "" != prints[4]
    pairs = spotsigs.alike_fingerprints(rows).collect()
    assert [{p.left, p.right} for p in pairs] == [{prints[1], prints[3]}] and 0.8 <= pairs[0].likeness < 1


def test_word_lists_stay_alike_when_half_is_replaced():
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("bcdfgk", k=7))
    head, one, two = ([word() for _ in range(40)] for _ in range(3))
    repeated = ["the", "of"] * 20
    for half in (head, repeated):
        a, b = spotsigs.signatures(pa.array([" ".join(half + one), " ".join(half + two)]))
        assert len(np.intersect1d(a, b))
    assert [len(s) for s in spotsigs.signatures(pa.array(["one", "", "red hen"]))] == [1, 0, 1]


def test_classes_join_all_alike_fingerprints(spark):
    rng = random.Random(7)
    word = lambda: rng.choice(["the", "of", "and", *("".join(rng.choices("bcdfgk", k=2)) for _ in range(3))])
    texts = []
    for family in range(12):
        base = [word() for _ in range(rng.randint(5, 120))]
        for _ in range(rng.choice([1, 3, 40])):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    sets = [set(s.tolist()) for s in spotsigs.signatures(pa.array(texts))]
    least = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b) and least[i] != least[j]:
                old, new = max(least[i], least[j]), min(least[i], least[j])
                least = [new if k == old else k for k in least]
    rows = spark.createDataFrame([*enumerate(texts), (1000, ""), (1001, None)], "doc_id long, text string")
    found = spotsigs.with_classes(rows.withColumn("fingerprint", spotsigs.fingerprint("text"))).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(least)) | {1000: 1000, 1001: 1001}


def test_outliers_of_a_large_family_do_not_meet_all_of_it(spark):
    rng = np.random.default_rng(4)

    def edited(changes):  # a made-up set of signatures, some of them replaced
        kept = rng.permutation(45)[changes:]
        return np.unique(np.r_[kept, rng.integers(100, 1500, changes)]).astype("<u4")

    sets = [edited(k % 5) for k in range(200)] + [edited(5 + k % 5) for k in range(60)]
    rows = [(i, 0 if i < 200 else i, base64.b64encode(s.tobytes()).decode()) for i, s in enumerate(sets)]
    entries = spark.createDataFrame(rows, "doc_id long, grp long, fingerprint string")
    rarest = entries.mapInArrow(spotsigs._rarest(0.8, spotsigs._frequencies(entries)),
                                "signature long, doc_id long, grp long, n long, rest long")
    found = {frozenset(r) for r in spotsigs._candidates(rarest, 0.8).collect()}
    sets = [set(s.tolist()) for s in sets]
    alike = {frozenset((a, b)) for b in range(200, 260) for a in range(b)
             if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert alike and alike <= found
    assert len(found) < 0.25 * 60 * 200, len(found)


def test_class_search_leaves_only_its_result_on_disk(spark):
    rows = spark.createDataFrame([(1, "the red hen sat"), (2, "the red hen sat"), (3, "a blue coat of wool")], "doc_id long, text string")
    folder = pathlib.Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    tables = lambda: {t for kind in ("spotsigs", "jaccard", "components") for t in (folder / kind).glob("*")}
    before = tables()
    found = spotsigs.with_classes(rows.withColumn("fingerprint", spotsigs.fingerprint("text")))
    assert len(tables() - before) == 1
    assert {r.doc_id: r.class_id for r in found.collect()} == {1: 1, 2: 1, 3: 3}


def rated_texts(spark):
    """Invented texts: every fifth holds an insult, every fourth is strewn with symbols."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 6)))
    rows = []
    for i in range(1200):
        words = [word() for _ in range(rng.randint(20, 60))]
        if i % 5 == 0:
            words[rng.randrange(20)] = rng.choice(["idiot", "moron", "scum"])
        if i % 4 == 0:
            words = [w + "###" for w in words]
        rows.append((i, " ".join(words), int(i % 5 == 0), int(i % 4 != 0)))
    return spark.createDataFrame(rows + [(2000, None, None, None)], "doc_id long, text string, toxic int, grade int")


def test_classifiers_on_held_out_documents(spark):
    rows = rated_texts(spark)
    texts = rows.select("doc_id", "text", F.lit(1).alias("score"))
    found = toxicity.score_toxicity(texts, rows).join(rows, "doc_id").where(toxicity.held_out() & F.col("toxic").isNotNull())
    assert found.where("predicted = toxic").count() >= 0.97 * found.count() > 0
    assert toxicity.drop_toxic(texts, rows).columns == texts.columns
    graded = quality.grade_documents(texts, rows.where(~toxicity.held_out()), 1).drop("grade")
    graded = graded.join(rows, "doc_id").where(toxicity.held_out() & F.col("grade").isNotNull())
    assert graded.where("kept = (grade = 1)").count() >= 0.97 * graded.count()
    assert toxicity.score_toxicity(texts.limit(0), rows).count() == 0
    assert quality.grade_documents(texts, rows.limit(0), 1).where("kept").count() == texts.count()


def test_label_model_labels_unrated_rows_and_discounts_voters_that_agree():
    random = np.random.default_rng(1)
    label = random.random(6000) < 0.3
    fires = lambda right, wrong: random.random(6000) < np.where(label, right, wrong)
    echoed = fires(0.6, 0.3)
    votes = np.column_stack([fires(0.8, 0.05), fires(0.7, 0.1), fires(0.75, 0.1), *[echoed] * 10]).astype(float)
    rated = np.where(np.arange(6000) < 600, label, np.nan)
    found = toxicity.label_model(votes, rated)
    assert (found[:600] == label[:600]).all()
    assert ((found[600:] > 0.5) == label[600:]).mean() > 0.9
    # Ten voters that repeat a weak one must not outvote three good ones.
    assert ((votes[600:].mean(axis=1) > 0.5) == label[600:]).mean() < 0.75


def test_toxicity_learns_words_from_unrated_texts(spark):
    # Invented texts: "blarg" goes with insults, but no rated text holds it.
    rows = [(i, f"note {i} " + ("idiot scum moron" if i % 3 == 0 else "calm river walk")
             + (" blarg" if i % 3 == 0 and i >= 300 else ""), int(i % 3 == 0) if i < 300 else None) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    ids = {r["doc_id"]: r["toxic"] for r in toxicity._training_ids(table, table, 100, 200).collect()}
    assert len(ids) == 300 and sum(v is None for v in ids.values()) == 200
    assert all((v is None) == (i >= 300) for i, v in ids.items())
    weights, _ = toxicity.train(table, table)
    assert weights[toxicity._slots_of(["blarg"])].max() > 0.1
