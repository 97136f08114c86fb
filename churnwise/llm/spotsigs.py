"""SpotSigs fingerprints: chains of content words that follow common words.

Common words such as articles are spread evenly over running text but rare in menus and
lists. Each occurrence is an anchor, and the chain of content words after it a signature.
A document's fingerprint is the set of its signatures. Fingerprints are compared by
Jaccard similarity. To find alike documents, sets are partitioned by length, as sets of
very different lengths cannot be alike, and only pairs whose lengths and rarest
signatures allow it are compared. All sets are read in one order, rare signatures first.
The first signature that two sets share then has all others they share behind it, so it
counts only where enough of both sets is left. Near copies are first linked to a representative and
then searched for as one group, so that a large family does not make all its pairs.

Word lists and texts of repeated words have long stretches without a change between
common and content words. There, chains start at the words with the least hashes around
them. The choice depends on the words nearby alone, so an edit leaves the signatures of
the rest of the text as they are.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from churnwise.llm.components import connected_components
from churnwise.llm.jaccard_join import can_be_alike, leader_pairs, min_hashes, odd_sketch, samples
from churnwise.llm.storage import join_keys
from churnwise.llm.words import NON_LETTERS, chunks, mix, word_hashes
from churnwise.session import materialize, temporary_tables

#: Common words of English, German, French and Spanish.
ANCHORS = ("a an and are as at be by for from in is it of on or that the this to was with "
           "auf das den der die ein eine für im ist mit nicht sich und von zu "
           "dans de des du en est et la le les par pas pour que qui sur un une "
           "al con del el las lo los no para se su una y")
#: Content words in a chain.
CHAIN = 2
#: So many words in a row that are all common or all content words get chains by hash.
STRETCH = 10
#: Counters that signatures share when their frequencies are counted.
COUNTERS = 1 << 20


def _hashes(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    return np.unique(word_hashes(data, np.array([0, len(data)]), NON_LETTERS)[0])


_ANCHORS = _hashes(ANCHORS)


def _chains_by_hash(words: np.ndarray, text: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chains in long stretches of one kind of words, and the text of each.

    Of every ``STRETCH`` words in a row, the one with the least hash starts a chain that ends within them.
    """
    if len(words) < STRETCH:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    stretch = np.cumsum(np.r_[False, (text[1:] != text[:-1]) | (common[1:] != common[:-1])])
    windows = np.flatnonzero(stretch[:len(words) - STRETCH + 1] == stretch[STRETCH - 1:])
    nearby = np.lib.stride_tricks.sliding_window_view(words, STRETCH - CHAIN)[windows]
    starts = np.unique(windows + nearby.argmin(axis=1))
    chain = words[starts]
    for k in range(1, CHAIN + 1):
        chain = mix(chain + words[starts + k])
    return chain, text[starts]


def signatures(texts: pa.Array) -> list[np.ndarray]:
    """Each text's sorted distinct signatures, as 32-bit hashes.

    In a short text without any chain, each word makes a signature with the next one. A
    text without words has none.
    """
    found = []
    for first, end, data, offsets in chunks(texts):
        words, text = word_hashes(data, offsets, NON_LETTERS)
        common = np.isin(words, _ANCHORS)
        content = np.flatnonzero(~common)
        anchors = np.flatnonzero(common)
        after = np.searchsorted(content, anchors)
        fits = after + CHAIN <= len(content)
        anchors, after = anchors[fits], after[fits]
        chain = words[anchors]
        for k in range(CHAIN):
            chain = mix(chain + words[content[after + k]])
        inside = text[content[after + CHAIN - 1]] == text[anchors]
        more, owners = _chains_by_hash(words, text, common)
        chain, owner = np.concatenate([chain[inside], more]), np.concatenate([text[anchors][inside], owners])
        order = np.argsort(owner, kind="stable")
        chain, owner = (chain[order] >> np.uint64(32)).astype("<u4"), owner[order]
        chains = np.searchsorted(owner, np.arange(end - first + 1))
        bounds = np.searchsorted(text, np.arange(end - first + 1))
        for k in range(end - first):
            own = np.unique(chain[chains[k]:chains[k + 1]])
            if not len(own) and bounds[k + 1] > bounds[k]:
                short = words[bounds[k]:bounds[k + 1]]
                following = np.append(short[1:], np.uint64(0)) if len(short) == 1 else short[1:]
                own = np.unique((mix(mix(short[:len(following)]) + following) >> np.uint64(32)).astype("<u4"))
            found.append(own)
    return found


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The signatures of each whole text as Base64; null counts as empty, whose fingerprint is empty."""
    return pd.Series([base64.b64encode(s.tobytes()).decode() for s in signatures(pa.array(texts, pa.large_string()))],
                     dtype=object)


def _set(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u4")


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Jaccard similarity of two fingerprints, 1 for equal ones; null where one is null."""
    def jaccard(a: str | None, b: str | None) -> float | None:
        if a is None or b is None:
            return None
        if a == b:
            return 1.0
        a, b = _set(a), _set(b)
        both = len(np.intersect1d(a, b, assume_unique=True))
        return both / (len(a) + len(b) - both)
    return pd.Series([jaccard(a, b) for a, b in zip(left, right)], dtype=float)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, min-hashes and sketch of each fingerprint."""
    for batch in batches:
        sets = [np.sort(mix(_set(f).astype(np.uint64))) for f in batch.column("fingerprint").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([min_hashes(s) for s in sets], pa.list_(pa.int64())),
             pa.array([samples(s) for s in sets], pa.list_(pa.int32())),
             pa.array([odd_sketch(s) for s in sets], pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "leader_keys", "samples", "sketch"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the signatures of each counter occur."""
    times = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for f in batch.column("fingerprint").to_pylist():
            times[np.unique(_set(f) % COUNTERS)] += 1
    used = np.flatnonzero(times)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(times[used])], ["counter", "times"])


def _frequencies(entries: DataFrame) -> np.ndarray:
    """Fingerprints per counter. A common signature never counts as rare, as counters only add."""
    found = (entries.select("fingerprint").mapInArrow(_count, "counter long, times long")
             .groupBy("counter").agg(F.sum("times").alias("times")).toArrow())
    times = np.zeros(COUNTERS, np.int64)
    times[found.column("counter").to_numpy()] = found.column("times").to_numpy()
    return times


def _rarest(threshold: float, times: np.ndarray):
    """Rows of each fingerprint's rarest signatures, one of which any alike fingerprint must share.

    ``rest`` is how many signatures of the fingerprint are left from there on, itself included.
    """
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_set(f) for f in batch.column("fingerprint").to_pylist()]
            kept = [s[np.argsort(times[s % COUNTERS], kind="stable")]
                    [:len(s) - math.ceil(round(len(s) * threshold, 6)) + 1].astype(np.int64) for s in sets]
            row = np.repeat(np.arange(len(kept)), [len(k) for k in kept])
            ids, groups = (batch.column(c).take(pa.array(row)) for c in ("doc_id", "grp"))
            rest = [np.arange(len(s), len(s) - len(k), -1) for s, k in zip(sets, kept)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.empty(0, np.int64), *kept])), ids, groups,
                 pa.array(np.array([len(s) for s in sets], np.int64)[row]),
                 pa.array(np.concatenate([np.empty(0, np.int64), *rest]))], ["signature", "doc_id", "grp", "n", "rest"])
    return rarest


def _candidates(rarest: DataFrame, threshold: float) -> DataFrame:
    """Pairs (src, dst) from different groups that share a rare signature and can be alike by length and place.

    A set joins the partition of its length and the next longer one, where it can still
    have a partner. Groups meet first and only then their members, so members of one
    group never meet. Sets of n and m signatures must share (n + m) * threshold / (1 + threshold)
    of them, and both must have as many left from their first shared one on. Groups are tested by
    their best members, so a set just too unlike a large family does not meet all of it.
    """
    shared = materialize(rarest.groupBy("signature").agg(F.min("grp").alias("least"), F.max("grp").alias("most"))
                         .where("least < most").select("signature"), "spotsigs")
    length = F.floor(F.round(F.log("n") / math.log(1 / threshold), 9))
    rows = materialize(join_keys(rarest, shared, "signature").withColumn("partition", length), "spotsigs")
    key = ["signature", "partition"]
    longer = rows.select(*key, F.col("grp").alias("b"), F.col("doc_id").alias("dst"), F.col("n").alias("m"),
                         F.col("rest").alias("rest_dst"))
    shorter = rows.select("signature", F.explode(F.array(F.col("partition"), F.col("partition") + 1)).alias("partition"),
                          F.col("grp").alias("a"), F.col("doc_id").alias("src"), "n", F.col("rest").alias("rest_src"))

    def enough_left(n, m, *rests: str):
        return F.least(*rests) >= (n + m) * threshold / (1 + threshold) - 1e-6

    def alike_in_length(shortest, longest, least, most):
        return (shortest <= most) & (longest >= F.round(least * threshold, 6))

    n, m, least_n, least_m, most_m = (F.col(c) for c in ("n", "m", "least_n", "least_m", "most_m"))
    met = (shorter.groupBy(*key, "a").agg(F.min("n").alias("least_n"), F.max("n").alias("most_n"),
                                          F.max("rest_src").alias("rest_a"))
           .join(longer.groupBy(*key, "b").agg(F.min("m").alias("least_m"), F.max("m").alias("most_m"),
                                               F.max("rest_dst").alias("rest_b")), key)
           .where("a <> b").where(alike_in_length(least_n, F.col("most_n"), least_m, most_m))
           .where(enough_left(least_n, F.greatest(least_n, least_m), "rest_a", "rest_b"))
           .select(*key, "a", "b", "least_m", "most_m", "rest_b"))
    return (met.join(shorter, [*key, "a"]).where(alike_in_length(n, n, least_m, most_m))
            .where(enough_left(n, F.greatest(n, least_m), "rest_src", "rest_b"))
            .join(longer, [*key, "b"]).where((n < m) | ((n == m) & (F.col("src") < F.col("dst"))))
            .where(alike_in_length(n, n, m, m)).where(enough_left(n, m, "rest_src", "rest_dst"))
            .select("src", "dst").distinct())


def _in_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows whose document occurs in one of the stored pairs."""
    ids = materialize(pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct(), "spotsigs")
    return join_keys(rows, ids, "doc_id", "left_semi")


def _alike(pairs: DataFrame, entries: DataFrame, threshold: float) -> DataFrame:
    """The pairs that are alike enough, with their fingerprints. Only fingerprints that occur in a pair are moved."""
    pairs = materialize(pairs, "spotsigs")
    wanted = _in_pairs(entries, pairs)
    for end, side in (("src", "left"), ("dst", "right")):
        pairs = pairs.join(wanted.select(F.col("doc_id").alias(end), F.col("fingerprint").alias(side)), end)
    return materialize(pairs.select("src", "dst", "left", "right", likeness("left", "right").alias("likeness"))
                       .where(F.col("likeness") >= threshold), "spotsigs")


def _entries(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row ``doc_id, fingerprint`` per fingerprint, numbered anew, and its digest, least document and count."""
    stored = materialize(docs.where("fingerprint <> ''").select("doc_id", "fingerprint")
                         .withColumn("row", F.monotonically_increasing_id()), "spotsigs")
    prints = materialize(stored.groupBy(F.md5("fingerprint").alias("print")).agg(
        F.min("row").alias("node"), F.min("doc_id").alias("least"), F.count("*").alias("n")), "spotsigs")
    entries = join_keys(stored.select(F.col("row").alias("doc_id"), "fingerprint"),
                        prints.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    return entries, prints


def _links(entries: DataFrame, threshold: float) -> DataFrame:
    """Links between entries: near copies with their representative, then groups with each other."""
    percent = round(threshold * 100, 6)
    sets = materialize(entries.mapInArrow(
        _describe, "doc_id long, n_shingles long, leader_keys array<long>, samples array<int>, sketch array<long>"),
        "spotsigs")
    led = _alike(leader_pairs(sets, percent), entries, threshold)
    groups = materialize(connected_components(led).select(F.col("node").alias("doc_id"), F.col("component").alias("grp")),
                         "spotsigs")
    grouped = (join_keys(entries, groups, "doc_id", "left")
               .select("doc_id", F.coalesce("grp", "doc_id").alias("grp"), "fingerprint"))
    rarest = materialize(grouped.mapInArrow(_rarest(threshold, _frequencies(entries)),
                                            "signature long, doc_id long, grp long, n long, rest long"), "spotsigs")
    candidates = materialize(_candidates(rarest, threshold), "spotsigs")
    found = can_be_alike(candidates, _in_pairs(sets, candidates), percent).select("src", "dst")
    return led.union(_alike(found, entries, threshold))


def alike_fingerprints(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Links ``left, right, likeness`` between different fingerprints in ``docs`` at least ``threshold`` alike.

    Any two fingerprints that are so much alike are linked, directly or through others:
    near copies are linked to a representative instead of each other. Equal fingerprints
    are one entry, so copies make no links; join back on the fingerprint to find them.
    Null and empty fingerprints are alike to nothing else.
    """
    return _links(_entries(docs)[0], threshold).select("left", "right", "likeness")


def fingerprint_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The ``class_id`` of every fingerprint in ``docs`` (doc_id, fingerprint) whose class has several documents.

    A class is named by its least doc_id. Fingerprints are given by their digest ``print``.
    All other tables of the search are removed.
    """
    with temporary_tables(docs.sparkSession):
        entries, prints = _entries(docs)
        found = connected_components(_links(entries, threshold))
        members = materialize(prints.join(found, "node", "left")
                              .select("print", F.coalesce("component", "node").alias("root"), "least", "n"), "spotsigs")
        classes = (members.groupBy("root").agg(F.min("least").alias("class_id"), F.sum("n").alias("size"))
                   .where("size > 1"))
        return materialize(members.join(classes, "root").select("print", "class_id"), "spotsigs", lasting=True)


def with_classes(docs: DataFrame, threshold: float = 0.8, classes: DataFrame | None = None) -> DataFrame:
    """``docs`` (doc_id, fingerprint and others) with ``class_id``, the least id among linked documents.

    Documents with equal fingerprints are linked, and those that ``alike_fingerprints``
    links. One without a fingerprint is a class of its own. A column ``class_id`` that is
    already there is replaced; all others are kept. The tables of the search are removed
    before the documents are read again, so that both do not take disk at the same time.
    Where ``docs`` takes much work to compute, ``fingerprint_classes`` of the ids and
    fingerprints alone can be given as ``classes``.
    """
    table = fingerprint_classes(docs, threshold) if classes is None else classes
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return (join_keys(rows, table, F.md5("row.fingerprint") == F.col("print"), "left")
            .select(*[F.col(f"row.`{c}`") for c in docs.columns if c.lower() != "class_id"],
                    F.coalesce("class_id", "row.doc_id").alias("class_id")))
