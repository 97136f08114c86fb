"""Link documents whose sets of word shingles are alike, exactly, and find the linked groups.

A document's set holds its distinct shingles of ``width`` words; a text with fewer words
has its whole word sequence as one shingle, and a text without words an empty set, which
is linked with nothing. Two documents are linked when the Jaccard similarity of their
sets reaches ``percent`` / 100.

The search follows the token-group matrix. Documents are first put into groups of alike
ones: copies with equal sets, then documents that share a min-hash with a leader and are
verified against it. The matrix stores, for each group, the union of its members' tokens.
A set of n tokens can only have a partner in a group if at least ceil(n * percent / 100)
of its tokens are in the group's union; in one order of all tokens, that needs one of its
first n - ceil(n * percent / 100) + 1 tokens there. So only these are stored and looked
up. For each document and group, the tokens found in the union are counted, and only groups
where they are enough for some member are opened. Small sketches of the members then rule
out most pairs that are too unlike, and the sets of the others are compared. Members of
one group are linked already and never compared with each other, which keeps thousands of
near copies from making all their pairs.

Tokens that many groups share (a passage that recurs everywhere) would open far too many
groups. The order of tokens therefore puts common ones last, by how often they occur in a
sample of the documents. The sample only decides how fast the search is: linked sets share
a leading token in any order, so no link is lost. Token sets are not stored but read from
the texts again where they are needed, which takes less than moving them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import connected_components
from churnwise.llm.storage import join_keys, read_texts
from churnwise.llm.words import chunks, mix, word_hashes
from churnwise.session import materialize

#: Min-hashes by which a document looks for a leader. More only save later comparisons.
LEADER_KEYS = 8
#: One document in so many is sampled for common tokens: those that so many sampled groups share, and of them
#: the most common ones.
SAMPLED_ONE_IN, COMMON_IN_SAMPLE, COMMON_TOKENS = 16, 3, 1_000_000

#: Tokens of a set by which the middle of a family of edited copies is found.
SAMPLES = 128

_KEY_FACTORS = mix(np.arange(1, LEADER_KEYS + 1, dtype=np.uint64)) | np.uint64(1)
#: Bits of a set's odd sketch. More tell longer texts apart before their sets are moved.
SKETCH_BITS = 2048

_SETS = "doc_id long, n_shingles long, digest binary, leader_keys array<long>, samples array<int>, sketch array<long>"
_TOKENS = "token long, doc_id long, grp long, n_shingles long"


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes."""
    words, text = word_hashes(data, offsets)
    bounds = np.searchsorted(text, np.arange(len(offsets)))
    whole = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width if len(whole) else 0):
        whole = mix(whole + words[k:k + len(whole)])
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            sets.append(np.unique(whole[a:b - width + 1]))
        elif b > a:
            one = np.full(1, b - a, np.uint64)
            for word in words[a:b]:
                one = mix(one + word)
            sets.append(one)
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def odd_sketch(tokens: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH_BITS`` buckets, whether an odd number of tokens falls there, as 64-bit numbers.

    Common tokens cancel out when two sketches are XORed, so the bits that are left count
    at most as many tokens as are in only one of the sets.
    """
    bucket = (tokens % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(bucket, minlength=SKETCH_BITS).astype(np.uint8) & 1).view(np.int64)


def min_hashes(tokens: np.ndarray) -> list[int]:
    """The keys by which a set looks for a leader; an empty one has none."""
    return [int((tokens * f).min().view(np.int64)) for f in _KEY_FACTORS] if len(tokens) else []


def samples(tokens: np.ndarray) -> np.ndarray:
    """The first of a sorted set's tokens in each of ``SAMPLES`` ranges, shortened to 32 bits."""
    ranges = tokens // np.uint64(2**64 // SAMPLES)
    first = np.ones(len(tokens), bool)
    first[1:] = ranges[1:] != ranges[:-1]
    return (tokens[first] >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _read_sets(width: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column(1)):
                sets = shingle_sets(data, offsets, width)
                sketches = np.concatenate([odd_sketch(s) for s in sets])
                keys = [min_hashes(s) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s.data, digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())), pa.array([samples(s) for s in sets], pa.list_(pa.int32())),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * (SKETCH_BITS // 64), sketches)],
                    ["doc_id", "n_shingles", "digest", "leader_keys", "samples", "sketch"])
    return read


def _read_tokens(width: int):
    """Each document's whole token set."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column(1)):
                sets = shingle_sets(data, offsets, width)
                ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first),
                    pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64))], ["doc_id", "tokens"])
    return read


def _explode_tokens(width: int, percent: int | None, common: np.ndarray, times: np.ndarray):
    """Rows of the tokens that a set must look up, common ones last, or without ``percent`` of all its tokens."""
    def leading(tokens: np.ndarray) -> np.ndarray:
        n = len(tokens)
        if percent is None or not n:
            return tokens
        if len(common):
            place = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
            often = np.where(common[place] == tokens, times[place], 0)
            tokens = tokens[np.argsort(often, kind="stable")]
        return tokens[:n + (-percent * n // 100) + 1]

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column("text")):
                sets = shingle_sets(data, offsets, width)
                kept = [leading(s) for s in sets]
                row = np.repeat(np.arange(len(kept)), [len(k) for k in kept])
                ids, groups = (batch.column(c).slice(first, end - first).take(pa.array(row)) for c in ("doc_id", "grp"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(kept).view(np.int64)), ids, groups,
                     pa.array(np.array([len(s) for s in sets], np.int64)[row])],
                    ["token", "doc_id", "grp", "n_shingles"])
    return explode


def _linked(pairs: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs (src, dst) whose sets are alike enough. Only sets that occur in a pair are moved."""
    pairs = materialize(pairs, "jaccard")
    ids = materialize(pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct(), "jaccard")
    wanted = materialize(join_keys(texts, ids, "doc_id", "left_semi")
                         .mapInArrow(_read_tokens(width), "doc_id long, tokens array<long>"), "jaccard")
    both = F.size(F.array_intersect("left", "right"))
    joined = (pairs.join(wanted.select(F.col("doc_id").alias("src"), F.col("tokens").alias("left")), "src")
              .join(wanted.select(F.col("doc_id").alias("dst"), F.col("tokens").alias("right")), "dst"))
    return materialize(joined.where(both * 100 >= (F.size("left") + F.size("right") - both) * percent)
                       .select("src", "dst"), "jaccard")


def _alike_in_size(a: str, b: str, percent: int):
    return (F.col(a) * 100 >= F.col(b) * percent) & (F.col(b) * 100 >= F.col(a) * percent)


def can_be_alike(pairs: DataFrame, distinct_sets: DataFrame, percent: int) -> DataFrame:
    """The pairs without those whose sizes or sketches rule the similarity out, with both sides' min-hashes.

    Two sets of together n tokens are alike enough only if at most
    n * (100 - percent) / (100 + percent) tokens are in just one of them.
    """
    for end in ("src", "dst"):
        pairs = pairs.join(distinct_sets.select(F.col("doc_id").alias(end), *[
            F.col(c).alias(f"{c}_{end}") for c in ("n_shingles", "leader_keys", "sketch")]), end)
    apart = F.aggregate(F.zip_with("sketch_src", "sketch_dst", lambda a, b: F.bit_count(a.bitwiseXOR(b))),
                        F.lit(0), lambda total, bits: total + bits)
    return pairs.where(_alike_in_size("n_shingles_src", "n_shingles_dst", percent)
                       & (apart * (100 + percent) <= (F.col("n_shingles_src") + F.col("n_shingles_dst")) * (100 - percent)))


def leader_pairs(distinct_sets: DataFrame, percent: int) -> DataFrame:
    """Each document with those leaders of its min-hash buckets with whom it shares half of all min-hashes.

    A bucket has two leaders: the member whose samples are the most common, which is in the
    middle of a family of edited copies and so alike to nearly all of them, and one by hash.
    A sample that is rare among a member's others counts against it: it comes from an edit.
    """
    keys = materialize(distinct_sets.select("doc_id", F.posexplode("leader_keys").alias("k", "key")), "jaccard")
    sizes = keys.groupBy("k", "key").agg(F.count("*").alias("members")).where("members > 1")
    shared_keys = materialize(keys.join(sizes, ["k", "key"]), "jaccard")
    sampled = (distinct_sets.join(shared_keys.where("members > 2").select("doc_id").distinct(), "doc_id", "left_semi")
               .select("doc_id", F.explode("samples").alias("sample")))
    central = materialize(sampled.join(sampled.groupBy("sample").agg(F.count("*").alias("times")), "sample").groupBy("doc_id")
                          .agg((F.sum("times") - F.count("*") * F.median("times") / 2).alias("central")), "jaccard")
    leaders = (shared_keys.join(central, "doc_id", "left").groupBy("k", "key").agg(
        F.min(F.struct(-F.coalesce("central", F.lit(0)), "doc_id"))["doc_id"].alias("middle"),
        F.min(F.struct(F.xxhash64("doc_id", "k"), "doc_id"))["doc_id"].alias("other"))
        .select("k", "key", F.explode(F.array("middle", "other")).alias("leader")))
    pairs = (shared_keys.join(leaders, ["k", "key"]).where("doc_id <> leader")
             .select(F.greatest("doc_id", "leader").alias("src"), F.least("doc_id", "leader").alias("dst")).distinct())
    shared = F.size(F.filter(F.zip_with("leader_keys_src", "leader_keys_dst", lambda a, b: a == b), lambda same: same))
    return can_be_alike(pairs, distinct_sets, percent).where(shared * 2 >= LEADER_KEYS).select("src", "dst")


def _shared_by_groups(tokens: DataFrame) -> DataFrame:
    """The tokens in the unions of two or more groups."""
    return (tokens.groupBy("token").agg(F.min("grp").alias("least"), F.max("grp").alias("most"))
            .where("least < most").select("token"))


def _opened(matrix: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Documents and the groups that they open, with the group's size and its least number of tokens to compare with.

    Of two groups, the smaller one's documents look into the larger one's union. All tokens
    that two sets share and that either did not look up are among the last ones of one of
    the sets. With those, the tokens found must be able to reach the overlap that the
    similarity asks for with some member's size. The bound is least at the smallest or the
    largest size that can be alike.
    """
    groups = materialize(members.groupBy("grp").agg(F.count("*").alias("members"), F.min("n_shingles").alias("least"),
                                                    F.max("n_shingles").alias("most")), "jaccard")
    placed = materialize(join_keys(matrix, groups, "grp").withColumn("place", F.struct("members", "grp")), "jaccard")
    unions = placed.select("token", F.col("place").alias("larger"), F.col("least").alias("low"),
                           F.col("most").alias("high")).distinct()
    n = F.col("n_shingles")
    low, high = F.greatest("low", n * percent / 100), F.least("high", n * 100 / percent)
    needed = F.least(*[(n + F.col(size)) * percent / (100 + percent) - F.greatest(n, size) * percent / 100
                       for size in ("low", "high")])
    return (placed.join(unions, "token").where("place < larger").where(low <= high)
            .groupBy("doc_id", "n_shingles", "larger", low.alias("low"), high.alias("high")).agg(F.count("*").alias("found"))
            .where(F.col("found") >= needed - 1e-6)
            .select("doc_id", "n_shingles", "larger.grp", "larger.members", "low"))


def _qualifying(opened: DataFrame, members: DataFrame, grouped: DataFrame, percent: int, width: int) -> DataFrame:
    """The opened groups with ``reach``, the most tokens that the document can share with a member.

    For groups with more members than the document has tokens, that is how many of them the
    whole union holds. Counting takes less there than comparing the members, and groups with
    too few are left out. It keeps documents that are just too unlike a large family from
    being compared with all of it.
    """
    large = F.col("members") > F.col("n_shingles")
    asked = materialize(opened.where(large), "jaccard")
    unions_of = asked.select("grp").distinct()
    ids = materialize(asked.select("doc_id").union(members.join(unions_of, "grp").select("doc_id")).distinct(), "jaccard")
    none = np.empty(0, np.uint64), np.empty(0, np.int64)
    tokens = materialize(join_keys(grouped, ids, "doc_id", "left_semi")
                         .mapInArrow(_explode_tokens(width, None, *none), _TOKENS), "jaccard")
    unions = tokens.join(unions_of, "grp").select("token", "grp").distinct()
    reached = (tokens.select("token", "doc_id").join(asked, "doc_id").join(unions, ["token", "grp"])
               .groupBy(*asked.columns).agg(F.count("*").alias("reach"))
               .where(F.col("reach") >= (F.col("n_shingles") + F.col("low")) * percent / (100 + percent) - 1e-6))
    return opened.where(~large).withColumn("reach", F.col("n_shingles")).unionByName(reached)


def _member_pairs(opened: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs of each document with those members of the groups it opens that its reach allows."""
    others = members.select("grp", F.col("doc_id").alias("other"), F.col("n_shingles").alias("size"))
    enough = F.col("reach") * (100 + percent) >= (F.col("n_shingles") + F.col("size")) * percent
    return (opened.join(others, "grp").where(_alike_in_size("n_shingles", "size", percent) & enough)
            .select(F.greatest("doc_id", "other").alias("src"), F.least("doc_id", "other").alias("dst")))


def _common_tokens(grouped: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that many groups of a sample share, sorted, and how many do; at most ``COMMON_TOKENS``."""
    none = np.empty(0, np.uint64), np.empty(0, np.int64)
    sampled = (grouped.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED_ONE_IN)) == 0)
               .mapInArrow(_explode_tokens(width, None, *none), _TOKENS))
    found = (sampled.select("token", "grp").distinct().groupBy("token").agg(F.count("*").alias("times"))
             .where(F.col("times") >= COMMON_IN_SAMPLE).orderBy(F.desc("times"), "token").limit(COMMON_TOKENS).toArrow())
    tokens, times = (found.column(c).to_numpy() for c in ("token", "times"))
    tokens = tokens.view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], times[order]


def similar_documents(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links, the document's own
    included. Null text counts as empty. Rows that repeat an id are one document with
    several texts: each row is returned, all with one component. A row without an id is
    returned with a null component. Other columns are ignored; an empty table gives an
    empty result.
    """
    texts = read_texts(docs)
    sets = materialize(texts.mapInArrow(_read_sets(width), _SETS), "jaccard")
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(filled.groupBy("digest")
                          .agg(F.min(F.struct("doc_id", "n_shingles", "leader_keys", "samples", "sketch")).alias("kept"))
                          .select("digest", "kept.*"), "jaccard")
    copies = materialize(filled.select("digest", F.col("doc_id").alias("src"))
                         .join(classes.select("digest", F.col("doc_id").alias("dst")), "digest")
                         .where("src <> dst").select("src", "dst").distinct(), "jaccard")

    led = _linked(leader_pairs(classes, percent), texts, percent, width)
    groups = materialize(connected_components(led.union(copies)).select(F.col("node").alias("doc_id"),
                                                                         F.col("component").alias("grp")), "jaccard")
    only_copies = (copies.select(F.col("src").alias("doc_id"), F.lit(True).alias("is_copy")).distinct()
                   .join(classes, "doc_id", "left_anti"))
    known = materialize(groups.join(only_copies, "doc_id", "left"), "jaccard")
    grouped = (join_keys(texts.where("doc_id is not null"), known, "doc_id", "left").where("is_copy is null")
               .select("doc_id", F.coalesce("grp", "doc_id").alias("grp"), "text"))

    looked_up = grouped.mapInArrow(_explode_tokens(width, percent, *_common_tokens(grouped, width)), _TOKENS)
    shared = materialize(_shared_by_groups(looked_up), "jaccard")
    matrix = materialize(join_keys(looked_up, shared, "token"), "jaccard")
    members = materialize(matrix.select("grp", "doc_id", "n_shingles").distinct(), "jaccard")
    opened = materialize(_opened(matrix, members, percent), "jaccard")
    pairs = _member_pairs(_qualifying(opened, members, grouped, percent, width), members, percent)
    links = _linked(can_be_alike(pairs, classes, percent).select("src", "dst"), texts, percent, width)

    found = connected_components(links.union(led).union(copies))
    return (sets.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_similar(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """The rows of ``docs`` without those linked, directly or not, to a document of smaller id."""
    dropped = materialize(similar_documents(docs, percent, width).where("component_id < doc_id")
                          .select("doc_id").distinct(), "jaccard")
    return join_keys(docs, dropped, "doc_id", "left_anti")
