"""An interpolated modified Kneser-Ney model of word pairs, counted in Spark, that scores texts.

Spark counts every word and every pair of neighbouring words of all training texts. The
counts are stored in the shared work folder as arrays sorted by hash, cut into shards by the
hash's leading bits. Workers map these files into memory and look words up by binary search,
so no worker loads the model and it may be larger than any machine's memory.

A word w after v has the probability

    (c(v w) - D) / c(v)  +  mass(v) / c(v) * p(w),

where the discount D depends on whether the pair was seen once, twice or more often, mass(v)
is what the discounts took from all pairs that begin with v, and p(w) is the same rule one
level down: over the number of different words that w follows, with a uniform share for words
never seen.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import read_texts
from churnwise.llm.words import chunks, mix, word_hashes
from churnwise.session import fresh_dir

#: Hashes of the end of a text, which is a word of its own, and of what precedes the first word.
END, START = (mix(np.full(1, n, np.uint64))[0] for n in (1, 2))
#: Words whose counts a task adds up before they are shuffled.
COUNTED_TOGETHER = 1 << 21
#: A shard is aimed at so many bytes of training text.
SHARD_BYTES = 1 << 24

_COUNTS = "kind string, shard int, keys binary, total binary, mass binary"
_STORED = "kind string, entries long, total double, once long, twice long, thrice long, four_times long"
_HALF = np.uint64(32)


class Model(NamedTuple):
    """Where the arrays lie and the few figures that hold for all of them."""

    folder: str
    shard_bits: int
    words: int
    distinct_words: int
    preceded: float
    discounts: tuple[float, float, float]
    preceding_discounts: tuple[float, float, float]
    new_word_share: float


def local_folder(url: str) -> str:
    """The path by which workers can map files of the shared work folder."""
    parts = urlsplit(url)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"arrays can only be mapped from a mounted folder, not from {url}: "
                         "let spark.checkpoint.dir name a folder that every worker has mounted")
    return parts.path


def read_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of some texts with an end after each text, the word before each, and the text each is in."""
    hashes, text = word_hashes(data, offsets)
    texts = len(offsets) - 1
    ends = np.cumsum(np.bincount(text, minlength=texts) + 1) - 1
    words = np.full(len(hashes) + texts, END)
    words[np.arange(len(hashes)) + text] = hashes
    before = np.concatenate([np.full(1, START), words[:-1]])
    before[ends[:-1] + 1] = START
    return words, before, np.repeat(np.arange(texts), np.diff(ends, prepend=-1))


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One number for each pair: the leading halves of both hashes, with the first word's on top."""
    return (before >> _HALF << _HALF) | (words >> _HALF)


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))
    return keys[first], *[np.add.reduceat(v[order], first) if len(first) else v for v in values]


def _packed(kind: str, bits: int, keys: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    """One row per shard with its keys and their values as arrays, which take less to shuffle than a row per key."""
    shard = mix(keys) >> np.uint64(64 - bits)
    order = np.argsort(shard, kind="stable")
    numbers, first = np.unique(shard[order], return_index=True)
    pack = lambda column: pa.array([part.tobytes() for part in np.split(column[order], first[1:])][:len(first)], pa.binary())
    total, *mass = [pack(v.astype(float)) for v in values]
    return pa.RecordBatch.from_pydict({
        "kind": pa.array([kind] * len(first), pa.string()), "shard": numbers.astype(np.int32), "keys": pack(keys),
        "total": total, "mass": mass[0] if mass else pa.nulls(len(first), pa.binary())})


def _count(bits: int):
    """Words and pairs of the texts in a task, added up over many texts at a time."""
    def flush(words: list, pairs: list) -> Iterator[pa.RecordBatch]:
        for kind, found in (("words", words), ("pairs", pairs)):
            if found:
                yield _packed(kind, bits, *np.unique(np.concatenate(found), return_counts=True))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, held = [], [], 0
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column("text")):
                now, before, _ = read_words(data, offsets)
                words.append(now)
                pairs.append(pair_keys(before, now))
                held += len(now)
                if held >= COUNTED_TOGETHER:
                    yield from flush(words, pairs)
                    words, pairs, held = [], [], 0
        yield from flush(words, pairs)
    return count


def _store(folder: str):
    """Write one shard's arrays, under a name of their own until they are whole, and return its figures."""
    def store(group: pa.Table) -> pa.Table:
        kind, shard = group["kind"][0].as_py(), group["shard"][0].as_py()
        values = ("total", "mass") if kind == "firsts" else ("total",)
        keys, total, *mass = _summed(*[np.frombuffer(b"".join(group[c].to_pylist()), dtype) for c, dtype in
                                       zip(("keys", *values), (np.uint64, float, float))])
        os.makedirs(folder, exist_ok=True)
        total = total.astype(np.float32) if kind == "pairs" else total
        for name, array in zip(("keys", *values), (keys, total, *mass)):
            path = os.path.join(folder, f"{kind}-{shard}-{name}.npy")
            with open(f"{path}.{os.getpid()}-{os.urandom(4).hex()}", "wb") as file:
                np.save(file, array)
            os.replace(file.name, path)
        return pa.Table.from_pylist([{"kind": kind, "entries": len(keys), "total": total.sum(dtype=float), **{
            name: int((total == n).sum()) for n, name in enumerate(("once", "twice", "thrice", "four_times"), 1)}}])
    return store


class Arrays:
    """One kind of stored counts, mapped shard by shard when first needed."""

    def __init__(self, model: Model, kind: str, *values: str):
        self.model, self.kind, self.values, self.shards = model, kind, values, {}

    def shard(self, number: int) -> list[np.ndarray] | None:
        if number not in self.shards:
            paths = [os.path.join(self.model.folder, f"{self.kind}-{number}-{v}.npy") for v in ("keys", *self.values)]
            self.shards[number] = [np.load(p, mmap_mode="r") for p in paths] if os.path.exists(paths[0]) else None
        return self.shards[number]

    def find(self, keys: np.ndarray) -> list[np.ndarray]:
        """The stored values of each key, 0 where there is none."""
        shard = mix(keys) >> np.uint64(64 - self.model.shard_bits)
        order = np.lexsort((keys, shard))
        wanted, cuts = keys[order], np.searchsorted(shard[order], np.arange((1 << self.model.shard_bits) + 1))
        found = [np.zeros(len(keys)) for _ in self.values]
        for number in np.flatnonzero(np.diff(cuts)):
            arrays = self.shard(int(number))
            if arrays:
                own = slice(cuts[number], cuts[number + 1])
                place = np.minimum(np.searchsorted(arrays[0], wanted[own]), len(arrays[0]) - 1)
                there = arrays[0][place] == wanted[own]
                for values, stored in zip(found, arrays[1:]):
                    values[order[own]] = np.where(there, stored[place], 0)
        return found


def discounts(once: int, twice: int, thrice: int, four_times: int) -> tuple[float, float, float]:
    """What modified Kneser-Ney smoothing takes from counts of 1, 2 and more; half a count where too few are known."""
    if not (once and twice and thrice):
        return (0.5,) * 3
    y = once / (once + 2 * twice)
    found = 1 - 2 * y * twice / once, 2 - 3 * y * thrice / twice, 3 - 4 * y * four_times / thrice
    return tuple(float(min(max(d, 0.1), n)) for n, d in enumerate(found, 1))


def taken(count: np.ndarray, by: tuple[float, float, float]) -> np.ndarray:
    """The discount of each count."""
    return np.array([0.0, *by])[np.minimum(count, 3).astype(np.int64)]


def _pair_sides(model: Model):
    """From each shard of pairs: per first word its pairs' total and discounts, per second word how many it follows."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = Arrays(model, "pairs", "total")
        for number in (n for batch in batches for n in batch.column(0).to_pylist()):
            if pairs.shard(number):
                keys, total = map(np.asarray, pairs.shards.pop(number))
                yield _packed("firsts", model.shard_bits, *_summed(keys >> _HALF, total.astype(float), taken(total, model.discounts)))
                yield _packed("seconds", model.shard_bits, *np.unique(keys & np.uint64(0xFFFFFFFF), return_counts=True))
    return read


def fit(docs: DataFrame, training: Column) -> Model:
    """Count the texts of the rows where ``training`` holds and store the model in the shared work folder.

    Null text counts as empty. All rows count, those without an id or with a repeated one too.
    """
    spark = docs.sparkSession
    chosen = docs.where(training)
    size = chosen.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    bits = max(1, int(np.ceil(np.log2(size / SHARD_BYTES + 1))))
    folder = fresh_dir(spark, "language-model")
    path = local_folder(folder)

    def stored(counts: DataFrame) -> dict:
        shards = counts.repartition(2 << bits, "kind", "shard")
        figures = shards.groupBy("kind", "shard").applyInArrow(_store(path), _STORED)
        return {r[0]: r[1:] for r in figures.groupBy("kind").agg(*[F.sum(c) for c in (
            "entries", "total", "once", "twice", "thrice", "four_times")]).collect()}

    counted = stored(read_texts(chosen).mapInArrow(_count(bits), _COUNTS))
    words, pairs = (counted.get(kind, (0,) * 6) for kind in ("words", "pairs"))
    model = Model(path, bits, int(words[1]), words[0], 0, discounts(*pairs[2:]), (0.5,) * 3, 1)
    shards = spark.range(0, 1 << bits, 1, 1 << bits)
    entries, preceded, *times = stored(shards.mapInArrow(_pair_sides(model), _COUNTS)).get("seconds", (0,) * 6)
    if not entries:
        return model
    by = discounts(*times)
    share = (by[0] * times[0] + by[1] * times[1] + by[2] * (entries - times[0] - times[1])) / preceded
    return model._replace(preceded=preceded, preceding_discounts=by, new_word_share=share)


def _score(model: Model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pairs = Arrays(model, "words", "total"), Arrays(model, "pairs", "total")
        firsts, seconds = Arrays(model, "firsts", "total", "mass"), Arrays(model, "seconds", "total")
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column("text")):
                words, before, text = read_words(data, offsets)
                distinct, of_word = np.unique(words, return_inverse=True)
                count = known.find(distinct)[0]
                follows = seconds.find(distinct >> _HALF)[0]
                single = ((follows - taken(follows, model.preceding_discounts)) / max(model.preceded, 1)
                          + model.new_word_share / (model.distinct_words + 1))[of_word]
                earlier, of_earlier = np.unique(before >> _HALF, return_inverse=True)
                total, mass = (values[of_earlier] for values in firsts.find(earlier))
                seen = pairs.find(pair_keys(before, words))[0]
                chance = np.where(total > 0, (seen - taken(seen, model.discounts) + mass * single) / np.maximum(total, 1), single)
                base = np.log10((count + 0.5) / (model.words + 0.5 * (model.distinct_words + 1)))[of_word]
                sums = [np.bincount(text, v, end - first) for v in (np.ones(len(text)), (count > 0)[of_word], base, np.log10(chance))]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(first, end - first) for c in ("doc_id", "held_out")],
                     *[pa.array(s.astype(np.int64)) for s in sums[:2]], pa.array(np.full(end - first, model.words)),
                     *[pa.array(s) for s in sums[2:]]],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return score


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Fit the model on the rows of ``docs`` that are not ``held_out`` and score every row.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Words
    are runs of anything but ASCII white space, A-Z lower-cased, and each text ends with one
    more token. ``score`` is the log10 probability of the text; perplexity is
    ``10 ** (-score / n_tokens)``. ``base_score`` is that of single words with half a count
    added to each, ``n_known`` how many tokens training texts hold, ``train_tokens`` how many
    those have.

    Null text counts as empty. A null ``held_out`` counts as false, so rows without an id are
    trained on. Each row is scored by itself, with a repeated id or not. Other columns are
    ignored; an empty table gives an empty result.
    """
    left_out = F.coalesce(held_out, F.lit(False))
    model = fit(docs, ~left_out)
    texts = read_texts(docs.select("doc_id", "text", left_out.alias("held_out")), "held_out")
    return texts.withColumn("held_out", F.col("held_out").cast("boolean")).mapInArrow(
        _score(model), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                       "base_score double, score double")
