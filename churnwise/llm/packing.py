"""Pack documents into training sequences of a fixed length, with certified bin counts.

Documents become token ids and an end mark. Longer ones than a sequence are cut into
full pieces, which are sequences of their own; all other pieces are dealt to partitions
and packed there by best-fit decreasing. Dual-feasible functions give a lower bound on
the sequences that a partition's pieces need. A partition that meets its bound is
certified: no packing of it is shorter. The others have a gap; they exchange the pieces
of their sequences with free room and pack these again, as long as that saves sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import read_texts
from churnwise.llm.tokens import encoder, read_vocabulary, token_ids
from churnwise.session import materialize

#: Pieces packed together in one task.
PARTITION_PIECES = 50_000
#: Dual-feasible functions of this order and below are tried.
BOUND_ORDERS = 24

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PACKED = _PIECES + ", part long, sequence long, offset long, free long, gap long"


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; only the first may be shorter than ``capacity``."""
    if length <= capacity:
        return [(0, length)]
    first = length % capacity
    return [(0, first)] * bool(first) + [(start, capacity) for start in range(first, length, capacity)]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of all documents, with the CRC-32 of their little-endian ids."""
    ranks = read_vocabulary(vocabulary)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(ranks)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(encoding, text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                rows += [(doc_id, k, start, n, crc32(ids[start:start + n]))
                         for k, (start, n) in enumerate(cut(len(ids), capacity))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                ["doc_id", "piece", "start", "length", "ids_crc32"]) if rows else batch.slice(0, 0)

    return read_texts(docs).mapInArrow(pieces, _PIECES)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each length, and the free room of each bin."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, free = 0, []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:  # the lowest bit is the least room that fits
            room = length + (fitting & -fitting).bit_length() - 1
            one = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, one = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = one, capacity - room
        free[one] = room - length
        if free[one]:
            with_room[free[one]].append(one)
            rooms |= 1 << free[one]
    return bins, offsets, np.array(free, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Bins that any packing needs, by the best of two families of dual-feasible functions."""
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    sizes = np.arange(capacity + 1)
    best = 0
    for least in range(1, capacity // 2 + 1):  # lengths under ``least`` count nothing, their complements count whole
        whole = counts[capacity - least + 1:].sum()
        between = (counts * sizes)[least:capacity - least + 1].sum()
        best = max(best, int(whole - (-between // capacity)))
    for k in range(1, BOUND_ORDERS + 1):  # lengths rounded to k-ths of a bin
        scaled = (k + 1) * sizes
        value = np.where(scaled % capacity == 0, k * sizes, capacity * (scaled // capacity))
        best = max(best, int(-(-(counts * value).sum() // (k * capacity))))
    return best


def _pack(pieces: DataFrame, capacity: int, seed: int) -> DataFrame:
    """Deal pieces to partitions by hash and pack each by best-fit decreasing."""
    parts = -(-pieces.count() // PARTITION_PIECES) or 1

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "start"], kind="stable")
        lengths = rows["length"].to_numpy()
        bins, offsets, free = best_fit_decreasing(lengths, capacity)
        return rows.assign(sequence=bins, offset=offsets, free=free[bins],
                           gap=len(free) - lower_bound(lengths, capacity))

    dealt = pieces.withColumn("part", seed * F.lit(1 << 28) + F.pmod(F.xxhash64("doc_id", "piece", F.lit(seed)), F.lit(parts)))
    return materialize(dealt.groupBy("part").applyInPandas(pack, _PACKED), "packing")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2,
                   exchanges: int = 2) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``. Null text counts as empty and still takes its end mark. Repeated rows and
    rows without an id are packed like any other; other columns are ignored, and an empty
    table gives an empty result. ``vocabulary`` is the path of a rank file.
    """
    pieces = materialize(token_pieces(docs, vocabulary, capacity, end_id), "packing")
    columns = pieces.columns
    full = pieces.where(F.col("length") == capacity)
    packed = _pack(pieces.where(F.col("length") < capacity), capacity, 0)
    for seed in range(1, exchanges + 1):
        gaps = packed.where("gap > 0 and free > 0")
        open_now = gaps.select("part", "sequence").distinct()
        before = open_now.agg(F.count("*").alias("n"), F.countDistinct("part").alias("parts")).first()
        if before["parts"] < 2:
            break
        again = _pack(gaps.select(columns), capacity, seed)
        if again.select("part", "sequence").distinct().count() >= before["n"]:
            break
        packed = packed.where("not (gap > 0 and free > 0)").union(again)
    return (packed.select(*columns, (F.col("part") * F.lit(1 << 24) + F.col("sequence")).alias("sequence_id"), "offset")
            .union(full.select(*columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
                               F.lit(0).cast("long").alias("offset"))))
