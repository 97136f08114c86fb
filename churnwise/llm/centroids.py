"""Exact k-means over integer vectors, with distances looked up in subvector dictionaries.

The vectors are stored once in groups of rows. Each group is encoded without loss: its
dimensions are cut into blocks, and each block keeps a dictionary of its distinct subvectors
and one code per vector. A round computes the distance of every dictionary entry to every
centroid once and adds up, for each vector, the partial distances of its codes. Neighbouring
blocks are merged as long as vectors share their joint subvectors, so that copies and vectors
with few distinct values need few look-ups.

Everything is a whole number, so sums do not depend on their order and reruns agree. Only
one row per centroid and dimension reaches the driver in a round.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.session import materialize

#: Vectors encoded together.
GROUP_ROWS = 8192
#: Blocks are merged while their joint dictionary has at most one entry for so many vectors.
VECTORS_PER_ENTRY = 4
#: Whole numbers below this size have squared distances that fit 64 bits.
LARGEST = 1 << 27

Block = tuple[np.ndarray, np.ndarray]

_ENCODED = "ids array<long>, codes array<binary>, entries array<binary>"


def merge_blocks(blocks: list[Block], rows: int) -> list[Block]:
    """Join neighbouring blocks of (codes, entries) whose joint subvectors are shared by enough vectors."""
    merged: list[Block] = []
    for codes, entries in blocks:
        if merged:
            own, own_entries = merged[-1]
            both, joint = np.unique(own * np.int64(len(entries)) + codes, return_inverse=True)
            if len(both) * VECTORS_PER_ENTRY <= rows:
                merged[-1] = joint, np.hstack([own_entries[both // len(entries)], entries[both % len(entries)]])
                continue
        merged.append((codes, entries))
    return merged


def encode(vectors: np.ndarray) -> list[Block]:
    """Blocks of dimensions, left to right: a code for each vector and the distinct subvectors."""
    blocks = [(codes, entries[:, None]) for entries, codes in
              (np.unique(column, return_inverse=True) for column in vectors.T)]
    return merge_blocks(blocks, len(vectors))


def nearest(blocks: list[Block], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the first of equally near ones) and its squared distance."""
    total, first = 0, 0
    for codes, entries in blocks:
        part = centroids[:, first:first + entries.shape[1]]
        total = total + ((entries[:, None, :] - part) ** 2).sum(2)[codes]
        first += entries.shape[1]
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(total)), cluster]


def cluster_sums(blocks: list[Block], cluster: np.ndarray, clusters: int) -> np.ndarray:
    """Componentwise sums of each cluster's vectors, from how often it has each dictionary entry."""
    return np.hstack([np.bincount(cluster * len(entries) + codes, minlength=clusters * len(entries))
                      .reshape(clusters, -1) @ entries for codes, entries in blocks])


def _encode_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, GROUP_ROWS):
            part = batch.slice(first, GROUP_ROWS)
            blocks = encode(part.column(1).flatten().to_numpy().reshape(part.num_rows, -1))
            yield pa.RecordBatch.from_pydict({
                "ids": pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                "codes": pa.array([[codes.astype(np.uint16).tobytes() for codes, _ in blocks]], pa.list_(pa.binary())),
                "entries": pa.array([[entries.tobytes() for _, entries in blocks]], pa.list_(pa.binary()))})


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[Block]]]:
    for batch in batches:
        for row in range(batch.num_rows):
            blocks = []
            for codes, entries in zip(batch.column(1)[row].values.to_pylist(), batch.column(2)[row].values.to_pylist()):
                codes, entries = np.frombuffer(codes, np.uint16), np.frombuffer(entries, np.int64)
                blocks.append((codes.astype(np.int64), entries.reshape(int(codes.max()) + 1, -1)))
            yield batch.column(0)[row].values, blocks


def _new_centroids(groups: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """One round: the floor of each cluster's mean; an empty cluster keeps its centroid."""
    clusters, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((clusters, size + 1), np.int64)
        for _, blocks in _groups(batches):
            cluster, _ = nearest(blocks, centroids)
            total[:, :size] += cluster_sums(blocks, cluster, clusters)
            total[:, size] += np.bincount(cluster, minlength=clusters)
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total.ravel()})

    sums = np.zeros((clusters, size + 1), object)
    for row in groups.mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        sums[divmod(row[0], size + 1)] = row[1]
    return np.array([[int(s) // int(row[-1]) for s in row[:-1]] if row[-1] else old.tolist()
                     for row, old in zip(sums, centroids)], np.int64)


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id, vector`` of the rows with ``size`` finite components, each scaled and rounded down."""
    component = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < float(LARGEST)))
    return vectors.where((F.size("embedding") == size) & usable).select(F.col("vec_id").cast("long"), component.alias("vector"))


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, size: int = 64,
                    scale: int = 256) -> DataFrame:
    """Return ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for each usable vector.

    Components are multiplied by ``scale`` and rounded down. The first centroids are the
    vectors whose ids come first by a seeded hash. Each round assigns every vector to the
    nearest centroid, the lowest number among equally near ones, and moves each centroid to
    the floor of its vectors' mean.

    Left out are null vectors and those with another number of components, or with a
    component that is null, not finite or so large that squared distances do not fit 64 bits
    (``LARGEST`` after scaling). Rows that repeat an id are clustered one by one; a null id
    counts as empty text in the hash. With fewer vectors than ``clusters`` each starts a
    cluster. Other columns are ignored, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    kept = whole_vectors(vectors, size, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "vector").limit(clusters).collect()
    if not first:
        return _with_inertia(spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.empty((0, size)))
    centroids = np.array([row["vector"] for row in first], np.int64)
    groups = materialize(kept.mapInArrow(_encode_groups, _ENCODED), "centroids")
    for _ in range(rounds):
        moved = _new_centroids(groups, centroids)
        if (moved == centroids).all():
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blocks in _groups(batches):
            cluster, distance = nearest(blocks, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    return _with_inertia(materialize(groups.mapInArrow(assign, "vec_id long, cluster int, distance long"), "centroids"),
                         centroids)


def _with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each cluster's figures, a table of one row per cluster."""
    spark: SparkSession = assigned.sparkSession
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [(k, inertia.get(k, 0), sum(inertia.values()), sha256(",".join(map(str, row)).encode()).hexdigest())
            for k, row in enumerate(centroids.tolist())]
    figures = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(figures), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
