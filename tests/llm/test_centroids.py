"""Clusters against plain k-means in Python integers, on small made-up vectors."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from churnwise.llm import centroids

VECTOR = "vec_id long, embedding array<float>, cluster string"


def expected(rows, clusters, rounds, size):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = lambda r: (sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1])
    centres = [v for _, v in sorted(kept, key=order)[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[near(v)[1]].append(v)
        centres = [[sum(x) // len(x) for x in zip(*members[k])] if members[k] else c for k, c in enumerate(centres)]
    found = [(i, *near(v)) for i, v in kept]
    total = [sum(d for _, d, k in found if k == c) for c in range(len(centres))]
    digest = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted(((i is not None, i or 0), k, d, total[k], sum(total), digest[k]) for i, d, k in found)


@pytest.mark.parametrize("levels", [3, 1000])
def test_clusters_equal_plain_k_means(spark, levels):
    rng = random.Random(levels)
    rows = [(i, [rng.randrange(-levels, levels) / 128 for _ in range(6)]) for i in range(500)]
    rows += [(1000 + i, rows[7][1]) for i in range(300)]
    rows += [(1, rows[1][1]), (1, rows[1][1]), (None, rows[2][1]), (2000, None), (2001, []), (2002, [1.0] * 5),
             (2003, [1.0] * 5 + [None]), (2004, [1.0] * 5 + [math.nan]), (2005, [1.0] * 5 + [math.inf])]
    found = centroids.cluster_vectors(spark.createDataFrame([(*r, "x") for r in rows], VECTOR), clusters=9, rounds=4, size=6)
    assert sorted(((r[0] is not None, r[0] or 0), *r[1:]) for r in found.collect()) == expected(rows, 9, 4, 6)


def test_few_and_no_vectors(spark):
    rows = [(1, [0.5, 0.25], "x"), (2, [0.5, 0.25], "x"), (3, [-1.0, 2.0], "x")]
    docs = spark.createDataFrame(rows, VECTOR)
    assert sorted((r.vec_id, r.distance) for r in centroids.cluster_vectors(docs, size=2).collect()) == [(1, 0), (2, 0), (3, 0)]
    assert centroids.cluster_vectors(docs.limit(0), size=2).count() == 0


def test_blocks_keep_every_vector():
    rng = np.random.default_rng(3)
    vectors = np.hstack([rng.integers(-3, 3, (900, 5)), rng.integers(-10**6, 10**6, (900, 3))])
    blocks = centroids.encode(vectors)
    assert len(blocks) < vectors.shape[1]
    assert (np.hstack([entries[codes] for codes, entries in blocks]) == vectors).all()
