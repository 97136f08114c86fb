"""Operators checked against plain Spark or NumPy on inputs built here, odd rows included."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest

from churnwise.operators.quantiles import exact_quantiles
from churnwise.operators.skew import hot_keys, join_splitting_hot_keys
from churnwise.operators.features import learn_levels
from churnwise.sources.versioned import publish, read_current


def _rows(result):
    return sorted((tuple(r) for r in result.collect()), key=str)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_join_equals_plain_join(spark, how):
    # Key 'HOT' holds 40% of the rows, as a placeholder id might; one key is null.
    big = [("HOT", i) for i in range(4000)] + [(f"k{i % 500}", i) for i in range(6000)] + [(None, -1)]
    other = [("HOT", "h")] + [(f"k{i}", f"v{i}") for i in range(0, 500, 2)]
    b = spark.createDataFrame(big, "id string, n long")
    o = spark.createDataFrame(other, "id string, tag string")
    assert "HOT" in hot_keys(b, "id", fraction=0.2)
    assert _rows(join_splitting_hot_keys(b, o, "id", how)) == _rows(b.join(o, "id", how))


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_exact_quantiles_match_numpy_with_ties(spark, seed):
    rng = np.random.default_rng(seed)
    groups = rng.integers(0, 4, 3000)
    values = np.where(groups == 0, 5.0, np.round(rng.normal(50, 20, 3000), 1))
    values[:7] = np.nan
    df = spark.createDataFrame([(int(g), None if np.isnan(v) else float(v)) for g, v in zip(groups, values)],
                               "g long, v double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, "v", qs, by=["g"]).collect()}
    for g in range(4):
        v = values[(groups == g) & ~np.isnan(values)]
        for q in qs:
            assert got[(g, q)] == pytest.approx(np.quantile(v, q), abs=1e-9)


def test_publish_versions_and_skip_uncommitted_folder(spark):
    root = tempfile.mkdtemp(prefix="table-")
    assert publish(spark.range(3), root) == 1
    assert publish(spark.range(5), root) == 2
    # A write that stopped with some of its files in place has no commit record.
    spark.range(2).write.parquet(os.path.join(root, "version=3-stopped"))
    assert read_current(spark, root).count() == 5
    assert publish(spark.range(7), root) == 3
    assert read_current(spark, root).count() == 7


def test_every_level_is_learned(spark):
    rows = spark.range(1001).selectExpr("if(id < 1000, 'a' || id, null) x", "if(id < 1000, 'b' || id, null) y")
    levels = learn_levels(rows, ["x", "y"])
    assert [len(levels[c]) for c in ("x", "y")] == [1001, 1001]
