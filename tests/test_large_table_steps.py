"""Steps whose time or memory must not grow faster than the table."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from churnwise.operators import logistic as LR
from churnwise.operators.cleaning import drop_duplicate_rows
from churnwise.operators.quantiles import _in_brackets, exact_quantiles
from churnwise.operators.skew import hot_keys
from churnwise.plans.subscriber_reports import split_quarantine
from churnwise.session import materialize, temporary_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_l1_step_is_optimal_when_levels_add_up_over_many_rows():
    rng = np.random.default_rng(5)
    x = np.column_stack([np.ones(600), rng.normal(size=600), np.eye(3)[rng.integers(3, size=600)],
                         np.eye(4)[rng.integers(4, size=600)]])
    # The sums of a table with 300 million rows.
    h = 5e5 * x.T @ (x * rng.uniform(0.05, 0.25, 600)[:, None])
    lam = np.ones(x.shape[1])
    for _ in range(20):
        theta = rng.normal(size=x.shape[1])
        g = h @ rng.normal(size=x.shape[1]) * 1e-3
        u = theta + LR._l1_direction(theta, g, h, lam)
        slope = g + h @ (u - theta)
        assert np.all(np.abs(slope + np.sign(u))[u != 0] < 1e-5)
        assert np.all(np.abs(slope[u == 0]) <= 1 + 1e-5)


def test_fit_ends_when_steps_are_only_rounding(monkeypatch):
    rng, passes = np.random.default_rng(6), []

    def sums(design, tasks, thetas, *_):
        passes.append(len(thetas))
        away = thetas[0] - 0.25
        return {0: (1e8 + 0.5 * away @ away, away + rng.normal(size=2) * 1e-8, np.eye(2), 1)}

    monkeypatch.setattr(LR, "_evaluate", sums)
    task = LR.LogisticTask("m", penalize_intercept=True)
    LR.fit_logistic_tasks(pd.DataFrame(columns=["y", "n0"]), (1, []), [task], max_iter=50)
    assert task.done and len(passes) < 5
    assert task.theta == pytest.approx([0.125, 0.125], abs=1e-6)


def test_models_of_all_folds_share_an_expanded_batch(monkeypatch):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"y": rng.integers(2, size=90), "fold": rng.integers(3, size=90), "n0": rng.normal(5, 2, 90),
                        "c0": rng.integers(-1, 2, size=90)})
    thetas = rng.normal(size=(4, 4))
    expanded, build = [], LR._dense_rows
    monkeypatch.setattr(LR, "_dense_rows", lambda *a: lambda batch: expanded.append(1) or build(*a)(batch))
    payload = [(m, thetas[m], holdout, 0.7, 1.8) for m, holdout in enumerate((0, 1, 2, None))]
    (out,) = LR._partial_stats(payload, np.array([5.0]), np.array([2.0]), [2], True)(iter([pdf]))
    assert len(expanded) == 1
    for m, holdout in enumerate((0, 1, 2, None)):
        rows = pdf[pdf["fold"] != holdout]
        x = np.column_stack([np.ones(len(rows)), (rows["n0"] - 5) / 2, rows["c0"] == 0, rows["c0"] == 1]).astype(float)
        y, z = rows["y"].to_numpy(), x @ thetas[m]
        p, w = 1 / (1 + np.exp(-z)), np.where(y == 1, 1.8, 0.7)
        want = [np.sum(w * (np.logaddexp(0, z) - y * z)), len(rows), *(x.T @ (w * (p - y))),
                *((x * (w * p * (1 - p))[:, None]).T @ x).ravel()]
        assert out["sums"][m] == pytest.approx(want, abs=1e-9)


@pytest.mark.parametrize("find", [drop_duplicate_rows])
def test_rows_are_grouped_only_after_equal_ones_are_together(spark, find):
    rows = spark.createDataFrame([(1, None, 0.0), (1, None, -0.0), (2, "a", None), (2, "A", None)], "a int, b string, c double")
    found = find(rows)
    below = _plan(found).split("Exchange hashpartitioning")
    assert len(below) == 2 and "HashAggregate" not in below[1]
    assert found.count() == (3 if find is drop_duplicate_rows else 1)


def test_quarantine_and_clean_rows_are_tables_of_their_own(spark, tmp_path):
    rows = spark.createDataFrame([(1, "x"), (2, None), (3, "x"), (3, "x")], "a int, b string")
    clean, quarantine = split_quarantine(spark, rows, F.when(F.col("b").isNull(), "b"), f"{tmp_path}/run")
    assert sorted(map(tuple, clean.collect())) == [(1, "x"), (3, "x"), (3, "x")]
    assert list(map(tuple, quarantine.collect())) == [(2, None, "b")]
    assert spark.read.parquet(f"{tmp_path}/run/clean").columns == ["a", "b"]
    assert spark.read.parquet(f"{tmp_path}/run/quarantine").count() == 1


def test_quantiles_rank_values_in_the_pass_that_counts_them(spark, tmp_path):
    rows = [("a", v) for v in [3.0, 1.0, 1.0, None, float("nan"), 9.0, -0.0, 0.0]] + [(None, 5.0), (None, 7.0), ("b", None)]
    spark.createDataFrame(rows, "g string, v double").write.parquet(f"{tmp_path}/rows")
    stored = spark.read.parquet(f"{tmp_path}/rows")
    found = {(r["g"], r["q"]): (r["value"], r["n"]) for r in exact_quantiles(stored, "v", [0.0, 0.3, 0.75, 1.0], ["g"]).collect()}
    values = {"a": [3.0, 1.0, 1.0, 9.0, 0.0, 0.0], None: [5.0, 7.0]}
    assert found == {(g, q): (pytest.approx(np.quantile(v, q)), len(v)) for g, v in values.items() for q in (0.0, 0.3, 0.75, 1.0)}
    bracket = {"_gid": 0, "_qi": 0, "_k0": 3, "_k1": 4, "_lo": 1.0, "_hi": 6.0}
    one = _in_brackets(stored.where("v is not null and not isnan(v)")
                       .select(F.col("v").alias("_v"), *[F.lit(v).alias(c) for c, v in bracket.items()]))
    assert _plan(one).count("FileScan") == 1
    assert one.select("_below", "_inside", "_v0", "_v1").collect() == [(2, 4, 1.0, 3.0)]


def test_null_is_no_hot_key(spark):
    ids = spark.range(20_000).select(F.when(F.col("id") % 4 == 0, "x").when(F.col("id") % 4 > 1, F.col("id").cast("string")).alias("k"))
    assert hot_keys(ids, "k") == ["x"]


def test_temporary_tables_are_removed_and_lasting_ones_stay(spark):
    before = materialize(spark.range(2), "kept")
    with temporary_tables(spark):
        passing = materialize(spark.range(3), "passing")
        lasting = materialize(passing.where("id > 0"), "passing", lasting=True)
        (folder,) = {f.rpartition("/")[0] for f in passing.inputFiles()}
    assert lasting.count() == 2 and before.count() == 2
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    assert not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    assert materialize(spark.range(4), "kept").count() == 4
