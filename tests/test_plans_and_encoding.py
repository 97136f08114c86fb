"""Sketch quantiles, dummy encoding, cross-validated search and plan shapes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnwise.functions import coerce_number
from churnwise.operators import evaluation as E
from churnwise.plans import change_feed, model_monitoring, preparation, subscriber_reports
from churnwise.sources.tables import subscribers


def test_approx_quantiles_within_rank_error(spark, sf_odd):
    got = subscriber_reports.approx_charge_quantiles(spark, sf_odd).collect()
    subs = subscribers(spark, sf_odd).select(
        F.col("tenure").cast("double").alias("tenure"), "MonthlyCharges",
        coerce_number("TotalCharges").alias("TotalCharges")).toPandas()
    for r in got:
        v = subs[r["column_name"]].dropna().to_numpy()
        n = len(v)
        below, at_or_below = np.sum(v < r["value"]), np.sum(v <= r["value"])
        assert r["value"] in set(v)
        assert below <= r["q"] * n + 0.001 * n
        assert at_or_below >= r["q"] * n - 0.001 * n


def test_dummy_encode_matches_pandas(spark, sf_small):
    got = preparation.dummy_encode(spark, sf_small).toPandas()
    raw = subscribers(spark, sf_small).toPandas()
    raw["TotalCharges"] = pd.to_numeric(raw["TotalCharges"].str.strip(), errors="coerce")
    raw["TotalCharges"] = raw["TotalCharges"].fillna(raw["TotalCharges"].median())
    expected = pd.get_dummies(raw.drop(columns=["customerID"]), drop_first=True)
    # Names equal but for case get a numeric suffix, since Spark resolves names
    # case-insensitively and could not write both.
    renamed, seen = [], set()
    for name in expected.columns:
        new, k = name, 2
        while new.lower() in seen:
            new, k = f"{name}__{k}", k + 1
        seen.add(new.lower())
        renamed.append(new)
    assert list(got.columns) == renamed
    for c, e in zip(renamed, expected.columns):
        a, b = got[c].to_numpy(), expected[e].to_numpy()
        if expected[e].dtype == bool:
            assert (a.astype(bool) == b).all(), c
        else:
            assert np.allclose(a.astype(float), b.astype(float), equal_nan=True), c


def _numpy_fit(x, y, w, C):
    """Class-weighted L2 logistic fit with a penalised intercept, by Newton steps."""
    th = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1.0 / (1.0 + np.exp(-(x @ th)))
        g = C * (x.T @ (w * (p - y))) + th
        h = C * ((x * (w * p * (1 - p))[:, None]).T @ x) + np.eye(x.shape[1])
        th = th - np.linalg.solve(h, g)
    return th


def _auc(y, s):
    pos, neg = s[y == 1], s[y == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    subscriber_reports.segment_ltv, subscriber_reports.churn_by_contract, subscriber_reports.demographic_counts,
    change_feed.merge_subscriber_changes, change_feed.monthly_churn_trend, model_monitoring.roc_auc,
    model_monitoring.latest_scores, model_monitoring.score_subscribers_with_weights,
], ids=lambda j: j.__name__)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(subscriber_reports.churn_by_contract(spark, sf_small))
    assert "ReadSchema: struct<Contract:string,Churn:string>" in plan
    assert "PushedFilters: [IsNotNull(Contract), IsNotNull(Churn)]" in plan


def test_auc_ranking_is_split_into_buckets(spark):
    # Scores spread over [0, 1]: ranking windows partition by (group, bucket), not by group alone.
    df = spark.range(2000).select((F.col("id") % 2).alias("label"), (F.rand(1)).alias("score"))
    plan = _plan(E.roc_auc(df, "label", "score"))
    assert "_bkt" in plan
