"""Workflows without a fixed answer, checked against their parts and brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnwise.plans import charge_distributions as CD
from churnwise.plans import preparation as PR
from churnwise.plans import subscriber_reports as SR
from churnwise.plans import tuned_model as TM
from churnwise.sources.tables import subscribers


def test_explore_churn_sections_agree_with_their_jobs(spark, sf_small):
    report = PR.explore_churn(spark, sf_small).collect()
    shares = {r["level"]: r["customers"] for r in report if r["section"] == "churn_share"}
    assert shares == {r["Churn"]: r["customers"] for r in SR.churn_rate_overall(spark, sf_small).collect()}
    hist = [r for r in report if r["section"] == "tenure_histogram"]
    counts = {r["Churn"]: r["n"] for r in subscribers(spark, sf_small)
              .where(F.col("Churn").isin("Yes", "No") & F.col("tenure").isNotNull())
              .groupBy("Churn").agg(F.count("*").alias("n")).collect()}
    for cls, n in counts.items():
        assert sum(r["customers"] for r in hist if r["Churn"] == cls) == n


def test_charge_distributions_sections_agree_with_their_jobs(spark, sf_small):
    report = CD.charge_distributions(spark, sf_small).collect()
    box = {(r["Churn"], r["item"]): r["value"] for r in report if r["section"] == "box"}
    for r in CD.monthly_charge_box_stats(spark, sf_small).collect():
        assert box[(r["Churn"], "median")] == pytest.approx(r["median"])
    grid = [r for r in report if r["section"] == "pair_grid"]
    assert sum(r["value"] for r in grid) == sum(r["customers"] for r in CD.pair_grid_counts(spark, sf_small).collect())


def test_tuning_metrics_are_consistent(spark, sf_small):
    m = {r["metric"]: r["value"] for r in TM.tune_and_evaluate(spark, sf_small).collect()}
    assert set(m) == {"accuracy", "precision", "recall", "f1", "roc_auc", "best_c", "best_is_l1"}
    p, r = m["precision"], m["recall"]
    assert m["f1"] == pytest.approx(2 * p * r / (p + r))
    assert m["best_c"] in (0.1, 1.0) and m["best_is_l1"] in (0.0, 1.0)
    assert 0.5 < m["roc_auc"] <= 1.0


def test_segmentation_quality_report(spark, tmp_path):
    """Counted by hand on six made-up rows: one repeat, one row without a contract."""
    from churnwise.plans.segmentation import run_segmentation
    from churnwise.schema import SUBSCRIBER_COLUMNS
    base = {c: "x" for c in SUBSCRIBER_COLUMNS} | {"SeniorCitizen": 0, "tenure": 5, "MonthlyCharges": 20.0,
                                                   "TotalCharges": "100", "Contract": "One year", "Churn": "No"}
    rows = [base, base | {"TotalCharges": " 100"}, base | {"customerID": "b", "Churn": "YES"}, base | {"customerID": "c", "Churn": "yes"},
            base | {"customerID": "d", "Contract": None}, base | {"customerID": "e", "gender": None}]
    types = {"SeniorCitizen": "long", "tenure": "long", "MonthlyCharges": "double"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in SUBSCRIBER_COLUMNS)
    spark.createDataFrame([tuple(r[c] for c in SUBSCRIBER_COLUMNS) for r in rows], schema).write.parquet(f"{tmp_path}/subscribers.parquet")
    tables = run_segmentation(spark, str(tmp_path))
    found = {(r.section, r["item"]): r.value for r in tables["quality"].collect()}
    assert len(found) == 3 + 2 * 21 + 2
    assert {k: v for k, v in found.items() if v and k[0] != "shape"} == {
        ("duplicates_removed", "rows"): 1, ("missing_before", "Contract"): 1, ("missing_before", "gender"): 1,
        ("missing_after", "gender"): 1, ("churn_label", "no"): 2, ("churn_label", "yes"): 2}
    assert (found["shape", "rows"], found["shape", "columns"]) == (6, 21)
    assert [tuple(r) for r in tables["segment_shares"].where("no > 0").collect()] == [("0-1 yr", "one year", 0.5, 0.5, 0.0)]


def test_tuned_reports_share_one_search(spark, sf_small, tmp_path, monkeypatch):
    path = f"{tmp_path}/subscribers.parquet"
    rows = spark.read.parquet(f"{sf_small}/subscribers.parquet")
    rows.write.parquet(path)
    searches = []
    search = TM.grid_search
    monkeypatch.setattr(TM, "grid_search", lambda rows: searches.append(1) or search(rows))
    cells = {(r.actual, r.predicted): r.rows for r in TM.tuned_confusion_matrix(spark, str(tmp_path)).collect()}
    report = TM.tuned_classification_report(spark, str(tmp_path)).collect()
    curve = TM.tuning_curves(spark, str(tmp_path)).collect()
    assert len(searches) == 1 and report and curve
    # The reports tell of the same held-out rows as a NumPy count over the stored scores.
    scores = TM.run_table(spark, str(tmp_path), "test_scores").toPandas()
    y, pred = scores["y"].to_numpy(), scores["pred"].to_numpy()
    assert {k: v for k, v in cells.items() if v} == {
        (a, b): int(((y == a) & (pred == b)).sum()) for a in (0, 1) for b in (0, 1) if ((y == a) & (pred == b)).any()}
    metrics = {r.metric: r.value for r in TM.run_table(spark, str(tmp_path), "metrics").collect()}
    assert abs(metrics["accuracy"] - (y == pred).mean()) < 1e-12
    assert abs(metrics["recall"] - pred[y == 1].mean()) < 1e-12
    higher = (scores["p"].to_numpy()[y == 1][:, None] - scores["p"].to_numpy()[y == 0])
    assert abs(metrics["roc_auc"] - ((higher > 0).mean() + (higher == 0).mean() / 2)) < 1e-9
    # New rows are another input, so they get a run of their own.
    before = TM.run_root(spark, str(tmp_path))
    rows.limit(5).write.mode("append").parquet(path)
    assert TM.run_root(spark, str(tmp_path)) != before
