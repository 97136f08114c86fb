"""Subscriber history, survival, quarantine reasons and score explanations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from churnwise.plans import model_monitoring
from churnwise.sources.tables import score_weights, subscribers


def test_explanations_against_the_weights(spark, sf_small):
    """Recompute every explained row's contributions in plain Python."""
    version = model_monitoring.DEFAULT_VERSION
    weights = {r["feature"]: r for r in score_weights(spark, sf_small).where(F.col("model_version") == version).collect()}
    scores = (model_monitoring.score_subscribers_with_weights(spark, sf_small)
              .where((F.col("model_version") == version) & (F.col("churn_probability") > 0.6)))
    expected = []
    chosen = {r["customerID"] for r in scores.collect()}
    probabilities = sorted((r["customerID"], round(r["churn_probability"], 9)) for r in scores.collect())
    for row in subscribers(spark, sf_small).where(F.col("customerID").isin(*chosen)).collect():
        z, terms = 0.0, []
        try:
            for name, w in weights.items():
                if name == "(intercept)":
                    z += w["coefficient"]
                    continue
                source = w["source_column"] or name
                if w["level"] is None:
                    term = w["coefficient"] * (float(row[source]) - w["center"]) / w["scale"]
                else:
                    term = w["coefficient"] * (row[source] == w["level"])
                z += term
                terms.append((-term, name))
        except (TypeError, ValueError):
            continue
        if z > 0.4054651081081644:  # the log-odds of 0.6
            expected += [(row["customerID"], i + 1, name, round(-t, 9))
                         for i, (t, name) in enumerate(sorted(t for t in terms if t[0] < 0)[:3])]
    got = model_monitoring.explain_high_risk(spark, sf_small)
    assert expected and sorted((r[0], r["rank"], r["feature"], round(r["contribution"], 9)) for r in got.collect()) == sorted(expected)
    assert sorted((r[0], round(r[1], 9)) for r in got.where("rank = 1").collect()) == probabilities


def test_explanations_score_each_row_once_whatever_it_lacks(spark, tmp_path):
    # A model and subscribers made up for the test; one id comes twice, others lack values.
    spark.createDataFrame(
        [("m", "(intercept)", None, None, None, None, 1.0), ("m", "TotalCharges", None, None, 10.0, 2.0, 1.0),
         ("m", "tenure", None, None, 0.0, 1.0, -0.1), ("m", "b", "Contract", "Monthly", None, None, 0.5),
         ("m", "a", "Partner", "No", None, None, 0.5), ("m", "c", "Partner", "Yes", None, None, -0.5)],
        "model_version string, feature string, source_column string, level string, center double, scale double, "
        "coefficient double").write.parquet(f"{tmp_path}/score_weights.parquet")
    spark.createDataFrame(
        [("ties", 1, "12", "Monthly", "No"), ("ties", 1, "12", "Monthly", "No"), ("no texts", 1, " 14 ", None, None),
         ("nothing raises it", 1, "10", "Yearly", "Yes"), ("no number", 1, "n/a", "Monthly", "No"),
         ("no tenure", None, "12", "Monthly", "No"), ("low", 90, "12", "Monthly", "No")],
        "customerID string, tenure long, TotalCharges string, Contract string, Partner string"
    ).write.parquet(f"{tmp_path}/subscribers.parquet")
    found = model_monitoring.explain_high_risk(spark, str(tmp_path), "m", risk=0.5)
    assert sorted((r[0], r["rank"], r["feature"], r["contribution"]) for r in found.collect()) == [
        ("no texts", 1, "TotalCharges", 2.0), *[("ties", 1, "TotalCharges", 1.0)] * 2, *[("ties", 2, "a", 0.5)] * 2,
        *[("ties", 3, "b", 0.5)] * 2]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("RLIKE") == 1 and "lambda" not in plan
