"""Model fitting, sampling, evaluation and features, checked against NumPy and brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import evaluation as E
from churnwise.operators.ranking import running_totals, unit_interval_bucket
from churnwise.plans import tuned_model as TM
from churnwise.sources.tables import subscribers


def _design(pdf, numeric, categorical, null_level, centers=None, scales=None):
    cols, names = [], []
    for c in numeric:
        x = pdf[c].astype(float)
        m = x.mean() if centers is None else centers[c]
        s = x.std(ddof=0) if scales is None else scales[c]
        cols.append((x - m) / (s if s > 0 else 1.0))
        names.append(c)
    for c in categorical:
        v = pdf[c].astype(object).where(pdf[c].notna(), null_level)
        present = set(v.dropna())
        levels = sorted(present - {null_level}, key=lambda s: s.encode())
        if null_level in present:
            levels.append(null_level)
        for lv in levels:
            cols.append((v == lv).astype(float))
            names.append(f"{c}_{lv}")
    return np.column_stack([np.ones(len(pdf))] + cols), ["(intercept)"] + names


def _newton(x, y, w, C, penalize_intercept):
    mask = np.ones(x.shape[1])
    mask[0] = 1.0 if penalize_intercept else 0.0
    th = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1.0 / (1.0 + np.exp(-(x @ th)))
        g = C * (x.T @ (w * (p - y))) + mask * th
        h = C * ((x * (w * p * (1 - p))[:, None]).T @ x) + np.diag(mask)
        th = th - np.linalg.solve(h, g)
    return th


def test_balanced_fits_are_optimal(spark, sf_small):
    res = {(r["c"], r["penalty"], r["feature"]): r["coefficient"]
           for r in TM.fit_logistic_balanced(spark, sf_small).collect()}
    pdf = TM.prepared_rows(subscribers(spark, sf_small)).toPandas()
    x, names = _design(pdf, TM.NUMERIC, TM.CATEGORICAL, None)
    y = pdf["y"].to_numpy(float)
    n1, n0 = y.sum(), len(y) - y.sum()
    w = np.where(y > 0.5, len(y) / (2 * n1), len(y) / (2 * n0))
    for c in (0.1, 1.0):
        ref = _newton(x, y, w, c, True)
        l2 = np.array([res[(c, "l2", nm)] for nm in names])
        assert np.max(np.abs(l2 - ref)) < 1e-6
        l1 = np.array([res[(c, "l1", nm)] for nm in names])
        p = 1.0 / (1.0 + np.exp(-(x @ l1)))
        g = c * (x.T @ (w * (p - y)))
        nz = l1 != 0
        assert np.all(np.abs(g[nz] + np.sign(l1[nz])) < 1e-5)
        assert np.all(np.abs(g[~nz]) <= 1 + 1e-5)


def test_fit_is_the_same_over_many_partitions(spark):
    import numpy as np
    from churnwise.operators import features, logistic
    rng = np.random.default_rng(1)
    rows = spark.createDataFrame([(float(x), int(rng.random() < 1 / (1 + np.exp(-x)))) for x in rng.normal(size=600)],
                                 "x double, y long")
    spec = features.FeatureSpec(["x"], [], *features.learn_scaling(rows, ["x"]))
    thetas = []
    for parts in (1, 200):
        task = logistic.LogisticTask("m", centers=np.array([spec.centers["x"]]), scales=np.array([spec.scales["x"]]))
        design = logistic.design_frame(rows, spec, "y").repartition(parts)
        logistic.fit_logistic_tasks(design, logistic.spec_sizes(spec), [task])
        thetas.append(task.theta)
    assert np.allclose(thetas[0], thetas[1], atol=1e-8)


# A small scored table made up for the test: (label, score) with a tie at 0.6.
SCORED = [(1, 0.9), (1, 0.8), (0, 0.7), (0, 0.6), (1, 0.6), (1, 0.5), (0, 0.3), (0, 0.2), (0, 0.1), (0, 0.05)]


def test_metrics_on_small_scored_table(spark):
    df = spark.createDataFrame(SCORED, "label long, score double").withColumn(
        "pred", (F.col("score") > 0.5).cast("long"))
    cm = {(r["actual"], r["predicted"]): r["rows"] for r in E.confusion_matrix(df, "label", "pred").collect()}
    assert cm == {(0, 0): 4, (0, 1): 2, (1, 0): 1, (1, 1): 3}
    m = E.classification_metrics(df, "label", "pred").collect()[0]
    assert (m["accuracy"], m["precision"], m["recall"]) == pytest.approx((0.7, 0.6, 0.75))
    assert m["f1"] == pytest.approx(2 / 3)
    assert E.roc_auc(df, "label", "score").collect()[0]["auc"] == pytest.approx(20.5 / 24)
    pts = sorted(E.roc_curve(df, "label", "score").collect(), key=lambda r: r["point"])
    fp_tp = [(round(r["fpr"] * 6), round(r["tpr"] * 4)) for r in pts]
    # Thresholds give (0,1) (0,2) (1,2) (2,3) (2,4) (3,4) (4,4) (5,4) (6,4). The first and last stay, those on a
    # straight line between them go, and the origin comes in front afterwards.
    assert fp_tp == [(0, 0), (0, 1), (0, 2), (1, 2), (2, 3), (2, 4), (6, 4)]
    both = E.compare_scores(df.withColumn("model", F.lit("m")), "label", "score", ["model"]).first()
    assert (both["accuracy"], both["precision"], both["recall"], both["f1"]) == pytest.approx((0.7, 0.6, 0.75, 2 / 3))
    assert (both["rows"], both["positives"], both["auc"]) == (10, 4, pytest.approx(20.5 / 24))


def test_running_totals_match_single_window(spark):
    rng = np.random.default_rng(3)
    data = [(int(g), float(s), int(v)) for g, s, v in
            zip(rng.integers(0, 3, 3000), rng.random(3000).round(3), rng.integers(0, 5, 3000))]
    df = spark.createDataFrame(data, "g long, s double, v long").groupBy("g", "s").agg(F.sum("v").alias("v"))
    got = running_totals(df, ["g"], [F.col("s").asc()], unit_interval_bucket(F.col("s"), 64), sums=["v"]).collect()
    by_group = {}
    for r in sorted(df.collect(), key=lambda r: (r["g"], r["s"])):
        acc = by_group.setdefault(r["g"], [0, 0])
        acc[0] += 1
        acc[1] += r["v"]
        by_group[(r["g"], r["s"])] = (acc[0], acc[1])
    for r in got:
        assert (r["_rank"], r["cum_v"]) == by_group[(r["g"], r["s"])]
