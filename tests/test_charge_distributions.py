"""Distribution tables against reference SQL, plus the binned density's error bound."""

from __future__ import annotations

import numpy as np
import pytest

from churnwise.operators import distributions as D
from churnwise.plans import charge_distributions as P
from churnwise.plans.sql import reference_sql
from tests.oracle import assert_same_rows

JOBS = [P.tenure_histogram_by_churn, P.monthly_charge_box_stats, P.monthly_charge_outliers,
        P.total_charge_violin_density, P.class_densities, P.pair_grid_counts]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_matches_reference_sql(spark, sf_small, sf_odd, job):
    for data_dir in (sf_small, sf_odd):
        assert_same_rows(job(spark, data_dir), data_dir, reference_sql(job.__name__), rel=1e-6, abs_tol=1e-12)


def test_binned_density_within_stated_error(spark, sf_odd):
    exact = {(r["Churn"], r["point"]): r["density"] for r in P.total_charge_violin_density(spark, sf_odd).collect()}
    approx = {(r["Churn"], r["point"]): r["density"] for r in P.binned_charge_density(spark, sf_odd).collect()}
    assert exact.keys() == approx.keys()
    for cls in {k[0] for k in exact}:
        peak = max(v for k, v in exact.items() if k[0] == cls)
        worst = max(abs(exact[k] - approx[k]) for k in exact if k[0] == cls)
        assert worst <= 0.001 * peak


@pytest.mark.parametrize("hi", [62, 66, 7, 1000])
def test_histogram_edges_match_numpy(spark, hi):
    values = list(range(0, hi + 1))
    df = spark.createDataFrame([("a", float(v)) for v in values], "c string, x double")
    got = {r["bin"]: r["customers"] for r in D.histogram(df, "x", "c", 30).collect()}
    expected, _ = np.histogram(np.array(values, dtype=float), bins=30)
    assert [got[i] for i in range(30)] == list(expected)


def test_box_stats_small_example(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 5, 6, 7, 100]], "c string, x double")
    r = D.box_stats(df, "x", "c").collect()[0]
    assert (r["q1"], r["median"], r["q3"]) == (2.75, 4.5, 6.25)
    assert (r["whisker_low"], r["whisker_high"], r["outliers"]) == (1.0, 7.0, 1)
