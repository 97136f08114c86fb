"""Operators on a small table built here, with the odd rows the jobs must handle."""

from __future__ import annotations

import pytest

from churnwise.functions import coerce_number, label_lenient, label_strict, tenure_band
from churnwise.operators.cleaning import impute_median_number

# Made up for the test: a blank total at tenure 0, a 72-month customer repeated, and a
# row without a contract.
EDGE = [
    ("a", 0, "Two year", 20.0, " ", "No"),
    ("b", 1, "Month-to-month", 70.0, "70", "Yes"),
    ("c", 11, "Month-to-month", 90.0, "990", "Yes"),
    ("d", 12, "Month-to-month", 50.0, "600", "No"),
    ("e", 24, "One year", 60.0, "1440", "No"),
    ("f", 48, "One year", 100.0, "4800", "Yes"),
    ("g", 71, "Two year", 30.0, "2130", "No"),
    ("h", 72, "Two year", 110.0, "7920", "No"),
    ("h", 72, "Two year", 110.0, "7920", "No"),
    ("i", 5, None, 40.0, "200", "No"),
]
SCHEMA = "customerID string, tenure bigint, Contract string, MonthlyCharges double, TotalCharges string, Churn string"


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE, SCHEMA)


def test_median_fill_counts_repeats(edge):
    filled = {r["customerID"]: r["total_charges"] for r in impute_median_number(edge).collect()}
    # Median of the nine numeric totals (the repeated row counts twice) is 1440.
    assert filled["a"] == 1440.0


def test_bands_leave_72_out(edge):
    bands = {r["customerID"]: r["b"] for r in edge.select("customerID", tenure_band("tenure").alias("b")).collect()}
    assert [bands[k] for k in "abci"] == ["0-1 yr"] * 4
    assert (bands["d"], bands["e"], bands["f"], bands["g"], bands["h"]) == (
        "1-2 yrs", "2-4 yrs", "4-6 yrs", "4-6 yrs", None)


def test_label_rules(spark):
    # Made-up label spellings.
    df = spark.createDataFrame([("Yes",), ("YES",), ("No",), ("Maybe",), (None,), (" Yes",)], "Churn string")
    got = [(r["s"], r["l"]) for r in df.select(label_strict("Churn").alias("s"), label_lenient("Churn").alias("l"))
           .collect()]
    assert got == [(1, 1), (None, 1), (0, 0), (None, 0), (None, 0), (None, 0)]


def test_number_coercion(spark):
    # Made-up totals: padded, exponent, and the forms that must not parse.
    values = [" 1.5 ", "1e3", " ", "", "NaN", "1,000", "1.5d", "1_000", "inf", ".5", "-2."]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r["n"] for r in df.select(coerce_number("t").alias("n")).collect()]
    assert got == [1.5, 1000.0, None, None, None, None, None, None, None, 0.5, -2.0]
