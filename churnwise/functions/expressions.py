"""Scalar column expressions used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A plain decimal, optionally padded with white space: optional sign, digits with an
# optional fraction (or a fraction alone), optional exponent. Group 1 is the number.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# Tenure bands: half-open month ranges and their labels, in order.
TENURE_EDGES = [0, 12, 24, 48, 72]
TENURE_LABELS = ["0-1 yr", "1-2 yrs", "2-4 yrs", "4-6 yrs"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: str | Column) -> Column:
    """True when the text is a plain decimal after trimming white space; false for null."""
    return F.coalesce(_col(c).cast("string").rlike(NUMBER_PATTERN), F.lit(False))


def coerce_number(c: str | Column) -> Column:
    """Text to double; anything that is not a plain decimal becomes null.

    Blank, 'NA', 'NaN', 'inf', comma-grouped, suffixed ('1.5d') and underscored
    ('1_000') values, and free-text notes, all give null. The regular expression
    guard makes the cast safe under ANSI mode.
    """
    text = _col(c).cast("string")
    return F.when(
        text.rlike(NUMBER_PATTERN),
        F.regexp_extract(text, NUMBER_PATTERN, 1).cast("double"),
    )


def lower_text(c: str | Column) -> Column:
    """Lower-case text without trimming; null stays null."""
    return F.lower(_col(c).cast("string"))


def label_strict(c: str | Column, yes: str = "Yes", no: str = "No") -> Column:
    """1 for exactly ``yes``, 0 for exactly ``no``, null for anything else (bigint)."""
    x = _col(c)
    return F.when(x == F.lit(yes), F.lit(1)).when(x == F.lit(no), F.lit(0)).cast("bigint")


def label_lenient(c: str | Column, yes: str = "yes") -> Column:
    """1 when the lower-cased (untrimmed) text equals ``yes``; 0 otherwise, null included."""
    return F.coalesce((lower_text(c) == F.lit(yes)).cast("bigint"), F.lit(0).cast("bigint"))


def tenure_band(c: str | Column, edges=TENURE_EDGES, labels=TENURE_LABELS) -> Column:
    """Label of the half-open band [edges[i], edges[i+1]) holding the value; null outside.

    The last edge is excluded, so a tenure of exactly 72 months has no band.
    """
    x = _col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x >= F.lit(lo)) & (x < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def tenure_band_ordinal(c: str | Column, edges=TENURE_EDGES) -> Column:
    """0-based position of the band holding the value (int); null outside."""
    x = _col(c)
    expr = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        cond = (x >= F.lit(lo)) & (x < F.lit(hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def positive_ratio(a: str | Column, b: str | Column) -> Column:
    """a / b when b > 0, else null (never raises under ANSI mode)."""
    num, den = _col(a), _col(b)
    return F.when(den > 0, F.try_divide(num, den))


def _session_time_zone(spark: SparkSession | None) -> str:
    spark = spark or SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark is not None else "UTC"


def _utc_wall_clock(c: str | Column, spark: SparkSession | None) -> Column:
    # Shift the instant so that, read in the session time zone, it shows the UTC
    # wall clock; calendar functions then give UTC dates whatever the session zone.
    return F.to_utc_timestamp(_col(c), _session_time_zone(spark))


def utc_date(c: str | Column, spark: SparkSession | None = None) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(_utc_wall_clock(c, spark))


def utc_month(c: str | Column, spark: SparkSession | None = None) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(c, spark), "month")
