"""Cleaning operators: coercion, de-duplication, imputation and missing-value handling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions import coerce_number
from churnwise.operators.quantiles import exact_quantile_scalars, grouped_quantile_scalars
from churnwise.session import default_parallelism

#: Whole rows that a task groups at a time.
ROWS_PER_TASK = 100_000


def with_number(df: DataFrame, src: str = "TotalCharges", out: str = "total_charges") -> DataFrame:
    """Add ``out``: the text column ``src`` as a number, null when not a plain decimal."""
    return df.withColumn(out, coerce_number(src))


def by_whole_row(df: DataFrame) -> DataFrame:
    """Equal rows brought together before they are grouped.

    Otherwise every task first collects all different rows of its part of the files. A task
    gets about ``ROWS_PER_TASK`` rows here, so that it needs no more memory for a larger table;
    a small table is dealt out as the session's settings say.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    parts = math.ceil(df.count() / ROWS_PER_TASK)
    return df.repartition(parts, *columns) if parts > default_parallelism(df.sparkSession) else df.repartition(*columns)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over every column, null equal to null.

    The shuffle hashes all columns, so a key shared by many different rows (such as a
    placeholder id) still spreads across partitions.
    """
    return by_whole_row(df).dropDuplicates()


def drop_missing(df: DataFrame, cols) -> DataFrame:
    """Drop rows where any listed column that exists is null."""
    present = [c for c in cols if c in df.columns]
    return df.dropna(subset=present) if present else df


def fill_category(df: DataFrame, cols, value: str = "Unknown") -> DataFrame:
    """Cast to text and make null its own level ``value``; other values stay as stored."""
    return df.select(*[
        F.coalesce(F.col(c).cast("string"), F.lit(value)).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])


def column_medians(df: DataFrame, cols) -> dict:
    """The exact median of each column (None when it has no values), in one pass.

    The columns are unpivoted into (column, value) so one quantile job serves all.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols
    ])).alias("s")).select("s.column_name", "s.v")
    found = grouped_quantile_scalars(stacked, "v", 0.5, "column_name")
    return {c: found.get(c) for c in cols}


def impute_medians(df: DataFrame, cols, suffix: str = "") -> DataFrame:
    """Fill nulls of each numeric column with its exact table-wide median.

    The medians are computed once and enter the plan as literals; with ``suffix``
    the filled values go to new columns ``<col><suffix>``.
    """
    cols = list(cols)
    med = column_medians(df, cols)
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(med[c]).cast("double")) for c in cols}
    if suffix:
        return df.select("*", *[filled[c].alias(c + suffix) for c in cols])
    return df.select(*[filled[c].alias(c) if c in cols else F.col(c) for c in df.columns])


def impute_median_number(df: DataFrame, src: str = "TotalCharges", out: str = "total_charges") -> DataFrame:
    """Coerce ``src`` to a number in ``out`` and fill nulls with the exact median of ``out``."""
    with_num = with_number(df, src, out)
    (median,) = exact_quantile_scalars(with_num, out, [0.5])
    return with_num.withColumn(out, F.coalesce(F.col(out), F.lit(median).cast("double")))


NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")
CATEGORICAL_TYPES = ("string", "boolean")


def select_by_kind(df: DataFrame, kind: str, exclude=()) -> list[str]:
    """Names of the numeric (integer, floating) or categorical (text, boolean) columns."""
    kinds = {"numeric": NUMERIC_TYPES, "categorical": CATEGORICAL_TYPES}[kind]
    return [f.name for f in df.schema.fields
            if f.dataType.simpleString() in kinds and f.name not in set(exclude)]
