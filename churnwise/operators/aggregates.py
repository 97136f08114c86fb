"""Grouped shares, counts and rates.

All aggregate first (partial aggregation on the map side) and only then apply
windows or pivots, so those run over the small aggregated result, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_shares(df: DataFrame, col: str) -> DataFrame:
    """One row per non-null value: ``col``, customers (rows), percent of non-null rows."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("customers"))
    total = Window.partitionBy()
    return counts.select(col, "customers",
                         (F.lit(100.0) * F.col("customers") / F.sum("customers").over(total)).alias("percent"))


def stack_columns(df: DataFrame, cols, value_type: str = "string", extra=()) -> DataFrame:
    """Unpivot ``cols`` into (column_name, level) rows, carrying the ``extra`` columns."""
    return df.select(*extra, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("level")) for c in cols
    ])).alias("_s")).select(*extra, "_s.column_name", "_s.level")


def value_counts(df: DataFrame, cols) -> DataFrame:
    """Frequency of each non-null level of each column, in one scan.

    column_name, level, customers, rank (1 = most frequent; ties by level ascending).
    """
    counts = (stack_columns(df, cols).where(F.col("level").isNotNull())
              .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("customers")))
    w = Window.partitionBy("column_name").orderBy(F.col("customers").desc(), F.col("level").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("bigint"))


def crosstab_percent(df: DataFrame, by: str, outcome: str) -> DataFrame:
    """Row percentages in long form: by, outcome, customers, percent within ``by``.

    Rows with a null ``by`` or ``outcome`` are left out; absent pairs get no row.
    """
    counts = (df.where(F.col(by).isNotNull() & F.col(outcome).isNotNull())
              .groupBy(by, outcome).agg(F.count(F.lit(1)).alias("customers")))
    w = Window.partitionBy(by)
    return counts.withColumn("percent", F.lit(100.0) * F.col("customers") / F.sum("customers").over(w))


def level_rates(df: DataFrame, cols, flag: Column) -> DataFrame:
    """For every non-null level of each column: customers, churned (flag = 1), churn_rate."""
    stacked = stack_columns(df.withColumn("_flag", flag), cols, extra=["_flag"])
    return (stacked.where(F.col("level").isNotNull())
            .groupBy("column_name", "level")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("_flag").cast("bigint").alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))


def segment_shares(df: DataFrame, row_key: str, col_key: str, outcome: str, row_levels,
                   outcome_levels) -> DataFrame:
    """Outcome shares per (row_key, col_key) segment, with every segment present.

    Segments are the cross product of the declared ``row_levels`` and the ``col_key``
    values observed anywhere in ``df``; empty segments get zero shares. Outcomes outside
    ``outcome_levels`` count toward the 'other' share. Both key domains are small.
    """
    spark = df.sparkSession
    levels = list(outcome_levels)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(outcome) == F.lit(lv)).alias("_n_" + str(i)) for i, lv in enumerate(levels)]
    counts = df.where(F.col(row_key).isNotNull()).groupBy(row_key, col_key).agg(*aggs)
    rows = spark.createDataFrame([(r, i) for i, r in enumerate(row_levels)], f"`{row_key}` string, _ord int")
    cols = df.select(col_key).distinct()
    grid = rows.crossJoin(cols)
    out = grid.join(counts, [row_key, col_key], "left")
    share_cols = []
    for i, lv in enumerate(levels):
        share_cols.append(F.coalesce(F.col("_n_" + str(i)) / F.col("_rows"), F.lit(0.0)).alias(str(lv)))
    other = F.col("_rows") - sum((F.col("_n_" + str(i)) for i in range(len(levels))), F.lit(0))
    share_cols.append(F.coalesce(other / F.col("_rows"), F.lit(0.0)).alias("other"))
    return out.select(row_key, col_key, "_ord", *share_cols)


def group_mean(df: DataFrame, by: str, col: str, out: str) -> DataFrame:
    """Mean of ``col`` per ``by`` with rank 1 for the highest mean (ties by ``by``)."""
    means = df.groupBy(by).agg(F.avg(col).alias(out))
    w = Window.partitionBy().orderBy(F.col(out).desc_nulls_last(), F.col(by).asc())
    return means.withColumn("rank", F.row_number().over(w).cast("bigint"))


def pearson_pairs(df: DataFrame, cols) -> DataFrame:
    """Pearson correlation of every pair (a before b) of ``cols``: var_a, var_b, n, pearson.

    One aggregation computes all pair correlations; a constant column gives null.
    """
    spark = df.sparkSession
    aggs = [F.count(F.lit(1)).alias("_n")]
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            name = f"_c{len(pairs)}"
            aggs.append(F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(name))
            pairs.append((a, b, name))
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
                        F.col("_n").cast("bigint").alias("n"),
                        F.when(~F.isnan(F.col(name)), F.col(name)).alias("pearson"))
               for a, b, name in pairs]
    del spark
    return one.select(F.explode(F.array(*entries)).alias("r")).select("r.*")
