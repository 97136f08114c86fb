"""Customer segmentation: quality checks, cleaning, and churn by tenure band and contract.

The cleaning order matters and is kept: TotalCharges becomes a number and takes the
exact median before duplicates are removed, so rows that differed only in how a
missing total was written become repeats of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions import TENURE_LABELS, lower_text, tenure_band
from churnwise.operators import aggregates as A
from churnwise.operators.cleaning import drop_duplicate_rows, impute_median_number
from churnwise.session import materialize
from churnwise.sources.tables import subscribers

CRITICAL = ["tenure", "MonthlyCharges", "Contract", "Churn"]


def with_median_total(df: DataFrame) -> DataFrame:
    """Replace TotalCharges by its numeric value, nulls filled with the exact median."""
    filled = impute_median_number(df, "TotalCharges", "_tc")
    return filled.select(*[F.col("_tc").alias(c) if c == "TotalCharges" else F.col(c) for c in df.columns])


def cleaned_subscribers(df: DataFrame) -> DataFrame:
    """Median-filled numeric total, exact repeats removed, critical nulls dropped."""
    return drop_duplicate_rows(with_median_total(df)).dropna(subset=CRITICAL)


def banded(df: DataFrame) -> DataFrame:
    """Critical columns with Contract and Churn lower-cased (untrimmed) and TenureGroup."""
    return df.select("tenure", "MonthlyCharges",
                     lower_text("Contract").alias("Contract"),
                     lower_text("Churn").alias("Churn"),
                     tenure_band("tenure").alias("TenureGroup"))


def segment_shares(df: DataFrame) -> DataFrame:
    """no / yes / other churn shares per tenure band x contract, empty segments as zeros."""
    shares = A.segment_shares(df, "TenureGroup", "Contract", "Churn", TENURE_LABELS, ["no", "yes"])
    return shares.select("TenureGroup", "Contract", "no", "yes", "other")


def _null_counts(df: DataFrame, section: str) -> DataFrame:
    """One row (section, item, value) per column with its number of nulls."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "item", "value").select(F.lit(section).alias("section"), "item", "value")


def run_segmentation(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Clean the subscribers once and write all tables of the segmentation run.

    ``quality`` has the table's shape, nulls before and after cleaning, repeated rows
    removed and churn label counts, as (section, item, value); the others are
    ``segment_shares`` and ``mean_charge_by_contract``.
    """
    raw = subscribers(spark, data_dir)
    unique = materialize(drop_duplicate_rows(with_median_total(raw)), "segmentation")
    cleaned = unique.dropna(subset=CRITICAL)
    bands = banded(cleaned)
    rows, kept = raw.count(), unique.count()
    figures = spark.createDataFrame([("shape", "rows", rows), ("shape", "columns", len(raw.columns)),
                                     ("duplicates_removed", "rows", rows - kept)], "section string, item string, value long")
    labels = bands.groupBy("Churn").count().select(F.lit("churn_label").alias("section"), F.col("Churn").alias("item"),
                                                   F.col("count").alias("value"))
    tables = {
        "quality": figures.union(_null_counts(raw, "missing_before")).union(_null_counts(cleaned, "missing_after")).union(labels),
        "segment_shares": segment_shares(bands),
        "mean_charge_by_contract": A.group_mean(bands, "Contract", "MonthlyCharges", "mean_monthly_charges"),
    }
    return {name: materialize(df, "segmentation") for name, df in tables.items()}


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn shares per tenure band and lower-cased contract; writes the run's quality tables too."""
    return run_segmentation(spark, data_dir)["segment_shares"]


def segment_customers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report of the segmentation run: section, item and count."""
    return run_segmentation(spark, data_dir)["quality"]


def churn_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per tenure band (rows) for each of the three contract types (columns)."""
    df = banded(cleaned_subscribers(subscribers(spark, data_dir))).where(F.col("TenureGroup").isNotNull())
    contracts = [("month_to_month", "month-to-month"), ("one_year", "one year"), ("two_year", "two year")]
    aggs = []
    for name, value in contracts:
        aggs.append(F.count_if(F.col("Contract") == value).alias("_n_" + name))
        aggs.append(F.count_if((F.col("Contract") == value) & (F.col("Churn") == "yes")).alias("_y_" + name))
    counts = df.groupBy("TenureGroup").agg(*aggs)
    bands = spark.createDataFrame([(b,) for b in TENURE_LABELS], "TenureGroup string")
    out = bands.join(counts, "TenureGroup", "left")
    return out.select("TenureGroup", *[
        F.coalesce(F.try_divide(F.col("_y_" + name), F.col("_n_" + name)), F.lit(0.0)).alias(name)
        for name, _ in contracts])


def mean_charge_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly charge per lower-cased contract after cleaning, highest first."""
    df = banded(cleaned_subscribers(subscribers(spark, data_dir)))
    return A.group_mean(df, "Contract", "MonthlyCharges", "mean_monthly_charges")

