"""Model-ready preparation and the exploratory churn report.

``prepare_dataset`` turns the snapshot into a numeric table: TotalCharges as a number
with the exact median for missing values, the identifier dropped, and every text
column (the label included) expanded into boolean indicators with the first sorted
level of each dropped, then written as headed CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.operators import aggregates as A
from churnwise.operators import distributions as D
from churnwise.operators.features import dummy_columns
from churnwise.plans.segmentation import with_median_total
from churnwise.session import fresh_dir
from churnwise.sources.csv_files import write_csv
from churnwise.sources.tables import subscribers


def encoded_subscribers(df: DataFrame) -> DataFrame:
    """Median-filled numeric total, no identifier, text columns dummy-encoded."""
    cleaned = with_median_total(df).drop("customerID")
    text_cols = [f.name for f in cleaned.schema.fields if isinstance(f.dataType, T.StringType)]
    encoded, _ = dummy_columns(cleaned, text_cols)
    return encoded


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned subscriber table with every text column as boolean indicators."""
    return encoded_subscribers(subscribers(spark, data_dir))


def prepare_dataset(spark: SparkSession, data_dir: str, csv_dir: str | None = None) -> DataFrame:
    """The model-ready table, also written as headed CSV (no index column)."""
    encoded = encoded_subscribers(subscribers(spark, data_dir))
    write_csv(encoded, csv_dir or fresh_dir(spark, "prepared_csv"))
    return encoded


def explore_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory churn report as one long table.

    Sections: 'churn_share' (percent per Churn value), 'demographics' (counts per
    level of gender, Partner, Dependents), 'tenure_histogram' (30 bins per class
    'No'/'Yes'), 'contract_churn' and 'payment_churn' (row percentages). Columns:
    section, dimension, level, Churn, customers, value (percent or bin lower edge).
    TotalCharges is coerced and median-filled first, as the report's cleaning step.
    """
    df = with_median_total(subscribers(spark, data_dir))
    shares = A.value_shares(df, "Churn").select(
        F.lit("churn_share").alias("section"), F.lit("Churn").alias("dimension"),
        F.col("Churn").alias("level"), "Churn", "customers", F.col("percent").alias("value"))
    demo = A.value_counts(df, ["gender", "Partner", "Dependents"]).select(
        F.lit("demographics").alias("section"), F.col("column_name").alias("dimension"), "level",
        F.lit(None).cast("string").alias("Churn"), "customers", F.col("rank").cast("double").alias("value"))
    hist = D.histogram(df.where(F.col("Churn").isin("No", "Yes")), "tenure", "Churn", 30).select(
        F.lit("tenure_histogram").alias("section"), F.lit("tenure").alias("dimension"),
        F.col("bin").cast("string").alias("level"), "Churn", "customers", F.col("lower").alias("value"))
    contract = A.crosstab_percent(df, "Contract", "Churn").select(
        F.lit("contract_churn").alias("section"), F.lit("Contract").alias("dimension"),
        F.col("Contract").alias("level"), "Churn", "customers", F.col("percent").alias("value"))
    payment = A.crosstab_percent(df, "PaymentMethod", "Churn").select(
        F.lit("payment_churn").alias("section"), F.lit("PaymentMethod").alias("dimension"),
        F.col("PaymentMethod").alias("level"), "Churn", "customers", F.col("percent").alias("value"))
    return (shares.unionByName(demo).unionByName(hist).unionByName(contract).unionByName(payment)
                  .withColumn("customers", F.col("customers").cast("bigint")))
