"""Readers for the retention tables stored as Parquet, one dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def subscriber_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriber_changes")


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_scores")


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_lines")


def score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_weights")
