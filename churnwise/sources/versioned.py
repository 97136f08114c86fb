"""Atomically published table versions on any Spark file system.

A table under ``root`` has a folder ``version=<n>`` for each version and a table
``commits`` of the versions that are complete. Publishing writes all rows of a version
first and its commit record last, so a version that was stopped half-way is never read,
whatever files it left. Readers take the highest committed version. Older versions are
kept for audit and rollback.

A version can hold several tables (``Release``). They share one commit record, so readers
see all tables of a run or none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

_COMMITS = "version long, folder string"


def _latest(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and folder of the highest committed version."""
    try:
        commits = spark.read.schema(_COMMITS).parquet(f"{root.rstrip('/')}/commits")
        row = commits.selectExpr("max(struct(version, folder)) AS last").first()["last"]
    except AnalysisException:
        return None
    return (int(row["version"]), row["folder"]) if row else None


class Release:
    """A new version of the tables at ``root``, invisible to readers until it is committed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.version = (_latest(spark, root) or (0, ""))[0] + 1
        self.folder = f"version={self.version}-{uuid.uuid4().hex}"

    def path(self, table: str = "") -> str:
        """Where a table of this version lies; without a name, the version's only table."""
        return "/".join(filter(None, [self.root, self.folder, table]))

    def write(self, df: DataFrame, table: str = "") -> DataFrame:
        """Write a table of this version and return it as stored."""
        df.write.mode("error").parquet(self.path(table))
        return self.spark.read.parquet(self.path(table))

    def commit(self) -> int:
        """Show all tables of this version to readers at once; return its number."""
        record = self.spark.createDataFrame([(self.version, self.folder)], _COMMITS).coalesce(1)
        record.write.mode("append").parquet(f"{self.root}/commits")
        return self.version


def publish(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the table at ``root``; return its number."""
    release = Release(df.sparkSession, root)
    release.write(df)
    return release.commit()


def read_current(spark: SparkSession, root: str, table: str = "") -> DataFrame:
    """The highest committed version of the table at ``root``, or of its ``table`` if it holds several."""
    latest = _latest(spark, root)
    if latest is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet("/".join(filter(None, [root.rstrip("/"), latest[1], table])))
