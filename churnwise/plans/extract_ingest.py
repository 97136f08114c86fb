"""Jobs over landed CSV extract files: choose, read, quarantine and ingest them."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from churnwise import schema as S
from churnwise.functions import coerce_number
from churnwise.session import materialize, work_dir
from churnwise.sources import extracts as X
from churnwise.sources.listing import NoMatchingFile, choose_file
from churnwise.sources.tables import extract_lines

__all__ = ["NoMatchingFile", "choose_extract_file", "choose_file", "ingest_extracts", "ingest_subscriber_extracts",
           "quarantine_extract_lines", "read_extract_lines", "committed_extracts"]

DEFAULT_PATTERNS = ["landing/subscriber_extracts/*/*.csv"]
# Version of the ingestion folder layout (typed, quarantine, loaded).
INGEST_LAYOUT = 2
DEFAULT_PREFER = ["extract"]


def choose_extract_file(spark: SparkSession, data_dir: str, patterns=DEFAULT_PATTERNS,
                        prefer=DEFAULT_PREFER) -> DataFrame:
    """Pick the extract file to load among the landed files."""
    paths = extract_lines(spark, data_dir).select("file_path").distinct()
    return choose_file(paths, patterns, prefer)


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed subscriber rows of every well-formed line of every extract file."""
    return X.read_extracts(extract_lines(spark, data_dir))


def quarantine_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines that are not well-formed records, with their field count."""
    return X.malformed_lines(extract_lines(spark, data_dir))


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, inferred types and missing values of every landed CSV file, extracts or not."""
    return X.file_schemas(extract_lines(spark, data_dir))


# --- restartable ingestion -------------------------------------------------------------

def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def ingest_extracts(lines: DataFrame, root: str) -> DataFrame:
    """Load every extract file not loaded before into the typed table under ``root``.

    Layout: ``typed`` (partitioned by batch and extract_month), ``quarantine``
    (malformed lines, by batch) and ``loaded`` (file_path, batch): the log of loaded
    files. A batch's rows count only once its files are in the log, and the log is
    written last, so a stop at any point leaves either nothing or the whole batch;
    a rerun loads exactly the files not yet logged. Returns the committed table.
    """
    spark = lines.sparkSession
    loaded_path, typed_path, quarantine_path = f"{root}/loaded", f"{root}/typed", f"{root}/quarantine"
    files = X.extract_files(lines)
    log = _read_or_none(spark, loaded_path)
    new_files = files.join(log.select("file_path"), "file_path", "left_anti") if log is not None else files
    # Fix this run's file list in storage so every write below sees the same files.
    new_files = materialize(new_files, "ingest_files")
    if not new_files.isEmpty():
        batch = uuid.uuid4().hex
        batch_lines = lines.join(new_files, "file_path", "left_semi")
        rec = X.extract_records(batch_lines)
        good = (rec.where(F.size("fields") == len(S.SUBSCRIBER_COLUMNS))
                   .select("file_path", "line_no", X.extract_month("file_path").alias("extract_month"),
                           *X.typed_columns())
                   .withColumn("total_charges", coerce_number("TotalCharges")))
        bad = (rec.where(F.size("fields") != len(S.SUBSCRIBER_COLUMNS))
                  .select("file_path", "line_no", "line", F.size("fields").cast("bigint").alias("fields")))
        good.write.mode("error").partitionBy("extract_month").parquet(f"{typed_path}/batch={batch}")
        bad.write.mode("error").parquet(f"{quarantine_path}/batch={batch}")
        new_files.withColumn("batch", F.lit(batch)).write.mode("append").parquet(loaded_path)
    return committed_extracts(spark, root)


def committed_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the typed table whose file is in the load log under the same batch.

    The log may hold only some of a batch's files if its write was stopped; the others
    are loaded again by a later batch, and their first copies are not read."""
    log = _read_or_none(spark, f"{root}/loaded")
    typed = _read_or_none(spark, f"{root}/typed")
    cols = ["file_path", "line_no", "extract_month", *S.SUBSCRIBER_COLUMNS, "total_charges"]
    if log is None or typed is None:
        return X.read_extracts(spark.range(0).selectExpr(
            "CAST(NULL AS STRING) AS file_path", "CAST(NULL AS BIGINT) AS line_no", "CAST(NULL AS STRING) AS line")) \
            .select("file_path", "line_no", F.lit(None).cast("string").alias("extract_month"),
                    *S.SUBSCRIBER_COLUMNS, F.lit(None).cast("double").alias("total_charges"))
    return typed.join(log.select("batch", "file_path"), ["batch", "file_path"], "left_semi").select(*cols)


def ingest_subscriber_extracts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the landed extracts into a typed table with a numeric total, restartably."""
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    root = root or work_dir(spark, "ingest", f"layout{INGEST_LAYOUT}", key)
    return ingest_extracts(extract_lines(spark, data_dir), root)
