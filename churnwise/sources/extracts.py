"""Landed subscriber CSV extracts, stored one physical line per row.

A landing table has (file_path, line_no, line). A file is a subscriber extract when
its first line, less one trailing carriage return, is the 21 subscriber column names
joined by commas; other files (coefficient summaries and the like) are ignored.
Each later non-empty line is split on commas outside double quotes (a quoted field
loses its quotes; a doubled quote inside becomes one). Lines with 21 fields are
records; the rest are malformed and kept for repair.

Splitting, null tokens, typing and routing are all Spark expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.sources.csv_files import missing_as_null

HEADER = ",".join(S.SUBSCRIBER_COLUMNS)
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# One field after its comma: plain text and quoted parts; an open quote runs to the end.
FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"?+)*+)'
# A quoted part; a quote that directly follows it (group 2) is a doubled quote.
QUOTED_PATTERN = r'"([^"]*+)(?:"(?=(")|))?+'
MONTH_PATTERN = r"/([0-9]{4}-[0-9]{2})/[^/]*$"


def split_csv_fields(line: Column) -> Column:
    """Fields of a CSV line: commas inside double quotes do not split."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), F.lit(1))
    return F.transform(raw, lambda field: F.regexp_replace(field, QUOTED_PATTERN, "$1$2"))


def without_cr(c: str | Column) -> Column:
    """The line less one trailing carriage return."""
    x = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(x, "\r\\z", "")


def extract_files(lines: DataFrame) -> DataFrame:
    """file_path of every file whose first line is the subscriber header."""
    return (lines.where((F.col("line_no") == 1) & (without_cr("line") == F.lit(HEADER)))
                 .select("file_path").distinct())


def extract_records(lines: DataFrame) -> DataFrame:
    """Non-header, non-empty lines of extract files with their split fields.

    Columns: file_path, line_no, line, fields (array of strings).
    """
    files = extract_files(lines)
    body = (lines.join(files, "file_path", "left_semi")
                 .where(F.col("line_no") > 1)
                 .withColumn("_text", without_cr("line"))
                 .where(F.col("_text") != ""))
    return body.select("file_path", "line_no", "line", split_csv_fields(F.col("_text")).alias("fields"))


def typed_columns() -> list[Column]:
    """The 21 subscriber columns from the split fields, with the stated types."""
    out = []
    for i, name in enumerate(S.SUBSCRIBER_COLUMNS):
        v = missing_as_null(F.col("fields")[i])
        if name in S.LONG_COLUMNS:
            v = F.when(v.rlike(INTEGER_PATTERN), v.try_cast("bigint"))
        elif name in S.DOUBLE_COLUMNS:
            v = F.when(v.rlike(DECIMAL_PATTERN), v.try_cast("double"))
        out.append(v.alias(name))
    return out


def read_extracts(lines: DataFrame) -> DataFrame:
    """Typed subscriber rows of all well-formed extract lines: file_path, line_no, 21 columns."""
    rec = extract_records(lines)
    return rec.where(F.size("fields") == len(S.SUBSCRIBER_COLUMNS)).select("file_path", "line_no", *typed_columns())


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Extract lines whose field count is not 21: file_path, line_no, line, fields (count)."""
    rec = extract_records(lines)
    return (rec.where(F.size("fields") != len(S.SUBSCRIBER_COLUMNS))
               .select("file_path", "line_no", "line", F.size("fields").cast("bigint").alias("fields")))


def extract_month(path: str | Column) -> Column:
    """The YYYY-MM folder directly above the file name (null when there is none)."""
    p = F.col(path) if isinstance(path, str) else path
    m = F.regexp_extract(p, MONTH_PATTERN, 1)
    return F.when(m != "", m)


def file_schemas(lines: DataFrame) -> DataFrame:
    """Inferred type of every column of every landed CSV file, whatever its header.

    Values are counted per (file, number of fields, position) before headers come in,
    so only small tables are joined and a file with most of the lines is no single task.
    Lines whose field count differs from the header's are left out.
    """
    split = (lines.withColumn("_text", without_cr("line")).where(F.col("_text") != "")
                  .select("file_path", "line_no", split_csv_fields(F.col("_text")).alias("fields")))
    headers = (split.where("line_no = 1").groupBy("file_path").agg(F.min("fields").alias("names"))
                    .select("file_path", F.size("names").alias("width"), F.posexplode("names").alias("i", "column_name")))
    value = missing_as_null(F.col("value"))
    trimmed = F.trim(value)
    counts = (split.where("line_no > 1")
                   .select("file_path", F.size("fields").alias("width"), F.posexplode("fields").alias("i", "value"))
                   .groupBy("file_path", "width", "i")
                   .agg(F.count(value).alias("present"), F.count("*").alias("lines"),
                        F.count_if(trimmed.rlike(INTEGER_PATTERN) & trimmed.try_cast("bigint").isNotNull()).alias("whole"),
                        F.count_if(trimmed.rlike(DECIMAL_PATTERN)).alias("decimal")))
    present = F.coalesce("present", F.lit(0))
    return headers.join(counts, ["file_path", "width", "i"], "left").select(
        "file_path", (F.col("i") + 1).cast("bigint").alias("position"), "column_name",
        F.when(present == 0, "double").when(F.col("whole") == present, "bigint")
         .when(F.col("decimal") == present, "double").otherwise("string").alias("inferred_type"),
        present.cast("bigint").alias("non_missing"),
        (F.coalesce("lines", F.lit(0)) - present).cast("bigint").alias("missing"))
