"""Finding input files on any Spark file system and loading the chosen one.

Files are listed with Spark's ``binaryFile`` source selecting only the ``path`` column,
so contents are never read while listing. The choice among matches: the candidates
are the paths matched by the first glob that matches anything; those whose last path
segment contains a preferred keyword (case ignored) rank first; within each group the
smallest path wins. No match is an error naming the patterns.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from churnwise.sources.csv_files import read_csv


class NoMatchingFile(FileNotFoundError):
    """No path matched any of the glob patterns."""


def glob_regex(pattern: str) -> str:
    """A glob as an anchored regular expression: '*' is any run without '/', '?' one such character."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def choose_file(paths: DataFrame, patterns, prefer=()) -> DataFrame:
    """The one file to load from a listing (column file_path): file_path and matched.

    One pass counts the matches of every pattern; the winner is a distributed top-1.
    """
    patterns = list(patterns)
    regexes = [glob_regex(p) for p in patterns]
    counts = paths.agg(*[F.count_if(F.col("file_path").rlike(r)).alias(f"p{i}") for i, r in enumerate(regexes)]) \
                  .collect()[0]
    chosen = next((i for i in range(len(patterns)) if counts[f"p{i}"] > 0), None)
    if chosen is None:
        raise NoMatchingFile(f"no file matches any of the patterns {patterns}")
    name = F.lower(F.regexp_extract("file_path", r"([^/]*)$", 1))
    preferred = F.lit(False)
    for kw in prefer:
        preferred = preferred | name.contains(kw.lower())
    cand = paths.where(F.col("file_path").rlike(regexes[chosen]))
    top = cand.orderBy(preferred.desc(), F.col("file_path").asc()).limit(1)
    return top.select("file_path", F.lit(int(counts[f"p{chosen}"])).cast("bigint").alias("matched"))


def list_files(spark: SparkSession, base: str) -> DataFrame:
    """file_path of every file under ``base`` (recursively), relative to ``base``."""
    root = base.rstrip("/") + "/"
    try:
        found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
                      .select("path"))
    except AnalysisException:
        return spark.range(0).select(F.lit(None).cast("string").alias("file_path"))
    return found.select(F.substring_index("path", root, -1).alias("file_path"))


def read_matching(spark: SparkSession, base: str, patterns, prefer=(), schema=None) -> DataFrame:
    """Read the CSV file chosen among the files under ``base`` by ``patterns`` and ``prefer``."""
    chosen = choose_file(list_files(spark, base), patterns, prefer).collect()[0]["file_path"]
    return read_csv(spark, base.rstrip("/") + "/" + chosen, schema)
