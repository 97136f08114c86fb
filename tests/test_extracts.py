"""CSV extract splitting, file choice and restartable ingestion."""

from __future__ import annotations

import csv
import io
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.plans import extract_ingest as EI
from churnwise.sources import extracts as X
from churnwise.sources.tables import extract_lines
from churnwise.plans.sql import reference_sql
from tests.oracle import assert_same_rows


def split_csv_line(line: str) -> list[str]:
    """Split character by character: the plain rule that the pattern has to follow."""
    fields, inside, i = [""], False, 0
    while i < len(line):
        if line[i] == '"' and inside and line[i + 1:i + 2] == '"':
            fields[-1] += '"'
            i += 1
        elif line[i] == '"':
            inside = not inside
        elif line[i] == "," and not inside:
            fields.append("")
        else:
            fields[-1] += line[i]
        i += 1
    return fields


def _spark_fields(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    return [r["fields"] for r in df.select("i", X.split_csv_fields(F.col("line")).alias("fields")).orderBy("i").collect()]


def test_split_matches_csv_module_on_well_formed_lines(spark):
    # Made-up lines, one of them with a very long quoted note.
    lines = ['a,b,c', '"a,b",c', '"say ""hi""",x', ',,', '"",""', 'x,""""', '"multi, comma, field",2,3', "a",
             'a,"' + 'long, "" note ' * 5_000 + '",b']
    assert _spark_fields(spark, lines) == [next(csv.reader(io.StringIO(line))) for line in lines]


def test_split_of_broken_lines(spark):
    # Lines cut short or with stray quotes (made up for the test).
    rng = random.Random(5)
    lines = ['a,b,"note, cut', 'a,"note ""', 'ab"c,d"e,f'] + ["".join(rng.choices('a",', k=9)) for _ in range(500)]
    assert _spark_fields(spark, lines) == [split_csv_line(line) for line in lines]
    assert split_csv_line(lines[0]) == ["a", "b", "note, cut"]


def test_file_schemas_on_made_up_files(spark):
    text = {"a.csv": ["n,x,t,none", "1,1.5,z,NA", " 2 ,NA,3,", "too,short", "9,2,,null"],
            "big.csv": ["n", "99999999999999999999", "1"], "no_rows.csv": ["only"], "empty.csv": ["", "1"]}
    lines = spark.createDataFrame([(f, i + 1, t + "\r") for f, ts in text.items() for i, t in enumerate(ts)],
                                  "file_path string, line_no long, line string")
    got = {(r.file_path, r.column_name): (r.position, r.inferred_type, r.non_missing, r.missing)
           for r in X.file_schemas(lines).collect()}
    assert got == {("a.csv", "n"): (1, "bigint", 3, 0), ("a.csv", "x"): (2, "double", 2, 1),
                   ("a.csv", "t"): (3, "string", 2, 1), ("a.csv", "none"): (4, "double", 0, 3),
                   ("big.csv", "n"): (1, "double", 2, 0), ("no_rows.csv", "only"): (1, "double", 0, 0)}


def test_extract_queries_stay_in_the_jvm(spark, sf_odd):
    for job in (EI.read_extract_lines, EI.quarantine_extract_lines, EI.infer_csv_schemas):
        assert "Python" not in job(spark, sf_odd)._jdf.queryExecution().executedPlan().toString()


def _brute_force(rows):
    header = ",".join(S.SUBSCRIBER_COLUMNS)
    files = {}
    for r in rows:
        files.setdefault(r["file_path"], []).append(r)
    good, bad = [], []
    for path, lines in files.items():
        first = [r for r in lines if r["line_no"] == 1]
        if not first or first[0]["line"].removesuffix("\r") != header:
            continue
        for r in lines:
            text = r["line"].removesuffix("\r")
            if r["line_no"] == 1 or text == "":
                continue
            fields = split_csv_line(text)
            (good if len(fields) == 21 else bad).append((path, r["line_no"], len(fields)))
    return good, bad


def test_read_and_quarantine_match_brute_force(spark, sf_odd):
    rows = extract_lines(spark, sf_odd).collect()
    good, bad = _brute_force(rows)
    got_good = sorted((r["file_path"], r["line_no"]) for r in EI.read_extract_lines(spark, sf_odd).collect())
    assert got_good == sorted((p, n) for p, n, _ in good)
    got_bad = sorted((r["file_path"], r["line_no"], r["fields"]) for r in
                     EI.quarantine_extract_lines(spark, sf_odd).collect())
    assert got_bad == sorted(bad)


def test_choose_file_prefers_keyword_then_smallest_path(spark):
    paths = spark.createDataFrame([("in/2024-01/b_extract.csv",), ("in/2024-01/a.csv",), ("in/x/c_EXTRACT.csv",),
                                   ("other/z.csv",)], "file_path string")
    row = EI.choose_file(paths, ["nothing/*.csv", "in/*/*.csv"], ["extract"]).collect()[0]
    assert (row["file_path"], row["matched"]) == ("in/2024-01/b_extract.csv", 3)
    with pytest.raises(EI.NoMatchingFile):
        EI.choose_file(paths, ["none/*.csv"], ["extract"])


def test_ingest_is_restartable(spark, sf_odd):
    lines = extract_lines(spark, sf_odd)
    root = tempfile.mkdtemp(prefix="ingest-")
    first = EI.ingest_extracts(lines, root)
    n = first.count()
    expected = EI.read_extract_lines(spark, sf_odd).count()
    assert n == expected
    # A rerun finds every file logged and adds nothing.
    assert EI.ingest_extracts(lines, root).count() == n
    # A stop after the data write but before the log commit leaves an orphan batch
    # that readers ignore; the next run loads the files again exactly once.
    root2 = tempfile.mkdtemp(prefix="ingest-")
    orphan = X.read_extracts(lines).withColumn("extract_month", X.extract_month("file_path")) \
        .withColumn("total_charges", F.lit(None).cast("double"))
    orphan.write.partitionBy("extract_month").parquet(f"{root2}/typed/batch=interrupted")
    assert EI.ingest_extracts(lines, root2).count() == expected


def test_ingest_after_half_a_log(spark, sf_odd):
    lines = extract_lines(spark, sf_odd)
    lines = lines.union(lines.withColumn("file_path", F.regexp_replace("file_path", r"\.csv$", "_again.csv")))
    root = tempfile.mkdtemp(prefix="ingest-")
    expected = EI.ingest_extracts(lines, root).count()
    # The log write stopped with only some of the batch's files in it.
    half = spark.read.parquet(f"{root}/loaded").orderBy("file_path").collect()
    stopped = tempfile.mkdtemp(prefix="ingest-")
    spark.read.parquet(f"{root}/typed").write.partitionBy("batch", "extract_month").parquet(f"{stopped}/typed")
    spark.createDataFrame(half[: len(half) // 2]).write.parquet(f"{stopped}/loaded")
    assert EI.ingest_extracts(lines, stopped).count() == expected


def test_choose_extract_file_matches_reference_sql(spark, sf_small, sf_odd):
    for data_dir in (sf_small, sf_odd):
        assert_same_rows(EI.choose_extract_file(spark, data_dir), data_dir, reference_sql("choose_extract_file"))
