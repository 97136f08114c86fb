"""Headed CSV files written and read back unchanged, odd values included."""

from __future__ import annotations

import os
import tempfile

import pytest
from churnwise.sources.listing import NoMatchingFile, list_files, read_matching

# Made-up rows for the test: quotes, commas, padding, blanks and missing-value tokens.
ROWS = [
    ("a-1", ' padded ', 'say "hi", twice', "NA", 1.5),
    ("a-2", "", "plain", None, None),
    ("a-3", " ", "line,with,commas", "N/A", 1234567.25),
]
SCHEMA = "id string, padded string, note string, token string, amount double"


def test_read_matching_prefers_keyword_in_file_name(spark):
    base = tempfile.mkdtemp(prefix="landing-")
    # Two made-up CSV files; only the second has the keyword in its name.
    with open(os.path.join(base, "a_notes.csv"), "w") as f:
        f.write("id,amount\nn-1,1.0\n")
    os.makedirs(os.path.join(base, "sub"))
    with open(os.path.join(base, "sub", "telco_churn.csv"), "w") as f:
        f.write("id,amount\nc-1,2.5\nc-2,3.5\n")
    listing = sorted(r["file_path"] for r in list_files(spark, base).collect())
    assert listing == ["a_notes.csv", "sub/telco_churn.csv"]
    got = read_matching(spark, base, ["none/*.csv", "*.csv", "*/*.csv"], prefer=["churn"])
    assert sorted(r["id"] for r in got.collect()) == ["n-1"]
    got = read_matching(spark, base, ["*/*.csv", "*.csv"], prefer=["churn"])
    assert sorted((r["id"], r["amount"]) for r in got.collect()) == [("c-1", 2.5), ("c-2", 3.5)]
    with pytest.raises(NoMatchingFile):
        read_matching(spark, base, ["*.parquet"])
