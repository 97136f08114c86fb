"""Joins against sides whose size is checked, and documents as the operators read them."""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

#: Rows of narrow keys (a few numbers each) that every executor can hold: under 100 MB.
BROADCAST_ROWS = 1_000_000


#: Texts that Spark hands to a Python worker at once.
TEXTS_PER_BATCH = 512


def read_texts(docs: DataFrame, *others: str) -> DataFrame:
    """The id, any ``others`` and the text of each document, for functions that read texts in Python.

    Sets the session to send rows to Python in small batches. Texts can be long, and with
    the usual 10,000 rows a batch takes more memory than the work on it.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    return docs.select(F.col("doc_id").cast("long"), *[F.col(c).cast("string") for c in others],
                       F.col("text").cast("string"))


def join_keys(rows: DataFrame, keys: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join wide ``rows`` with a stored table of narrow ``keys``.

    The keys are counted first. Up to ``BROADCAST_ROWS`` they are broadcast, so the wide
    rows stay where they are; beyond that it is an ordinary shuffled join, with the same
    result. ``keys`` should be a table already written, as it is read twice.
    """
    small = keys.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(keys) if small else keys, on, how)


def text_of(column: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


@F.pandas_udf(BinaryType())
def _deflate(values: pd.Series) -> pd.Series:
    return pd.Series([None if v is None else zlib.compress(v, 1) for v in values], dtype=object)


@F.pandas_udf(BinaryType())
def _inflate(values: pd.Series) -> pd.Series:
    return pd.Series([None if v is None else zlib.decompress(v) for v in values], dtype=object)


def packed(column: str) -> Column:
    """A text column compressed value by value, for whole texts that must be shuffled and sorted."""
    return _deflate(F.col(column).cast("binary"))


def unpacked(column: str) -> Column:
    """The texts of a ``packed`` column."""
    return _inflate(column).cast("string")
