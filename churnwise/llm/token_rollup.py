"""Token totals by source, language and tokenizer version, maintained from changes.

A batch of changes holds documents that came, went or were counted anew. It is summed up
to signed differences per group, which are stored under the batch's name and made valid
by a commit record written last. Totals are the sum over committed batches, so they never
need the documents again. A batch that is sent twice counts once, and one that was
stopped half-way counts only after it is sent again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from churnwise.llm.storage import read_texts
from churnwise.llm.tokens import encoder, read_vocabulary, token_ids

KEYS = ("source", "lang", "tokenizer")
_DELTAS = "source string, lang string, tokenizer string, documents long, tokens long"
_COMMITS = "batch string, attempt string"


def count_tokens(docs: DataFrame, vocabulary: str, tokenizer: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, tokens`` of whole documents; a null text has no tokens."""
    ranks = read_vocabulary(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(ranks)
        for batch in batches:
            counts = [len(token_ids(encoding, text.as_py() or "")) for text in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(counts, pa.int64())],
                                             ["doc_id", "source", "lang", "tokens"])

    return (read_texts(docs, "source", "lang").mapInArrow(count, "doc_id long, source string, lang string, tokens long")
            .select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), "tokens"))


def differences(changes: DataFrame) -> DataFrame:
    """Signed documents and tokens per group of ``changes`` (op, source, lang, tokenizer, tokens, old_tokens).

    ``insert`` adds a document with ``tokens``, ``delete`` takes one with ``old_tokens``
    away and ``revise`` replaces ``old_tokens`` by ``tokens``. Null counts are 0, null keys
    form groups of their own, and an unknown ``op`` fails the batch.
    """
    new, old = F.coalesce("tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    op = F.col("op")
    unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(op, F.lit("null")))).cast("long")
    signed = changes.select(
        *KEYS, F.when(op == "insert", 1).when(op == "delete", -1).when(op == "revise", 0).otherwise(unknown).alias("d"),
        F.when(op == "insert", new).when(op == "delete", -old).otherwise(new - old).alias("t"))
    return signed.groupBy(*KEYS).agg(F.sum("d").alias("documents"), F.sum("t").alias("tokens"))


def _commits(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(_COMMITS).parquet(f"{root}/commits")
    except AnalysisException:  # nothing committed yet
        return spark.createDataFrame([], _COMMITS)


def apply_batch(changes: DataFrame, root: str, batch: str) -> bool:
    """Add a batch of changes to the rollup at ``root``; False if it was committed before."""
    spark = changes.sparkSession
    if _commits(spark, root).where(F.col("batch") == batch).count():
        return False
    attempt = uuid.uuid4().hex
    differences(changes).withColumn("attempt", F.lit(attempt)).write.partitionBy("attempt").mode("append").parquet(f"{root}/deltas")
    spark.createDataFrame([(batch, attempt)], _COMMITS).coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return True


def totals(spark: SparkSession, root: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches; emptied groups are left out.

    Should two writers commit the same batch at once, one of their attempts counts.
    """
    valid = _commits(spark, root).groupBy("batch").agg(F.min("attempt").alias("attempt")).select("attempt")
    if not valid.count():
        return spark.createDataFrame([], _DELTAS)
    deltas = spark.read.schema(f"{_DELTAS}, attempt string").parquet(f"{root}/deltas")
    return (deltas.join(valid, "attempt", "left_semi").groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0"))
