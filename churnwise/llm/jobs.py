"""The corpus operators applied to a folder of tables: ``documents``, ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import centroids, exact_dedup, jaccard_join, language_model, mixing, packing, quality, toxicity
from churnwise.sources.tables import read_table


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in as few sequences of at most 1,024 tokens as can be."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), default_vocabulary())


def mix_to_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's target."""
    return mixing.mix_documents(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, and whether its rating was held out of training."""
    scores = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scores.select("doc_id", toxicity.held_out().alias("held_out"), "score", "predicted")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the one that stays of those with its text."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def grades(labels: DataFrame) -> DataFrame:
    """Graded ratings from the two labels: 0 for low quality, 1 for good but toxic texts, 2 for good ones."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                         .when(F.col("quality") == 1, 2).alias("grade"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is likely good enough to keep."""
    return quality.grade_documents(read_table(spark, data_dir, "documents"),
                                   grades(read_table(spark, data_dir, "labels")), select_grade=1)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the smallest id among those linked by similar five-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding among 40, and how far it is from the centre."""
    return centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a word-pair model finds every document; one in five, by a hash of its id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score_texts(read_table(spark, data_dir, "documents"), held_out)
