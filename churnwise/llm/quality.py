"""Grade the quality of texts by ordinal regression on rated documents.

A cumulative-link model: hashed features of a text (words, runs of symbols, density and
variety) share one set of weights, and ordered thresholds cut the sum into grades. It
gives each document the chance of every grade, from which come the expected grade and the
chance of reaching the grade that selection asks for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.hashed_text import (HASH_BITS, count_matrix, form_features, minimise, sample_features, score_texts,
                                       sigmoid, telling_slots)
from churnwise.llm.storage import read_texts
from churnwise.session import materialize

#: Rated documents that are used for training, at most, in order of a hash of their id.
SAMPLE_DOCUMENTS = 8_000
#: Features with a weight.
FEATURES = 1024
#: Strength of the quadratic penalty on weights.
PENALTY = 5e-4


def fit_grades(inputs: np.ndarray, grade: np.ndarray, grades: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds of a cumulative logit model for grades 0 to ``grades`` - 1."""
    k = inputs.shape[1]
    row = np.arange(len(grade))

    def thresholds(x: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(x[k], np.exp(x[k + 1:])))

    def gradient(x: np.ndarray) -> np.ndarray:
        cuts = np.concatenate([[-np.inf], thresholds(x), [np.inf]])
        score = inputs @ x[:k].astype(np.float32)
        below, above = (sigmoid(cuts[grade + side] - score) for side in (0, 1))
        below, above = np.where(grade == 0, 0, below), np.where(grade == grades - 1, 1, above)
        chance = np.maximum(above - below, 1e-9)
        by_cut = np.zeros((len(grade), grades + 1))
        by_cut[row, grade + 1] -= above * (1 - above) / chance
        by_cut[row, grade] += below * (1 - below) / chance
        cut = by_cut.mean(0)[1:-1]
        by_score = (1 - above - below) / len(grade)
        steps = np.append(cut.sum(), [cut[j:].sum() * np.exp(x[k + j]) for j in range(1, grades - 1)])
        return np.concatenate([by_score.astype(np.float32) @ inputs + PENALTY * x[:k], steps])

    fitted = minimise(gradient, np.zeros(k + grades - 1))
    return fitted[:k], thresholds(fitted)


def grade_documents(docs: DataFrame, ratings: DataFrame, select_grade: int, least_chance: float = 0.5,
                    sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Return ``doc_id, expected_grade, tail_probability, kept`` for each row of ``docs`` (doc_id, text).

    ``ratings`` (doc_id, grade) grades some documents 0, 1, 2, ...; of several grades for
    one id the lowest counts, and null ones are ignored. ``tail_probability`` is the chance
    of ``select_grade`` or better, and documents with ``least_chance`` or more are kept.
    Null text counts as empty; repeated rows and rows without an id are graded like any
    other, and an empty table gives an empty result. Without two different grades nothing
    can be learned: the expected grade is null and every document is kept.
    """
    rated = materialize(ratings.where("grade >= 0 and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
                        .agg(F.min("grade").cast("int").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id")
                        .limit(sample), "quality")
    grade_of = {r["doc_id"]: r["grade"] for r in rated.collect()}
    found = sample_features(docs, rated.select("doc_id"), form_features)
    grade = np.array([grade_of[i] for i, _ in found], int)
    known = len(set(grade.tolist())) > 1
    weights, cuts = np.zeros(1 << HASH_BITS), np.full(max(select_grade, 1), -np.inf)
    if known:
        slots = [s for _, s in found]
        chosen = telling_slots(slots, grade.astype(float), FEATURES, either_side=True)
        weights[chosen], cuts = fit_grades(count_matrix(slots, chosen), grade, max(grade.max(), select_grade) + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = score_texts(batch.column("text"), form_features, weights)
            reached = 1 - sigmoid(cuts[None, :] - sums[:, None])
            tail = reached[:, select_grade - 1] if select_grade else np.ones(len(sums))
            expected = pa.array(reached.sum(1), mask=np.full(len(sums), not known))
            yield pa.RecordBatch.from_arrays([batch.column(0), expected, pa.array(tail), pa.array(tail >= least_chance)],
                                             ["doc_id", "expected_grade", "tail_probability", "kept"])

    return read_texts(docs).mapInArrow(score, "doc_id long, expected_grade double, tail_probability double, kept boolean")
