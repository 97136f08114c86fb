"""Score texts for toxicity with weak supervision.

Only some documents are rated. Many voters look at the others: the groups of a lexicon of
insults, single words and word stems that go with toxic ratings, and the pattern of several
of these at once. A generative label model explains the votes by a hidden label. From the
rated documents it learns how often each voter fires on either side (its accuracy) and how
voters go together beyond that (their correlations), so that ten voters who say the same
do not count ten times. It then labels unrated documents and refines its estimates with
them. A linear classifier over hashed words is trained on the ratings and these posterior
labels, and scores every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.hashed_text import (HASH_BITS, count_matrix, minimise, sample_features, score_texts, sigmoid,
                                       telling_slots, word_features)
from churnwise.llm.storage import read_texts
from churnwise.session import materialize

#: Rated documents that are used for training, at most, in order of a hash of their id.
SAMPLE_DOCUMENTS = 8_000
#: Unrated documents that the label model labels for training, at most, in the same order.
UNRATED_DOCUMENTS = 4_000
#: Documents that score so much or more are toxic.
TOXIC_SCORE = 0.3
#: Words and stems that go with toxic labels: so many are features, and so many that go with ratings voters.
LEARNED_FEATURES, LEARNED_VOTERS = 1024, 64

#: Strength of the quadratic penalty on weights.
PENALTY = 5e-4

#: A small general lexicon of insults, by kind. Each kind is one voter.
LEXICON = {
    "stupidity": "idiot idiots idiotic moron morons moronic stupid dumb dumbass imbecile fool brainless",
    "worth": "worthless useless loser losers failure nobody pathetic pitiful",
    "disgust": "disgusting disgrace gross filthy filth vile repulsive revolting",
    "contempt": "trash garbage scum vermin pig pigs rat clown clowns joke",
    "anger": "hate shut damn hell screw crap",
    "threat": "kill die hurt beat destroy",
}


def _slots_of(words: list[str]) -> np.ndarray:
    data = "\n".join(words).encode()
    return word_features(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[1]


def label_model(voted: np.ndarray, rated: np.ndarray, rounds: int = 3) -> np.ndarray:
    """Posterior probability of the label of each row of ``voted``, by expectation maximisation.

    ``rated`` holds the known labels, NaN elsewhere. The first round learns from these rows
    alone, later ones from all rows; a known label stays as it is. Either class has its own
    mean vote per voter; the covariance of the votes around these means is shared and holds
    the voters' correlations.
    """
    known = ~np.isnan(rated)
    posterior, rows = rated[known], voted[known]
    for _ in range(rounds):
        share = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        high = posterior @ rows / posterior.sum()
        low = (1 - posterior) @ rows / (1 - posterior).sum()
        around = (rows.T @ rows - posterior.sum() * np.outer(high, high)
                  - (1 - posterior).sum() * np.outer(low, low))
        covariance = around / len(rows) + 0.01 * np.eye(voted.shape[1])
        direction = np.linalg.solve(covariance, high - low)
        found = sigmoid((voted - (high + low) / 2) @ direction + np.log(share / (1 - share)))
        posterior, rows = np.where(known, rated, found), voted
    return posterior


def _training_ids(docs: DataFrame, ratings: DataFrame, sample: int, unrated: int) -> DataFrame:
    """Ids to learn from with their ratings, null for those that the label model has to label."""
    order = F.xxhash64("doc_id"), F.col("doc_id")
    usable = (ratings.where("toxic in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max("toxic").cast("int").alias("toxic")))
    others = (docs.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
              .join(usable, "doc_id", "left_anti").withColumn("toxic", F.lit(None).cast("int")))
    return materialize(usable.orderBy(*order).limit(sample).union(others.orderBy(*order).limit(unrated)), "toxicity")


def train(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE_DOCUMENTS,
          unrated: int = UNRATED_DOCUMENTS) -> tuple[np.ndarray, float]:
    """Weights and intercept of the classifier, from ``ratings`` (doc_id, toxic) and the texts of ``docs``.

    Ratings other than 0 and 1 are ignored, and of several for one id the highest counts.
    Without both kinds of ratings nothing is learned and every score is low.
    """
    ids = _training_ids(docs, ratings, sample, unrated)
    label = {r["doc_id"]: np.nan if r["toxic"] is None else r["toxic"] for r in ids.collect()}
    found = sample_features(docs, ids.select("doc_id"), word_features)
    rated = np.array([label[i] for i, _ in found], float)
    known = ~np.isnan(rated)
    if not 0 < rated[known].sum() < known.sum():
        return np.zeros(1 << HASH_BITS), -4.0
    slots = [s for _, s in found]
    kinds = [_slots_of(words.split()) for words in LEXICON.values()]
    lexicon = np.column_stack([count_matrix(slots, kind).sum(1) for kind in kinds])
    voters = count_matrix(slots, telling_slots([s for s, k in zip(slots, known) if k], rated[known], LEARNED_VOTERS))
    several = [voters.sum(1) > n for n in (1, 2)]
    target = label_model(np.column_stack([lexicon > 0, voters, *several]).astype(float), rated)
    learned = telling_slots(slots, target, LEARNED_FEATURES)
    inputs = np.column_stack([count_matrix(slots, learned), lexicon])

    def gradient(x: np.ndarray) -> np.ndarray:
        error = (sigmoid(inputs @ x[:-1].astype(np.float32) + x[-1]) - target) / len(inputs)
        return np.append(error.astype(np.float32) @ inputs + PENALTY * x[:-1], error.sum())

    fitted = minimise(gradient, np.append(np.zeros(inputs.shape[1]), -2.0))
    weights = np.zeros(1 << HASH_BITS)
    weights[learned] = fitted[:len(learned)]
    for kind, weight in zip(kinds, fitted[len(learned):]):
        weights[kind] += weight
    return weights, float(fitted[-1])


def held_out() -> Column:
    """Whether a document is kept for evaluation: a fixed quarter of all ids."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def _scorer(docs: DataFrame, ratings: DataFrame, sample: int) -> Callable[[pa.Array], np.ndarray]:
    """Scores for a column of texts, by a classifier that has not seen held-out documents."""
    weights, intercept = train(docs.where(~held_out()), ratings.where(~held_out()), sample)
    weights = weights.astype(np.float32)
    return lambda texts: sigmoid(score_texts(texts, word_features, weights) + intercept)


def drop_toxic(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """The rows of ``docs``, all columns, that score below ``TOXIC_SCORE``.

    Each row is judged by its text alone: repeated rows stay or go together, null counts as
    empty and stays unless texts without words are likely toxic, and an empty table stays empty.
    """
    score = _scorer(docs, ratings, sample)

    @F.pandas_udf("double")
    def toxic_score(texts: pd.Series) -> pd.Series:
        return pd.Series(score(pa.array(texts, pa.large_string())))

    return docs.where(toxic_score(F.col("text").cast("string")) < TOXIC_SCORE)


def score_toxicity(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Return ``doc_id, score, predicted`` for each row of ``docs`` (doc_id, text).

    The classifier learns from the rated documents that are not held out. Null text counts
    as empty and gets the score of a text without words; repeated rows and rows without an
    id are scored like any other, and an empty table gives an empty result.
    """
    score_column = _scorer(docs, ratings, sample)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_column(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores),
                                              pa.array((scores >= TOXIC_SCORE).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return read_texts(docs).mapInArrow(score, "doc_id long, score double, predicted int")
