"""Texts as sets of hashed features, and the optimiser that linear models over them share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnwise.llm.storage import join_keys, read_texts
from churnwise.llm.words import NON_LETTERS, NON_SYMBOLS, SPACES, chunks, mix, word_hashes

#: Features share this many weights by hash.
HASH_BITS = 18
#: A feature is used if so many texts of the sample have it and it is so many standard errors off the mean.
LEAST_TEXTS, LEAST_DEVIATIONS = 3, 2.5
#: Beginnings of words, in bytes, that are features like whole words.
STEM_BYTES = (4, 6)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _distinct(text: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique((text << HASH_BITS) | slot)
    return both >> HASH_BITS, both & ((1 << HASH_BITS) - 1)


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, slot) of every distinct lower-case word of letters and of the beginnings that stems share."""
    hashes, text = word_hashes(data, offsets, NON_LETTERS, STEM_BYTES)
    return _distinct(text, _slots(hashes))


def form_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words, distinct runs of symbols, and how dense, varied and long the text is."""
    n = len(offsets) - 1
    words, of_word = word_hashes(data, offsets, NON_LETTERS)
    symbols, of_symbol = word_hashes(data, offsets, NON_SYMBOLS)
    tokens, of_token = word_hashes(data, offsets, SPACES)
    count = np.maximum(np.bincount(of_token, minlength=n), 1)
    text, slot = _distinct(of_token, _slots(tokens))
    figures = [np.bincount(of_symbol, minlength=n) / count, np.bincount(text, minlength=n) / count,
               np.log2(count), np.log2(1 + np.diff(offsets) / count)]
    steps = [10, 10, 1, 4]
    shape = [_slots(mix(mix(np.full(n, k + 1, np.uint64)) + np.floor(x * s).astype(np.uint64)))
             for k, (x, s) in enumerate(zip(figures, steps))]
    return _distinct(np.concatenate([of_word, of_symbol, *[np.arange(n)] * len(shape)]),
                     np.concatenate([_slots(words), _slots(symbols + np.uint64(1)), *shape]))


def sample_features(docs: DataFrame, sample: DataFrame, features: Callable) -> list[tuple[int, np.ndarray]]:
    """Feature slots of the documents in ``sample`` (a bounded table of doc_id), in order of id."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column(1)):
                text, slot = features(data, offsets)
                cuts = np.searchsorted(text, np.arange(end - first + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first),
                     pa.array([slot[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                    ["doc_id", "slots"])

    texts = read_texts(docs)
    rows = join_keys(texts, sample, "doc_id", "left_semi").mapInArrow(read, "doc_id long, slots binary").collect()
    found = {r["doc_id"]: np.frombuffer(r["slots"], np.int32) for r in sorted(rows, key=lambda r: (r[0], bytes(r[1])))}
    return list(found.items())


def telling_slots(slots: list[np.ndarray], grade: np.ndarray, most: int, either_side: bool = False) -> np.ndarray:
    """The slots whose texts have a higher grade than chance allows (or a lower one too), most telling first."""
    every = np.concatenate([np.empty(0, np.int32), *slots])
    texts = np.bincount(every, minlength=1 << HASH_BITS)
    total = np.bincount(every, np.repeat(grade, [len(s) for s in slots]), 1 << HASH_BITS)
    z = (total - texts * grade.mean()) / np.sqrt(texts * grade.var() + 1e-9) * (texts >= LEAST_TEXTS)
    z = np.abs(z) if either_side else z
    best = np.argsort(-z, kind="stable")[:most]
    return best[z[best] > LEAST_DEVIATIONS]


def count_matrix(slots: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
    """One row per text and one 0/1 column for each slot in ``columns``."""
    place = np.full(1 << HASH_BITS, -1)
    place[columns] = np.arange(len(columns))
    matrix = np.zeros((len(slots), len(columns)), np.float32)
    for row, own in zip(matrix, slots):
        found = place[own]
        row[found[found >= 0]] = 1
    return matrix


def minimise(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 200,
             rate: float = 0.05) -> np.ndarray:
    """Adam over full gradients, with a rate that falls to zero."""
    x, mean, square = start.astype(float), 0.0, 0.0
    for k in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x = x - rate * (1 - (k - 1) / steps) * (mean / (1 - 0.9 ** k)) / (np.sqrt(square / (1 - 0.99 ** k)) + 1e-8)
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def score_texts(texts: pa.Array, features: Callable, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights of each text's features; whole texts are read."""
    scores = np.zeros(len(texts))
    for first, end, data, offsets in chunks(texts):
        text, slot = features(data, offsets)
        scores[first:end] = np.bincount(text, weights[slot], end - first)
    return scores
