"""Hash the words of many texts at once with NumPy, straight from Arrow's buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed together; one longer text is hashed alone.
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes that end a word: the six white-space characters of ASCII.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes that end a run of letters: everything in ASCII but a-z (texts are lower-cased).
NON_LETTERS = (np.arange(256) < 128) & ~((np.arange(256) >= 97) & (np.arange(256) <= 122))
#: Bytes that end a run of symbols: letters, digits and white space.
NON_SYMBOLS = SPACES | ~NON_LETTERS | ((np.arange(256) >= 48) & (np.arange(256) <= 57))

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        def powers(base):
            steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
            steps[0] = 1
            return np.cumprod(steps)
        _powers = powers(_BASE), powers(_INVERSE)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of about ``CHUNK_BYTES``: first row, end row, UTF-8 bytes, offsets."""
    texts = (texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts).cast(pa.large_string())
    texts = texts.fill_null("")
    if not len(texts):
        return
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES,
                beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z lower-cased, and the text each belongs to, in order.

    For each number in ``beginnings``, the first so many bytes of longer words follow."""
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    data = _LOWER[data]
    inside = ~breaks[data]
    new_text = np.zeros(n + 1, bool)
    new_text[offsets[:-1]] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | new_text[1:n]
    ends[:-1] &= ~inside[1:] | new_text[1:n]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    power, inverse = _power_tables(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:n], out=total[1:])
    text = np.searchsorted(offsets, starts, "right") - 1
    hashes, texts = [mix((total[ends] - total[starts]) * inverse[starts])], [text]
    for size in beginnings:
        longer = ends - starts > size
        begun = starts[longer]
        hashes.append(mix((total[begun + size] - total[begun]) * inverse[begun] + np.uint64(size)))
        texts.append(text[longer])
    return (np.concatenate(hashes), np.concatenate(texts)) if beginnings else (hashes[0], text)
