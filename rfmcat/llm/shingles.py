"""Word shingles as 64-bit hashes, and MinHash sketches over many texts at once.

Words are runs of characters other than ASCII white space, with A-Z lowered.
A text's shingles are its runs of ``width`` words; a text with fewer words has
one shingle, the whole sequence; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Distinct words whose hashes a task keeps before it starts afresh.
CACHED_WORDS = 1_000_000
#: Shingles sketched together; bounds a task's memory whatever the batch holds.
SKETCHED_TOGETHER = 2_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hash of each word, computed once per distinct word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Hashes of the text's shingles in reading order, repeats included."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    span = min(width, len(h))
    out = np.full(len(h) - span + 1, span, np.uint64)
    for i in range(span):
        out = out * _STEP + h[i : len(h) - span + 1 + i]
    return mix(out)


def texts_of(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def together(sets: Iterable[tuple[object, np.ndarray]]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Gather (tag, shingles) pairs into lists of bounded total size."""
    tags, arrays, total = [], [], 0
    for tag, values in sets:
        tags.append(tag)
        arrays.append(values)
        total += len(values)
        if total >= SKETCHED_TOGETHER:
            yield tags, arrays
            tags, arrays, total = [], [], 0
    if tags:
        yield tags, arrays


def minhash_bands(arrays: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One row per array of at least one shingle: a 64-bit key for each band.

    Two sets of Jaccard similarity s share a given band key with probability
    s**rows, so they share none with probability (1 - s**rows)**bands.
    """
    values = np.concatenate(arrays)
    starts = np.concatenate([[0], np.cumsum([len(a) for a in arrays])[:-1]])
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    keys = np.empty((len(arrays), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(arrays), band + 1, np.uint64)
        for factor in factors[band * rows : (band + 1) * rows]:
            key = key * _STEP + np.minimum.reduceat(values * factor, starts)
        keys[:, band] = mix(key)
    return keys


def long_lists(rows: np.ndarray) -> pa.ListArray:
    """A matrix of 64-bit values as an Arrow column of equally long lists."""
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.reshape(-1).view(np.int64)))
