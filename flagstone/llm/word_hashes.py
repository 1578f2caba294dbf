"""Hashes of words and of runs of words, for many texts at once."""

from __future__ import annotations

import numpy as np
import xxhash

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word; words are parted by ASCII white space."""
    words = text.encode().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` words in a row; none if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return words[:0]
    out = words[:n].copy()
    for k in range(1, size):
        out = (out ^ out >> np.uint64(29)) * FACTOR + words[k:n + k]
    out = (out ^ out >> np.uint64(32)) * FACTOR
    return out ^ out >> np.uint64(29)


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` words in a row; a shorter text is one shingle, no words are none."""
    words = word_hashes(text)
    return np.unique(run_hashes(words, min(size, max(len(words), 1))))


class HashFilter:
    """A fixed-size bit set of 64-bit hashes: it may say yes in error, never no."""

    BITS = 28

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def of(cls, hashes) -> HashFilter:
        """From a DataFrame with one long column; at most 32 MB reach the driver, whatever its size."""
        from pyspark.sql import functions as F

        place = F.col(hashes.columns[0]).bitwiseAND((1 << cls.BITS) - 1)
        parts = hashes.select((place / 64).cast("long").alias("word"), (place % 64).cast("int").alias("bit")).groupBy(
            "word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toPandas()
        words = np.zeros(1 << cls.BITS - 6, np.uint64)
        words[parts["word"].to_numpy(np.int64)] = parts["bits"].to_numpy(np.int64).view(np.uint64)
        return cls(words)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes.astype(np.uint64) & np.uint64((1 << self.BITS) - 1)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
