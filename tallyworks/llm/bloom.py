"""A Bloom filter built with Spark from a table of hashes and probed with NumPy."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Capped at 32 MB regardless of table size. A fuller filter has more false positives, but never false negatives.
MAX_WORDS = 2**22
MIN_WORDS = 2**14
# Each hash sets three bits in one 64-bit word. These shifts extract the bit positions from the hash.
BIT_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame) -> "BloomFilter":
        """Build a filter from the uniformly distributed longs in the `hash` column of a materialized table."""
        num_words = min(max(2 ** rows.count().bit_length(), MIN_WORDS), MAX_WORDS)
        bit_masks = (
            F.expr(f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))")
            for shift in BIT_SHIFTS
        )
        word_index = F.col("hash").bitwiseAND(num_words - 1).alias("place")
        nonzero_words = (
            rows.groupBy(word_index)
            .agg(F.bit_or(reduce(Column.bitwiseOR, bit_masks)).alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64))

    @classmethod
    def full(cls) -> "BloomFilter":
        """Return a filter that matches every hash."""
        return cls(~np.zeros(1, np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        words = self.words[(hashes & (len(self.words) - 1)).view(np.int64)]
        return (
            reduce(
                np.bitwise_and,
                (words >> (hashes >> shift & 63) for shift in BIT_SHIFTS),
            )
            & 1
            == 1
        )
