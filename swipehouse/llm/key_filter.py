"""A Bloom filter of at most 32 MB for dropping non-matching rows before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_WORDS = 1 << 22
_KEYS_PER_WORD = 4
_BIT_SHIFTS = (26, 46, 52, 58)
# Precomputed masks for a key's last two filter bits, indexed by the top 12 bits of the key.
_LAST_BITS = 1 << np.arange(1 << 12) % 64 | 1 << np.arange(1 << 12) // 64


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter. Too many keys saturate it with false positives, but it never gives false negatives."""

    words: np.ndarray

    @classmethod
    def broadcast(cls, hashes: DataFrame) -> Broadcast[BloomFilter]:
        """Build and broadcast a filter from a single-column DataFrame of hashes, which should be cheap to scan."""
        keys = hashes.toDF("key").select(F.col("key").cast("long"))
        words = np.zeros(
            min(_MAX_WORDS, 1 << (keys.count() // _KEYS_PER_WORD).bit_length()),
            np.int64,
        )
        mask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
                for shift in _BIT_SHIFTS
            )
        )
        word_masks = (
            keys.groupBy(F.col("key").bitwiseAND(len(words) - 1))
            .agg(F.bit_or(mask))
            .toArrow()
        )
        words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
        return hashes.sparkSession.sparkContext.broadcast(cls(words))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.astype(np.int64, copy=False)
        masks = _LAST_BITS.take(keys >> _BIT_SHIFTS[-2] & len(_LAST_BITS) - 1)
        for shift in _BIT_SHIFTS[:-2]:
            masks |= 1 << (keys >> shift & 63)
        return self.words.take(keys & len(self.words) - 1) & masks == masks
