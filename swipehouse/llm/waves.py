"""Split a shuffle several times larger than the corpus into waves, each covering part of the key space.

A key's top two bits determine its wave. If a key inherits those bits from one of its words, the other waves can skip
computing it entirely.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_WAVE_BIT_SHIFT = 62
_SMALL_JOB_TASKS = 24


def get_wave_count(num_tasks: float) -> int:
    """Return the wave count for a job of ``num_tasks`` tasks. Each wave rescans the texts, so small jobs use fewer."""
    return 1 if num_tasks <= 1 else 2 if num_tasks <= _SMALL_JOB_TASKS else 4


def copy_wave_bits(source_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the unsigned ``keys`` with their top two bits replaced by those of ``source_keys``."""
    return keys ^ (keys ^ source_keys) >> _WAVE_BIT_SHIFT << _WAVE_BIT_SHIFT


class Wave(NamedTuple):
    """One of ``waves`` partitions of the key space."""

    number: int = 0
    waves: int = 1

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned keys that belong to this wave."""
        return np.flatnonzero(
            (keys >> _WAVE_BIT_SHIFT).astype(np.uint8) & self.waves - 1 == self.number
        )

    def holds(self, column: str) -> Column:
        """Build a filter for this wave's signed keys. Range predicates let a scan skip the other waves' files."""
        high_bits = [bits for bits in range(-2, 2) if bits % self.waves == self.number]
        return reduce(
            or_,
            [
                F.col(column).between(
                    bits << _WAVE_BIT_SHIFT, (bits + 1 << _WAVE_BIT_SHIFT) - 1
                )
                for bits in high_bits
            ],
        )
