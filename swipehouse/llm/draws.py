"""Sampling helpers for data mixtures: per-source targets, per-shard allocations and block shuffling."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from swipehouse.llm.arrays import mix64

_FEISTEL_ROUNDS = 6


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess until no share exceeds its cap."""
    shares = [0.0] * len(weights)
    active_indices = [i for i, weight in enumerate(weights) if weight > 0]
    remaining = Fraction(total)
    remaining_weight = sum(Fraction(weights[i]) for i in active_indices)
    for i in sorted(
        active_indices, key=lambda i: Fraction(caps[i]) / Fraction(weights[i])
    ):
        weight = Fraction(weights[i])
        share = min(Fraction(caps[i]), remaining * weight / remaining_weight)
        shares[i], remaining, remaining_weight = (
            float(share),
            remaining - share,
            remaining_weight - weight,
        )
    return shares


def sample_batch_counts(
    quotas: np.ndarray, batch_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Split quotas into batches of ``batch_size`` (the last may be smaller), returning one row of counts per batch.

    Each batch is a multinomial sample weighted by the remaining quota of each source. Any excess over a source's
    quota is resampled from the other sources, so the totals match the quotas exactly.
    """
    remaining = quotas.copy()
    batch_counts = np.zeros(
        (-(-remaining.sum() // batch_size), len(remaining)), np.int64
    )
    for counts in batch_counts:
        while shortfall := min(batch_size - counts.sum(), remaining.sum()):
            sampled = np.minimum(
                rng.multinomial(shortfall, remaining / remaining.sum()), remaining
            )
            counts += sampled
            remaining -= sampled
    return batch_counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` determined by its key.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in range
    (Black and Rogaway, 2002). The full permutation is never materialized.
    """
    permuted = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(permuted))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        high = permuted[pending] >> bits
        low = permuted[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            high, low = low, high ^ (
                mix64(keys[pending] + (low << 8 | round_index)) & mask
            )
        permuted[pending] = high << bits | low
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)
