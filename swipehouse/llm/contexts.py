"""Hash keys for n-gram contexts and their successor words.

A context key is a polynomial hash of its word hashes, so it can be extended at either end. It belongs to the same wave
as its last word. A single word's key is its hash. ``EOS_TOKEN`` pads positions before the start of a text.
"""

from __future__ import annotations

import numpy as np

from swipehouse.llm.waves import copy_wave_bits
from swipehouse.llm.words import EOS_TOKEN, Tokens

ROOT = 0
_HASH_BASE = 0xD1342543DE82EF95


def context_keys(
    tokens: Tokens, max_depth: int, end_positions: np.ndarray
) -> list[np.ndarray]:
    """Return the keys of the contexts ending at ``end_positions``, per depth. Position -1 is the last text's EOS."""
    words = tokens.hashes.take(end_positions)
    keys, positions = [words], end_positions
    for lag in range(1, max_depth):
        positions = positions - (words != EOS_TOKEN)
        words = tokens.hashes.take(positions)
        keys.append(
            copy_wave_bits(keys[0], keys[-1] + words * pow(_HASH_BASE, lag, 1 << 64))
        )
    return keys


def extend_contexts(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the context keys after appending one word to each context."""
    return copy_wave_bits(words, contexts * _HASH_BASE + words)


def successor_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return a key for each (context, next word) pair, in the same wave as the context."""
    return contexts ^ words >> 2


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition keys by their top 22 bits, so sorting by key also sorts by shard."""
    return (keys >> 42) * num_shards >> 22
