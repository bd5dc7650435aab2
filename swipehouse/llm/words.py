"""Vectorized tokenization and hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swipehouse.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    mix64,
    split_by_budget,
)

# Arbitrary sentinel hashes that mark the beginning and end of a text.
BOS_TOKEN = np.uint64(0x243F6A8885A308D3)
EOS_TOKEN = np.uint64(0x13198A2E03707344)
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
# Hash text in chunks of this size to keep the working arrays in the CPU cache.
_CACHED_BYTES = 1 << 18


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte range to 64 bits by summing hashes of its 8-byte chunks and their offsets from the range's end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return mix64(
            (uint64_view[offsets] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * _ODD_MULTIPLIER
        )

    hashes = hash_chunks(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_ranges] - 1) >> 3
    range_ids = np.repeat(long_ranges, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    chunk_hashes = hash_chunks(
        starts[range_ids] + chunk_offsets, lengths[range_ids] - chunk_offsets
    )
    hashes[long_ranges] += np.add.reduceat(
        chunk_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
    )
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and the hash of every word after ASCII lowercasing."""
    offsets, data = flatten_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts.cast(pa.string())), "", " ")
    )
    is_space = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
    boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2]
    return np.diff(np.searchsorted(starts, offsets)), _hash_byte_ranges(
        data, starts, ends - starts
    )


def extend_key(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Extend each n-gram key by one token. A unigram's key is its token hash."""
    return mix64(keys * _ODD_MULTIPLIER + tokens)


@dataclass(frozen=True)
class Tokens:
    """The tokens a language model predicts: each text's word hashes, followed by one ``EOS_TOKEN``."""

    counts: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        chunks = list(
            split_by_budget(pc.binary_length(texts).to_numpy(), _CACHED_BYTES)
        ) or [slice(None)]
        counts, hashes = map(
            np.concatenate,
            zip(*(hash_words(texts[chunk]) for chunk in chunks), strict=True),
        )
        return cls(counts + 1, np.insert(hashes, np.cumsum(counts), EOS_TOKEN))

    @property
    def text_numbers(self) -> np.ndarray:
        return lengths_to_segment_ids(self.counts)

    def previous(
        self, values: np.ndarray, fill_value: np.generic = BOS_TOKEN
    ) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[lengths_to_offsets(self.counts)[:-1]] = fill_value
        return shifted

    def suffix_keys(
        self,
        hashes: np.ndarray,
        max_order: int,
        positions: np.ndarray | slice = slice(None),
    ) -> list[np.ndarray]:
        """Return the keys of the n-grams ending at ``positions`` in ``hashes``, for n from 1 to ``max_order``.

        N-grams that extend past the start of a text are padded with ``BOS_TOKEN``.
        """
        keys = [hashes[positions]]
        while len(keys) < max_order:
            hashes = self.previous(hashes)
            keys.append(extend_key(keys[-1], hashes[positions]))
        return keys[:max_order]
