"""Vectorized helpers for ragged arrays: variable-length sequences stored in one flat NumPy array per batch."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` using floor division, which is several times faster in NumPy."""
    return values - values // divisor * divisor


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the stable ``argsort`` of non-negative integers, packing indices into the low bits for a faster sort."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(values, kind="stable")
    packed = values.astype(np.int64)
    packed <<= index_bits
    packed |= np.arange(len(values))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def rank_in_run(*columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of equal rows."""
    return concat_ranges(0, np.diff(run_offsets(*columns)))


def split_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices covering all items. Each costs less than ``budget``, excluding its last item."""
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(costs)[:-1] // budget).tolist()
    ):
        yield slice(start, end)


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from ``data`` and its byte offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def flatten_code_points(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and Unicode code points of a UTF-8 array. The array must not contain nulls."""
    offsets, data = flatten_bytes(values)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return lengths_to_offsets(data & 0xC0 != 0x80)[offsets], code_points
