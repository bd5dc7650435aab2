"""Sum the ``count`` field of NumPy records by key within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from swipehouse.llm.tasks import unpack_records

_MAX_BUFFER_BYTES = 64 << 20


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize ``keys``, returning one representative record index per key and the key code of each record."""
    codes, unique_keys = pd.factorize(np.ascontiguousarray(keys))
    indices = np.empty(len(unique_keys), np.int64)
    indices[codes] = np.arange(len(codes))
    return indices, codes


def groups(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative record index per key and, for each record, the total count of its key."""
    indices, codes = numbered(keys)
    sums = np.zeros(len(indices), np.int64)
    # An unpickled dtype is equal but not identical to NumPy's built-in one and would take a slow path without the view.
    np.add.at(sums, codes, np.ascontiguousarray(counts, np.int64).view(np.int64))
    return indices, sums[codes]


def sum_by_key(
    records: np.ndarray, key_func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    indices, counts = groups(key_func(records), records["count"])
    records = records.take(indices)
    records["count"] = counts[indices]
    return records


def _concat_records(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays as raw bytes, which is much faster than NumPy's field-by-field copy."""
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )


def read_shard_records(
    batches: Iterator[pa.RecordBatch],
    dtype: np.dtype,
    key_func: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Read a shard's packed records, partially aggregating them only when the buffer exceeds its size limit."""
    buffer = []
    for batch in batches:
        if sum(chunk.nbytes for chunk in buffer[1:]) > _MAX_BUFFER_BYTES:
            buffer = [sum_by_key(_concat_records(buffer), key_func)]
        buffer.append(unpack_records(batch, dtype))
    return _concat_records(buffer)


def aggregate_shard(
    batches: Iterator[pa.RecordBatch],
    dtype: np.dtype,
    key_func: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Aggregate a shard's packed records into one record per key."""
    return sum_by_key(read_shard_records(batches, dtype, key_func), key_func)
