"""Count a corpus's words or phrases in a fixed number of hash buckets, giving an upper bound on each key's count."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from swipehouse.llm.tasks import (
    PACKET_SCHEMA,
    Columns,
    map_partitions,
    map_shards,
    pack_records,
    get_partition_id,
    to_structured_array,
    unpack_records,
)

GROUP_PARTITIONS = 512

_BUCKETS_PER_RANGE = 1 << 16
_BUCKET_COUNT_DTYPE = np.dtype([("bucket", "<i4"), ("count", "<i8")])


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return keys.view(np.int64) & (num_buckets - 1)


def _build_count_packets(
    counts: np.ndarray, first_bucket: int = 0, first_shard: int = 0
) -> Columns:
    """Pack the non-zero counts into one packet per bucket range."""
    nonzero = np.flatnonzero(counts)
    records = to_structured_array(
        _BUCKET_COUNT_DTYPE, bucket=first_bucket + nonzero, count=counts[nonzero]
    )
    return pack_records(first_shard + records["bucket"] // _BUCKETS_PER_RANGE, records)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Columns:
    """Sum the partial counts of one bucket range into a single packet."""
    counts = np.zeros(_BUCKETS_PER_RANGE, np.int64)
    for batch in batches:
        records = unpack_records(batch, _BUCKET_COUNT_DTYPE)
        bucket_ranges, indices = np.divmod(records["bucket"], _BUCKETS_PER_RANGE)
        np.add.at(counts, indices, records["count"].copy())
    return _build_count_packets(
        counts, first_bucket=bucket_ranges[0] * _BUCKETS_PER_RANGE
    )


def count_keys_by_bucket(
    texts: DataFrame,
    key_fn: Callable[[pa.Array], np.ndarray],
    num_buckets: int,
    group_partitions: int = GROUP_PARTITIONS,
) -> np.ndarray:
    """Count the 64-bit keys extracted from the ``text`` column by bucket. ``num_buckets`` must be a power of two.

    Counts are aggregated within groups of partitions and then across groups, so parallelism scales with the corpus.
    """
    num_ranges = math.ceil(num_buckets / _BUCKETS_PER_RANGE)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            np.add.at(counts, assign_buckets(key_fn(batch["text"]), num_buckets), 1)
        yield _build_count_packets(
            counts, first_shard=get_partition_id() // group_partitions * num_ranges
        )

    partition_counts = map_partitions(
        texts.select("text"), count_partition, PACKET_SCHEMA
    )
    group_counts = map_shards(partition_counts, _add_up, PACKET_SCHEMA)
    totals = np.zeros(num_buckets, np.int64)
    for batch in (
        map_shards(group_counts, _add_up, PACKET_SCHEMA).toArrow().to_batches()
    ):
        records = unpack_records(batch, _BUCKET_COUNT_DTYPE)
        totals[records["bucket"]] = records["count"]
    return totals
