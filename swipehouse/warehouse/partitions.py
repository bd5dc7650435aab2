"""Helpers for building partition specs, paths and filters, and for collecting a DataFrame's partition values."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from swipehouse.schema import PERIOD_COLUMNS

# A table can subpartition each month into blocks of this many consecutive transaction ids.
ID_BLOCK, IDS_PER_BLOCK = "id_block", 1 << 24
_COLUMNS = (*PERIOD_COLUMNS, ID_BLOCK)

Partition = tuple[int | None, ...]
"""``(year, month)`` or ``(year, month, id_block)``. Values can be null and may not match the rows' dates."""


def get_partition_columns(df: DataFrame) -> list[str]:
    return [name for name in _COLUMNS if name in df.columns]


def is_partition_covered(
    partition: Partition, partitions: Collection[Partition]
) -> bool:
    """Return whether the partition or its parent month is in ``partitions``."""
    return partition in partitions or partition[: len(PERIOD_COLUMNS)] in partitions


def partition_spec(partition: Partition) -> str:
    """Format a partition as a SQL partition spec."""
    parts = zip(_COLUMNS, partition, strict=False)
    return ", ".join(
        f"{name} = {'null' if value is None else int(value)}" for name, value in parts
    )


def partition_folder(partition: Partition) -> str:
    """Return the partition's path relative to the table location."""
    parts = zip(_COLUMNS, partition, strict=False)
    return "/".join(
        f"{name}={'__HIVE_DEFAULT_PARTITION__' if value is None else int(value)}"
        for name, value in parts
    )


def _partition_spec_expr(partitions: Collection[Partition]) -> Column:
    names = _COLUMNS[: max(map(len, partitions), default=len(PERIOD_COLUMNS))]
    return F.expr(
        "concat_ws(', ', "
        + ", ".join(f"'{name} = ' || nvl(string({name}), 'null')" for name in names)
        + ")"
    )


def partition_filter(partitions: Collection[Partition]) -> Column:
    """Build a predicate on partition columns only, to enable partition pruning. Do not mix months and id blocks."""
    return _partition_spec_expr(partitions).isin(
        [partition_spec(partition) for partition in partitions]
    )


def collect_partitions(df: DataFrame) -> set[Partition]:
    """Collect the distinct partition values in ``df``; roughly one per calendar month or id block."""
    return {
        tuple(row) for row in df.select(*get_partition_columns(df)).distinct().collect()
    }


def write_and_collect_partitions(
    df: DataFrame, write: Callable[[DataFrame], None]
) -> set[Partition]:
    """Write ``df`` and return its partition values, using an observation to avoid recomputing it."""
    observation = Observation()
    write(
        df.observe(
            observation,
            F.to_json(F.collect_set(F.array(*get_partition_columns(df)))).alias(
                "partitions"
            ),
        )
    )
    return {tuple(partition) for partition in json.loads(observation.get["partitions"])}


def repartition_by_file_counts(
    stored_df: DataFrame, file_counts: Mapping[Partition, int]
) -> DataFrame:
    """Repartition stored rows so that each table partition is written as the given number of equally sized files.

    Rows are distributed by source file and row index, which is stable across retries and distinguishes duplicates.
    """

    def lookup_by_partition(values: Iterable[int]) -> Column:
        by_spec = F.map_from_arrays(
            F.lit(list(map(partition_spec, file_counts))), F.lit(list(values))
        )
        return by_spec[_partition_spec_expr(file_counts)]

    counts = file_counts.values()
    position = F.hash("_metadata.file_name") + F.col("_metadata.row_index")
    task_id = (
        lookup_by_partition(accumulate(counts))
        - F.pmod(position, lookup_by_partition(counts))
        - 1
    )
    return stored_df.repartitionById(sum(counts), task_id.cast("int"))
