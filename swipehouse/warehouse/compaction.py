"""Compact partitions to a target file size, without modifying rows or moving them between partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipehouse.warehouse.partitions import (
    Partition,
    partition_filter,
    get_partition_columns,
)
from swipehouse.warehouse.table import WarehouseTable

DEFAULT_TARGET_BYTES = 128 * 2**20

# Rewriting changes the compression ratio. Without this tolerance, each compaction would trigger another.
_FILE_SIZE_TOLERANCE = 2


def partition_sizes(table: WarehouseTable) -> DataFrame:
    """Return ``files``, ``rows``, ``bytes`` and ``largest_file`` per partition, using only file metadata."""
    table_df = table.read()
    metadata_df = table_df.select(
        *get_partition_columns(table_df), "_metadata.file_path", "_metadata.file_size"
    )
    file_stats_df = metadata_df.groupBy(*metadata_df.columns).count()
    return file_stats_df.groupBy(*get_partition_columns(table_df)).agg(
        F.count("*").alias("files"),
        F.sum("count").alias("rows"),
        F.sum("file_size").alias("bytes"),
        F.max("file_size").alias("largest_file"),
    )


def plan_compaction(
    table: WarehouseTable, target_bytes: int = DEFAULT_TARGET_BYTES
) -> dict[Partition, int]:
    """Return the target file count for each partition with too many files or an oversized file."""
    if target_bytes < 1:
        raise ValueError("The target size must be positive")
    plan, stats_df = {}, partition_sizes(table)
    for stats in stats_df.collect():
        target_files = max(round(stats.bytes / target_bytes), 1)
        if (
            stats.files >= target_files * _FILE_SIZE_TOLERANCE
            or stats.largest_file > target_bytes * _FILE_SIZE_TOLERANCE
        ):
            plan[stats[: len(get_partition_columns(stats_df))]] = target_files
    return plan


def compact(
    table: WarehouseTable, target_bytes: int = DEFAULT_TARGET_BYTES
) -> set[Partition]:
    """Compact the partitions that need it and return them. Other partitions are left untouched."""
    table.finish_rewrite()
    if plan := plan_compaction(table, target_bytes):
        table.rewrite(
            plan, table.read().where(partition_filter(plan)), file_counts=plan
        )
    return set(plan)
