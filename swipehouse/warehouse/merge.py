"""Merge the source's change log (inserts, updates and deletes) into the warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipehouse.operators.changes import ChangedIds, is_deletion, get_latest_changes
from swipehouse.operators.rows import with_period
from swipehouse.scratch import materialize, scope
from swipehouse.warehouse.partitions import (
    ID_BLOCK,
    Partition,
    partition_filter,
    get_partition_columns,
    collect_partitions,
)
from swipehouse.warehouse.table import WarehouseTable


def merge_changes(table: WarehouseTable, changes_df: DataFrame) -> set[Partition]:
    """Apply a change log that may be unordered or contain duplicates, and return the rewritten partitions."""
    return merge_latest_changes(table, get_latest_changes(changes_df))


def merge_latest_changes(table: WarehouseTable, latest_df: DataFrame) -> set[Partition]:
    """Apply one change per transaction, and return the rewritten partitions.

    Changes do not include the row's previous partition, so the id column is scanned, pruned to the changed ids' blocks
    if the table has id blocks, or otherwise to their range. Only partitions that lose a row or receive a moved row are
    read in full. Insert-only partitions are appended to; a rerun finds the appended rows and replaces them.
    """
    table.finish_rewrite()
    with scope():
        latest_df = materialize(table.with_block(with_period(latest_df)), table.spark)
        changed_ids, target_df = ChangedIds.of(latest_df), table.read()
        if ID_BLOCK in (partition_cols := get_partition_columns(target_df)):
            target_df = target_df.where(
                F.col(ID_BLOCK).isin(
                    [block for *_, block in collect_partitions(latest_df)]
                )
            )
        upserts_df = latest_df.where(~is_deletion()).select(*target_df.columns)
        matched_df = (
            changed_ids.among(target_df)
            .selectExpr("transaction_id", *partition_cols, "true AS was_stored")
            .distinct()
        )
        upsert_keys_df = upserts_df.join(
            matched_df.drop(*partition_cols), "transaction_id", "left"
        ).select(*matched_df.columns)
        partition_flags = (
            matched_df.union(upsert_keys_df)
            .groupBy(*partition_cols)
            .agg(F.bool_or("was_stored"))
            .collect()
        )
        # Rewrite partitions that are not in the catalog yet, since an interrupted append to one would go undetected.
        to_append = {
            row[:-1] for row in partition_flags if not row[-1]
        } & table.partitions()
        # The changes are hash-partitioned; without a rebalance, each task would write a small file to every partition.
        upserts_df = upserts_df.hint("rebalance", *partition_cols)
        if to_rewrite := {row[:-1] for row in partition_flags} - to_append:
            unchanged_df = changed_ids.removed_from(
                table.read().where(partition_filter(to_rewrite))
            )
            table.rewrite(
                to_rewrite,
                unchanged_df.unionByName(
                    upserts_df.where(partition_filter(to_rewrite))
                ),
            )
        if to_append:
            table.append(upserts_df.where(partition_filter(to_append)))
    return to_rewrite
