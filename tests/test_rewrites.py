"""Test that a rewrite writes rows once, moves the files into the table and loses no data if interrupted."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from swipehouse.schema import CHANGE_SCHEMA, WAREHOUSE_SCHEMA
from swipehouse.warehouse import table as tables
from swipehouse.warehouse.journal import Journal
from swipehouse.warehouse.merge import merge_changes
from swipehouse.warehouse.table import WarehouseTable
from tests.compare import rows_of
from tests.made_up import make_change_record, make_df, make_transaction
from tests.probes import recording, stopping_after
from tests.test_warehouse import (
    SPRING_TRANSACTIONS,
    make_external_table,
    collect_transaction_months,
    make_warehouse_table,
)

CROSS_PARTITION_UPDATES = [
    make_change_record(1, "update", make_transaction(1, "2025-04-30")),
    make_change_record(2, "update", make_transaction(3, "2025-06-01")),
]
EXPECTED_TRANSACTION_MONTHS = [(1, 4), (2, 4), (3, 6)]


def test_rewrite_reads_and_writes_rows_once(spark):
    table = make_warehouse_table(
        spark, [*SPRING_TRANSACTIONS, make_transaction(4, None)]
    )
    with recording(spark) as metrics:
        table.rewrite(table.partitions(), table.read())
    assert metrics.rows_scanned == 4
    assert collect_transaction_months(table) == [(1, 3), (2, 4), (3, 5), (4, None)]


@pytest.mark.parametrize(
    "step",
    [
        (WarehouseTable, "_empty"),
        (Journal, "mark_vacated"),
        (tables, "move_data_files"),
    ],
)
def test_interrupted_file_move_does_not_lose_or_duplicate_rows(spark, step):
    table = make_warehouse_table(spark, SPRING_TRANSACTIONS)
    with stopping_after(*step):
        merge_changes(table, make_df(spark, CROSS_PARTITION_UPDATES, CHANGE_SCHEMA))
    assert collect_transaction_months(table) == EXPECTED_TRANSACTION_MONTHS
    table.finish_rewrite()
    assert (
        rows_of(spark.table(table.sql_name).select("transaction_id", "month"))
        == EXPECTED_TRANSACTION_MONTHS
    )


def test_file_in_both_journal_and_table_after_interrupted_move_is_counted_once(
    spark, tmp_path
):
    table = make_external_table(spark, tmp_path)
    table.append(make_df(spark, SPRING_TRANSACTIONS, WAREHOUSE_SCHEMA))
    with stopping_after(Journal, "mark_vacated"):
        merge_changes(table, make_df(spark, CROSS_PARTITION_UPDATES, CHANGE_SCHEMA))
    april_partition = "year=2025/month=4"
    shutil.copytree(
        Path(table.location, "_journal/rows", april_partition),
        Path(table.location, april_partition),
        dirs_exist_ok=True,
    )

    new_cluster_table = make_external_table(spark, tmp_path)
    assert collect_transaction_months(new_cluster_table) == EXPECTED_TRANSACTION_MONTHS
    new_cluster_table.finish_rewrite()
    assert (
        rows_of(spark.read.parquet(table.location).select("transaction_id", "month"))
        == EXPECTED_TRANSACTION_MONTHS
    )
