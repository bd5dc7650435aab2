"""Clean up after retried loads: duplicate ids, rows in the wrong partition, and rows missing an id or date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipehouse.folders import read_or_empty, write_finished
from swipehouse.operators.rows import with_period
from swipehouse.schema import TRANSACTION_COLUMNS, WAREHOUSE_SCHEMA
from swipehouse.warehouse.partitions import (
    Partition,
    partition_filter,
    collect_partitions,
)
from swipehouse.warehouse.table import WarehouseTable

_VALID_ROW_CONDITION = "transaction_id IS NOT NULL AND transaction_date IS NOT NULL"


def get_latest_rows(df: DataFrame) -> DataFrame:
    """Return the latest valid row per transaction, with year and month recomputed. Ties go to the lowest values."""
    latest_first = Window.partitionBy("transaction_id").orderBy(
        F.desc_nulls_last("updated_at"), *map(F.asc_nulls_last, TRANSACTION_COLUMNS)
    )
    # Spark also applies the rank limit before the shuffle, so each input task emits only one row per id.
    ranked_df = df.where(_VALID_ROW_CONDITION).withColumn(
        "_rank", F.row_number().over(latest_first)
    )
    return with_period(ranked_df.where("_rank = 1").drop("_rank"))


def find_partitions_to_repair(df: DataFrame) -> set[Partition]:
    """Return the partitions that a repair would remove rows from or add rows to. Scans only ids and dates."""
    expected_period = (
        "named_struct('year', year(transaction_date), 'month', month(transaction_date))"
    )
    periods_df = df.selectExpr(
        "transaction_id",
        "struct(year, month) AS filed",
        f"IF({_VALID_ROW_CONDITION}, {expected_period}, NULL) AS proper",
    )
    per_id_df = periods_df.groupBy("transaction_id").agg(
        F.expr("count(*) > 1 OR NOT every(filed <=> proper)").alias("damaged"),
        F.array_union(F.collect_set("filed"), F.collect_set("proper")).alias("places"),
    )
    return collect_partitions(per_id_df.where("damaged").select(F.inline("places")))


def _write_quarantine(invalid_df: DataFrame, quarantine: str) -> None:
    """Write rows to a path keyed by their checksum, so a retry overwrites it and a later repair gets its own."""
    row_count, checksum = invalid_df.agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(20,0)"))
    ).first()
    if row_count:
        write_finished(
            invalid_df, f"{quarantine}/repair={row_count}x{int(checksum) % 2**64:016x}"
        )


def repair(table: WarehouseTable, quarantine: str) -> set[Partition]:
    """Repair the table and return the rewritten partitions. A healthy table is left unchanged.

    Rows missing an id or date are written to ``quarantine`` before they are removed from the table.
    """
    table.finish_rewrite()
    stored_df = table.read()
    if to_repair := find_partitions_to_repair(stored_df):
        affected_df = stored_df.where(partition_filter(to_repair))
        _write_quarantine(
            affected_df.where(f"NOT ({_VALID_ROW_CONDITION})"), quarantine
        )
        table.rewrite(to_repair, get_latest_rows(affected_df))
    return to_repair


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Read the rows quarantined by all previous repairs."""
    return read_or_empty(spark, quarantine, WAREHOUSE_SCHEMA).select(
        *WAREHOUSE_SCHEMA.names
    )
