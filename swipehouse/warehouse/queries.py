"""Named queries that run a warehouse job on a scratch copy of a snapshot and return the result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from swipehouse.functions.secrets import Secret
from swipehouse.months import Month
from swipehouse.operators.rows import with_period
from swipehouse.schema import OPTIONAL_COLUMNS
from swipehouse.scratch import new_scratch_folder
from swipehouse.sources.snapshot import DEFAULT_RUN_DATE, Snapshot
from swipehouse.warehouse import (
    compaction,
    encryption,
    merge,
    repair,
    retention,
    staging,
)
from swipehouse.warehouse.table import create_scratch_table


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse table and return its column metadata from the catalog."""
    table = create_scratch_table(
        spark, schema=Snapshot(spark, data_dir).warehouse().schema
    )
    table.ensure()
    return table.describe()


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse rows to a partitioned catalog table and read it back by name."""
    return create_scratch_table(
        spark, holding=Snapshot(spark, data_dir).warehouse()
    ).read()


def typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged rows to the warehouse types and count each row's unparseable flags."""
    return staging.cast_staged_rows(Snapshot(spark, data_dir).staged())


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optional columns of staged rows, with omitted values filled from the source's defaults."""
    filled_df = staging.with_defaults(Snapshot(spark, data_dir).staged())
    return filled_df.select("row_id", "transaction_id", *OPTIONAL_COLUMNS)


def validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged rows, enforcing all source constraints, and return each row's outcome and rejection reasons."""
    snapshot = Snapshot(spark, data_dir)
    table = create_scratch_table(spark, holding=with_period(snapshot.transactions()))
    results_df = staging.load_staged(
        snapshot.staged(), table, new_scratch_folder(spark, "delivery")
    )
    return results_df.select("row_id", "transaction_id", "outcome", "reasons")


def merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse table after merging the source's inserts, updates and deletes."""
    snapshot = Snapshot(spark, data_dir)
    table = create_scratch_table(spark, holding=with_period(snapshot.transactions()))
    merge.merge_changes(table, snapshot.changes())
    return table.read()


def warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired warehouse table: the latest row per transaction, in the correct month partition."""
    table = create_scratch_table(spark, holding=Snapshot(spark, data_dir).warehouse())
    repair.repair(table, new_scratch_folder(spark, "quarantine"))
    return table.read()


def compact_partitions(
    spark: SparkSession,
    data_dir: str,
    target_bytes: int = compaction.DEFAULT_TARGET_BYTES,
    loads: int = 3,
) -> DataFrame:
    """Return the warehouse rows after appending them in several batches and compacting to the target file size."""
    df = Snapshot(spark, data_dir).warehouse()
    table = create_scratch_table(spark)
    table.ensure()
    for batch_df in df.randomSplit([1.0] * loads, seed=1):
        table.append(batch_df)
    compaction.compact(table, target_bytes)
    return table.read()


def encrypt_card_fields(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Return the stored ciphertext and decrypted value of each card number and security code."""
    key = Secret.resolve(secret)
    table = create_scratch_table(spark, schema=encryption.PROTECTED_SCHEMA)
    encryption.store_encrypted(Snapshot(spark, data_dir).transactions(), table, key)
    columns = encryption.CIPHER_COLUMNS
    return encryption.decrypt(table.read(), key).select(
        "transaction_id", *columns.values(), *columns
    )


def redact_old_transactions(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    months_kept: int = 12,
    secret: str | None = None,
) -> DataFrame:
    """Return the warehouse table with sensitive card data and PII redacted from rows past the retention period."""
    table = create_scratch_table(spark, holding=Snapshot(spark, data_dir).warehouse())
    retention.redact(
        table, Month.of(run_date).shifted(-months_kept).start, Secret.resolve(secret)
    )
    return table.read()
