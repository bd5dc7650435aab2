"""Named queries that export, import or synthesize transactions from a snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from swipehouse.months import Month
from swipehouse.operators import usage
from swipehouse.scratch import new_scratch_folder
from swipehouse.sources import csv_files, synthetic
from swipehouse.sources.snapshot import DEFAULT_RUN_DATE, Snapshot
from swipehouse.warehouse.table import create_scratch_table


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all source transactions to CSV and read them back."""
    export_dir = new_scratch_folder(spark, "export")
    csv_files.write_csv(Snapshot(spark, data_dir).transactions(), export_dir)
    return csv_files.read_csv(spark, export_dir)


def csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the snapshot's CSV files and return every record, either parsed or quarantined verbatim."""
    input_dir = new_scratch_folder(spark, "delivery")
    output_dir = new_scratch_folder(spark, "import")
    csv_files.write_lines_as_csv(Snapshot(spark, data_dir).csv_lines(), input_dir)
    csv_files.import_csv(spark, input_dir, output_dir)
    return csv_files.read_import(spark, output_dir)


def synthetic_transactions(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Generate test transactions that match the source's volume per month and card but hold no real card data."""
    return synthetic.generate_synthetic_copy(
        Snapshot(spark, data_dir).transactions(), seed
    )
