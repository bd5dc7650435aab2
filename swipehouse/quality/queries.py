"""Named queries that run data quality checks on a snapshot's warehouse and source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipehouse.quality import (
    consistency,
    constraints,
    profile,
    reconcile,
    sampling,
    staleness,
)
from swipehouse.sources.snapshot import Snapshot


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse values that violate the source's NOT NULL constraints."""
    return constraints.check_required(Snapshot(spark, data_dir).warehouse())


def check_card_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse rows whose card number is not 16 bytes long."""
    return constraints.check_card_length(Snapshot(spark, data_dir).warehouse())


def check_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse strings that exceed the source column's maximum length."""
    return constraints.check_widths(Snapshot(spark, data_dir).warehouse())


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in the warehouse, whether exact duplicates or conflicting versions."""
    return constraints.check_primary_key(Snapshot(spark, data_dir).warehouse())


def check_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source transactions with unknown codes, expired cards, unexpected alerts or reversed audit timestamps."""
    return consistency.check_consistency(Snapshot(spark, data_dir).transactions())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values, blanks and lengths of every warehouse column."""
    return profile.column_profile(Snapshot(spark, data_dir).warehouse())


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that are missing, extra, changed or duplicated in the warehouse."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile.reconcile_rows(snapshot.transactions(), snapshot.warehouse())


def reconcile_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each warehouse partition's row count and total amount with the source."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile.reconcile_months(snapshot.transactions(), snapshot.warehouse())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the transactions created or updated after each published month's last run."""
    snapshot = Snapshot(spark, data_dir)
    return staleness.late_arrivals(snapshot.transactions(), snapshot.workflow_runs())


def restate_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly card totals changed by late-arriving rows, corrections and deletions."""
    snapshot = Snapshot(spark, data_dir)
    return staleness.compute_restated_totals(
        snapshot.transactions(), snapshot.changes()
    )


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Return a deterministic sample of each month, with weights: 10% of flagged rows and 1% of the rest."""
    return sampling.audit_sample(Snapshot(spark, data_dir).transactions(), seed)
