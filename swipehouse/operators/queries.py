"""Named queries that run individual steps of the monthly workflow on a snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from swipehouse.months import Month
from swipehouse.operators import rows, usage
from swipehouse.sources.snapshot import DEFAULT_RUN_DATE, Snapshot


def period_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source transactions with the warehouse's year and month partition columns."""
    return rows.with_period(Snapshot(spark, data_dir).transactions())


def previous_month_filter(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the source transactions that a monthly run loads: those dated in the month before ``run_date``."""
    return Snapshot(spark, data_dir).transactions_of(Month.before(run_date))


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse rows with the status uppercased, as in the reports."""
    return rows.normalize_status(Snapshot(spark, data_dir).warehouse())


def completed_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse rows whose status is exactly ``Completed``; other spellings are excluded."""
    return rows.filter_by_status(Snapshot(spark, data_dir).warehouse())


def stamp_period(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return warehouse rows dated last month, overwriting their stored year and month with that period."""
    last_month_df = rows.filter_previous_month(
        Snapshot(spark, data_dir).warehouse(), run_date
    )
    return rows.stamp_period(last_month_df, Month.before(run_date))


def card_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total spend, transaction count and average amount per card over the whole warehouse."""
    return usage.card_usage(Snapshot(spark, data_dir).warehouse())


def monthly_card_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count, total spend and average amount per month and card over the full source history."""
    return usage.monthly_summary(Snapshot(spark, data_dir).transactions())


def order_by_spend(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return last month's summary per card by descending spend, computed without querying the source database."""
    last_month_df = rows.filter_previous_month(
        Snapshot(spark, data_dir).transactions(), run_date
    )
    return usage.order_by_spend(usage.monthly_summary(last_month_df))


def attach_card_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each source transaction to its card's usage, aggregated from the warehouse."""
    snapshot = Snapshot(spark, data_dir)
    return usage.attach_usage(
        snapshot.transactions(), usage.card_usage(snapshot.warehouse())
    )
