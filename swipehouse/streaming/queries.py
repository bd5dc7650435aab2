"""Named queries that replay a snapshot table out of order through a streaming job and return the final result."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from swipehouse.operators.rows import with_period
from swipehouse.scratch import new_scratch_folder
from swipehouse.sources.snapshot import Snapshot
from swipehouse.streaming import card_activity, loading, monitoring, usage
from swipehouse.warehouse.table import create_scratch_table


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged rows into a table and return its contents, which exclude quarantined rows."""
    job = loading.StagedIngest(
        create_scratch_table(spark, schema=loading.RECEIVED_SCHEMA),
        new_scratch_folder(spark, "stream"),
    )
    return job.replay(Snapshot(spark, data_dir).staged())


def stream_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse table after merging a CDC stream with duplicate and late events."""
    snapshot = Snapshot(spark, data_dir)
    table = create_scratch_table(
        spark, holding=with_period(snapshot.transactions()), id_blocks=True
    )
    return loading.ChangeMerge(table, new_scratch_folder(spark, "stream")).replay(
        snapshot.changes()
    )


def stream_monthly_card_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's monthly count, total and average, updated incrementally as transactions arrive."""
    job = usage.MonthlySummary(spark, new_scratch_folder(spark, "stream"))
    return job.replay(Snapshot(spark, data_dir).transactions())


def stream_completed_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed spend per card and month, net of corrections and deletes."""
    snapshot = Snapshot(spark, data_dir)
    job = usage.CompletedUsage(
        snapshot.transactions(), new_scratch_folder(spark, "stream")
    )
    return job.replay(snapshot.changes())


def stream_attach_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each new transaction with its card's usage in the previous month."""
    snapshot = Snapshot(spark, data_dir)
    job = usage.UsageEnrichment(
        snapshot.transactions(), new_scratch_folder(spark, "stream")
    )
    return job.replay(snapshot.changes())


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one alert for each transaction in the CDC stream that is flagged but not yet alerted."""
    job = monitoring.FraudAlerts(spark, new_scratch_folder(spark, "stream"))
    return job.replay(Snapshot(spark, data_dir).changes())


def stream_settlement_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pending transactions to their settlements, with nulls for those not settled within seven days."""
    job = monitoring.SettlementMatch(spark, new_scratch_folder(spark, "stream"))
    return job.replay(Snapshot(spark, data_dir).changes())


def stream_issuer_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issuer's volume, failures and fraud flags over one-hour windows sliding every 15 minutes."""
    job = monitoring.IssuerWindows(spark, new_scratch_folder(spark, "stream"))
    return job.replay(Snapshot(spark, data_dir).transactions())


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's activity sessions, such as a shopping trip or a fraud spree."""
    job = card_activity.CardSessions(spark, new_scratch_folder(spark, "stream"))
    return job.replay(Snapshot(spark, data_dir).transactions())


def stream_spend_threshold(
    spark: SparkSession,
    data_dir: str,
    limit: Decimal = card_activity.DEFAULT_SPEND_LIMIT,
) -> DataFrame:
    """Return the transaction at which each card's completed monthly spend first reaches ``limit``."""
    job = card_activity.SpendThreshold(
        spark, new_scratch_folder(spark, "stream"), limit
    )
    return job.replay(Snapshot(spark, data_dir).transactions())
