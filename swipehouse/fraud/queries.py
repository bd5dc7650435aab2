"""Named fraud queries over a snapshot's source transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from swipehouse.fraud import alerts, network, signals
from swipehouse.sources.snapshot import DEFAULT_RUN_DATE, Snapshot


def fraud_alert_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly fraud rate and alert coverage per issuing bank and payment method."""
    return alerts.compute_alert_coverage(Snapshot(spark, data_dir).transactions())


def unsent_fraud_alerts(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find flagged transactions whose alert was never sent, with the card's subsequent spend."""
    return alerts.find_unsent_alerts(Snapshot(spark, data_dir).transactions(), run_date)


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 1-hour and 24-hour card activity for each transaction."""
    return signals.compute_velocity(Snapshot(spark, data_dir).transactions())


def failed_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more failures per card (a sign of card testing) and the transaction after each."""
    return signals.failed_streaks(Snapshot(spark, data_dir).transactions())


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually large transactions per card using median absolute deviation, which is robust to outliers."""
    return signals.amount_outliers(Snapshot(spark, data_dir).transactions())


def common_point_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potentially compromised merchants that many cards used shortly before their first fraud."""
    return network.find_common_points_of_purchase(
        Snapshot(spark, data_dir).transactions()
    )


def linked_card_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of cards connected through shared shipping addresses."""
    return network.find_linked_groups(Snapshot(spark, data_dir).transactions())


def fraud_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each card's nearest flagged card and hop count over shared shipping addresses."""
    return network.compute_link_distances(Snapshot(spark, data_dir).transactions())


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cards and merchants by the risk propagated from flagged cards."""
    return network.propagate_risk(Snapshot(spark, data_dir).transactions())
