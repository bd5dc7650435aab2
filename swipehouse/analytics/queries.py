"""Named queries for card, cardholder and merchant spend analytics on a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipehouse.analytics import (
    cards,
    charges,
    distribution,
    holders,
    merchants,
    settlement,
    sketches,
)
from swipehouse.scratch import new_scratch_folder
from swipehouse.sources.snapshot import Snapshot
from swipehouse.warehouse.table import ensure_database, allocate_scratch_database


def card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 card table with a new version per reissue or change in holder details."""
    database, location = allocate_scratch_database(spark)
    ensure_database(spark, database, location)
    cards.write_card_versions(
        Snapshot(spark, data_dir).transactions(), f"{database}.card_history"
    )
    return spark.table(f"{database}.card_history")


def card_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card's month-to-date and cumulative spend at each transaction."""
    return cards.compute_running_spend(Snapshot(spark, data_dir).transactions())


def card_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend per card, with month-over-month change and a three-month moving average."""
    return cards.compute_monthly_trend(Snapshot(spark, data_dir).transactions())


def card_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly statement per card that nets refunds and carries the balance forward."""
    return cards.build_monthly_statements(Snapshot(spark, data_dir).transactions())


def card_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card retention and spend by cohort and months since first activity."""
    return cards.compute_cohort_retention(Snapshot(spark, data_dir).transactions())


def top_cards_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-spending cards per month and card type, with their share of spend."""
    return distribution.get_top_cards(Snapshot(spark, data_dir).transactions())


def spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend concentration by card decile."""
    return distribution.compute_spend_deciles(Snapshot(spark, data_dir).transactions())


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and upper percentiles of transaction amounts per month and payment method."""
    return distribution.compute_amount_percentiles(
        Snapshot(spark, data_dir).transactions()
    )


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage totals for every combination of month, card type, country and payment method."""
    return distribution.usage_cube(Snapshot(spark, data_dir).transactions())


def merchant_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly completed, pending and failed transaction totals and the failure rate per merchant."""
    return merchants.build_monthly_report(Snapshot(spark, data_dir).transactions())


def merchant_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchant pairs with at least five cards in common."""
    return merchants.compute_affinity(Snapshot(spark, data_dir).transactions())


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its most likely purchase, identifying refunds that are unmatched or exceed the purchase."""
    return charges.match_refunds(Snapshot(spark, data_dir).transactions())


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges: same card, merchant and amount within five minutes."""
    return charges.find_duplicate_charges(Snapshot(spark, data_dir).transactions())


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions: the same amount charged by one merchant in three or more consecutive months."""
    return charges.find_recurring_charges(Snapshot(spark, data_dir).transactions())


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and wait times for each transaction status transition."""
    return settlement.compute_status_transitions(Snapshot(spark, data_dir).changes())


def pending_exposure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day pending amount per issuing bank."""
    return settlement.compute_pending_exposure(Snapshot(spark, data_dir).changes())


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, yearly and all-time active cards per country from stored monthly sketches."""
    sketch_dir = new_scratch_folder(spark, "card-sketches")
    sketches.write_card_sketches(Snapshot(spark, data_dir).transactions(), sketch_dir)
    return sketches.active_cards(spark, sketch_dir)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p95 and p99 transaction amounts per merchant."""
    return sketches.estimate_amount_quantiles(Snapshot(spark, data_dir).transactions())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards and merchants that account for more than about 0.5% of all transactions."""
    return sketches.find_heavy_hitters(Snapshot(spark, data_dir).transactions())


def holder_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly usage per raw holder name and billing address, across all of the holder's cards."""
    return holders.aggregate_usage_by_raw_holder(
        Snapshot(spark, data_dir).transactions()
    )


def holder_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve cards to holders, handling name collisions, address changes and address spelling variants."""
    return holders.resolve_holders(Snapshot(spark, data_dir).transactions())


def resolved_holder_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly usage per resolved holder, across cards, address changes and spelling variants."""
    return holders.aggregate_usage_by_resolved_holder(
        Snapshot(spark, data_dir).transactions()
    )
