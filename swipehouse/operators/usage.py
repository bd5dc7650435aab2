"""Card usage metrics: total spend, transaction count and average transaction amount."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipehouse.functions.clock import month_label, month_number
from swipehouse.functions.money import cents, unrounded_mean, unrounded_sum
from swipehouse.operators.hot_keys import HotKeys, lookup_join
from swipehouse.operators.ordered import OrderedGroups, latest, place, previous


def usage_aggregates() -> list[Column]:
    """Return the three usage aggregates. Refunds are summed like purchases; null IDs and null amounts are ignored."""
    return [
        unrounded_sum().alias("total_spent"),
        F.count("transaction_id").alias("transaction_count"),
        unrounded_mean().alias("avg_transaction_amount"),
    ]


def card_usage(
    transactions: DataFrame, keys: Sequence[str] = ("card_number",)
) -> DataFrame:
    """Aggregate usage by ``keys``, per card by default. Null keys form their own group."""
    return transactions.groupBy(*keys).agg(*usage_aggregates())


def attach_usage(
    transactions: DataFrame,
    usage: DataFrame | None = None,
    keys: Sequence[str] = ("card_number",),
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left join transactions to their card's usage, with join keys first. Null or unmatched cards get null usage.

    If ``usage`` is not provided, it is computed from ``transactions``.
    """
    usage = card_usage(transactions, keys) if usage is None else usage
    return lookup_join(transactions, usage, keys, hot=hot_keys)


def monthly_summary(transactions: DataFrame) -> DataFrame:
    """Compute count, total and average per month and card. Also supports streaming DataFrames."""
    return (
        transactions.groupBy(month_number().alias("month"), "card_number")
        .agg(
            F.count("transaction_id").alias("total_transactions"),
            unrounded_sum().alias("total_spent"),
            unrounded_mean().alias("avg_transaction_amount"),
        )
        .withColumn("month", month_label("month"))
    )


def aggregate_monthly_cents(transactions: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``cents`` and ``transactions`` per key and ``month`` number.

    Even a hot key yields only one row per calendar month, so downstream windows by key are safe from skew.
    """
    return transactions.groupBy(*keys, month_number().alias("month")).agg(
        F.sum(cents()).alias("cents"), F.count("*").alias("transactions")
    )


def order_by_spend(summary: DataFrame) -> DataFrame:
    """Sort by total spend descending with nulls last, breaking ties by card number."""
    return summary.orderBy(F.desc_nulls_last("total_spent"), "card_number")


def with_spend_rank(summary: DataFrame) -> DataFrame:
    """Add ``spend_rank``: 1 plus the number of cards that spent at least a cent more in the same month."""
    cards = summary.withColumn("_descending", -cents("total_spent"))
    is_new_rank = ~F.col("_descending").eqNullSafe(F.col("_above"))
    return (
        OrderedGroups.of_costly(cards, ["month"], ["_descending", "card_number"])
        .measure(_place=place(), _above=previous("_descending"))
        .measure(spend_rank=latest(F.when(is_new_rank, F.col("_place"))))
        .rows.select(*summary.columns, "spend_rank")
    )
