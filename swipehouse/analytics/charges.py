"""Refund matching and detection of duplicate and recurring charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipehouse.functions.clock import month_label, month_number, seconds_between
from swipehouse.functions.money import cents, cents_to_decimal
from swipehouse.operators.ordered import OrderedGroups, latest, previous
from swipehouse.operators.rows import filter_completed_purchases, has_status, has_type
from swipehouse.schema import COMPLETED, PURCHASE, REFUND, TIME_ORDER


def match_refunds(transactions: DataFrame) -> DataFrame:
    """As-of join each refund to the card's latest completed purchase at that merchant at or before the refund, if any.

    Refunds and purchases are sorted into one sequence to avoid joining each refund to every candidate purchase.
    """
    keys = ["card_number", "merchant_id"]
    events = transactions.where(
        has_type(REFUND) | (has_type(PURCHASE) & has_status(COMPLETED))
    ).select(
        *keys, *TIME_ORDER, "transaction_amount", has_type(REFUND).alias("is_refund")
    )
    purchase = F.when(~F.col("is_refund"), F.struct(*TIME_ORDER, "transaction_amount"))
    ordered_events = OrderedGroups.of(
        events, keys, ["transaction_date", "is_refund", "transaction_id"]
    )
    return (
        ordered_events.measure(purchase=latest(purchase))
        .rows.where("is_refund")
        .selectExpr(
            "transaction_id AS refund_id",
            *keys,
            "transaction_amount AS refund_amount",
            "purchase.transaction_id AS purchase_id",
            "purchase.transaction_date AS purchase_date",
            "purchase.transaction_amount AS purchase_amount",
            "transaction_amount > purchase.transaction_amount AS exceeds_purchase",
        )
    )


def find_duplicate_charges(
    transactions: DataFrame, within_seconds: float = 300
) -> DataFrame:
    """Find completed purchases at most ``within_seconds`` after another with the same card, merchant and amount."""
    keys = ["card_number", "merchant_id", "transaction_amount"]
    groups = OrderedGroups.of(
        filter_completed_purchases(transactions).select(*keys, *TIME_ORDER),
        keys,
        TIME_ORDER,
    )
    with_previous = groups.measure(
        previous_id=previous("transaction_id"),
        previous_date=previous("transaction_date"),
    )
    gap = seconds_between("previous_date", "transaction_date")
    duplicates = with_previous.rows.where(gap <= within_seconds)
    return duplicates.select(
        "transaction_id", *keys, "previous_id", gap.alias("gap_seconds")
    )


def find_recurring_charges(transactions: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs of consecutive months in which a merchant charged a card the same amount."""
    keys = ["card_number", "merchant_id", "cents"]
    purchases = filter_completed_purchases(transactions).withColumns(
        {"cents": cents(), "month": month_number()}
    )
    # Gaps and islands: month minus row number is constant across consecutive months, so it identifies the run.
    run_id = F.col("month") - F.row_number().over(
        Window.partitionBy(*keys).orderBy("month")
    )
    return (
        purchases.groupBy(*keys, "month")
        .count()
        .withColumn("run", run_id)
        .groupBy(*keys, "run")
        .agg(
            cents_to_decimal("cents").alias("amount"),
            month_label(F.min("month")).alias("first_month"),
            month_label(F.max("month")).alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.sum("count").alias("charges"),
        )
        .where(F.col("months") >= min_months)
        .drop("cents", "run")
    )
