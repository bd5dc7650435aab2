"""Merchant analytics: transaction status breakdowns and customer overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipehouse.functions.clock import month_label, month_number
from swipehouse.functions.money import cents, money_sum
from swipehouse.operators.overlap import find_overlapping_pairs
from swipehouse.operators.rows import filter_completed_purchases, has_status
from swipehouse.schema import FAILED, STATUSES
from swipehouse.scratch import materialize


def build_monthly_report(transactions: DataFrame) -> DataFrame:
    """Report counts and amounts by status, distinct cards and failure rate per month and merchant."""
    is_known_status = F.col("transaction_status").isin(*STATUSES)
    return (
        transactions.groupBy(month_number().alias("month"), "merchant_id")
        .agg(
            *[
                F.count_if(has_status(status)).alias(f"{status.lower()}_count")
                for status in STATUSES
            ],
            F.count_if(~is_known_status).alias("other_count"),
            *[
                money_sum(cents(), where=has_status(status)).alias(
                    f"{status.lower()}_amount"
                )
                for status in STATUSES
            ],
            F.count_distinct("card_number").alias("cards"),
            (F.count_if(has_status(FAILED)) / F.count("*")).alias("failure_rate"),
        )
        .withColumn("month", month_label("month"))
    )


def compute_affinity(transactions: DataFrame, min_shared_cards: int = 5) -> DataFrame:
    """Find merchant pairs with completed purchases from the same cards. A lift of 1 indicates independence."""
    purchases = filter_completed_purchases(transactions)
    card_merchants = materialize(
        purchases.selectExpr("card_number AS buyer", "merchant_id AS item").distinct()
    )
    total_cards = card_merchants.select(
        F.count_distinct("buyer").cast("double")
    ).scalar()
    return find_overlapping_pairs(card_merchants, min_shared_cards).select(
        F.col("item_a").alias("merchant_a"),
        F.col("item_b").alias("merchant_b"),
        F.col("shared").alias("shared_cards"),
        F.col("buyers_a").alias("cards_a"),
        F.col("buyers_b").alias("cards_b"),
        (F.col("shared") * total_cards / F.expr("double(buyers_a) * buyers_b")).alias(
            "lift"
        ),
    )
