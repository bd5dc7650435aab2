"""Detect transactions that satisfy the source's constraints but violate business rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipehouse.functions.text import expiry_date, is_set
from swipehouse.schema import PAYMENT_METHODS, STATUSES, TRANSACTION_TYPES


def check_consistency(transactions: DataFrame) -> DataFrame:
    """Return one row per transaction and violated rule. A rule that evaluates to null is not a violation."""
    expiry = F.col("expiry")
    rules = {
        "unknown_status": ~F.col("transaction_status").isin(*STATUSES),
        "unknown_type": ~F.col("transaction_type").isin(*TRANSACTION_TYPES),
        "unknown_method": ~F.col("payment_method").isin(*PAYMENT_METHODS),
        "amount_not_positive": F.col("transaction_amount") <= 0,
        "alert_without_flag": is_set("fraud_alert_sent") & ~is_set("fraud_flag"),
        "updated_before_created": F.col("updated_at") < F.col("created_at"),
        "expiry_unreadable": expiry.isNull(),
        "card_expired": F.col("transaction_date").cast("date") > expiry,
    }
    rule_results = transactions.withColumn("expiry", expiry_date()).select(
        "transaction_id",
        *[is_violated.alias(rule) for rule, is_violated in rules.items()],
    )
    return (
        rule_results.unpivot("transaction_id", list(rules), "rule", "broken")
        .where("broken")
        .drop("broken")
    )
