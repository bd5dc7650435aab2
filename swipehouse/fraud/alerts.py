"""Alert coverage for flagged transactions. Null flags are treated as false throughout."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipehouse.functions.clock import month_label, month_number
from swipehouse.functions.money import cents, cents_to_decimal, money_sum
from swipehouse.functions.text import is_set
from swipehouse.operators.ordered import OrderedGroups, group_total, running_total
from swipehouse.operators.rows import filter_by_status
from swipehouse.schema import TIME_ORDER


def is_alert_pending() -> Column:
    return is_set("fraud_flag") & ~is_set("fraud_alert_sent")


def compute_alert_coverage(transactions: DataFrame) -> DataFrame:
    """Compute flagged totals, fraud rate and alert rate per month, issuing bank and payment method."""
    is_flagged = is_set("fraud_flag")
    return (
        transactions.groupBy(
            month_number().alias("month"), "issuer_bank_name", "payment_method"
        )
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(is_flagged).alias("flagged"),
            F.count_if(is_flagged & is_set("fraud_alert_sent")).alias("alerted"),
            money_sum(cents(), where=is_flagged).alias("flagged_amount"),
        )
        .withColumn("month", month_label("month"))
        .selectExpr(
            "*",
            "flagged / transactions AS fraud_rate",
            "try_divide(alerted, flagged) AS alert_rate",
        )
    )


def find_unsent_alerts(transactions: DataFrame, run_date: date) -> DataFrame:
    """Return flagged transactions with no alert sent, with the card's completed spend strictly after each one."""
    columns = ("card_number", *TIME_ORDER, "transaction_amount")
    completed = filter_by_status(transactions).selectExpr(*columns, "false AS waiting")
    pending_alerts = transactions.where(is_alert_pending()).selectExpr(
        *columns, "true AS waiting"
    )
    completed_count, completed_cents = (
        F.when(~F.col("waiting"), value) for value in (F.lit(1), cents())
    )
    # Pending alerts sort after completed rows with the same timestamp, so only strictly later spend is counted.
    order_by = ["transaction_date", "waiting", "transaction_id"]
    totals = OrderedGroups.of(
        completed.union(pending_alerts), ["card_number"], order_by
    ).measure(
        count_so_far=running_total(completed_count),
        count_ever=group_total(completed_count),
        cents_so_far=running_total(completed_cents),
        cents_ever=group_total(completed_cents),
    )
    return totals.rows.where("waiting").select(
        "transaction_id",
        "card_number",
        "transaction_date",
        "transaction_amount",
        F.datediff(F.lit(run_date), "transaction_date").alias("waiting_days"),
        F.expr("count_ever - count_so_far").alias("later_count"),
        cents_to_decimal(F.expr("cents_ever - cents_so_far")).alias("later_amount"),
    )
