"""Staleness checks that measure source changes since each month's report was published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipehouse.functions.clock import month_label, month_number
from swipehouse.functions.money import cents, money_sum
from swipehouse.functions.text import is_set
from swipehouse.operators.changes import is_deletion, get_latest_changes
from swipehouse.plans.monthly import count_runs_per_month


def late_arrivals(transactions: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize, per reported month, the transactions created or updated after its last workflow run started."""
    # Safe to broadcast: at most one row per calendar month.
    cutoffs = F.broadcast(count_runs_per_month(runs))
    is_late, is_updated = (
        is_set(F.col(name) > F.col("cut_off")) for name in ("created_at", "updated_at")
    )
    return (
        transactions.withColumn("month", month_number())
        .join(cutoffs, "month")
        .groupBy("month", "cut_off")
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(is_late).alias("late_entries"),
            money_sum(cents(), where=is_late).alias("late_amount"),
            F.count_if(is_updated & ~is_late).alias("later_updates"),
            F.count_distinct(F.when(is_late | is_updated, F.col("card_number"))).alias(
                "affected_cards"
            ),
        )
        .withColumn("month", month_label("month"))
    )


def compute_restated_totals(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the monthly card totals affected by a change log, with their before and after values.

    The updated table is never built: old versions of changed rows are subtracted and their new versions added.
    """
    columns = (
        "transaction_id",
        month_number().alias("month"),
        "card_number",
        cents().alias("cents"),
    )
    existing = transactions.select(*columns)
    latest = get_latest_changes(changes.select(*columns, "change_id", "op"))

    def with_weights(df: DataFrame, before_weight: int, after_weight: int) -> DataFrame:
        return df.selectExpr(
            "month",
            "card_number",
            "cents",
            f"{before_weight} AS before",
            f"{after_weight} AS after",
        )

    return (
        with_weights(existing, 1, 1)
        .union(
            with_weights(
                existing.join(
                    latest.select("transaction_id"), "transaction_id", "left_semi"
                ),
                0,
                -1,
            )
        )
        .union(with_weights(latest.where(~is_deletion()), 0, 1))
        .groupBy("month", "card_number")
        .agg(
            F.sum("before").alias("count_before"),
            F.sum("after").alias("count_after"),
            money_sum(F.expr("before * cents")).alias("spent_before"),
            money_sum(F.expr("after * cents")).alias("spent_after"),
        )
        .where("count_before != count_after OR spent_before != spent_after")
        .withColumn("month", month_label("month"))
    )
