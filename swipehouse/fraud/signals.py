"""Per-card fraud signals: transaction velocity, consecutive failures and amount outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipehouse.functions.clock import seconds_between
from swipehouse.functions.money import cents, cents_to_decimal
from swipehouse.operators.ordered import (
    OrderedGroups,
    previous,
    running_total,
    with_doubled_median,
)
from swipehouse.operators.rows import has_status
from swipehouse.schema import FAILED, TIME_ORDER

# Expand each transaction into four events: one enters both windows, one reads the totals after all entries with
# the same timestamp, and two expire the transaction from the 1-hour and 24-hour windows.
_WINDOW_EVENTS_SQL = """
    stack(4,
          transaction_date,                     false,  1,  1,  cents,
          transaction_date,                     true,   0,  0,  0L,
          transaction_date + INTERVAL 1 HOUR,   false, -1,  0,  0L,
          transaction_date + INTERVAL 24 HOURS, false,  0, -1, -cents
    ) AS (moment, reading, hour_step, day_step, day_cents)"""


def compute_velocity(transactions: DataFrame) -> DataFrame:
    """Compute each transaction's trailing 1-hour and 24-hour card activity and the time since the previous one.

    Spark recomputes a sliding window frame for every row, which is quadratic for high-volume cards. Running totals
    over window entry and exit events give the same result in one pass.
    """
    events = OrderedGroups.of(
        transactions.select("card_number", *TIME_ORDER, cents().alias("cents")),
        ["card_number"],
        ["moment", "reading", "transaction_id"],
        expand=lambda df: df.selectExpr(
            "card_number", "transaction_id", _WINDOW_EVENTS_SQL
        ),
    )
    totals = events.measure(
        count_1h=running_total("hour_step"),
        count_24h=running_total("day_step"),
        spent=running_total("day_cents"),
    )
    transaction_metrics = totals.where(F.col("reading")).measure(
        earlier=previous("moment")
    )
    return transaction_metrics.rows.select(
        "transaction_id",
        "card_number",
        "count_1h",
        "count_24h",
        cents_to_decimal("spent").alias("amount_24h"),
        seconds_between("earlier", "moment").alias("seconds_since_previous"),
    )


def failed_streaks(transactions: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of consecutive failed transactions per card, each with the transaction that ended it, if any."""
    is_failed = has_status(FAILED)
    failed_merchant_id = F.when(is_failed, F.col("merchant_id")).alias("failed_at")
    attempts = transactions.select(
        "card_number", *TIME_ORDER, "transaction_status", failed_merchant_id
    )
    # Gaps and islands: a streak and the row that ends it have the same number of preceding non-failures.
    streak_rows = (
        OrderedGroups.of(attempts, ["card_number"], TIME_ORDER)
        .measure(
            others=running_total((~is_failed).cast("int")),
            follows_failure=previous(is_failed),
        )
        .rows.where(is_failed | F.col("follows_failure"))
        .withColumn("streak", F.col("others") - (~is_failed).cast("int"))
    )
    return (
        streak_rows.groupBy("card_number", "streak")
        .agg(
            F.min(F.struct(*TIME_ORDER)).alias("first"),
            F.max(F.when(is_failed, F.col("transaction_date"))).alias("ended_at"),
            F.count_if(is_failed).alias("failures"),
            F.count_distinct("failed_at").alias("merchants"),
            F.max(
                F.when(~is_failed, F.struct("transaction_id", "transaction_status"))
            ).alias("next"),
        )
        .where(F.col("failures") >= min_failures)
        .selectExpr(
            "first.transaction_id AS first_transaction_id",
            "card_number",
            "first.transaction_date AS started_at",
            "ended_at",
            "failures",
            "merchants",
            "next.transaction_id AS next_transaction_id",
            "next.transaction_status AS next_status",
        )
    )


def amount_outliers(
    transactions: DataFrame, min_score: int = 5, min_transactions: int = 10
) -> DataFrame:
    """Find transactions more than ``min_score`` median absolute deviations (MAD) above their card's median amount.

    The median can fall on a half cent and the MAD on a quarter cent, so they are scaled by 2 and 4 to compare exactly.
    """
    amounts = transactions.select(
        "card_number", "transaction_id", cents().alias("cents")
    )
    by_amount = OrderedGroups.of(amounts, ["card_number"], ["cents", "transaction_id"])
    with_median = with_doubled_median(by_amount, "median_x2").where(
        F.col("group_rows") >= min_transactions
    )
    by_deviation = with_median.reordered(
        distance_x2=F.expr("abs(2 * cents - median_x2)"), tie=F.col("transaction_id")
    )
    return (
        with_doubled_median(by_deviation, "deviation_x4")
        .rows.withColumn("excess_x4", F.expr("4 * cents - 2 * median_x2"))
        .where(
            (F.col("deviation_x4") > 0)
            & (F.col("excess_x4") > F.col("deviation_x4") * min_score)
        )
        .select(
            "transaction_id",
            "card_number",
            cents_to_decimal("cents").alias("amount"),
            F.expr("median_x2 / 200").alias("median_amount"),
            F.expr("deviation_x4 / 400").alias("median_deviation"),
            F.expr("excess_x4 / deviation_x4").alias("score"),
        )
    )
