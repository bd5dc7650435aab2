"""Exact spend distributions by card and amount. See ``sketches`` for cheaper approximations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipehouse.functions.clock import month_label, month_number
from swipehouse.functions.money import cents_to_decimal, unrounded_sum
from swipehouse.operators.ordered import (
    OrderedGroups,
    group_size,
    group_total,
    place,
    running_total,
)
from swipehouse.operators.rows import filter_by_status
from swipehouse.operators.usage import aggregate_monthly_cents

CUBE_DIMENSIONS = ("month", "card_type", "card_country", "payment_method")


def get_top_cards(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top cards by completed spend per month and card type, with their share of the group total."""
    group_keys = ["month", "card_type"]
    completed = filter_by_status(transactions)
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("cents"), "card_number"
    )
    # Spark pushes a rank limit below the shuffle, but only if nothing else needs the full window partition.
    # Compute group totals in a separate aggregation, since a second window would prevent that.
    top_cards = (
        aggregate_monthly_cents(completed, "card_type", "card_number")
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top_n)
    )
    totals = aggregate_monthly_cents(completed, "card_type").selectExpr(
        *group_keys, "cents AS group_cents"
    )
    return top_cards.join(totals, group_keys).select(
        month_label("month").alias("month"),
        "card_type",
        "position",
        "card_number",
        cents_to_decimal("cents").alias("total_spent"),
        F.col("transactions").alias("transaction_count"),
        F.try_divide("cents", "group_cents").alias("spend_share"),
    )


def compute_spend_deciles(transactions: DataFrame) -> DataFrame:
    """Bucket each month's cards into deciles by descending spend, with the cumulative spend share per decile."""
    cards = aggregate_monthly_cents(transactions, "card_number").selectExpr(
        "month", "-cents AS descending", "card_number"
    )
    ranked = OrderedGroups.of_costly(
        cards, ["month"], ["descending", "card_number"]
    ).measure(place=place(), size=group_size())
    deciles = (
        ranked.rows.selectExpr(
            "month",
            "int(10 * (place - 1) DIV size) + 1 AS decile",
            "-descending AS cents",
        )
        .groupBy("month", "decile")
        .agg(
            F.count("*").alias("cards"),
            F.sum("cents").alias("total"),
            F.min("cents").alias("least"),
            F.max("cents").alias("most"),
        )
    )
    month_window = Window.partitionBy("month")
    share = F.try_divide(
        F.sum("total").over(month_window.orderBy("decile")),
        F.sum("total").over(month_window),
    )
    return deciles.withColumn("cumulative_share", share).select(
        month_label("month").alias("month"),
        "decile",
        "cards",
        cents_to_decimal("total").alias("total_spent"),
        cents_to_decimal("least").alias("min_card_spent"),
        cents_to_decimal("most").alias("max_card_spent"),
        "cumulative_share",
    )


def compute_amount_percentiles(
    transactions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute nearest-rank amount percentiles per month and payment method. Results are always observed amounts.

    Rows are pre-aggregated into a histogram, so only distinct amounts are sorted.
    """
    group_keys = ["month", "payment_method"]
    histogram = (
        transactions.withColumn("month", month_number())
        .groupBy(*group_keys, "transaction_amount")
        .count()
    )
    ranked = OrderedGroups.of_costly(
        histogram, group_keys, ["transaction_amount"]
    ).measure(reached=running_total("count"), size=group_total("count"))
    pct_exprs = [
        F.expr(
            f"min(IF(reached * 100 >= size * {pct:d}, transaction_amount, NULL)) AS p{pct:d}"
        )
        for pct in percentiles
    ]
    return (
        ranked.rows.groupBy(*group_keys)
        .agg(
            F.sum("count").alias("transaction_count"),
            *pct_exprs,
            F.max("transaction_amount").alias("max_amount"),
        )
        .withColumn("month", month_label("month"))
    )


def usage_cube(transactions: DataFrame) -> DataFrame:
    """Aggregate usage and exact active card counts for every subset of the four dimensions; null means all values.

    ``cube`` with a distinct count would shuffle each card's rows sixteen times. Instead, per-card subtotals (at
    most one per cube cell) are repartitioned by card and then rolled up within each partition.
    """
    subtotals = (
        transactions.withColumn("month", month_number())
        .groupBy("card_number", *CUBE_DIMENSIONS)
        .agg(unrounded_sum().alias("spent"), F.count("*").alias("rows"))
        .repartition("card_number")
    )
    masked_dims = [
        f"IF(getbit(subset, {bit}) = 1, {name}, NULL) AS {name}"
        for bit, name in enumerate(CUBE_DIMENSIONS)
    ]
    per_card = (
        subtotals.withColumn(
            "subset", F.explode(F.lit(list(range(2 ** len(CUBE_DIMENSIONS)))))
        )
        .selectExpr("card_number", "subset", *masked_dims, "spent", "rows")
        .groupBy("card_number", "subset", *CUBE_DIMENSIONS)
        .agg(unrounded_sum("spent").alias("spent"), F.sum("rows").alias("rows"))
    )
    return (
        per_card.groupBy("subset", *CUBE_DIMENSIONS)
        .agg(
            unrounded_sum("spent").alias("total_spent"),
            F.sum("rows").alias("transaction_count"),
            (unrounded_sum("spent") / F.sum("rows")).alias("avg_transaction_amount"),
            F.count("card_number").alias("active_cards"),
        )
        .drop("subset")
        .withColumn("month", month_label("month"))
    )
