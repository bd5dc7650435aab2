"""Approximate aggregates using mergeable, bounded-size sketches, where exact results would need a full-table shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from swipehouse.folders import read_or_empty, write_by_month
from swipehouse.operators.rows import with_period
from swipehouse.schema import (
    BIGINT,
    PERIOD_COLUMNS,
    PERIOD_FIELDS,
    TEXT,
    nullable_fields,
)

CARD_SKETCH_SCHEMA = StructType(
    nullable_fields(card_country=TEXT, transactions=BIGINT, cards=BinaryType())
    + PERIOD_FIELDS
)

# HyperLogLog with 2**14 registers takes at most 16 KiB and has a standard error of 0.8%.
_REGISTER_BITS = 14

# Frequent-items sketches are pre-merged in this many tasks to limit the fan-in of the final merge.
_MERGE_TASKS = 256


def write_card_sketches(transactions: DataFrame, sketch_dir: str) -> None:
    """Write a HyperLogLog sketch of cards per month and country, overwriting only the months in the input."""
    sketches = (
        with_period(transactions)
        .groupBy(*PERIOD_COLUMNS, "card_country")
        .agg(
            F.count("*").alias("transactions"),
            F.hll_sketch_agg("card_number", _REGISTER_BITS).alias("cards"),
        )
    )
    write_by_month(sketches, sketch_dir, replace=True)


def active_cards(spark: SparkSession, sketch_dir: str) -> DataFrame:
    """Estimate monthly, yearly and all-time active cards, by country and overall, using only stored sketches."""
    periods = "explode(array(format_string('%04d-%02d', year, month), format_string('%04d', year), 'all')) AS period"
    return (
        read_or_empty(spark, sketch_dir, CARD_SKETCH_SCHEMA)
        .selectExpr(periods, "card_country", "transactions", "cards")
        .groupingSets(
            [["period", "card_country"], ["period"]], "period", "card_country"
        )
        .agg(
            F.sum("transactions").alias("transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("active_cards"),
        )
    )


def estimate_amount_quantiles(
    transactions: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate p50, p95 and p99 per merchant as observed amounts, with rank error up to about ``rank_error``."""
    quantiles = F.percentile_approx(
        "transaction_amount", [0.5, 0.95, 0.99], math.ceil(1 / rank_error)
    )
    return (
        transactions.groupBy("merchant_id")
        .agg(F.count("*").alias("transaction_count"), quantiles.alias("found"))
        .selectExpr(
            "merchant_id",
            "transaction_count",
            "found[0] AS p50",
            "found[1] AS p95",
            "found[2] AS p99",
        )
    )


def find_heavy_hitters(
    transactions: DataFrame,
    dimensions: Sequence[str] = ("card_number", "merchant_id"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find, in one pass, all values in more than ``min_share`` of the rows and none below half that threshold.

    A frequent-items sketch with ``k`` counters has an error of at most 3.5 / k of the row count. It is sized for an
    error of ``min_share / 4``, and values are reported when their estimated share is at least ``0.75 * min_share``.
    """
    num_counters = math.ceil(3.5 / (min_share / 4))
    return (
        transactions.select(*[F.col(name).cast("string") for name in dimensions])
        .unpivot([], None, "dimension", "value")
        .withColumn("merge_task", F.spark_partition_id() % _MERGE_TASKS)
        .groupBy("dimension", "merge_task")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"),
        )
        .groupBy("dimension")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {num_counters}) AS frequent"
            ),
        )
        .select(
            "dimension",
            F.inline("frequent").alias("value", "estimated_count"),
            "total_rows",
        )
        .where(F.col("estimated_count") >= F.col("total_rows") * (0.75 * min_share))
    )
