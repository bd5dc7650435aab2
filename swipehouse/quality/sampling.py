"""Deterministic, exact-size stratified sampling for audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipehouse.functions.clock import month_label, month_number
from swipehouse.functions.text import is_set
from swipehouse.operators.hot_keys import get_shuffle_partition_count

_STRATUM_COLUMNS = ["month", "flagged"]
_MIN_BAND_BITS = 10


def audit_sample(
    transactions: DataFrame,
    seed: int,
    flagged_one_in: int = 10,
    others_one_in: int = 100,
) -> DataFrame:
    """Sample 1 in N of each month's flagged and unflagged transactions, rounding up, and add sampling weights.

    Each transaction ID is hashed with the seed, and the rows with the lowest hashes are selected. To avoid sorting
    a whole stratum, hashes are counted in narrow ranges (bands) to find the band where the quota is reached. Only
    rows up to that band are shuffled, and each band is ranked separately.
    """
    if min(flagged_one_in, others_one_in) < 1:
        raise ValueError("A sampling interval must be at least 1")
    band_bits = max(
        _MIN_BAND_BITS,
        get_shuffle_partition_count(transactions.sparkSession).bit_length(),
    )
    hashed = transactions.select(
        "transaction_id",
        month_number().alias("month"),
        is_set("fraud_flag").alias("flagged"),
        "card_number",
        "transaction_amount",
        F.xxhash64(F.lit(seed).cast("bigint"), "transaction_id").alias("lot"),
    ).withColumn("band", F.shiftright("lot", 64 - band_bits))

    stratum_window = Window.partitionBy(*_STRATUM_COLUMNS)
    interval_expr = f"IF(flagged, {flagged_one_in:d}, {others_one_in:d})"
    cutoff_bands = (
        hashed.groupBy(*_STRATUM_COLUMNS, "band")
        .count()
        .withColumn("reached", F.sum("count").over(stratum_window.orderBy("band")))
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn(
            "quota", F.expr(f"(stratum_rows + {interval_expr} - 1) DIV {interval_expr}")
        )
        .where("reached - count < quota AND quota <= reached")
        .selectExpr(
            *_STRATUM_COLUMNS,
            "band AS last_band",
            "quota - (reached - count) AS room",
            "stratum_rows",
            "quota",
        )
    )
    band_window = Window.partitionBy(*_STRATUM_COLUMNS, "band").orderBy(
        "lot", "transaction_id"
    )
    # There is one cutoff band per stratum, so at most two rows per calendar month are broadcast.
    return (
        hashed.join(F.broadcast(cutoff_bands), _STRATUM_COLUMNS)
        .where("band <= last_band")
        .withColumn("place", F.row_number().over(band_window))
        .where("band < last_band OR place <= room")
        .select(
            "transaction_id",
            month_label("month").alias("month"),
            "flagged",
            "card_number",
            "transaction_amount",
            "stratum_rows",
            F.expr("stratum_rows / quota").alias("weight"),
        )
    )
