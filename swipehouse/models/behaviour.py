"""Low-cardinality, point-in-time categorical features for transactions.

Features use only the transaction and earlier ones on the same card, never the fraud flags or audit timestamps, which
are populated later. They could therefore be computed in real time and cannot leak the label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipehouse.functions.clock import seconds_between
from swipehouse.functions.text import normalize_address
from swipehouse.operators.ordered import OrderedGroups, place, previous, running_total
from swipehouse.schema import FAILED, PAYMENT_METHODS, TIME_ORDER, TRANSACTION_TYPES

# Number of levels per feature. Levels are numbered from 0.
FEATURE_CARDINALITIES = {
    "time_of_day": 12,
    "method": len(PAYMENT_METHODS) + 1,
    "kind": len(TRANSACTION_TYPES) + 1,
    "declined": 2,
    "destination": 3,
    "size": 10,
    "size_for_card": 9,
    "pause": 10,
}

# Logarithms are summed as integer thousandths, so that the result does not depend on partitioning.
_LOG_SCALE = 1000


def _encode_category(column: str, categories: Sequence[str]) -> Column:
    """Return the value's 1-based index in ``categories``, ignoring case, spaces and hyphens, or 0 if unknown."""
    normalized = F.lit([category.lower().replace("-", "") for category in categories])
    return F.coalesce(
        F.array_position(normalized, F.translate(F.lower(column), " -", "")), F.lit(0)
    )


def _bucketize(value: Column, low: int, high: int) -> Column:
    """Floor ``value``, clamp it to ``[low, high]`` and return a 0-based bucket. Nulls get an extra, final bucket."""
    clamped = F.least(F.greatest(F.floor(value), F.lit(low)), F.lit(high))
    return F.when(value.isNotNull(), clamped).otherwise(high + 1) - low


def with_behaviour_features(
    transactions: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per transaction with its id and date, the ``keep`` columns and the encoded features."""
    log_amount = F.log1p(F.abs("transaction_amount"))
    shipping_address = normalize_address("shipping_address")
    billing_address = normalize_address("billing_address")
    row_features = {
        "time_of_day": F.floor(F.hour("transaction_date") / 2),
        "method": _encode_category("payment_method", PAYMENT_METHODS),
        "kind": _encode_category("transaction_type", TRANSACTION_TYPES),
        "declined": _encode_category("transaction_status", [FAILED]),
        "destination": F.when(shipping_address.isNull(), 0)
        .when(shipping_address != billing_address, 2)
        .otherwise(1),
        "size": _bucketize(log_amount, 0, 8),
    }
    features = transactions.select(
        "card_number",
        *TIME_ORDER,
        *keep,
        F.floor(log_amount * _LOG_SCALE).alias("log_amount"),
        *[level.cast("tinyint").alias(name) for name, level in row_features.items()],
    )
    card_history = OrderedGroups.of(features, ["card_number"], TIME_ORDER).measure(
        seen=place(),
        log_total=running_total("log_amount"),
        earlier=previous("transaction_date"),
    )
    log_amount_deviation = F.expr(
        f"(log_amount - try_divide(log_total - log_amount, seen - 1)) / {_LOG_SCALE}"
    )
    return card_history.rows.select(
        *TIME_ORDER,
        *keep,
        *row_features,
        _bucketize(log_amount_deviation, -4, 3).cast("tinyint").alias("size_for_card"),
        _bucketize(F.log1p(seconds_between("earlier", "transaction_date")) / 2, 0, 8)
        .cast("tinyint")
        .alias("pause"),
    )
