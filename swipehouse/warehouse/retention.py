"""Redact sensitive card data and PII from old transactions, keeping the fields needed for accounting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipehouse.functions.clock import timestamp_ntz_lit
from swipehouse.functions.secrets import Secret
from swipehouse.months import Month
from swipehouse.warehouse.partitions import (
    Partition,
    partition_filter,
    collect_partitions,
)
from swipehouse.warehouse.table import WarehouseTable

ERASED_COLUMNS = (
    "card_holder_name",
    "card_expiry",
    "cvv_code",
    "billing_address",
    "shipping_address",
)

# A token is the same length as a card number: this prefix, ten characters of a keyed digest, and the last four digits.
_TOKEN_PREFIX = "~~"
_TOKEN_PATTERN = rf"(?s)\A{_TOKEN_PREFIX}[A-Za-z0-9+/]{{10}}.{{0,4}}\z"


def _is_past_retention(cutoff: date) -> Column:
    """Check age by transaction date, falling back to creation time, then partition. Unknown age counts as expired."""
    expired_by_date = F.coalesce("transaction_date", "created_at") < timestamp_ntz_lit(
        cutoff
    )
    expired_by_partition = (
        F.expr("bigint(year) * 12 + coalesce(month, 12) - 1") < Month.of(cutoff).number
    )
    return F.coalesce(expired_by_date, expired_by_partition, F.lit(True))


def _has_untokenized_card() -> Column:
    return ~F.col("card_number").rlike(_TOKEN_PATTERN)


def redacted(df: DataFrame, cutoff: date, secret: Secret) -> DataFrame:
    """Null out the PII columns and tokenize the card number in rows older than ``cutoff``.

    Tokens map one-to-one to cards, so per-card aggregates stay correct. ``card_id`` is preserved.
    """
    digest = F.base64(
        F.unhex(secret.digest(df.sparkSession, "redacted card", F.col("card_number")))
    )
    token = F.concat(
        F.lit(_TOKEN_PREFIX),
        F.left(digest, F.lit(10)),
        F.right("card_number", F.lit(4)),
    )
    is_expired = _is_past_retention(cutoff)
    card_number = F.when(is_expired & _has_untokenized_card(), token).otherwise(
        F.col("card_number")
    )
    return df.withColumns(
        {name: F.when(~is_expired, F.col(name)) for name in ERASED_COLUMNS}
        | {"card_number": card_number}
    )


def redact(table: WarehouseTable, cutoff: date, secret: Secret) -> set[Partition]:
    """Permanently redact expired rows, rewriting and returning only the partitions that still need redaction."""
    table.finish_rewrite()
    stored_df = table.read()
    if to_redact := collect_partitions(
        stored_df.where(
            _is_past_retention(cutoff)
            & (F.coalesce(*ERASED_COLUMNS).isNotNull() | _has_untokenized_card())
        )
    ):
        table.rewrite(
            to_redact,
            redacted(stored_df.where(partition_filter(to_redact)), cutoff, secret),
        )
    return to_redact
