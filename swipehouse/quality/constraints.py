"""Data quality checks for the source database's constraints. Violations identify rows by ID and omit card data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipehouse.operators.hot_keys import size_aware_lookup_join
from swipehouse.schema import (
    CARD_NUMBER_BYTES,
    REQUIRED_COLUMNS,
    TRANSACTION_COLUMNS,
    WIDTHS,
)
from swipehouse.scratch import materialize_with_count


def is_missing_required_value() -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS))


def has_wrong_card_length() -> Column:
    """Check the card number's length in bytes, not characters, to match the source. Null input yields null."""
    return F.octet_length("card_number") != CARD_NUMBER_BYTES


def has_overlong_text() -> Column:
    return F.expr(
        " OR ".join(f"char_length({name}) > {width}" for name, width in WIDTHS.items())
    )


def check_required(df: DataFrame) -> DataFrame:
    """Return one violation per null value in a required column. Empty strings do not count as null."""
    stack_args = ", ".join(f"'{name}', {name} IS NULL" for name in REQUIRED_COLUMNS)
    return (
        df.where(is_missing_required_value())
        .selectExpr(
            "transaction_id",
            f"stack({len(REQUIRED_COLUMNS)}, {stack_args}) AS (column_name, missing)",
        )
        .where("missing")
        .selectExpr("transaction_id", "'required' AS rule", "column_name")
    )


def check_card_length(df: DataFrame) -> DataFrame:
    """Return one violation per row whose card number is non-null and not 16 bytes long."""
    return df.where(has_wrong_card_length()).selectExpr(
        "transaction_id",
        "'card_length' AS rule",
        "'card_number' AS column_name",
        "octet_length(card_number) AS byte_length",
    )


def check_widths(df: DataFrame) -> DataFrame:
    """Return one violation per string value that exceeds its column's character limit, including spaces."""
    stack_args = ", ".join(
        f"'{name}', char_length({name}), {width}" for name, width in WIDTHS.items()
    )
    return (
        df.where(has_overlong_text())
        .selectExpr(
            "transaction_id",
            f"stack({len(WIDTHS)}, {stack_args}) AS (column_name, actual_length, width)",
        )
        .where("actual_length > width")
        .selectExpr("transaction_id", "'width' AS rule", "column_name", "actual_length")
    )


def check_primary_key(df: DataFrame) -> DataFrame:
    """Return one violation per duplicated ID; ``version_count`` is 1 if its rows are exact duplicates."""
    duplicate_ids = (
        df.where("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .count()
        .where("count > 1")
    )
    duplicate_ids, id_count = materialize_with_count(
        duplicate_ids.select("transaction_id")
    )
    duplicate_rows = size_aware_lookup_join(
        df, duplicate_ids, id_count, ["transaction_id"], "left_semi"
    )
    versions = duplicate_rows.groupBy(*TRANSACTION_COLUMNS).count()
    return (
        versions.groupBy("transaction_id")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
        .selectExpr(
            "transaction_id",
            "'primary_key' AS rule",
            "'transaction_id' AS column_name",
            "row_count",
            "version_count",
        )
    )
