"""Synthetic transactions for development and load tests. All cards, people and addresses are fictitious.

Values are derived from a hash of the seed, the column and the row, so the same arguments produce the same rows
on any cluster, regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipehouse.months import Month
from swipehouse.schema import (
    PAYMENT_METHODS,
    STATUSES,
    TRANSACTION_SCHEMA,
    TRANSACTION_TYPES,
)

DEFAULT_ROWS_PER_MONTH = 10_000

# Candidate values for generated columns, sampled uniformly.
CARD_TYPES = ("Visa", "MasterCard", "Amex", "Discover")
COUNTRIES = (
    "USA",
    "UK",
    "Canada",
    "Australia",
    "India",
    "Germany",
    "France",
    "Brazil",
    "Japan",
    "UAE",
)
GIVEN_NAMES = (
    "Alex",
    "Bo",
    "Chidi",
    "Dana",
    "Emre",
    "Farah",
    "Gil",
    "Hana",
    "Ines",
    "Jun",
    "Kai",
    "Noor",
)
FAMILY_NAMES = (
    "Abara",
    "Berg",
    "Costa",
    "Dubois",
    "Endo",
    "Fischer",
    "Gupta",
    "Haddad",
    "Ivers",
    "Jones",
)
STREETS = (
    "Alder Road",
    "Birch Lane",
    "Cedar Street",
    "Dune Way",
    "Elm Row",
    "Fern Quay",
)
TOWNS = ("Northam", "Easton", "Southby", "Westford", "Middlewick")
BANK_NAME = "Example Bank"
MERCHANTS = 10
FRAUD_PERCENT, ALERTED_PERCENT = 5, 70


class _SeededRandom:
    """Deterministic pseudorandom values for one key, such as a row or a card. Each salt gives an independent value."""

    def __init__(self, seed: int, *key_columns: Column | str):
        self._state = F.xxhash64(F.lit(seed), *key_columns)

    def between(self, salt: str, low: int, high: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), self._state), F.lit(high - low + 1)) + low

    def one_of(self, salt: str, values: Sequence[str]) -> Column:
        return F.get(
            F.lit(list(values)), self.between(salt, 0, len(values) - 1).cast("int")
        )

    def chance(self, salt: str, percent: int) -> Column:
        return self.between(salt, 1, 100) <= percent

    def digits(self, salt: str, length: int) -> Column:
        return F.lpad(self.between(salt, 0, 10**length - 1).cast("string"), length, "0")

    def uuid(self) -> Column:
        return F.regexp_replace(
            F.md5(self._state.cast("string")),
            "^(.{8})(.{4})(.{4})(.{4})",
            "$1-$2-$3-$4-",
        )

    def address(self) -> Column:
        street = F.concat_ws(
            " ",
            self.between("house", 1, 9999).cast("string"),
            self.one_of("street", STREETS),
        )
        return F.concat_ws(
            ", ", street, self.one_of("town", TOWNS), self.digits("postcode", 5)
        )


def _synthesize_rows(keys_df: DataFrame, seed: int) -> DataFrame:
    """Generate one transaction per ``(transaction_id, month_start, card)`` row; ``card`` can be any card identifier."""
    row = _SeededRandom(seed, "transaction_id", "month_start")
    card = _SeededRandom(seed, F.lit("card"), "card")
    offset_seconds = row.between("second", 0, 28 * 86_400 - 1)
    timestamp = F.col("month_start").cast("timestamp_ntz") + F.make_dt_interval(
        secs=offset_seconds
    )
    days_valid = card.between("expiry", 2 * 366, 5 * 365).cast("int")
    is_flagged = row.chance("fraud", FRAUD_PERCENT)
    columns = {
        "transaction_id": F.col("transaction_id"),
        "card_id": card.uuid().substr(1, 20),
        "card_number": card.digits("number", 16),
        "card_holder_name": F.concat_ws(
            " ", card.one_of("given", GIVEN_NAMES), card.one_of("family", FAMILY_NAMES)
        ),
        "card_type": card.one_of("type", CARD_TYPES),
        "card_expiry": F.date_add(F.trunc("month_start", "year"), days_valid),
        "cvv_code": card.between("code", 100, 999),
        "issuer_bank_name": F.lit(BANK_NAME),
        "card_issuer_id": card.between("issuer", 1000, 9999),
        "transaction_amount": row.between("cents", 100, 500_000) / 100,
        "transaction_date": timestamp,
        "merchant_id": _SeededRandom(
            seed, F.lit("merchant"), row.between("merchant", 1, MERCHANTS)
        ).uuid(),
        "transaction_status": row.one_of("status", STATUSES),
        "transaction_type": row.one_of("type", TRANSACTION_TYPES),
        "payment_method": row.one_of("method", PAYMENT_METHODS),
        "card_country": card.one_of("country", COUNTRIES),
        "billing_address": card.address(),
        "shipping_address": F.when(row.chance("shipped", 50), row.address()),
        "fraud_flag": is_flagged,
        "fraud_alert_sent": is_flagged & row.chance("alert", ALERTED_PERCENT),
        "created_at": timestamp,
        "updated_at": timestamp
        + F.make_dt_interval(row.between("days", 0, 30).cast("int")),
    }
    return keys_df.select(
        *[
            columns[field.name].cast(field.dataType).alias(field.name)
            for field in TRANSACTION_SCHEMA
        ]
    )


def _generate_months(
    spark: SparkSession,
    start: Month,
    months: int,
    rows: int,
    cards: int | None,
    seed: int,
) -> DataFrame:
    if rows < 1 or (cards is not None and cards < 1):
        raise ValueError("The numbers of rows and cards must be positive")
    id_offset = (start.month - 1) * rows
    keys_df = spark.range(id_offset, id_offset + months * rows).selectExpr(
        "id + 1 AS transaction_id",
        f"make_date({start.year:d}, int(id DIV {rows:d}) + 1, 1) AS month_start",
        "id AS card" if cards is None else f"pmod(xxhash64(id), {cards:d}) AS card",
    )
    return _synthesize_rows(keys_df, seed)


def generate_month(
    spark: SparkSession,
    month: Month,
    rows: int = DEFAULT_ROWS_PER_MONTH,
    cards: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Generate ``rows`` transactions on days 1 to 28, with the same IDs that ``generate_year`` assigns to the month.

    ``cards`` is the size of the card pool; if it is ``None``, each transaction gets its own card.
    """
    return _generate_months(spark, month, 1, rows, cards, seed)


def generate_year(
    spark: SparkSession,
    year: int,
    rows: int = DEFAULT_ROWS_PER_MONTH,
    cards: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Generate all twelve months as ``generate_month`` would, with IDs starting at 1."""
    return _generate_months(spark, Month(year, 1), 12, rows, cards, seed)


def generate_synthetic_copy(transactions: DataFrame, seed: int = 42) -> DataFrame:
    """Generate a synthetic row for each input row, preserving only its ID, its month and which rows share a card.

    This gives load tests production volumes and card skew without any real card data.
    """
    keys_df = transactions.select(
        "transaction_id",
        F.trunc(F.col("transaction_date").cast("date"), "month").alias("month_start"),
        F.col("card_id").alias("card"),
    )
    return _synthesize_rows(keys_df, seed)
