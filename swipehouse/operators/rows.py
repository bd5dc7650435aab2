"""Row-level transaction transformations: types, defaults, periods and statuses. None requires a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from swipehouse.functions.clock import month_number, timestamp_ntz_lit
from swipehouse.functions.text import is_set, parse_flag
from swipehouse.months import Month
from swipehouse.schema import (
    COMPLETED,
    FLAG,
    FLAG_COLUMNS,
    OPTIONAL_COLUMNS,
    PURCHASE,
    TEXT,
    TIME,
    TRANSACTION_SCHEMA,
)


class MissingColumnsError(ValueError):
    """Raised when the input is missing columns required by its declared schema."""


def _cast_field(field: StructField, target_type: DataType) -> Column:
    if field.dataType == TEXT and target_type == FLAG:
        return parse_flag(field.name)
    return F.col(field.name).cast(target_type)


def conform_to_schema(
    df: DataFrame, schema: StructType = TRANSACTION_SCHEMA, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, followed by the schema's columns in order and cast to its types.

    Columns are matched case-insensitively by name, never by position. String flags are parsed with ``parse_flag``.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    if missing := [name for name in schema.names if name not in source_fields]:
        raise MissingColumnsError(f"The input lacks the columns {', '.join(missing)}")

    def conform_column(target: StructField) -> Column | str:
        field = source_fields[target.name]
        if (field.name, field.dataType) == (target.name, target.dataType):
            return field.name
        return _cast_field(field, target.dataType).alias(target.name)

    columns = [*keep, *map(conform_column, schema)]
    unchanged = (
        all(isinstance(column, str) for column in columns) and columns == df.columns
    )
    return df if unchanged else df.select(*columns)


def is_invalid_flag(name: str) -> Column:
    """Return whether a string flag is non-null and cannot be parsed as a boolean."""
    return F.isnotnull(name) & parse_flag(name).isNull()


def invalid_flag_count() -> Column:
    """Count the string flags in a row that ``conform_to_schema`` will convert to null."""
    return sum(is_invalid_flag(name).cast("int") for name in FLAG_COLUMNS)


def is_omitted(name: str, omitted: str = "omitted_columns") -> Column:
    """Return whether the row's producer omitted a column. A null list is treated as empty."""
    return is_set(F.array_contains(omitted, name))


def apply_defaults(df: DataFrame, now: Column, omitted: str | None = None) -> DataFrame:
    """Fill omitted optional columns with the source's insert defaults, and cast the supplied ones.

    A column is omitted if it is missing from ``df`` or named in the row's ``omitted`` list. Addresses default
    to null, flags to false and audit timestamps to ``now``. Explicit nulls are preserved.
    """
    defaults = {TEXT: F.lit(None).cast(TEXT), FLAG: F.lit(False), TIME: now}

    def apply_default(name: str) -> Column:
        target_type = TRANSACTION_SCHEMA[name].dataType
        if name not in df.columns:
            return defaults[target_type]
        supplied = _cast_field(df.schema[name], target_type)
        return (
            F.when(is_omitted(name, omitted), defaults[target_type]).otherwise(supplied)
            if omitted
            else supplied
        )

    return df.withColumns({name: apply_default(name) for name in OPTIONAL_COLUMNS})


def with_period(transactions: DataFrame) -> DataFrame:
    """Set ``year`` and ``month`` from the transaction date."""
    return transactions.withColumns(
        {"year": F.year("transaction_date"), "month": F.month("transaction_date")}
    )


def stamp_period(df: DataFrame, month: Month) -> DataFrame:
    """Set ``year`` and ``month`` to the given month on every row."""
    return df.withColumns({"year": F.lit(month.year), "month": F.lit(month.month)})


def filter_months(transactions: DataFrame, months: Iterable[Month]) -> DataFrame:
    """Return transactions dated in any of ``months``. The plain date range allows predicate pushdown."""
    months = sorted(set(months))
    if not months:
        return transactions.where(F.lit(False))
    date_col = F.col("transaction_date")
    df = transactions.where(
        (date_col >= timestamp_ntz_lit(months[0].start))
        & (date_col < timestamp_ntz_lit(months[-1].end))
    )
    has_gaps = months[-1].number - months[0].number >= len(months)
    return (
        df.where(month_number().isin([month.number for month in months]))
        if has_gaps
        else df
    )


def filter_previous_month(transactions: DataFrame, run_date: date) -> DataFrame:
    """Return transactions dated in the calendar month before ``run_date``."""
    return filter_months(transactions, [Month.before(run_date)])


def filter_finished_months(transactions: DataFrame, run_date: date) -> DataFrame:
    """Return transactions dated before the month of ``run_date``."""
    return transactions.where(
        F.col("transaction_date") < timestamp_ntz_lit(Month.of(run_date).start)
    )


def has_status(status: str) -> Column:
    """Return whether the status matches exactly, including case and whitespace."""
    return F.col("transaction_status") == status


def has_type(transaction_type: str) -> Column:
    """Return whether the transaction type matches exactly, including case and whitespace."""
    return F.col("transaction_type") == transaction_type


def filter_by_status(transactions: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Return transactions with exactly this status. Apply before ``normalize_status``."""
    return transactions.where(has_status(status))


def filter_completed_purchases(transactions: DataFrame) -> DataFrame:
    return transactions.where(has_status(COMPLETED) & has_type(PURCHASE))


def normalize_status(transactions: DataFrame) -> DataFrame:
    """Convert the status to Unicode uppercase without trimming it."""
    return transactions.withColumn("transaction_status", F.upper("transaction_status"))
