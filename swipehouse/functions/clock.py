"""Naive timestamp arithmetic, independent of the session time zone and daylight saving time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipehouse.functions import as_column


def timestamp_ntz_lit(value: date) -> Column:
    """Convert a date or a naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def month_number(timestamp: Column | str = "transaction_date") -> Column:
    """Return a timestamp's ``Month.number``, a cheap grouping key that supports month arithmetic."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_label(number: Column | str) -> Column:
    """Format a month number as a string such as ``2025-03``."""
    number = as_column(number)
    first_day = F.make_date(F.floor(number / 12).cast("int"), number % 12 + 1, F.lit(1))
    return F.substring_index(first_day.cast("string"), "-", 2)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractions; negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01, so the result is never negative."""
    seconds = (as_column(timestamp) - timestamp_ntz_lit(date.min)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def time_bucket(timestamp: Column | str, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    return F.call_function(
        "div", to_micros(timestamp), F.lit(bucket_width // timedelta(microseconds=1))
    )
