from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from swipehouse.functions.clock import timestamp_ntz_lit
from swipehouse.months import Month
from swipehouse.operators import queries, rows
from swipehouse.schema import OPTIONAL_COLUMNS, STAGED_SCHEMA
from swipehouse.warehouse.staging import cast_staged_rows
from tests.compare import assert_frames_equal, rows_of
from tests.made_up import make_df, staged, make_transaction
from tests.probes import get_query_plan


def test_columns_are_matched_by_name_and_cast(spark):
    expected = make_df(spark, [make_transaction(7, fraud_flag=True)])
    raw_df = expected.withColumns(
        {"transaction_id": F.lit(7), "fraud_flag": F.lit(" True"), "extra": F.lit(1)}
    )
    reordered_df = raw_df.select(
        *[F.col(name).alias(name.upper()) for name in reversed(raw_df.columns)]
    )
    assert_frames_equal(rows.conform_to_schema(reordered_df), expected)


def test_missing_column_raises_error(spark):
    with pytest.raises(rows.MissingColumnsError, match="cvv_code"):
        cast_staged_rows(
            make_df(spark, [staged(1, make_transaction(1))], STAGED_SCHEMA).drop(
                "cvv_code"
            )
        )


def test_missing_columns_get_defaults_and_explicit_nulls_are_preserved(spark):
    now = datetime(2026, 1, 2, 3, 4, 5)
    input_df = make_df(
        spark, [make_transaction(1, fraud_alert_sent=None, updated_at=None)]
    )
    result = rows.apply_defaults(
        input_df.drop("billing_address", "fraud_flag", "created_at"),
        timestamp_ntz_lit(now),
    )
    assert rows_of(result.select(*OPTIONAL_COLUMNS)) == [
        (None, None, False, None, now, None)
    ]


def test_filter_months_supports_non_consecutive_months(spark):
    timestamps = [
        "2024-12-31 23:59:59.999999",
        "2025-01-01",
        "2025-02-10",
        "2025-03-31 23:59:59",
        "2025-04-01",
        None,
    ]
    transactions = make_df(
        spark,
        [
            make_transaction(index, timestamp)
            for index, timestamp in enumerate(timestamps)
        ],
    )
    filtered_df = rows.filter_months(transactions, [Month(2025, 3), Month(2025, 1)])
    assert rows_of(filtered_df.select("transaction_id")) == [(1,), (3,)]
    assert rows.filter_months(transactions, []).isEmpty()


def test_date_filter_is_pushed_down_and_columns_are_pruned(spark, sample_dir):
    plan = get_query_plan(queries.order_by_spend(spark, sample_dir, date(2026, 1, 15)))
    assert "GreaterThanOrEqual(transaction_date,2025-12-01T00:00)" in plan
    assert "billing_address" not in plan
