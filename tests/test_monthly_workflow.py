from __future__ import annotations

import re
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from swipehouse.functions.secrets import Secret
from swipehouse.months import Month
from swipehouse.operators import usage
from swipehouse.operators.rows import filter_previous_month, with_period
from swipehouse.plans import audit, monthly, protected, queries, reports, users
from swipehouse.plans.reports import (
    ALL_TRANSACTIONS,
    COMPLETED_TRANSACTIONS,
    ReportFolder,
)
from swipehouse.schema import RUN_SCHEMA, USAGE_COLUMNS, WAREHOUSE_SCHEMA
from swipehouse.sources.snapshot import Snapshot, read_month
from swipehouse.sources.synthetic import generate_year
from swipehouse.warehouse.encryption import PROTECTED_SCHEMA
from swipehouse.warehouse.partitions import collect_partitions
from swipehouse.warehouse.table import create_scratch_table
from tests.compare import assert_frames_equal, run_duckdb_query, rows_of
from tests.made_up import card, make_df, make_transaction
from tests.probes import (
    list_files_by_partition,
    get_query_plan,
    recording,
    stopping_after,
    read_all_parquet_values,
)

A, B, C = card(1), card(2), card(3)
JANUARY = date(2025, 1, 15)
DECEMBER = date(2024, 12, 15)
NOVEMBER = date(2024, 11, 15)

TRANSACTIONS = [
    make_transaction(
        transaction_id,
        timestamp,
        card_number=card_number,
        transaction_amount=amount,
        transaction_status=status,
    )
    for transaction_id, card_number, amount, timestamp, status in [
        (1, A, 100.0, "2024-12-01 00:00:00", "Completed"),
        (2, A, 50.5, "2024-12-31 23:59:59", "Completed"),
        (3, A, 20.5, "2024-12-10 12:00:00", "Failed"),
        (4, A, 999.0, "2025-01-01 00:00:00", "Completed"),
        (5, A, 888.0, "2024-11-30 23:59:59", "Pending"),
        (6, B, 10.0, "2024-12-05 08:00:00", "Pending"),
        (7, B, 30.0, "2024-12-06 08:00:00", "completed"),
        (8, C, None, "2024-12-07 08:00:00", "Completed"),
        (9, C, 40.0, "2024-12-08 08:00:00", "Completed"),
        (10, None, 5.0, "2024-12-09 08:00:00", "Completed"),
        (11, A, 777.0, "2023-12-15 08:00:00", "Completed"),
    ]
]


@pytest.fixture
def source(spark):
    return make_df(spark, TRANSACTIONS)


@pytest.fixture
def out(spark, tmp_path):
    return ReportFolder(spark, str(tmp_path / "reports"))


def collect_usage_by_id(report) -> dict[int, tuple]:
    rows = rows_of(report.select("transaction_id", *USAGE_COLUMNS))
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] for row in rows}


def assert_december_is_published(report_folder: ReportFolder) -> None:
    common_usage = dict.fromkeys([8, 9], (40.0, 2, 40.0)) | {10: (None, None, None)}
    completed_df, all_df = (
        report_folder.read(name).where("month = 12") for name in reports.REPORTS
    )
    assert (
        collect_usage_by_id(completed_df)
        == dict.fromkeys([1, 2], (150.5, 2, 75.25)) | common_usage
    )
    assert collect_usage_by_id(all_df) == (
        dict.fromkeys([1, 2, 3], (171.0, 3, 57.0))
        | dict.fromkeys([6, 7], (40.0, 2, 20.0))
        | common_usage
    )


def test_summary_is_ordered_and_ranked_by_spend(source):
    summary = usage.with_spend_rank(
        usage.monthly_summary(filter_previous_month(source, JANUARY))
    )
    assert [row[1:] for row in usage.order_by_spend(summary).collect()] == [
        (A, 3, 171.0, 57.0, 1),
        (B, 2, 40.0, 20.0, 2),
        (C, 2, 40.0, 40.0, 2),
        (None, 1, 5.0, 5.0, 4),
    ]


def test_run_interrupted_between_reports_can_be_retried_and_preserves_other_months(
    spark, source, out
):
    table = create_scratch_table(spark)
    counts = monthly.run_month(source, table, out, DECEMBER)
    assert counts == {"loaded": 1, COMPLETED_TRANSACTIONS: 0, ALL_TRANSACTIONS: 1}
    assert not Path(out.path, COMPLETED_TRANSACTIONS).exists()
    november_files = list_files_by_partition(out.read(ALL_TRANSACTIONS))[2024, 11]

    with stopping_after(reports, "write_by_month"):
        monthly.run_month(source, table, out, JANUARY)
    monthly.run_month(source, table, out, JANUARY)

    assert_december_is_published(out)
    assert table.read().count() == 9
    assert (
        list_files_by_partition(out.read(ALL_TRANSACTIONS))[2024, 11] == november_files
    )
    december_files = list(Path(out.path).glob("*/year=2024/month=12/*.parquet"))
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in december_files
    } == {"SNAPPY"}


def test_empty_month_is_skipped_and_logged(spark, source, out, caplog):
    mispartitioned_row = make_transaction(1, "2020-01-01", year=2024, month=10)
    table = create_scratch_table(
        spark, holding=make_df(spark, [mispartitioned_row], WAREHOUSE_SCHEMA)
    )
    assert set(monthly.run_month(source, table, out, NOVEMBER).values()) == {0}
    assert table.read().count() == 1
    assert not Path(out.path).exists()
    assert out.read_both().isEmpty()
    assert "nothing was loaded" in caplog.text and "nothing was written" in caplog.text


def test_report_month_includes_mispartitioned_rows_and_appends_unless_replace_is_set(
    spark, out
):
    rows = [
        row | {"month": None} if row["transaction_id"] == 2 else row
        for row in TRANSACTIONS
    ]
    table = create_scratch_table(spark, holding=make_df(spark, rows, WAREHOUSE_SCHEMA))
    for _ in range(2):
        monthly.report_month(table, out, JANUARY, [ALL_TRANSACTIONS])
    assert out.read_both().count() == 16
    monthly.report_month(table, out, JANUARY, replace=True)
    assert_december_is_published(out)
    plan = get_query_plan(
        reports.read_transactions_for_months(table, [Month(2024, 12)])
    )
    assert "year = 2024, month = null" in plan.partition("PartitionFilters")[2]
    assert "month = 11" not in plan


def test_catch_up_is_idempotent_and_skips_covered_months(spark, source, out):
    out.publish(make_df(spark, [make_transaction(77, "2024-11-02")]), replace=True)
    runs = make_df(
        spark, [{"started_at": datetime(2024, 12, 31, 23, 59, 59)}], RUN_SCHEMA
    )
    for _ in range(2):
        monthly.catch_up(source, out, runs, JANUARY)
    assert set(collect_usage_by_id(out.read(ALL_TRANSACTIONS))) == {
        1,
        2,
        3,
        6,
        7,
        8,
        9,
        10,
        11,
        77,
    }
    assert collect_partitions(out.read(ALL_TRANSACTIONS)) == {
        (2023, 12),
        (2024, 11),
        (2024, 12),
    }


def test_audit_detects_each_discrepancy_type_and_republish_repairs_only_affected_months(
    spark, out
):
    rows = [
        make_transaction(month, f"2024-{month:02d}-05", transaction_status="Failed")
        for month in range(1, 7)
    ]
    swapped_address_row = rows[2] | {
        "billing_address": None,
        "shipping_address": rows[2]["billing_address"],
    }
    extra_june_row = rows[5] | {"transaction_id": 7, "transaction_amount": 500.0}
    for batch in (
        [rows[0], rows[1], swapped_address_row, rows[4], rows[5]],
        [rows[1], extra_june_row],
    ):
        out.publish(make_df(spark, batch), replace=False)
    transactions = make_df(spark, [*rows[:4], rows[5], extra_june_row])
    january_files = list_files_by_partition(out.read(ALL_TRANSACTIONS))[2024, 1]

    def get_audit_states() -> list[str]:
        return [
            row[-1]
            for row in rows_of(
                audit.audit_reports(transactions, out.read_both(), JANUARY)
            )
        ]

    assert get_audit_states() == [
        "current",
        "repeated",
        "stale",
        "unpublished",
        "orphaned",
        "stale",
    ]
    repairs = {"replaced": [2, 3, 6], "added": [4], "removed": [5]}
    assert audit.republish(transactions, out, JANUARY) == {
        repair: [f"all_transactions 2024-{month:02d}" for month in months]
        for repair, months in repairs.items()
    }
    assert get_audit_states() == ["current"] * 5
    assert not any(audit.republish(transactions, out, JANUARY).values())
    assert list_files_by_partition(out.read(ALL_TRANSACTIONS))[2024, 1] == january_files


def test_read_month_includes_mispartitioned_rows_and_null_ids(spark, tmp_path):
    mispartitioned_rows = [
        make_transaction(None, "2025-06-02", month=1),
        make_transaction(3, "2025-07-01", month=6),
    ]
    rows = [make_transaction(1, "2025-06-01"), *mispartitioned_rows]
    path = str(tmp_path / "a source")
    make_df(spark, rows, WAREHOUSE_SCHEMA).write.parquet(
        path, partitionBy=["year", "month"]
    )
    assert rows_of(
        read_month(spark, path, Month(2025, 6)).select("transaction_id")
    ) == [(1,), (None,)]
    assert read_month(spark, path, Month(2025, 8)).isEmpty()


def test_both_reports_share_one_usage_aggregate_even_with_a_hot_key(
    spark, awkward_dir, at_scale, out
):
    with recording(spark) as metrics:
        out.publish(Snapshot(spark, awkward_dir).transactions(), replace=True)
    assert sum("HashAggregate" in plan for plan in metrics.plans) == 1
    assert sum("BroadcastHashJoin LeftOuter" in plan for plan in metrics.plans) == 2


def test_retried_protected_run_matches_unprotected_usage_and_stores_no_plaintext_card_data(
    spark, source, out, tmp_path
):
    # Both secrets are dummy test values.
    secrets = (Secret("key"), Secret("tokens"))
    table = create_scratch_table(spark, schema=PROTECTED_SCHEMA)
    table = replace(table, location=str(tmp_path / "table"))
    protected_folder = protected.get_protected_report_folder(spark, out.path)
    with stopping_after(reports, "write_by_month"):
        protected.run_protected_month(source, table, out.path, JANUARY, *secrets)
    for run_date in (DECEMBER, JANUARY):
        protected.run_protected_month(source, table, out.path, run_date, *secrets)

    assert_december_is_published(protected_folder)
    cards = rows_of(
        protected_folder.read_both().select("masked_card", "card_token").distinct()
    )
    assert [masked for masked, _ in cards] == [
        "************0001",
        "************0002",
        "************0003",
        None,
    ]
    assert len({token for _, token in cards}) == 4
    assert table.read().count() == 9 and not {A, B, C, "007"} & read_all_parquet_values(
        tmp_path
    )


def test_user_report_overwrites_only_target_month_and_skips_empty_month(
    spark, tmp_path, caplog
):
    table = create_scratch_table(
        spark, holding=make_df(spark, TRANSACTIONS, WAREHOUSE_SCHEMA)
    )
    folder = str(tmp_path / "users")
    assert users.report_users(table, folder, NOVEMBER) == 0
    assert not Path(folder).exists() and "nothing was written" in caplog.text
    for run_date in (JANUARY, DECEMBER, JANUARY):
        users.report_users(table, folder, run_date)
    assert rows_of(spark.read.parquet(folder).select("month", "transaction_count")) == [
        (11, 1),
        (12, 8),
    ]


def test_masked_report_hides_card_numbers_and_assigns_unique_tokens(
    spark, awkward_dir, at_scale
):
    # Both secrets are dummy test values.
    report, same_secret_report, other_secret_report = (
        queries.masked_usage_report(spark, awkward_dir, secret)
        for secret in ("one", "one", "two")
    )
    expected_sql = """
        SELECT transaction_id, '************' || right(card_number, 4) AS masked_card, transaction_date,
               transaction_amount, merchant_id, upper(transaction_status) AS transaction_status,
               sum(transaction_amount) OVER card AS total_spent, count(*) OVER card AS transaction_count,
               avg(transaction_amount) OVER card AS avg_transaction_amount,
               year(transaction_date)::INT AS year, month(transaction_date)::INT AS month
        FROM card_transactions WINDOW card AS (PARTITION BY card_number, date_trunc('month', transaction_date))"""
    assert_frames_equal(
        report.drop("card_token"), run_duckdb_query(awkward_dir, expected_sql)
    )
    assert_frames_equal(report, same_secret_report)
    token_counts_sql = """
        SELECT count(DISTINCT card_number), count(DISTINCT r.card_token), count(DISTINCT (card_number, r.card_token)),
               count(*) FILTER (r.card_token IN (SELECT card_token FROM other))
        FROM report r JOIN card_transactions USING (transaction_id)"""
    assert rows_of(
        run_duckdb_query(
            awkward_dir, token_counts_sql, report=report, other=other_secret_report
        )
    ) == [(30, 30, 30, 0)]
