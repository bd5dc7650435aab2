"""Test data factories. All card numbers, names, addresses and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipehouse import schema


def card(number: int) -> str:
    return f"{number:016d}"


def make_transaction(
    transaction_id: int | None,
    iso_timestamp: str | None = "2025-12-10 12:00:00",
    **overrides: object,
) -> dict:
    """Build a valid completed purchase with matching year and month partition values, then apply ``overrides``."""
    timestamp = datetime.fromisoformat(iso_timestamp) if iso_timestamp else None
    return {
        "transaction_id": transaction_id,
        "card_id": "card-1",
        "card_number": card(1),
        "card_holder_name": "Test Holder",
        "card_type": "Testcard",
        "card_expiry": "2030-01-31",
        "cvv_code": "007",
        "issuer_bank_name": "Test Bank",
        "card_issuer_id": 1,
        "transaction_amount": 10.0,
        "transaction_date": timestamp,
        "merchant_id": "shop",
        "transaction_status": "Completed",
        "transaction_type": "Purchase",
        "payment_method": "Online",
        "card_country": "Testland",
        "billing_address": "1 Test Road, Testville, 00001",
        "shipping_address": None,
        "fraud_flag": False,
        "fraud_alert_sent": False,
        "created_at": timestamp,
        "updated_at": timestamp,
        "year": timestamp and timestamp.year,
        "month": timestamp and timestamp.month,
    } | overrides


def make_change_record(
    change_id: int, op: str, row: Mapping, changed_at: str = "2026-01-10 00:00:00"
) -> dict:
    return {
        **row,
        "change_id": change_id,
        "op": op,
        "changed_at": datetime.fromisoformat(changed_at),
    }


def staged(row_id: int, row: Mapping, **overrides: object) -> dict:
    ingestion_metadata = {
        "row_id": row_id,
        "received_at": datetime(2026, 1, 5),
        "omitted_columns": [],
    }
    return (
        {**row, "fraud_flag": "0", "fraud_alert_sent": "False"}
        | ingestion_metadata
        | overrides
    )


def make_arrow_table(rows: Iterable[Mapping], spark_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping],
    spark_schema: StructType = schema.TRANSACTION_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, spark_schema), spark_schema)


def csv_line(row: Mapping) -> str:
    values = [row[name] for name in schema.TRANSACTION_COLUMNS]
    buffer = io.StringIO()
    csv.writer(buffer).writerow(
        [
            f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else value
            for value in values
        ]
    )
    return buffer.getvalue().removesuffix("\r\n")


# Month and year boundaries, plus the daylight saving gap and overlap in the test time zone.
_BASE_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2024-12-31 23:30:00",
        "2025-03-09 01:30:00",
        "2025-10-31 23:59:59.999999",
        "2025-11-02 00:30:00",
        "2025-12-01 00:00:00",
        "2025-12-31 23:00:00",
    )
]
# Offsets at and near the time thresholds used by the queries.
_TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, 1e-6, 300, 300.5, 1800, 3600, 5400.25, 86_400, 720 * 3600)
]
_AMOUNTS = [
    9.99,
    9.99,
    9.99,
    10.0,
    12.5,
    31.07,
    0.0,
    -0.0,
    -250.0,
    0.12345,
    -7.00678,
    600.0,
    1000.0,
    12345678.9,
]
_HOLDER_NAMES = [
    "Test Holder",
    'Kim "KJ" O\'Test, Jr.',
    " padded ",
    "テスト 太郎",
    "back\\slash\\",
    "",
    "two\nlines",
]


def _make_edge_case_transaction(rng: random.Random, transaction_id: int) -> dict:
    holder_id = 0 if rng.random() < 0.4 else rng.randrange(1, 30)
    timestamp = rng.choice(_BASE_TIMESTAMPS) + rng.choice(_TIME_OFFSETS)
    shared_address = (
        f"{holder_id + rng.randrange(2)} Écluse Row"
        if holder_id < 6
        else f"{holder_id // 3} Far Way"
    )
    return make_transaction(
        transaction_id,
        timestamp.isoformat(),
        card_id=f"card-{holder_id // 2}",
        card_number=card(holder_id * 5000) if holder_id != 7 else "é" + "7" * 14,
        card_holder_name=_HOLDER_NAMES[holder_id % len(_HOLDER_NAMES)],
        card_type=rng.choice(["Testcard"] * 4 + ["testcard"]),
        card_expiry=rng.choice(
            ["2030-01-31"] * 9
            + ["2025-12-01", "11/25", "13/25", "2025-02-30", "2030-1-31", ""]
        ),
        issuer_bank_name=rng.choice(["Test Bank", "Test Bank", "Bank, Other"]),
        transaction_amount=rng.choice(_AMOUNTS),
        merchant_id=rng.choice(["shop"] * 5 + ["Shop", "a, b", "𝔸", "ｚ", "", card(0)]),
        transaction_status=rng.choice(
            ["Completed"] * 6 + ["Failed"] * 4 + ["Pending", "completed", "Réglé ", ""]
        ),
        transaction_type=rng.choice(
            ["Purchase"] * 5 + ["Refund", "Refund", "Withdrawal", "purchase"]
        ),
        payment_method=rng.choice(["Online", "Online", "In-Store", "Mobile", "online"]),
        card_country=rng.choice(["Testland", "Testland", "Côte d'Essai"]),
        billing_address=rng.choice(
            [f"{holder_id} Test Road, Testville, 00001"] * 8 + [None, ""]
        ),
        shipping_address=rng.choice(
            [None, None, "", "  ", shared_address, f" {shared_address.upper()} "]
        ),
        fraud_flag=rng.choice(
            [False, None, holder_id in (0, 9, 10, 20) and timestamp.month > 9]
        ),
        fraud_alert_sent=rng.choice([False, False, None, True]),
        created_at=rng.choice([timestamp, None, timestamp + timedelta(days=45)]),
        updated_at=rng.choice([timestamp, None, timestamp + timedelta(days=40)]),
    )


def _maybe_corrupt_row(rng: random.Random, row: dict) -> dict:
    corruptions = [
        {rng.choice(schema.WAREHOUSE_SCHEMA.names): None},
        {
            rng.choice(
                [
                    "transaction_id",
                    "transaction_date",
                    "card_number",
                    "transaction_amount",
                    "year",
                ]
            ): None
        },
        {"card_number": rng.choice(["", "123", "é" * 16, card(0) + " "])},
        {rng.choice(list(schema.WIDTHS)): "𝔸" * rng.choice([3, 20, 256])},
        {"month": 7},
    ]
    return row | rng.choice(corruptions) if rng.random() < 0.35 else row


def _make_edge_case_changes(rng: random.Random, source_rows: list[dict]) -> list[dict]:
    ids = [row["transaction_id"] for row in source_rows[:40]] + list(range(1, 30))
    hour_offsets = [0, 1, 24, 167, 168, 169, 192, 400]
    changes = []
    for change_id in range(1, 300):
        row = _make_edge_case_transaction(
            rng, ids[0] if rng.random() < 0.33 else rng.choice(ids)
        )
        row["transaction_status"] = rng.choice(
            ["Pending", "Pending", row["transaction_status"], "Completed"]
        )
        changed_at = datetime(2025, 10, 26, 1, 30) + timedelta(
            hours=rng.choice(hour_offsets), microseconds=rng.randrange(2)
        )
        changes.append(
            make_change_record(
                change_id,
                rng.choice(["insert"] * 3 + ["update"] * 5 + ["delete"]),
                row,
                str(changed_at),
            )
        )
    return changes + rng.choices(changes, k=30) + [changes[5]] * 60


def _make_edge_case_staged_rows(
    rng: random.Random, source_rows: list[dict]
) -> list[dict]:
    flags = ["0", "1", " TRUE ", "false"] * 3 + [None, "", "yes", "t", "\t1"]
    omitted_column_lists = [
        [],
        [],
        None,
        [None, "fraud_flag"],
        ["Fraud_Flag", "card_id"],
        list(schema.OPTIONAL_COLUMNS),
    ]
    existing_ids = [row["transaction_id"] for row in source_rows]
    return [
        staged(
            row_id,
            _maybe_corrupt_row(
                rng,
                _make_edge_case_transaction(
                    rng, rng.choice([77, row_id // 2, existing_ids[row_id]])
                ),
            ),
            fraud_flag=rng.choice(flags),
            fraud_alert_sent=rng.choice(flags),
            omitted_columns=rng.choice(omitted_column_lists),
        )
        for row_id in range(200)
    ]


def _make_edge_case_csv_lines(
    rng: random.Random, source_rows: list[dict]
) -> list[dict]:
    lines = [csv_line(row).replace("\n", " ") for row in source_rows[:80]]
    lines += ["", ",".join(schema.TRANSACTION_COLUMNS), lines[0], lines[1] + ",extra"]
    lines += [line[: rng.randrange(len(line))] for line in lines[:20]]
    file_names = ["a.csv", "b c+d=e%20.csv", "007"]
    return [
        {
            "line_id": line_no,
            "file_name": rng.choice(file_names),
            "line_no": line_no,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, 1)
    ]


def _make_report_rows(
    rows: list[dict], report_name: str = "all_transactions"
) -> list[dict]:
    """Return the report rows that a single append-mode run over ``rows`` would write."""

    def to_report_row(row: dict) -> dict:
        group_keys = ("card_number", "year", "month")
        amounts = [
            other["transaction_amount"]
            for other in rows
            if all(other[key] == row[key] for key in group_keys)
        ]
        usage = dict(
            zip(
                schema.USAGE_COLUMNS,
                (sum(amounts), len(amounts), sum(amounts) / len(amounts)),
                strict=True,
            )
        )
        return (
            row
            | usage
            | {
                "report": report_name,
                "transaction_status": row["transaction_status"].upper(),
            }
        )

    return list(map(to_report_row, rows))


def _make_edge_case_reports(source_rows: list[dict]) -> list[dict]:
    """Build report months: one valid, one duplicated, one appended in two runs, one with a null row, two orphaned."""
    months = [(2024, 12), (2025, 3), (2025, 11), (2025, 12), (2026, 1)]
    rows_by_month = [
        [row for row in source_rows if (row["year"], row["month"]) == month]
        for month in months
    ]
    valid, duplicated, split, corrupted, premature = rows_by_month
    runs = [
        valid,
        duplicated,
        duplicated,
        split[:20],
        split[20:],
        corrupted,
        premature,
        [make_transaction(1, "2023-05-05")],
    ]
    null_row = {"report": "all_transactions", "year": 2025, "month": 12}
    return [row for run in runs for row in _make_report_rows(run)] + [null_row]


def write_snapshot(output_dir: Path, **tables: list[dict]) -> str:
    """Write a snapshot directory of Parquet files. Omitted tables are written empty."""
    table_schemas = {
        "card_transactions": schema.TRANSACTION_SCHEMA,
        "warehouse_transactions": schema.WAREHOUSE_SCHEMA,
        "transaction_changes": schema.CHANGE_SCHEMA,
        "staged_transactions": schema.STAGED_SCHEMA,
        "transaction_csv_lines": schema.CSV_LINE_SCHEMA,
        "workflow_runs": schema.RUN_SCHEMA,
        "published_reports": schema.PUBLISHED_SCHEMA,
    }
    for name, spark_schema in table_schemas.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), spark_schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_snapshot(output_dir: Path, seed: int = 1) -> str:
    """Write a small snapshot of edge cases: ties, boundary values, nulls, duplicates, unusual text and skewed keys."""
    rng = random.Random(seed)
    source_rows = [
        _make_edge_case_transaction(rng, 2**33 + offset)
        for offset in rng.sample(range(10_000), 600)
    ]
    warehouse_rows = [
        _maybe_corrupt_row(rng, row) for row in rng.choices(source_rows[:250], k=330)
    ]
    start_times = [
        "2025-01-01",
        "2025-04-30 23:59:59",
        "2025-06-05",
        "2026-01-02",
        "2026-01-02 00:05:00",
    ]
    return write_snapshot(
        output_dir,
        card_transactions=source_rows,
        warehouse_transactions=[
            *warehouse_rows,
            *[source_rows[0]] * 150,
            make_transaction(5),
        ],
        transaction_changes=_make_edge_case_changes(rng, source_rows),
        staged_transactions=_make_edge_case_staged_rows(rng, source_rows),
        transaction_csv_lines=_make_edge_case_csv_lines(rng, source_rows),
        published_reports=_make_edge_case_reports(source_rows),
        workflow_runs=[
            {
                "attempt_id": run_id,
                "run_id": run_id,
                "try_number": 1,
                "started_at": datetime.fromisoformat(start_time),
            }
            for run_id, start_time in enumerate(start_times)
        ],
    )
