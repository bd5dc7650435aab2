from __future__ import annotations

import csv
import re
from datetime import datetime
from pathlib import Path

import pytest

from swipehouse import schema
from swipehouse.months import Month
from swipehouse.quality import constraints
from swipehouse.quality.consistency import check_consistency
from swipehouse.sources import csv_files, queries, synthetic
from tests.compare import assert_frames_equal, run_duckdb_query, rows_of
from tests.made_up import make_arrow_table, csv_line, make_df, make_transaction

# Edge cases for CSV quoting, escaping, null handling and encoding.
CSV_EDGE_CASE_VALUES = [
    '"',
    '""',
    ",",
    '",',
    " a ",
    "\\",
    '\\"',
    "a\\",
    "#x",
    "null",
    "\\N",
    "\t",
    "𝔸é",
    '"a" "b"',
    "a\0b",
]
LINE_BREAK_VALUES = ["a\nb", "a\r\nb", "a\rb", "\n", "b\r"]


def parse_csv_field(text: str, data_type: object) -> object:
    """Parse one CSV field in plain Python as a reference, raising ValueError if it is invalid for its type."""
    if text == "" or data_type == schema.TEXT:
        return text or None
    if data_type == schema.FLAG:
        return bool(["false", "true"].index(text.lower()))
    if data_type == schema.TIME:
        return datetime.strptime(text if len(text) == 19 else "", "%Y-%m-%d %H:%M:%S")
    if data_type == schema.DOUBLE:
        return float(text if re.fullmatch(r"-?\d+(\.\d+)?", text) else "")
    limit = 2**31 if data_type == schema.INT else 2**63
    return int(
        text if re.fullmatch(r"-?\d+", text) and -limit <= int(text) < limit else ""
    )


def parse_csv_line(line: str) -> dict:
    try:
        fields = zip(schema.FIELDS, next(csv.reader([line], strict=True)), strict=True)
        return {"outcome": "loaded"} | {
            field.name: parse_csv_field(text, field.type) for field, text in fields
        }
    except (ValueError, csv.Error):
        return {"outcome": "quarantined", "raw_line": line}


@pytest.mark.parametrize("snapshot", ["sample_dir", "awkward_dir"])
def test_csv_import_matches_reference_parser(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    lines = rows_of(
        run_duckdb_query(
            data_dir, "SELECT file_name, line_text FROM transaction_csv_lines"
        )
    )
    expected = [
        {"file_name": name} | parse_csv_line(line)
        for name, line in lines
        if line not in ("", csv_files.HEADER)
    ]
    result = queries.csv_import(spark, data_dir)
    assert_frames_equal(result, make_arrow_table(expected, result.schema))


def test_csv_import_quarantines_malformed_lines_and_is_idempotent(spark, tmp_path):
    valid_rows = [
        make_transaction(-(2**63), card_holder_name=text)
        for text in [*CSV_EDGE_CASE_VALUES, "x," * 50_000]
    ]
    invalid_values = {
        "transaction_id": [2**63, "1.0", " 1"],
        "card_issuer_id": [2**31],
        "transaction_amount": ["1e3", "NaN", "1,204.50", "9" * 400],
        "transaction_date": [
            "2025-02-30 00:00:00",
            "2025-03-09 24:00:00",
            "2025-03-09 23:59:60",
            "2025-03-09",
        ],
        "fraud_flag": ["1", "maybe"],
    }
    valid_line = csv_line(make_transaction(1))
    malformed_lines = [
        csv_line(make_transaction(1) | {name: value})
        for name, values in invalid_values.items()
        for value in values
    ]
    malformed_lines += [
        " ",
        valid_line + ",",
        valid_line.replace("shop", 'sh"op'),
        valid_line.replace("shop", '"sh"op'),
        valid_line[:-60],
    ]
    quoted_line = ",".join(
        f'"{field}"'
        for field in next(csv.reader([valid_line.replace("False", "fALSE")]))
    )
    (tmp_path / "in").mkdir()
    text = "\r\n".join(
        [
            csv_files.HEADER,
            *map(csv_line, valid_rows),
            "",
            csv_files.HEADER,
            quoted_line,
            *malformed_lines,
        ]
    )
    (tmp_path / "in" / "day 1+2%.csv").write_bytes(text.encode())

    for _ in range(2):
        csv_files.import_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    result = csv_files.read_import(spark, str(tmp_path / "out"))
    expected = [
        row | {"outcome": "loaded"} for row in [*valid_rows, make_transaction(1)]
    ]
    expected += [
        {"outcome": "quarantined", "raw_line": line} for line in malformed_lines
    ]
    assert_frames_equal(
        result,
        make_arrow_table(
            [row | {"file_name": "day 1+2%.csv"} for row in expected], result.schema
        ),
    )


def test_csv_export_round_trips_through_spark_and_python_readers(spark, tmp_path):
    rows = [
        make_transaction(1, "2025-03-09 02:30:00", merchant_id=text)
        for text in CSV_EDGE_CASE_VALUES + LINE_BREAK_VALUES
    ]
    amounts = (1e22, -1.5e-7, 0.1 + 0.2, 0.0)
    rows += [
        make_transaction(2**40, transaction_amount=amount, fraud_flag=None)
        for amount in amounts
    ]
    csv_files.write_csv(make_df(spark, rows), str(tmp_path / "out"), rows_per_file=5)

    expected = rows_of(make_arrow_table(rows, schema.TRANSACTION_SCHEMA))
    assert rows_of(csv_files.read_csv(spark, str(tmp_path / "out"))) == expected
    records = []
    for path in Path(tmp_path, "out").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file, strict=True)
    assert {record["fraud_flag"] for record in records} == {"False", ""}
    parsed_rows = [
        {
            field.name: parse_csv_field(record[field.name], field.type)
            for field in schema.FIELDS
        }
        for record in records
    ]
    assert rows_of(make_arrow_table(parsed_rows, schema.TRANSACTION_SCHEMA)) == expected


def test_generate_year_is_consistent_with_generate_month(spark):
    year_df = synthetic.generate_year(spark, 2025, rows=50, cards=20)
    march_df = synthetic.generate_month(spark, Month(2025, 3), rows=50, cards=20)
    assert_frames_equal(year_df.where("month(transaction_date) = 3"), march_df)
    assert rows_of(march_df.select("transaction_id")) == [
        (transaction_id,) for transaction_id in range(101, 151)
    ]
    assert (
        year_df.select("card_number", "card_id", "card_holder_name", "cvv_code")
        .distinct()
        .count()
        == 20
    )
    assert rows_of(
        synthetic.generate_month(spark, Month(2025, 3), rows=50, cards=20, seed=1)
    ) != rows_of(march_df)


def test_generated_rows_are_valid_and_match_expected_distributions(spark, tmp_path):
    synthetic.generate_year(spark, 2025, rows=2000).write.parquet(
        str(tmp_path / "year")
    )
    df = spark.read.parquet(str(tmp_path / "year"))
    is_invalid = (
        constraints.is_missing_required_value()
        | constraints.has_wrong_card_length()
        | constraints.has_overlong_text()
    )
    assert df.where(is_invalid).isEmpty() and check_consistency(df).isEmpty()
    assert df.selectExpr(
        "avg(int(fraud_flag))",
        "count_if(fraud_alert_sent) / count_if(fraud_flag)",
        "count(shipping_address) / count(*)",
        "avg(transaction_amount)",
    ).first() == pytest.approx((0.05, 0.7, 0.5, 2500), rel=0.1)
    upper_bound_exprs = (
        "max(day(transaction_date))",
        "max(datediff(updated_at, created_at))",
        "count(DISTINCT merchant_id)",
    )
    assert df.selectExpr(*upper_bound_exprs).first() == (28, 30, 10)


def test_synthetic_transactions_preserve_volumes_without_leaking_card_numbers(
    spark, sample_dir
):
    synthetic_table = queries.synthetic_transactions(spark, sample_dir).toArrow()
    volumes_sql = "SELECT min(transaction_id), count(*) FROM {} GROUP BY card_id, date_trunc('month', transaction_date)"
    expected = run_duckdb_query(sample_dir, volumes_sql.format("card_transactions"))
    assert_frames_equal(
        run_duckdb_query(
            sample_dir, volumes_sql.format("invented"), invented=synthetic_table
        ),
        expected,
    )
    leaked_cards_sql = (
        "SELECT * FROM invented SEMI JOIN card_transactions USING (card_number)"
    )
    assert (
        run_duckdb_query(
            sample_dir, leaked_cards_sql, invented=synthetic_table
        ).num_rows
        == 0
    )
