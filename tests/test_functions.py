from __future__ import annotations

import hmac
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from swipehouse.functions import clock, money, text
from swipehouse.functions.secrets import SECRET_VARIABLE, Secret
from swipehouse.months import Month
from swipehouse.session import create_small_df
from tests.probes import get_query_plan


def assert_expression_results(
    spark, data_type: str, expression: Column, cases: dict
) -> None:
    """Assert that ``expression`` maps each key of ``cases``, supplied as column ``x``, to its expected value."""
    rows = (
        create_small_df(spark, [(key,) for key in cases], f"x {data_type}")
        .select(expression)
        .collect()
    )
    assert dict(zip(cases, [row[0] for row in rows], strict=True)) == cases


def test_month_before_january_is_december_of_previous_year():
    month = Month.before(date(2026, 1, 31))
    assert (month, month.label, month.start, month.end) == (
        (2025, 12),
        "2025-12",
        date(2025, 12, 1),
        date(2026, 1, 1),
    )
    assert Month.numbered(month.number) == month


def test_half_cents_round_away_from_zero(spark):
    cases = {
        1.005: "1.01",
        -1.005: "-1.01",
        0.125: "0.13",
        2.6749: "2.67",
        19.99: "19.99",
        9e15: "9e15",
    }
    assert_expression_results(
        spark,
        "double",
        money.cents_to_decimal(money.cents("x")),
        {key: Decimal(value) for key, value in cases.items()},
    )


def test_whole_cent_sums_are_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    cents = [rng.randrange(-10_000, 10**9) for _ in range(3000)]
    amounts_df = create_small_df(
        spark, [(amount / 100,) for amount in cents], "x double"
    )
    totals = {
        amounts_df.repartition(num_partitions).agg(money.unrounded_sum("x")).first()[0]
        for num_partitions in (1, 7)
    }
    assert totals == {sum(cents) / 100}


def test_sums_preserve_fractional_cents_and_very_large_amounts(spark):
    df = create_small_df(
        spark,
        [(1, 0.0004), (1, 0.0003), (1, None), (2, 1e308), (3, None)],
        "key int, x double",
    )
    actual = sorted(
        df.groupBy("key")
        .agg(money.unrounded_sum("x"), money.unrounded_mean("x"))
        .collect()
    )
    assert actual == [
        (1, pytest.approx(0.0007), pytest.approx(0.00035)),
        (2, 1e308, 1e308),
        (3, None, None),
    ]


def test_timestamp_ntz_arithmetic_ignores_daylight_saving(spark):
    before_gap, in_gap, after_gap = (
        datetime(2025, 3, 9, hour, 30) for hour in (1, 2, 3)
    )
    start = clock.timestamp_ntz_lit(before_gap)
    elapsed_seconds = {
        in_gap: 3600.0,
        after_gap: 7200.0,
        before_gap - timedelta(microseconds=1): -1e-6,
    }
    assert_expression_results(
        spark, "timestamp_ntz", clock.seconds_between(start, "x"), elapsed_seconds
    )
    bucket_offset = clock.time_bucket("x", timedelta(hours=1)) - clock.time_bucket(
        start, timedelta(hours=1)
    )
    assert_expression_results(
        spark, "timestamp_ntz", bucket_offset, {in_gap: 1, after_gap: 2}
    )


def test_formats_month_labels(spark):
    cases = {
        datetime(2025, 12, 31, 23, 59, 59): "2025-12",
        datetime(987, 1, 1): "0987-01",
        None: None,
    }
    assert_expression_results(
        spark, "timestamp_ntz", clock.month_label(clock.month_number("x")), cases
    )


def test_parses_boolean_flags(spark):
    valid_cases = {"1": True, " TRUE ": True, "0": False, "False": False}
    assert_expression_results(
        spark,
        "string",
        text.parse_flag("x"),
        valid_cases | dict.fromkeys(["yes", "t", "", "\t1", "01", None]),
    )


def test_parses_expiry_dates(spark):
    valid_cases = {
        "2028-04-30": date(2028, 4, 30),
        "02/28": date(2028, 2, 29),
        "12/99": date(2099, 12, 31),
    }
    invalid_inputs = [
        "2027-02-29",
        "2028-4-30",
        "13/28",
        "00/28",
        "4/28",
        " 04/28",
        "04/28\n",
        "٠٤/٢٨",
        "unknown",
        None,
    ]
    assert_expression_results(
        spark,
        "string",
        text.expiry_date("x"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_normalizes_and_tokenizes_text(spark):
    cases = {
        "12 Ñuvå-Dö  Rd.": ["12", "nuva", "do", "rd"],
        "O'Tést": ["otest"],
        "テスト 太郎": ["テスト", "太郎"],
    }
    assert_expression_results(spark, "string", text.normalized_words("x"), cases)


def test_digest_matches_standard_hmac_and_does_not_leak_key_in_query_plan(spark):
    # Dummy secret used only in this test.
    secret = Secret("not a real secret")
    digests_df = spark.range(1).select(
        secret.digest(spark, "test", F.concat(F.lit("é"), F.col("id")))
    )
    assert (
        digests_df.first()[0]
        == hmac.digest(secret.key("test"), "é0".encode(), "sha256").hex()
    )
    plan = get_query_plan(digests_df, "extended").lower()
    assert not any(
        bytes(byte ^ pad for byte in secret.key("test")).hex() in plan
        for pad in (0, 0x36, 0x5C)
    )
    assert "real secret" not in repr(secret)


def test_resolve_raises_when_secret_is_unset(monkeypatch):
    monkeypatch.delenv(SECRET_VARIABLE, raising=False)
    with pytest.raises(ValueError, match=SECRET_VARIABLE):
        Secret.resolve()
