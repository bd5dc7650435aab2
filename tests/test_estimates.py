"""Tests that sketches and samples stay within their documented error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from swipehouse.analytics import queries, sketches
from swipehouse.quality.queries import audit_sample
from swipehouse.quality.sampling import audit_sample as draw
from swipehouse.session import session_settings
from swipehouse.sources.snapshot import Snapshot
from tests.compare import assert_frames_equal, run_duckdb_query, rows_of
from tests.made_up import card, make_df, make_transaction


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_card_estimates_are_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT period, card_country, count(*), count(DISTINCT card_number)
        FROM (SELECT *, unnest([strftime(transaction_date, '%Y-%m'), strftime(transaction_date, '%Y'), 'all']) AS period
              FROM card_transactions)
        GROUP BY period, ROLLUP (card_country)"""
    estimates = rows_of(queries.approx_active_cards(spark, data_dir))
    assert estimates == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2))
        for row in rows_of(run_duckdb_query(data_dir, exact_sql))
    ]


def test_overwriting_one_month_of_sketches_preserves_other_months(spark, tmp_path):
    for transaction_date, cards in (
        ("2025-01-05", [1, 2]),
        ("2025-02-05", [9]),
        ("2025-02-05", [2, 3]),
    ):
        df = make_df(
            spark,
            [
                make_transaction(number, transaction_date, card_number=card(number))
                for number in cards
            ],
        )
        sketches.write_card_sketches(df, str(tmp_path))
    assert ("2025", None, 4, 3) in rows_of(sketches.active_cards(spark, str(tmp_path)))


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    sorted_amounts_sql = "SELECT merchant_id, list_sort(list(transaction_amount)) FROM card_transactions GROUP BY ALL"
    amounts_by_merchant = dict(rows_of(run_duckdb_query(data_dir, sorted_amounts_sql)))
    estimates = rows_of(queries.approx_amount_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (merchant, len(amounts)) for merchant, amounts in amounts_by_merchant.items()
    ]
    for merchant, row_count, *quantile_values in estimates:
        for quantile, amount in zip((0.5, 0.95, 0.99), quantile_values, strict=True):
            ranks = [
                rank
                for rank, value in enumerate(amounts_by_merchant[merchant], 1)
                if value == amount
            ]
            assert any(
                abs(rank - quantile * row_count) <= 0.001 * row_count + 1
                for rank in ranks
            )


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_values(
    spark, data_dir
):
    exact_sql = """
        SELECT dimension, content, count(*)
        FROM card_transactions UNPIVOT (content FOR dimension IN (card_number, merchant_id)) GROUP BY ALL"""
    counts = {row[:2]: row[2] for row in rows_of(run_duckdb_query(data_dir, exact_sql))}
    total = sum(counts.values()) // 2
    heavy_hitters = rows_of(queries.approx_heavy_hitters(spark, data_dir))
    assert {value for value, count in counts.items() if count > 0.005 * total} <= {
        row[:2] for row in heavy_hitters
    }
    for dimension, value, estimate, total_rows in heavy_hitters:
        assert counts[dimension, value] >= 0.0025 * total
        assert (estimate, total_rows) == (
            pytest.approx(counts[dimension, value], abs=0.0025 * total),
            total,
        )


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 10000 < 51 THEN 'heavy' WHEN id % 10000 < 75 THEN 'light' ELSE string(id) END AS value"
    df = spark.range(0, 400_000, numPartitions=20).selectExpr(value_expr)
    heavy_hitters = rows_of(sketches.find_heavy_hitters(df, ["value"]))
    assert (
        sketches.find_heavy_hitters(df.where("value = 'absent'"), ["value"]).collect()
        == []
    )
    assert heavy_hitters == [("value", "heavy", pytest.approx(2040, abs=500), 400_000)]


def test_audit_sample_has_exact_stratum_sizes_and_weights(spark, data_dir):
    stratum_sql = "strftime(t.transaction_date, '%Y-%m') AS month, t.fraud_flag IS TRUE AS flagged"
    expected_sql = f"""
        SELECT {stratum_sql}, count(*) AS size,
               ceil(count(*) / if(flagged, 10, 100))::BIGINT AS drawn, size::DOUBLE AS weight
        FROM card_transactions t GROUP BY 1, 2"""
    actual_sql = f"""
        SELECT month, flagged, stratum_rows AS size, count(DISTINCT transaction_id) AS drawn, sum(weight) AS weight
        FROM chosen JOIN (SELECT *, {stratum_sql} FROM card_transactions t)
        USING (transaction_id, month, flagged, card_number, transaction_amount) GROUP BY ALL"""
    assert_frames_equal(
        run_duckdb_query(data_dir, actual_sql, chosen=audit_sample(spark, data_dir)),
        run_duckdb_query(data_dir, expected_sql),
    )


def test_audit_sample_is_deterministic_per_seed_and_unbiased(spark, sample_dir):
    transactions_df = Snapshot(spark, sample_dir).transactions()
    first_sample = draw(transactions_df, seed=1, others_one_in=5).toArrow()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "600"}):
        assert_frames_equal(
            draw(
                transactions_df.repartition(7, "merchant_id"), seed=1, others_one_in=5
            ),
            first_sample,
        )
    second_sample_df = draw(transactions_df, seed=2, others_one_in=5)
    first_ids, second_ids = (
        set(sample["transaction_id"].to_pylist())
        for sample in (first_sample, second_sample_df.toArrow())
    )
    assert len(first_ids & second_ids) / len(first_ids) == pytest.approx(0.2, abs=0.05)
    assert second_sample_df.agg(F.avg(F.col("transaction_id") % 2)).first()[
        0
    ] == pytest.approx(0.5, abs=0.05)
