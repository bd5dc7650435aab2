"""Test the physical plan properties that determine job cost at scale."""

from __future__ import annotations

import re

import pytest

from swipehouse.catalogue import discover_queries
from swipehouse.sources.csv_files import parse_lines
from swipehouse.sources.snapshot import Snapshot
from swipehouse.warehouse.repair import get_latest_rows
from tests.probes import get_query_plan

QUERIES = discover_queries()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("typed_load", 0),
        ("check_required", 0),
        ("check_consistency", 0),
        ("synthetic_transactions", 0),
        ("monthly_card_summary", 1),
        ("card_running_spend", 1),
        ("card_velocity", 1),
        ("failed_streaks", 1),
        ("amount_outliers", 1),
        ("refund_matching", 1),
        ("unsent_fraud_alerts", 1),
        ("usage_cube", 3),
    ],
)
def test_shuffle_count_without_skew(spark, sample_dir, name, shuffles):
    assert (
        get_query_plan(QUERIES[name](spark, sample_dir), "simple").count("Exchange")
        == shuffles
    )


def test_rank_limits_apply_before_the_shuffle(spark, sample_dir):
    ranked_dfs = QUERIES["top_cards_per_month"](spark, sample_dir), get_latest_rows(
        Snapshot(spark, sample_dir).warehouse()
    )
    assert all(
        re.search(r"WindowGroupLimit.*Partial", get_query_plan(df, "simple"))
        for df in ranked_dfs
    )


def test_each_csv_line_is_parsed_once(spark, sample_dir):
    lines = (
        Snapshot(spark, sample_dir).csv_lines().withColumnRenamed("line_text", "line")
    )
    assert get_query_plan(parse_lines(lines)).count("from_csv(") == 1


def test_risk_propagation_reuses_edge_shuffle_across_five_iterations(
    spark, awkward_dir, at_scale
):
    scores = QUERIES["fraud_risk_propagation"](spark, awkward_dir)
    scores.collect()
    assert (
        len(
            re.findall(
                r"ReusedExchange \[[^\]]*share", get_query_plan(scores, "simple")
            )
        )
        == 4
    )
