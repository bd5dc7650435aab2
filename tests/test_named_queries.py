"""Compare each named query with its reference SQL, where one exists."""

from __future__ import annotations

import pytest

from swipehouse.catalogue import get_reference_sql, discover_queries
from tests.compare import assert_matches_sql
from tests.probes import recording

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}

# The streaming tests already run each streaming job on the edge-case snapshot, including a stop and restart.
BATCH_QUERY_NAMES = [
    name for name in QUERIES_WITH_SQL if not name.startswith("stream_")
]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "ExistingRDD",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, sample_dir), QUERIES_WITH_SQL[name], sample_dir
    )


@pytest.mark.parametrize("name", BATCH_QUERY_NAMES)
def test_matches_reference_sql_on_edge_cases_with_hot_keys(
    spark, awkward_dir, at_scale, name
):
    with recording(spark) as metrics:
        assert_matches_sql(
            QUERIES_WITH_SQL[name](spark, awkward_dir),
            QUERIES_WITH_SQL[name],
            awkward_dir,
        )
    assert (
        metrics.plans
        and [op for plan in metrics.plans for op in UNSCALABLE_OPERATORS if op in plan]
        == []
    )


@pytest.mark.parametrize("name", ["order_by_spend"])
def test_results_are_sorted_by_spend_descending(spark, awkward_dir, name):
    sort_keys = [
        (-row.total_spent, row.card_number)
        for row in QUERIES_WITH_SQL[name](spark, awkward_dir).collect()
    ]
    assert len(sort_keys) > 10 and sort_keys == sorted(sort_keys)
