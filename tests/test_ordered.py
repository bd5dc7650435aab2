from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from swipehouse.operators import ordered
from swipehouse.operators.ordered import OrderedGroups
from swipehouse.session import create_small_df
from tests.compare import rows_of

SCHEMA = "key string, step int, phase int, value bigint"


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[tuple]]:
    """Return rows for two hot keys (one null) and three small groups, with runs of null values longer than a slice."""
    rng = random.Random(3)
    sizes = {"hot": 200, None: 120, "one": 1, "two": 2, "few": 9}
    return {
        key: [
            (
                key,
                step,
                step // 70,
                (
                    None
                    if 40 < step < 130 or rng.random() < 0.2
                    else rng.randrange(-50, 50)
                ),
            )
            for step in range(size)
        ]
        for key, size in sizes.items()
    }


def make_ordered_groups(spark, groups: dict, *order_by: str) -> OrderedGroups:
    df = create_small_df(
        spark, [row for group_rows in groups.values() for row in group_rows], SCHEMA
    )
    ordered_groups = OrderedGroups.of(
        df.dropna(subset=list(order_by)), ["key"], order_by
    )
    assert ordered_groups.slices
    return ordered_groups


def collect_by_key_and_step(result: OrderedGroups) -> dict[tuple, tuple]:
    return {row[:2]: row[4:] for row in rows_of(result.rows)}


def test_window_measures_match_python_reference(spark, groups, at_scale):
    result = make_ordered_groups(spark, groups, "step").measure(
        place=ordered.place(),
        size=ordered.group_size(),
        running=ordered.running_total("value"),
        in_phase=ordered.running_total("value", restart=["phase"]),
        total=ordered.group_total("value"),
        least=ordered.running_min("value"),
        latest=ordered.latest("value"),
        before=ordered.previous("value"),
        after=ordered.following("value"),
    )
    expected = {}
    for key, group_rows in groups.items():
        values = [None, *(row[3] for row in group_rows), None]
        for _, step, phase, _ in group_rows:
            seen = [value for value in values[: step + 2] if value is not None]
            expected[key, step] = (
                step + 1,
                len(group_rows),
                sum(seen),
                sum(row[3] or 0 for row in group_rows[: step + 1] if row[2] == phase),
                sum(filter(None, values)),
                min(seen, default=None),
                seen[-1] if seen else None,
                values[step],
                values[step + 2],
            )
    assert collect_by_key_and_step(result) == expected


def test_lag_skips_slices_emptied_by_filter(spark, groups, at_scale):
    result = (
        make_ordered_groups(spark, groups, "step")
        .where(F.isnotnull("value"))
        .measure(before=ordered.previous("step"))
    )
    expected = {}
    for key, group_rows in groups.items():
        steps = [row[1] for row in group_rows if row[3] is not None]
        expected |= {
            (key, step): (previous_step,)
            for step, previous_step in zip(steps, [None, *steps], strict=False)
        }
    assert collect_by_key_and_step(result) == expected


def test_medians_are_exact(spark, groups, at_scale):
    result = ordered.with_doubled_median(
        make_ordered_groups(spark, groups, "value", "step"), "doubled"
    )
    values_by_key = {
        key: [row[3] for row in group_rows if row[3] is not None]
        for key, group_rows in groups.items()
    }
    expected = {
        (key, 2 * statistics.median(values))
        for key, values in values_by_key.items()
        if values
    }
    assert set(rows_of(result.rows.select("key", "doubled"))) == expected


def test_hot_key_is_partitioned_evenly_when_all_timestamps_are_equal(spark, at_scale):
    df = spark.range(6000).selectExpr("'hot' AS key", "0 AS moment", "id")
    numbered_df = (
        OrderedGroups.of(df, ["key"], ["moment", "id"])
        .measure(place=ordered.place())
        .rows
    )
    row_numbers, partition_ids = zip(
        *rows_of(numbered_df.select("place", F.spark_partition_id())), strict=True
    )
    assert row_numbers == tuple(range(1, 6001))
    assert max(Counter(partition_ids).values()) < 1000
