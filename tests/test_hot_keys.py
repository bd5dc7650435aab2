from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from swipehouse.operators.hot_keys import HotKeys, lookup_join
from swipehouse.session import session_settings
from tests.compare import assert_frames_equal, rows_of


@pytest.fixture
def skewed(spark):
    """Return a DataFrame split evenly between duplicate rows with key 0, null keys and unique keys."""
    return spark.range(0, 3000, numPartitions=6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key",
        "IF(id % 3 = 0, 0, id) AS value",
    )


def test_hot_keys_include_null(skewed, at_scale):
    assert rows_of(HotKeys.find(skewed, ["key"]).values) == [(0,), (None,)]


def test_small_table_has_no_hot_keys(skewed):
    assert not HotKeys.find(skewed, ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, at_scale, how):
    lookup = spark.range(2000).selectExpr("nullif(id, 2) AS key", "-id AS looked_up")
    assert_frames_equal(
        lookup_join(skewed, lookup, ["key"], how), skewed.join(lookup, ["key"], how)
    )


def test_lookup_join_distributes_hot_keys_across_partitions(spark, skewed, at_scale):
    joined = lookup_join(
        skewed, skewed.groupBy("key").agg(F.sum("value").alias("total")), ["key"]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = (
            joined.groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("size"), F.max("total"))
            .collect()
        )
    assert sum(row.size for row in partition_sizes) == 3000
    assert max(row.size for row in partition_sizes) < 500


def test_lookup_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, skewed, ["key"], "full")
