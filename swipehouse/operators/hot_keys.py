"""Detect hot keys (skewed keys with too many rows for one task) and join without shuffling their rows.

Hot keys are estimated from a sample, but they only select the join strategy for a row. Every row uses exactly
one of two equivalent strategies, so results never depend on the estimate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_HOT_ROWS_SETTING = "spark.swipehouse.minHotRows"
DEFAULT_MIN_HOT_ROWS = 20_000

# Caps the number of hot keys and their slices, which bounds the size of all related broadcasts.
MAX_SHUFFLE_PARTITIONS = 100_000
_SAMPLED_ROWS_PER_HOT_KEY = 50

# Broadcast a narrow lookup table if it is known to have at most this many rows.
MAX_BROADCAST_ROWS = 200_000


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, capped at ``MAX_SHUFFLE_PARTITIONS``."""
    return min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_SHUFFLE_PARTITIONS
    )


def max_rows_per_key(spark: SparkSession, row_count: int) -> int:
    """Return the hot key threshold: the average rows per shuffle partition, or the configured minimum if larger."""
    min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    return max(min_hot_rows, row_count // get_shuffle_partition_count(spark), 1)


@dataclass(frozen=True)
class HotKeys:
    """Up to ``MAX_SHUFFLE_PARTITIONS`` hot keys, collected in memory so that every use sees the same set.

    ``shares`` estimates how many partitions their rows would fill at the hot key threshold.
    """

    columns: tuple[str, ...]
    values: DataFrame | None = None
    shares: int = 0

    @classmethod
    def find(
        cls, rows: DataFrame, columns: Sequence[str], row_count: int | None = None
    ) -> HotKeys:
        """Estimate which keys exceed ``max_rows_per_key``, including null keys. ``rows`` should be cheap to scan."""
        spark, columns = rows.sparkSession, tuple(columns)
        row_count = rows.count() if row_count is None else row_count
        threshold = max_rows_per_key(spark, row_count)
        if row_count <= threshold:
            return cls(columns)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        sample_df = rows.select(*columns).sample(fraction=fraction, seed=1)
        return cls.among(
            sample_df.groupBy(*columns).agg(F.count("*").alias("_rows")),
            columns,
            "_rows",
            threshold * fraction,
        )

    @classmethod
    def among(
        cls, counts: DataFrame, columns: Sequence[str], count: str, threshold: float
    ) -> HotKeys:
        """Return the keys whose ``count`` column exceeds ``threshold``. ``counts`` must have one row per key."""
        top_keys = (
            counts.select(*columns, count)
            .where(F.col(count) > threshold)
            .orderBy(F.desc(count))
            .limit(MAX_SHUFFLE_PARTITIONS)
            .toDF(*[f"_hot_{name}" for name in columns], count)
        )
        arrow_table = top_keys.toArrow()
        if not arrow_table.num_rows:
            return cls(tuple(columns))
        partition_count = min(
            math.ceil(sum(arrow_table[count].to_pylist()) / threshold),
            MAX_SHUFFLE_PARTITIONS,
        )
        return cls(
            tuple(columns),
            counts.sparkSession.createDataFrame(arrow_table, top_keys.schema).drop(
                count
            ),
            partition_count,
        )

    def __bool__(self) -> bool:
        return self.values is not None

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into non-hot and hot DataFrames without a shuffle."""
        if self.values is None:
            return rows, rows.where(F.lit(False))
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_hot_{name}")) for name in self.columns
        ]
        values = F.broadcast(self.values)
        return rows.join(values, join_condition, "left_anti"), rows.join(
            values, join_condition, "left_semi"
        )

    def renamed(self, *columns: str) -> HotKeys:
        """Return the same hot key values under different column names."""
        names = [f"_hot_{name}" for name in columns]
        return HotKeys(
            columns,
            None if self.values is None else self.values.toDF(*names),
            self.shares,
        )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a skew-safe ``rows.join(lookup, join_keys, how)``. ``lookup`` must have at most one row per key.

    Hot keys use a broadcast join, with one lookup row per key, so their rows are not shuffled. Other keys use a
    regular join. Adaptive query execution (AQE) cannot handle this skew when the lookup is an aggregate, because it
    only splits joins that read two shuffles directly. Pass ``hot`` if the hot keys of ``rows`` are already known.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup join keeps or drops left rows only, so it cannot be {how!r}"
        )
    join_keys = list(join_keys)
    hot = HotKeys.find(rows, join_keys) if hot is None else hot
    if not hot:
        return rows.join(lookup, join_keys, how)
    non_hot_rows, hot_rows = hot.split(rows)
    non_hot_lookup, hot_lookup = hot.split(lookup)
    return non_hot_rows.join(non_hot_lookup, join_keys, how).unionByName(
        hot_rows.join(F.broadcast(hot_lookup), join_keys, how)
    )


def size_aware_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    max_lookup_rows: int,
    join_keys: Sequence[str],
    how: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Broadcast ``lookup`` to avoid a shuffle if ``max_lookup_rows`` is small enough; otherwise use ``lookup_join``."""
    if max_lookup_rows <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(join_keys), how)
    return lookup_join(rows, lookup, join_keys, how, hot)
