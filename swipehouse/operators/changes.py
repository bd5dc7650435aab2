"""Change data capture (CDC) helpers to deduplicate the source change log and find the affected rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipehouse.operators.hot_keys import lookup_join
from swipehouse.schema import DELETE

# Broadcast up to this many changed IDs (8 bytes each). Above this threshold, use a shuffle join.
MAX_BROADCAST_IDS = 4_000_000


def is_deletion() -> Column:
    return F.col("op") == DELETE


def get_latest_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the change with the highest ``change_id`` for each transaction, regardless of timestamps.

    Duplicate and out-of-order deliveries do not affect the result. Also supports streaming DataFrames.
    """
    keys = ("transaction_id", *extra_keys)
    payload = F.struct(*[name for name in changes.columns if name not in keys])
    return (
        changes.groupBy(*keys)
        .agg(F.max_by(payload, "change_id").alias("newest"))
        .select(*keys, "newest.*")
    )


@dataclass(frozen=True)
class ChangedIds:
    """The transaction IDs in a batch of changes, used to filter a table that is usually much larger."""

    ids: DataFrame
    at_most: int
    low: int | None
    high: int | None

    @classmethod
    def of(cls, changes: DataFrame) -> ChangedIds:
        """Extract the IDs with their count and range. ``changes`` should be cheap to scan."""
        ids = changes.select("transaction_id")
        return cls(
            ids,
            *ids.agg(
                F.count("*"), F.min("transaction_id"), F.max("transaction_id")
            ).first(),
        )

    def among(self, rows: DataFrame) -> DataFrame:
        """Return rows with a changed ID. IDs increase over time, so the range filter can skip old Parquet files."""
        return self._join(
            rows.where(F.col("transaction_id").between(self.low, self.high)),
            "left_semi",
        )

    def removed_from(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        if self.at_most <= MAX_BROADCAST_IDS:
            return rows.join(F.broadcast(self.ids), "transaction_id", how)
        return lookup_join(rows, self.ids.distinct(), ["transaction_id"], how)
