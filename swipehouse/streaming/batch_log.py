"""A merge-on-read sink for changing results: each batch writes one Parquet directory, and readers merge them.

Plain Parquet has no row-level updates, and the cost of rewriting the result after each batch would scale with the
result rather than the batch. A replayed batch overwrites its own directory, which makes the sink exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipehouse.folders import list_directory, has_success_marker, write_finished
from swipehouse.session import create_small_df


def keep_latest(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a combine function that keeps the entry with the highest ``batch_id`` for each key."""

    def deduplicate(entries_df: DataFrame) -> DataFrame:
        latest = F.max_by(
            F.struct(*[name for name in entries_df.columns if name not in keys]),
            "batch_id",
        )
        return (
            entries_df.groupBy(*keys)
            .agg(latest.alias("latest"))
            .select(*keys, "latest.*")
        )

    return deduplicate


@dataclass(frozen=True)
class BatchLog:
    """A log of consecutive batches under ``path``. Entries have the DDL ``schema`` plus a ``batch_id`` column.

    ``combine`` compacts entries into a smaller, equivalent set. Every ``combine_every`` batches its output is written
    as a ``before_N`` snapshot that supersedes all earlier batches, so reads stay cheap. Nothing is deleted:
    directories numbered below the latest ``N`` can be expired once no reader uses them.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    combine_every: int = 32
    first_batch: int = 0

    def add(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write one batch, even if it is empty, and return it as read back from storage."""
        snapshot_path = f"{self.path}/before_{batch_id}"
        if self._oldest_uncombined(
            batch_id
        ) == batch_id > self.first_batch and not has_success_marker(
            self.spark, snapshot_path
        ):
            write_finished(
                self.combine(self.entries(through=batch_id - 1)), snapshot_path
            )
        write_finished(
            df.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
            self._folder(batch_id),
        )
        return self._load([self._folder(batch_id)]).drop("batch_id")

    def has(self, batch_id: int) -> bool:
        return has_success_marker(self.spark, self._folder(batch_id))

    def entries(self, through: int) -> DataFrame:
        """Return the unmerged entries up to and including a committed batch. Resolving the paths needs no listing."""
        start_batch_id = self._oldest_uncombined(through)
        snapshot_paths = (
            [f"{self.path}/before_{start_batch_id}"]
            if start_batch_id > self.first_batch
            else []
        )
        return self._load(
            snapshot_paths
            + [
                self._folder(batch_id)
                for batch_id in range(start_batch_id, through + 1)
            ]
        )

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        batch_dirs = [
            name
            for name in list_directory(self.spark, self.path)
            if name.startswith("batch_")
        ]
        batch_ids = sorted(
            (int(name.removeprefix("batch_")) for name in batch_dirs), reverse=True
        )
        entries_df = self.entries(
            through=next(filter(self.has, batch_ids), self.first_batch - 1)
        )
        columns = [name for name in entries_df.columns if name != "batch_id"]
        return (self.combine(entries_df) if self.combine else entries_df).select(
            *columns
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_{batch_id}"

    def _oldest_uncombined(self, batch_id: int) -> int:
        if self.combine and batch_id >= self.combine_every:
            return batch_id - batch_id % self.combine_every
        return self.first_batch

    def _load(self, paths: list[str]) -> DataFrame:
        schema = f"{self.schema}, batch_id bigint"
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], schema)
        )
