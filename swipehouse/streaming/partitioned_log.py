"""A Parquet log of rows needed by later batches, partitioned by month or id range and then by batch.

Partition pruning limits each batch to the partitions it touches, so its scan does not grow with unrelated history.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipehouse.folders import read_or_empty

_MAX_BATCH_ID = 2**63 - 1


@dataclass(frozen=True)
class PartitionedLog:
    """A log of entries with the DDL ``schema``, each written once by its batch under ``path/<by>=N/batch_id=B``."""

    spark: SparkSession
    path: str
    schema: str
    by: str

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch, overwriting any previous attempt."""
        writer = df.withColumn("batch_id", F.lit(batch_id)).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=[self.by, "batch_id"])

    def entries(
        self,
        partition_values: Collection[int] | None = None,
        before: int = _MAX_BATCH_ID,
    ) -> DataFrame:
        """Return the entries with ``batch_id < before`` in the given partitions (all by default)."""
        log_df = read_or_empty(
            self.spark, self.path, StructType.fromDDL(f"{self.schema}, batch_id bigint")
        )
        history_df = log_df.where(F.col("batch_id") < before)
        return (
            history_df
            if partition_values is None
            else history_df.where(F.col(self.by).isin(list(partition_values)))
        )
