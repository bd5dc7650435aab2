"""Helpers for reading, replaying and deduplicating Parquet file streams."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipehouse.scratch import new_scratch_folder

_DEDUPLICATION_BUCKETS = 64


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders, oldest first, using the given schema."""
    options = {"recursiveFileLookup": "true", "maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def replay_as_stream(df: DataFrame, batches: int) -> tuple[DataFrame, int]:
    """Replay ``df`` as a file stream, returning the stream and the number of files per micro-batch.

    Rows are assigned to batches round-robin, so most arrive late and out of order.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(df.sparkSession, "arrivals")
    df.withColumn("delivery", F.monotonically_increasing_id() % batches).write.parquet(
        folder, partitionBy="delivery"
    )
    file_count = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    files_per_batch = max(1, math.ceil(file_count / batches))
    return read_file_stream(spark, folder, df.schema, files_per_batch), files_per_batch


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per ``key`` for the lifetime of the checkpoint, in the micro-batch where the key first appears.

    Streaming ``dropDuplicates`` does no map-side deduplication, so every row of a hot key would go to one task.
    A first pass salts the key and keeps only one row per key and bucket.
    """
    salted = stream.withColumn("_lane", F.spark_partition_id() % _DEDUPLICATION_BUCKETS)
    return salted.dropDuplicates([key, "_lane"]).drop("_lane").dropDuplicates([key])
