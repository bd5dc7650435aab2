"""Base class for streaming jobs, providing a directory for checkpoints and results and two trigger modes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from swipehouse.scratch import scope
from swipehouse.session import session_settings
from swipehouse.streaming.arrivals import replay_as_stream

# Use RocksDB because late rows are never dropped: without a watermark, state outgrows the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """An exactly-once streaming job that resumes from ``folder``, which must be on shared storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def prepare(self) -> None:
        """Run any batch setup required before each start of the stream."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. For aggregations, ``store`` receives the rows each batch updated."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored results. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last stored batch."""

    def start(
        self,
        stream_df: DataFrame,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``; without one, process available data and stop.

        ``partitions`` sets the state partition count (default: the session's shuffle partitions), fixed at first start.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scope():
                self.store(batch_df, batch_id)

        self.prepare()
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        settings = {
            key: value
            for key, value in _ROCKSDB_STATE_CONFIG.items()
            if self.spark.conf.get(key, None) is None
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        with session_settings(self.spark, settings):
            return writer.start()

    def catch_up(
        self, stream_df: DataFrame, partitions: int | None = None
    ) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start(stream_df, partitions=partitions).awaitTermination()
        return self.result()

    def replay(self, df: DataFrame, num_batches: int = 3) -> DataFrame:
        """Replay a whole table through a new job as an out-of-order stream, and return the result.

        Every state partition writes files in every batch, so the partition count is sized to the input.
        """
        stream_df, files_per_batch = replay_as_stream(df, num_batches)
        return self.catch_up(
            stream_df, max(files_per_batch, self.spark.sparkContext.defaultParallelism)
        )
