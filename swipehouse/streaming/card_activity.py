"""Streaming jobs whose results depend on each card's transaction order and can be revised by late data."""

from __future__ import annotations

import json
import math
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipehouse.functions.clock import month_label, month_number, time_bucket
from swipehouse.functions.money import cents, cents_to_decimal
from swipehouse.operators.hot_keys import HotKeys, size_aware_lookup_join
from swipehouse.operators.ordered import OrderedGroups, running_total
from swipehouse.operators.rows import filter_by_status
from swipehouse.schema import TIME_ORDER
from swipehouse.scratch import materialize_with_count, materialize_with_metrics
from swipehouse.streaming.batch_log import BatchLog, keep_latest
from swipehouse.streaming.job import StreamJob
from swipehouse.streaming.partitioned_log import PartitionedLog

DEFAULT_SPEND_LIMIT = Decimal("1000.00")


class CardSessions(StreamJob):
    """Sessionize each card's transactions: consecutive transactions at most ``gap`` apart share a session.

    Spark's session windows need a watermark, which drops late rows, and send all of a card's rows to one task.
    Instead, state is one partial aggregate per card and ``gap``-sized time bucket, so a batch updates only the buckets
    it touches. A session-ending gap cannot fit inside a bucket, so the result merges adjacent buckets into sessions.
    """

    _PIECE = """
        card_number string, block bigint, first timestamp_ntz, last timestamp_ntz, transactions bigint, cents bigint"""

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self.gap = gap
        self.pieces = BatchLog(
            spark, f"{folder}/pieces", self._PIECE, keep_latest("card_number", "block")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(
            "card_number", time_bucket("transaction_date", self.gap).alias("block")
        ).agg(
            F.min("transaction_date").alias("first"),
            F.max("transaction_date").alias("last"),
            F.count("*").alias("transactions"),
            F.sum(cents()).alias("cents"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.pieces.add(batch_id, batch_df)

    def result(self) -> DataFrame:
        # Safe under skew: a card's bucket count is bounded by its time span, whatever its transaction volume.
        card_window = Window.partitionBy("card_number").orderBy("block")
        return (
            self.pieces.read()
            .withColumn(
                "after_pause",
                F.col("first") > F.lag("last").over(card_window) + F.lit(self.gap),
            )
            .withColumn("session", F.count_if("after_pause").over(card_window))
            .groupBy("card_number", "session")
            .agg(
                F.min("first").alias("session_start"),
                F.max("last").alias("session_end"),
                F.sum("transactions").alias("transaction_count"),
                cents_to_decimal(F.sum("cents")).alias("total_spent"),
            )
            .drop("session")
        )


class SpendThreshold(StreamJob):
    """Find the transaction at which each card's completed monthly spend first reaches ``limit``.

    A late row can move the threshold crossing either way or undo it, so completed amounts are logged by month. A batch
    recomputes a card's month only if it has no crossing yet, or if the batch has a row at or before the crossing.
    """

    _KEYS = ("card_number", "month")
    _SPENDING = "card_number string, month int, transaction_date timestamp_ntz, transaction_id bigint, cents bigint"
    _NOTICE = """
        card_number string, month int,
        crossing struct<transaction_date timestamp_ntz, transaction_id bigint, total bigint>"""

    def __init__(
        self, spark: SparkSession, folder: str, limit: Decimal = DEFAULT_SPEND_LIMIT
    ):
        super().__init__(spark, folder)
        self.limit_cents = math.ceil(Decimal(str(limit)) * 100)
        self.spending = PartitionedLog(
            spark, f"{folder}/spending", self._SPENDING, by="month"
        )
        self.notices = PartitionedLog(
            spark, f"{folder}/notices", self._NOTICE, by="month"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        completed_df = filter_by_status(stream_df).withColumns(
            {"month": month_number(), "cents": cents()}
        )
        return completed_df.where("month IS NOT NULL").select(
            *self._KEYS, *TIME_ORDER, "cents"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df, metrics = materialize_with_metrics(
            batch_df, {"months": F.to_json(F.collect_set("month"))}, self.spark
        )
        months = json.loads(metrics["months"])
        self.spending.add(batch_id, incoming_df)
        affected_keys_df, key_count = materialize_with_count(
            incoming_df.groupBy(*self._KEYS)
            .agg(F.min("transaction_date").alias("earliest"))
            .join(
                keep_latest(*self._KEYS)(self.notices.entries(months, before=batch_id)),
                list(self._KEYS),
                "left",
            )
            .where("crossing IS NULL OR earliest <= crossing.transaction_date")
            .selectExpr(*self._KEYS, "crossing IS NOT NULL AS noticed")
        )
        if key_count:
            spending_df = self.spending.entries(months, before=batch_id + 1)
            self.notices.add(
                batch_id, self._recounted(spending_df, affected_keys_df, key_count)
            )

    def _recounted(
        self, spending_df: DataFrame, affected_keys_df: DataFrame, key_count: int
    ) -> DataFrame:
        """Recompute the threshold crossing for each affected key. A null crossing retracts an earlier notice."""
        hot_keys = HotKeys.find(spending_df, self._KEYS)
        affected_spending_df = size_aware_lookup_join(
            spending_df, affected_keys_df, key_count, self._KEYS, "inner", hot_keys
        )
        crossing = F.when(
            F.col("total") >= self.limit_cents, F.struct(*TIME_ORDER, "total")
        )
        return (
            OrderedGroups.of(affected_spending_df, self._KEYS, TIME_ORDER, hot=hot_keys)
            .measure(total=running_total("cents"))
            .rows.groupBy(*self._KEYS, "noticed")
            .agg(F.min(crossing).alias("crossing"))
            .where("noticed OR crossing IS NOT NULL")
            .drop("noticed")
        )

    def result(self) -> DataFrame:
        crossings_df = keep_latest(*self._KEYS)(self.notices.entries()).where(
            "crossing IS NOT NULL"
        )
        return crossings_df.select(
            "card_number",
            month_label("month").alias("month"),
            "crossing.transaction_id",
            "crossing.transaction_date",
            cents_to_decimal("crossing.total").alias("spent_so_far"),
        )
