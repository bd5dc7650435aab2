"""Streaming jobs for operational monitoring: fraud alerts, settlement matching and sliding-window issuer metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipehouse.analytics.settlement import (
    SETTLEMENT_PERIOD,
    match_settlements,
    filter_settlement_events,
)
from swipehouse.fraud.alerts import is_alert_pending
from swipehouse.functions.money import cents, money_sum
from swipehouse.operators.changes import is_deletion
from swipehouse.operators.hot_keys import size_aware_lookup_join
from swipehouse.operators.rows import has_status
from swipehouse.schema import CHANGE_SCHEMA, FAILED, to_ddl
from swipehouse.scratch import materialize, materialize_with_count
from swipehouse.streaming.arrivals import deduplicate_stream
from swipehouse.streaming.batch_log import BatchLog, keep_latest
from swipehouse.streaming.job import StreamJob


class FraudAlerts(StreamJob):
    """Write one alert per transaction to an outbox, in the first batch where it is flagged but not yet alerted."""

    _SHOWN = (
        "transaction_id",
        "change_id",
        "changed_at",
        "card_number",
        "transaction_amount",
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.outbox = BatchLog(
            spark,
            f"{folder}/outbox",
            to_ddl(CHANGE_SCHEMA[name] for name in self._SHOWN),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream_df.where(is_alert_pending() & ~is_deletion()).select(*self._SHOWN),
            "transaction_id",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.outbox.add(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.outbox.read()


class SettlementMatch(StreamJob):
    """Match each pending insert to its settlement within ``period``. Settlement columns are null while unmatched.

    Either side can arrive first and arbitrarily late. Streaming state holds each transaction's first pending insert and
    first settlement, which resolves nearly all matches incrementally. Unresolved transactions, such as those with two
    pending inserts, are flagged and matched from the event log when the result is read.
    """

    _EVENT = """
        change_id bigint, transaction_id bigint, changed_at timestamp_ntz,
        transaction_status string, transaction_amount double, opens boolean"""
    _MATCH = """
        change_id bigint, transaction_id bigint, opened_at timestamp_ntz, pending_amount double,
        settled_at timestamp_ntz, settled_status string, settled_amount double, decided boolean"""

    def __init__(
        self, spark: SparkSession, folder: str, period: timedelta = SETTLEMENT_PERIOD
    ):
        super().__init__(spark, folder)
        self.period = period
        self.events = BatchLog(spark, f"{folder}/events", self._EVENT)
        self.matches = BatchLog(
            spark, f"{folder}/matches", self._MATCH, keep_latest("transaction_id")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events_df = filter_settlement_events(stream_df).withColumn(
            "event", F.struct("*")
        )
        state_df = events_df.groupBy("transaction_id").agg(
            F.expr("min(event) FILTER (WHERE opens) AS opening"),
            F.expr("min(event) FILTER (WHERE NOT opens) AS settlement"),
            F.expr("max(change_id) FILTER (WHERE opens) AS last_opening"),
            F.expr("max(change_id) FILTER (WHERE NOT opens) AS last_settlement"),
        )
        opened_at = F.col("opening.changed_at")
        is_within_period = F.col("settlement.changed_at").between(
            opened_at, opened_at + F.lit(self.period)
        )
        valid_settlement = F.when(is_within_period, F.col("settlement"))
        has_no_other_settlement = F.expr("settlement.change_id <=> last_settlement")
        match = F.struct(
            "opening.change_id",
            "transaction_id",
            opened_at.alias("opened_at"),
            F.col("opening.transaction_amount").alias("pending_amount"),
            valid_settlement["changed_at"].alias("settled_at"),
            valid_settlement["transaction_status"].alias("settled_status"),
            valid_settlement["transaction_amount"].alias("settled_amount"),
            (
                F.expr("opening.change_id = last_opening")
                & (is_within_period | has_no_other_settlement)
            ).alias("decided"),
        )
        matches_df = state_df.where("opening IS NOT NULL").select(match.alias("match"))
        return matches_df.unionByName(
            events_df.select("event"), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, self.spark)
        self.events.add(batch_id, batch_df.where("event IS NOT NULL").select("event.*"))
        self.matches.add(
            batch_id, batch_df.where("match IS NOT NULL").select("match.*")
        )

    def result(self) -> DataFrame:
        matches_df = self.matches.read()
        unresolved_ids_df, id_count = materialize_with_count(
            matches_df.where("NOT decided").select("transaction_id")
        )
        events_df = size_aware_lookup_join(
            self.events.read(),
            unresolved_ids_df,
            id_count,
            ["transaction_id"],
            "left_semi",
        )
        return match_settlements(events_df, self.period).unionByName(
            matches_df.where("decided").drop("decided")
        )


class IssuerWindows(StreamJob):
    """Aggregate each issuer's volume, failures and fraud flags over one-hour windows sliding every 15 minutes."""

    _WINDOW = """
        window_start timestamp_ntz, issuer_bank_name string,
        transactions bigint, failed bigint, flagged bigint, total_amount decimal(18,2)"""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        deduplicate = keep_latest("window_start", "issuer_bank_name")
        self.windows = BatchLog(spark, f"{folder}/windows", self._WINDOW, deduplicate)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.groupBy(
                F.window("transaction_date", "1 hour", "15 minutes"), "issuer_bank_name"
            )
            .agg(
                F.count("*").alias("transactions"),
                F.count_if(has_status(FAILED)).alias("failed"),
                F.count_if("fraud_flag").alias("flagged"),
                money_sum(cents()).alias("total_amount"),
            )
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.add(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.windows.read()
