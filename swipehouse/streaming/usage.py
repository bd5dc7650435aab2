"""Card usage aggregates, updated incrementally after every batch instead of at month end."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipehouse.folders import read_text_file, write_finished, write_text_file
from swipehouse.functions.clock import month_label, month_number
from swipehouse.functions.money import cents, cents_to_decimal
from swipehouse.operators.changes import ChangedIds, is_deletion, get_latest_changes
from swipehouse.operators.hot_keys import size_aware_lookup_join
from swipehouse.operators.rows import has_status
from swipehouse.operators.usage import card_usage, monthly_summary
from swipehouse.schema import CHANGE_SCHEMA, COMPLETED, INSERT, USAGE_FIELDS, to_ddl
from swipehouse.scratch import materialize, materialize_with_metrics, scope
from swipehouse.streaming.arrivals import deduplicate_stream
from swipehouse.streaming.batch_log import BatchLog, keep_latest
from swipehouse.streaming.job import StreamJob
from swipehouse.streaming.partitioned_log import PartitionedLog

# Sentinel batch and change ids for the initial snapshot, which sort before any real id.
_OPENING_BATCH, _OPENING_CHANGE = -1, -(2**63)


class MonthlySummary(StreamJob):
    """Maintain each card's monthly count, total and average. Late transactions count toward their event-time month."""

    _SUMMARY = """
        month string, card_number string,
        total_transactions bigint, total_spent double, avg_transaction_amount double"""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.summary = BatchLog(
            spark,
            f"{folder}/summary",
            self._SUMMARY,
            keep_latest("month", "card_number"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return monthly_summary(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.summary.add(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.summary.read()


def _contribution(row_exists: Column) -> Column:
    """Return a transaction's contribution to the completed totals, or null if it has none."""
    contribution = F.struct(
        month_number().alias("month"), "card_number", cents().alias("cents")
    )
    return F.when(row_exists & has_status(COMPLETED), contribution).alias("adds")


def _aggregate_net_totals(entries: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in ("transaction_count", "cents")]
    return (
        entries.groupBy("month", "card_number")
        .agg(*totals)
        .where("transaction_count != 0 OR cents != 0")
    )


def _aggregate_signed_totals(contributions_df: DataFrame) -> DataFrame:
    signed_exprs = (
        "adds.month",
        "adds.card_number",
        "sign AS transaction_count",
        "sign * adds.cents AS cents",
    )
    return _aggregate_net_totals(
        contributions_df.where("adds IS NOT NULL").selectExpr(*signed_exprs)
    )


class CompletedUsage(StreamJob):
    """Maintain completed spend per month and card, bootstrapped from ``transactions`` and updated from a CDC stream.

    A transaction's latest change retracts its previous contribution and adds the new one.
    Contributions are partitioned into id ranges of about ``part_rows`` rows, and a batch reads only the ranges
    containing its ids. ``transactions`` is read only on the first start, so it may change afterwards.
    """

    _SHARE = """
        transaction_id bigint, change_id bigint,
        adds struct<month int, card_number string, cents bigint>, part bigint"""
    _TOTALS = "month int, card_number string, transaction_count bigint, cents bigint"

    def __init__(
        self, transactions: DataFrame, folder: str, part_rows: int = 4_000_000
    ):
        super().__init__(transactions.sparkSession, folder)
        self.transactions = transactions
        self.part_rows = part_rows
        self._width_note = f"{folder}/ids_per_part"
        self.shares = PartitionedLog(
            self.spark, f"{folder}/shares", self._SHARE, by="part"
        )
        self.totals = BatchLog(
            self.spark,
            f"{folder}/totals",
            self._TOTALS,
            _aggregate_net_totals,
            first_batch=_OPENING_BATCH,
        )

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "part",
            F.expr(
                f"transaction_id DIV {int(read_text_file(self.spark, self._width_note))}"
            ),
        )

    def prepare(self) -> None:
        if self.totals.has(_OPENING_BATCH):
            return
        initial_df = self.transactions.select(
            "transaction_id",
            F.lit(_OPENING_CHANGE).alias("change_id"),
            _contribution(F.lit(True)),
        )
        with scope():
            initial_df = materialize(initial_df.where("adds IS NOT NULL"))
            if not read_text_file(self.spark, self._width_note):
                ids = ChangedIds.of(initial_df)
                avg_id_gap = ((ids.high or 0) - (ids.low or 0)) // max(ids.at_most, 1)
                write_text_file(
                    self.spark,
                    self._width_note,
                    str(min(max(avg_id_gap, 1) * self.part_rows, 2**62)),
                )
            self.shares.add(
                _OPENING_BATCH,
                self._with_part(initial_df.where("transaction_id IS NOT NULL")),
            )
            self.totals.add(
                _OPENING_BATCH,
                _aggregate_signed_totals(initial_df.withColumn("sign", F.lit(1))),
            )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "transaction_id", "change_id", _contribution(~is_deletion())
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        metric_exprs = {"parts": F.to_json(F.collect_set("part"))}
        incoming_df, metrics = materialize_with_metrics(
            self._with_part(get_latest_changes(batch_df)), metric_exprs, self.spark
        )
        affected_partitions = json.loads(metrics["parts"])
        self.shares.add(batch_id, incoming_df)
        history_df = self.shares.entries(affected_partitions, before=batch_id).select(
            "transaction_id", "change_id", "adds"
        )
        previous_df = get_latest_changes(ChangedIds.of(incoming_df).among(history_df))
        deltas_df = (
            incoming_df.join(
                previous_df.toDF("transaction_id", "standing_id", "added"),
                "transaction_id",
                "left",
            )
            .where("standing_id IS NULL OR change_id > standing_id")
            .selectExpr("stack(2, 1, adds, -1, added) AS (sign, adds)")
        )
        self.totals.add(batch_id, _aggregate_signed_totals(deltas_df))

    def result(self) -> DataFrame:
        return self.totals.read().select(
            month_label("month").alias("month"),
            "card_number",
            "transaction_count",
            cents_to_decimal("cents").alias("total_spent"),
        )


class UsageEnrichment(StreamJob):
    """Deduplicate the inserts in a CDC stream and enrich each with its card's usage in the previous month.

    Usage is computed from ``transactions`` once per start and partitioned by month. A batch reads only the months it
    needs, and filters them to its own cards before the join.
    """

    _SHOWN = (
        "change_id",
        "transaction_id",
        "card_number",
        "transaction_date",
        "transaction_amount",
    )
    _KEYS = ("card_number", "month")

    def __init__(self, transactions: DataFrame, folder: str):
        super().__init__(transactions.sparkSession, folder)
        self.transactions = transactions
        self.usage = None
        self._usage_folder = f"{folder}/usage"
        fields = [CHANGE_SCHEMA[name] for name in self._SHOWN] + USAGE_FIELDS
        self.enriched = BatchLog(self.spark, f"{folder}/enriched", to_ddl(fields))

    def prepare(self) -> None:
        usage_df = card_usage(
            self.transactions.withColumn("month", month_number()), self._KEYS
        )
        write_finished(usage_df, self._usage_folder, "month")
        self.usage = self.spark.read.schema(usage_df.schema).parquet(self._usage_folder)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream_df.where(F.col("op") == INSERT).select(*self._SHOWN), "change_id"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        metrics = {"rows": F.count("*"), "months": F.to_json(F.collect_set("month"))}
        incoming_df, metrics = materialize_with_metrics(
            batch_df.withColumn("month", month_number() - 1), metrics, self.spark
        )
        monthly_usage_df = self.usage.where(
            F.col("month").isin(json.loads(metrics["months"]))
        )
        usage_df = size_aware_lookup_join(
            monthly_usage_df,
            incoming_df.select(*self._KEYS).distinct(),
            metrics["rows"],
            self._KEYS,
            "left_semi",
        )
        enriched_df = size_aware_lookup_join(
            incoming_df, usage_df, metrics["rows"], self._KEYS, "left"
        )
        self.enriched.add(batch_id, enriched_df.drop("month"))

    def result(self) -> DataFrame:
        return self.enriched.read()
