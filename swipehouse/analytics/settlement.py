"""Settlement lifecycle analytics derived from the transaction change log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipehouse.functions.clock import to_micros, seconds_between
from swipehouse.functions.money import cents, cents_to_decimal
from swipehouse.operators.changes import is_deletion, get_latest_changes
from swipehouse.operators.hot_keys import HotKeys
from swipehouse.operators.ordered import OrderedGroups, previous, running_min
from swipehouse.operators.rows import has_status
from swipehouse.schema import COMPLETED, FAILED, INSERT, PENDING, UPDATE

SETTLEMENT_PERIOD = timedelta(days=7)


def compute_status_transitions(changes: DataFrame) -> DataFrame:
    """Count transitions between each pair of statuses, with the average and maximum time in the source status."""
    status = F.when(is_deletion(), "DELETED").otherwise(F.upper("transaction_status"))
    status_log = changes.select(
        "transaction_id", "change_id", "changed_at", status.alias("to_status")
    ).distinct()
    transitions = (
        OrderedGroups.of(
            status_log,
            ["transaction_id"],
            ["change_id"],
            hot=HotKeys.find(changes, ["transaction_id"]),
        )
        .measure(from_status=previous("to_status"))
        .where(F.expr("NOT from_status <=> to_status"))
        .measure(since=previous("changed_at"))
    )
    wait_seconds = seconds_between("since", "changed_at")
    return (
        transitions.rows.where("from_status IS NOT NULL")
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.avg(wait_seconds).alias("avg_wait_seconds"),
            F.max(wait_seconds).alias("max_wait_seconds"),
        )
    )


def compute_pending_exposure(changes: DataFrame) -> DataFrame:
    """Compute the end-of-day pending transaction count and amount per bank for every day in the log's date range.

    Each pending interval emits a positive delta on its start day and a negative delta on its end day, so the cost
    does not grow with how long transactions stay pending.
    """
    log = changes.select(
        "transaction_id",
        "change_id",
        F.col("changed_at").cast("date").alias("day"),
        "issuer_bank_name",
        cents().alias("cents"),
        (has_status(PENDING) & ~is_deletion()).alias("pending"),
    )
    # After deduplication, this window sees at most one row per transaction and day, regardless of change volume.
    transaction_window = Window.partitionBy("transaction_id").orderBy("day")
    deltas = (
        get_latest_changes(log, "day")
        .withColumn("newest_so_far", F.max("change_id").over(transaction_window))
        .where("change_id = newest_so_far")
        .withColumn("ended", F.lead("day").over(transaction_window))
        .where("pending")
        .selectExpr(
            "issuer_bank_name",
            "stack(2, day, 1, cents, ended, -1, -cents) AS (day, step, cents)",
        )
        .where("day IS NOT NULL")
    )
    first_day, last_day = (
        F.lit(day).cast("date") for day in log.agg(F.min("day"), F.max("day")).first()
    )
    date_spine = (
        log.select("issuer_bank_name")
        .distinct()
        .withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .withColumns({"step": F.lit(0), "cents": F.lit(0)})
    )
    bank_window = Window.partitionBy("issuer_bank_name").orderBy("day")
    return (
        deltas.unionByName(date_spine)
        .groupBy("day", "issuer_bank_name")
        .agg(F.sum("step").alias("step"), F.sum("cents").alias("cents"))
        .select(
            "day",
            "issuer_bank_name",
            F.sum("step").over(bank_window).alias("pending_count"),
            cents_to_decimal(F.sum("cents").over(bank_window)).alias("pending_amount"),
        )
    )


def filter_settlement_events(changes: DataFrame) -> DataFrame:
    """Keep changes that open a pending transaction or could settle one. Supports batch and streaming input."""
    is_open = (F.col("op") == INSERT) & has_status(PENDING)
    is_settlement = (F.col("op") == UPDATE) & (
        has_status(COMPLETED) | has_status(FAILED)
    )
    return changes.where(is_open | is_settlement).select(
        "change_id",
        "transaction_id",
        "changed_at",
        "transaction_status",
        "transaction_amount",
        is_open.alias("opens"),
    )


def match_settlements(
    events: DataFrame,
    period: timedelta = SETTLEMENT_PERIOD,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Match each open event to the lowest-ID settlement event between its timestamp and ``period`` later, if any.

    Time is bucketed into blocks of one period, so the match interval covers the rest of the open event's block and
    the start of the next. A running minimum, backward over the first block and forward over the second, finds the
    settlement without joining a transaction's open events to all of its settlement events.
    """
    period_micros = period // timedelta(microseconds=1)

    def expand_scan_directions(df: DataFrame) -> DataFrame:
        block = f"moment DIV {period_micros}"
        offset = f"moment % {period_micros}"
        backward_sql = f"{block}, false, -({offset})"
        forward_sql = f"{block} + int(opens), true, {offset}"
        return df.withColumn("moment", to_micros("changed_at")).selectExpr(
            *events.columns,
            f"stack(2, {backward_sql}, {forward_sql}) AS (block, forwards, position)",
        )

    details = F.struct(
        "change_id", "changed_at", "transaction_status", "transaction_amount"
    )
    ordered_events = OrderedGroups.of(
        events.distinct(),
        ["transaction_id"],
        ["block", "forwards", "position", "opens", "change_id"],
        hot=HotKeys.find(events, ["transaction_id"]) if hot_keys is None else hot_keys,
        expand=expand_scan_directions,
    )
    return (
        ordered_events.measure(
            found=running_min(
                F.when(~F.col("opens"), details), restart=["block", "forwards"]
            )
        )
        .rows.where("opens")
        .groupBy("change_id", "transaction_id", "changed_at", "transaction_amount")
        .agg(F.min("found").alias("found"))
        .selectExpr(
            "change_id",
            "transaction_id",
            "changed_at AS opened_at",
            "transaction_amount AS pending_amount",
            "found.changed_at AS settled_at",
            "found.transaction_status AS settled_status",
            "found.transaction_amount AS settled_amount",
        )
    )
