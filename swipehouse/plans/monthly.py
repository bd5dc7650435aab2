"""Monthly jobs. A scheduler calls each with a run date, and the job processes the previous month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipehouse.functions.clock import month_number
from swipehouse.months import Month
from swipehouse.operators.rows import filter_finished_months, filter_months
from swipehouse.plans.ingest import load_last_month
from swipehouse.plans.reports import REPORTS, ReportFolder, read_transactions_for_months
from swipehouse.scratch import materialize, scope
from swipehouse.warehouse.table import WarehouseTable


def run_month(
    source: DataFrame, table: WarehouseTable, output: ReportFolder, run_date: date
) -> dict[str, int]:
    """Create the warehouse table if needed, load last month and publish both reports; return the row counts.

    The job is idempotent: each step overwrites only its own month, so it can be rerun after a failure at any point.
    """
    loaded_count = load_last_month(source, table, run_date)
    df = read_transactions_for_months(
        table, [Month.before(run_date)], trust_partitions=True
    )
    return {"loaded": loaded_count} | output.publish(df, replace=True)


def report_month(
    table: WarehouseTable,
    output: ReportFolder,
    run_date: date,
    reports: Sequence[str] = REPORTS,
    replace: bool = False,
) -> dict[str, int]:
    """Publish last month's reports from the existing warehouse data, appending by default."""
    return output.publish(
        read_transactions_for_months(table, [Month.before(run_date)]),
        reports,
        replace=replace,
    )


def count_runs_per_month(runs: DataFrame) -> DataFrame:
    """Aggregate the workflow run log to a run count and latest start time per reported ``month`` number."""
    return runs.groupBy((month_number("started_at") - 1).alias("month")).agg(
        F.count("*").alias("runs"), F.max("started_at").alias("cut_off")
    )


def _collect_run_counts(runs: DataFrame) -> dict[Month, int]:
    return {
        Month.numbered(row.month): row.runs
        for row in count_runs_per_month(runs).select("month", "runs").collect()
    }


def replay_logged_runs(
    table: WarehouseTable, output: ReportFolder, runs: DataFrame
) -> None:
    """Replay the append-mode report job for every logged run, so a month that was run twice is stored twice.

    Runs for different months are independent and are batched by attempt: first runs, then second runs, and so on.
    """
    run_counts = _collect_run_counts(runs)
    df = read_transactions_for_months(table, run_counts)
    for attempt in range(max(run_counts.values(), default=0)):
        output.publish(
            filter_months(
                df, [month for month, count in run_counts.items() if count > attempt]
            ),
            replace=False,
        )


def catch_up(
    transactions: DataFrame,
    output: ReportFolder,
    runs: DataFrame,
    run_date: date,
    read_once: bool = False,
) -> dict[str, int]:
    """Backfill both reports in one batch for every finished month that has no logged run.

    Publishing scans its input several times. ``read_once`` materializes it to avoid rereading a database or CSV source.
    """
    processed_months = [month.number for month in _collect_run_counts(runs)]
    backfill_df = filter_finished_months(transactions, run_date).where(
        ~month_number().isin(processed_months)
    )
    with scope():
        return output.publish(
            materialize(backfill_df) if read_once else backfill_df, replace=True
        )
