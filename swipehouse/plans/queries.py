"""Named queries that run all or part of the monthly workflow on a snapshot and read back its output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipehouse.folders import read_or_empty, write_by_month
from swipehouse.functions.secrets import Secret
from swipehouse.months import Month
from swipehouse.plans import audit, monthly, protected, reports, users
from swipehouse.plans.reports import ReportFolder
from swipehouse.schema import PERIOD_COLUMNS, USAGE_COLUMNS
from swipehouse.scratch import new_scratch_folder
from swipehouse.sources.snapshot import DEFAULT_RUN_DATE, Snapshot
from swipehouse.warehouse.encryption import PROTECTED_SCHEMA
from swipehouse.warehouse.table import create_scratch_table


def _create_temp_report_folder(spark: SparkSession) -> ReportFolder:
    return ReportFolder(spark, new_scratch_folder(spark, "reports"))


def _build_warehouse_report(
    spark: SparkSession, data_dir: str, run_date: date, name: str
) -> DataFrame:
    output = _create_temp_report_folder(spark)
    monthly.report_month(
        create_scratch_table(spark, holding=Snapshot(spark, data_dir).warehouse()),
        output,
        run_date,
        [name],
    )
    return output.read(name)


def monthly_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the full monthly job (create the table, load last month, publish) and return both usage reports."""
    source = Snapshot(spark, data_dir).transactions_of(Month.before(run_date))
    output = _create_temp_report_folder(spark)
    monthly.run_month(source, create_scratch_table(spark), output, run_date)
    return output.read_both()


def protected_monthly_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    key: str | None = None,
    token_secret: str | None = None,
) -> DataFrame:
    """Run the monthly job with sensitive card fields encrypted at rest, and return both usage reports without them."""
    source = Snapshot(spark, data_dir).transactions_of(Month.before(run_date))
    output_path = new_scratch_folder(spark, "reports")
    table = create_scratch_table(spark, schema=PROTECTED_SCHEMA)
    protected.run_protected_month(
        source,
        table,
        output_path,
        run_date,
        Secret.resolve(key),
        Secret.resolve(token_secret),
    )
    return protected.get_protected_report_folder(spark, output_path).read_both()


def calendar_month_filter(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the input to both reports: warehouse rows dated last month, regardless of their partition."""
    table = create_scratch_table(spark, holding=Snapshot(spark, data_dir).warehouse())
    return reports.read_transactions_for_months(table, [Month.before(run_date)])


def completed_transactions_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return last month's completed warehouse transactions, with card usage computed over those transactions."""
    return _build_warehouse_report(
        spark, data_dir, run_date, reports.COMPLETED_TRANSACTIONS
    )


def all_transactions_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return last month's warehouse transactions of every status, each with its card's monthly usage."""
    return _build_warehouse_report(spark, data_dir, run_date, reports.ALL_TRANSACTIONS)


def report_runs_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged runs, including retries, in append mode and summarize each report by month and card."""
    snapshot = Snapshot(spark, data_dir)
    output = _create_temp_report_folder(spark)
    monthly.replay_logged_runs(
        create_scratch_table(spark, holding=snapshot.warehouse()),
        output,
        snapshot.workflow_runs(),
    )
    return (
        output.read_both()
        .groupBy("report", *PERIOD_COLUMNS, "card_number")
        .agg(
            F.count("*").alias("stored_rows"),
            *[F.max(name).alias(name) for name in USAGE_COLUMNS],
        )
    )


def catch_up_reports(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Backfill and return both usage reports for all finished months that have no workflow run."""
    snapshot = Snapshot(spark, data_dir)
    output = _create_temp_report_folder(spark)
    monthly.catch_up(
        snapshot.transactions(), output, snapshot.workflow_runs(), run_date
    )
    return output.read_both()


def published_report_audit(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Classify each report month against the source as current, repeated, stale, unpublished or orphaned."""
    snapshot = Snapshot(spark, data_dir)
    return audit.audit_reports(
        snapshot.transactions(), snapshot.published_reports(), run_date
    )


def republish_reports(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return both reports after overwriting incorrect months, adding missing ones and clearing orphaned ones."""
    snapshot = Snapshot(spark, data_dir)
    output = _create_temp_report_folder(spark)
    for name in reports.REPORTS:
        published = (
            snapshot.published_reports().where(F.col("report") == name).drop("report")
        )
        write_by_month(published, f"{output.path}/{name}", replace=False)
    audit.republish(snapshot.transactions(), output, run_date)
    return output.read_both()


def user_monthly_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return last month's usage per user from the warehouse, aggregated across each user's cards."""
    output_path = new_scratch_folder(spark, "user-report")
    users.report_users(
        create_scratch_table(spark, holding=Snapshot(spark, data_dir).warehouse()),
        output_path,
        run_date,
    )
    return read_or_empty(spark, output_path, users.USER_REPORT_SCHEMA)


def masked_usage_report(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Return a shareable usage report for all months, with card numbers masked and tokenized."""
    report = reports.masked_report(
        Snapshot(spark, data_dir).transactions(), Secret.resolve(secret)
    )
    output_path = new_scratch_folder(spark, "masked-report")
    write_by_month(report, output_path, replace=True)
    return read_or_empty(spark, output_path, report.schema)
