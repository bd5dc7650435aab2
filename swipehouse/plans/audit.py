"""Reconcile published reports with their source transactions and repair inconsistent months.

Retrying an append-mode report job silently duplicates that month's rows.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipehouse.months import Month
from swipehouse.operators.rows import (
    filter_finished_months,
    filter_months,
    normalize_status,
    with_period,
)
from swipehouse.operators.usage import usage_aggregates
from swipehouse.plans.reports import REPORTS, ReportFolder, explode_by_report
from swipehouse.schema import PERIOD_COLUMNS, TRANSACTION_COLUMNS, USAGE_COLUMNS

log = logging.getLogger(__name__)

MEASURE_TOLERANCE = 0.005

_REPORT_MONTH_KEYS = ("report", *PERIOD_COLUMNS)
_REPAIR_ACTION_BY_STATE = {
    "repeated": "replaced",
    "stale": "replaced",
    "unpublished": "added",
    "orphaned": "removed",
}
_STATE_EXPR = """
    CASE WHEN stored_rows = 0 THEN 'unpublished'
         WHEN expected_rows = 0 THEN 'orphaned'
         WHEN stored_rows % expected_rows != 0 OR NOT measures_agree
           OR stored_checksum != expected_checksum * (stored_rows DIV expected_rows) THEN 'stale'
         WHEN stored_rows > expected_rows THEN 'repeated'
         ELSE 'current' END AS state"""


def audit_reports(
    transactions: DataFrame, published: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per report and month with its stored and expected row counts and a ``state``.

    Every month before that of ``run_date`` is expected. A month is ``current``, ``repeated`` (duplicated in full),
    ``stale`` (its transactions or measures differ), ``unpublished``, or ``orphaned`` (it should have no rows).
    Each side is aggregated to a checksum and measures per card, so individual transactions are never shuffled.
    """
    # xxhash64 skips nulls, so without null indicators a value shifted to an adjacent column could hash the same.
    row_hash = f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in TRANSACTION_COLUMNS)})"
    fingerprint = F.struct(
        F.count("*").alias("rows"),
        F.expr(f"sum(CAST({row_hash} AS DECIMAL(19, 0))) AS checksum"),
    )
    source_df = with_period(
        normalize_status(
            explode_by_report(filter_finished_months(transactions, run_date))
        )
    )
    expected = source_df.groupBy(*_REPORT_MONTH_KEYS, "card_number").agg(
        fingerprint.alias("expected"), *usage_aggregates()
    )
    stored = published.groupBy(*_REPORT_MONTH_KEYS, "card_number").agg(
        fingerprint.alias("stored"),
        *[
            F.expr(f"array(min({name}), max({name}), count({name}))").alias(
                f"{name}_seen"
            )
            for name in USAGE_COLUMNS
        ],
    )

    def build_match_expr(name: str) -> str:
        min_value, max_value, non_null_count = (f"{name}_seen[{i}]" for i in range(3))
        within_tolerance = f"{non_null_count} = stored.rows AND greatest({max_value} - {name}, {name} - {min_value}) <= {MEASURE_TOLERANCE}"
        return f"IF({name} IS NULL, {non_null_count} = 0, {within_tolerance})"

    # The join is intentionally not null-safe: report rows with a null card number have null measures.
    joined = stored.join(expected, [*_REPORT_MONTH_KEYS, "card_number"], "full")
    monthly_stats = joined.groupBy(*_REPORT_MONTH_KEYS).agg(
        F.expr(
            f"every(stored IS NULL OR {' AND '.join(map(build_match_expr, USAGE_COLUMNS))}) AS measures_agree"
        ),
        *[
            F.expr(f"coalesce(sum({side}.{metric}), 0) AS {side}_{metric}")
            for side in ("stored", "expected")
            for metric in ("rows", "checksum")
        ],
    )
    return monthly_stats.selectExpr(
        *_REPORT_MONTH_KEYS, "stored_rows", "expected_rows", _STATE_EXPR
    )


def republish(
    transactions: DataFrame, output: ReportFolder, run_date: date
) -> dict[str, list[str]]:
    """Sync both reports with the finished months of ``transactions``, without rewriting up-to-date months.

    Returns the report months that were ``replaced``, ``added`` and ``removed``. Safe to rerun after a failure.
    """
    mismatches = sorted(
        audit_reports(transactions, output.read_both(), run_date)
        .where("state != 'current'")
        .collect()
    )
    repairs: dict[str, list[str]] = {
        action: [] for action in _REPAIR_ACTION_BY_STATE.values()
    }
    reports_by_month: dict[Month, list[str]] = {}
    for row in mismatches:
        if row.state != "orphaned":
            reports_by_month.setdefault(Month(row.year, row.month), []).append(
                row.report
            )
    # A month that needs repair in both reports is read and aggregated once for both.
    for report_names in sorted(set(map(tuple, reports_by_month.values()))):
        months = [
            month
            for month, month_reports in reports_by_month.items()
            if tuple(month_reports) == report_names
        ]
        output.publish(filter_months(transactions, months), report_names, replace=True)
    for report in REPORTS:
        states = {
            Month(row.year, row.month): row.state
            for row in mismatches
            if row.report == report
        }
        for month, state in states.items():
            if state == "orphaned":
                output.withdraw(report, month)
            repairs[_REPAIR_ACTION_BY_STATE[state]].append(f"{report} {month.label}")
    log.info("Report months put right: %s", repairs)
    return repairs
