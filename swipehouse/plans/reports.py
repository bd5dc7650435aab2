"""Card usage reports: each transaction joined to its card's usage for that month.

A report has one row per transaction, so summing ``total_spent`` counts each card multiple times. The two full
reports contain plaintext card numbers and security codes; share only ``masked_report`` or the protected reports.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipehouse.folders import read_or_empty, write_by_month, write_finished
from swipehouse.functions.secrets import Secret
from swipehouse.functions.text import masked_card
from swipehouse.months import Month
from swipehouse.operators.hot_keys import HotKeys, max_rows_per_key
from swipehouse.operators.rows import (
    has_status,
    filter_months,
    normalize_status,
    with_period,
    filter_by_status,
)
from swipehouse.operators.usage import attach_usage, card_usage, usage_aggregates
from swipehouse.schema import COMPLETED, PERIOD_COLUMNS, REPORT_SCHEMA, USAGE_COLUMNS
from swipehouse.scratch import materialize_with_metrics, scope
from swipehouse.session import create_small_df
from swipehouse.warehouse.partitions import partition_filter, collect_partitions
from swipehouse.warehouse.table import (
    WarehouseTable,
    ensure_database,
    allocate_scratch_database,
)

log = logging.getLogger(__name__)

COMPLETED_TRANSACTIONS, ALL_TRANSACTIONS = REPORTS = (
    "completed_transactions",
    "all_transactions",
)

_CARD_MONTH_KEYS = ("card_number", *PERIOD_COLUMNS)

# Roughly the number of rows a task can sort in memory. Larger inputs are bucketed to avoid a shuffle per report.
BUCKET_ROWS = 400_000


def explode_by_report(
    transactions: DataFrame, reports: Sequence[str] = REPORTS
) -> DataFrame:
    """Return one row per transaction and ``report`` it belongs to. Only the exact status ``Completed`` is in both."""
    unfiltered_reports = F.lit(
        [name for name in reports if name == ALL_TRANSACTIONS]
    ).cast("array<string>")
    matching_reports = F.when(has_status(COMPLETED), F.lit(list(reports))).otherwise(
        unfiltered_reports
    )
    return transactions.withColumn("report", F.explode(matching_reports))


def all_report(
    transactions: DataFrame,
    usage: DataFrame | None = None,
    hot: HotKeys | None = None,
    schema: StructType = REPORT_SCHEMA,
) -> DataFrame:
    """Join transactions of every status to their card's monthly usage. The input may span multiple months.

    The first column of ``schema`` identifies the card. Pass ``usage`` and ``hot`` if they are already computed.
    """
    df = with_period(normalize_status(transactions))
    return attach_usage(df, usage, (schema.names[0], *PERIOD_COLUMNS), hot).select(
        *schema.names
    )


def completed_report(
    transactions: DataFrame,
    usage: DataFrame | None = None,
    hot: HotKeys | None = None,
    schema: StructType = REPORT_SCHEMA,
) -> DataFrame:
    """Build ``all_report`` from only the transactions whose status is exactly ``Completed``."""
    return all_report(filter_by_status(transactions), usage, hot, schema)


def card_token(spark: SparkSession, secret: Secret) -> Column:
    """Return a token for ``card_number`` that is stable across months and cannot be computed without the secret."""
    return secret.digest(spark, "card token", F.col("card_number"))


def masked_report(transactions: DataFrame, secret: Secret) -> DataFrame:
    """Build ``all_report`` without PII, replacing each card number with its last four digits and a keyed token."""
    df = with_period(normalize_status(transactions))
    usage = card_usage(df, _CARD_MONTH_KEYS).withColumn(
        "card_token", card_token(df.sparkSession, secret)
    )
    return attach_usage(df, usage, _CARD_MONTH_KEYS).select(
        "transaction_id",
        "card_token",
        masked_card().alias("masked_card"),
        "transaction_date",
        "transaction_amount",
        "merchant_id",
        "transaction_status",
        *USAGE_COLUMNS,
        *PERIOD_COLUMNS,
    )


def read_transactions_for_months(
    table: WarehouseTable, months: Collection[Month], trust_partitions: bool = False
) -> DataFrame:
    """Read the transactions dated in ``months``, pruning partitions that contain none.

    Rows can be in the wrong partition, so the relevant partitions are found by scanning the date column.
    ``trust_partitions`` skips that scan for months known to be partitioned correctly.
    """
    df = filter_months(table.read(), months)
    return df.where(
        partition_filter(months if trust_partitions else collect_partitions(df))
    )


def _materialize_bucketed(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Write a Parquet copy for shuffle-free joins on ``keys``; far smaller than shuffle files, dropped on scope exit."""
    spark = rows.sparkSession
    cores, (database, location) = (
        spark.sparkContext.defaultParallelism,
        allocate_scratch_database(spark),
    )
    ensure_database(spark, database, location)
    num_buckets = cores * math.ceil(row_count / BUCKET_ROWS / cores)
    rows.write.bucketBy(num_buckets, *keys).sortBy(*keys).saveAsTable(
        f"{database}.bucketed", format="parquet"
    )
    return spark.table(f"{database}.bucketed")


@dataclass(frozen=True)
class ReportFolder:
    """Output location for reports: one subfolder per report, partitioned by year and month."""

    spark: SparkSession
    path: str
    schema: StructType = field(default=REPORT_SCHEMA, repr=False)

    def publish(
        self,
        transactions: DataFrame,
        reports: Sequence[str] = REPORTS,
        *,
        replace: bool,
    ) -> dict[str, int]:
        """Publish reports for all months in ``transactions`` and return the row count of each report.

        Empty reports are not written, so their existing partitions are preserved. With ``replace``
        the write is idempotent; without it every run appends its rows again.
        """
        with scope():
            usage, row_counts, hot = self._measure(transactions, reports)
            build_report = self._builder(transactions, row_counts, hot)
            for name, row_count in row_counts.items():
                if row_count:
                    report_usage = usage.where(F.col("report") == name).drop(
                        "report", "rows"
                    )
                    write_by_month(
                        build_report(name, report_usage),
                        f"{self.path}/{name}",
                        replace=replace,
                    )
                    log.info("Published %d rows of %s", row_count, name)
                else:
                    log.warning("There are no rows for %s; nothing was written", name)
        return row_counts

    def _builder(
        self, transactions: DataFrame, row_counts: dict[str, int], hot: HotKeys
    ) -> Callable[[str, DataFrame], DataFrame]:
        """Return a function that builds a report from its name and usage. Large reports share one bucketed table."""
        if (row_count := max(row_counts.values())) <= BUCKET_ROWS:
            builders = {
                ALL_TRANSACTIONS: all_report,
                COMPLETED_TRANSACTIONS: completed_report,
            }
            return lambda name, usage: builders[name](
                transactions, usage, hot, self.schema
            )

        # Put the partition columns first so the join output is already sorted for the write.
        join_keys = (*PERIOD_COLUMNS, self.schema.names[0])
        df = with_period(
            transactions
            if ALL_TRANSACTIONS in row_counts
            else filter_by_status(transactions)
        )
        regular_df, hot_df = hot.split(
            df.select([name for name in self.schema.names if name not in USAGE_COLUMNS])
        )
        regular_df = _materialize_bucketed(regular_df, join_keys, row_count)

        def build_report(name: str, usage: DataFrame) -> DataFrame:
            def join_usage(rows: DataFrame, usage_df: DataFrame) -> DataFrame:
                rows = normalize_status(
                    rows if name == ALL_TRANSACTIONS else filter_by_status(rows)
                )
                return attach_usage(
                    rows, usage_df, join_keys, HotKeys(join_keys)
                ).select(*self.schema.names)

            report = join_usage(regular_df, usage)
            return (
                report.union(join_usage(hot_df, F.broadcast(hot.split(usage)[1])))
                if hot
                else report
            )

        return build_report

    def _measure(
        self, transactions: DataFrame, reports: Sequence[str]
    ) -> tuple[DataFrame, dict[str, int], HotKeys]:
        """Return materialized usage, per-report row counts and hot keys from a single scan of five columns."""
        keys = (self.schema.names[0], *PERIOD_COLUMNS)
        grouped = with_period(explode_by_report(transactions, reports)).groupBy(
            "report", *keys
        )
        count_exprs = {
            name: F.sum(F.when(F.col("report") == name, F.col("rows")))
            for name in reports
        }
        usage, metrics = materialize_with_metrics(
            grouped.agg(F.count("*").alias("rows"), *usage_aggregates()),
            count_exprs | {"largest": F.max("rows")},
        )
        row_counts = {name: metrics[name] or 0 for name in reports}
        largest_report = (
            ALL_TRANSACTIONS if ALL_TRANSACTIONS in reports else COMPLETED_TRANSACTIONS
        )
        threshold = max_rows_per_key(self.spark, row_counts[largest_report])
        if (metrics["largest"] or 0) <= threshold:
            return usage, row_counts, HotKeys(keys)
        return (
            usage,
            row_counts,
            HotKeys.among(
                usage.where(F.col("report") == largest_report), keys, "rows", threshold
            ),
        )

    def withdraw(self, report: str, month: Month) -> None:
        """Overwrite a published month with an empty partition."""
        empty_df = create_small_df(self.spark, [], self.schema).drop(*PERIOD_COLUMNS)
        write_finished(
            empty_df, f"{self.path}/{report}/year={month.year}/month={month.month}"
        )

    def read(self, report: str) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/{report}", self.schema)

    def read_both(self) -> DataFrame:
        """Return the union of both reports, with a leading ``report`` column identifying each."""
        report_dfs = [
            self.read(name).select(F.lit(name).alias("report"), "*") for name in REPORTS
        ]
        return reduce(DataFrame.unionByName, report_dfs)
