"""Readers for a snapshot: a folder with a Parquet copy of each issuer table, used as input to named queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipehouse import schema
from swipehouse.months import Month
from swipehouse.operators.rows import conform_to_schema, filter_months

# Default run date for named queries. It is fixed so that a snapshot's results are reproducible.
DEFAULT_RUN_DATE = date(2026, 1, 15)


def read_parquet(
    spark: SparkSession,
    path: str,
    expected_schema: StructType = schema.TRANSACTION_SCHEMA,
) -> DataFrame:
    """Read Parquet and conform it to ``expected_schema``. Missing columns raise instead of being filled with nulls."""
    return conform_to_schema(spark.read.parquet(path), expected_schema)


def read_month(
    spark: SparkSession, path: str, month: Month, partitioned_by_date: bool = False
) -> DataFrame:
    """Read one month of transactions from Parquet, loading full rows only from files that contain that month.

    Spark cannot push TIMESTAMP_NTZ filters down to Parquet, so an initial scan of dates and IDs finds the month's
    files and ID range, which do allow data skipping. ``partitioned_by_date`` skips that scan and relies on the
    source's year and month partitions instead.
    """
    df = spark.read.parquet(path)
    if partitioned_by_date:
        df = df.where((F.col("year") == month.year) & (F.col("month") == month.month))
    else:
        file = F.col("_metadata.file_path")
        id_col = F.col("transaction_id")
        files, low, high = (
            filter_months(df, [month])
            .agg(F.collect_set(file), F.min(id_col), F.max(id_col))
            .first()
        )
        df = df.where(file.isin(files)).where(
            id_col.between(low, high) | id_col.isNull()
        )
    return filter_months(conform_to_schema(df), [month])


@dataclass(frozen=True)
class Snapshot:
    spark: SparkSession
    folder: str

    def _read(self, table: str, expected_schema: StructType) -> DataFrame:
        return read_parquet(
            self.spark, f"{self.folder}/{table}.parquet", expected_schema
        )

    def transactions(self) -> DataFrame:
        """Read the source table, which satisfies all source constraints."""
        return self._read("card_transactions", schema.TRANSACTION_SCHEMA)

    def transactions_of(self, month: Month) -> DataFrame:
        return read_month(self.spark, f"{self.folder}/card_transactions.parquet", month)

    def warehouse(self) -> DataFrame:
        """Read the warehouse table, including duplicates, nulls and wrongly partitioned rows from earlier loads."""
        return self._read("warehouse_transactions", schema.WAREHOUSE_SCHEMA)

    def changes(self) -> DataFrame:
        """Read the source's change log. A change may be delivered more than once."""
        return self._read("transaction_changes", schema.CHANGE_SCHEMA)

    def staged(self) -> DataFrame:
        """Read unvalidated rows staged by upstream systems, with flags stored as strings."""
        return self._read("staged_transactions", schema.STAGED_SCHEMA)

    def csv_lines(self) -> DataFrame:
        """Read the incoming CSV files, one row per line."""
        return self._read("transaction_csv_lines", schema.CSV_LINE_SCHEMA)

    def workflow_runs(self) -> DataFrame:
        """Read all run attempts of the monthly workflow, including retries."""
        return self._read("workflow_runs", schema.RUN_SCHEMA)

    def published_reports(self) -> DataFrame:
        """Read the contents of both report folders, including duplicated, stale and orphaned months."""
        return self._read("published_reports", schema.PUBLISHED_SCHEMA)
