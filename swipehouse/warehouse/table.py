"""A Snappy-compressed Parquet catalog table, partitioned by year and month, with retry-safe writes."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipehouse.folders import (
    list_directory,
    ensure_directory,
    move_data_files,
    write_finished,
)
from swipehouse.schema import PERIOD_COLUMNS, WAREHOUSE_SCHEMA, to_ddl
from swipehouse.scratch import register_cleanup, new_scratch_folder
from swipehouse.session import session_settings, create_small_df
from swipehouse.warehouse.journal import Journal, PartitionRewrite
from swipehouse.warehouse.partitions import (
    ID_BLOCK,
    IDS_PER_BLOCK,
    Partition,
    repartition_by_file_counts,
    partition_filter,
    is_partition_covered,
    get_partition_columns,
    partition_folder,
    partition_spec,
    collect_partitions,
    write_and_collect_partitions,
)

log = logging.getLogger(__name__)

DEFAULT_TABLE = "credit_card.transactions"

_DESCRIPTION_SCHEMA = (
    "column_name string, position int, data_type string, is_partition boolean"
)

# Each row group is read by a single task, so small row groups let downstream jobs split large files evenly.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(16 << 20)}
_REWRITE_TASKS_PER_CORE = 3
# Stored rows are already grouped by partition, so a few concurrent writers let Spark skip the sort on rewrite.
_REWRITE_MAX_OPEN_FILES = 8


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_location_clause(spark: SparkSession, location: str | None) -> str:
    # The catalog would resolve a relative path against its own warehouse directory.
    return (
        f"LOCATION {_quote_string_literal(ensure_directory(spark, location))}"
        if location
        else ""
    )


def _get_partition_depth(spark: SparkSession, folder: str) -> int:
    """Return the number of partition directory levels above the first data file, or 0 if there is none."""
    for name in (name for name in list_directory(spark, folder) if "=" in name):
        if any(
            child.endswith(".parquet")
            for child in list_directory(spark, f"{folder}/{name}")
        ):
            return 1
        if depth := _get_partition_depth(spark, f"{folder}/{name}"):
            return depth + 1
    return 0


def _find_missing_files(stored_df: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Return rows of journal files not yet in the table. An interrupted object store move can leave a file in both."""
    depth = len(get_partition_columns(stored_df)) + 1
    stored_files, pending_files = (
        {"/".join(path.split("/")[-depth:]) for path in df.inputFiles()}
        for df in (stored_df, pending_df)
    )
    return pending_df.where(
        ~F.substring_index("_metadata.file_path", "/", -depth).isin(
            list(stored_files & pending_files)
        )
    )


def ensure_database(
    spark: SparkSession, name: str, location: str | None = None, use: bool = False
) -> list[str]:
    """Create the database if it does not exist, make it current if ``use``, and return the pre-existing databases."""
    existing = [row[0] for row in spark.sql("SHOW DATABASES").collect()]
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} {_build_location_clause(spark, location)}"
    )
    if use:
        spark.catalog.setCurrentDatabase(_quote_identifier(name))
    return existing


@dataclass(frozen=True)
class WarehouseTable:
    """A handle to the table ``database.table``, which may not exist yet. Assumes a single writer at a time.

    With ``location`` the table is external and outlives the catalog. Otherwise it is managed and stored under
    its database, which is created at ``database_location`` or, by default, in the session's warehouse directory.

    With ``id_blocks`` a new table subpartitions each month by ``id_block``, so that a correction rewrites
    one block instead of a month. A table or location that already contains data keeps its existing layout.
    """

    spark: SparkSession = field(repr=False)
    name: str = DEFAULT_TABLE
    location: str | None = None
    database_location: str | None = None
    schema: StructType = field(default=WAREHOUSE_SCHEMA, repr=False)
    id_blocks: bool = False

    @property
    def sql_name(self) -> str:
        return _quote_identifier(self.name)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.sql_name)

    def ensure(self) -> None:
        """Create the database and table if they do not exist. An existing table is left unchanged."""
        if database := self.name.rpartition(".")[0]:
            log.info(
                "Databases found: %s",
                ensure_database(self.spark, database, self.database_location),
            )
        if self.exists():
            return
        location_clause = _build_location_clause(self.spark, self.location)
        columns = to_ddl(self.schema)
        partitioning = ", ".join(PERIOD_COLUMNS)
        depth = _get_partition_depth(self.spark, self.location) if self.location else 0
        if depth > len(PERIOD_COLUMNS) or (self.id_blocks and not depth):
            columns = f"{columns}, {ID_BLOCK} bigint"
            partitioning = f"{partitioning}, {ID_BLOCK}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({columns}) USING parquet"
            f" OPTIONS (compression 'snappy') PARTITIONED BY ({partitioning}) {location_clause}"
        )
        if self.location:
            self._alter("RECOVER PARTITIONS")

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name}")

    def describe(self) -> DataFrame:
        """Return the table's column metadata from the catalog."""
        columns = self.spark.catalog.listColumns(self.sql_name)
        metadata = [
            (col.name, position, col.dataType, col.isPartition)
            for position, col in enumerate(columns, 1)
        ]
        return create_small_df(self.spark, metadata, _DESCRIPTION_SCHEMA)

    def partitions(self) -> set[Partition]:
        """Return the partitions registered in the catalog."""
        names = [
            row[0]
            for row in self.spark.sql(f"SHOW PARTITIONS {self.sql_name}").collect()
        ]
        return {
            tuple(
                int(value) if value else None for value in re.findall(r"=(-?\d*)", name)
            )
            for name in names
        }

    def read(self) -> DataFrame:
        """Read the table. A rewrite that was committed to the journal but interrupted appears as completed."""
        self.spark.catalog.refreshTable(self.sql_name)
        stored_df = self.spark.table(self.sql_name)
        journal = self._journal()
        if (pending := journal.pending()) is None:
            return stored_df
        pending_df = self._promised_rows(journal)
        if journal.is_vacated():
            return stored_df.unionByName(_find_missing_files(stored_df, pending_df))
        return stored_df.where(~partition_filter(pending.partitions)).unionByName(
            pending_df
        )

    def with_block(self, rows: DataFrame) -> DataFrame:
        """Add the ``id_block`` column if the table is partitioned by it."""
        if (
            ID_BLOCK in rows.columns
            or ID_BLOCK not in self.spark.table(self.sql_name).columns
        ):
            return rows
        return rows.withColumn(ID_BLOCK, F.expr(f"transaction_id DIV {IDS_PER_BLOCK}"))

    def append(self, rows: DataFrame) -> None:
        self.finish_rewrite()
        with session_settings(rows.sparkSession, _SMALL_ROW_GROUP_OPTIONS):
            self._in_table_order(self.with_block(rows)).write.insertInto(self.sql_name)

    def append_missing(self, rows: DataFrame, key: str) -> None:
        """Resume a possibly interrupted ``append`` by adding only the rows whose ``key`` is not stored yet."""
        self.finish_rewrite()
        self._alter("RECOVER PARTITIONS")
        existing_keys_df = (
            self.read()
            .where(partition_filter(collect_partitions(rows)))
            .select(key)
            .distinct()
        )
        self.append(rows.join(existing_keys_df, key, "left_anti"))

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the months present in ``rows`` once all are written, leaving other months unchanged.

        ``rows`` must not be derived from this table, so that a retry can reread them; otherwise use ``rewrite``.
        """
        self.finish_rewrite()
        if ID_BLOCK in (rows := self.with_block(rows)).columns:
            written = write_and_collect_partitions(rows, self._overwrite)
            self._empty({(year, month) for year, month, _ in written}, spared=written)
        else:
            self._overwrite(rows)

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite partitions as in ``replace_partitions``, then drop all other partitions."""
        self.finish_rewrite()
        self._replace(self.partitions(), rows)

    def rewrite(
        self,
        partitions: Collection[Partition],
        rows: DataFrame,
        file_counts: Mapping[Partition, int] | None = None,
    ) -> None:
        """Replace the contents of ``partitions`` with ``rows``, which are derived from the table itself.

        The write is journaled, so after an interruption either nothing has changed or the next writer completes it.
        Call ``finish_rewrite`` before reading the source rows. ``file_counts`` sets the number of files for each
        partition. Without it the rows are written only once, and the journal's files are moved into the table.
        """
        journal = self._journal()
        stored_df = self.spark.table(self.sql_name)
        details = self._details()
        if journal.pending():
            raise RuntimeError(
                f"{self.name} has an unfinished rewrite; call finish_rewrite before reading it"
            )
        can_move_files = (
            not file_counts
            and details["Provider"].lower() == "parquet"
            and "Num Buckets" not in details
        )
        partition_cols = get_partition_columns(stored_df) if can_move_files else []
        num_tasks = _REWRITE_TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        settings = _SMALL_ROW_GROUP_OPTIONS | {
            "spark.sql.files.minPartitionNum": str(num_tasks),
            "spark.sql.maxConcurrentOutputFileWriters": str(_REWRITE_MAX_OPEN_FILES),
        }
        try:
            with session_settings(rows.sparkSession, settings):
                rows = self.with_block(rows).to(stored_df.schema)
                written = write_and_collect_partitions(
                    rows, lambda df: journal.store(df, *partition_cols)
                )
            if unexpected := {
                partition
                for partition in written
                if not is_partition_covered(partition, partitions)
            }:
                raise ValueError(
                    f"Rows for {unexpected} would wipe out partitions that are not being rewritten"
                )
        except Exception:
            journal.clear()
            raise
        journal.promise(
            PartitionRewrite(
                set(partitions),
                dict(file_counts or {}),
                frozenset(written if can_move_files else ()),
            )
        )
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Apply the journal's committed rewrite, or discard an uncommitted one. Every step is idempotent."""
        journal = self._journal()
        if (pending := journal.pending()) and pending.ready:
            self._move_in(journal, pending)
        elif pending:
            df = self._promised_rows(journal)
            file_counts = pending.file_counts
            self._replace(
                pending.partitions,
                repartition_by_file_counts(df, file_counts) if file_counts else df,
            )
        journal.clear()

    def _move_in(self, journal: Journal, rewrite: PartitionRewrite) -> None:
        add_clause = "ADD IF NOT EXISTS " + " ".join(
            f"PARTITION ({partition_spec(partition)})" for partition in rewrite.ready
        )
        if not journal.is_vacated():
            # Register first: an interrupted append can leave rows in an unregistered partition, which a drop would skip.
            self._alter(add_clause)
            self._empty(rewrite.partitions, spared=set())
            journal.mark_vacated()
        self._alter(add_clause)
        location = self._details()["Location"]
        for folder in map(partition_folder, rewrite.ready):
            move_data_files(
                self.spark, f"{journal.rows_folder}/{folder}", f"{location}/{folder}"
            )
        self.spark.catalog.refreshTable(self.sql_name)

    def _journal(self) -> Journal:
        return Journal(self.spark, self._details()["Location"])

    def _promised_rows(self, journal: Journal) -> DataFrame:
        return self.spark.read.schema(self.spark.table(self.sql_name).schema).parquet(
            journal.rows_folder
        )

    def _replace(self, partitions: set[Partition], rows: DataFrame) -> None:
        self._empty(
            partitions,
            spared=write_and_collect_partitions(self.with_block(rows), self._overwrite),
        )

    def _empty(self, partitions: set[Partition], spared: set[Partition]) -> None:
        stored_df = self.spark.table(self.sql_name)
        partition_cols = get_partition_columns(stored_df)
        if any(len(partition) < len(partition_cols) for partition in partitions):
            partitions = {
                block
                for block in self.partitions()
                if is_partition_covered(block, partitions)
            }
        if not (
            clauses := [
                f"PARTITION ({partition_spec(partition)})"
                for partition in partitions - spared
            ]
        ):
            return
        # Dropping a partition of an external table leaves its data in storage, so truncate it first.
        if self._details()["Type"] == "EXTERNAL":
            self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")
            empty_df = create_small_df(self.spark, [], stored_df.schema).drop(
                *partition_cols
            )
            for clause in clauses:
                write_finished(empty_df, self._details(clause)["Location"])
        self._alter(f"DROP IF EXISTS {', '.join(clauses)}")

    def _details(self, partition_clause: str = "") -> dict[str, str]:
        """Return catalog metadata for the table or a partition. Partition values take precedence over table values."""
        metadata = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.sql_name} {partition_clause}"
        ).collect()
        return {row.col_name: row.data_type for row in reversed(metadata)}

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.sql_name} {clause}")

    def _in_table_order(self, rows: DataFrame) -> DataFrame:
        # insertInto matches columns by position.
        return rows.select(*self.spark.table(self.sql_name).columns)

    def _overwrite(self, rows: DataFrame) -> None:
        # insertInto ignores the partitionOverwriteMode writer option, so set it on the session.
        settings = _SMALL_ROW_GROUP_OPTIONS | {
            "spark.sql.sources.partitionOverwriteMode": "dynamic"
        }
        with session_settings(rows.sparkSession, settings):
            self._in_table_order(rows).write.insertInto(self.sql_name, overwrite=True)


def allocate_scratch_database(spark: SparkSession) -> tuple[str, str]:
    """Return a unique database name and a location in the shared scratch directory, both cleaned up on scope exit."""
    name = f"swipehouse_{uuid.uuid4().hex}"
    location = new_scratch_folder(spark, "warehouse")
    register_cleanup(lambda: spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE"))
    return name, location


def create_scratch_table(
    spark: SparkSession,
    holding: DataFrame | None = None,
    schema: StructType = WAREHOUSE_SCHEMA,
    id_blocks: bool = False,
) -> WarehouseTable:
    """Return a table in its own scratch database, for running a job on a copy of the data.

    If ``holding`` is given, the table is created and populated with it; otherwise the job must create the table.
    """
    database, location = allocate_scratch_database(spark)
    name = f"{database}.transactions"
    table = WarehouseTable(
        spark, name, database_location=location, schema=schema, id_blocks=id_blocks
    )
    if holding is not None:
        table.ensure()
        table.append(holding)
    return table
