"""Incrementally load a warehouse table from a stream of new rows or CDC events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from swipehouse.operators.changes import get_latest_changes
from swipehouse.quality.constraints import (
    has_wrong_card_length,
    is_missing_required_value,
)
from swipehouse.schema import (
    BIGINT,
    STAGED_SCHEMA,
    WAREHOUSE_SCHEMA,
    to_ddl,
    nullable_fields,
)
from swipehouse.scratch import materialize
from swipehouse.streaming.batch_log import BatchLog
from swipehouse.streaming.job import StreamJob
from swipehouse.warehouse.merge import merge_latest_changes
from swipehouse.warehouse.partitions import ID_BLOCK
from swipehouse.warehouse.staging import cast_staged_rows
from swipehouse.warehouse.table import WarehouseTable

RECEIVED_SCHEMA = StructType(nullable_fields(row_id=BIGINT) + WAREHOUSE_SCHEMA.fields)


class TableJob(StreamJob):
    """A streaming job that writes to a warehouse table, creating it if it does not exist."""

    def __init__(self, table: WarehouseTable, folder: str):
        super().__init__(table.spark, folder)
        self.table = table

    def prepare(self) -> None:
        self.table.ensure()

    def result(self) -> DataFrame:
        return self.table.read().drop(ID_BLOCK)


class StagedIngest(TableJob):
    """Append staged rows to a table with ``RECEIVED_SCHEMA``.

    Rows that lack a required value or a 16-byte card number are written unchanged to ``quarantine`` instead.
    """

    def __init__(self, table: WarehouseTable, folder: str):
        super().__init__(table, folder)
        self.quarantine = BatchLog(
            self.spark, f"{folder}/quarantine", to_ddl(STAGED_SCHEMA)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_invalid = is_missing_required_value() | has_wrong_card_length()
        valid_df = cast_staged_rows(batch_df.where(~is_invalid))
        # The quarantine is written first, so only a batch already logged there can have been partially appended.
        if self.quarantine.has(batch_id):
            self.table.append_missing(materialize(valid_df, self.spark), "row_id")
        else:
            self.quarantine.add(batch_id, batch_df.where(is_invalid))
            self.table.append(valid_df)


class ChangeMerge(TableJob):
    """Merge each batch of the source's CDC stream into a warehouse table.

    Streaming state holds the latest change per transaction, including deletes, so a late-arriving older change
    only reapplies the latest one. In a table with ``id_blocks``, a batch reads and rewrites only the blocks
    containing its ids.
    """

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_changes(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_latest_changes(self.table, batch_df)
