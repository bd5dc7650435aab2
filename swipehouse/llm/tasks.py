"""Helpers for running NumPy code inside Spark tasks on size-bounded batches."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from functools import partial
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipehouse.folders import resolve_hadoop_path
from swipehouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    run_offsets,
    split_by_budget,
)
from swipehouse.scratch import new_scratch_folder, scope, get_shared_root
from swipehouse.session import session_settings

Columns = Mapping[str, object]

BATCH_BYTES = 2 << 20
PACKET_SCHEMA = "shard int, records binary"
# Spark's default batches hold tens of megabytes of text, and resizing their buffers takes a large share of each pass.
SMALL_BATCHES = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
}

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the Python workers once per application, so it does not need to be installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("swipehouse"), "swipehouse"
        ):
            archive.writestr(name, source)
    file_system, path = resolve_hadoop_path(
        spark, f"{get_shared_root(spark).rstrip('/')}/swipehouse-{uuid.uuid4().hex}.zip"
    )
    with closing(file_system.create(path, False)) as stream:
        stream.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(file_system.makeQualified(path).toString())
    _shipped_contexts.add(spark.sparkContext)


def _make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    _ship_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(dict(columns), arrow_schema)


def _split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the estimated size of their string and list columns. A single row is never split."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, 8 * batch.num_columns)
        for column in batch.columns:
            if column.type in (pa.string(), pa.large_string()):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
            elif pa.types.is_list(column.type):
                row_sizes += 4 * pc.list_value_length(column).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in split_by_budget(row_sizes, batch_bytes)
        )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as batches of about ``batch_bytes``. It may yield any number of batches."""
    make_batch = _make_batch_builder(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: map(make_batch, func(_split_batches(batches, batch_bytes))),
        schema,
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch of about ``batch_bytes`` to produce columns matching ``schema``."""
    return map_partitions(df, lambda batches: map(func, batches), schema, batch_bytes)


def map_shards(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Columns], schema: str
) -> DataFrame:
    """Shuffle by the ``shard`` column and apply ``func`` to each shard's batches to produce columns matching ``schema``."""
    make_batch = _make_batch_builder(df.sparkSession, schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield make_batch(func(batches))

    return df.groupBy("shard").applyInArrow(apply, schema)


def cogroup_by_key(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``func`` to each group present in ``left_df``. The caller must bound group sizes."""
    make_batch = _make_batch_builder(left_df.sparkSession, schema)
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def apply(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return (
            pa.table(make_batch(func(left_rows, right_rows)))
            if left_rows.num_rows
            else empty_table
        )

    return (
        left_df.groupBy(*keys)
        .cogroup(right_df.groupBy(*keys))
        .applyInArrow(apply, schema)
    )


def get_partition_id() -> int:
    """Return the current task's partition ID. It is stable across task retries, so it is safe to use as a salt."""
    return TaskContext.get().partitionId()


def pack_records(shard_ids: np.ndarray, records: np.ndarray) -> Columns:
    """Pack records into one ``PACKET_SCHEMA`` row per shard. Small records shuffle much faster packed than as rows."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    return pack_sorted_records(shard_ids[order], records.take(order))


def pack_sorted_records(shard_ids: np.ndarray, records: np.ndarray) -> Columns:
    """Like ``pack_records``, for records that are already sorted by shard."""
    offsets = run_offsets(shard_ids)
    packets = to_binary_array(offsets * records.itemsize, records.view(np.uint8))
    return {"shard": shard_ids[offsets[:-1]].astype(np.int32), "records": packets}


def unpack_records(
    packets: pa.RecordBatch, record_dtype: np.dtype, column: str = "records"
) -> np.ndarray:
    return flatten_bytes(packets[column])[1].view(record_dtype)


def to_structured_array(record_dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    return np.asarray(
        np.rec.fromarrays(
            [fields[name] for name in record_dtype.names], dtype=record_dtype
        )
    )


def materialize_and_cleanup(
    spark: SparkSession,
    build_df: Callable[[], DataFrame],
    path: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Materialize the result of ``build_df`` as Parquet, then clean up its scratch folders and shuffle files.

    Output is written to ``path``, which must not exist yet, or to a new scratch folder by default.
    """
    path = path or new_scratch_folder(spark, "result")
    with scope(), session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df = build_df()
        df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


def materialize_in_waves(
    spark: SparkSession,
    build_wave: Callable[[int], DataFrame],
    num_waves: int,
    path: str | None = None,
) -> DataFrame:
    """Materialize ``build_wave`` for each wave and return the union. Only one wave's shuffle files are on disk at a time."""
    path = path or new_scratch_folder(spark, "result")
    folders = [f"{path}/wave-{wave}" for wave in range(num_waves)]
    with session_settings(spark, SMALL_BATCHES):
        wave_dfs = [
            materialize_and_cleanup(spark, partial(build_wave, wave), folder)
            for wave, folder in enumerate(folders)
        ]
    return spark.read.schema(wave_dfs[0].schema).parquet(*folders)
