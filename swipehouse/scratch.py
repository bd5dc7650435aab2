"""Scratch folders on shared storage, and materialized intermediate results that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from swipehouse.folders import resolve_hadoop_path
from swipehouse.session import is_local_mode


class ManagedFolder:
    """A new, uniquely named folder. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self._path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def discard(self) -> None:
        file_system, path = resolve_hadoop_path(self._spark, self._path)
        file_system.delete(path, True)


_current_scope: ContextVar[ExitStack | None] = ContextVar("current_scope", default=None)


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a private temporary directory that is removed when the process exits."""
    return tempfile.TemporaryDirectory(prefix="swipehouse-", ignore_cleanup_errors=True)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    if (
        root := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{_get_process_temp_dir().name}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root. It is deleted when the enclosing ``scope``, if any, exits."""
    folder = ManagedFolder(
        spark, f"{get_shared_root(spark).rstrip('/')}/swipehouse", prefix
    )
    register_cleanup(folder.discard)
    return folder.path


@contextmanager
def scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. DataFrames that read them become invalid."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_current_scope.reset, _current_scope.set(cleanup_stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    if (cleanup_stack := _current_scope.get()) is not None:
        cleanup_stack.callback(callback)


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, using ``read_session`` if given.

    This truncates the lineage and gives Spark accurate size statistics for deciding whether to broadcast it.
    """
    path = new_scratch_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(path)


def materialize_with_count(
    df: DataFrame, read_session: SparkSession | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the row count observed during the write."""
    materialized, metrics = materialize_with_metrics(
        df, {"rows": F.count("*")}, read_session
    )
    return materialized, metrics["rows"]


def materialize_with_metrics(
    df: DataFrame,
    aggregates: Mapping[str, Column],
    read_session: SparkSession | None = None,
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with the named aggregates observed during the write."""
    observation = Observation()
    result = materialize(
        df.observe(observation, *[agg.alias(name) for name, agg in aggregates.items()]),
        read_session,
    )
    return result, observation.get
