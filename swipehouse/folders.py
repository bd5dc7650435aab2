"""Utilities for Parquet directories and small text files on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swipehouse.schema import PERIOD_COLUMNS
from swipehouse.session import create_small_df

_SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def ensure_directory(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move Parquet files from ``source`` to ``target``, skipping file names that already exist in ``target``."""
    file_system, _ = resolve_hadoop_path(spark, ensure_directory(spark, target))
    for name in sorted(
        set(list_directory(spark, source)) - set(list_directory(spark, target))
    ):
        if name.endswith(".parquet"):
            paths = (
                resolve_hadoop_path(spark, f"{directory}/{name}")[1]
                for directory in (source, target)
            )
            if not file_system.rename(*paths):
                raise OSError(f"Could not move {name} from {source} to {target}")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting it if it exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_finished(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite a job's entire output directory and write a ``_SUCCESS`` marker on completion."""
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        "partitionOverwriteMode": "static",
    }
    writer = df.write.options(**options)
    writer.parquet(
        path,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        compression="snappy",
    )


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker left by a completed ``write_finished`` call."""
    return exists(spark, f"{path}/{_SUCCESS_MARKER}")


def write_by_month(df: DataFrame, path: str, *, replace: bool) -> None:
    """Write Snappy-compressed Parquet partitioned as ``path/year=Y/month=M``.

    With ``replace``, dynamic partition overwrite replaces only the months present in ``df``, so the write is
    idempotent. Otherwise the rows are appended.
    """
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path,
        mode="overwrite" if replace else "append",
        partitionBy=list(PERIOD_COLUMNS),
        compression="snappy",
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a job's output, or return an empty DataFrame if ``path`` is missing, as when the job wrote nothing."""
    if not exists(spark, path):
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)
