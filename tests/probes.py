"""Test helpers for inspecting query plans and data files, and for injecting job failures."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass, field
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession


class SimulatedStop(Exception):
    """Raised to simulate a job being killed."""


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def list_files_by_partition(df: DataFrame) -> dict[tuple, set[str]]:
    files: dict[tuple, set[str]] = {}
    for year, month, path in df.select(
        "year", "month", "_metadata.file_path"
    ).collect():
        files.setdefault((year, month), set()).add(path)
    return files


def read_all_parquet_values(root_dir: str | Path) -> set:
    """Return the distinct values in all Parquet files under ``root_dir``, including hidden files."""
    tables = [pq.ParquetFile(path).read() for path in Path(root_dir).rglob("*.parquet")]
    return {
        value
        for table in tables
        for column in table.columns
        for value in column.to_pylist()
    }


@dataclass
class ExecutionMetrics:
    """Physical plans and total file scan output rows for all SQL executions in a block, including writes."""

    plans: list[str] = field(default_factory=list)
    rows_scanned: int = 0


@contextmanager
def recording(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    status_store = spark._jsparkSession.sharedState().statusStore()
    metrics = ExecutionMetrics()

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        last_execution = status_store.executionsList().lastOption()
        return last_execution.get().executionId() if last_execution.isDefined() else -1

    baseline_id = get_last_execution_id()
    yield metrics
    for execution_id in range(baseline_id + 1, get_last_execution_id() + 1):
        if (execution := status_store.execution(execution_id)).isDefined():
            metrics.plans.append(execution.get().physicalPlanDescription())
            graph = status_store.planGraph(execution_id).makeDotFile(
                status_store.executionMetrics(execution_id)
            )
            scan_row_counts = re.findall(
                r"<b>Scan parquet[^\n]*?number of output rows: ([\d,]+)", graph
            )
            metrics.rows_scanned += sum(
                int(row_count.replace(",", "")) for row_count in scan_row_counts
            )


@contextmanager
def stopping_after(owner: object, name: str, calls: int = 1) -> Iterator[None]:
    """Patch ``owner.name`` to raise ``SimulatedStop`` after ``calls`` completed calls, and assert the block fails."""
    original = getattr(owner, name)
    call_counter = count(1)

    def call_then_raise(*args: object, **kwargs: object) -> object:
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise SimulatedStop("SimulatedStop")
        return result

    with patch.object(owner, name, call_then_raise), pytest.raises(
        Exception, match="SimulatedStop"
    ):
        yield
