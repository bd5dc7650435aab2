"""Helpers for comparing a result with expected rows computed in plain Python."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tests.compare import as_arrow, assert_frames_equal


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates and ignoring order."""
    actual = as_arrow(result)
    records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_frames_equal(actual, pa.Table.from_pylist(records, actual.schema))
