from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tests.llm import made_up


@pytest.fixture(scope="session")
def rows() -> list[dict]:
    return made_up.make_edge_case_documents()


@pytest.fixture(scope="session")
def documents(spark, rows, tmp_path_factory) -> DataFrame:
    """The edge-case documents, with extra columns whose names collide with those used by the operators."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    made_up.with_conflicting_columns(made_up.table(spark, rows)).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def no_documents(spark) -> DataFrame:
    return made_up.table(spark, [])
