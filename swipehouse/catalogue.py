"""Named query registry. Each query lives in a package's ``queries`` module and takes a session and a snapshot path."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "operators",
    "sources",
    "warehouse",
    "quality",
    "analytics",
    "fraud",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    modules = [import_module(f"swipehouse.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL over the snapshot tables, or ``None`` if the query has no SQL equivalent."""
    if not (package := query.__module__.rpartition(".")[0]):
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
