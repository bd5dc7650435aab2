"""Load staged rows from upstream systems, validating the constraints that Parquet cannot enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipehouse.folders import has_success_marker, read_or_empty, write_finished
from swipehouse.operators.rows import (
    apply_defaults,
    conform_to_schema,
    is_omitted,
    is_invalid_flag,
    invalid_flag_count,
    with_period,
)
from swipehouse.quality import constraints
from swipehouse.schema import (
    FLAG_COLUMNS,
    STAGED_SCHEMA,
    TEXT,
    WAREHOUSE_SCHEMA,
    nullable_fields,
)
from swipehouse.warehouse.table import WarehouseTable

LOADED, QUARANTINED = "loaded", "quarantined"
VALIDATION_RESULT_SCHEMA = StructType(
    STAGED_SCHEMA.fields + nullable_fields(reasons=TEXT, outcome=TEXT)
)


def cast_staged_rows(staged_df: DataFrame) -> DataFrame:
    """Cast staged rows to the warehouse types without validation, and count each row's unparseable flags."""
    counted_df = conform_to_schema(staged_df, STAGED_SCHEMA).withColumn(
        "unreadable_flags", invalid_flag_count()
    )
    typed_df = with_period(
        conform_to_schema(counted_df, keep=["row_id", "unreadable_flags"])
    )
    return typed_df.select("row_id", *WAREHOUSE_SCHEMA.names, "unreadable_flags")


def with_defaults(staged_df: DataFrame) -> DataFrame:
    """Cast flags and fill omitted columns with defaults, using ``received_at`` as the current time."""
    return apply_defaults(
        staged_df, now=F.col("received_at"), omitted="omitted_columns"
    )


def with_validation_results(staged_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``reasons`` (constraint violations in alphabetical order) to every staged row.

    Of the otherwise valid rows for an id, the lowest ``row_id`` is accepted, unless the id is already in ``stored_df``.
    """
    has_invalid_flag = F.greatest(
        *[is_invalid_flag(name) & ~is_omitted(name) for name in FLAG_COLUMNS]
    )
    violations = {
        "card_length": constraints.has_wrong_card_length(),
        "flag": has_invalid_flag,
        "required": constraints.is_missing_required_value(),
        "width": constraints.has_overlong_text(),
    }
    checked_df = staged_df.withColumn(
        "reasons",
        F.concat_ws(
            ",", *[F.when(condition, name) for name, condition in violations.items()]
        ),
    )
    # Join accepted rows back on the unique row_id to avoid skew from heavily duplicated transaction ids.
    accepted_df = (
        checked_df.where("reasons = ''")
        .groupBy("transaction_id")
        .agg(F.min("row_id").alias("row_id"))
        .join(
            stored_df.select("transaction_id").distinct(), "transaction_id", "left_anti"
        )
        .select("row_id", F.lit(LOADED).alias("outcome"))
    )
    return checked_df.join(accepted_df, "row_id", "left").withColumns(
        {
            "reasons": F.expr(
                "IF(outcome IS NULL, IF(reasons = '', 'primary_key', reasons), NULL)"
            ),
            "outcome": F.coalesce("outcome", F.lit(QUARANTINED)),
        }
    )


def load_staged(
    staged_df: DataFrame, table: WarehouseTable, batch_dir: str
) -> DataFrame:
    """Append a batch's valid rows to the table, and return all its rows with their validation results.

    ``batch_dir`` must be unique to this batch. It stores every row in full, with rejected rows under
    ``verdicts/outcome=quarantined``. Results are written there before the table is modified, so a retry neither
    rejects its own rows as duplicates nor appends them twice.
    """
    table.ensure()
    table.finish_rewrite()
    is_retry = has_success_marker(table.spark, f"{batch_dir}/verdicts")
    if not is_retry:
        write_finished(
            with_validation_results(
                conform_to_schema(staged_df, STAGED_SCHEMA), table.read()
            ),
            f"{batch_dir}/verdicts",
            "outcome",
        )
    results_df = read_verdicts(table.spark, batch_dir)
    accepted_df = with_period(
        with_defaults(results_df.where(F.col("outcome") == LOADED))
    )
    if is_retry:
        table.append_missing(accepted_df, "transaction_id")
    else:
        table.append(accepted_df)
    return results_df


def read_verdicts(spark: SparkSession, batch_dir: str) -> DataFrame:
    return read_or_empty(spark, f"{batch_dir}/verdicts", VALIDATION_RESULT_SCHEMA)
