"""Source-to-warehouse reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipehouse.functions.money import cents, money_sum
from swipehouse.operators.hot_keys import lookup_join
from swipehouse.operators.rows import with_period
from swipehouse.schema import PERIOD_COLUMNS, TRANSACTION_COLUMNS

_COMPARED_COLUMNS = [name for name in TRANSACTION_COLUMNS if name != "transaction_id"]


def reconcile_rows(source: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return one row per ID that is missing, extra, changed or duplicated in the warehouse.

    Each warehouse row is joined to its source row once. Later shuffles carry a bitmask of the differing columns
    instead of their values.
    """
    warehouse_rows = warehouse.where("transaction_id IS NOT NULL")
    source_rows = source.select(
        "transaction_id", F.struct(*_COMPARED_COLUMNS).alias("original")
    )
    column_bits = {
        name: 1 << position for position, name in enumerate(_COMPARED_COLUMNS)
    }
    diff_mask_expr = " + ".join(
        f"IF({name} <=> original.{name}, 0, {bit})" for name, bit in column_bits.items()
    )
    row_diffs = lookup_join(warehouse_rows, source_rows, ["transaction_id"]).selectExpr(
        "transaction_id", "false AS at_source", f"{diff_mask_expr} AS differences"
    )
    finding_expr = """
        CASE WHEN warehouse_rows = 0 THEN 'missing'
             WHEN NOT at_source THEN 'extra'
             WHEN differences != 0 THEN 'changed'
             WHEN warehouse_rows > 1 THEN 'repeated' END"""
    changed_names_sql = ", ".join(
        f"IF(differences & {bit} = 0, NULL, '{name}')"
        for name, bit in column_bits.items()
    )
    return (
        row_diffs.union(source.selectExpr("transaction_id", "true", "0"))
        .groupBy("transaction_id")
        .agg(
            F.bool_or("at_source").alias("at_source"),
            F.count_if(~F.col("at_source")).alias("warehouse_rows"),
            F.bit_or("differences").alias("differences"),
        )
        .withColumn("finding", F.expr(finding_expr))
        .where("finding IS NOT NULL")
        .selectExpr(
            "transaction_id",
            "finding",
            "warehouse_rows",
            f"IF(finding = 'changed', concat_ws(',', {changed_names_sql}), NULL) AS changed_columns",
        )
    )


def reconcile_months(source: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Compare control totals for each source month, by transaction date, with the matching warehouse partition."""
    source_totals = (
        with_period(source)
        .groupBy(*PERIOD_COLUMNS)
        .agg(F.count("*").alias("source_rows"), F.sum(cents()).alias("source_amount"))
    )
    warehouse_totals = warehouse.groupBy(*PERIOD_COLUMNS).agg(
        F.count("*").alias("warehouse_rows"),
        F.count_distinct("transaction_id").alias("warehouse_ids"),
        F.sum(cents()).alias("warehouse_amount"),
    )
    count_columns = ("source_rows", "warehouse_rows", "warehouse_ids")
    aggregates = [
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns),
        *(
            money_sum(name).alias(name)
            for name in ("source_amount", "warehouse_amount")
        ),
    ]
    state_expr = """
        CASE WHEN warehouse_rows = 0 THEN 'not_loaded'
             WHEN source_rows = warehouse_rows AND source_rows = warehouse_ids
                  AND source_amount = warehouse_amount THEN 'balanced'
             ELSE 'differs' END"""
    combined = source_totals.unionByName(warehouse_totals, allowMissingColumns=True)
    return (
        combined.groupBy(*PERIOD_COLUMNS)
        .agg(*aggregates)
        .withColumn("state", F.expr(state_expr))
    )
