"""Column-level data profiling that does not expose stored values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from swipehouse.schema import DOUBLE, TEXT
from swipehouse.session import create_small_df


def _cast_to_string_expr(field: StructField) -> str:
    # Adding zero normalizes -0.0 to 0.0; the two are equal but cast to different strings.
    value_expr = (
        f"`{field.name}` + 0" if field.dataType == DOUBLE else f"`{field.name}`"
    )
    return f"string({value_expr}) AS `{field.name}`"


def column_profile(df: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts per column, plus blank counts and lengths for strings, in one scan.

    Values are pre-aggregated before the shuffle, so low-cardinality columns are cheap to profile.
    """
    unpivoted = df.selectExpr(*map(_cast_to_string_expr, df.schema)).unpivot(
        [], None, "column_name", "value"
    )
    counts = unpivoted.groupBy("column_name", "value").count()
    # Add a zero count for every column so that an empty table still produces a profile.
    zero_counts = create_small_df(
        df.sparkSession,
        [(name, None, 0) for name in df.columns],
        counts.schema.toNullable(),
    )
    is_text = F.col("column_name").isin(
        [field.name for field in df.schema if field.dataType == TEXT]
    )
    return (
        counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(IF(value IS NULL, count, 0))").alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.when(is_text, F.expr("sum(IF(trim(value) = '', count, 0))")).alias(
                "blank_count"
            ),
            F.when(is_text, F.min(F.char_length("value"))).alias("min_length"),
            F.when(is_text, F.max(F.char_length("value"))).alias("max_length"),
        )
    )
