"""Read and write transactions as CSV, with a header row, RFC 4180 quoting and empty fields for nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipehouse.folders import read_or_empty, write_finished
from swipehouse.operators.rows import with_period
from swipehouse.schema import (
    BIGINT,
    DOUBLE,
    FIELDS,
    FLAG,
    INT,
    PERIOD_COLUMNS,
    TEXT,
    TIME,
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
    WAREHOUSE_SCHEMA,
    Field,
    nullable_fields,
)
from swipehouse.scratch import materialize, scope

HEADER = ",".join(TRANSACTION_COLUMNS)
IMPORTED_SCHEMA = StructType(nullable_fields(file_name=TEXT) + WAREHOUSE_SCHEMA.fields)
QUARANTINE_SCHEMA = StructType(nullable_fields(file_name=TEXT, raw_line=TEXT))

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# The accepted format for each type. Spark's own parser is more lenient and accepts values such as 1e3 or NaN.
_TYPE_PATTERNS = {
    BIGINT: r"-?\d++",
    INT: r"-?\d++",
    DOUBLE: r"-?\d++(?:\.\d++)?",
    TIME: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    FLAG: r"(?i:true|false)",
}


def _csv_column_expr(field: Field) -> str:
    name = field.name
    if field.type == FLAG:
        return (
            f"CASE {name} WHEN true THEN 'True' WHEN false THEN 'False' END AS {name}"
        )
    if field.type == DOUBLE:
        # Spark writes very large and very small amounts in scientific notation; format those as plain decimals.
        decimal_expr = (
            f"regexp_replace(format_string('%.340f', {name}), '(?<=[0-9])0+$', '')"
        )
        return f"IF({name} = 0 OR abs({name}) BETWEEN 1e-3 AND 9e6, string({name}), {decimal_expr}) AS {name}"
    return f"nullif({name}, '') AS {name}" if field.type == TEXT else name


def write_csv(
    transactions: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write a new folder of CSV files, each with a header. Timestamps are truncated to whole seconds.

    Rows per file are capped because multiline CSV files are not splittable on read.
    """
    writer = transactions.selectExpr(*map(_csv_column_expr, FIELDS)).write.options(
        **_CSV_OPTIONS
    )
    writer.option("maxRecordsPerFile", rows_per_file).csv(path, header=True)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_csv``, failing on malformed records. Use ``import_csv`` for external files."""
    reader = spark.read.schema(TRANSACTION_SCHEMA).options(**_CSV_OPTIONS)
    return reader.csv(path, header=True, multiLine=True, lineSep="\n", mode="FAILFAST")


def _record_pattern() -> str:
    """Build a regex for a complete, well-formed line. Possessive quantifiers keep matching linear in line length."""
    text_pattern = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
    field_patterns = {
        data_type: f'(?:"(?:{pattern})?"|{pattern}|)'
        for data_type, pattern in _TYPE_PATTERNS.items()
    }
    return (
        r"\A"
        + ",".join(field_patterns.get(field.type, text_pattern) for field in FIELDS)
        + r"\z"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(file_name, line)`` rows into ``file_name``, ``raw_line`` and the typed columns.

    Empty lines and headers are skipped wherever they appear. ``raw_line`` is set only when a line is
    malformed or a value does not fit its column's type; ignore the typed columns of such rows.
    """
    string_schema = StructType(
        nullable_fields(**dict.fromkeys(TRANSACTION_COLUMNS, TEXT))
    )
    line = F.col("line")
    parsed = lines.where(~line.isin("", HEADER)).withColumn(
        "texts",
        F.when(
            line.rlike(_record_pattern()),
            F.from_csv(line, string_schema.simpleString(), _CSV_OPTIONS),
        ),
    )
    typed = parsed.selectExpr(
        "*",
        *[
            f"try_cast(nullif(texts.{f.name}, '') AS {f.type.simpleString()}) AS {f.name}"
            for f in FIELDS
        ],
    )
    cast_failures = [
        f"({field.name} IS NULL AND texts.{field.name} != '')"
        for field in FIELDS
        if field.type != TEXT
    ]
    is_malformed = " OR ".join(
        ["texts IS NULL", "abs(transaction_amount) = double('inf')", *cast_failures]
    )
    return typed.selectExpr(
        "file_name", f"IF({is_malformed}, line, NULL) AS raw_line", *TRANSACTION_COLUMNS
    )


def write_lines_as_csv(lines: DataFrame, folder: str) -> None:
    """Write ``(file_name, line_no, line_text)`` rows to a new folder of CSV files.

    Each file becomes a ``file_name=NAME/`` partition of numbered part files, so large files are split across tasks.
    """
    sort_columns = ("file_name", "line_no")
    sorted_lines = lines.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    sorted_lines.select("file_name", "line_text").write.partitionBy("file_name").text(
        folder
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(file_name, line)`` rows from plain CSV files or the partitioned output of ``write_lines_as_csv``."""
    lines = spark.read.text(folder)
    if "file_name" not in lines.columns:
        return lines.selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "value AS line",
        )
    partitioned_lines = spark.read.schema("value string, file_name string").text(folder)
    return partitioned_lines.selectExpr(
        "coalesce(file_name, '') AS file_name", "value AS line"
    )


def import_csv(spark: SparkSession, folder: str, target: str) -> None:
    """Import one batch of CSV files with single-line records. A rerun overwrites the previous output.

    Parsed rows go to ``target/loaded``, partitioned by year and month; malformed lines go to ``target/quarantined``
    verbatim. Both outputs include the source file name. Source database constraints are not checked here.
    """
    with scope():
        parsed = materialize(parse_lines(read_lines(spark, folder)))
        loaded = with_period(parsed.where("raw_line IS NULL")).select(
            *IMPORTED_SCHEMA.names
        )
        write_finished(loaded, f"{target}/loaded", *PERIOD_COLUMNS)
        write_finished(
            parsed.where("raw_line IS NOT NULL").select(*QUARANTINE_SCHEMA.names),
            f"{target}/quarantined",
        )


def read_import(spark: SparkSession, target: str) -> DataFrame:
    """Read both outputs of ``import_csv`` into one DataFrame, labeled by the ``outcome`` column."""
    loaded, quarantined = (
        read_or_empty(spark, f"{target}/{outcome}", schema).withColumn(
            "outcome", F.lit(outcome)
        )
        for outcome, schema in (
            ("loaded", IMPORTED_SCHEMA),
            ("quarantined", QUARANTINE_SCHEMA),
        )
    )
    combined = loaded.unionByName(quarantined, allowMissingColumns=True)
    return combined.select("file_name", "outcome", "raw_line", *TRANSACTION_COLUMNS)
