"""The canonical transaction schema. Tables, file formats and checks all derive from it."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampNTZType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()


class Field(NamedTuple):
    """A transaction column and its constraints in the source database."""

    name: str
    type: DataType
    width: int | None = None
    required: bool = True


# The transaction columns in table order; widths are in characters.
FIELDS = (
    Field("transaction_id", BIGINT),
    Field("card_id", TEXT, 20),
    Field("card_number", TEXT, 16),
    Field("card_holder_name", TEXT, 100),
    Field("card_type", TEXT, 20),
    Field("card_expiry", TEXT, 20),
    Field("cvv_code", TEXT, 3),
    Field("issuer_bank_name", TEXT, 100),
    Field("card_issuer_id", INT),
    Field("transaction_amount", DOUBLE),
    Field("transaction_date", TIME),
    Field("merchant_id", TEXT, 50),
    Field("transaction_status", TEXT, 20),
    Field("transaction_type", TEXT, 20),
    Field("payment_method", TEXT, 20),
    Field("card_country", TEXT, 50),
    Field("billing_address", TEXT, 255, required=False),
    Field("shipping_address", TEXT, 255, required=False),
    Field("fraud_flag", FLAG, required=False),
    Field("fraud_alert_sent", FLAG, required=False),
    Field("created_at", TIME, required=False),
    Field("updated_at", TIME, required=False),
)

TRANSACTION_COLUMNS = tuple(field.name for field in FIELDS)
REQUIRED_COLUMNS = tuple(field.name for field in FIELDS if field.required)
OPTIONAL_COLUMNS = tuple(field.name for field in FIELDS if not field.required)
FLAG_COLUMNS = tuple(field.name for field in FIELDS if field.type == FLAG)
WIDTHS = {field.name: field.width for field in FIELDS if field.width}
PERIOD_COLUMNS = ("year", "month")
TIME_ORDER = ("transaction_date", "transaction_id")
CARD_NUMBER_BYTES = 16

# Enumerated values, exactly as they appear in the source.
COMPLETED, PENDING, FAILED = STATUSES = ("Completed", "Pending", "Failed")
PURCHASE, REFUND, WITHDRAWAL = TRANSACTION_TYPES = ("Purchase", "Refund", "Withdrawal")
ONLINE, IN_STORE, MOBILE = PAYMENT_METHODS = ("Online", "In-Store", "Mobile")
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def nullable_fields(**types: DataType) -> list[StructField]:
    """Build nullable fields with the given names and types, in argument order."""
    return [StructField(name, data_type) for name, data_type in types.items()]


def to_ddl(fields: Iterable[StructField]) -> str:
    """Format fields as a SQL DDL column list."""
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in fields
    )


_TYPES = {field.name: field.type for field in FIELDS}
PERIOD_FIELDS = nullable_fields(year=INT, month=INT)
USAGE_FIELDS = nullable_fields(
    total_spent=DOUBLE, transaction_count=BIGINT, avg_transaction_amount=DOUBLE
)
USAGE_COLUMNS = tuple(field.name for field in USAGE_FIELDS)

TRANSACTION_SCHEMA = StructType(nullable_fields(**_TYPES))
WAREHOUSE_SCHEMA = StructType(TRANSACTION_SCHEMA.fields + PERIOD_FIELDS)
REPORT_SCHEMA = StructType(
    nullable_fields(**{"card_number": TEXT} | _TYPES) + USAGE_FIELDS + PERIOD_FIELDS
)
PUBLISHED_SCHEMA = StructType(nullable_fields(report=TEXT) + REPORT_SCHEMA.fields)
CHANGE_SCHEMA = StructType(
    nullable_fields(change_id=BIGINT, op=TEXT, changed_at=TIME, **_TYPES)
)
STAGED_SCHEMA = StructType(
    nullable_fields(row_id=BIGINT, received_at=TIME, omitted_columns=ArrayType(TEXT))
    + nullable_fields(**_TYPES | dict.fromkeys(FLAG_COLUMNS, TEXT))
)
CSV_LINE_SCHEMA = StructType(
    nullable_fields(line_id=BIGINT, file_name=TEXT, line_no=BIGINT, line_text=TEXT)
)
RUN_SCHEMA = StructType(
    nullable_fields(attempt_id=BIGINT, run_id=BIGINT, try_number=INT, started_at=TIME)
)
