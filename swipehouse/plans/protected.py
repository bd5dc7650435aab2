"""The monthly job for real card data: sensitive card fields are encrypted at rest and never published.

Plaintext card numbers exist only between a scan and the next projection, so they never reach a shuffle or temp file.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swipehouse.functions.secrets import Secret
from swipehouse.functions.text import masked_card
from swipehouse.months import Month
from swipehouse.operators.rows import conform_to_schema, filter_previous_month
from swipehouse.plans.ingest import replace_month
from swipehouse.plans.reports import (
    ReportFolder,
    card_token,
    read_transactions_for_months,
)
from swipehouse.schema import REPORT_SCHEMA, TEXT, nullable_fields
from swipehouse.scratch import materialize, scope
from swipehouse.warehouse.encryption import CIPHER_COLUMNS, decrypt, encrypt
from swipehouse.warehouse.table import WarehouseTable

PROTECTED_REPORT_SCHEMA = StructType(
    nullable_fields(card_token=TEXT, masked_card=TEXT)
    + [field for field in REPORT_SCHEMA if field.name not in CIPHER_COLUMNS]
)


def get_protected_report_folder(spark: SparkSession, path: str) -> ReportFolder:
    return ReportFolder(spark, path, PROTECTED_REPORT_SCHEMA)


def run_protected_month(
    source: DataFrame,
    table: WarehouseTable,
    output_path: str,
    run_date: date,
    key: Secret,
    token_secret: Secret,
) -> dict[str, int]:
    """Like ``run_month``, for a table with ``PROTECTED_SCHEMA``; card numbers in reports are tokenized and masked.

    ``key`` encrypts the table and can be rotated. ``token_secret`` must not change, so tokens match across months.
    """
    month = Month.before(run_date)
    loaded_count = replace_month(
        encrypt(filter_previous_month(conform_to_schema(source), run_date), key),
        table,
        month,
    )
    decrypted = decrypt(
        read_transactions_for_months(table, [month], trust_partitions=True), key
    )
    tokenized = decrypted.withColumns(
        {
            "card_token": card_token(table.spark, token_secret),
            "masked_card": masked_card(),
        }
    )
    with scope():
        redacted = materialize(
            tokenized.drop(*CIPHER_COLUMNS, *CIPHER_COLUMNS.values())
        )
        return {"loaded": loaded_count} | get_protected_report_folder(
            table.spark, output_path
        ).publish(redacted, replace=True)
