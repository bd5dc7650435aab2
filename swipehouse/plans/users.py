"""Monthly usage report per user. Cards that share a cardholder name and billing address belong to one user."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipehouse.folders import write_by_month
from swipehouse.functions.text import normalize_address
from swipehouse.months import Month
from swipehouse.operators.graph import with_component_aggregates
from swipehouse.operators.hot_keys import HotKeys, lookup_join
from swipehouse.operators.rows import stamp_period
from swipehouse.operators.usage import usage_aggregates
from swipehouse.plans.reports import read_transactions_for_months
from swipehouse.schema import BIGINT, PERIOD_FIELDS, TEXT, USAGE_FIELDS, nullable_fields
from swipehouse.scratch import materialize, scope
from swipehouse.warehouse.table import WarehouseTable

log = logging.getLogger(__name__)

USER_REPORT_SCHEMA = StructType(
    nullable_fields(user_id=TEXT, card_count=BIGINT) + USAGE_FIELDS + PERIOD_FIELDS
)


def resolve_card_users(transactions: DataFrame) -> DataFrame:
    """Map each ``card_id`` to a ``user_id``: the minimum card ID in its connected component.

    Cards are linked by matching name and address, lowercased and trimmed. No link is made if either is null or blank.
    """
    name = normalize_address("card_holder_name")
    address = normalize_address("billing_address")
    match_key = F.concat(F.length(name), F.lit(":"), name, address)
    edges = transactions.where("card_id IS NOT NULL").select(
        F.col("card_id").alias("node"), match_key.alias("link")
    )
    edges = materialize(edges.distinct())
    users = with_component_aggregates(
        edges.select("node").distinct(), edges, user_id=F.min("node")
    )
    return users.selectExpr("node AS card_id", "user_id")


def report_users(table: WarehouseTable, output_path: str, run_date: date) -> int:
    """Overwrite last month's usage per user under ``output_path`` and return the number of transactions processed.

    Transactions without a card are grouped under a null user. Nothing is written if the month has no transactions.
    """
    month = Month.before(run_date)
    df = read_transactions_for_months(table, [month])
    if not (row_count := df.count()):
        log.warning(
            "The warehouse has no transactions for %s; nothing was written", month.label
        )
        return 0
    with scope():
        enriched = lookup_join(
            df,
            resolve_card_users(table.read()),
            ["card_id"],
            hot=HotKeys.find(df, ["card_id"], row_count),
        )
        usage = enriched.groupBy("user_id").agg(
            F.count_distinct("card_id").alias("card_count"), *usage_aggregates()
        )
        write_by_month(stamp_period(usage, month), output_path, replace=True)
    return row_count
