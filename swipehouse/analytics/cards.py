"""Per-card time series. Windows partitioned by card either run on monthly aggregates or use ``OrderedGroups``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipehouse.functions.clock import month_label, month_number
from swipehouse.functions.money import cents, cents_to_decimal, money_sum
from swipehouse.operators.ordered import (
    OrderedGroups,
    following,
    group_size,
    place,
    previous,
    running_total,
)
from swipehouse.operators.rows import has_type, filter_by_status
from swipehouse.operators.usage import aggregate_monthly_cents
from swipehouse.schema import (
    PURCHASE,
    REFUND,
    TIME_ORDER,
    TRANSACTION_TYPES,
    WITHDRAWAL,
)

CARD_DETAIL_COLUMNS = (
    "card_number",
    "card_expiry",
    "card_holder_name",
    "card_country",
    "billing_address",
)


def build_card_versions(transactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 card table: one version per consecutive run of identical details for a ``card_id``."""
    card_details = transactions.select(
        "card_id", *TIME_ORDER, F.struct(*CARD_DETAIL_COLUMNS).alias("details")
    )
    version_starts = (
        OrderedGroups.of(card_details, ["card_id"], TIME_ORDER)
        .measure(earlier_details=previous("details"), place=place(), size=group_size())
        .where(F.expr("NOT details <=> earlier_details"))
        .measure(
            version=place(),
            valid_to=following("transaction_date"),
            next_place=following("place"),
        )
    )
    return version_starts.rows.selectExpr(
        "card_id",
        "int(version) AS version",
        "details.*",
        "transaction_date AS valid_from",
        "valid_to",
        "coalesce(next_place, size + 1) - place AS transaction_count",
    )


def write_card_versions(transactions: DataFrame, table_name: str) -> None:
    """Overwrite the catalog table ``table_name`` with the card versions derived from ``transactions``."""
    build_card_versions(transactions).write.saveAsTable(
        table_name, format="parquet", mode="overwrite"
    )


def compute_running_spend(transactions: DataFrame) -> DataFrame:
    """Compute each transaction's per-card sequence number, month-to-date spend and cumulative spend."""
    amounts = transactions.select(
        "card_number",
        *TIME_ORDER,
        month_number().alias("month"),
        cents().alias("cents"),
    )
    with_totals = OrderedGroups.of(amounts, ["card_number"], TIME_ORDER).measure(
        sequence_no=place(),
        overall=running_total("cents"),
        in_month=running_total("cents", restart=["month"]),
    )
    return with_totals.rows.select(
        "transaction_id",
        "card_number",
        "transaction_date",
        "sequence_no",
        cents_to_decimal("in_month").alias("month_to_date"),
        cents_to_decimal("overall").alias("spent_to_date"),
    )


def compute_monthly_trend(transactions: DataFrame) -> DataFrame:
    """Compute each card's spend trend from its first month to the table's last, zero-filling inactive months."""
    card_window = Window.partitionBy("card_number").orderBy("month")
    last_month = transactions.select(month_number(F.max("transaction_date"))).scalar()
    monthly_spend = (
        aggregate_monthly_cents(transactions, "card_number")
        .withColumn("idle_until", F.lead("month").over(card_window) - 1)
        .withColumn("idle_until", F.coalesce("idle_until", last_month))
        .selectExpr(
            "card_number",
            "cents",
            "posexplode(sequence(month, idle_until)) AS (months_idle, month)",
        )
        .selectExpr("card_number", "month", "IF(months_idle = 0, cents, 0) AS cents")
        .withColumn("before", F.lag("cents").over(card_window))
        .withColumn("mean", F.avg("cents").over(card_window.rowsBetween(-2, 0)))
    )
    return monthly_spend.select(
        "card_number",
        month_label("month").alias("month"),
        cents_to_decimal("cents").alias("total_spent"),
        cents_to_decimal("before").alias("previous_spent"),
        F.expr("try_divide(cents - before, before)").alias("change_ratio"),
        F.expr("mean / 100").alias("moving_average"),
    )


def build_monthly_statements(transactions: DataFrame) -> DataFrame:
    """Sum completed purchases and withdrawals net of refunds per card and active month, with a running balance."""
    type_by_column = {
        "purchases": PURCHASE,
        "withdrawals": WITHDRAWAL,
        "refunds": REFUND,
    }
    statements = (
        filter_by_status(transactions)
        .where(F.col("transaction_type").isin(*TRANSACTION_TYPES))
        .groupBy("card_number", month_number().alias("month"))
        .agg(
            *[
                F.sum(F.when(has_type(t), cents()).otherwise(0)).alias(c)
                for c, t in type_by_column.items()
            ]
        )
        .withColumn("net_spent", F.expr("purchases + withdrawals - refunds"))
        .withColumn(
            "closing_balance",
            F.sum("net_spent").over(Window.partitionBy("card_number").orderBy("month")),
        )
        .withColumn("opening_balance", F.expr("closing_balance - net_spent"))
    )
    amounts = [
        cents_to_decimal(c).alias(c)
        for c in ("opening_balance", *type_by_column, "net_spent", "closing_balance")
    ]
    return statements.select(
        "card_number", month_label("month").alias("month"), *amounts
    )


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly card retention, with cohorts defined by the month of the first completed transaction.

    Cards are keyed by ``card_id``, so a reissue does not count as a new card.
    """
    cohort_window = Window.partitionBy("cohort").orderBy("months_since")
    return (
        aggregate_monthly_cents(filter_by_status(transactions), "card_id")
        .withColumn("cohort", F.min("month").over(Window.partitionBy("card_id")))
        .groupBy("cohort", F.expr("month - cohort").alias("months_since"))
        .agg(
            F.count("*").alias("active_cards"), money_sum("cents").alias("total_spent")
        )
        .withColumn("cohort_cards", F.first("active_cards").over(cohort_window))
        .select(
            month_label("cohort").alias("cohort_month"),
            "months_since",
            "cohort_cards",
            "active_cards",
            F.expr("active_cards / cohort_cards").alias("retention"),
            "total_spent",
        )
    )
