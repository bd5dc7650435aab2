"""Per-card spend forecasting and dormancy prediction.

Both models compute features as of a forecast origin, the first day of a month. They train on all earlier origins
whose labels were already known at the prediction origin, so future data cannot leak into a prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipehouse.functions.clock import timestamp_ntz_lit
from swipehouse.functions.money import cents_to_decimal
from swipehouse.models.linear import fit_least_squares, fit_logistic
from swipehouse.months import Month
from swipehouse.operators.usage import aggregate_monthly_cents
from swipehouse.scratch import materialize

DORMANT_MONTHS = 2

# Feature expressions per card and origin, based on the aggregates computed in ``_build_card_examples``.
_FEATURES = {
    "spent_last_month": "log1p(greatest(cents_1, 0) / 100)",
    "spent_month_before": "log1p(greatest(cents_2, 0) / 100)",
    "spent_in_quarter": "log1p(greatest(cents_1 + cents_2 + cents_3, 0) / 100)",
    "spent_per_month": "log1p(greatest(cents_ever, 0) / 100 / age)",
    "uses_last_month": "log1p(uses_1)",
    "uses_month_before": "log1p(uses_2)",
    "uses_per_month": "log1p(uses_ever / age)",
    "used_last_month": "double(uses_1 > 0)",
    "active_share": "active_months / age",
    "idleness": "ln(months_since_use)",
    "maturity": "ln(age)",
}

# Forecasts are made in log space and capped at the log of the largest amount the money type can hold.
_MAX_LOG_AMOUNT = 36.8


def _build_card_examples(
    transactions: DataFrame, card_col: str, origin: Month, horizon: int
) -> DataFrame:
    """Build one row per card and origin after its first use, with features and outcomes over the next ``horizon`` months."""
    history = transactions.where(
        F.col("transaction_date") < timestamp_ntz_lit(origin.shifted(horizon).start)
    )
    card_window = Window.partitionBy(card_col).orderBy("month")
    window_cols = {
        "cents_ever": F.sum("cents").over(card_window),
        "uses_ever": F.sum("uses").over(card_window),
        "active_months": F.count("*").over(card_window),
        "first_month": F.min("month").over(card_window),
        "next_month": F.lead("month").over(card_window),
        "nearby": F.collect_list(F.struct("month", "cents", "uses")).over(
            card_window.rowsBetween(-2, horizon)
        ),
    }
    lag_conditions = {
        1: "= 1",
        2: "= 2",
        3: "= 3",
        "ahead": f"BETWEEN {1 - horizon} AND 0",
    }
    sum_template = "aggregate(nearby, 0L, (sum, near) -> sum + IF(origin - near.month {ago}, near.{measure}, 0))"
    totals = {
        f"{measure}_{suffix}": F.expr(
            sum_template.format(ago=condition, measure=measure)
        )
        for measure in ("cents", "uses")
        for suffix, condition in lag_conditions.items()
    }
    # Forward-fill each active month's running totals to every origin up to the card's next active month.
    examples = (
        aggregate_monthly_cents(history, card_col)
        .withColumnRenamed("transactions", "uses")
        .withColumns(window_cols)
        .where(F.col("month") < origin.number)
        .withColumn(
            "origin",
            F.expr(f"explode(sequence(month + 1, least(next_month, {origin.number})))"),
        )
        .where(f"origin = {origin.number} OR origin <= {origin.number - horizon}")
        .withColumns(
            totals
            | {
                "months_since_use": F.expr("origin - month"),
                "age": F.expr("origin - first_month"),
            }
        )
    )
    base_exprs = (
        f"origin = {origin.number} AS is_current",
        "months_since_use",
        "cents_1",
        "cents_ahead",
        "uses_ahead",
    )
    feature_exprs = [f"{expr} AS {name}" for name, expr in _FEATURES.items()]
    return materialize(examples.selectExpr(card_col, *base_exprs, *feature_exprs))


def spend_forecast(transactions: DataFrame, month: Month) -> DataFrame:
    """Return previous-month, actual and forecast spend for ``month``, for each card used before it.

    The model is fitted on log spend, so a forecast is a typical amount rather than a mean.
    """
    examples = _build_card_examples(transactions, "card_number", month, horizon=1)
    train_df = examples.where("NOT is_current").withColumn(
        "label", F.expr("log1p(greatest(cents_ahead, 0) / 100)")
    )
    log_forecast = fit_least_squares(train_df, list(_FEATURES)).prediction()
    return examples.where("is_current").select(
        "card_number",
        cents_to_decimal("cents_1").alias("previous_spent"),
        cents_to_decimal("cents_ahead").alias("actual_spent"),
        F.expm1(
            F.least(F.greatest(log_forecast, F.lit(0.0)), F.lit(_MAX_LOG_AMOUNT))
        ).alias("forecast_spent"),
    )


def dormancy_scores(transactions: DataFrame, origin: Month) -> DataFrame:
    """Predict the probability that each card used in the two months before ``origin`` is inactive for the next two.

    Cards are keyed by ``card_id`` so that a reissue is not mistaken for churn. ``went_dormant`` is the actual outcome.
    """
    examples = _build_card_examples(transactions, "card_id", origin, DORMANT_MONTHS)
    active_df = examples.where(F.col("months_since_use") <= DORMANT_MONTHS)
    train_df = active_df.where("NOT is_current").selectExpr(
        *_FEATURES, "double(uses_ahead = 0) AS label", "1 AS weight"
    )
    model = fit_logistic(train_df, list(_FEATURES))
    return active_df.where("is_current").select(
        "card_id",
        F.expr("uses_ahead = 0").alias("went_dormant"),
        model.probability().alias("dormancy_score"),
    )
