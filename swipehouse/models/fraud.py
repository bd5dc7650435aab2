"""Supervised and unsupervised fraud scoring. All functions take the output of ``with_behaviour_features``."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipehouse.functions.clock import timestamp_ntz_lit
from swipehouse.models.behaviour import FEATURE_CARDINALITIES
from swipehouse.models.linear import LinearModel, fit_logistic
from swipehouse.scratch import materialize, materialize_with_count, scope

_ONE_HOT_CONDITIONS = {
    f"{feature}_{level}": f"{feature} = {level}"
    for feature, cardinality in FEATURE_CARDINALITIES.items()
    for level in range(cardinality)
}

# Exclude the transaction type: refunds and withdrawals are rare but not anomalous.
_ANOMALY_FEATURES = tuple(
    feature for feature in FEATURE_CARDINALITIES if feature != "kind"
)


def _one_hot_encode(features: DataFrame) -> DataFrame:
    return features.selectExpr(
        "*",
        *[
            f"double({condition}) AS {name}"
            for name, condition in _ONE_HOT_CONDITIONS.items()
        ],
    )


def train_fraud_model(features: DataFrame, before: date | None = None) -> LinearModel:
    """Fit a logistic regression on rows with a non-null ``fraud_flag``, optionally only those dated before ``before``.

    Rows with the same features and label are aggregated into one weighted example, so the fit iterates over a small
    table regardless of how long the history is.
    """
    training_data = (
        features.where(F.col("transaction_date") < timestamp_ntz_lit(before))
        if before
        else features
    )
    with scope():
        examples = materialize(
            training_data.where("fraud_flag IS NOT NULL")
            .groupBy(
                *FEATURE_CARDINALITIES,
                F.col("fraud_flag").cast("double").alias("label"),
            )
            .agg(F.count("*").alias("weight"))
        )
        return fit_logistic(_one_hot_encode(examples), list(_ONE_HOT_CONDITIONS))


def with_fraud_score(features: DataFrame, model: LinearModel) -> DataFrame:
    return _one_hot_encode(features).select(
        *features.columns, model.probability().alias("fraud_score")
    )


def compute_fraud_scores(
    features: DataFrame, model: LinearModel, since: date
) -> DataFrame:
    """Return the fraud probability of each transaction dated on or after ``since``."""
    recent = features.where(F.col("transaction_date") >= timestamp_ntz_lit(since))
    return with_fraud_score(recent, model).select("transaction_id", "fraud_score")


def compute_anomaly_scores(features: DataFrame) -> DataFrame:
    """Return an unsupervised anomaly score for each transaction, relative to all input rows.

    This is the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012): the sum, over all features, of the
    negative log relative frequency of the row's level.
    """
    features, row_count = materialize_with_count(
        features.select("transaction_id", *_ANOMALY_FEATURES)
    )
    histogram = (
        features.unpivot([], list(_ANOMALY_FEATURES), "trait", "level")
        .groupBy("trait", "level")
        .count()
    )
    counts = {(feature, level): count for feature, level, count in histogram.collect()}

    def build_score_expr(feature: str) -> str:
        level_scores = [
            math.log((row_count + 1) / (counts.get((feature, level), 0) + 1))
            for level in range(FEATURE_CARDINALITIES[feature])
        ]
        return f"array({', '.join(f'{score!r}D' for score in level_scores)})[{feature}]"

    return features.selectExpr(
        "transaction_id",
        f"{' + '.join(map(build_score_expr, _ANOMALY_FEATURES))} AS anomaly_score",
    )
