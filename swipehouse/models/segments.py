"""Card segmentation by k-means clustering on usage features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipehouse.functions.money import unrounded_mean
from swipehouse.operators.rows import has_type
from swipehouse.schema import ONLINE, WITHDRAWAL
from swipehouse.scratch import materialize

_FEATURE_EXPRS = (
    "log1p(transaction_count)",
    "log1p(mean_amount)",
    "online_share",
    "withdrawal_share",
)


def _standardise_features(profiles: DataFrame) -> list[Column]:
    """Return the non-constant features, scaled to zero mean and unit variance across all cards."""
    stats = profiles.selectExpr(
        *[
            f"struct(avg({expr}), stddev_pop({expr}), min({expr}) < max({expr}))"
            for expr in _FEATURE_EXPRS
        ]
    ).first()
    return [
        (F.expr(expr) - mean) / stddev
        for expr, (mean, stddev, has_variance) in zip(
            _FEATURE_EXPRS, stats, strict=True
        )
        if has_variance
    ]


def card_segments(
    transactions: DataFrame, segment_count: int = 5, seed: int = 42
) -> DataFrame:
    """Fit k-means on all cards and return each card's usage profile and segment. Segment IDs are arbitrary."""
    profiles = materialize(
        transactions.withColumn("size", F.abs("transaction_amount"))
        .groupBy("card_number")
        .agg(
            F.count("*").alias("transaction_count"),
            unrounded_mean("size").alias("mean_amount"),
            F.avg((F.col("payment_method") == ONLINE).cast("int")).alias(
                "online_share"
            ),
            F.avg(has_type(WITHDRAWAL).cast("int")).alias("withdrawal_share"),
        )
    )
    if not (scaled_features := _standardise_features(profiles)):
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=segment_count, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
