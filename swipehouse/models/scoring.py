"""Separate fraud model jobs: one trains and saves the model, the other scores new transactions with it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipehouse.folders import write_finished
from swipehouse.models.behaviour import with_behaviour_features
from swipehouse.models.fraud import train_fraud_model, with_fraud_score
from swipehouse.models.linear import LinearModel
from swipehouse.schema import INSERT


def train_and_save(transactions: DataFrame, model_dir: str) -> None:
    """Train on all transactions with a known ``fraud_flag`` and save the model to a new directory."""
    train_fraud_model(with_behaviour_features(transactions, keep=["fraud_flag"])).save(
        transactions.sparkSession, model_dir
    )


def get_new_transactions(changes: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the insert with the lowest ``change_id`` for each transaction not in ``existing_df``."""
    payload = F.struct(*[name for name in changes.columns if name != "transaction_id"])
    inserts = changes.where(F.col("op") == INSERT).groupBy("transaction_id")
    first_inserts = inserts.agg(F.min_by(payload, "change_id").alias("first")).select(
        "transaction_id", "first.*"
    )
    return first_inserts.join(existing_df, "transaction_id", "left_anti")


def score_and_write(
    model_dir: str,
    transactions: DataFrame,
    history: DataFrame,
    output_dir: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score ``transactions`` with a saved model, overwrite ``output_dir/scores`` and read the result back.

    Features use each card's earlier transactions from both ``history`` and the new batch. No training takes place,
    so a missing or unreadable model raises an error.
    """
    spark = transactions.sparkSession
    model = LinearModel.load(spark, model_dir)
    combined_df = transactions.withColumn("is_new", F.lit(True)).unionByName(
        history, allowMissingColumns=True
    )
    features_df = with_behaviour_features(combined_df, keep=["is_new", *keep]).where(
        "is_new"
    )
    write_finished(
        with_fraud_score(features_df, model).select(
            "transaction_id", *keep, "fraud_score"
        ),
        f"{output_dir}/scores",
    )
    return spark.read.parquet(f"{output_dir}/scores")
