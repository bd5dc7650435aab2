"""Named queries that train a model on a snapshot and score with it; later months are held out."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from swipehouse.models import fraud, outlook, scoring, segments
from swipehouse.models.behaviour import with_behaviour_features
from swipehouse.models.linear import LinearModel
from swipehouse.months import Month
from swipehouse.scratch import materialize, new_scratch_folder
from swipehouse.sources.snapshot import DEFAULT_RUN_DATE, Snapshot


def fraud_model(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Score fraud probability from the last two complete months onward, using a saved model trained on earlier months."""
    features_df = materialize(
        with_behaviour_features(
            Snapshot(spark, data_dir).transactions(), keep=["fraud_flag"]
        )
    )
    cutoff = Month.of(run_date).shifted(-2).start
    model_dir = new_scratch_folder(spark, "fraud-model")
    fraud.train_fraud_model(features_df, before=cutoff).save(spark, model_dir)
    return fraud.compute_fraud_scores(
        features_df, LinearModel.load(spark, model_dir), since=cutoff
    )


def score_new_transactions(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Score newly inserted transactions for fraud with a saved model, training one first if none is given."""
    snapshot = Snapshot(spark, data_dir)
    history = snapshot.transactions()
    if model_folder is None:
        scoring.train_and_save(
            history, model_folder := new_scratch_folder(spark, "fraud-model")
        )
    new_transactions = scoring.get_new_transactions(snapshot.changes(), history)
    return scoring.score_and_write(
        model_folder,
        new_transactions,
        history,
        new_scratch_folder(spark, "scores"),
        keep=["change_id"],
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each transaction to detect unflagged fraud."""
    return fraud.compute_anomaly_scores(
        with_behaviour_features(Snapshot(spark, data_dir).transactions())
    )


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all cards into five segments by usage."""
    return segments.card_segments(Snapshot(spark, data_dir).transactions())


def card_spend_forecast(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each card's forecast and actual spend for last month, training on earlier months."""
    return outlook.spend_forecast(
        Snapshot(spark, data_dir).transactions(), Month.before(run_date)
    )


def card_dormancy_model(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each active card's predicted dormancy probability and actual outcome for the last two months."""
    origin = Month.of(run_date).shifted(-outlook.DORMANT_MONTHS)
    return outlook.dormancy_scores(Snapshot(spark, data_dir).transactions(), origin)
