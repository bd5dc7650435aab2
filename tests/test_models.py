"""Evaluate models on held-out outcomes and check for data leakage."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from swipehouse.models import fraud, outlook, queries, segments
from swipehouse.models.behaviour import with_behaviour_features
from swipehouse.months import Month
from swipehouse.sources.snapshot import Snapshot
from tests.compare import assert_frames_equal, run_duckdb_query, rows_of
from tests.made_up import card, make_df, make_transaction

NOVEMBER = Month(2025, 11)
DECEMBER = Month(2025, 12)


def compute_roc_auc(scores_and_labels: list[tuple[float, bool]]) -> float:
    """Return the probability that a positive outranks a negative, counting ties as half."""
    scores, labels = map(pd.Series, zip(*scores_and_labels, strict=True))
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def pair_scores_with_labels(
    data_dir: str, scores, since: date = date.min
) -> list[tuple[float, bool]]:
    """Pair scores with non-null fraud labels, asserting that exactly the transactions on or after ``since`` are scored."""
    labels_sql = f"SELECT transaction_id, fraud_flag FROM card_transactions WHERE transaction_date >= '{since}'"
    pairs = list(
        zip(
            rows_of(scores),
            rows_of(run_duckdb_query(data_dir, labels_sql)),
            strict=True,
        )
    )
    assert all(
        score[0] == label[0] and math.isfinite(score[1]) for score, label in pairs
    )
    return [(score[1], label[1]) for score, label in pairs if label[1] is not None]


def test_fraud_model_ranks_held_out_fraud_high(spark, sample_dir):
    scores_and_labels = pair_scores_with_labels(
        sample_dir, queries.fraud_model(spark, sample_dir), NOVEMBER.start
    )
    assert all(0 <= score <= 1 for score, _ in scores_and_labels)
    assert compute_roc_auc(scores_and_labels) > 0.85


def test_new_transactions_are_scored_once_and_fraud_ranks_high(spark, large_sample_dir):
    scores = rows_of(queries.score_new_transactions(spark, large_sample_dir))
    outcomes_sql = """
        SELECT transaction_id, min(change_id) FILTER (op = 'insert') AS first, count(*) FILTER (fraud_flag) > 0
        FROM transaction_changes ANTI JOIN card_transactions USING (transaction_id)
        GROUP BY 1 HAVING first IS NOT NULL"""
    pairs = list(
        zip(
            scores,
            rows_of(run_duckdb_query(large_sample_dir, outcomes_sql)),
            strict=True,
        )
    )
    assert all(
        score[:2] == outcome[:2] and 0 <= score[2] <= 1 for score, outcome in pairs
    )
    assert compute_roc_auc([(score[2], outcome[2]) for score, outcome in pairs]) > 0.8


def test_anomaly_scores_rank_fraud_high_without_labels(spark, sample_dir):
    assert (
        compute_roc_auc(
            pair_scores_with_labels(
                sample_dir, queries.transaction_anomaly_scores(spark, sample_dir)
            )
        )
        > 0.85
    )


def test_fraud_and_anomaly_scores_have_no_data_leakage(spark, awkward_dir, at_scale):
    transactions = (
        Snapshot(spark, awkward_dir)
        .transactions()
        .drop("fraud_alert_sent", "updated_at")
    )
    features = with_behaviour_features(transactions, keep=["fraud_flag"])
    cutoff = NOVEMBER.start
    model = fraud.train_fraud_model(features, cutoff)
    train_features = with_behaviour_features(
        transactions.where(f"transaction_date < '{cutoff}'"), keep=["fraud_flag"]
    )
    assert model.weights and fraud.train_fraud_model(train_features, cutoff) == model
    assert pair_scores_with_labels(
        awkward_dir,
        fraud.compute_fraud_scores(features.drop("fraud_flag"), model, cutoff),
        cutoff,
    )
    assert pair_scores_with_labels(
        awkward_dir,
        fraud.compute_anomaly_scores(
            with_behaviour_features(transactions.drop("fraud_flag"))
        ),
    )


@pytest.mark.parametrize("flag", [False, None])
def test_fraud_scores_are_constant_without_both_classes(spark, flag):
    rows = [
        make_transaction(1, "2025-01-01", fraud_flag=flag),
        make_transaction(2),
        make_transaction(3, transaction_amount=-5e3),
    ]
    features = with_behaviour_features(make_df(spark, rows), keep=["fraud_flag"])
    scores = fraud.compute_fraud_scores(
        features, fraud.train_fraud_model(features, NOVEMBER.start), NOVEMBER.start
    )
    assert rows_of(scores) == [(2, 0.5), (3, 0.5)]


def test_spend_forecast_beats_previous_month_baseline(spark, sample_dir):
    result = queries.card_spend_forecast(spark, sample_dir).toArrow()
    spend_expr = "sum(if(strftime(transaction_date, '%Y-%m') = '{}', transaction_amount, 0)::DECIMAL(18, 2))::DECIMAL(18, 2)"
    expected_sql = f"""
        SELECT card_number, {spend_expr.format("2025-11")} AS previous_spent, {spend_expr.format("2025-12")} AS actual_spent
        FROM card_transactions GROUP BY 1 HAVING min(transaction_date) < '2025-12-01'"""
    assert_frames_equal(
        result.drop_columns("forecast_spent"),
        run_duckdb_query(sample_dir, expected_sql),
    )
    amounts = result.drop_columns("card_number").to_pandas().astype(float)
    previous, actual, forecast = np.log1p(amounts.clip(lower=0)).to_numpy().T
    assert (amounts["forecast_spent"] >= 0).all()
    assert np.mean((forecast - actual) ** 2) < 0.9 * np.mean((previous - actual) ** 2)


def test_dormancy_scores_rank_dormant_cards_high(spark, large_sample_dir):
    result = queries.card_dormancy_model(spark, large_sample_dir).toArrow()
    expected_sql = """
        SELECT card_id, NOT bool_or(strftime(transaction_date, '%Y-%m') IN ('2025-11', '2025-12')) AS went_dormant
        FROM card_transactions
        GROUP BY 1 HAVING bool_or(strftime(transaction_date, '%Y-%m') IN ('2025-09', '2025-10'))"""
    assert_frames_equal(
        result.drop_columns("dormancy_score"),
        run_duckdb_query(large_sample_dir, expected_sql),
    )
    assert (
        compute_roc_auc(rows_of(result.select(["dormancy_score", "went_dormant"])))
        > 0.7
    )


@pytest.mark.parametrize(
    "predict, origin",
    [(outlook.spend_forecast, DECEMBER), (outlook.dormancy_scores, NOVEMBER)],
)
def test_future_rows_do_not_affect_predictions(spark, sample_dir, predict, origin):
    transactions = Snapshot(spark, sample_dir).transactions()
    history_df = transactions.where(f"transaction_date < '{origin.start}'")
    results = [predict(df, origin) for df in (transactions, history_df)]
    with_future, without_future = (
        rows_of(result.select(result.columns[0], result.columns[-1]))
        for result in results
    )
    assert with_future == without_future


@pytest.mark.parametrize(
    "predict, origin",
    [(outlook.spend_forecast, DECEMBER), (outlook.dormancy_scores, NOVEMBER)],
)
def test_training_includes_oldest_months(spark, predict, origin):
    def make_card_history(number: int, *months: str) -> list[dict]:
        card_fields = {"card_id": f"card-{number}", "card_number": card(number)}
        return [
            make_transaction(None, f"{month}-05", **card_fields) for month in months
        ]

    active_rows = make_card_history(1, *[f"2025-{month:02d}" for month in range(1, 13)])
    # Card 2 has the same totals, first month and last month in both histories, so only the 2020 training examples differ.
    histories = [
        active_rows + make_card_history(2, "2020-01", middle, "2020-05")
        for middle in ("2020-02", "2020-03")
    ]
    prediction_a, prediction_b = (
        rows_of(predict(make_df(spark, rows), origin))[0][-1] for rows in histories
    )
    assert prediction_a != pytest.approx(prediction_b, rel=1e-4)


def test_segments_are_compact_and_converged(spark, sample_dir):
    result = queries.card_segments(spark, sample_dir).toArrow()
    profiles_sql = """
        SELECT card_number, count(*) AS transaction_count, avg(abs(transaction_amount)) AS mean_amount,
               avg((payment_method = 'Online')::INT) AS online_share,
               avg((transaction_type = 'Withdrawal')::INT) AS withdrawal_share
        FROM card_transactions GROUP BY 1"""
    assert_frames_equal(
        result.drop_columns("segment"), run_duckdb_query(sample_dir, profiles_sql)
    )
    points = result.drop_columns(["card_number", "segment"]).to_pandas().to_numpy()
    points[:, :2] = np.log1p(points[:, :2])
    points, labels = (points - points.mean(axis=0)) / points.std(axis=0), result[
        "segment"
    ].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.95
    )


@pytest.mark.parametrize("cards", [0, 3])
def test_segmentation_handles_empty_input_and_few_identical_cards(spark, cards):
    df = make_df(
        spark,
        [make_transaction(number, card_number=card(number)) for number in range(cards)],
    )
    assert rows_of(segments.card_segments(df).select("segment")) == [(0,)] * cards
