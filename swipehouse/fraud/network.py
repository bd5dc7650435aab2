"""Fraud network analysis of cards linked by shared merchants and shipping addresses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipehouse.functions.text import normalize_address, is_set
from swipehouse.operators.graph import (
    find_nearest_sources,
    personalized_page_rank,
    with_component_aggregates,
)
from swipehouse.operators.hot_keys import lookup_join
from swipehouse.scratch import materialize


def find_common_points_of_purchase(
    transactions: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Compute each merchant's share of cards whose first fraud occurred within ``lookback`` after a purchase there."""
    is_flagged = is_set("fraud_flag")
    timestamp = F.col("transaction_date")
    first_frauds = (
        transactions.where(is_flagged)
        .groupBy("card_number")
        .agg(F.min(timestamp).alias("first_fraud"))
    )
    in_lookback_window = (timestamp < F.col("first_fraud")) & (
        timestamp >= F.col("first_fraud") - F.lit(lookback)
    )
    return (
        lookup_join(transactions.where(~is_flagged), first_frauds, ["card_number"])
        .groupBy("merchant_id", "card_number")
        .agg(F.bool_or(in_lookback_window).alias("defrauded"))
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("cards"),
            F.count_if("defrauded").alias("defrauded_cards"),
        )
        .selectExpr("*", "defrauded_cards / cards AS defrauded_share")
    )


def _build_card_nodes(transactions: DataFrame) -> DataFrame:
    any_flagged = F.bool_or(is_set("fraud_flag")).alias("flagged")
    return transactions.groupBy(F.col("card_number").alias("node")).agg(any_flagged)


def _build_shipping_memberships(transactions: DataFrame) -> DataFrame:
    return transactions.select(
        F.col("card_number").alias("node"),
        normalize_address("shipping_address").alias("link"),
    )


def find_linked_groups(transactions: DataFrame) -> DataFrame:
    """Find each card's connected component over shared shipping addresses, such as a household or fraud ring."""
    components = with_component_aggregates(
        _build_card_nodes(transactions),
        _build_shipping_memberships(transactions),
        group_id=F.min("node"),
        group_cards=F.count("*"),
        flagged_cards=F.count_if("flagged"),
    )
    return components.selectExpr(
        "node AS card_number", "group_id", "group_cards", "flagged_cards"
    )


def compute_link_distances(transactions: DataFrame) -> DataFrame:
    """Find each card's nearest flagged card and hop count over shared shipping addresses, or null if unreachable."""
    cards = materialize(_build_card_nodes(transactions))
    nearest = cards.join(
        find_nearest_sources(
            _build_shipping_memberships(transactions), cards.where("flagged")
        ),
        "node",
        "left",
    )
    return nearest.selectExpr(
        "node AS card_number", "hops", "source AS nearest_flagged_card"
    )


def propagate_risk(
    transactions: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score fraud risk with personalized PageRank on the card-merchant graph, seeded with flagged cards."""
    card_merchant_pairs = materialize(
        transactions.groupBy("card_number", "merchant_id").agg(
            F.count("*").alias("weight"),
            F.bool_or(is_set("fraud_flag")).alias("flagged"),
        )
    )
    # Prefix node IDs with their type so that card and merchant IDs cannot collide.
    card = "concat('c', card_number)"
    merchant = "concat('m', merchant_id)"
    edges = card_merchant_pairs.selectExpr(
        f"stack(2, {card}, {merchant}, {merchant}, {card}) AS (node, neighbour)",
        "weight",
    )
    seeds = (
        card_merchant_pairs.where("flagged").selectExpr(f"{card} AS node").distinct()
    )
    return personalized_page_rank(edges, seeds, iterations, damping).selectExpr(
        "IF(startswith(node, 'c'), 'card', 'merchant') AS node_type",
        "substring(node, 2) AS node_id",
        "score AS risk_score",
    )
