"""Exact set overlap join between items (e.g. merchants), measured by their shared buyers (e.g. cards).

Generating all item pairs per buyer is quadratic in the buyer's degree (``breadth``), and one corporate card can
use most merchants. Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) avoids this without false negatives: rank
all buyers by degree; if two items share ``n`` buyers, the lowest-degree one is not among either item's ``n - 1``
highest-degree buyers (its suffix). Candidate pairs are therefore generated from the remaining buyers (the prefix),
and suffix buyers are verified only for candidates that can still reach ``n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipehouse.operators.hot_keys import (
    MAX_BROADCAST_ROWS,
    HotKeys,
    size_aware_lookup_join,
    lookup_join,
)
from swipehouse.scratch import materialize, materialize_with_count

DEFAULT_BLOCK_ITEMS = 64


def _compute_item_stats(
    edges: DataFrame, high_degree_edges: DataFrame, min_shared: int
) -> DataFrame:
    """Return each item with enough ``buyers``, its suffix (``aside``) and a numeric ID (``number``) for cheap pairing."""
    # Spark also applies the rank limit before the shuffle, so no single task receives all buyers of a hot item.
    degree_window = Window.partitionBy("item").orderBy(F.desc("breadth"), "buyer")
    suffix_edges = high_degree_edges.withColumn(
        "rank", F.row_number().over(degree_window)
    ).where(F.col("rank") < min_shared)
    return (
        edges.groupBy("item")
        .agg(F.count("*").alias("buyers"))
        .where(F.col("buyers") >= min_shared)
        .join(suffix_edges, "item", "left")
        .groupBy("item", "buyers")
        .agg(F.collect_list("buyer").alias("aside"))
        .withColumn("number", F.monotonically_increasing_id())
    )


def _generate_candidate_pairs(
    edges: DataFrame, min_shared: int, block_items: int
) -> DataFrame:
    """Return ``(number_a, number_b, proposers)`` for the pairs that could reach ``min_shared``.

    Each buyer's items are split into blocks and paired one block pair at a time, so no row or task holds them all.
    """
    blocks = (
        edges.withColumn("blocks", F.ceil(F.col("breadth") / block_items))
        .groupBy(
            "buyer",
            "blocks",
            F.pmod(F.xxhash64("item"), F.col("blocks")).alias("block"),
        )
        .agg(
            F.collect_list(F.struct("number", F.size("aside").alias("unseen"))).alias(
                "items"
            )
        )
    )
    replicated_blocks = blocks.where("blocks > 1").withColumn(
        "partner", F.expr("explode(sequence(0, blocks - 1))")
    )
    block_pairs = replicated_blocks.selectExpr(
        "buyer", "block AS x", "partner AS y", "items AS items_a"
    ).join(
        replicated_blocks.selectExpr(
            "buyer", "partner AS x", "block AS y", "items AS items_b"
        ),
        ["buyer", "x", "y"],
    )
    # Shared buyers missing from the prefix overlap all lie in one item's suffix, so the larger suffix bounds them.
    max_suffix_size = F.max(F.greatest("a.unseen", "b.unseen"))
    return (
        blocks.where("blocks = 1")
        .selectExpr("items AS items_a", "items AS items_b")
        .unionByName(block_pairs.select("items_a", "items_b"))
        .selectExpr("explode(items_a) AS a", "items_b")
        .selectExpr("a", "explode(items_b) AS b")
        .where("a.number < b.number")
        .groupBy(
            F.col("a.number").alias("number_a"), F.col("b.number").alias("number_b")
        )
        .agg(F.count("*").alias("proposers"), max_suffix_size.alias("unseen"))
        .where(F.expr("proposers + unseen") >= min_shared)
        .drop("unseen")
    )


def _with_item_stats(
    pairs: DataFrame, pair_count: int, item_stats: DataFrame, item_count: int
) -> DataFrame:
    enriched = pairs
    for side in ("a", "b"):
        side_stats = item_stats.toDF(*[f"{name}_{side}" for name in item_stats.columns])
        join_keys = [f"number_{side}"]
        hot_keys = (
            HotKeys.find(pairs, join_keys, pair_count)
            if item_count > MAX_BROADCAST_ROWS
            else None
        )
        enriched = size_aware_lookup_join(
            enriched, side_stats, item_count, join_keys, "inner", hot_keys
        )
    return enriched


def _count_confirmed_buyers(
    candidates: DataFrame, high_degree_edges: DataFrame, max_lookups: int
) -> DataFrame:
    """Count, per pair, the shared buyers that are in the suffix of exactly one of the two items."""
    stack_args = (
        "item_b, array_except(aside_a, aside_b), item_a, array_except(aside_b, aside_a)"
    )
    stacked = candidates.selectExpr(
        "number_a", "number_b", f"stack(2, {stack_args}) AS (item, unknown)"
    )
    lookups = stacked.selectExpr(
        "number_a", "number_b", "item", "explode(unknown) AS buyer"
    )
    hot_keys = HotKeys.find(lookups, ["item", "buyer"], max_lookups)
    matched = lookup_join(
        lookups, high_degree_edges, ["item", "buyer"], "left_semi", hot_keys
    )
    return matched.groupBy("number_a", "number_b").agg(F.count("*").alias("confirmed"))


def find_overlapping_pairs(
    edges: DataFrame, min_shared: int, block_items: int = DEFAULT_BLOCK_ITEMS
) -> DataFrame:
    """Return ``(item_a, item_b, shared, buyers_a, buyers_b)`` for all pairs sharing at least ``min_shared`` buyers.

    ``edges`` must be unique on ``(buyer, item)`` and should be cheap to scan. Buyers with at most ``block_items``
    items always stay in the prefix, as counting their pairs is cheaper than looking them up.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    edge_count = edges.count()
    hot_buyers, hot_items = (
        HotKeys.find(edges, [column], edge_count) for column in ("buyer", "item")
    )
    buyer_degrees = (
        edges.groupBy("buyer").agg(F.count("*").alias("breadth")).where("breadth > 1")
    )
    pairable_edges = materialize(
        lookup_join(edges, buyer_degrees, ["buyer"], "inner", hot_buyers)
    )
    high_degree_edges = pairable_edges.where(F.col("breadth") > block_items)
    item_stats, item_count = materialize_with_count(
        _compute_item_stats(edges, high_degree_edges, min_shared)
    )

    prefix_edges = lookup_join(
        pairable_edges, item_stats, ["item"], "inner", hot_items
    ).where("NOT array_contains(aside, buyer)")
    pairs, pair_count = materialize_with_count(
        _generate_candidate_pairs(prefix_edges, min_shared, block_items)
    )
    candidates = _with_item_stats(pairs, pair_count, item_stats, item_count)
    confirmed_counts = _count_confirmed_buyers(
        candidates, high_degree_edges, 2 * (min_shared - 1) * pair_count
    )
    shared_expr = "proposers + size(array_intersect(aside_a, aside_b)) + coalesce(confirmed, 0) AS shared"
    item_structs = "struct(item_a AS item, buyers_a AS buyers), struct(item_b AS item, buyers_b AS buyers)"
    return (
        candidates.join(confirmed_counts, ["number_a", "number_b"], "left")
        .selectExpr(
            f"least({item_structs}) AS a", f"greatest({item_structs}) AS b", shared_expr
        )
        .where(F.col("shared") >= min_shared)
        .selectExpr(
            "a.item AS item_a",
            "b.item AS item_b",
            "shared",
            "a.buyers AS buyers_a",
            "b.buyers AS buyers_b",
        )
    )
