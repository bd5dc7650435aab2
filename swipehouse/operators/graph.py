"""Graph algorithms built from joins and aggregations. No step collects a node's full adjacency list.

Cards are usually linked by a shared attribute, such as an address. These graphs are represented as bipartite
``(node, link)`` membership rows, because enumerating the pairs that share a link would be quadratic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipehouse.operators.hot_keys import (
    MAX_BROADCAST_ROWS,
    HotKeys,
    size_aware_lookup_join,
    max_rows_per_key,
    lookup_join,
)
from swipehouse.scratch import materialize, materialize_with_count

# Materialize scores at this interval to truncate lineage and limit recomputation after an executor failure.
_STEPS_PER_PLAN = 5
_LEVELS_PER_UNION = 64
_SALT_BUCKETS_PER_TASK = 4
_ROWS_PER_FILE = 100_000
# BFS prunes visited nodes' memberships once the unpruned visited count exceeds this fraction of the remaining rows.
_SPENT_SHARE = 0.1


def _get_shared_memberships(memberships: DataFrame) -> DataFrame:
    """Return distinct memberships of links with multiple members, with each link's minimum node as ``anchor``."""
    distinct_df, row_count = materialize_with_count(
        memberships.select("node", "link").dropna().distinct()
    )
    anchors = (
        distinct_df.groupBy("link")
        .agg(F.min("node").alias("anchor"), F.count("*").alias("members"))
        .where("members > 1")
        .drop("members")
    )
    return lookup_join(
        distinct_df,
        anchors,
        ["link"],
        "inner",
        HotKeys.find(distinct_df, ["link"], row_count),
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: the node with the lowest seeded hash among itself and its neighbours."""

    def hash_priority(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("lot"), F.col(column).alias("holder")
        )

    min_priorities = edges.groupBy("node").agg(
        F.min(F.least(hash_priority("node"), hash_priority("neighbour"))).alias(
            "lowest"
        )
    )
    return min_priorities.select("node", F.col("lowest.holder").alias("leader"))


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    src_joined = lookup_join(edges, leaders, ["node"], "inner", hot_nodes)
    dst_leaders = leaders.toDF("neighbour", "far_leader")
    both_joined = lookup_join(
        src_joined, dst_leaders, ["neighbour"], "inner", hot_nodes.renamed("neighbour")
    )
    return (
        both_joined.where("leader != far_leader")
        .selectExpr("leader AS node", "far_leader AS neighbour")
        .distinct()
    )


def _materialize_step(rows: DataFrame, max_rows: int) -> tuple[DataFrame, int]:
    """Materialize and count one iteration's rows, coalescing to fewer files as the graph shrinks."""
    return materialize_with_count(rows.coalesce(max_rows // _ROWS_PER_FILE + 1))


def connected_components_from_pairs(pairs: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in a two-column edge list; a component's ID is one of its nodes.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration removes a constant fraction of
    the nodes on average, so even a long chain takes O(log n) iterations, each on a smaller graph.
    """
    symmetric_edges = pairs.toDF("one", "other").selectExpr(
        "stack(2, one, other, other, one) AS (node, neighbour)"
    )
    edges, edge_count = materialize_with_count(symmetric_edges.distinct())
    steps: list[tuple[DataFrame, int]] = []
    while edge_count:
        leaders, node_count = _materialize_step(
            _choose_leaders(edges, seed=len(steps)), edge_count
        )
        steps.append((leaders, node_count))
        edges, edge_count = _materialize_step(
            _contract_edges(edges, leaders, HotKeys.find(edges, ["node"], edge_count)),
            edge_count,
        )

    components = (steps.pop()[0] if steps else edges).toDF("node", "component")
    for leaders, node_count in reversed(steps):
        if hot_leaders := HotKeys.find(leaders, ["leader"], node_count):
            # Materialize first because a join with hot keys reads its lookup twice.
            components = materialize(components)
        joined_df = lookup_join(
            leaders, components.toDF("leader", "component"), ["leader"], hot=hot_leaders
        )
        components = joined_df.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node that shares a link; a component's ID is one of its nodes."""
    return connected_components_from_pairs(
        _get_shared_memberships(memberships)
        .where("node != anchor")
        .select("node", "anchor")
    )


def with_component_aggregates(
    nodes: DataFrame, memberships: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add per-component aggregates to ``nodes`` (one row per ``node``). An isolated node is its own component."""
    joined_df = nodes.join(connected_components(memberships), "node", "left")
    labelled_df, row_count = materialize_with_count(
        joined_df.withColumn("component", F.coalesce("component", "node"))
    )
    components = labelled_df.groupBy("component").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return lookup_join(
        labelled_df,
        components,
        ["component"],
        hot=HotKeys.find(labelled_df, ["component"], row_count),
    )


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, hops, source)`` with each reachable node's nearest source; ties go to the smallest source.

    ``sources`` has one row per ``node``. Runs a multi-source breadth-first search (BFS) until the frontier is empty.
    Small frontiers are broadcast to avoid shuffling memberships, and visited nodes are pruned periodically.
    """
    links, link_count = materialize_with_count(
        _get_shared_memberships(memberships).select("node", "link")
    )
    hot_nodes, hot_links = (
        HotKeys.find(links, [column], link_count) for column in ("node", "link")
    )
    max_degree = links.groupBy("node").count().agg(F.max("count")).first()[0] or 0
    frontier, frontier_count = materialize_with_count(
        sources.selectExpr("node", "0 AS hops", "node AS source")
    )
    prev_frontier = frontier.limit(0)
    visited = [frontier]
    hops = 0
    visited_count = 0
    pruned_count = 0
    while frontier_count:
        if (
            visited_count - pruned_count > _SPENT_SHARE * link_count
            and link_count > _ROWS_PER_FILE
        ):
            expanded_nodes = (
                reduce(DataFrame.unionByName, visited)
                .where(F.col("hops") < hops)
                .select("node")
            )
            remaining_links = size_aware_lookup_join(
                links, expanded_nodes, visited_count, ["node"], "left_anti", hot_nodes
            )
            (links, link_count), pruned_count = (
                materialize_with_count(remaining_links),
                visited_count,
            )
        hops = hops + 1
        visited_count = visited_count + frontier_count
        frontier_links = size_aware_lookup_join(
            links, frontier, frontier_count, ["node"], "inner", hot_nodes
        )
        frontier_links = frontier_links.groupBy("link").agg(
            F.min("source").alias("source")
        )
        if (
            max_frontier_links := min(frontier_count * max_degree, link_count)
        ) > MAX_BROADCAST_ROWS:
            frontier_links, max_frontier_links = materialize_with_count(frontier_links)
        neighbours = size_aware_lookup_join(
            links, frontier_links, max_frontier_links, ["link"], "inner", hot_links
        )
        neighbours = neighbours.groupBy("node").agg(
            F.lit(hops).alias("hops"), F.min("source").alias("source")
        )
        # The graph is undirected, so any visited neighbour must be in one of the last two BFS levels.
        unvisited = neighbours.join(
            frontier.unionByName(prev_frontier), "node", "left_anti"
        )
        prev_frontier, (frontier, frontier_count) = frontier, materialize_with_count(
            unvisited
        )
        visited.append(frontier)
        if len(visited) > _LEVELS_PER_UNION:
            visited = [materialize(reduce(DataFrame.unionByName, visited))]
    return reduce(DataFrame.unionByName, visited)


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Return edges between numeric node IDs, each with its salt bucket and transition probability."""
    src_joined = lookup_join(edges, nodes, ["node"], "inner", hot_nodes).selectExpr(
        "id",
        "pmod(xxhash64(neighbour), lanes) AS lane",
        "neighbour",
        "weight / strength AS share",
    )
    dst_ids = nodes.selectExpr("node AS neighbour", "id AS receiver")
    return lookup_join(
        src_joined, dst_ids, ["neighbour"], "inner", hot_nodes.renamed("neighbour")
    ).drop("neighbour")


def personalized_page_rank(
    edges: DataFrame, seeds: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Return ``(node, score)`` after ``steps`` iterations of a random walk with restart at the seed nodes.

    ``edges`` holds each ``(node, neighbour, weight)`` once per direction and should be cheap to scan.
    ``seeds`` has one row per ``node``. Scores sum to 1, or are all 0 if there are no seeds.
    """
    edge_count = edges.count()
    seed_count = seeds.count()
    # Salt a high-degree node's edges into buckets small enough to share a task, and replicate its score per bucket.
    salt_buckets = F.ceil(
        F.count("*")
        * _SALT_BUCKETS_PER_TASK
        / max_rows_per_key(edges.sparkSession, edge_count)
    )
    nodes = materialize(
        edges.groupBy("node")
        .agg(F.sum("weight").alias("strength"), salt_buckets.alias("lanes"))
        .join(seeds.withColumn("base", F.lit(1 / max(seed_count, 1))), "node", "left")
        .fillna({"base": 0.0})
        .withColumn("id", F.monotonically_increasing_id())
    )
    transitions = materialize(
        _build_transition_edges(edges, nodes, HotKeys.find(edges, ["node"], edge_count))
    )
    restart_scores = nodes.select(
        "id", (F.col("base") * (1 - damping)).alias("score"), "lanes"
    )
    scores = nodes.selectExpr("id", "base AS score", "lanes")
    for step in range(steps):
        if step and step % _STEPS_PER_PLAN == 0:
            scores = materialize(scores)
        # Transitions are shuffled once per query plan, and every iteration in that plan reuses the exchange.
        salted_scores = scores.where("score > 0").selectExpr(
            "id", "explode(sequence(0, lanes - 1)) AS lane", "score"
        )
        contributions = salted_scores.join(transitions, ["id", "lane"]).select(
            "receiver", F.expr("score * share") * damping, F.lit(0)
        )
        grouped = restart_scores.union(contributions).groupBy("id")
        scores = grouped.agg(
            F.sum("score").alias("score"), F.max("lanes").alias("lanes")
        )
    return nodes.join(scores, "id").select("node", "score")
