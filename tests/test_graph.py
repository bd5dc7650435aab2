from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from swipehouse.operators import graph, hot_keys, overlap
from swipehouse.session import create_small_df
from tests.compare import rows_of
from tests.probes import recording


def compute_hop_distances(memberships: list[tuple], source: int) -> dict[int, int]:
    hops, frontier = {source: 0}, {source}
    while frontier:
        links = {
            link for node, link in memberships if node in frontier and link is not None
        }
        frontier = {node for node, link in memberships if link in links} - hops.keys()
        hops |= dict.fromkeys(frontier, max(hops.values()) + 1)
    return hops


def test_connected_components_with_long_chain_hot_link_and_isolated_nodes(
    spark, at_scale
):
    chain = [
        (node, f"chain {node + offset}") for node in range(60) for offset in (0, 1)
    ]
    clique = [(node, "depot") for node in range(100, 200)]
    memberships = [
        *chain,
        *clique,
        *clique,
        (300, "pair"),
        (301, "pair"),
        (400, "own"),
        (401, None),
        (402, None),
    ]
    components = graph.connected_components(
        create_small_df(spark, memberships, "node int, link string")
    )
    nodes_by_component = defaultdict(set)
    for node, component in rows_of(components):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(60)),
        set(range(100, 200)),
        {300, 301},
    ]


@pytest.mark.parametrize("broadcast_limit", [1, hot_keys.MAX_BROADCAST_ROWS])
def test_nearest_sources_match_bfs_from_each_source(
    spark, at_scale, monkeypatch, broadcast_limit
):
    for module in (graph, hot_keys):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", broadcast_limit)
    monkeypatch.setattr(graph, "_ROWS_PER_FILE", 1)
    ring = [
        (node, f"ring {(node + offset) % 12}")
        for node in range(12)
        for offset in (0, 1)
    ]
    memberships = [
        *ring,
        *((node, "depot") for node in (2, *range(20, 50))),
        (70, "apart"),
        (71, "apart"),
    ]
    sources = [0, 4, 99]
    distances = {
        source: compute_hop_distances(memberships, source) for source in sources
    }
    expected = [
        (
            node,
            *min(
                (hops[node], source)
                for source, hops in distances.items()
                if node in hops
            ),
        )
        for node in sorted(set().union(*distances.values()))
    ]
    result = graph.find_nearest_sources(
        create_small_df(spark, memberships, "node int, link string"),
        create_small_df(spark, zip(sources), "node int"),
    )
    assert rows_of(result) == expected


def test_long_chain_search_does_not_shuffle_or_rescan_visited_clique(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(graph, "_ROWS_PER_FILE", 1000)
    chain = [
        (-node, f"chain {node + offset}") for node in range(8) for offset in (0, 1)
    ]
    memberships = create_small_df(
        spark,
        chain + [(node, "depot") for node in range(5000)],
        "node long, link string",
    )
    sources = create_small_df(spark, [(0,)], "node long")
    with recording(spark) as short_run:
        graph.find_nearest_sources(memberships.where("node > -3"), sources)
    with recording(spark) as long_run:
        result = graph.find_nearest_sources(memberships, sources)
    assert rows_of(result)[0] == (-7, 7, 0)
    assert (
        5000 < short_run.rows_scanned
        and long_run.rows_scanned - short_run.rows_scanned < 2 * 5000
    )
    assert not any(
        re.search(r"SortMergeJoin(\(skew=true\))? Inner", plan)
        for plan in long_run.plans
        if "source#" in plan
    )


@pytest.mark.parametrize("seeds", [[1, 2], []])
def test_page_rank_with_hub_matches_power_iteration(spark, at_scale, seeds):
    undirected_edges = [
        *((0, node, node % 3 + 1) for node in range(1, 40)),
        (1, 2, 5),
        (50, 51, 1),
    ]
    edges = undirected_edges + [
        (neighbour, node, weight) for node, neighbour, weight in undirected_edges
    ]
    weighted_degree = Counter(node for node, _, weight in edges for _ in range(weight))
    personalization = {
        node: (node in seeds) / max(len(seeds), 1) for node in weighted_degree
    }
    iterations = 12 if seeds else 1
    scores = personalization
    for _ in range(iterations):
        previous_scores = scores
        scores = {node: 0.2 * value for node, value in personalization.items()}
        for node, neighbour, weight in edges:
            scores[neighbour] += (
                0.8 * previous_scores[node] * weight / weighted_degree[node]
            )
    result = graph.personalized_page_rank(
        create_small_df(spark, edges, "node int, neighbour int, weight int"),
        create_small_df(spark, zip(seeds), "node int"),
        iterations,
        damping=0.8,
    )
    assert dict(rows_of(result)) == pytest.approx(scores)


@pytest.mark.parametrize("min_shared", [1, 5])
def test_overlapping_pairs_match_brute_force(spark, at_scale, min_shared):
    rng = random.Random(5)
    basket_sizes = [
        60,
        45,
        30,
        30,
        20,
        12,
        9,
        9,
        *(rng.randrange(1, 6) for _ in range(80)),
    ]
    purchases = [
        (buyer, item)
        for buyer, size in enumerate(basket_sizes)
        for item in rng.sample(range(60), size)
    ]
    buyers = {
        item: {buyer for buyer, purchased_item in purchases if purchased_item == item}
        for item in range(60)
    }
    expected = [
        (a, b, len(buyers[a] & buyers[b]), len(buyers[a]), len(buyers[b]))
        for a, b in combinations(range(60), 2)
        if len(buyers[a] & buyers[b]) >= min_shared
    ]
    result = overlap.find_overlapping_pairs(
        create_small_df(spark, purchases, "buyer int, item int"),
        min_shared,
        block_items=4,
    )
    assert expected
    assert rows_of(result) == expected


def test_buyer_of_all_items_is_counted_without_pair_explosion(spark):
    """Pairing the first buyer's 100,000 items would produce five billion rows."""
    items = spark.range(100_000)
    purchases = items.selectExpr("-1L AS buyer", "id AS item").union(
        items.selectExpr("id DIV 2", "id")
    )
    result = overlap.find_overlapping_pairs(purchases, min_shared=2)
    assert rows_of(result) == [
        (item, item + 1, 2, 2, 2) for item in range(0, 100_000, 2)
    ]
