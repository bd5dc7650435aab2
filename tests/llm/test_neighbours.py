from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from swipehouse.llm import queries
from swipehouse.llm.neighbours import GraphIndex
from swipehouse.llm.pruned_graph import GraphConfig, PrunedGraph
from tests.compare import rows_of
from tests.llm.compare import assert_rows_equal
from tests.llm.made_up import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def make_vectors_df(spark, pairs):
    return table(
        spark,
        [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in pairs],
        VECTOR_SCHEMA,
    )


def compute_recall(neighbours_df, embeddings: np.ndarray) -> float:
    """Return recall@20 with every 20th row as a query, asserting that scores are exact inner products."""
    columns = zip(*rows_of(neighbours_df), strict=True)
    query_ids, ranks, vec_ids, scores = (
        np.array(column).reshape(-1, 20) for column in columns
    )
    assert (
        query_ids[:, 0].tolist() == list(range(0, len(embeddings), 20))
        and (ranks == np.arange(1, 21)).all()
    )
    inner_products = embeddings[query_ids[:, 0]].astype(float) @ embeddings.T.astype(
        float
    )
    np.put_along_axis(inner_products, query_ids, -np.inf, axis=1)
    assert scores == pytest.approx(
        np.take_along_axis(inner_products, vec_ids, axis=1), rel=1e-12
    )
    assert (np.diff(scores) <= 0).all()
    return (scores >= np.sort(inner_products)[:, [-20]] - 1e-9).mean()


def test_nearest_neighbours_query_recall(spark, large_sample_dir):
    input_table = pq.read_table(f"{large_sample_dir}/embeddings.parquet").sort_by(
        "vec_id"
    )
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, large_sample_dir),
            np.array(input_table["embedding"].to_pylist()),
        )
        > 0.97
    )


def test_sharded_recall_with_clusters_skewed_norms_and_duplicates(spark):
    rng = np.random.default_rng(11)
    clustered = rng.normal(size=(12, 24))[
        rng.integers(12, size=3000)
    ] + 0.2 * rng.normal(size=(3000, 24))
    embeddings = (clustered * rng.lognormal(0, 0.5, (3000, 1))).astype(np.float32)
    embeddings[1::3] = embeddings[1]
    embeddings[2:12:3] *= 1e6
    vectors_df = make_vectors_df(spark, enumerate(embeddings.tolist()))
    index = GraphIndex.build(vectors_df, shard_rows=1500)
    assert index.nodes.selectExpr("sum(size(vec_ids))").first()[0] == 3000
    assert (
        compute_recall(
            index.search(vectors_df.where("vec_id % 20 = 0"), 20, block_queries=80),
            embeddings,
        )
        > 0.95
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (7, [2, 5]),
        (3, [2, 0]),
        (5, [2, 0]),
        (5, [1, 1]),
        (8, [-1]),
        (9, [0.5, 0, 9]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, -math.inf],
    ]
    invalid_rows = [
        (None, [9, 9]),
        *zip(range(20, 200, 20), invalid_vectors, strict=False),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, valid_rows + invalid_rows)
    )
    neighbours_df = GraphIndex.build(vectors_df, shard_rows=3).search(
        vectors_df.where("vec_id % 20 = 0"), 20
    )
    assert_rows_equal(
        neighbours_df,
        [
            (0, 1, 3, 2.0),
            (0, 2, 5, 2.0),
            (0, 3, 7, 2.0),
            (0, 4, 9, 0.5),
            (0, 5, 8, -1.0),
        ],
    )


def test_duplicate_id_with_widely_varying_norms_is_ranked_once(spark):
    vectors_df = make_vectors_df(
        spark,
        [
            (0, [1, 0]),
            (5, [2, 0]),
            (5, [512, 0]),
            (5, [2**20, 0]),
            (6, [1, 1]),
            (7, [0.5, 0]),
        ],
    )
    neighbours_df = GraphIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 0"), 2
    )
    assert_rows_equal(neighbours_df, [(0, 1, 5, 2.0**20), (0, 2, 6, 1.0)])


def test_duplicate_vectors_are_ranked_by_id(spark):
    vectors_df = make_vectors_df(spark, [(vec_id, [3, 4]) for vec_id in range(300)])
    neighbours_df = GraphIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 1"), 3
    )
    assert_rows_equal(
        neighbours_df, [(1, 1, 0, 25.0), (1, 2, 2, 25.0), (1, 3, 3, 25.0)]
    )


def test_strict_pruning_keeps_few_diverse_edges_and_relaxed_pruning_keeps_more():
    angles = np.linspace(0, 2 * np.pi, 400, endpoint=False)
    circle = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    strict_edges, relaxed_edges = (
        PrunedGraph.build(circle, GraphConfig(relaxation=factor)).edges[:, :-1]
        for factor in (1.0, 1.5)
    )
    assert set(strict_edges[100, :2]) == {99, 101}
    assert (strict_edges >= 0).sum() <= 3 * 400 < (relaxed_edges >= 0).sum()


def test_empty_input(spark):
    assert (
        GraphIndex.build(make_vectors_df(spark, []))
        .search(make_vectors_df(spark, []), 20)
        .isEmpty()
    )
