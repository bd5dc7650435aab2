"""Approximate nearest neighbour search by inner product, using beam search over one pruned graph per shard.

Vectors with similar norms are hash-partitioned into shards by id, so a heavily duplicated vector is spread across all of
them. Within a shard, duplicates share one node. Each block of queries is searched against every shard, so cost scales
with queries times shards. For large tables, raise ``shard_rows`` as far as task memory and runtime allow.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipehouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    rank_in_run,
    split_by_budget,
    is_run_start,
)
from swipehouse.llm.pruned_graph import GraphConfig, PrunedGraph
from swipehouse.llm.tasks import Columns, cogroup_by_key, map_shards
from swipehouse.scratch import materialize
from swipehouse.session import create_small_df

SHARD_ROWS = 8_192
BLOCK_QUERIES = 4_096
SEARCH_BEAM = 96

_MAX_BATCH_VALUES = 1 << 21
_TOP_NORM_ENTRY_POINTS = 16
# About 500 bands cover the full double-precision range.
_NORM_RATIO_PER_BAND = 16.0
_NODE_SCHEMA = "shard int, node int, vec_ids array<long>, vector array<double>, edges array<int>, entrance boolean"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a nonzero vector whose values are all finite."""
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return rows.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _hash_partition_id(num_partitions: int | Column) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _with_shards(vectors: DataFrame, shard_rows: int) -> DataFrame:
    """Assign separate shards to each norm band, since one huge vector would make the others in its graph look alike."""
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, value: F.hypot(acc, value))
    banded = vectors.withColumn("band", F.round(F.log(_NORM_RATIO_PER_BAND, norm)))
    bands = []
    first_shard = 0
    for band, count in sorted(banded.groupBy("band").count().collect()):
        bands.append((band, first_shard, num_shards := math.ceil(count / shard_rows)))
        first_shard += num_shards
    joined = banded.join(
        F.broadcast(
            create_small_df(
                vectors.sparkSession, bands, "band double, first int, n int"
            )
        ),
        "band",
    )
    return joined.select(
        *vectors.columns,
        (F.col("first") + _hash_partition_id(F.col("n"))).alias("shard"),
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width`` (by default, the largest dimension)."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _map_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Scale all vectors uniformly and append a component that gives each unit norm (Bachrach et al., 2014).

    Queries have 0 in that component, so their nearest neighbours are the vectors with the largest inner product.
    """
    vectors = vectors / np.abs(vectors).max()
    squared_norms = (vectors**2).sum(axis=1)
    return (
        np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
        / np.sqrt(squared_norms.max())
    ).astype(np.float32)


def _normalize_queries(queries: np.ndarray) -> np.ndarray:
    queries = queries / np.maximum(
        np.abs(queries).max(axis=1, keepdims=True), np.finfo(float).tiny
    )
    queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1)
    return np.pad(queries, ((0, 0), (0, 1))).astype(np.float32)


def _build_shard(batches: Iterator[pa.RecordBatch], config: GraphConfig) -> Columns:
    rows = pa.Table.from_batches(batches)
    vectors, inverse = np.unique(
        _to_matrix(rows["vector"]), axis=0, return_inverse=True
    )
    # Sorting made the order independent of the shuffle; permuting it makes each node's fixed edge long-range.
    permutation = np.random.default_rng(0).permutation(len(vectors))
    members = np.unique(
        np.column_stack([np.argsort(permutation)[inverse], rows["vec_id"].to_numpy()]),
        axis=0,
    )
    vectors, node_ids = vectors[permutation], np.arange(len(vectors))
    graph = PrunedGraph.build(_map_to_unit_sphere(vectors), config)
    top_norm_nodes = np.argsort(graph.points[:, -1], kind="stable")[
        :_TOP_NORM_ENTRY_POINTS
    ]
    return {
        "shard": np.full(len(node_ids), rows["shard"][0].as_py()),
        "node": node_ids,
        "vec_ids": to_list_array(
            lengths_to_offsets(np.bincount(members[:, 0])), members[:, 1]
        ),
        "vector": to_list_array(
            np.arange(len(node_ids) + 1) * vectors.shape[1], vectors.ravel()
        ),
        "edges": to_list_array(
            np.arange(len(node_ids) + 1) * graph.edges.shape[1], graph.edges.ravel()
        ),
        "entrance": np.isin(node_ids, graph.entrances)
        | np.isin(node_ids, top_norm_nodes),
    }


def _search_shard(
    nodes: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> Columns:
    """Return each query's top ``k`` matches in one shard, rescored in double precision."""
    if not query_block.num_rows:
        return {"query_id": [], "vec_id": [], "score": []}
    nodes = nodes.sort_by("node")
    vectors = _to_matrix(nodes["vector"])
    members = nodes["vec_ids"].combine_chunks()
    entry_points = np.flatnonzero(nodes["entrance"].to_numpy()).astype(np.int32)
    graph = PrunedGraph(
        _map_to_unit_sphere(vectors),
        _to_matrix(nodes["edges"]).astype(np.int32),
        entry_points,
    )
    queries = _to_matrix(query_block["vector"], vectors.shape[1])
    candidates = graph.search(_normalize_queries(queries), beam_width)

    scores = np.empty(candidates.shape)
    for chunk in split_by_budget(
        np.full(len(candidates), beam_width * vectors.shape[1]), _MAX_BATCH_VALUES
    ):
        scores[chunk] = (vectors[candidates[chunk]] * queries[chunk, None]).sum(axis=2)
    scores[candidates < 0] = -np.inf
    # Keep k + 1 nodes, and k + 1 ids per node, because the query itself may be among them.
    rows, columns = np.nonzero(
        (candidates >= 0) & (scores >= -np.partition(-scores, k, axis=1)[:, [k]])
    )
    top_nodes = candidates[rows, columns]
    counts = np.minimum(members.value_lengths().to_numpy()[top_nodes], k + 1)
    match_indices = lengths_to_segment_ids(counts)
    vec_ids = members.values.to_numpy()[
        concat_ranges(members.offsets.to_numpy()[top_nodes], counts)
    ]
    query_ids = query_block["vec_id"].to_numpy()[rows[match_indices]]
    scores = scores[rows, columns][match_indices]

    indices = np.lexsort((-scores, vec_ids, query_ids))
    indices = indices[
        is_run_start(query_ids[indices], vec_ids[indices])
        & (vec_ids != query_ids)[indices]
    ]
    indices = indices[np.lexsort((-scores[indices], query_ids[indices]))]
    indices = indices[rank_in_run(query_ids[indices]) < k]
    return {
        "query_id": query_ids[indices],
        "vec_id": vec_ids[indices],
        "score": scores[indices],
    }


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per query. Spark also applies the limit within each task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index. ``nodes`` is a regular DataFrame with one row per node, so it can be saved and reloaded."""

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        config: GraphConfig = GraphConfig(),
        shard_rows: int = SHARD_ROWS,
    ) -> GraphIndex:
        """Build an index over ``(vec_id, embedding)`` rows; other columns are ignored.

        Both indexing and search skip rows whose id is null or whose vector is null, all zero, or contains a null or
        non-finite value. Vectors with fewer dimensions are treated as zero-padded.
        """
        sharded = _with_shards(_filter_valid_vectors(vectors), shard_rows)
        return cls(
            materialize(
                map_shards(
                    sharded, lambda batches: _build_shard(batches, config), _NODE_SCHEMA
                )
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam_width: int = SEARCH_BEAM,
        block_queries: int = BLOCK_QUERIES,
    ) -> DataFrame:
        """Find the approximate top ``k`` neighbours by inner product for each ``(vec_id, embedding)`` query.

        Returns ``(query_id, rank, vec_id, score)``. Scores are exact, ties are broken by the smaller id, and a query's
        own id is excluded. Rows that share an id are deduplicated, keeping the highest score.
        """
        valid_queries, beam_width = _filter_valid_vectors(queries), max(
            beam_width, 2 * (k + 1)
        )
        num_shards = (self.nodes.agg(F.max("shard")).first()[0] or 0) + 1
        num_blocks = max(1, math.ceil(valid_queries.count() / block_queries))
        candidates = cogroup_by_key(
            self.nodes.withColumn("block", _explode_range(num_blocks)),
            valid_queries.withColumn(
                "block", _hash_partition_id(num_blocks)
            ).withColumn("shard", _explode_range(num_shards)),
            ["shard", "block"],
            lambda nodes, query_block: _search_shard(nodes, query_block, k, beam_width),
            "query_id long, vec_id long, score double",
        )
        # An id with vectors in different norm bands can appear in several shards, but at most once per shard.
        shards_per_id = (
            self.nodes.select("shard", F.explode("vec_ids").alias("vec_id"))
            .distinct()
            .groupBy("vec_id")
            .count()
        )
        top_candidates = _select_top_k(
            candidates, k * (shards_per_id.agg(F.max("count")).first()[0] or 1)
        )
        return _select_top_k(
            top_candidates.groupBy("query_id", "vec_id").agg(
                F.max("score").alias("score")
            ),
            k,
        )
