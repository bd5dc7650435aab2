"""Exact search for all pairs of 64-bit fingerprints within a Hamming distance, using vantage-point trees.

A routing tree partitions the fingerprints into shards. Each fingerprint belongs to one shard and is sent as a query to
other shards whose boundary is within the search radius. Each shard then builds and searches a local tree. For uniformly
distributed bits at distance 2, a search follows about 1.37 of a node's two branches, so it costs O(n^0.45) for n rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipehouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
    split_by_budget,
)
from swipehouse.llm.tasks import Columns, map_batches, map_shards
from swipehouse.operators.hot_keys import get_shuffle_partition_count

SHARD_ROWS = 250_000

# Maximum sample size for choosing shard boundaries. Boundaries affect which shard finds a pair, never the result.
_MAX_SAMPLE = 2_000_000
_SAMPLE_PER_SHARD = 32
_MIN_SHARD_ROWS = 2_000
_LEAF_ROWS = 8
_QUERIES_PER_BATCH = 2_048
_COMPARISONS_PER_BATCH = 1 << 20


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right).astype(np.int16)


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree. Node ``n`` routes points within its radius to ``2n``, and the rest to ``2n + 1``."""

    depth: int
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, leaves: float) -> VantageTree:
        """Build a tree with at least ``leaves`` leaves, splitting ``points`` as evenly as integer distances allow."""
        depth = math.ceil(math.log2(max(leaves, 1)))
        vantages = np.zeros(1 << depth, np.uint64)
        radii = np.zeros(1 << depth, np.int16)
        points, nodes = points[np.argsort(mix64(points))], np.ones(
            len(points), np.int64
        )
        for _ in range(depth):
            vantages[nodes] = points
            distances = _hamming_distance(points, vantages[nodes])
            sorted_keys = np.sort(nodes << 8 | distances)
            offsets = run_offsets(sorted_keys >> 8)
            midpoints = (offsets[:-1] + offsets[1:]) // 2
            medians = sorted_keys[midpoints]
            lower = np.searchsorted(sorted_keys, medians)
            upper = np.searchsorted(sorted_keys, medians, side="right")
            radii[medians >> 8] = (medians & 0xFF) - (
                midpoints - lower < upper - midpoints
            )
            nodes = 2 * nodes + (distances > radii[nodes])
            # A node's last point becomes its vantage point. Rotate the order so a child does not reuse its parent's.
            shift = len(points) * 5 // 13
            points = np.roll(points, shift)
            nodes = np.roll(nodes, shift)
        return cls(depth, vantages, radii)

    def reach(
        self, points: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, leaf) pairs that may hold a match within ``max_distance``, by the triangle inequality."""
        indices = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            signed_distances = (
                _hamming_distance(points[indices], self.vantages[nodes])
                - self.radii[nodes]
            )
            branches = np.flatnonzero(
                np.column_stack(
                    [signed_distances <= max_distance, signed_distances > -max_distance]
                )
            )
            indices = indices[branches >> 1]
            nodes = 2 * nodes[branches >> 1] + (branches & 1)
        return indices, nodes - (1 << self.depth)

    def home(self, points: np.ndarray) -> np.ndarray:
        return self.reach(points, 0)[1]


def _search_shard(
    local_points: np.ndarray, remote_queries: Iterable[np.ndarray], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield fingerprint pairs within ``max_distance``: each local pair once, then each remote query's local matches."""
    tree = VantageTree.grow(local_points, len(local_points) / _LEAF_ROWS)
    leaf_ids = tree.home(local_points)
    leaf_sizes = np.bincount(leaf_ids, minlength=1 << tree.depth)
    starts = lengths_to_offsets(leaf_sizes)
    points_by_leaf = local_points[np.argsort(leaf_ids)]

    def find_neighbours(queries: np.ndarray) -> Iterator[np.ndarray]:
        for batch in np.split(
            queries, range(_QUERIES_PER_BATCH, len(queries), _QUERIES_PER_BATCH)
        ):
            query_ids, leaves = tree.reach(batch, max_distance)
            for chunk in split_by_budget(leaf_sizes[leaves], _COMPARISONS_PER_BATCH):
                counts = leaf_sizes[leaves[chunk]]
                left = np.repeat(batch[query_ids[chunk]], counts)
                right = points_by_leaf[concat_ranges(starts[leaves[chunk]], counts)]
                is_match = _hamming_distance(left, right) <= max_distance
                yield np.column_stack([left[is_match], right[is_match]])

    yield from (
        pairs[pairs[:, 0] < pairs[:, 1]] for pairs in find_neighbours(local_points)
    )
    for queries in remote_queries:
        yield from find_neighbours(queries)


def _get_fingerprints(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return one ``(fingerprint, other)`` row for each pair that differs in at most ``max_distance`` bits.

    ``fingerprints`` must hold distinct ``fingerprint`` values and should be cheap to scan. Because they are distinct,
    each has at most 2,080 neighbours within distance 2, no matter how often a text is duplicated.
    """
    fingerprints = fingerprints.select("fingerprint")
    row_count = fingerprints.count()
    num_shards = max(
        1,
        row_count / shard_rows,
        min(
            get_shuffle_partition_count(fingerprints.sparkSession),
            row_count / _MIN_SHARD_ROWS,
        ),
    )
    stride = math.ceil(
        max(row_count, 1) / min(num_shards * _SAMPLE_PER_SHARD, _MAX_SAMPLE)
    )
    sample = fingerprints.where(
        F.pmod(F.xxhash64("fingerprint"), F.lit(stride)) == 0
    ).toArrow()
    router = VantageTree.grow(_get_fingerprints(sample), num_shards)

    def route_batch(batch: pa.RecordBatch) -> Columns:
        points = _get_fingerprints(batch)
        indices, candidate_shards = router.reach(points, max_distance)
        primary_shards = router.home(points)[indices]
        # Either point of a pair would be routed to the other's shard, so querying in one direction is enough.
        should_send = candidate_shards >= primary_shards
        return {
            "shard": candidate_shards[should_send],
            "fingerprint": points[indices[should_send]].view(np.int64),
            "visitor": (candidate_shards > primary_shards)[should_send],
        }

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Columns:
        local_points, remote_queries = [], []
        for batch in batches:
            points = _get_fingerprints(batch)
            is_remote = batch["visitor"].to_numpy(zero_copy_only=False)
            local_points.append(points[~is_remote])
            remote_queries.append(points[is_remote])
        pairs = np.vstack(
            list(
                _search_shard(
                    np.concatenate(local_points), remote_queries, max_distance
                )
            )
        ).view(np.int64)
        return {"fingerprint": pairs[:, 0], "other": pairs[:, 1]}

    routed = map_batches(
        fingerprints, route_batch, "shard long, fingerprint long, visitor boolean"
    )
    return map_shards(routed, search_shard, "fingerprint long, other long")
