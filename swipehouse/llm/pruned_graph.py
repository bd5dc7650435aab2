"""Approximate nearest-neighbour graph for one shard of vectors (Subramanya et al., 2019), with batched beam search.

Points are unit vectors, so similarity is the inner product. Rows of node ids are padded with -1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from swipehouse.llm.arrays import rank_in_run

_EXPANDED_PER_STEP = 4
_BLOCK_ROWS = 256
_INSERTION_BATCHES = 8
# A beam entry packs the distance, node id and expanded flag into one integer, so a single sort orders the beam.
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters.

    Each node keeps up to ``degree`` edges. A candidate is pruned if a selected neighbour is ``relaxation`` times closer
    to it than the node is.
    """

    degree: int = 32
    build_beam: int = 48
    relaxation: float = 1.2


def _block_slices(count: int) -> list[slice]:
    return [slice(start, start + _BLOCK_ROWS) for start in range(0, count, _BLOCK_ROWS)]


def _deduplicate_nodes(nodes: np.ndarray) -> np.ndarray:
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = -1
    return nodes


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _sample_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Select nodes by farthest-point sampling, so that every separate cluster gets an entry point."""
    selected = [int(np.argmax(points @ points.mean(axis=0)))]
    max_similarity = np.full(len(points), -np.inf)
    while len(selected) < count:
        max_similarity = np.maximum(max_similarity, points @ points[selected[-1]])
        selected.append(int(np.argmin(max_similarity)))
    return np.array(selected, np.int32)


@dataclass(frozen=True)
class PrunedGraph:
    """A directed graph. Each node's last edge points to the next node and is never pruned, keeping all nodes reachable."""

    points: np.ndarray
    edges: np.ndarray
    entrances: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, config: GraphConfig) -> PrunedGraph:
        """Build the graph from random edges in two passes: first with strict pruning, then with relaxed pruning."""
        n_points = len(points)
        rng = np.random.default_rng(0)
        edges = np.column_stack(
            [
                rng.integers(n_points, size=(n_points, config.degree)),
                np.roll(np.arange(n_points), -1),
            ]
        )
        graph = cls(
            points,
            edges.astype(np.int32),
            _sample_farthest_points(points, n_points // (2 * config.degree)),
        )
        for relaxation in (1.0, config.relaxation):
            for nodes in np.array_split(
                rng.permutation(n_points), min(_INSERTION_BATCHES, n_points)
            ):
                for block in (nodes[rows] for rows in _block_slices(len(nodes))):
                    _, expanded = graph._walk(points[block], config.build_beam)
                    graph._prune(block, expanded, relaxation)
                graph._link_back(nodes, relaxation)
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the ``beam_width`` nearest nodes found by beam search for each query. Query norms must be at most 1."""
        return np.vstack(
            [
                self._walk(queries[rows], beam_width)[0]
                for rows in _block_slices(len(queries))
            ]
        )

    def _walk(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each beam's nearest unexpanded nodes until none remain. Return the beams and all expanded nodes."""
        n_queries = len(queries)
        unvisited = np.ones((n_queries, len(self.points) + 1), bool)
        unvisited[:, -1] = False
        beams = np.full((n_queries, beam_width), _EMPTY_ENTRY)
        frontier = np.tile(self.entrances, (n_queries, 1))
        history = []
        while True:
            frontier = _deduplicate_nodes(frontier)
            rows, columns = np.nonzero(np.take_along_axis(unvisited, frontier, axis=1))
            nodes = frontier[rows, columns]
            unvisited[rows, nodes] = False
            distances = 2 - np.einsum(
                "ij,ij->i", self.points.take(nodes, axis=0), queries.take(rows, axis=0)
            )
            entries = np.full(frontier.shape, _EMPTY_ENTRY)
            entries[rows, columns] = (
                distances.view(np.int32).astype(np.int64) << 32 | nodes << 1
            )
            beams = np.sort(np.hstack([beams, entries]), axis=1)[:, :beam_width]

            unexpanded = beams & 1 == 0
            ranks = np.cumsum(unexpanded, axis=1, dtype=np.int32)
            rows, columns = np.nonzero(unexpanded & (ranks <= _EXPANDED_PER_STEP))
            if not len(rows):
                return _decode_node_ids(beams), np.hstack(history)
            beams[rows, columns] |= 1
            history.append(
                expanded := np.full((n_queries, _EXPANDED_PER_STEP), -1, np.int32)
            )
            expanded[rows, ranks[rows, columns] - 1] = _decode_node_ids(
                beams[rows, columns]
            )
            frontier = np.where(
                expanded[:, :, None] < 0, -1, self.edges[expanded]
            ).reshape(n_queries, -1)

    def _prune(
        self, nodes: np.ndarray, new_candidates: np.ndarray, relaxation: float
    ) -> None:
        """Reselect each node's edges, nearest first, from its current neighbours and ``new_candidates``."""
        candidates = _deduplicate_nodes(
            np.hstack([self.edges[nodes, :-1], new_candidates])
        )
        sq_distances = 2 - 2 * np.einsum(
            "icj,ij->ic", self.points[candidates], self.points[nodes]
        )
        sq_distances[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
        order = np.argsort(sq_distances, axis=1)[
            :, : max(1, np.isfinite(sq_distances).sum(axis=1).max())
        ]
        candidates = np.take_along_axis(candidates, order, 1)
        sq_distances = np.take_along_axis(sq_distances, order, 1)
        vectors = self.points[candidates]
        occludes = (
            vectors @ vectors.transpose(0, 2, 1).copy()
            >= (1 - sq_distances / (2 * relaxation**2))[:, None, :]
        )
        rows = np.arange(len(nodes))
        eligible = np.isfinite(sq_distances)
        for slot in range(self.edges.shape[1] - 1):
            nearest = eligible.argmax(axis=1)
            self.edges[nodes, slot] = np.where(
                eligible[rows, nearest], candidates[rows, nearest], -1
            )
            eligible &= ~occludes[rows, nearest]
            eligible[rows, nearest] = False

    def _link_back(self, nodes: np.ndarray, relaxation: float) -> None:
        """Add reverse edges to ``nodes``, subject to pruning. Neighbours with high in-degree take several rounds."""
        degree = self.edges.shape[1] - 1
        rows, columns = np.nonzero(self.edges[nodes, :-1] >= 0)
        order = np.argsort(targets := self.edges[nodes[rows], columns], kind="stable")
        sources = nodes[rows][order]
        targets = targets[order]
        round_ids, slots = np.divmod(rank_in_run(targets), degree)
        for round_id in range(round_ids.max(initial=-1) + 1):
            unique_targets, target_indices = np.unique_inverse(
                targets[round_ids == round_id]
            )
            candidates = np.full(
                (len(unique_targets), slots[round_ids == round_id].max() + 1),
                -1,
                np.int32,
            )
            candidates[target_indices, slots[round_ids == round_id]] = sources[
                round_ids == round_id
            ]
            for block in _block_slices(len(unique_targets)):
                self._prune(unique_targets[block], candidates[block], relaxation)
