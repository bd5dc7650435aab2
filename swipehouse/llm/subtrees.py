"""Prune and weight the nodes of a suffix tree, using a single shuffle that co-locates each subtree.

The *trunk* is the root plus the few nodes large enough to fill a shard on their own. Every other node is assigned, with
its successors (next words), to the shard of its highest non-trunk ancestor. The trunk's successors are distributed
evenly across shards, and Spark aggregates their terms of the same divergence test beforehand.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipehouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    stable_argsort,
)
from swipehouse.llm.contexts import ROOT, extend_contexts, assign_shards, successor_keys
from swipehouse.llm.tasks import (
    Columns,
    materialize_in_waves,
    cogroup_by_key,
    map_batches,
    to_structured_array,
)

_NODE_DTYPE = np.dtype([("node", "<u8"), ("parent", "<u8"), ("total", "<i8")])
_WEIGHT_SCHEMA = (
    "key long, support long, n_known double, log_count double, lift double, parent long"
)

# Computes one term per successor from its node's index and its counts at that node and the node's ancestors.
Term = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GrowthCriteria:
    """Thresholds for retaining a context, independent of corpus size.

    ``min_divergence`` is in nats per token, and ``min_evidence`` in nats over all of a context's tokens.
    """

    max_depth: int = 3
    min_count: int = 8
    min_divergence: float = 0.01
    min_evidence: float = 3.0


class Successors(NamedTuple):
    """Next-word counts by context. Array rows hold the context, then each ancestor, padded with the root."""

    words: np.ndarray
    nodes: np.ndarray
    counts: np.ndarray

    def where(self, mask: np.ndarray) -> Successors:
        return Successors(*(values.compress(mask, axis=-1) for values in self))


@dataclass(frozen=True)
class _Nodes:
    """A set of nodes that includes all their ancestors. ``parents`` holds indices into ``keys``."""

    keys: pd.Index
    parents: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, records: np.ndarray) -> _Nodes:
        keys = pd.Index(records["node"].copy())
        return cls(
            keys, keys.get_indexer(records["parent"].copy()), records["total"].copy()
        )

    def escapes(
        self, sum_by_node: Callable[..., np.ndarray], criteria: GrowthCriteria
    ) -> np.ndarray:
        """Return each node's escape probability: the mass it passes to its parent, which is 1 unless it is retained.

        Retention is tested with the leave-one-out Kullback-Leibler divergence from the parent. Without leave-one-out,
        every sparse context would appear to diverge. ``sum_by_node`` aggregates the given terms per node.
        """
        repeated_tokens, repeated_words = sum_by_node(
            lambda _, counts: counts[0], lambda indices, _: np.ones(len(indices))
        )
        totals = np.maximum(self.totals, 2)
        singletons = self.totals - repeated_tokens
        distinct_words = np.maximum(singletons + repeated_words, 1)
        scale = (totals[self.parents] - 1) / distinct_words
        (gain,) = sum_by_node(
            lambda indices, counts: counts[0]
            * np.log1p((counts[0] - 2) / (counts[1] - 1) * scale[indices])
        )
        cost = repeated_tokens * np.log(
            (totals - 1) / distinct_words
        ) + singletons * np.log((totals - 1) / np.maximum(distinct_words - 1, 1))
        diverges = gain - cost >= np.maximum(
            totals * criteria.min_divergence, criteria.min_evidence
        )
        return np.where(
            diverges & (repeated_tokens > 0) & (totals >= criteria.min_count),
            distinct_words / totals,
            1.0,
        )

    def sums(
        self, node_indices: np.ndarray, counts: np.ndarray, *terms: Term
    ) -> np.ndarray:
        return np.array(
            [
                np.bincount(node_indices, term(node_indices, counts), len(self.keys))
                for term in terms
            ],
            np.float64,
        )

    def lifts(
        self,
        node_indices: np.ndarray,
        counts: np.ndarray,
        escapes: np.ndarray,
        root_total: int,
    ) -> np.ndarray:
        """Return the log10 ratio of each successor's probability at its node to its escape-only probability."""
        ancestors = [node_indices]
        inverse_totals = (escapes < 1) / np.maximum(self.totals, 1)
        while len(ancestors) < len(counts) - 1:
            ancestors.append(self.parents[ancestors[-1]])
        probability = backoff_probability = (counts[-1] + 1) / root_total
        for step in reversed(range(len(ancestors))):
            backoff_probability = escapes[ancestors[step]] * probability
            probability = (
                backoff_probability
                + (counts[step] - 1) * inverse_totals[ancestors[step]]
            )
        return np.log10(probability / backoff_probability)


def _column_to_numpy(
    packets: pa.Table, name: str, dtype: np.dtype | type
) -> np.ndarray:
    return flatten_bytes(packets[name].combine_chunks())[1].view(dtype)


@dataclass(frozen=True)
class SubtreePartitioner:
    """Partitions a tree with the given ``trunk``. ``shards`` is a multiple of four so each shard falls in one wave."""

    trunk: pd.Index
    shards: int
    waves: int
    growth: GrowthCriteria

    @property
    def _count_names(self) -> list[str]:
        return [f"count_{step}" for step in range(self.growth.max_depth + 1)]

    @property
    def packet_schema(self) -> str:
        binary_fields = ", ".join(
            f"{name} binary"
            for name in ("contexts", "node", "word", *self._count_names)
        )
        return f"shard int, vocabulary long, {binary_fields}, wave int, in_trunk int"

    def _cells(self, ancestors: np.ndarray, row_keys: np.ndarray) -> np.ndarray:
        """Return each row's bucket ID: ``2 * shard``, plus 1 if its node is in the trunk."""
        non_trunk_masks = [
            self.trunk.get_indexer(nodes) < 0 for nodes in ancestors[:-1]
        ]
        shard_keys = row_keys
        for nodes, is_non_trunk in zip(ancestors[:-1], non_trunk_masks, strict=True):
            shard_keys = np.where(is_non_trunk, nodes, shard_keys)
        return (
            2 * assign_shards(shard_keys, self.shards).astype(np.int32)
            + ~non_trunk_masks[0]
        )

    def packets(self, successors: Successors, contexts: Successors) -> Columns:
        """Pack successors and contexts into one row per shard and trunk flag.

        Each context is passed as its newest word following its earlier words, which has the same count.
        """
        ancestors = extend_contexts(contexts.nodes, contexts.words)
        is_unigram = contexts.nodes[0] == ROOT
        parents = np.where(is_unigram, ROOT, ancestors[1])
        nodes = to_structured_array(
            _NODE_DTYPE, node=ancestors[0], parent=parents, total=contexts.counts[0]
        )
        node_buckets = self._cells(ancestors, ancestors[0])
        word_buckets = self._cells(
            successors.nodes, successor_keys(successors.nodes[0], successors.words)
        )
        buckets = np.flatnonzero(
            np.bincount(np.concatenate([node_buckets, word_buckets]))
        ).astype(np.int32)

        def pack_columns(row_buckets: np.ndarray, **columns: np.ndarray) -> Columns:
            order = stable_argsort(row_buckets)
            offsets = lengths_to_offsets(
                np.bincount(row_buckets, minlength=2 * self.shards)[buckets]
            )
            return {
                name: to_binary_array(
                    offsets * values.itemsize, values.take(order).view(np.uint8)
                )
                for name, values in columns.items()
            }

        counts = dict(zip(self._count_names, successors.counts, strict=True))
        return {
            "shard": buckets // 2,
            "vocabulary": np.bincount(
                node_buckets[is_unigram], minlength=2 * self.shards
            )[buckets],
            **pack_columns(node_buckets, contexts=nodes),
            **pack_columns(
                word_buckets, node=successors.nodes[0], word=successors.words, **counts
            ),
            "wave": buckets // (self.shards // 2) % self.waves,
            "in_trunk": buckets % 2,
        }

    def _next_words(
        self, packets: pa.Table, nodes: _Nodes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the words, node indices and counts of the successors of ``nodes``."""
        node_indices = nodes.keys.get_indexer(
            _column_to_numpy(packets, "node", np.uint64)
        )
        matched = np.flatnonzero(node_indices >= 0)
        counts = np.array(
            [
                _column_to_numpy(packets, name, np.int64)[matched]
                for name in self._count_names
            ]
        )
        return (
            _column_to_numpy(packets, "word", np.uint64)[matched],
            node_indices[matched],
            counts,
        )

    def _tested_trunk(
        self, packets_df: DataFrame, token_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collect the trunk nodes and their escape probabilities. Each depth has fewer trunk nodes than shards."""
        packets_df = packets_df.where("in_trunk = 1")
        trunk_contexts = (
            packets_df.select("contexts").where(F.length("contexts") > 0).toArrow()
        )
        records = np.concatenate(
            [
                np.array([(ROOT, ROOT, token_count)], _NODE_DTYPE),
                _column_to_numpy(trunk_contexts, "contexts", _NODE_DTYPE),
            ]
        )
        nodes = _Nodes.of(records)

        def sum_by_node(*terms: Term) -> np.ndarray:
            def compute_partial_sums(batch: pa.RecordBatch) -> Columns:
                sums = nodes.sums(
                    *self._next_words(pa.table(batch), nodes)[1:], *terms
                ).ravel()
                return {"place": np.flatnonzero(sums), "term": sums[sums != 0]}

            totals = np.zeros((len(terms), len(records)))
            if trunk_contexts.num_rows:
                partial_sums_df = map_batches(
                    packets_df, compute_partial_sums, "place long, term double"
                )
                flat_indices, sums = (
                    partial_sums_df.groupBy("place").sum("term").toArrow().columns
                )
                totals.put(flat_indices.to_numpy(), sums.to_numpy())
            return totals

        return records, nodes.escapes(sum_by_node, self.growth)

    def weights(
        self, packets_df: DataFrame, token_count: int, root_total: int, path: str
    ) -> DataFrame:
        """Write the weight table: a log count for each word, and a ``lift`` for each successor of a retained node.

        A retained node's own row holds its ``parent``, and its log escape probability as ``lift``. A word and its
        unigram node occur equally often in a text, so they share one row.
        """
        trunk_records, trunk_escapes = self._tested_trunk(packets_df, token_count)

        def compute_shard_weights(contexts: pa.Table, successors: pa.Table) -> Columns:
            records = _column_to_numpy(contexts, "contexts", _NODE_DTYPE)
            nodes = _Nodes.of(
                np.concatenate(
                    [
                        trunk_records,
                        records[self.trunk.get_indexer(records["node"].copy()) < 0],
                    ]
                )
            )
            words, node_indices, counts = self._next_words(successors, nodes)
            escapes = nodes.escapes(
                lambda *terms: nodes.sums(node_indices, counts, *terms), self.growth
            )
            escapes[: len(trunk_records)] = trunk_escapes
            retained = np.flatnonzero(escapes[node_indices] < 1)
            keys = successor_keys(
                nodes.keys.to_numpy()[node_indices[retained]], words[retained]
            )
            lifts = nodes.lifts(
                node_indices[retained],
                counts.take(retained, axis=1),
                escapes,
                root_total,
            )
            record_escapes = escapes[nodes.keys.get_indexer(records["node"].copy())]
            output_mask = (record_escapes < 1) | (records["parent"] == ROOT)
            records, record_escapes, is_unigram = (
                records[output_mask],
                record_escapes[output_mask],
                records["parent"][output_mask] == ROOT,
            )
            padding = (0, len(retained))
            parents = np.pad(records["parent"], padding).view(np.int64)
            return {
                "key": np.concatenate([records["node"], keys]).view(np.int64),
                "support": np.concatenate([records["total"], counts[0][retained]]),
                "n_known": np.pad(is_unigram.astype(np.float64), padding),
                "log_count": np.pad(
                    is_unigram * np.log10(records["total"] + 1), padding
                ),
                "lift": np.concatenate([np.log10(record_escapes), lifts]),
                "parent": pa.array(parents, mask=~np.pad(record_escapes < 1, padding)),
            }

        def build_wave_weights(wave: int) -> DataFrame:
            wave_df = packets_df.where(F.col("wave") == wave)
            successors_df = wave_df.select("shard", "node", "word", *self._count_names)
            return cogroup_by_key(
                wave_df.select("shard", "contexts"),
                successors_df,
                ["shard"],
                compute_shard_weights,
                _WEIGHT_SCHEMA,
            )

        return materialize_in_waves(
            packets_df.sparkSession, build_wave_weights, self.waves, path
        )
