"""A sharded join between each text's keys and a weight table that is too large to broadcast.

A text's log probability under a smoothed language model is a sum of one weight per n-gram, so scoring is this join
followed by a sum. A bounded number of the most frequent keys are broadcast and joined map-side, which removes hot keys.
The remaining keys are sent to their shards, and each shard is replicated enough times to keep its tasks small.
Requests and partial sums are batched into packets, so the row count scales with batches rather than texts times shards.
A large corpus is processed in *waves*, each covering part of the key space, so not all requests are on disk at once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipehouse.llm.arrays import fast_mod, run_offsets, stable_argsort
from swipehouse.llm.documents import row_key
from swipehouse.llm.lookups import (
    RESPONSE_SCHEMA,
    REQUEST_SCHEMA,
    ROW_BYTES,
    ShardedLookup,
    LookupRequests,
)
from swipehouse.llm.tasks import Columns, cogroup_by_key
from swipehouse.llm.token_blocks import TokenBlocks
from swipehouse.llm.waves import Wave, get_wave_count
from swipehouse.llm.words import Tokens
from swipehouse.scratch import materialize

_BATCH_TOKENS = 1 << 18


@dataclass(frozen=True)
class JoinSizes:
    """Join sizing: the maximum number of broadcast keys, the keys per shard, and the text bytes per shard replica."""

    broadcast_keys: int = 1 << 20
    shard_keys: int = 1 << 18
    cell_text_bytes: int = 32 << 20


class Features(NamedTuple):
    """A batch's join keys, the text index of each key, and the per-text terms that need no lookup."""

    keys: np.ndarray
    text_numbers: np.ndarray
    own_terms: dict[str, np.ndarray]


@dataclass(frozen=True)
class _Weights:
    keys: pd.Index
    names: Sequence[str]
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, weight_cols: Sequence[str]) -> _Weights:
        """Store each key's weights contiguously, with a trailing row of zeros for missing keys (index -1)."""
        values = np.column_stack(
            [np.append(table[name].to_numpy(), 0) for name in weight_cols]
        )
        return cls(pd.Index(table["key"].to_numpy()), weight_cols, values)

    def at(self, rows: np.ndarray) -> dict[str, np.ndarray]:
        return dict(zip(self.names, self.values.take(rows, axis=0).T, strict=True))


@dataclass(frozen=True)
class _CommonWeights:
    """Weights bucketed by their key's low bits, which resolves most lookups faster than searching the large index."""

    weights: _Weights
    first_rows: np.ndarray
    shares_bits: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, weight_cols: Sequence[str]) -> _CommonWeights:
        # Sort the most frequent keys first, so they take priority in bucket collisions and stay in the CPU cache.
        weights = _Weights.of(table.sort_by([("support", "descending")]), weight_cols)
        first_rows = np.full(4 << len(table).bit_length(), -1, np.int32)
        has_collision = np.zeros(len(table) + 1, bool)
        low_bits = weights.keys.to_numpy() & len(first_rows) - 1
        buckets, rows, counts = np.unique(
            low_bits, return_index=True, return_counts=True
        )
        first_rows[buckets], has_collision[rows] = rows, counts > 1
        return cls(weights, first_rows, has_collision)

    def rows_of(self, keys: np.ndarray) -> np.ndarray:
        rows = self.first_rows.take(keys & len(self.first_rows) - 1).astype(np.int64)
        if self.weights.keys.empty:
            return rows
        is_mismatch = self.weights.keys.to_numpy()[rows] != keys
        collisions = np.flatnonzero(is_mismatch & self.shares_bits[rows])
        rows |= -is_mismatch.view(np.int8)
        rows[collisions] = self.weights.keys.get_indexer(keys[collisions])
        return rows


def _find_broadcast_threshold(
    weight_table: DataFrame, max_broadcast_keys: int
) -> tuple[int, int]:
    """Return the minimum support for a key to be broadcast (at least 2), and the number of keys below it."""
    histogram = dict(weight_table.groupBy(F.length(F.bin("support"))).count().collect())
    min_bits = next(
        cutoff
        for cutoff in range(2, 64)
        if sum(count for bits, count in histogram.items() if bits >= cutoff)
        <= max_broadcast_keys
    )
    return 1 << min_bits - 1, sum(
        count for bits, count in histogram.items() if bits < min_bits
    )


def sum_feature_weights(
    documents: DataFrame,
    weight_table: DataFrame,
    extract_features: Callable[[Tokens, Wave], Features],
    output_cols: Sequence[str],
    sizes: JoinSizes = JoinSizes(),
) -> DataFrame:
    """Replace each row's ``text`` with ``output_cols``, each the sum of the per-text terms and the keys' weights.

    ``weight_table`` has one row per ``key``, with its ``support`` (occurrence count) and weights for a subset of
    ``output_cols``. Missing keys have zero weight. ``extract_features`` returns a batch's keys for one wave, along with
    its per-text terms.
    """
    passthrough_cols = [name for name in documents.columns if name != "text"]
    with TokenBlocks.stored(
        documents.select(*row_key(documents), *passthrough_cols, "text")
    ) as token_blocks:
        return _compute_weight_totals(
            token_blocks, weight_table, extract_features, output_cols, sizes
        ).select(*passthrough_cols, *output_cols)


def _compute_weight_totals(
    token_blocks: TokenBlocks,
    weight_table: DataFrame,
    extract_features: Callable[[Tokens, Wave], Features],
    output_cols: Sequence[str],
    sizes: JoinSizes,
) -> DataFrame:
    spark = weight_table.sparkSession
    weight_cols = [name for name in output_cols if name in weight_table.columns]
    lookup = ShardedLookup(np.dtype("<i8"), output_cols, weight_cols)
    text_bytes = max(1, token_blocks.text_bytes + ROW_BYTES * token_blocks.text_count)
    min_support, num_sharded_keys = _find_broadcast_threshold(
        weight_table, sizes.broadcast_keys
    )
    num_waves = get_wave_count(text_bytes / sizes.cell_text_bytes)
    num_shards = max(1, math.ceil(num_sharded_keys / num_waves / sizes.shard_keys))
    num_replicas = math.ceil(
        text_bytes / num_waves / sizes.cell_text_bytes / num_shards
    )

    def build_requests(
        wave: int,
        broadcast_weights: Broadcast[_CommonWeights],
        tokens: Tokens,
        batch: pa.RecordBatch,
    ) -> Iterator[Columns]:
        keys, text_ids, text_terms = extract_features(tokens, Wave(wave, num_waves))
        weight_rows = broadcast_weights.value.rows_of(keys := keys.view(np.int64))
        run_starts = run_offsets(text_ids)[:-1]
        partial_sums = {
            name: np.bincount(
                text_ids[run_starts], np.add.reduceat(terms, run_starts), len(batch)
            )
            for name, terms in broadcast_weights.value.weights.at(weight_rows).items()
        }
        if wave == 0:
            partial_sums |= {
                name: partial_sums.get(name, 0) + terms
                for name, terms in text_terms.items()
            }
        unmatched = np.flatnonzero(weight_rows < 0)
        keys, text_ids = keys[unmatched], text_ids[unmatched]
        replica_ids = (
            fast_mod(keys, num_shards) * num_replicas
            + ((batch["digest"].to_numpy() >> 32) % num_replicas)[text_ids]
        )
        order = stable_argsort(replica_ids * len(batch) + text_ids)
        return lookup.packets(
            batch,
            LookupRequests(
                replica_ids[order], keys[order], text_ids[order], partial_sums
            ),
            num_shards * num_replicas,
        )

    def handle_requests(requests: pa.Table, shard: pa.Table) -> Columns:
        (requests,), weights = requests.combine_chunks().to_batches(), _Weights.of(
            shard, weight_cols
        )
        return lookup.answer(
            requests, lambda keys: weights.at(weights.keys.get_indexer(keys))
        )

    def join_wave(wave: int) -> DataFrame:
        wave_weights = weight_table.where(Wave(wave, num_waves).holds("key"))
        is_common = F.col("support") >= min_support
        common_weights = (
            wave_weights.where(is_common)
            .select("key", "support", *weight_cols)
            .toArrow()
        )
        broadcast_weights = spark.sparkContext.broadcast(
            _CommonWeights.of(common_weights, weight_cols)
        )
        requests = token_blocks.map(
            partial(build_requests, wave, broadcast_weights),
            REQUEST_SCHEMA,
            _BATCH_TOKENS,
        )
        first_replica = F.pmod("key", F.lit(num_shards)).cast("int") * num_replicas
        replica_ids = (
            F.explode(F.sequence(first_replica, first_replica + (num_replicas - 1)))
            if num_replicas > 1
            else first_replica
        )
        sharded_weights = wave_weights.where(~is_common).select(
            replica_ids.alias("shard"), "key", *weight_cols
        )
        return cogroup_by_key(
            requests, sharded_weights, ["shard"], handle_requests, RESPONSE_SCHEMA
        )

    return lookup.totals(materialize(token_blocks.rows()), join_wave, num_waves)
