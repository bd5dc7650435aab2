"""A probabilistic suffix tree over words (Ron, Singer and Tishby, 1996), trained on a whole corpus.

A node is a context of preceding words, identified by its hash; its parent is the context without its oldest word. Every
context that meets a fixed minimum count is a candidate. Contexts and successors grow with the corpus and stay sharded.

The root uses add-one smoothing, ``(c + 1) / (N + V + 1)``. Every other node discounts each count by one and redistributes
that mass by its parent's distribution. A context is retained if it predicts its successors better than its parent does.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipehouse.llm.arrays import run_offsets, mix64, stable_argsort
from swipehouse.llm.contexts import (
    ROOT,
    context_keys,
    extend_contexts,
    assign_shards,
    successor_keys,
)
from swipehouse.llm.key_filter import BloomFilter
from swipehouse.llm.record_sums import groups, read_shard_records, sum_by_key
from swipehouse.llm.subtrees import GrowthCriteria, SubtreePartitioner, Successors
from swipehouse.llm.tasks import (
    PACKET_SCHEMA,
    SMALL_BATCHES,
    Columns,
    materialize_and_cleanup,
    materialize_in_waves,
    map_shards,
    pack_sorted_records,
)
from swipehouse.llm.token_blocks import TokenBlocks
from swipehouse.llm.waves import Wave, get_wave_count
from swipehouse.llm.weight_join import Features, JoinSizes, sum_feature_weights
from swipehouse.llm.words import EOS_TOKEN, Tokens, extend_key
from swipehouse.operators.hot_keys import get_shuffle_partition_count
from swipehouse.scratch import new_scratch_folder, scope
from swipehouse.session import session_settings, create_small_df

SHARD_TOKENS = 1 << 20

_COUNTING_BATCH_TOKENS = 1 << 19
_SHARD_BUCKETS = 1 << 19
# Context counts take about half as much space as successor counts.
_MAX_CONTEXT_WAVES = 2
_CONTEXT_DTYPE = np.dtype([("node", "<u8"), ("count", "<i8")])


def _path_keys(records: np.ndarray) -> np.ndarray:
    return extend_key(mix64(sum(records["path"].T)), records["word"])


def _find_frequent_at_depths(
    corpus: TokenBlocks,
    depths: range,
    parents_df: DataFrame | None,
    criteria: GrowthCriteria,
    num_shards: int,
    wave: Wave = Wave(),
) -> DataFrame:
    """Find the frequent contexts at ``depths``, using a separate set of ``num_shards`` shards for each depth.

    ``parents_df`` holds the frequent contexts one word shorter than the first depth, or is None to start at the root.
    """
    parent_filter = (
        None if parents_df is None else BloomFilter.broadcast(parents_df.select("node"))
    )

    def pack_counts(depth: int, nodes: np.ndarray, counts: np.ndarray | int) -> Columns:
        records = np.empty(len(nodes), _CONTEXT_DTYPE)
        records["node"], records["count"] = nodes, counts
        return pack_sorted_records(
            assign_shards(nodes, num_shards) + depth * num_shards, records
        )

    def count_batch(tokens: Tokens, _: pa.RecordBatch) -> Iterator[Columns]:
        positions = wave.places(tokens.hashes)
        if parent_filter is not None:
            maybe_frequent = parent_filter.value.may_hold(
                context_keys(tokens, depths.start - 1, np.arange(len(tokens.hashes)))[
                    -1
                ]
            )
            positions = positions.compress(
                (
                    maybe_frequent
                    & (np.roll(maybe_frequent, 1) | (tokens.hashes == EOS_TOKEN))
                )[positions]
            )
        elif wave.number == 0:
            yield pack_counts(0, np.array([ROOT], np.uint64), len(tokens.hashes))
        keys = context_keys(tokens, depths.stop - 1, positions)
        for depth in depths:
            yield pack_counts(depth, *np.unique(keys[depth - 1], return_counts=True))

    def filter_frequent(batches: Iterator[pa.RecordBatch]) -> Columns:
        first_batch = next(batches)
        min_count = max(2, criteria.min_count)
        records = read_shard_records(
            chain([first_batch], batches), _CONTEXT_DTYPE, itemgetter("node")
        )
        # Prefilter by hash bucket: most contexts are rare, and a bucket's total is an upper bound on each count in it.
        buckets = (records["node"] >> 32 & _SHARD_BUCKETS - 1).view(np.int64)
        maybe_frequent = (np.bincount(buckets, records["count"]) >= min_count)[
            buckets
        ] | (buckets == ROOT)
        sums = sum_by_key(
            records.take(np.flatnonzero(maybe_frequent)), itemgetter("node")
        )
        frequent = sums[(sums["count"] >= min_count) | (sums["node"] == ROOT)]
        depth = np.full(
            len(frequent), first_batch["shard"][0].as_py() // num_shards, np.int16
        )
        return {
            "node": frequent["node"].astype(np.int64),
            "depth": depth,
            "total": frequent["count"].copy(),
        }

    partial_counts_df = corpus.map(count_batch, PACKET_SCHEMA, _COUNTING_BATCH_TOKENS)
    return map_shards(
        partial_counts_df, filter_frequent, "node long, depth short, total long"
    )


def _find_frequent_contexts(
    corpus: TokenBlocks, criteria: GrowthCriteria, estimated_tasks: float
) -> DataFrame:
    """Return ``(node, depth, total)`` for the root and every context that occurs at least ``min_count`` times.

    Dropping a context's oldest or newest word cannot lower its count. Contexts longer than two words are therefore
    counted in a second pass, only where both shorter contexts may be frequent. This pruning has no false negatives.
    """
    spark = corpus.blocks.sparkSession
    depths = range(1, criteria.max_depth + 1)
    num_shards = max(get_shuffle_partition_count(spark), math.ceil(estimated_tasks))
    num_waves = min(get_wave_count(estimated_tasks), _MAX_CONTEXT_WAVES)

    def find_short_contexts(wave: int) -> DataFrame:
        return _find_frequent_at_depths(
            corpus, depths[:2], None, criteria, num_shards, Wave(wave, num_waves)
        )

    short_contexts_df = materialize_in_waves(spark, find_short_contexts, num_waves)
    if not depths[2:]:
        return short_contexts_df
    return short_contexts_df.union(
        _find_frequent_at_depths(
            corpus,
            depths[2:],
            short_contexts_df.where("depth = 2"),
            criteria,
            num_shards,
        )
    )


def _build_successor_rows(
    records: np.ndarray, hot_word_counts: pd.Series
) -> Successors:
    """Build one shard's successor rows, excluding root-level rows for the words in ``hot_word_counts``."""
    words = records["word"].copy()
    record_counts = records["count"].copy()
    nodes = [np.broadcast_to(np.uint64(ROOT), len(words)), *records["path"].T]
    group_indices, root_counts = groups(words, record_counts)
    is_hot = np.isin(words[group_indices], hot_word_counts.index)
    if is_hot.any():
        hot_indices = hot_word_counts.index.get_indexer(words)
        root_counts = np.where(
            hot_indices < 0, root_counts, hot_word_counts.to_numpy()[hot_indices]
        )
    rows_by_depth, counts = [group_indices[~is_hot]], [root_counts]
    for node in nodes[1:]:
        # A word that follows the parent once cannot follow the child twice.
        eligible = np.flatnonzero((node != ROOT) & (counts[-1] > 1))
        depth_counts = np.zeros(len(words), np.int64)
        group_indices, depth_counts[eligible] = groups(
            successor_keys(node[eligible], words[eligible]), record_counts[eligible]
        )
        group_indices = eligible[group_indices]
        rows_by_depth.append(group_indices.compress(depth_counts[group_indices] > 1))
        counts.append(depth_counts)
    # Sort rows by word for better compression.
    rows_by_depth = [
        rows[stable_argsort(words[rows].astype(np.uint32))] for rows in rows_by_depth
    ]

    def stack_ancestors(values: list[np.ndarray]) -> np.ndarray:
        steps = range(len(rows_by_depth))
        return np.hstack(
            [
                [values[max(depth - step, 0)][rows] for step in steps]
                for depth, rows in enumerate(rows_by_depth)
            ]
        )

    return Successors(
        words[np.concatenate(rows_by_depth)],
        stack_ancestors(nodes),
        stack_ancestors(counts),
    )


def _cross_shard_contexts(
    hot_word_counts: pd.Series, text_count: int, max_depth: int
) -> Successors:
    """Return the contexts that no single shard fully counts: salted hot words and multi-token start-of-text contexts."""
    start_contexts = []
    ancestors = np.full(max_depth + 1, ROOT, np.uint64)
    for _ in range(1, max_depth):
        ancestors = np.append(extend_contexts(ancestors[:1], EOS_TOKEN), ancestors[:-1])
        start_contexts.append(ancestors)
    nodes = np.column_stack(
        [
            np.full((max_depth + 1, len(hot_word_counts)), ROOT, np.uint64),
            *start_contexts,
        ]
    )
    words = np.append(
        hot_word_counts.index.to_numpy(), np.full(len(start_contexts), EOS_TOKEN)
    )
    totals = np.append(
        hot_word_counts.to_numpy(), np.full(len(start_contexts), text_count)
    )
    return Successors(words, nodes, np.broadcast_to(totals, nodes.shape))


def _count_successors(
    corpus: TokenBlocks,
    contexts_df: DataFrame,
    hot_word_counts: pd.Series,
    partitioner: SubtreePartitioner,
) -> DataFrame:
    """Count how often each word follows each context and its ancestors, and materialize packets for ``partitioner``.

    Sharding by word co-locates those counts. Hot words are salted with the preceding word, which a context shares with
    all its ancestors except the root. A Bloom filter drops most non-candidate contexts before the shuffle. Below the
    root, a word seen only once has no probability mass of its own and gets no row.
    """
    spark = contexts_df.sparkSession
    criteria = partitioner.growth
    schema = partitioner.packet_schema
    max_depth = criteria.max_depth
    num_shards = partitioner.shards
    num_waves = partitioner.waves
    candidate_filter = BloomFilter.broadcast(contexts_df.select("node"))
    record_dtype = np.dtype(
        [("count", "<i8"), ("word", "<u8"), ("path", "<u8", (max_depth,))]
    )
    maybe_hot = np.isin(
        np.arange(1 << 16), hot_word_counts.index.to_numpy().astype(np.uint16)
    )

    def count_batch(wave: int, tokens: Tokens, _: pa.RecordBatch) -> Iterator[Columns]:
        words, shard_keys = tokens.hashes, tokens.hashes.copy()
        hot_positions = np.flatnonzero(maybe_hot.take(words.astype(np.uint16)))
        hot_positions = hot_positions[
            hot_word_counts.index.get_indexer(words[hot_positions]) >= 0
        ]
        shard_keys[hot_positions] += words[hot_positions - 1]
        wave_positions = Wave(wave, num_waves).places(shard_keys)
        words, shard_keys = words[wave_positions], shard_keys[wave_positions]
        path = np.zeros((max_depth, len(wave_positions)), np.uint64)
        indices = np.arange(len(wave_positions))
        for row, nodes in zip(
            path, context_keys(tokens, max_depth, wave_positions - 1), strict=True
        ):
            indices = indices.compress(candidate_filter.value.may_hold(nodes[indices]))
            row[indices] = nodes[indices]
        # This order makes equal records adjacent for pre-aggregation, and groups word pairs for better compression.
        order = stable_argsort(
            shard_keys >> 42 << 20 | path[0] >> 52 << 8 | path.sum(axis=0) >> 56
        )
        columns = [column.take(order) for column in (words, *path)]
        offsets = run_offsets(*columns)
        records = np.stack(
            [
                np.diff(offsets).view(np.uint64),
                *(column.take(offsets[:-1]) for column in columns),
            ],
            1,
        )
        yield pack_sorted_records(
            assign_shards(shard_keys[order[offsets[:-1]]], num_shards),
            records.ravel().view(record_dtype),
        )

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Columns:
        rows = _build_successor_rows(
            read_shard_records(batches, record_dtype, _path_keys), hot_word_counts
        )
        at_root = rows.nodes[0] == ROOT
        can_extend = (rows.nodes[max_depth - 1] == ROOT) & (rows.words != EOS_TOKEN)
        forms_context = at_root | can_extend & (rows.counts[0] >= criteria.min_count)
        return partitioner.packets(rows.where(~at_root), rows.where(forms_context))

    def build_wave_packets(wave: int) -> DataFrame:
        return map_shards(
            corpus.map(
                partial(count_batch, wave), PACKET_SCHEMA, _COUNTING_BATCH_TOKENS
            ),
            aggregate_shard,
            schema,
        )

    cross_shard = _cross_shard_contexts(hot_word_counts, corpus.text_count, max_depth)
    cross_shard_rows = pa.table(
        partitioner.packets(
            cross_shard.where(np.zeros(len(cross_shard.words), bool)), cross_shard
        )
    ).to_pylist()
    wave_dfs = [
        materialize_and_cleanup(
            spark, partial(build_wave_packets, wave), partition_by=["wave", "in_trunk"]
        )
        for wave in range(num_waves)
    ]
    return reduce(
        DataFrame.unionByName,
        wave_dfs,
        create_small_df(spark, map(dict.values, cross_shard_rows), schema).coalesce(1),
    )


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained suffix tree, backed by materialized tables: the candidate ``contexts`` and a ``table`` of weights.

    ``token_count`` is ``N``, and ``root_total`` is ``N + V + 1``.
    """

    contexts: DataFrame
    table: DataFrame
    max_depth: int
    token_count: int
    root_total: int

    @property
    def retained(self) -> DataFrame:
        """The retained contexts, each with its parent, total count and escape probability."""
        nodes_df = self.table.where(F.col("parent").isNotNull())
        return nodes_df.selectExpr(
            "key AS node_0",
            "parent AS node_1",
            "support AS total",
            "pow(10, lift) AS `escape`",
        )

    @classmethod
    def train(
        cls,
        documents_df: DataFrame,
        criteria: GrowthCriteria = GrowthCriteria(),
        shard_tokens: int = SHARD_TOKENS,
    ) -> SuffixTreeModel:
        """Train on every ``text``, including duplicates. Tokens are ASCII-lowercased words plus one final EOS token."""
        spark = documents_df.sparkSession
        contexts_folder = new_scratch_folder(spark, "contexts")
        table_folder = new_scratch_folder(spark, "weights")
        # Clean up the tokens and successor counts on exit: they are the largest tables and are not needed for scoring.
        with scope(), session_settings(spark, SMALL_BATCHES):
            with TokenBlocks.stored(documents_df.select("text")) as corpus:
                token_count = corpus.token_count
                estimated_tasks = corpus.token_count / shard_tokens
                contexts_df = materialize_and_cleanup(
                    spark,
                    lambda: _find_frequent_contexts(corpus, criteria, estimated_tasks),
                    contexts_folder,
                )
                hot_contexts = contexts_df.where(
                    (F.col("total") > shard_tokens) & (F.col("depth") > 0)
                ).toArrow()
                totals = pd.Series(
                    hot_contexts["total"].to_numpy(),
                    hot_contexts["node"].to_numpy().view(np.uint64),
                )
                trunk = pd.Index(np.append(totals.index.to_numpy(), np.uint64(ROOT)))
                partitioner = SubtreePartitioner(
                    trunk,
                    4
                    * math.ceil(
                        max(get_shuffle_partition_count(spark), estimated_tasks) / 4
                    ),
                    get_wave_count(estimated_tasks),
                    criteria,
                )
                packets_df = _count_successors(
                    corpus,
                    contexts_df,
                    totals[hot_contexts["depth"].to_numpy() == 1],
                    partitioner,
                )
            root_total = (
                token_count + (packets_df.agg(F.sum("vocabulary")).first()[0] or 0) + 1
            )
            weights_df = partitioner.weights(
                packets_df, token_count, root_total, table_folder
            )
        return cls(contexts_df, weights_df, criteria.max_depth, token_count, root_total)

    def score(
        self, documents_df: DataFrame, join_sizes: JoinSizes = JoinSizes()
    ) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` per row, without truncating texts.

        ``score`` is the text's log10 probability, with each token predicted from its longest retained context.
        ``base_score`` uses only the root. A model trained on an empty corpus returns 0 for both. A null or empty text is
        a single EOS token. Rows with null or duplicate IDs are scored independently. Other columns are ignored.
        """
        retained_filter = BloomFilter.broadcast(self.retained.select("node_0"))
        max_depth = self.max_depth

        def extract_features(tokens: Tokens, wave: Wave) -> Features:
            # A token's log probability is the root's, plus one escape and one lift per retained node on its context path.
            # Bloom filter false positives have no row in the weight table, so they contribute nothing.
            positions, text_ids = wave.places(tokens.hashes), tokens.text_numbers
            contexts = context_keys(tokens, max_depth, positions)
            keys = [contexts[0]]
            key_text_ids = [text_ids[positions]]
            next_words, text_ids = (
                values.take(positions + 1, mode="wrap")
                for values in (tokens.hashes, text_ids)
            )
            for depth, nodes in enumerate(contexts, 1):
                matched = np.flatnonzero(retained_filter.value.may_hold(nodes))
                nodes = nodes[matched]
                matched_text_ids = text_ids[matched]
                keys.append(successor_keys(nodes, next_words[matched]))
                key_text_ids.append(matched_text_ids)
                if depth > 1:
                    keys.append(nodes)
                    key_text_ids.append(matched_text_ids)
            return Features(
                np.concatenate(keys),
                np.concatenate(key_text_ids),
                {"n_tokens": tokens.counts},
            )

        sum_columns = ["n_tokens", "n_known", "log_count", "lift"]
        sums_df = sum_feature_weights(
            documents_df.select("doc_id", "text"),
            self.table,
            extract_features,
            sum_columns,
            join_sizes,
        )
        base_score = F.col("log_count") - F.col("n_tokens") * math.log10(
            self.root_total
        )
        return sums_df.select(
            "doc_id",
            *[
                F.round(name).cast("long").alias(name)
                for name in ("n_tokens", "n_known")
            ],
            F.lit(self.token_count).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            (base_score + F.col("lift")).alias("score"),
        )
