"""An interpolated modified Kneser-Ney word n-gram model (Chen and Goodman, 1998), estimated per cell.

An n-gram's weight is the log ratio of its last word's probability to the backoff estimate, plus its own log backoff
weight as a context. The log probability of a text is then the sum of its n-gram weights.

Most n-grams are singletons, so a full weight table would be many times larger than the training data. The model instead
stores the training texts and the cross-cell aggregates (``tallies``). Scoring processes the cells in waves: each task
recounts its cell's n-grams, combines them with the aggregates, and serves lookups for all tokens assigned to the cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipehouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    mix64,
)
from swipehouse.llm.documents import sanitize_text
from swipehouse.llm.gram_cells import (
    NgramPartitioner,
    count_tokens_per_cell,
    build_ngram_packets,
    split_into_waves,
    hash_ngrams,
)
from swipehouse.llm.lookups import (
    RESPONSE_SCHEMA,
    ShardedLookup,
    LookupRequests,
    split_rows_and_texts,
)
from swipehouse.llm.record_sums import numbered
from swipehouse.llm.tasks import (
    PACKET_SCHEMA,
    SMALL_BATCHES,
    Columns,
    materialize_and_cleanup,
    materialize_in_waves,
    map_shards,
    pack_records,
    unpack_records,
)
from swipehouse.llm.weight_join import JoinSizes
from swipehouse.llm.words import BOS_TOKEN, EOS_TOKEN, Tokens, extend_key
from swipehouse.operators.hot_keys import get_shuffle_partition_count
from swipehouse.scratch import new_scratch_folder, scope
from swipehouse.session import session_settings

ORDER = 3
CELL_TOKENS = 1 << 19

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_TRAINING_WAVES = 2
_SCORING_WAVES = 8
_BYTES_PER_TOKEN = 8
_LOOKUP_BATCH_SIZE = 1 << 16
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

# ``sums`` holds a unigram count, or a context's total and its number of successors with counts of 1, 2 and 3+. Records
# are summed by key, and the result is sent to ``span`` consecutive cells starting at ``cell``.
_PARTIAL_SUM_DTYPE = np.dtype(
    [("key", "<u8"), ("sums", "<i8", (4,)), ("cell", "<i4"), ("span", "<i4")]
)
# ``spectrum`` holds each order's count-of-counts: the total count, then the number of n-grams with count 1, 2, 3, 4, 5+.
_COUNT_OF_COUNTS_WIDTH = 6
_PARTIAL_SUM_SCHEMA = f"{PACKET_SCHEMA}, spectrum array<long>"


class _NgramLevel(NamedTuple):
    """A cell's distinct n-grams of one order. ``shorter`` indexes each n-gram's suffix in the next lower order."""

    grams: np.ndarray
    counts: np.ndarray
    shorter: np.ndarray | None

    def contexts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct contexts, their cell-local sums, and each n-gram's context index."""
        unique_indices, codes = numbered(hash_ngrams(self.grams[1:]))
        sums = np.bincount(
            4 * codes + np.minimum(self.counts, 3), minlength=4 * len(unique_indices)
        ).reshape(-1, 4)
        sums[:, 0] = np.bincount(codes, self.counts)
        return self.grams[1:].take(unique_indices, axis=1), sums, codes


def _build_ngram_levels(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[_NgramLevel]:
    """Build one level per n-gram order, starting with unigrams. All but the highest order use continuation counts."""
    levels = []
    while len(ngrams) > 1:
        unique_indices, codes = numbered(hash_ngrams(ngrams[:-1]))
        levels.append(_NgramLevel(ngrams, counts, codes))
        counts = np.bincount(codes, counts if len(ngrams) > order else None).astype(
            np.int64
        )
        ngrams = ngrams[:-1].take(unique_indices, axis=1)
    return [_NgramLevel(ngrams, counts, None), *reversed(levels)][:order]


def _unigram_from_previous(prev_words: np.ndarray) -> np.ndarray:
    """Map BOS to EOS. Unigrams are scored where they precede a token, and EOS never does, so it is scored at BOS."""
    return np.where(prev_words == BOS_TOKEN, EOS_TOKEN, prev_words)


def _build_partial_sums(
    keys: np.ndarray,
    sums: np.ndarray | int,
    cell: np.ndarray | int,
    span: np.ndarray | int,
) -> np.ndarray:
    records = np.empty(len(keys), _PARTIAL_SUM_DTYPE)
    records["key"], records["sums"], records["cell"], records["span"] = (
        keys,
        sums,
        cell,
        span,
    )
    return records


def _pack_partial_sums(
    shard_ids: np.ndarray,
    records: np.ndarray,
    counts: dict[int, np.ndarray],
    order: int,
) -> Columns:
    """Pack records by shard, attaching the count-of-counts for each order in ``counts`` to the first packet."""
    count_of_counts = np.zeros((order, _COUNT_OF_COUNTS_WIDTH), np.int64)
    packets = pack_records(shard_ids, records)
    for length, values in counts.items():
        count_of_counts[length - 1] = [
            values.sum(),
            *np.bincount(np.minimum(values, 5), minlength=_COUNT_OF_COUNTS_WIDTH)[1:],
        ]
    return packets | {
        "spectrum": [
            count_of_counts.ravel().tolist(),
            *[None] * (len(packets["shard"]) - 1),
        ]
    }


def _aggregate_cell(
    partitioner: NgramPartitioner,
    order: int,
    num_shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Columns:
    """Compute one cell's partial sums, tagged with the destination cells that need the merged totals."""
    ngrams, counts = partitioner.sums(batches)
    cell_id, (unigrams, *higher_orders) = partitioner.of(ngrams[:, :1])[
        0
    ], _build_ngram_levels(ngrams, counts, order)
    prev_words = pd.unique(ngrams[1])
    partial_sums = [
        _build_partial_sums(
            mix64(unigrams.grams[0]),
            unigrams.counts[:, None] * [1, 0, 0, 0],
            cell_id,
            1,
        ),
        _build_partial_sums(
            mix64(_unigram_from_previous(prev_words)), 0, *partitioner.after(prev_words)
        ),
    ]
    for level in higher_orders:
        contexts, sums, _ = level.contexts()
        first_cell, span = partitioner.after(contexts[0])
        # If all of a context's successors have count 1, its backoff weight is the count-1 discount and need not be sent.
        keys = hash_ngrams(contexts)
        is_split = span > 1
        has_repeats = sums[:, 0] > sums[:, 1]
        if len(contexts) > 1:
            is_ngram = has_repeats & (contexts[0] != BOS_TOKEN)
            first_cell[is_ngram], span[is_ngram] = (
                partitioner.of(contexts[:, is_ngram]),
                1,
            )
        partial_sums.append(
            _build_partial_sums(
                keys[has_repeats],
                sums[has_repeats],
                first_cell[has_repeats],
                span[has_repeats],
            )
        )
        partial_sums.append(
            _build_partial_sums(
                keys[is_split],
                sums[is_split] * ~has_repeats[is_split, None],
                cell_id,
                1,
            )
        )
    records = np.concatenate(partial_sums)
    return _pack_partial_sums(
        records["key"] % num_shards,
        records,
        {len(level.grams): level.counts for level in higher_orders},
        order,
    )


def _merge_partial_sums(order: int, batches: Iterator[pa.RecordBatch]) -> Columns:
    """Merge a shard's partial sums by key and replicate each total to its destination cells."""
    records = np.concatenate(
        [unpack_records(batch, _PARTIAL_SUM_DTYPE) for batch in batches]
    )
    _, codes = numbered(records["key"])
    sums = np.stack(
        [np.bincount(codes, column) for column in records["sums"].T], axis=1
    ).astype(np.int64)
    destinations = records["cell"].astype(np.uint64) << 32 | records["span"].astype(
        np.uint64
    )
    rows, _ = numbered(extend_key(records["key"], destinations))
    cell_ids = concat_ranges(records["cell"][rows], records["span"][rows])
    rows = rows[lengths_to_segment_ids(records["span"][rows])]
    aggregates = _build_partial_sums(records["key"][rows], sums[codes[rows]], 0, 0)
    is_unigram = ~sums[:, 1:].any(axis=1)
    return _pack_partial_sums(cell_ids, aggregates, {1: sums[is_unigram, 0]}, order)


def _collect_count_of_counts(packets: DataFrame, order: int) -> np.ndarray:
    indices = range(order * _COUNT_OF_COUNTS_WIDTH)
    sums = packets.agg(
        *[F.coalesce(F.sum(F.col("spectrum")[i]), F.lit(0)) for i in indices]
    ).first()
    return np.array(sums).reshape(order, _COUNT_OF_COUNTS_WIDTH)


def _estimate_discounts(count_of_counts: list[int]) -> list[float]:
    if not all(count_of_counts[1:5]):
        return _FALLBACK_DISCOUNTS
    ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    estimates = [
        k - (k + 1) * ratio * count_of_counts[k + 1] / count_of_counts[k]
        for k in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class Smoothing:
    """Per-order ``discounts`` for counts 0 to 3, the total unigram count, and the out-of-vocabulary probability."""

    discounts: np.ndarray
    word_total: int
    unseen: float

    @classmethod
    def of(cls, count_of_counts: np.ndarray) -> Smoothing:
        discounts = np.array(
            [[0, *_estimate_discounts(row)] for row in count_of_counts.tolist()]
        )
        total, *histogram = count_of_counts[0].tolist()
        if not total:
            return cls(discounts, 1, 1.0)
        # Unigrams back off to a uniform distribution over the vocabulary plus one entry for all unknown words.
        return cls(
            discounts,
            total,
            discounts[0, [1, 2, 3, 3, 3]] @ histogram / total / (sum(histogram) + 1),
        )

    def kept(self, counts: np.ndarray, length: int) -> np.ndarray:
        return counts - self.discounts[length - 1][np.minimum(counts, 3)]

    def freed(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Return the total count mass discounted from each context's n-grams of ``length`` words."""
        return sum(
            sums[:, count] * self.discounts[length - 1, count] for count in (1, 2, 3)
        )


class _CellWeights:
    """Weight tables for one cell, built from its n-gram counts and the cross-cell aggregates it received."""

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        aggregates: np.ndarray,
        smoothing: Smoothing,
    ):
        self._smoothing = smoothing
        self._order = len(smoothing.discounts)
        unique_indices, _ = numbered(aggregates["key"])
        # ``get_indexer`` returns -1 for missing keys, so each table ends with a sentinel row of zeros.
        self._tallied = pd.Index(aggregates["key"][unique_indices])
        self._sums = np.vstack(
            [aggregates["sums"][unique_indices], np.zeros(4, np.int64)]
        )
        self._tables = []
        unigrams, *higher_orders = _build_ngram_levels(ngrams, counts, self._order)
        probs = self._word_chances(self._word_counts(unigrams.grams[0]))
        for level in higher_orders:
            length, keys = len(level.grams), hash_ngrams(level.grams)
            contexts, sums, codes = level.contexts()
            sums = np.maximum(
                sums,
                self._sums.take(
                    self._tallied.get_indexer(hash_ngrams(contexts)), axis=0
                ),
            )
            backoff_mass = smoothing.freed(sums, length)[codes] * probs[level.shorter]
            smoothed_counts = smoothing.kept(level.counts, length) + backoff_mass
            probs = smoothed_counts / sums[codes, 0]
            weights = np.log10(smoothed_counts / backoff_mass)
            weights += self._log_backoffs(keys, length) * (level.grams[0] != EOS_TOKEN)
            self._tables.append((pd.Index(keys), np.append(weights, 0)))
        bos_contexts = [
            np.full((length, 1), BOS_TOKEN) for length in range(2, self._order)
        ]
        self._opening = sum(
            self._log_backoffs(hash_ngrams(context), len(context))[0]
            for context in bos_contexts
        )

    def _word_counts(self, words: np.ndarray) -> np.ndarray:
        return self._sums[self._tallied.get_indexer(mix64(words)), 0]

    def _word_chances(self, counts: np.ndarray) -> np.ndarray:
        return (
            self._smoothing.kept(counts, 1) / self._smoothing.word_total
            + self._smoothing.unseen
        )

    def _log_backoffs(self, contexts: np.ndarray, length: int) -> np.ndarray:
        """Return the log10 backoff weights of observed contexts of ``length`` words."""
        if length == self._order:
            return np.zeros(len(contexts))
        totals = self._sums[:, 0]
        backoffs = np.full(
            len(contexts), math.log10(self._smoothing.discounts[length, 1])
        )
        rows = self._tallied.get_indexer(contexts)
        matched = rows[rows >= 0]
        backoffs[rows >= 0] = np.log10(
            self._smoothing.freed(self._sums[matched], length + 1) / totals[matched]
        )
        return backoffs

    def _of_tokens(self, ngrams: np.ndarray) -> np.ndarray:
        codes, prev_words = pd.factorize(ngrams[1])
        counts = self._word_counts(_unigram_from_previous(prev_words))
        backoffs = self._log_backoffs(prev_words, 1) + self._opening * (
            prev_words == BOS_TOKEN
        )
        terms = (
            np.log10(self._word_chances(counts) / self._smoothing.unseen)
            + backoffs * (counts > 0)
        )[codes]
        positions, keys = np.arange(len(codes)), ngrams[0]
        for context_words, (index, weights) in zip(
            ngrams[1:], self._tables, strict=False
        ):
            keys = extend_key(keys, context_words[positions])
            rows = index.get_indexer(keys)
            terms[positions] += weights[rows]
            matched = np.flatnonzero(rows >= 0)
            positions = positions[matched]
            keys = keys[matched]
        return terms

    def terms(self, requests: np.ndarray) -> dict[str, np.ndarray]:
        chunks = np.array_split(
            requests["words"], len(requests) // _LOOKUP_BATCH_SIZE + 1
        )
        return {
            "log_prob": np.concatenate(
                [self._of_tokens(chunk.T.copy()) for chunk in chunks]
            )
        }


def _serve_cell_lookups(
    partitioner: NgramPartitioner,
    smoothing: Smoothing,
    lookup: ShardedLookup,
    batches: Iterator[pa.RecordBatch],
) -> Columns:
    """Serve a cell's lookup requests, which arrive interleaved with its n-gram and aggregate packets."""
    requests, aggregates = [], []

    def demultiplex_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            requests.append(batch.filter(batch["questions"].is_valid()))
            aggregates.append(
                unpack_records(
                    batch.filter(batch["tallies"].is_valid()),
                    _PARTIAL_SUM_DTYPE,
                    "tallies",
                )
            )
            yield batch.filter(batch["records"].is_valid())

    weights = _CellWeights(
        *partitioner.sums(demultiplex_batches()), np.concatenate(aggregates), smoothing
    )
    responses = [
        pa.record_batch(lookup.answer(packets, weights.terms)) for packets in requests
    ]
    return {
        name: pa.concat_arrays([response[name] for response in responses])
        for name in responses[0].schema.names
    }


def _deduplicate_texts(corpus: DataFrame) -> DataFrame:
    """Deduplicate and materialize the texts. Spark pushes each wave's filter below any join that selects them."""
    wave_col = F.pmod(F.xxhash64("text"), F.lit(_TRAINING_WAVES))

    def deduplicate_wave(wave_id: int) -> DataFrame:
        return (
            corpus.where(wave_col == wave_id)
            .select("text")
            .distinct()
            .select(sanitize_text())
        )

    return materialize_in_waves(corpus.sparkSession, deduplicate_wave, _TRAINING_WAVES)


@dataclass(frozen=True)
class KneserNeyModel:
    """An unpruned model of n-grams up to ``order``, stored as ``texts`` and each cell's aggregates (``tallies``)."""

    order: int
    texts: DataFrame
    cells: Broadcast[NgramPartitioner]
    tallies: DataFrame
    smoothing: Smoothing

    @classmethod
    def train(
        cls,
        corpus: DataFrame,
        order: int = ORDER,
        *,
        distinct: bool = False,
        cell_tokens: int = CELL_TOKENS,
    ) -> KneserNeyModel:
        """Train the model on the ``text`` column, deduplicating it first if ``distinct`` is set.

        Each text is tokenized into ASCII-lowercased words followed by one EOS token.
        """
        spark = corpus.sparkSession
        with session_settings(spark, _COMPRESSION_CONF):
            texts = (
                _deduplicate_texts(corpus)
                if distinct
                else materialize_and_cleanup(
                    spark, lambda: corpus.select(sanitize_text())
                )
            )
            partitioner = NgramPartitioner.broadcast(
                texts,
                order,
                cell_tokens,
                max(get_shuffle_partition_count(spark), _SCORING_WAVES),
            )
            num_shards = len(partitioner.value)
            waves = split_into_waves(
                np.full(num_shards, partitioner.value.size),
                cell_tokens,
                _TRAINING_WAVES,
            )
            folder = new_scratch_folder(spark, "tallies")

            def aggregate_wave(wave_id: int) -> DataFrame:
                packets = build_ngram_packets(texts, partitioner, waves[wave_id])
                return map_shards(
                    packets,
                    lambda batches: _aggregate_cell(
                        partitioner.value, order, num_shards, batches
                    ),
                    _PARTIAL_SUM_SCHEMA,
                )

            def merge_wave(partial_sums: DataFrame, wave_id: int) -> DataFrame:
                packets = partial_sums.where(
                    F.col("shard") % len(waves) == wave_id
                ).drop("spectrum")
                return map_shards(
                    packets, partial(_merge_partial_sums, order), _PARTIAL_SUM_SCHEMA
                )

            with scope():
                partial_sums = materialize_in_waves(spark, aggregate_wave, len(waves))
                aggregates = materialize_in_waves(
                    spark, partial(merge_wave, partial_sums), len(waves), folder
                )
                smoothing = Smoothing.of(
                    _collect_count_of_counts(partial_sums.union(aggregates), order)
                )
        return cls(
            order,
            texts,
            partitioner,
            aggregates.selectExpr("shard", "records AS tallies"),
            smoothing,
        )

    def score(self, documents: DataFrame, sizes: JoinSizes = JoinSizes()) -> DataFrame:
        """Replace each row's ``text`` with its token count ``n_tokens`` and log10 probability ``log_prob``.

        A model trained on an empty corpus has only the unknown word, so it assigns every text probability 1. Each cell
        gets one replica per ``sizes.cell_text_bytes`` of text that queries it, so common phrases do not cause skew.
        """
        partitioner = self.cells
        smoothing = self.smoothing
        lookup = ShardedLookup(
            np.dtype([("words", "<u8", (partitioner.value.length,))]),
            ["n_tokens", "log_prob"],
            ["log_prob"],
        )
        passthrough_cols = [name for name in documents.columns if name != "text"]
        rows, texts, _ = split_rows_and_texts(documents)
        with session_settings(documents.sparkSession, SMALL_BATCHES):
            loads = count_tokens_per_cell(texts.select("text"), partitioner)
        tokens_per_replica = sizes.cell_text_bytes / _BYTES_PER_TOKEN
        num_replicas = np.ceil(loads / tokens_per_replica).astype(np.int64).clip(1)
        waves = split_into_waves(
            loads + num_replicas * partitioner.value.size,
            math.ceil(tokens_per_replica),
            _SCORING_WAVES,
        )

        def score_wave(wave_id: int) -> DataFrame:
            wave = waves[wave_id]
            bucket_mask = partitioner.value.buckets_in(wave)
            replica_offsets = lengths_to_offsets(num_replicas[wave])

            def build_requests(batch: pa.RecordBatch) -> LookupRequests:
                tokens = Tokens.of(batch["text"])
                cell_ids, ngrams, text_indices = partitioner.value.select(
                    tokens, wave, bucket_mask
                )
                replica_ids = (
                    replica_offsets[:-1]
                    + batch["digest"][0].as_py() % num_replicas[wave]
                )
                base_terms = {
                    "n_tokens": tokens.counts,
                    "log_prob": math.log10(smoothing.unseen) * tokens.counts,
                }
                return LookupRequests(
                    replica_ids[cell_ids - wave.start],
                    ngrams.T,
                    text_indices,
                    {} if wave_id else base_terms,
                )

            aggregates = self.tallies.where(
                F.col("shard").between(wave.start, wave.stop - 1)
            )
            model_packets = build_ngram_packets(
                self.texts, partitioner, wave
            ).unionByName(aggregates, allowMissingColumns=True)
            bounds = F.lit(replica_offsets.astype(np.int32))
            cell_index = F.col("shard") - wave.start
            replicated = model_packets.withColumn(
                "shard",
                F.explode(F.sequence(bounds[cell_index], bounds[cell_index + 1] - 1)),
            )
            requests = lookup.ask(texts, build_requests, int(replica_offsets[-1]))
            packets = requests.unionByName(replicated, allowMissingColumns=True)
            return map_shards(
                packets,
                lambda batches: _serve_cell_lookups(
                    partitioner.value, smoothing, lookup, batches
                ),
                RESPONSE_SCHEMA,
            )

        scored = lookup.totals(rows, score_wave, len(waves))
        return scored.select(
            *passthrough_cols,
            F.round("n_tokens").cast("long").alias("n_tokens"),
            "log_prob",
        )
