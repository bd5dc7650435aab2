"""Partition a corpus's n-grams by their penultimate word into cells (logical partitions) of roughly equal size.

An n-gram shares that word with its context and all its suffixes except the unigram, so they are co-located in one cell.
To limit skew, a very frequent word is split across several cells by the last word. N-grams are stored as the columns
of an array of word hashes, in reverse order: row 0 holds the last word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipehouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_offsets,
    split_by_budget,
    stable_argsort,
)
from swipehouse.llm.bucket_counts import count_keys_by_bucket, assign_buckets
from swipehouse.llm.record_sums import aggregate_shard
from swipehouse.llm.tasks import PACKET_SCHEMA, Columns, map_batches, pack_records
from swipehouse.llm.words import BOS_TOKEN, Tokens, extend_key

_BUCKETS = 1 << 16


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return reduce(extend_key, ngrams)


def split_into_waves(loads: np.ndarray, min_load: int, max_waves: int) -> list[slice]:
    """Split all cells into waves: contiguous ranges with roughly equal load."""
    return list(
        split_by_budget(loads, max(min_load, int(loads.sum()) // max_waves + 1))
    )


@dataclass(frozen=True)
class NgramPartitioner:
    """Range partitioner over the cumulative token counts of word buckets, with ``size`` tokens per cell.

    N-grams have ``length`` words. Those in bucket ``b`` are spread over ``widths[b]`` positions from ``starts[b]``.
    """

    length: int
    size: int
    starts: np.ndarray
    widths: np.ndarray

    @classmethod
    def broadcast(
        cls, texts: DataFrame, order: int, cell_tokens: int, min_cells: int
    ) -> Broadcast[NgramPartitioner]:
        def get_previous_words(texts: pa.Array) -> np.ndarray:
            tokens = Tokens.of(texts)
            return tokens.previous(tokens.hashes)

        counts = count_keys_by_bucket(texts, get_previous_words, _BUCKETS)
        size = max(1, min(cell_tokens, math.ceil(counts.sum() / min_cells)))
        partitioner = cls(
            max(order, 2),
            size,
            lengths_to_offsets(counts)[:-1],
            np.where(counts > size // 2, counts, 1),
        )
        return texts.sparkSession.sparkContext.broadcast(partitioner)

    def __len__(self) -> int:
        return int(self.starts[-1] + self.widths[-1] - 1) // self.size + 1

    @property
    def record(self) -> np.dtype:
        return np.dtype([("count", "<i8"), ("words", "<u8", (self.length,))])

    def of(self, ngrams: np.ndarray | list[np.ndarray]) -> np.ndarray:
        buckets = assign_buckets(ngrams[1], _BUCKETS)
        return (
            self.starts[buckets]
            + (ngrams[0] >> 1).view(np.int64) % self.widths[buckets]
        ) // self.size

    def after(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first cell ID and the number of cells assigned to each penultimate word."""
        buckets = assign_buckets(words, _BUCKETS)
        first_cell = self.starts[buckets] // self.size
        return (
            first_cell,
            (self.starts[buckets] + self.widths[buckets] - 1) // self.size
            + 1
            - first_cell,
        )

    def buckets_in(self, wave: slice) -> np.ndarray:
        """Return a mask of the buckets that have at least one cell in the wave."""
        first_cell, span = self.after(np.arange(_BUCKETS))
        return (first_cell < wave.stop) & (first_cell + span > wave.start)

    def select(
        self, tokens: Tokens, wave: slice, bucket_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cell ID, n-gram and text index of each token in ``wave`` and ``bucket_mask``, sorted by cell."""
        positions = np.flatnonzero(
            bucket_mask[assign_buckets(tokens.previous(tokens.hashes), _BUCKETS)]
        )
        offsets = lengths_to_offsets(tokens.counts)
        text_indices = lengths_to_segment_ids(
            np.diff(np.searchsorted(positions, offsets))
        )
        windows = positions - np.arange(self.length)[:, None]
        ngrams = np.where(
            windows >= offsets[text_indices],
            tokens.hashes.take(windows, mode="clip"),
            BOS_TOKEN,
        )
        cell_ids = self.of(ngrams)
        in_wave = np.flatnonzero((cell_ids >= wave.start) & (cell_ids < wave.stop))
        # The secondary sort key clusters identical n-grams and those sharing a bigram, which improves compression.
        sort_keys = (
            ngrams[1] >> 52 << 20 | ngrams[0] >> 52 << 8 | ngrams[-1] >> 56
        ).view(np.int64)
        sort_order = in_wave[
            stable_argsort(((cell_ids - wave.start) << 32 | sort_keys)[in_wave])
        ]
        return (
            cell_ids[sort_order],
            ngrams.take(sort_order, axis=1),
            text_indices[sort_order],
        )

    def sums(self, batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate one cell's packets into distinct n-grams and their counts."""
        records = aggregate_shard(
            batches, self.record, lambda records: hash_ngrams(records["words"].T)
        )
        return records["words"].T.copy(), records["count"].copy()


def build_ngram_packets(
    texts: DataFrame, partitioner: Broadcast[NgramPartitioner], wave: slice
) -> DataFrame:
    """Count the n-grams in a wave and pack them into packets sharded by cell ID."""
    bucket_mask = partitioner.value.buckets_in(wave)

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        cell_ids, ngrams, _ = partitioner.value.select(
            Tokens.of(batch["text"]), wave, bucket_mask
        )
        offsets = run_offsets(*ngrams)
        records = np.empty(len(offsets) - 1, partitioner.value.record)
        records["count"], records["words"] = (
            np.diff(offsets),
            ngrams.take(offsets[:-1], axis=1).T,
        )
        return pack_records(cell_ids[offsets[:-1]], records)

    return map_batches(texts, count_ngrams, PACKET_SCHEMA)


def count_tokens_per_cell(
    texts: DataFrame, partitioner: Broadcast[NgramPartitioner]
) -> np.ndarray:
    """Return the number of tokens in ``texts`` assigned to each cell."""

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        tokens = Tokens.of(batch["text"])
        counts = np.bincount(
            partitioner.value.of([tokens.hashes, tokens.previous(tokens.hashes)])
        )
        return {"cell": np.flatnonzero(counts), "tokens": counts[counts > 0]}

    totals = (
        map_batches(texts, count_tokens, "cell long, tokens long")
        .groupBy("cell")
        .agg(F.sum("tokens"))
        .toArrow()
    )
    loads = np.zeros(len(partitioner.value), np.int64)
    loads[totals[0].to_numpy()] = totals[1].to_numpy()
    return loads
