"""Mix sources according to target weights, in blocks with a fixed word count.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each output shard samples a block
count per source. A source's samples are numbered across all shards, and a per-epoch permutation maps each sample index
to a block, so blocks are sampled without replacement within an epoch. Output slots are then joined to blocks by index.
Planning shuffles only a few numbers per document; texts are shuffled only when the mixture is written.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipehouse.llm.arrays import lengths_to_segment_ids, concat_ranges, mix64
from swipehouse.llm.documents import (
    ROW_KEY,
    SPACE_PATTERN,
    WORD_PATTERN,
    wrap_with_row_key,
    let,
    row_key,
    sanitize_text,
    extract_words,
)
from swipehouse.llm.draws import allocate_capped_shares, sample_batch_counts, permute
from swipehouse.llm.tasks import Columns, map_partitions
from swipehouse.operators.hot_keys import get_shuffle_partition_count
from swipehouse.scratch import materialize
from swipehouse.session import create_small_df

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

# One row per source is collected and broadcast. Exceeding this limit raises an error.
MAX_SOURCES = 100_000

# Shards are generated in groups, one group per task. This caps the size of the group-by-source count matrix.
_MAX_GROUP_CELLS = 2_000_000
_BUCKETS_PER_TASK = 8
_DOCUMENT_KEY = [*ROW_KEY, "source_no", "start"]


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for a mixture of ``volume`` times the corpus word count, using each word at most ``max_passes`` times."""

    volume: float = 1.0
    max_passes: int = 2
    block_words: int = 2_048
    shard_blocks: int = 1_024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.volume, self.seed) < 0
            or min(self.max_passes, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                f"Volume and seed must not be negative, and the other settings must be positive: {self}"
            )


@dataclass(frozen=True)
class Mixture:
    """A planned mixture of ``corpus``.

    ``spans`` maps input words to output positions: ``length`` words of ``doc_id``, starting at zero-based index
    ``first``, are placed at ``offset`` in the block at ``slot`` of ``shard``, in the given ``epoch`` of their ``source``.
    """

    corpus: DataFrame
    layout: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, its source's ``source_size`` and ``target``, and the word count ``taken``."""
        sampled_counts = self.spans.groupBy(*_DOCUMENT_KEY).agg(
            F.sum("length").alias("taken")
        )
        joined = self.layout.join(sampled_counts, _DOCUMENT_KEY, "left").fillna(
            {"taken": 0}
        )
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def _with_rows(self, spans: DataFrame) -> DataFrame:
        return spans.join(
            wrap_with_row_key(self.corpus).dropDuplicates(ROW_KEY), ROW_KEY
        )

    def blocks(self) -> DataFrame:
        """Return the training sequences as ``(shard, slot, source, words, doc_ids)``."""
        span_struct = F.struct("shard", "slot", "source", "offset", "first", "length")
        sampled_docs = self._with_rows(
            self.spans.groupBy(*_DOCUMENT_KEY).agg(
                F.collect_list(span_struct).alias("spans")
            )
        )

        def slice_spans(words: Column) -> Column:
            return F.transform(
                "spans",
                lambda span: span.withField(
                    "words", F.slice(words, span["first"] + 1, span["length"])
                ),
            )

        segments = sampled_docs.select(
            "row.doc_id", F.inline(let(extract_words(F.col("row.text")), slice_spans))
        )
        sorted_segments = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "words"))
        )
        return segments.groupBy("shard", "slot", "source").agg(
            F.flatten(sorted_segments["words"]).alias("words"),
            sorted_segments["doc_id"].alias("doc_ids"),
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled document and epoch, in the input schema, with ``text`` limited to the sampled spans."""
        spans_by_epoch = self.spans.groupBy(*_DOCUMENT_KEY, "epoch").agg(
            F.sort_array(F.collect_list(F.struct("first", "length"))).alias("spans"),
            (F.sum("length") == F.max("size")).alias("whole"),
        )

        def concat_spans(words: Column) -> Column:
            segments = F.transform(
                "spans", lambda span: F.slice(words, span["first"] + 1, span["length"])
            )
            return F.concat_ws("", F.flatten(segments))

        words_with_whitespace = F.regexp_extract_all(
            "row.text", F.lit(f"{WORD_PATTERN}{SPACE_PATTERN}*"), 0
        )
        text = F.when(F.col("whole"), F.col("row.text")).otherwise(
            let(words_with_whitespace, concat_spans)
        )
        return (
            self._with_rows(spans_by_epoch)
            .select(F.col("row").withField("text", text).alias("row"))
            .select("row.*")
        )


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[str | None, int]:
    totals = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"A mixture takes at most {MAX_SOURCES} sources; group them first"
        )
    return dict(sorted(totals, key=lambda row: (row.source is None, row.source)))


def _assign_word_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, each document's word offset within its source.

    Documents are ordered by a seeded hash and bucketed by its leading bits. Prefix sums run within buckets and then
    across them, so a large source is spread over all tasks and the order does not depend on the task count.
    """
    bucket_bits = math.ceil(
        math.log2(
            get_shuffle_partition_count(doc_sizes.sparkSession) * _BUCKETS_PER_TASK
        )
    )
    sort_key = F.xxhash64(F.lit(seed), *ROW_KEY)
    bucketed = doc_sizes.withColumns(
        {"lot": sort_key, "lane": F.shiftright(sort_key, 64 - bucket_bits)}
    )

    def sum_preceding_words(partition_by: list[str], order_by: list[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("words").over(window) - F.col("words")

    # Duplicate rows share a sort key, so collapse them into one row before applying the window.
    deduplicated = (
        bucketed.groupBy(*bucketed.columns)
        .count()
        .withColumn("words", F.col("count") * F.col("size"))
    )
    buckets = bucketed.groupBy("source_no", "lane").agg(F.sum("size").alias("words"))
    buckets = buckets.select(
        "source_no",
        "lane",
        sum_preceding_words(["source_no"], ["lane"]).alias("lane_start"),
    )
    with_offsets = deduplicated.withColumn(
        "in_lane", sum_preceding_words(["source_no", "lane"], ["lot", *ROW_KEY])
    )
    exploded = with_offsets.join(buckets, ["source_no", "lane"]).withColumn(
        "copy", F.expr("explode(sequence(0, count - 1))")
    )
    return exploded.select(
        *doc_sizes.columns, F.expr("lane_start + in_lane + copy * size").alias("start")
    )


def _fill_slots(
    source_ids: np.ndarray,
    sample_indices: np.ndarray,
    sizes: np.ndarray,
    quotas: np.ndarray,
    config: MixtureConfig,
) -> Columns:
    """Map each per-source sample index to a block and the number of its words that fit within the source's quota."""
    source_size = sizes[source_ids]
    epochs, positions = np.divmod(sample_indices, -(-source_size // config.block_words))
    # A source's partial block comes last in every epoch, so each sample's word offset is known without a prefix sum.
    full_blocks = source_size // config.block_words
    is_full = positions < full_blocks
    blocks = positions.copy()
    keys = mix64(mix64((source_ids << 32 | epochs).astype(np.uint64)) + config.seed)
    blocks[is_full] = permute(positions[is_full], full_blocks[is_full], keys[is_full])
    capacity = np.minimum(
        config.block_words,
        quotas[source_ids] - epochs * source_size - positions * config.block_words,
    )
    return {
        "slot": np.arange(len(source_ids)),
        "source_no": source_ids,
        "epoch": epochs,
        "block": blocks,
        "room": capacity,
    }


def _build_slots(
    spark: SparkSession, sizes: np.ndarray, quotas: np.ndarray, config: MixtureConfig
) -> DataFrame:
    """Build one row per slot of each shard, such that every source contributes exactly its word quota."""
    full_epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
    block_quotas = full_epochs * -(-sizes // config.block_words) + -(
        -remainder // config.block_words
    )
    num_shards = math.ceil(block_quotas.sum() / config.shard_blocks)
    shards_per_group = max(
        1, math.isqrt(num_shards), math.ceil(num_shards * len(sizes) / _MAX_GROUP_CELLS)
    )
    group_counts = sample_batch_counts(
        block_quotas,
        shards_per_group * config.shard_blocks,
        np.random.default_rng(config.seed),
    )

    def generate_group_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group in (group for batch in batches for group in batch["id"].to_pylist()):
            rng = np.random.default_rng([config.seed, group + 1])
            sample_offsets = group_counts[:group].sum(axis=0)
            for shard, counts in enumerate(
                sample_batch_counts(group_counts[group], config.shard_blocks, rng),
                group * shards_per_group,
            ):
                order = rng.permutation(counts.sum())
                slots = _fill_slots(
                    lengths_to_segment_ids(counts)[order],
                    concat_ranges(sample_offsets, counts)[order],
                    sizes,
                    quotas,
                    config,
                )
                yield {"shard": np.full(len(order), shard), **slots}
                sample_offsets += counts

    group_ids = spark.range(
        0,
        len(group_counts),
        numPartitions=max(
            1, min(len(group_counts), get_shuffle_partition_count(spark))
        ),
    )
    return map_partitions(
        group_ids,
        generate_group_slots,
        "shard long, slot int, source_no int, epoch int, block long, room long",
    )


def _build_spans(layout: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    overlapping_blocks = F.expr(
        f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words}))"
    )
    joined = (
        layout.where("size > 0")
        .withColumn("block", overlapping_blocks)
        .join(slots, ["source_no", "block"])
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest("start", block_start)
    span_end = F.least(F.expr("start + size"), block_start + F.col("room"))
    return joined.where(span_end > span_start).select(
        *[
            "shard",
            "slot",
            "source",
            "epoch",
            "block",
            "doc_id",
            "size",
            *_DOCUMENT_KEY,
        ],
        (span_start - block_start).cast("int").alias("offset"),
        (span_start - F.col("start")).cast("int").alias("first"),
        (span_end - span_start).cast("int").alias("length"),
    )


def mix_sources(
    documents: DataFrame, weights: Weights, config: MixtureConfig = MixtureConfig()
) -> Mixture:
    """Plan a mixture of ``(doc_id, text, source)`` rows in which each source meets its target to the nearest word.

    ``weights`` is either a mapping from source to weight (default 0) or a function that receives all sources in code
    point order. Null is a separate source and sorts last. Each target is capped at ``max_passes`` times the source's
    size, and the excess is redistributed to the other sources by weight. Only the last block of a source's epoch may
    be partial.

    Every row is a separate document, including duplicates and rows with a null id. Texts that are null or contain no
    words have size 0 and are never sampled; long texts span multiple blocks. Other columns pass through to
    ``Mixture.documents``. The result is deterministic for the same rows and config, regardless of partitioning.
    """
    spark = documents.sparkSession
    word_count = (
        F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = materialize(
        documents.select(
            *row_key(documents), "doc_id", F.col("source").cast("string"), word_count
        )
    )
    size_by_source = _collect_source_sizes(doc_sizes)
    names = list(size_by_source)
    sizes = list(size_by_source.values())
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_capped_shares(
        config.volume * sum(sizes),
        source_weights,
        [config.max_passes * size for size in sizes],
    )

    source_rows = zip(names, range(len(names)), sizes, targets, strict=True)
    sources = create_small_df(
        spark,
        source_rows,
        "name string, source_no int, source_size long, target double",
    )
    joined = doc_sizes.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")
    layout = materialize(_assign_word_offsets(joined, config.seed))
    slots = _build_slots(
        spark, np.array(sizes, np.int64), np.rint(targets).astype(np.int64), config
    )
    return Mixture(documents, layout, _build_spans(layout, slots, config.block_words))
