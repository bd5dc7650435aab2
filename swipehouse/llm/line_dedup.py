"""Near-duplicate line removal using an exact set-similarity join.

1. Count word frequencies across the corpus to order each line's words by rarity.
2. Deduplicate lines with identical word sets, keeping the first. This happens map-side where possible.
3. Use prefix, length and positional filters to select one earlier candidate per posting, then verify Jaccard similarity.
4. Join the few unmatched lines that may have more candidates against all of those candidates.

One match is enough to drop a line, so a near-duplicate cluster costs a few comparisons per line instead of one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipehouse.llm import prefix_filter
from swipehouse.llm.arrays import mix64
from swipehouse.llm.bucket_counts import count_keys_by_bucket
from swipehouse.llm.documents import (
    has_word,
    wrap_with_row_key,
    let,
    lower_ascii,
    row_key,
    sanitize_text,
    extract_words,
)
from swipehouse.llm.key_filter import BloomFilter
from swipehouse.llm.prefix_filter import (
    LINE_KEY,
    PARITY_COLUMNS,
    POSTING_DTYPE,
    POSTING_SCHEMA,
    PROPOSAL_SCHEMA,
    SIGNATURE_SCHEMA,
)
from swipehouse.llm.tasks import (
    PACKET_SCHEMA,
    Columns,
    materialize_and_cleanup,
    map_batches,
    map_shards,
    pack_records,
    unpack_records,
)
from swipehouse.llm.words import hash_words
from swipehouse.operators.hot_keys import (
    MAX_SHUFFLE_PARTITIONS,
    get_shuffle_partition_count,
)
from swipehouse.scratch import materialize, materialize_with_count

JACCARD_THRESHOLD = 0.8
SHARD_POSTINGS = 400_000

# Word frequencies are approximated with a fixed number of hash buckets. The join is exact for any word order;
# more accurate frequencies only reduce the number of candidate pairs.
_FREQUENCY_BUCKETS = 1 << 22
_SAMPLES_PER_SALT = 50
_OTHER_LINE_KEY = ["other_doc", "other_place"]


def _get_distinct_signatures(texts: DataFrame, threshold: float) -> DataFrame:
    """Return the signature of the first line with each distinct word set."""
    word_counts = count_keys_by_bucket(
        texts, lambda batch: hash_words(batch)[1], _FREQUENCY_BUCKETS
    )
    log_frequencies = texts.sparkSession.sparkContext.broadcast(
        (4 * np.log2(word_counts + 1)).astype(np.uint8)
    )
    signatures = map_batches(
        texts,
        lambda batch: prefix_filter.compute_signatures(
            batch, log_frequencies.value, threshold
        ),
        SIGNATURE_SCHEMA,
    )
    deduplicated = signatures.groupBy("content", "size", *PARITY_COLUMNS).agg(
        F.min(F.struct(*LINE_KEY, "number", "prefix")).alias("first")
    )
    return deduplicated.select("first.*", "size", *PARITY_COLUMNS)


@dataclass(frozen=True)
class _SaltedSharding:
    """Shards postings by token, salting hot tokens to avoid skew. ``lanes`` holds each hot token's salt count."""

    shards: int
    split_tokens: np.ndarray
    lanes: np.ndarray

    @classmethod
    def plan(cls, signatures: DataFrame, shard_postings: int) -> _SaltedSharding:
        total_postings = signatures.agg(F.sum(F.size("prefix"))).first()[0] or 0
        num_shards = max(
            get_shuffle_partition_count(signatures.sparkSession),
            math.ceil(total_postings / shard_postings),
        )
        postings_per_salt = max(
            shard_postings // 4, total_postings // MAX_SHUFFLE_PARTITIONS, 1
        )
        fraction = min(1.0, _SAMPLES_PER_SALT / postings_per_salt)
        sampled = signatures.sample(fraction=fraction, seed=1).select(
            F.explode("prefix").alias("token")
        )
        salt_counts = sampled.groupBy("token").agg(
            F.ceil(F.count("*") / (fraction * postings_per_salt)).alias("lanes")
        )
        hot_tokens = salt_counts.where("lanes > 1").toArrow().sort_by("token")
        return cls(
            num_shards,
            hot_tokens["token"].to_numpy(),
            np.minimum(hot_tokens["lanes"].to_numpy(), num_shards),
        )

    def place(self, postings: np.ndarray | Columns) -> tuple[np.ndarray, np.ndarray]:
        """Return each posting's salt and the salt count of its token."""
        tokens = postings["token"]
        salts = np.zeros(len(tokens), np.int64)
        salt_counts = np.ones(len(tokens), np.int64)
        hot_indices = np.flatnonzero(np.isin(tokens, self.split_tokens))
        salt_counts[hot_indices] = self.lanes[
            np.searchsorted(self.split_tokens, tokens[hot_indices])
        ]
        salts[hot_indices] = (
            mix64(postings["place"][hot_indices].view(np.uint64)).view(np.int64)
            % salt_counts[hot_indices]
        )
        return salts, salt_counts


def _generate_initial_candidates(
    signatures: DataFrame, sharding: _SaltedSharding, threshold: float
) -> DataFrame:
    def partition_postings(batch: pa.RecordBatch) -> Columns:
        postings = prefix_filter.build_postings(batch)
        return pack_records(
            (postings["token"] + sharding.place(postings)[0]) % sharding.shards,
            postings,
        )

    def find_shard_candidates(batches: Iterator[pa.RecordBatch]) -> Columns:
        postings = np.concatenate(
            [unpack_records(batch, POSTING_DTYPE) for batch in batches]
        )
        candidates = prefix_filter.find_candidates(
            postings, sharding.split_tokens, threshold
        )
        return {**candidates, "lanes": sharding.place(candidates)[1]}

    return map_shards(
        map_batches(signatures, partition_postings, PACKET_SCHEMA),
        find_shard_candidates,
        f"{PROPOSAL_SCHEMA}, lanes int",
    )


def _generate_all_candidates(
    unresolved: DataFrame,
    signatures: DataFrame,
    sharding: _SaltedSharding,
    threshold: float,
) -> DataFrame:
    """Pair each ``unresolved`` posting with every earlier line that passes the filters."""
    token_filter = BloomFilter.broadcast(unresolved.select("token"))

    def build_filtered_postings(batch: pa.RecordBatch) -> Columns:
        postings = prefix_filter.build_postings(batch)
        postings = postings[token_filter.value.may_hold(postings["token"])]
        return {
            **{name: postings[name].copy() for name in POSTING_DTYPE.names},
            "lane": sharding.place(postings)[0],
        }

    other_postings = map_batches(
        signatures, build_filtered_postings, f"{POSTING_SCHEMA}, lane int"
    )
    posting = F.struct(
        F.struct(*LINE_KEY).alias("line"), "size", "position", *PARITY_COLUMNS
    )
    probes = unresolved.select(
        "token",
        F.expr("explode(sequence(0, lanes - 1))").alias("lane"),
        posting.alias("one"),
    )
    joined = probes.join(
        other_postings.select("token", "lane", posting.alias("other")),
        ["token", "lane"],
    )
    candidates = joined.where("other.line < one.line").where(
        prefix_filter.may_match(F.col("one"), F.col("other"), threshold)
    )
    return candidates.select("one.line.*", "other.line.*").toDF(
        *LINE_KEY, *_OTHER_LINE_KEY
    )


def _fetch_line_texts(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the text of both lines in each pair.

    A Bloom filter avoids shuffling the documents, so the result may include a few false positives.
    """
    line_filter = BloomFilter.broadcast(
        pairs.selectExpr("stack(2, place, other_place)")
    )

    def filter_lines(batch: pa.RecordBatch) -> Columns:
        lines, line_keys = prefix_filter.split_lines(batch)
        mask = line_filter.value.may_hold(line_keys["place"])
        return {
            **{name: line_keys[name][mask] for name in LINE_KEY},
            "line": lines.filter(mask),
        }

    return map_batches(
        texts, filter_lines, "doc long, place long, line string"
    ).distinct()


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Return the keys of lines whose word-set Jaccard similarity to any candidate is at least ``threshold``."""
    line_texts = materialize(_fetch_line_texts(texts, pairs))
    # In this order no later step relies on a join's partitioning, so Spark can split the skewed partition of a line
    # with many candidates.
    text_pairs = (
        pairs.distinct()
        .join(line_texts, LINE_KEY)
        .join(line_texts.toDF(*_OTHER_LINE_KEY, "other_line"), _OTHER_LINE_KEY)
    )
    numerator, denominator = Fraction(threshold).limit_denominator().as_integer_ratio()

    def meets_threshold(sets: Column) -> Column:
        intersection_size = F.size(F.array_intersect(sets[0], sets[1]))
        union_size = F.size(F.array_union(sets[0], sets[1]))
        return (
            intersection_size.cast("long") * denominator
            >= union_size.cast("long") * numerator
        )

    word_sets = F.array(
        *[extract_words(lower_ascii(F.col(name))) for name in ("line", "other_line")]
    )
    return (
        text_pairs.where(let(word_sets, meets_threshold)).select(*LINE_KEY).distinct()
    )


def _find_retained_lines(
    texts: DataFrame, threshold: float, shard_postings: int
) -> DataFrame:
    """Return, per document, the ``numbers`` of the lines that contain words and match no earlier line."""
    signatures = materialize(_get_distinct_signatures(texts, threshold))
    sharding = _SaltedSharding.plan(signatures, shard_postings)
    initial_candidates = materialize(
        _generate_initial_candidates(signatures, sharding, threshold)
    )
    matched = materialize(
        _verify_candidates(
            initial_candidates.select(*LINE_KEY, *_OTHER_LINE_KEY).dropna(),
            texts,
            threshold,
        )
    )
    unresolved, unresolved_count = materialize_with_count(
        initial_candidates.where("open").join(matched, LINE_KEY, "left_anti")
    )
    if unresolved_count:
        candidates = materialize(
            _generate_all_candidates(unresolved, signatures, sharding, threshold)
        )
        matched = matched.union(_verify_candidates(candidates, texts, threshold))
    retained = signatures.join(matched, LINE_KEY, "left_anti")
    return retained.groupBy("doc", F.expr("place - number AS origin")).agg(
        F.collect_list("number").alias("numbers")
    )


def remove_similar_lines(
    documents: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shard_postings: int = SHARD_POSTINGS,
    counts: bool = True,
) -> DataFrame:
    """Remove near-duplicate lines from ``text``. If ``counts`` is set, add the original ``n_lines`` and ``n_removed``.

    Lines are split on ``\\n``. A line is removed if its ASCII-lowercased word set has a Jaccard similarity of at least
    ``threshold`` with that of any earlier line, retained or not. Lines are ordered by ``doc_id`` (nulls last), then
    row hash, then line number. Identical rows are treated as one document and all get the same result. Lines without
    words are always retained, and null text stays null and has no lines. Other columns pass through unless the count
    columns overwrite them.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    texts = documents.select(*row_key(documents), sanitize_text())
    retained = materialize_and_cleanup(
        documents.sparkSession,
        lambda: _find_retained_lines(texts, threshold, shard_postings),
    )

    def select_retained_lines(lines: Column) -> Column:
        blank_indices = F.array_compact(
            F.transform(lines, lambda line, i: F.when(~has_word(line), i))
        )
        retained_indices = F.sort_array(
            F.concat(F.coalesce("numbers", F.array()), blank_indices)
        )
        return F.struct(
            F.array_size(lines).alias("n_lines"),
            F.transform(retained_indices, lambda i: lines[i]).alias("lines"),
        )

    # A shuffle hash join built from the line numbers avoids sorting the texts, which are a hundred times larger.
    rows = wrap_with_row_key(documents).withColumn("origin", F.shiftright("digest", 1))
    joined = rows.join(retained.hint("shuffle_hash"), ["doc", "origin"], "left")
    deduplicated = joined.select(
        "row",
        F.inline(
            F.transform(F.array(F.split("row.text", "\n")), select_retained_lines)
        ),
    )
    row = F.col("row").withField("text", F.array_join("lines", "\n"))
    if counts:
        for name, count in {
            "n_lines": F.col("n_lines"),
            "n_removed": F.col("n_lines") - F.array_size("lines"),
        }.items():
            row = row.withField(name, F.coalesce(count, F.lit(0)).cast("long"))
    return deduplicated.select(row.alias("row")).select("row.*")
