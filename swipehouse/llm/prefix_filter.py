"""Candidate filters for an exact set-similarity join (Xiao et al., 2008) over the word sets of lines.

When every set is sorted in the same global order, rarest word first, similar sets must share a word in a short *prefix*.
A *posting* is one prefix word of one line. All words before the first word two lines share count towards their symmetric
difference. The difference between the remaining suffixes is at least the gap in their lengths, and at least the Hamming
distance between their 128-bit parity bitmaps (Sandes et al., 2020). Pairs whose lower bound exceeds what the threshold
allows are pruned without verification.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from swipehouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    mix64,
    is_run_start,
)
from swipehouse.llm.bucket_counts import assign_buckets
from swipehouse.llm.documents import ROW_KEY
from swipehouse.llm.tasks import Columns, to_structured_array
from swipehouse.llm.words import hash_words

# Lines are keyed and ordered by document id and ``place``, which is half the row digest plus the line number.
LINE_KEY = ["doc", "place"]
PARITY_COLUMNS = ["parity_low", "parity_high"]
_LINE_FIELDS = "doc long, place long, size int, parity_low long, parity_high long"
SIGNATURE_SCHEMA = f"{_LINE_FIELDS}, number int, content long, prefix array<int>"
POSTING_SCHEMA = f"{_LINE_FIELDS}, position int, token int"
PROPOSAL_SCHEMA = f"{POSTING_SCHEMA}, other_doc long, other_place long, open boolean"
POSTING_DTYPE = np.dtype(
    {
        "names": [*PARITY_COLUMNS, *LINE_KEY, "size", "position", "token"],
        "formats": ["<i8"] * 4 + ["<i4"] * 3,
    }
)

# Every filter is relaxed by this tolerance so that rounding errors never cause false negatives.
_EPSILON = 1e-6
_COMPARISON_BATCH_SIZE = 1 << 19
_NO_CANDIDATE = np.iinfo(np.int64).max


def _parity_bits(tokens: np.ndarray) -> dict[str, np.ndarray]:
    """Return the single-bit mask that each token toggles in the parity bitmap."""
    bit_positions = tokens.astype(np.int64) & 127
    return {
        name: (bit_positions >> 6 == half) << (bit_positions & 63)
        for half, name in enumerate(PARITY_COLUMNS)
    }


def split_lines(batch: pa.RecordBatch) -> tuple[pa.Array, dict[str, np.ndarray]]:
    """Split a batch of keyed texts into lines and return them with their ``doc``, ``place`` and ``number``."""
    lines = pc.split_pattern(batch["text"], "\n")
    line_counts = lines.value_lengths().to_numpy()
    docs, digests = (np.repeat(batch[name].to_numpy(), line_counts) for name in ROW_KEY)
    line_numbers = concat_ranges(0, line_counts)
    return lines.flatten(), {
        "doc": docs,
        "place": (digests >> 1) + line_numbers,
        "number": line_numbers,
    }


def compute_signatures(
    batch: pa.RecordBatch, rarity: np.ndarray, threshold: float
) -> Columns:
    """Compute the hash, size, parity bitmap and prefix of each line's word set, skipping lines with no words."""
    texts, line_keys = split_lines(batch)
    word_counts, word_hashes = hash_words(texts)
    line_ids = lengths_to_segment_ids(word_counts)

    line_bits = len(word_counts).bit_length()
    rarity_keys = (
        rarity[assign_buckets(word_hashes, len(rarity))].astype(np.uint64) << 56
        | word_hashes >> 8
    )
    word_hashes = word_hashes[
        np.argsort(
            line_ids.view(np.uint64) << (64 - line_bits) | rarity_keys >> line_bits
        )
    ]
    distinct_mask = is_run_start(line_ids, word_hashes)
    line_ids, word_hashes = line_ids[distinct_mask], word_hashes[distinct_mask]

    offsets = run_offsets(line_ids)
    starts, sizes, line_ids = offsets[:-1], np.diff(offsets), line_ids[offsets[:-1]]
    prefix_sizes = (
        sizes
        - np.maximum(np.ceil(threshold * sizes - _EPSILON), 1).astype(np.int64)
        + 1
    )
    return {
        **{name: values[line_ids] for name, values in line_keys.items()},
        **{
            name: np.bitwise_xor.reduceat(bits, starts)
            for name, bits in _parity_bits(word_hashes).items()
        },
        "content": np.add.reduceat(mix64(word_hashes), starts).view(np.int64),
        "size": sizes,
        "prefix": to_list_array(
            lengths_to_offsets(prefix_sizes),
            word_hashes[concat_ranges(starts, prefix_sizes)].astype(np.int32),
        ),
    }


def build_postings(batch: pa.RecordBatch) -> np.ndarray:
    """Build postings from a batch of signatures. Each holds the parity bitmap of the suffix starting at its token."""
    lengths = batch["prefix"].value_lengths().to_numpy()
    tokens = batch["prefix"].flatten().to_numpy()
    line_fields = {
        name: np.repeat(batch[name].to_numpy(), lengths)
        for name in (*LINE_KEY, *PARITY_COLUMNS, "size")
    }
    for name, bits in _parity_bits(tokens).items():
        prefix_xor = np.bitwise_xor.accumulate(bits) ^ bits
        line_fields[name] ^= prefix_xor ^ np.repeat(
            prefix_xor[lengths_to_offsets(lengths)[:-1]], lengths
        )
    return to_structured_array(
        POSTING_DTYPE, token=tokens, position=concat_ranges(0, lengths), **line_fields
    )


def may_match(left: Column, right: Column, threshold: float) -> Column:
    """Check whether two postings of the same token pass the filters. The positional filter implies the length filter."""
    length_gap = F.abs(
        (left["size"] - left["position"]) - (right["size"] - right["position"])
    )
    hamming_distance = sum(
        F.bit_count(left[name].bitwiseXOR(right[name])) for name in PARITY_COLUMNS
    )
    lower_bound = (
        left["position"] + right["position"] + F.greatest(length_gap, hamming_distance)
    )
    return (
        lower_bound
        <= (1 - threshold) / (1 + threshold) * (left["size"] + right["size"]) + _EPSILON
    )


def find_candidates(
    postings: np.ndarray, split_tokens: np.ndarray, threshold: float
) -> Columns:
    """For each posting, find one earlier line that passes the filters, stopping as soon as one is found.

    A posting is marked ``open`` if it may have more candidates in this shard or, for ``split_tokens``, in another shard.
    Only postings that have a candidate or are open are returned.
    """
    keys = postings["token"].astype(np.int64) << 32 | postings["size"]
    order = np.argsort(keys)
    keys = keys[order]
    fields = {name: postings[name][order] for name in POSTING_DTYPE.names}
    *parity, doc, place, size, position, token = fields.values()

    # Posting lists are sorted by size, so the length filter and the posting's position limit the scan to one range.
    min_size = np.ceil(threshold * size - _EPSILON).astype(np.int64)
    max_size = np.minimum(
        (size - position) * (1 + threshold) / threshold - size + _EPSILON, 2**31
    ).astype(np.int64)
    cursor = np.searchsorted(keys, keys - size + min_size)
    end = np.searchsorted(keys, keys - size + max_size, side="right")

    candidate_counts = np.zeros(len(keys), np.int64)
    best = np.full(len(keys), _NO_CANDIDATE)
    active = np.flatnonzero(cursor < end)
    scan_width = 4
    while len(active):
        scan_width = max(1, min(2 * scan_width, _COMPARISON_BATCH_SIZE // len(active)))
        scan_counts = np.minimum(scan_width, end[active] - cursor[active])
        left, right = np.repeat(active, scan_counts), concat_ranges(
            cursor[active], scan_counts
        )
        left_size = size[left]
        left_position = position[left]
        right_size = size[right]
        right_position = position[right]
        length_gap = np.abs((left_size - left_position) - (right_size - right_position))
        hamming_distance = sum(
            np.bitwise_count((half[left] ^ half[right]).view(np.uint64))
            for half in parity
        )
        lower_bound = (
            left_position + right_position + np.maximum(length_gap, hamming_distance)
        )
        passed = np.flatnonzero(
            lower_bound
            <= (1 - threshold) / (1 + threshold) * (left_size + right_size) + _EPSILON
        )
        left, right, lower_bound = (
            left[passed],
            right[passed],
            lower_bound[passed].astype(np.int64),
        )
        is_earlier = (doc[right] < doc[left]) | (doc[right] == doc[left]) & (
            place[right] < place[left]
        )
        np.add.at(candidate_counts, left[is_earlier], 1)
        np.minimum.at(
            best, left[is_earlier], lower_bound[is_earlier] << 32 | right[is_earlier]
        )
        cursor[active] += scan_counts
        active = active[
            (candidate_counts[active] == 0) & (cursor[active] < end[active])
        ]

    is_open = (candidate_counts > 1) | (cursor < end) | np.isin(token, split_tokens)
    output_indices = np.flatnonzero((candidate_counts > 0) | is_open)
    is_unmatched = candidate_counts[output_indices] == 0
    candidate_indices = np.where(is_unmatched, 0, best[output_indices] & 0xFFFFFFFF)
    return {
        **{name: values[output_indices] for name, values in fields.items()},
        "other_doc": pa.array(doc[candidate_indices], mask=is_unmatched),
        "other_place": pa.array(place[candidate_indices], mask=is_unmatched),
        "open": is_open[output_indices],
    }
