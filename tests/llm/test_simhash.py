from __future__ import annotations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from swipehouse.llm import queries, simhash
from swipehouse.llm.vantage import VantageTree, find_near_duplicate_pairs
from tests.compare import rows_of
from tests.llm.compare import assert_rows_equal
from tests.llm.made_up import split_lowercase_words, table


def compute_reference_fingerprint(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def plain_groups(rows) -> list[tuple]:
    fingerprints = [compute_reference_fingerprint(row["text"]) for row in rows]
    groups = {fp: {fp} for fp in fingerprints}
    for left in groups:
        for right in groups:
            if (left ^ right).bit_count() <= 2:
                groups.update(
                    dict.fromkeys(merged := groups[left] | groups[right], merged)
                )
    docs = [(row["doc_id"], fp) for row, fp in zip(rows, fingerprints, strict=True)]
    docs_with_id = [(doc_id, fp) for doc_id, fp in docs if doc_id is not None]
    min_doc_ids = {
        key: min(
            (doc_id for doc_id, fp in docs_with_id if fp in groups[key]), default=None
        )
        for key in groups
    }
    return [
        (doc_id, f"{fp:016x}", min_doc_ids[fp], min(groups[fp])) for doc_id, fp in docs
    ]


def test_groups_match_brute_force(spark, documents, plain_groups, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        queries.simhash_groups(spark, str(tmp_path)),
        [group[:3] for group in plain_groups],
    )


def test_deduplication_keeps_one_full_row_per_group(documents, plain_groups):
    deduped_df = simhash.drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    groups = {row[2:] for row in plain_groups}
    assert_rows_equal(
        deduped_df.select("doc_id", "fingerprint"),
        [(min_doc_id, "theirs") for min_doc_id, _ in groups],
    )


@pytest.mark.parametrize("max_distance", [2, 3])
def test_finds_each_near_duplicate_pair_once_across_shards(spark, max_distance):
    rng = np.random.default_rng(5)
    base_points = rng.integers(0, 2**64, 600, np.uint64)
    bit_flips = [1 << rng.integers(0, 64, 600, np.uint64) for _ in range(4)]
    dense_cluster = base_points[0] ^ rng.integers(0, 2**11, 400, np.uint64)
    points = np.unique(
        np.concatenate(
            [*np.bitwise_xor.accumulate([base_points, *bit_flips]), dense_cluster]
        )
    )
    left_idx, right_idx = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    )
    signed = points.view(np.int64).tolist()

    fingerprints_df = table(
        spark, [{"fingerprint": fp} for fp in signed], "fingerprint long"
    )
    pairs = rows_of(
        find_near_duplicate_pairs(fingerprints_df, max_distance, shard_rows=200)
    )
    assert sorted(map(sorted, pairs)) == sorted(
        sorted((signed[i], signed[j])) for i, j in zip(left_idx, right_idx, strict=True)
    )


def test_vantage_tree_is_balanced_and_search_prunes_most_leaves():
    points = np.random.default_rng(6).integers(0, 2**64, 50_000, np.uint64)
    tree = VantageTree.grow(points, leaves=1024)
    assert np.bincount(tree.home(points)).max() < 3 * len(points) / 1024
    assert len(tree.reach(points, 2)[0]) / len(points) < 1024 / 25


def test_tied_vote_leaves_bit_unset():
    common_bits = xxh64_intdigest(b"a b c", 42) & xxh64_intdigest(b"b c d", 42)
    assert simhash.compute_simhash(b"A b\nc\td") % 2**64 == common_bits


def test_empty_input(no_documents):
    assert simhash.find_near_duplicate_groups(no_documents).isEmpty()
