from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from swipehouse.llm import queries
from swipehouse.llm.draws import allocate_capped_shares, sample_batch_counts, permute
from swipehouse.llm.mixing import MixtureConfig, mix_sources
from tests.compare import assert_frames_equal
from tests.llm.compare import assert_rows_equal
from tests.llm.made_up import make_document, table, split_words

RECIPE = MixtureConfig(volume=1.5, max_passes=2, block_words=32, shard_blocks=50)


def compute_reference_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        remaining, uncapped = 1.5 * sum(sizes.values()) - sum(capped.values()), [
            source for source in sources if source not in capped
        ]
        targets = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 2.0 * sizes[source]
                for source in uncapped
                if targets[source] > 2 * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


def sum_by_key(rows, key: str, value_fn) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[key]] += value_fn(row)
    return totals


@pytest.fixture(scope="module")
def mixture(documents):
    return mix_sources(documents, queries.cycled_weights, RECIPE)


@pytest.fixture(scope="module")
def usage(mixture):
    return mixture.usage().toArrow()


def test_sources_meet_targets_with_at_most_two_passes_per_document(usage, rows):
    sizes = sum_by_key(rows, "source", lambda row: len(split_words(row["text"])))
    targets = compute_reference_targets(sizes)
    source_stats = {source: (size, targets[source]) for source, size in sizes.items()}
    expected = [
        (row["doc_id"], len(split_words(row["text"])), *source_stats[row["source"]])
        for row in rows
    ]
    assert_rows_equal(
        usage.select(["doc_id", "size", "source_size", "target"]), expected
    )
    sampled_counts = sum_by_key(usage.to_pylist(), "source", lambda row: row["taken"])
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in usage.to_pylist())


def test_blocks_are_full_and_shards_are_mixed(mixture, usage):
    blocks = mixture.blocks().collect()
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(n, 50) for n in range(len(blocks))
    ]
    sampled_counts = sum_by_key(usage.to_pylist(), "source", lambda row: row["taken"])
    assert (
        sum_by_key(blocks, "source", lambda block: len(block.words)) == sampled_counts
    )
    assert (
        max(sum_by_key(blocks, "source", lambda block: len(block.words) != 32).values())
        <= RECIPE.max_passes
    )
    assert len({block.source for block in blocks if block.shard == 0}) > 2


def test_mixed_document_word_counts_match_usage(mixture, usage, documents):
    mixed = mixture.documents().toArrow()
    assert mixed.column_names == documents.columns
    word_counts = sum_by_key(
        mixed.to_pylist(), "doc_id", lambda row: len(split_words(row["text"]))
    )
    assert word_counts == sum_by_key(
        usage.to_pylist(), "doc_id", lambda row: row["taken"]
    )


def test_mixture_is_independent_of_partitioning(mixture, documents, at_scale):
    assert_frames_equal(
        mix_sources(documents.repartition(5), queries.cycled_weights, RECIPE).spans,
        mixture.spans,
    )


def test_single_pass_emits_each_word_once_and_excludes_unlisted_sources(spark):
    words = [f"w{i:03d}" for i in range(100)]
    documents_df = table(
        spark,
        [
            make_document(1, " \n".join(words)),
            make_document(2, "left out", source="other"),
        ],
    )
    blocks = (
        mix_sources(
            documents_df, {"web": 1}, MixtureConfig(max_passes=1, block_words=8)
        )
        .blocks()
        .orderBy("slot")
        .collect()
    )
    unshuffled_blocks = [words[i : i + 8] for i in range(0, 100, 8)]
    assert (
        sorted(block.words for block in blocks)
        == unshuffled_blocks
        != [block.words for block in blocks]
    )


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    assert allocate_capped_shares(100, [5, 2, 1, 0], [10, 50, 500, 500]) == [
        10,
        50,
        40,
        0,
    ]


def test_batches_are_full_and_exhaust_quotas():
    quotas = np.array([5000, 0, 2000, 1003])
    batch_counts = sample_batch_counts(quotas, 100, np.random.default_rng(1))
    assert batch_counts.sum(axis=0).tolist() == quotas.tolist() and batch_counts.sum(
        axis=1
    ).tolist() == [100] * 80 + [3]
    assert (
        batch_counts[:40, 0].mean() == pytest.approx(62.5, abs=3)
        and batch_counts[:40, 0].std() > 2
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutation_contains_each_index_once(size):
    permuted = permute(
        np.arange(size), np.full(size, size), np.full(size, 9, np.uint64)
    )
    assert sorted(permuted) == list(range(size))


def test_empty_input_and_null_text(spark, no_documents):
    assert mix_sources(no_documents, queries.cycled_weights).usage().isEmpty()
    null_text_mixture = mix_sources(
        table(spark, [make_document(1, None)]), queries.cycled_weights
    )
    assert_rows_equal(null_text_mixture.usage(), [(1, 0, 0, 0.0, 0, "web")])
