from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from swipehouse.llm import queries
from swipehouse.llm.suffix_tree import GrowthCriteria, SuffixTreeModel
from swipehouse.llm.weight_join import JoinSizes
from tests.llm.compare import assert_rows_equal
from tests.llm.made_up import make_document, split_lowercase_words, table
from tests.probes import recording

BEGIN, END = " begin", " end"


def events(text: str | None) -> list[tuple[list[tuple], str]]:
    """Return a (contexts, token) pair for each token, with contexts ordered from empty to longest."""
    tokens = [BEGIN] * 3 + [*split_lowercase_words(text), END]
    return [
        ([tuple(tokens[i - depth : i]) for depth in range(4)], tokens[i])
        for i in range(3, len(tokens))
    ]


class ReferenceSuffixTree:
    """Dictionary-based reference model that traverses the tree to each token's longest matching suffix."""

    def __init__(
        self, texts: list[str | None], growth: GrowthCriteria = GrowthCriteria()
    ):
        self.following = defaultdict(Counter)
        for contexts, token in (event for text in texts for event in events(text)):
            for context in contexts:
                self.following[context][token] += 1
        self.root = self.following[()]
        self.totals = {
            context: word_counts.total()
            for context, word_counts in self.following.items()
        }
        self.frequent = {
            context
            for context, total in self.totals.items()
            if context and total >= growth.min_count
        }
        self.retained = {
            context
            for context in self.frequent
            if self.evidence(context)
            >= max(growth.min_evidence, growth.min_divergence * self.totals[context])
        }

    def evidence(self, context: tuple) -> float:
        word_counts = self.following[context]
        parent_counts = self.following[context[1:]]
        evidence = 0.0
        for word, count in word_counts.items():
            parent_prob = (parent_counts[word] - 1) / (self.totals[context[1:]] - 1)
            ratio = (
                len(word_counts) - 1
                if count == 1
                else len(word_counts) + (count - 2) / parent_prob
            )
            evidence += count * math.log(ratio / (self.totals[context] - 1))
        return evidence

    def probability(self, contexts: list[tuple], token: str) -> float:
        prob = (self.root[token] + 1) / (self.totals[()] + len(self.root) + 1)
        for context in filter(self.retained.__contains__, contexts):
            word_counts = self.following[context]
            prob = (
                max(word_counts[token] - 1, 0) + len(word_counts) * prob
            ) / self.totals[context]
        return prob

    def result(self, text: str | None) -> tuple:
        pairs = events(text)
        scores = [
            sum(
                math.log10(self.probability(contexts[:order], token))
                for contexts, token in pairs
            )
            for order in (1, 4)
        ]
        return (
            len(pairs),
            sum(token in self.root for _, token in pairs),
            self.totals[()],
            *scores,
        )


def test_sharded_scores_match_reference_model(spark, documents, rows):
    rng = random.Random(8)
    phrases = ["the of and bala", "of of and bale", "the bali balo", "and bali balu"]
    train_rows = rows[::2] + [
        make_document(n, " ".join(rng.choices(phrases, k=30))) for n in range(20)
    ]
    reference = ReferenceSuffixTree([row["text"] for row in train_rows])
    assert (
        set(map(len, reference.retained)) == {1, 2, 3}
        and len(reference.retained) < len(reference.frequent) / 2
    )
    contexts = events("the of and")[-1][0]
    assert sum(
        reference.probability(contexts, word) for word in [*reference.root, "unknown"]
    ) == pytest.approx(1)

    model = SuffixTreeModel.train(table(spark, train_rows))
    scored_df = model.score(
        documents, JoinSizes(20, shard_keys=500, cell_text_bytes=30_000)
    )
    assert_rows_equal(
        scored_df, [(row["doc_id"], *reference.result(row["text"])) for row in rows]
    )


def test_partial_aggregation_of_frequent_words_preserves_scores(spark):
    rng = random.Random(17)
    phrases = ["the of the", "the bali balo", "and the balu", "of and the"]
    train_rows = [
        make_document(n, " ".join(rng.choices(phrases, k=n % 3))) for n in range(300)
    ]
    # The bigram "rare the" occurs once in each of two partitions, so its count exceeds 1 only after merging.
    train_rows = [
        make_document(300, "rare the" + " rare" * 9),
        *train_rows,
        make_document(301, "rare the"),
    ]
    reference = ReferenceSuffixTree([row["text"] for row in train_rows])
    train_df = table(spark, train_rows)
    assert ("rare",) in reference.retained

    model = SuffixTreeModel.train(
        train_df.repartitionByRange(4, train_df.doc_id % 4), shard_tokens=150
    )
    assert reference.root["the"] > reference.root[END] > 4 * model.contexts.count()
    assert_rows_equal(
        model.score(train_df),
        [(row["doc_id"], *reference.result(row["text"])) for row in train_rows],
    )


def test_retains_rare_context_regardless_of_corpus_size(spark):
    # Synthetic corpus: one passage at the minimum candidate count, one just below it, and a large amount of filler.
    filler = "the of and " * 100
    at_threshold = "bala bale bali balo"
    below_threshold = "dala dale dali dalo"
    texts = [filler] * 3000 + [at_threshold] * 8 + [below_threshold] * 7
    reference = ReferenceSuffixTree(texts)
    assert (
        reference.totals[()] > 900_000
        and ("bala",) in reference.retained
        and ("dala",) not in reference.frequent
    )

    model = SuffixTreeModel.train(
        table(spark, [make_document(*case) for case in enumerate(texts)])
    )
    cases = list(enumerate([filler, at_threshold, below_threshold, "bala the"]))
    scored_df = model.score(
        table(spark, [make_document(*case) for case in cases]),
        JoinSizes(broadcast_keys=2),
    )
    assert_rows_equal(
        scored_df, [(doc_id, *reference.result(text)) for doc_id, text in cases]
    )
    assert (model.contexts.count() - 1, model.retained.count()) == (
        len(reference.frequent),
        len(reference.retained),
    )


def test_large_corpus_is_shuffled_in_batches_and_only_model_checkpoints_remain(
    spark, documents, rows
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    with recording(spark) as train_metrics:
        model = SuffixTreeModel.train(documents, shard_tokens=2000)
    model_files = {
        Path(file).name
        for df in (model.contexts, model.retained, model.table)
        for file in df.inputFiles()
    }
    assert {
        file.name for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    } == model_files
    assert (
        sum(
            "FlatMapGroupsInArrow" in plan and "count_0" in plan
            for plan in train_metrics.plans
        )
        == 2
    )

    with recording(spark) as score_metrics:
        scored_df = model.score(
            documents, JoinSizes(20, shard_keys=2000, cell_text_bytes=30_000)
        )
    assert sum("FlatMapCoGroupsInArrow" in plan for plan in score_metrics.plans) == 2
    reference = ReferenceSuffixTree([row["text"] for row in rows])
    assert_rows_equal(
        scored_df, [(row["doc_id"], *reference.result(row["text"])) for row in rows]
    )


def test_corpus_with_many_shards_splits_large_shuffles_into_four_batches(
    spark, documents, rows
):
    with recording(spark) as train_metrics:
        model = SuffixTreeModel.train(documents, shard_tokens=500)
    assert (
        sum(
            "FlatMapGroupsInArrow" in plan and "count_0" in plan
            for plan in train_metrics.plans
        )
        == 4
    )
    assert sum("lift" in plan for plan in train_metrics.plans) == 4

    with recording(spark) as score_metrics:
        scored_df = model.score(
            documents, JoinSizes(20, shard_keys=200, cell_text_bytes=3000)
        )
    assert sum("FlatMapCoGroupsInArrow" in plan for plan in score_metrics.plans) == 4
    reference = ReferenceSuffixTree([row["text"] for row in rows])
    assert_rows_equal(
        scored_df, [(row["doc_id"], *reference.result(row["text"])) for row in rows]
    )


def test_training_and_scoring_each_scan_text_once_regardless_of_batch_count(
    spark, documents
):
    with recording(spark) as train_metrics:
        model = SuffixTreeModel.train(documents, shard_tokens=500)
    with recording(spark) as score_metrics:
        model.score(
            documents, JoinSizes(20, shard_keys=200, cell_text_bytes=3000)
        ).collect()
    assert [
        sum("text:string" in plan for plan in metrics.plans)
        for metrics in (train_metrics, score_metrics)
    ] == [1, 1]


@pytest.mark.parametrize(
    "growth",
    [GrowthCriteria(max_depth=1), GrowthCriteria(2, 2, -9.0, -99.0), GrowthCriteria()],
)
def test_tree_with_skewed_contexts_matches_reference_model(spark, growth):
    # The synthetic texts share a prefix, so some contexts at every depth are too frequent for one shard.
    rng = random.Random(23)
    phrases = [
        "the of and bala",
        "the of and bale",
        "the of bali",
        "balo of and balu",
        "dala",
        "dale the",
        "",
    ]
    texts = [
        f"the of and {' '.join(rng.choices(phrases, k=n % 5))} w{n % 40}"
        for n in range(200)
    ] + [None, "lone"]
    reference = ReferenceSuffixTree(texts, growth)
    df = table(spark, [make_document(*case) for case in enumerate(texts)])
    reference.retained = {
        context
        for context in reference.retained
        if len(context) <= growth.max_depth
        and len(reference.following[context]) < reference.totals[context]
    }
    assert (
        len(
            {
                (len(context), reference.totals[context] > 150)
                for context in reference.retained
            }
        )
        == 2 * growth.max_depth
    )

    model = SuffixTreeModel.train(df, growth, shard_tokens=150)
    assert_rows_equal(
        model.score(df),
        [(doc_id, *reference.result(text)) for doc_id, text in enumerate(texts)],
    )
    nodes = sorted(
        (row.total, round(row.escape * row.total)) for row in model.retained.collect()
    )
    assert nodes == sorted(
        (reference.totals[context], len(reference.following[context]))
        for context in reference.retained
    )


def test_named_query_outperforms_unigram_baseline_on_held_out_fold(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    held_out = {
        row["doc_id"]: crc32(str(row["doc_id"]).encode()) % 7 == 2 for row in docs
    }
    reference = ReferenceSuffixTree(
        [row["text"] for row in docs if not held_out[row["doc_id"]]]
    )
    scores = queries.suffix_tree_scores(spark, sample_dir).toArrow()
    assert_rows_equal(
        scores,
        [
            (row["doc_id"], held_out[row["doc_id"]], *reference.result(row["text"]))
            for row in docs
        ],
    )
    gains = [
        row["score"] - row["base_score"]
        for row in scores.to_pylist()
        if row["held_out"]
    ]
    assert sum(gain > 0 for gain in gains) > 0.8 * len(gains)


def test_handles_empty_training_and_scoring_input(spark, no_documents):
    empty_model = SuffixTreeModel.train(no_documents)
    assert empty_model.score(no_documents).isEmpty()
    assert_rows_equal(
        empty_model.score(table(spark, [make_document(1, "a b")])),
        [(1, 3, 0, 0, 0.0, 0.0)],
    )
