from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from swipehouse.llm import perplexity_filter, queries
from swipehouse.llm.kneser_ney import KneserNeyModel
from swipehouse.llm.sampling import SampleLimit
from swipehouse.llm.weight_join import JoinSizes
from tests.compare import rows_of
from tests.llm.compare import assert_rows_equal
from tests.llm.made_up import make_document, split_lowercase_words, table

BEGIN, END = " begin", " end"


def extract_trigrams(text: str | None) -> list[tuple]:
    tokens = [BEGIN, BEGIN, *split_lowercase_words(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the standard Kneser-Ney recursion."""

    def __init__(self, texts: list[str | None]):
        self.following = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in extract_trigrams(text))
        for order in (3, 2, 1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            count_freqs, self.discounts[order] = Counter(counts.values()), [
                0,
                0.5,
                1,
                1.5,
            ]
            if all(count_freqs[count] for count in (1, 2, 3, 4)):
                estimates = [
                    n
                    - (n + 1)
                    * count_freqs[1]
                    / (count_freqs[1] + 2 * count_freqs[2])
                    * count_freqs[n + 1]
                    / count_freqs[n]
                    for n in (1, 2, 3)
                ]
                self.discounts[order] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[order]
                )
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: (
                word_counts.total(),
                sum(
                    self.discounts[len(context) + 1][min(n, 3)]
                    for n in word_counts.values()
                ),
            )
            for context, word_counts in self.following.items()
        }

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.following[()]) + 1)
        )
        if ngram[:-1] not in self.totals:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.following[ngram[:-1]][ngram[-1]],
            self.totals[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total


@pytest.fixture(scope="module")
def model(spark, rows) -> KneserNeyModel:
    return KneserNeyModel.train(table(spark, rows[::2]))


@pytest.fixture(scope="module")
def plain(rows) -> ReferenceKneserNey:
    return ReferenceKneserNey([row["text"] for row in rows[::2]])


def test_sharded_scores_match_reference(documents, rows, model, plain):
    scored_df = model.score(
        documents.select("doc_id", "text"),
        JoinSizes(50, shard_keys=15_000, cell_text_bytes=30_000),
    )
    doc_ngrams = [(row["doc_id"], extract_trigrams(row["text"])) for row in rows]
    assert_rows_equal(
        scored_df,
        [
            (
                doc_id,
                len(ngrams),
                sum(math.log10(plain.probability(ngram)) for ngram in ngrams),
            )
            for doc_id, ngrams in doc_ngrams
        ],
    )


def test_reference_probabilities_sum_to_one(plain):
    for context in [(BEGIN, BEGIN), ("the", "of"), ("never", "seen")]:
        probs = [
            plain.probability((*context, word))
            for word in [*plain.following[()], "unknown"]
        ]
        assert sum(probs) == pytest.approx(1)


def test_applies_quantile_threshold_per_language(documents, rows, model):
    classified_rows = perplexity_filter.classify(
        documents, model, keep_quantile=0.75
    ).collect()
    assert Counter(row.doc_id for row in classified_rows) == Counter(
        row["doc_id"] for row in rows
    )
    assert {row.kept for row in classified_rows if row.n_tokens == 1} == {False}
    for lang in ("en", "fr", None):
        lang_rows = sorted(
            (row for row in classified_rows if row.lang == lang and row.n_tokens > 1),
            key=lambda row: row.perplexity,
        )
        quantile = lang_rows[math.ceil(0.75 * len(lang_rows)) - 1].perplexity
        assert all(quantile <= row.threshold < 1.003 * quantile for row in lang_rows)
        assert all(row.kept == (row.perplexity <= row.threshold) for row in lang_rows)


def test_drops_low_quality_and_keeps_held_out_high_quality_documents(
    spark, sample_dir, tmp_path
):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    labels_df.where("doc_id % 3 != 0").write.parquet(str(tmp_path / "labels.parquet"))
    held_out_df = labels_df.where("quality = 0 OR doc_id % 3 = 0")
    classified_df = queries.perplexity_verdicts(spark, str(tmp_path)).join(
        held_out_df, "doc_id"
    )
    keep_rates = dict(
        rows_of(classified_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))))
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.4


def test_trains_on_all_trusted_texts_regardless_of_count_or_length(spark):
    # Each synthetic text contains a unique word, and the last text alone exceeds 12 MB.
    texts = [f"the bala{i}" for i in range(10_500)] + [f"{'dalo' * 4000} " * 800]
    trusted_df = table(
        spark, [make_document(*case) for case in enumerate([*texts, texts[0]])]
    )
    reference = ReferenceKneserNey(texts)
    cases = list(enumerate([*texts[:-1:100], "dalo" * 4000]))
    test_df = table(spark, [make_document(*case) for case in cases]).select(
        "doc_id", "text"
    )
    doc_ngrams = [(doc_id, extract_trigrams(text)) for doc_id, text in cases]
    assert_rows_equal(
        perplexity_filter.train_on_trusted(trusted_df).score(test_df),
        [
            (
                doc_id,
                len(ngrams),
                sum(math.log10(reference.probability(ngram)) for ngram in ngrams),
            )
            for doc_id, ngrams in doc_ngrams
        ],
    )


def test_sample_respects_row_and_byte_limits_without_truncating_rows(documents, rows):
    for limit in (
        SampleLimit(rows=20, text_bytes=10**6),
        SampleLimit(rows=1000, text_bytes=5000),
    ):
        sampled_rows = rows_of(limit.draw(documents.select("doc_id", "text")))
        assert 5 < len(sampled_rows) <= limit.rows and set(sampled_rows) <= {
            (row["doc_id"], row["text"]) for row in rows
        }
        assert (
            sum(len((text or "").encode()) for _, text in sampled_rows)
            <= limit.text_bytes
        )


def test_empty_training_or_scoring_input(spark, no_documents):
    empty_model = perplexity_filter.train_on_trusted(no_documents)
    assert perplexity_filter.classify(no_documents, empty_model).isEmpty()
    classified_df = perplexity_filter.classify(
        table(spark, [make_document(1, "a b")]), empty_model
    )
    assert_rows_equal(classified_df, [(1, "en", 3, 1.0, 1.0, True)])
