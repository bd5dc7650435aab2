from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import pytest

from swipehouse.llm import perplexity_filter
from swipehouse.llm.kneser_ney import KneserNeyModel
from swipehouse.llm.weight_join import JoinSizes
from tests.llm.compare import assert_rows_equal
from tests.llm.made_up import make_document, split_lowercase_words, generate_text, table

BEGIN, END = " begin", " end"


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [*[BEGIN] * (order - 1), *split_lowercase_words(text), END]
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


def compute_reference_probabilities(
    counts: Counter, ngrams: list[tuple]
) -> list[float]:
    """Return the Kneser-Ney probability of each n-gram's last word, recursively interpolating lower orders."""
    if len(ngrams[0]) == 1:
        lower_order_probs = [1 / (len(counts) + 1)] * len(ngrams)
    else:
        lower_order_probs = compute_reference_probabilities(
            Counter(ngram[1:] for ngram in counts), [ngram[1:] for ngram in ngrams]
        )
    count_freqs, discounts = Counter(counts.values()), [0, 0.5, 1, 1.5]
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
        discounts = [0, *estimates] if min(estimates) > 0 else discounts
    context_totals = Counter()
    discount_mass = Counter()
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count
        discount_mass[ngram[:-1]] += discounts[min(count, 3)]
    return [
        (
            (
                counts[ngram]
                - discounts[min(counts[ngram], 3)]
                + discount_mass[ngram[:-1]] * lower_order_prob
            )
            / context_totals[ngram[:-1]]
            if ngram[:-1] in context_totals
            else lower_order_prob
        )
        for ngram, lower_order_prob in zip(ngrams, lower_order_probs, strict=True)
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_with_skewed_words_and_phrases(spark, order):
    # The synthetic texts are short, so the start token is a hot key that spans multiple cells, like "the".
    rng = random.Random(order)
    texts = [generate_text(rng, i % 9) for i in range(1500)]
    train_texts = texts[:1000]
    test_texts = [*texts[900:], None, "unheard the of unheard", *["the of " * 20] * 150]
    counts = Counter(
        ngram for text in train_texts for ngram in extract_ngrams(text, order)
    )
    probs = iter(
        compute_reference_probabilities(
            counts,
            [ngram for text in test_texts for ngram in extract_ngrams(text, order)],
        )
    )
    token_counts = [len(extract_ngrams(text, order)) for text in test_texts]

    model = KneserNeyModel.train(
        table(spark, [make_document(*case) for case in enumerate(train_texts)]),
        order,
        cell_tokens=200,
    )
    test_df = table(
        spark, [make_document(*case) for case in enumerate(test_texts)]
    ).select("doc_id", "text")
    assert_rows_equal(
        model.score(test_df, JoinSizes(cell_text_bytes=20_000)),
        [
            (doc_id, n_tokens, sum(math.log10(next(probs)) for _ in range(n_tokens)))
            for doc_id, n_tokens in enumerate(token_counts)
        ],
    )


def test_model_is_smaller_on_disk_than_training_text(spark):
    rng = random.Random(3)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    texts = [generate_text(rng, 1000) for _ in range(300)]
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    perplexity_filter.train_on_trusted(
        table(spark, [make_document(*case) for case in enumerate(texts)])
    )
    assert sum(
        file.stat().st_size
        for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    ) < sum(map(len, texts))


def test_identical_partitions_are_each_scored_once(spark):
    texts_df = table(
        spark, [make_document(1, "the of and"), make_document(None, "of the")]
    ).select("doc_id", "text")
    model = KneserNeyModel.train(texts_df)
    assert_rows_equal(
        model.score(texts_df.union(texts_df)), model.score(texts_df).collect() * 2
    )
