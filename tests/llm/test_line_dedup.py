from __future__ import annotations

import random
from fractions import Fraction

import pytest

from swipehouse.llm.documents import row_key
from swipehouse.llm.line_dedup import remove_similar_lines
from tests.llm.compare import assert_rows_equal
from tests.llm.made_up import (
    VOCABULARY,
    make_document,
    apply_random_edits,
    split_lowercase_words,
    generate_text,
    table,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def deduplicate_lines_brute_force(df, threshold: Fraction) -> list[tuple]:
    keyed_rows = df.select(*row_key(df), "doc_id", "text").collect()
    seen_word_sets = set()
    results = {}
    for doc_key, digest, doc_id, text in sorted(
        set(keyed_rows), key=lambda row: row[:2]
    ):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            words = frozenset(split_lowercase_words(line))
            matches = (
                len(words & seen_words) * threshold.denominator
                >= len(words | seen_words) * threshold.numerator
                for seen_words in seen_word_sets
            )
            if not words or not any(matches):
                retained_lines.append(line)
            seen_word_sets.add(words)
        deduped_text = None if text is None else "\n".join(retained_lines)
        results[doc_key, digest] = (
            doc_id,
            deduped_text,
            len(lines),
            len(lines) - len(retained_lines),
        )
    return [results[row[:2]] for row in keyed_rows]


def test_matches_brute_force_on_edge_case_rows(documents):
    result = remove_similar_lines(documents).toArrow()
    assert result.column_names == [*documents.columns, "n_lines", "n_removed"]
    assert set(result["numbers"].to_pylist()) == {"theirs"}
    assert_rows_equal(
        result.select(RESULT_COLUMNS),
        deduplicate_lines_brute_force(documents, Fraction(4, 5)),
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_matches_brute_force_on_large_clusters_near_threshold(spark, threshold):
    rng = random.Random(2)
    originals = [generate_text(rng, n_words) for n_words in (3, 6, 12, 12, 25, 60, 400)]
    lines = [
        apply_random_edits(rng, line, rng.randint(0, 2 + len(line) // 40))
        for line in originals
        for _ in range(120)
    ]
    lines += [f"{' '.join(VOCABULARY[100:118])} visitor{i}" for i in range(400)]
    rng.shuffle(lines)
    documents_df = table(
        spark,
        [
            make_document(i, "\n".join(lines[i : i + 5]))
            for i in range(0, len(lines), 5)
        ],
    )
    result_df = remove_similar_lines(documents_df, float(threshold), shard_postings=200)
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS),
        deduplicate_lines_brute_force(documents_df, threshold),
    )


def test_removes_line_at_exact_threshold_even_if_its_match_was_removed(spark):
    texts = ["a b c d\n\n", "A B C D e\n \nnew", "a b c d e f", "a b c"]
    result_df = remove_similar_lines(
        table(spark, [make_document(*case) for case in enumerate(texts)])
    )
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS),
        [(0, texts[0], 3, 0), (1, " \nnew", 3, 1), (2, "", 1, 1), (3, "a b c", 1, 0)],
    )


def test_empty_input(no_documents):
    assert remove_similar_lines(no_documents).isEmpty()
