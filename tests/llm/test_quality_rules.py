from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq

from swipehouse.catalogue import get_reference_sql
from swipehouse.llm import queries
from swipehouse.llm.quality_rules import Rule, apply_rules, filter_passing_documents
from tests.compare import assert_frames_equal, run_duckdb_query, rows_of
from tests.llm.compare import assert_rows_equal
from tests.llm.made_up import (
    VOCABULARY,
    make_document,
    generate_text,
    table,
    split_words,
)
from tests.probes import get_query_plan


def compute_reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_case_rows(documents, rows):
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    counts_df = apply_rules(documents).select("doc_id", *count_columns)
    assert_rows_equal(
        counts_df,
        [(row["doc_id"], *compute_reference_counts(row["text"])) for row in rows],
    )


def test_rule_verdicts_query_matches_reference_sql(spark, sample_dir):
    input_table = pq.read_table(f"{sample_dir}/documents.parquet")
    expected = run_duckdb_query(
        sample_dir, get_reference_sql(queries.rule_verdicts), documents=input_table
    )
    assert_frames_equal(queries.rule_verdicts(spark, sample_dir), expected)


def test_each_rule_rejects_its_target_violation(spark):
    rng = random.Random(1)
    lines = [generate_text(rng, 15) for _ in range(8)]
    valid_text = "\n".join(lines)
    # Synthetic examples, keyed by the rule they violate.
    cases = {
        "": valid_text,
        "length": lines[0],
        "repeated_phrases": f"{valid_text} {valid_text}".replace("\n", " "),
        "word_length": valid_text + " " + "z" * 1000,
        "symbols": valid_text + " " + "#" * 20,
        "stop_words": valid_text.upper(),
        "repeated_lines": valid_text + "\nmore" * 12,
        "bullet_lines": "\n".join(f" • {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in lines),
    }
    result_df = apply_rules(
        table(
            spark,
            [make_document(*case) for case in enumerate([*cases.values(), None, ""])],
        )
    )
    result_rows = rows_of(
        result_df.selectExpr("doc_id", "array_join(broken_rules, ',')", "kept")
    )
    assert [row[1:] for row in result_rows] == [
        (rule_name, not rule_name) for rule_name in [*cases, "length", "length"]
    ]


def test_ratio_bounds_are_inclusive(spark):
    texts = [" ".join(VOCABULARY[:100]) + "#" * n_symbols for n_symbols in (28, 29, 30)]
    rules = [Rule("exactly", "n_symbols", per="n_words", at_least=0.29, at_most=0.29)]
    result_df = apply_rules(
        table(spark, [make_document(*case) for case in enumerate(texts)]), rules
    )
    assert rows_of(result_df.select("doc_id", "kept")) == [
        (0, False),
        (1, True),
        (2, False),
    ]


def test_filter_preserves_columns_in_single_pass_without_shuffle_or_python_udfs(
    documents,
):
    filtered_df = filter_passing_documents(documents)
    assert filtered_df.columns == documents.columns
    assert_frames_equal(
        filtered_df.where("kept = 'theirs'").select("doc_id"),
        apply_rules(documents).where("kept").select("doc_id"),
    )
    plan = get_query_plan(filtered_df)
    assert plan.count("sort_array") == 1
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


def test_empty_input(no_documents):
    assert (
        apply_rules(no_documents).isEmpty()
        and filter_passing_documents(no_documents).isEmpty()
    )
