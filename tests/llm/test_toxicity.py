"""Tests for the toxicity model. All sentences and insults are synthetic test data."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from swipehouse.llm import queries
from swipehouse.llm.string_kernel import KernelMachine, SubsequenceKernel, concat_parts
from swipehouse.llm.toxicity import ToxicityModel, TrainingConfig
from tests.compare import assert_frames_equal, rows_of
from tests.llm.made_up import (
    make_document,
    generate_text,
    table,
    with_conflicting_columns,
)

INSULTS = ["nitwit", "dunderhead", "numbskull", "blockhead"]
LABELLED_SCHEMA = "doc_id long, text string, toxic int"


def compute_reference_kernel(left: str, right: str, kernel: SubsequenceKernel) -> float:
    def compute_subsequence_weights(word: str) -> tuple[Counter, float]:
        word, weights, sum_squares = f" {word} ", Counter(), 0.0
        for indices in combinations(range(len(word)), kernel.length):
            if (
                gaps := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights["".join(word[i] for i in indices)] += kernel.decay**gaps
                sum_squares += kernel.decay ** (2 * gaps)
        return weights, max(sum_squares, 1)

    (left_weights, left_sum_sq), (right_weights, right_sum_sq) = (
        compute_subsequence_weights(left),
        compute_subsequence_weights(right),
    )
    return (
        sum(weight * right_weights[subseq] for subseq, weight in left_weights.items())
        / (left_sum_sq * right_sum_sq) ** 0.5
    )


def test_kernel_matrix_and_margins_match_reference():
    kernel = SubsequenceKernel()
    words = ["nitwit", "nitxwit", "banana", "", "a", "größer", "中文中文"]
    expected = np.array(
        [
            [compute_reference_kernel(left, right, kernel) for right in words[:3]]
            for left in words
        ]
    )
    assert kernel.matrix(pa.array(words), pa.array(words[:3])) == pytest.approx(
        expected, abs=1e-5
    )
    machine = KernelMachine(kernel, tuple(words[:3]), (2.0, -1.0, 0.5), bias=-1.0)
    assert machine.margins(pa.array(words)) == pytest.approx(
        expected @ [2.0, -1.0, 0.5] - 1, abs=1e-5
    )


def test_join_margins_match_margins_of_concatenated_strings():
    parts = pa.array(
        [
            "a",
            "ni",
            "t",
            "xwit",
            "grö",
            "ßer",
            "中文",
            "中",
            "文",
            "banana",
            "nit",
            "wit",
        ]
    )
    starts, ends = np.array(list(combinations(range(len(parts) + 1), 2))).T
    machine = KernelMachine(
        SubsequenceKernel(),
        ("nitwit", "größer", "中文中文"),
        (2.0, -1.0, 0.5),
        bias=-1.0,
    )
    expected = machine.margins(concat_parts(parts, starts, ends - starts), cut=True)
    assert machine.join_margins(parts, starts, ends - starts) == pytest.approx(
        expected, abs=1e-5
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(9)
    sentences = [
        make_document(
            n,
            f"{generate_text(rng, 6)} {rng.choice(INSULTS) * toxic} {generate_text(rng, 5)}.",
        )
        | {"toxic": int(toxic)}
        for n, toxic in enumerate([True, False, False] * 200)
    ]
    edge_cases = [
        {"doc_id": None, "toxic": 0, "text": None},
        {"doc_id": 1, "toxic": None, "text": "the"},
        sentences[0],
    ]
    hard_negative = make_document(600, "the engine block head gasket") | {"toxic": 0}
    labelled_df = with_conflicting_columns(
        table(spark, [*sentences, *edge_cases, hard_negative], LABELLED_SCHEMA)
    )
    return ToxicityModel.train(labelled_df, TrainingConfig(landmarks=64, steps=3))


def test_detects_obfuscated_insults_at_any_position(spark, model):
    rng = random.Random(10)
    variants = "NITWIT!,n.i.t.w.i.t,n i t w i t,nitxwit,dunderrhead,numb-skull,bloock_head,numbskul".split(
        ","
    )
    texts = [
        f"{generate_text(rng, 20)} {variant} {generate_text(rng, 20)}"
        for variant in variants
    ]
    texts += [
        generate_text(rng, 50_000) + " nitwit",
        f"{generate_text(rng, 30)} dunderhead {generate_text(rng, 30)}".replace(
            " ", ""
        ),
    ]
    scored_df = model.score(
        table(spark, [make_document(*case) for case in enumerate(texts)])
    )
    assert rows_of(scored_df.select("doc_id", "predicted")) == [
        (doc_id, 1) for doc_id in range(len(texts))
    ]


def test_detects_split_insults_unless_fragments_occur_in_clean_text(spark, model):
    positives = [
        "a ni tw it",
        "du nd er he ad!",
        "nu - mb\nsk ... ul l",
        "n - i - t - w - i - t",
    ]
    negatives = ["bl oc kh ea d", "ni tw and it", "ends with ni", "tw it opens", "ni"]
    df = table(
        spark, [make_document(*case) for case in enumerate(positives + negatives)]
    ).coalesce(1)
    predicted = [
        row[1] for row in rows_of(model.score(df).select("doc_id", "predicted"))
    ]
    assert predicted == [1] * len(positives) + [0] * len(negatives)


def test_detects_unseen_misspellings_split_across_tokens(spark, model):
    # These synthetic misspellings do not appear in the training data.
    rng = random.Random(11)
    variants = ["nit xwit", "dunder rhead", "numb skul", "du nd err he ad"]
    texts = [
        *variants,
        *[
            f"{generate_text(rng, num_words)} {variant} {generate_text(rng, 20)}"
            for variant in variants
            for num_words in (20, 30_000)
        ],
    ]
    scored_df = model.score(
        table(spark, [make_document(*case) for case in enumerate(texts)])
    )
    assert rows_of(scored_df.select("doc_id", "predicted")) == [
        (doc_id, 1) for doc_id in range(len(texts))
    ]


def test_scores_all_edge_case_rows_without_false_positives(documents, rows, model):
    scored_rows = model.score(documents).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        row["doc_id"] for row in rows
    )
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in scored_rows)


def test_predicts_held_out_documents_without_label_leakage(spark, sample_dir, tmp_path):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    scored_df = queries.toxicity_scores(spark, sample_dir)
    positive_rates = dict(
        rows_of(
            scored_df.where("held_out")
            .join(labels_df, "doc_id")
            .groupBy("toxic")
            .agg(F.avg("predicted"))
        )
    )
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.08

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = F.when(queries.in_fold(0, 5), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_frames_equal(queries.toxicity_scores(spark, str(tmp_path)), scored_df)


def test_handles_empty_training_and_scoring_input(spark, no_documents):
    empty_model = ToxicityModel.train(table(spark, [], LABELLED_SCHEMA))
    assert empty_model.score(no_documents).isEmpty()
    scored_df = empty_model.score(
        table(spark, [make_document(1, None), make_document(2, "nitwit")])
    )
    assert [row[1] for row in set(rows_of(scored_df.drop("doc_id")))] == [0]
