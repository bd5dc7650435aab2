from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from swipehouse.llm.pieces import PieceModel
from swipehouse.scratch import materialize
from tests.llm.made_up import (
    make_document,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


def count_doc_ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_each_stage_transforms_previous_stage_output(spark, rows):
    rng = random.Random(17)
    original = generate_text(rng, 300)
    boilerplate = generate_text(rng, 20)
    rewrapped = "\n".join(
        " ".join(original.split()[i : i + 30]) for i in range(0, 300, 30)
    )
    injected_texts = [
        original,
        rewrapped,
        original,
        f"{boilerplate}\n{generate_text(rng, 90)}",
        f"{generate_text(rng, 90)}\n{boilerplate}",
    ]
    documents_df = with_conflicting_columns(
        table(
            spark,
            rows
            + [make_document(*case) for case in enumerate(injected_texts, start=1000)],
        )
    )
    columns, outputs = documents_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == columns
        documents_df = materialize(stage(spark, documents_df, "unused"))
        outputs.append(documents_df.toArrow().to_pylist())
    filtered, line_deduped, doc_deduped, mixed, encoded = outputs

    assert all(
        len(split_words(row["text"])) >= 50 for row in filtered
    ) and count_doc_ids(filtered).keys() >= set(range(1000, 1005))
    assert [row["doc_id"] for row in line_deduped if boilerplate in row["text"]] == [
        1003
    ]
    text_by_id = {row["doc_id"]: row["text"] for row in line_deduped}
    assert count_doc_ids(line_deduped) == count_doc_ids(filtered) and [
        text_by_id[doc_id] for doc_id in (1000, 1001, 1002)
    ] == [original, rewrapped, ""]
    assert [count_doc_ids(doc_deduped)[doc_id] for doc_id in range(1000, 1005)] == [
        1,
        0,
        0,
        1,
        1,
    ]
    n_words_before, n_words_after = (
        sum(len(split_words(row["text"])) for row in output)
        for output in (doc_deduped, mixed)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, abs=4)
    assert all(
        row["n_chars"] == len(row["text"]) and row["size"] == "theirs"
        for row in line_deduped + mixed
    )
    decoded = (
        PieceModel.load().decode(pa.array([row["ids"] for row in encoded])).to_pylist()
    )
    assert Counter(
        zip([row["doc_id"] for row in encoded], decoded, strict=True)
    ) == Counter((row["doc_id"], row["text"]) for row in mixed)


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    list(zip(dict(corpus_pipeline.STAGES), [0, 4, 1, 0, 4], strict=True)),
)
def test_each_stage_handles_null_rows_in_isolation(spark, stage, rows_left):
    documents_df = table(
        spark, [make_document(None, None, None, None), make_document(1, "")] * 2
    )
    assert (
        len(
            dict(corpus_pipeline.STAGES)[stage](spark, documents_df, "unused").collect()
        )
        == rows_left
    )


def test_empty_input(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
