from __future__ import annotations

import os
import random
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from swipehouse.llm import pieces, queries
from tests.llm.compare import assert_rows_equal
from tests.llm.made_up import table


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model() -> pieces.PieceModel:
    return pieces.PieceModel.load()


def test_encode_matches_sentencepiece_on_random_and_repetitive_text(model, library):
    rng = random.Random(3)
    fragments = [
        *"aaeinst  -=.\n\t▁\0é中\U0001fae0�",
        "   ",
        "<s>",
        "<unk>",
        "<0x41>",
        "the",
        "tion",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(2000)]
    texts += [
        library.decode(rng.choices(range(259, 32000), k=40)).replace(" ", "")
        for _ in range(300)
    ]
    texts += [
        pattern * repeats + "x"
        for pattern in (*" -a=中", "ab")
        for repeats in (*range(40), 255, 256, 257, 3000)
    ]
    encoded = model.encode(pa.array(texts))
    assert encoded.to_pylist() == library.encode(texts)
    assert model.decode(encoded).to_pylist() == [
        library.decode(ids) for ids in encoded.to_pylist()
    ]


def test_decode_matches_sentencepiece_on_arbitrary_ids(model, library):
    rng = random.Random(4)
    # Deliberately malformed sequences: invalid UTF-8 bytes, control IDs and unknown-token IDs.
    id_pool = [
        0,
        1,
        2,
        35,
        259,
        272,
        28705,
        *(3 + byte for byte in "é中\U0001fae0".encode()),
        258,
    ]
    sequences = [rng.choices(id_pool, k=rng.randrange(8)) for _ in range(5000)]
    assert model.decode(pa.array(sequences, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in sequences
    ]


def test_round_trip_matches_sentencepiece_on_edge_case_rows(
    documents, rows, model, library
):
    expected = [
        (row["doc_id"], ids := library.encode(row["text"] or ""), library.decode(ids))
        for row in rows
    ]
    assert_rows_equal(pieces.decode(pieces.encode(documents, model), model), expected)


def test_null_arrays_and_null_ids_decode_to_empty_strings(spark, model):
    input_rows = [{"doc_id": 1, "ids": None}, {"doc_id": 2, "ids": [None, 272]}]
    encoded_df = table(spark, input_rows, "doc_id long, ids array<int>")
    assert_rows_equal(
        pieces.decode(encoded_df, model).drop("ids"), [(1, ""), (2, "the")]
    )


def test_piece_round_trip_query_hashes_ids_and_text(spark, sample_dir, library):
    def build_expected_row(row: dict) -> tuple:
        ids = library.encode(row["text"])
        texts = ",".join(map(str, ids)), library.decode(ids)
        return (
            row["doc_id"],
            len(ids),
            *[sha256(text.encode()).hexdigest() for text in texts],
        )

    input_rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert_rows_equal(
        queries.piece_round_trip(spark, sample_dir), map(build_expected_row, input_rows)
    )


def test_empty_input_and_empty_text(no_documents, model):
    assert pieces.decode(pieces.encode(no_documents, model), model).isEmpty()
    assert model.decode(model.encode(pa.array(["", ""]))).to_pylist() == ["", ""]
