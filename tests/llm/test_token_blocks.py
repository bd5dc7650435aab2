from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa

from swipehouse.llm.arrays import to_list_array, lengths_to_offsets
from swipehouse.llm.token_blocks import TokenBlocks
from swipehouse.llm.words import Tokens
from swipehouse.session import create_small_df


def test_stored_tokens_round_trip_and_are_deleted_on_exit(spark):
    # Synthetic data: one text's vocabulary size and the number of consecutive texts both exceed the uint16 range.
    texts = [
        "The the\tTHE",
        None,
        " ".join(f"w{i}" for i in range(70_000)),
        *["", "a"] * 40_000,
        "é b",
    ]
    expected = Tokens.of(pa.array([text or "" for text in texts]))

    def group_hashes_by_text(tokens: Tokens, batch: pa.RecordBatch) -> list[dict]:
        if len(batch) > 1 << 16:
            raise ValueError("Too many texts in one batch")
        return [
            {
                "id": batch["id"],
                "hashes": to_list_array(
                    lengths_to_offsets(tokens.counts), tokens.hashes.view("<i8")
                ),
            }
        ]

    with TokenBlocks.stored(
        create_small_df(spark, enumerate(texts), "id long, text string").coalesce(1)
    ) as token_blocks:
        actual = (
            token_blocks.map(
                group_hashes_by_text, "id long, hashes array<long>", 1 << 20
            )
            .toArrow()
            .sort_by("id")
        )
        assert (
            sorted(token_blocks.rows().toArrow()["id"].to_pylist())
            == actual["id"].to_pylist()
            == list(range(len(texts)))
        )
        files = [Path(urlparse(file).path) for file in token_blocks.blocks.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert (
        actual["hashes"].to_pylist()
        == to_list_array(
            lengths_to_offsets(expected.counts), expected.hashes.view("<i8")
        ).to_pylist()
    )
    assert (token_blocks.text_count, token_blocks.token_count) == (
        len(texts),
        len(expected.hashes),
    )
    assert not any(file.exists() for file in files)
