"""Tokenized text storage, so that a multi-pass job tokenizes and hashes each text only once.

A *block* is one row holding about a megabyte of whole texts. It is dictionary-encoded: the distinct word hashes, plus
a dictionary index for each token, usually two bytes wide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipehouse.llm.arrays import lengths_to_offsets, split_by_budget
from swipehouse.llm.documents import sanitize_text
from swipehouse.llm.tasks import SMALL_BATCHES, Columns, map_partitions, unpack_records
from swipehouse.llm.words import Tokens
from swipehouse.scratch import ManagedFolder, get_shared_root
from swipehouse.session import session_settings

_BLOCK_BYTES = 1 << 20
_BLOCK_TEXTS = 1 << 15
_COUNT_DTYPE = np.dtype("<u4")
_SCHEMA = "_texts long, _tokens long, _text_bytes long, _counts binary, _words binary, _codes binary"
# Hashes do not compress. Small row groups limit how many of these large rows a writer or reader buffers.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.block.size": str(2 * _BLOCK_BYTES),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def _encode_block(batch: pa.RecordBatch) -> Columns:
    tokens = Tokens.of(batch["text"])
    codes, dictionary = pd.factorize(tokens.hashes)
    passthrough = batch.drop_columns("text")
    return {
        name: pa.ListArray.from_arrays([0, len(batch)], passthrough[name])
        for name in passthrough.column_names
    } | {
        "_texts": [len(batch)],
        "_tokens": [len(codes)],
        "_text_bytes": [pc.sum(pc.binary_length(batch["text"])).as_py()],
        "_counts": [tokens.counts.astype(_COUNT_DTYPE).tobytes()],
        "_words": [dictionary.tobytes()],
        "_codes": [codes.astype(np.min_scalar_type(len(dictionary))).tobytes()],
    }


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_TEXTS):
            yield _encode_block(batch.slice(start, _BLOCK_TEXTS))


def _tokens(blocks: pa.RecordBatch) -> Tokens:
    offsets = lengths_to_offsets(blocks["_tokens"].to_numpy())
    hashes = np.empty(offsets[-1], np.uint64)
    for chunk, dictionary, codes in zip(
        np.split(hashes, offsets[1:-1]), blocks["_words"], blocks["_codes"], strict=True
    ):
        dictionary = np.frombuffer(dictionary.as_buffer(), np.uint64)
        dictionary.take(
            np.frombuffer(codes.as_buffer(), np.min_scalar_type(len(dictionary))),
            out=chunk,
            mode="clip",
        )
    return Tokens(
        unpack_records(blocks, _COUNT_DTYPE, "_counts").astype(np.int64), hashes
    )


@dataclass(frozen=True)
class TokenBlocks:
    """The stored tokens of a table's ``text`` column, along with its ``other_columns``."""

    blocks: DataFrame
    other_columns: list[str]
    text_count: int
    token_count: int
    text_bytes: int

    @classmethod
    @contextmanager
    def stored(cls, documents: DataFrame) -> Iterator[TokenBlocks]:
        """Tokenize ``documents`` in one pass and keep the result on shared storage until the context exits."""
        spark = documents.sparkSession
        passthrough = documents.drop("text")
        schema = ", ".join(
            [
                _SCHEMA,
                *[f"`{name}` array<{dtype}>" for name, dtype in passthrough.dtypes],
            ]
        )
        blocks = map_partitions(
            documents.select(*passthrough.columns, sanitize_text()),
            _encode_blocks,
            schema,
            _BLOCK_BYTES,
        )
        folder = ManagedFolder(spark, get_shared_root(spark), "swipehouse-tokens")
        try:
            with session_settings(spark, SMALL_BATCHES):
                blocks.write.options(**_PARQUET_OPTIONS).parquet(folder.path)
            blocks = spark.read.schema(schema).parquet(folder.path)
            totals = blocks.agg(
                F.sum("_texts"), F.sum("_tokens"), F.sum("_text_bytes")
            ).first()
            yield cls(blocks, passthrough.columns, *[total or 0 for total in totals])
        finally:
            folder.discard()

    def rows(self) -> DataFrame:
        """Explode ``other_columns`` back to one row per text."""
        return self.blocks.select(F.inline(F.arrays_zip(*self.other_columns)))

    def map(
        self,
        func: Callable[[Tokens, pa.RecordBatch], Iterable[Columns]],
        schema: str,
        batch_tokens: int,
    ) -> DataFrame:
        """Apply ``func`` to batches of about ``batch_tokens`` tokens (at most 65,536 texts) and their other columns."""
        passthrough_cols = self.other_columns
        cost_per_text = batch_tokens // _BLOCK_TEXTS

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                costs = (
                    batch["_tokens"].to_numpy()
                    + cost_per_text * batch["_texts"].to_numpy()
                )
                for chunk in split_by_budget(costs, batch_tokens):
                    passthrough = pa.record_batch(
                        {
                            name: batch[chunk][name].flatten()
                            for name in passthrough_cols
                        }
                    )
                    yield from func(_tokens(batch[chunk]), passthrough)

        return map_partitions(self.blocks, process_partition, schema)
