"""Batched lookups against a sharded model, with the results summed per text.

Each batch of texts sends one request packet per shard and receives one response. Packets identify texts by their index
in the batch. Row keys are sent once per batch, so adding shards does not duplicate them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipehouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_segment_ids,
    run_offsets,
)
from swipehouse.llm.documents import ROW_KEY, is_valid_text, row_key, sanitize_text
from swipehouse.llm.tasks import (
    SMALL_BATCHES,
    Columns,
    materialize_in_waves,
    map_partitions,
    map_shards,
    to_structured_array,
    unpack_records,
)
from swipehouse.operators.hot_keys import lookup_join
from swipehouse.scratch import materialize
from swipehouse.session import session_settings

# Each batch has one header packet, which holds its ``rows`` and, in ``due``, the number of other packets in the batch.
# Those packets have ``due`` set to -1, so a complete batch sums to zero.
REQUEST_SCHEMA = (
    "shard int, batch long, due int, rows binary, askers binary, questions binary"
)
RESPONSE_SCHEMA = "shard long, due int, rows binary, terms binary"

_REQUESTER_DTYPE = np.dtype("<u2")
_BATCH_TEXTS = 1 << 16
# Per-row overhead of the key and sums, in addition to the text size.
ROW_BYTES = 56


def split_rows_and_texts(documents: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return the materialized rows without text, the texts (both keyed by ``ROW_KEY``), and the total size in bytes."""
    passthrough_columns = [name for name in documents.columns if name != "text"]
    text_stats = F.struct(
        F.octet_length("text").alias("size"), is_valid_text().alias("valid")
    ).alias("text_bytes")
    with session_settings(documents.sparkSession, SMALL_BATCHES):
        rows = materialize(
            documents.select(*row_key(documents), *passthrough_columns, text_stats)
        )
    row_size = F.coalesce("text_bytes.size", F.lit(0)) + ROW_BYTES
    total_bytes, all_valid = rows.agg(
        F.sum(row_size), F.bool_and("text_bytes.valid")
    ).first()
    return (
        rows,
        documents.select(
            *row_key(documents), sanitize_text(known_valid=bool(all_valid))
        ),
        total_bytes or 1,
    )


class LookupRequests(NamedTuple):
    """A batch's requests sorted by shard, the text index of each, and the per-text terms that need no lookup."""

    shards: np.ndarray
    records: np.ndarray
    text_numbers: np.ndarray
    own_terms: Mapping[str, np.ndarray]


@dataclass(frozen=True)
class ShardedLookup:
    """Computes a per-text sum for each of ``names``.

    ``question`` is the request dtype. For each request, a shard returns one term per name in ``answered``.
    """

    question: np.dtype
    names: Sequence[str]
    answered: Sequence[str]

    @property
    def _row(self) -> np.dtype:
        return np.dtype(
            [(name, "<i8") for name in ROW_KEY] + [(name, "<f8") for name in self.names]
        )

    @property
    def _term(self) -> np.dtype:
        return np.dtype(
            [("asker", _REQUESTER_DTYPE)] + [(name, "<f8") for name in self.answered]
        )

    def ask(
        self,
        texts: DataFrame,
        build_requests: Callable[[pa.RecordBatch], LookupRequests],
        num_shards: int,
    ) -> DataFrame:
        """Build ``REQUEST_SCHEMA`` packets for all texts. Each batch's rows are routed through one arbitrary shard."""

        def generate_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for start in range(0, len(batch), _BATCH_TEXTS):
                    chunk = batch.slice(start, _BATCH_TEXTS)
                    yield from self.packets(chunk, build_requests(chunk), num_shards)

        return map_partitions(texts, generate_packets, REQUEST_SCHEMA)

    def packets(
        self, batch: pa.RecordBatch, requests: LookupRequests, num_shards: int
    ) -> Iterator[Columns]:
        """Yield the request and header packets for one batch of at most 65,536 rows keyed by ``ROW_KEY``."""
        rows = np.zeros(len(batch), self._row)
        for name, values in {
            **{name: batch[name] for name in ROW_KEY},
            **requests.own_terms,
        }.items():
            rows[name] = values
        batch_key = int.from_bytes(
            hashlib.blake2b(rows.tobytes(), digest_size=8).digest(), signed=True
        )
        offsets = run_offsets(requests.shards)
        num_packets = len(offsets) - 1
        yield {
            "shard": requests.shards[offsets[:-1]].astype(np.int32),
            "batch": np.full(num_packets, batch_key),
            "due": np.full(num_packets, -1, np.int32),
            "rows": [b""] * num_packets,
            "askers": to_binary_array(
                offsets * _REQUESTER_DTYPE.itemsize,
                requests.text_numbers.astype(_REQUESTER_DTYPE).view(np.uint8),
            ),
            "questions": to_binary_array(
                offsets * self.question.itemsize,
                requests.records.ravel().view(np.uint8),
            ),
        }
        header = {
            "shard": batch_key % num_shards,
            "batch": batch_key,
            "due": num_packets,
            "rows": rows.tobytes(),
        }
        yield {
            name: [value]
            for name, value in (header | {"askers": b"", "questions": b""}).items()
        }

    def answer(
        self,
        packets: pa.RecordBatch,
        lookup_terms: Callable[[np.ndarray], Mapping[str, np.ndarray]],
    ) -> Columns:
        """Build one ``RESPONSE_SCHEMA`` packet per request packet, summing terms per text and omitting all-zero sums."""
        offsets, requesters = flatten_bytes(packets["askers"])
        codes, group_keys = pd.factorize(
            lengths_to_segment_ids(np.diff(offsets) // _REQUESTER_DTYPE.itemsize)
            * _BATCH_TEXTS
            + requesters.view(_REQUESTER_DTYPE)
        )
        terms = lookup_terms(unpack_records(packets, self.question, "questions"))
        sums = {
            name: np.bincount(codes, terms[name], len(group_keys))
            for name in self.answered
        }
        nonzero_indices = np.flatnonzero(
            np.any([values != 0 for values in sums.values()], axis=0)
        )
        packet_indices, requesters = np.divmod(
            group_keys[nonzero_indices], _BATCH_TEXTS
        )
        records = to_structured_array(
            self._term,
            asker=requesters,
            **{name: values[nonzero_indices] for name, values in sums.items()},
        )
        offsets = np.searchsorted(packet_indices, np.arange(len(packets) + 1))
        responses = to_binary_array(offsets * records.itemsize, records.view(np.uint8))
        return {
            "shard": packets["batch"],
            "due": packets["due"],
            "rows": packets["rows"],
            "terms": responses,
        }

    def _add_up(self, batches: Iterator[pa.RecordBatch]) -> Columns:
        (packets,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
        due = packets["due"].to_numpy()
        if due.sum():
            raise RuntimeError(
                "A retried task read its texts in another order; store the documents before scoring"
            )
        # Batches with identical rows share a batch key.
        copies = unpack_records(packets, self._row, "rows").reshape(
            np.count_nonzero(due >= 0), -1
        )
        terms = unpack_records(packets, self._term, "terms")
        sums = {name: copies[name].sum(axis=0) for name in self.names}
        for name in self.answered:
            sums[name] += np.bincount(terms["asker"], terms[name], copies.shape[1])
        keys = {name: copies[name][0].copy() for name in ROW_KEY}
        return keys | {"copies": np.full(copies.shape[1], len(copies))} | sums

    def totals(
        self, rows: DataFrame, get_responses: Callable[[int], DataFrame], num_waves: int
    ) -> DataFrame:
        """Sum the responses across all waves and join the totals to ``rows`` on ``ROW_KEY``."""
        schema = ", ".join(
            [
                "doc long, digest long, copies long",
                *[f"{name} double" for name in self.names],
            ]
        )
        sums = materialize_in_waves(
            rows.sparkSession,
            lambda wave: map_shards(get_responses(wave), self._add_up, schema),
            num_waves,
        )
        # Duplicate rows share a key, so their sum includes each term once per copy.
        totals = [
            (F.sum(name) / (F.sum("copies") / num_waves)).alias(name)
            for name in self.names
        ]
        return lookup_join(rows, sums.groupBy(*ROW_KEY).agg(*totals), ROW_KEY)
