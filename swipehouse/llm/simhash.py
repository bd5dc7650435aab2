"""Near-duplicate document detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated before the search, so a large group of exact duplicates is searched as a single point.
Finding the groups reads each text once and shuffles only ids and fingerprints.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from swipehouse.llm.documents import ROW_KEY, wrap_with_row_key, row_key, sanitize_text
from swipehouse.llm.tasks import Columns, map_batches
from swipehouse.llm.vantage import SHARD_ROWS, find_near_duplicate_pairs
from swipehouse.operators.graph import connected_components_from_pairs
from swipehouse.operators.hot_keys import lookup_join
from swipehouse.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of ``text`` as a signed integer: the bits set in more than half of its XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[words[offset:] for offset in range(min(shingle_words, len(words)))],
            strict=False,
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(block := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(block)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> Columns:
        fingerprints = [
            compute_simhash(text, shingle_words)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        return {
            "doc": batch["doc"],
            "digest": batch["digest"],
            "doc_id": batch["doc_id"],
            "fingerprint": fingerprints,
        }

    texts = documents.select(*row_key(documents), "doc_id", sanitize_text())
    return map_batches(
        texts, hash_batch, "doc long, digest long, doc_id long, fingerprint long"
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the key and id of the ``first`` row in its connected component."""
    unique_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*ROW_KEY, "doc_id")).alias("first")
        )
    )
    components = connected_components_from_pairs(
        find_near_duplicate_pairs(unique_fingerprints, max_distance, shard_rows)
    ).toDF("fingerprint", "component")
    members = materialize(unique_fingerprints.join(components, "fingerprint", "left"))
    connected = members.where("component IS NOT NULL")
    singletons = members.where("component IS NULL")
    representatives = connected.groupBy("component").agg(F.min("first").alias("first"))
    return (
        lookup_join(connected.drop("first"), representatives, ["component"])
        .unionByName(singletons)
        .drop("component")
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, where ``component_id`` is the smallest id in its group.

    Groups are connected components of fingerprints within Hamming distance ``max_distance``. Only ASCII letters are
    lowercased. A text with too few words forms one shingle; a text that is null or has no words gets fingerprint 0 and is
    matched normally. Tied bits are set to 0. Rows are matched on text only, so sharing an id does not connect them.
    ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    fingerprints = materialize(
        _compute_fingerprints(documents.select("doc_id", "text"), shingle_words)
    )
    groups = _find_group_representatives(fingerprints, max_distance, shard_rows)
    component_ids = materialize(
        groups.select("fingerprint", F.col("first.doc_id").alias("component_id"))
    )
    joined = lookup_join(
        fingerprints.select("doc_id", "fingerprint"), component_ids, ["fingerprint"]
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns.

    Ties between rows with the same id are broken by row hash.
    """
    groups = _find_group_representatives(
        _compute_fingerprints(documents, shingle_words), max_distance, shard_rows
    )
    representative_keys = groups.select("first.doc", "first.digest").distinct()
    return (
        wrap_with_row_key(documents)
        .dropDuplicates(ROW_KEY)
        .join(representative_keys, ROW_KEY, "left_semi")
        .select("row.*")
    )
