from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from swipehouse.llm.bucket_counts import count_keys_by_bucket, assign_buckets
from swipehouse.llm.documents import sanitize_text
from swipehouse.llm.words import hash_words


@pytest.mark.parametrize("buckets", [1 << 4, 1 << 18])
def test_counts_merged_across_partition_groups_match_bincount(documents, rows, buckets):
    _, word_hashes = hash_words(pa.array([row["text"] or "" for row in rows]))
    texts_df = documents.select(sanitize_text()).repartition(5)
    counts = count_keys_by_bucket(
        texts_df, lambda batch: hash_words(batch)[1], buckets, group_partitions=2
    )
    assert np.array_equal(
        counts, np.bincount(assign_buckets(word_hashes, buckets), minlength=buckets)
    )


def test_empty_input_returns_zero_counts(no_documents):
    assert count_keys_by_bucket(
        no_documents, lambda batch: hash_words(batch)[1], 4
    ).tolist() == [0, 0, 0, 0]
