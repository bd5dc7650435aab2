"""Corpus preprocessing pipeline: quality filtering, line and document deduplication, source mixing and tokenization.

Each stage is materialized as Parquet in the shared folder and read back by the next, so executor loss only reruns tasks
of the current stage. All stages except the last preserve their input columns, regardless of name. No stage limits input
text length, and empty input produces empty output. See each stage's operator for its tie-breaking rules.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipehouse.llm import line_dedup, mixing, pieces, quality_rules, queries, simhash
from swipehouse.llm.tasks import materialize_and_cleanup


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column from ``text``, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones. Duplicate rows get the same result."""
    return quality_rules.filter_passing_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines. All rows are kept, even those with null text or no remaining lines."""
    return _refresh_n_chars(line_dedup.remove_similar_lines(docs, counts=False))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each SimHash cluster. Texts with no words form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document occurrence, with its selected words. Documents with no words are excluded."""
    return _refresh_n_chars(
        mixing.mix_sources(
            docs, queries.cycled_weights, queries.MIXTURE_RECIPE
        ).documents()
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode rows as SentencePiece ``ids``, with digests of the IDs and decoded text. Null or empty text has no IDs."""
    model = pieces.PieceModel.load()
    return queries.token_digests(
        pieces.decode(pieces.encode(docs, model), model), "ids"
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in the folder ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
