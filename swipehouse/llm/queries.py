"""Named corpus queries. Each reads ``documents``, ``labels``, ``pages`` or ``embeddings`` from one data directory."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipehouse.llm import (
    extraction,
    line_dedup,
    mixing,
    perplexity_filter,
    pieces,
    quality_rules,
    simhash,
)
from swipehouse.llm.neighbours import GraphIndex
from swipehouse.llm.suffix_tree import SuffixTreeModel
from swipehouse.llm.toxicity import ToxicityModel

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
MIXTURE_RECIPE = mixing.MixtureConfig(volume=1.5, max_passes=2)
NEIGHBOURS = 20
QUERY_ID_STEP = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def cycled_weights(sources: Sequence[str | None]) -> list[int]:
    return list(islice(cycle(SOURCE_WEIGHT_CYCLE), len(sources)))


def token_digests(decoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
        *extra_columns,
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mixture 1.5 times the size of the corpus."""
    return mixing.mix_sources(
        read_table(spark, data_dir, "documents"), cycled_weights, MIXTURE_RECIPE
    ).usage()


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and return digests of the token ids and decoded text."""
    model = pieces.PieceModel.load(model_path)
    return token_digests(
        pieces.decode(
            pieces.encode(read_table(spark, data_dir, "documents"), model), model
        )
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and the rules it fails."""
    results = quality_rules.apply_rules(read_table(spark, data_dir, "documents"))
    base_rules = F.lit([rule.name for rule in quality_rules.BASE_RULES])
    return results.select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        F.arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near duplicates of an earlier line in the corpus."""
    return line_dedup.remove_similar_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on documents labelled high quality, then check each document's perplexity against its language's threshold."""
    documents = read_table(spark, data_dir, "documents")
    trusted_ids = (
        read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    )
    model = perplexity_filter.train_on_trusted(
        documents.join(trusted_ids, "doc_id", "left_semi")
    )
    return perplexity_filter.classify(documents, model)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels in one of five folds are held out from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(0, 5)
    labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .where(~held_out)
        .distinct()
    )
    scored = ToxicityModel.train(documents.join(labels, "doc_id")).score(documents)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th vector, excluding the vector itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return GraphIndex.build(vectors).search(
        vectors.where(F.col("vec_id") % QUERY_ID_STEP == 0), NEIGHBOURS
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, training on pages whose markup identifies the article."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extraction.ContentExtractor.train(
        extraction.label_by_markup(pages)
    ).extract(pages)
    return extracted.withColumn("n_chars", F.char_length("text").cast("long"))


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a suffix tree model. One of seven folds is held out from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(2, 7)
    scored = SuffixTreeModel.train(documents.where(~held_out)).score(documents)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
