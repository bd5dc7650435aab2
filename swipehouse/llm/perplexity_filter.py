"""Perplexity-based quality filter with per-language thresholds, using a model of trusted text (Wenzek et al., 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipehouse.llm.kneser_ney import ORDER, KneserNeyModel
from swipehouse.llm.tasks import materialize_and_cleanup
from swipehouse.operators.hot_keys import lookup_join

KEEP_QUANTILE = 0.9

# Bin perplexities in steps of about 0.2% so each language's histogram stays small regardless of its row count.
_STEPS_PER_DECADE = 1_000


def train_on_trusted(
    trusted_documents: DataFrame, order: int = ORDER
) -> KneserNeyModel:
    """Train a Kneser-Ney model on every distinct ``text``, with no limit on document count or length."""
    return KneserNeyModel.train(trusted_documents, order, distinct=True)


def classify(
    documents: DataFrame, model: KneserNeyModel, keep_quantile: float = KEEP_QUANTILE
) -> DataFrame:
    """Return ``(doc_id, lang, n_tokens, perplexity, threshold, kept)`` for each ``(doc_id, lang, text)`` row.

    Each language's threshold is the ``keep_quantile`` perplexity over its rows that contain words, including duplicates.
    A null ``lang`` is treated as a separate language. Ties at the threshold are kept. Texts that are null or have no words
    are never kept, and a language with only such texts has no threshold. Texts are not truncated. Other columns are ignored.
    """
    scored = materialize_and_cleanup(
        documents.sparkSession,
        lambda: model.score(documents.select("doc_id", "lang", "text")),
    )
    log_perplexity = -F.col("log_prob") / F.col("n_tokens")
    bin_index = F.ceil(F.round(log_perplexity * _STEPS_PER_DECADE, 6))
    binned = scored.withColumns(
        {"language": F.to_json(F.struct("lang")), "step": bin_index}
    )

    histogram = binned.where("n_tokens > 1").groupBy("language", "step").count()
    language_window = Window.partitionBy("language")
    cumulative_fraction = F.sum("count").over(language_window.orderBy("step")) / F.sum(
        "count"
    ).over(language_window)
    upper_bins = histogram.withColumn("share", cumulative_fraction).where(
        F.col("share") >= keep_quantile
    )
    cutoffs = upper_bins.groupBy("language").agg(F.min("step").alias("cutoff"))
    return lookup_join(binned, cutoffs, ["language"]).select(
        *["doc_id", "lang", "n_tokens"],
        F.pow(10.0, log_perplexity).alias("perplexity"),
        F.pow(10.0, F.col("cutoff") / _STEPS_PER_DECADE).alias("threshold"),
        F.expr("n_tokens > 1 AND step <= cutoff").alias("kept"),
    )
