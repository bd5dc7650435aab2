"""Test document generators. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.made_up import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "doc digest row size start shard lane key count first place numbers lines words kept score fingerprint n_words "
    "n_tokens vector node block lot"
).split()

VOCABULARY = [
    "the",
    "of",
    "and",
    *map("".join, product("bdfgklmnpr", "aeiou", "lmnrs", "aeiou")),
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, _ZIPF_WEIGHTS, k=num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.sample(VOCABULARY, rng.choice([1, 1, 2]))
    return " ".join(words)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_edge_case_documents() -> list[dict]:
    """Generate regular documents, exact and near duplicates, and edge cases."""
    rng = random.Random(7)
    texts = [
        "\n".join(
            generate_text(rng, rng.randint(8, 40)) for _ in range(rng.randint(1, 6))
        )
        for _ in range(60)
    ]
    texts += [texts[0]] * 4 + [
        apply_random_edits(rng, texts[index], 1) for index in (1, 1, 2, 3)
    ]
    texts += [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "Two WORDS",
        "É é nbsp   中文 \U0001f600 nul\0byte ▁mark\r\n\n\nend\n",
    ]
    texts += [
        generate_text(rng, 30_000),
        "x" * 20_000,
        "buy it now " * 40,
        "\n".join(["the same line"] * 30),
    ]
    sources = ["web", "web", "books", "Web", "code", None, "\U0001f600", "～"]
    rows = [
        make_document(
            doc_id, text, rng.choice(["en", "en", "fr", None]), rng.choice(sources)
        )
        for doc_id, text in enumerate(texts)
    ]
    null_id_rows = [
        make_document(None, generate_text(rng, 70)),
        make_document(None, texts[4]),
        make_document(None, None, None, None),
    ]
    return [
        *rows,
        rows[5],
        rows[5],
        make_document(6, generate_text(rng, 80)),
        make_document(-(2**62), texts[7]),
        *null_id_rows,
    ]


def table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return make_df(spark, rows, StructType.fromDDL(schema)).coalesce(2)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    edge_case_columns = {"dotted.name": F.create_map(F.lit("key"), F.lit(1))}
    return rows.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("theirs")) | edge_case_columns
    )
