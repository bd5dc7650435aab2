"""Column expressions for document text cleanup, tokenization and row keys."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# IDs may be null or duplicated, so rows are identified by this composite key. See ``row_key``.
ROW_KEY = ["doc", "digest"]
_NULL_ID_SENTINEL = 2**63 - 1


def sanitize_text(column: str = "text", known_valid: bool = False) -> Column:
    """Return the column as valid UTF-8, with nulls as empty strings. Set ``known_valid`` to skip revalidation."""
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    return (text if known_valid else F.make_valid_utf8(text)).alias(column)


def is_valid_text(column: str = "text") -> Column:
    return F.is_valid_utf8(sanitize_text(column, known_valid=True))


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def has_word(text: Column) -> Column:
    return text.rlike(WORD_PATTERN.removesuffix("+"))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def row_key(documents: DataFrame) -> list[Column]:
    """Return ``doc`` (the ID, nulls sorting last) and ``digest`` (a full-row hash). Only duplicate rows share both."""
    non_text_cols = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in documents.columns
        if name != "text"
    ]
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias("doc"),
        F.xxhash64("text", F.to_json(F.struct(*non_text_cols))).alias("digest"),
    ]


def wrap_with_row_key(documents: DataFrame) -> DataFrame:
    """Add ``ROW_KEY`` and nest the input columns in a ``row`` struct to avoid name collisions with internal columns."""
    return documents.select(*row_key(documents), F.struct("*").alias("row"))
