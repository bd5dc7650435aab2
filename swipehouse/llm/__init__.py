"""Text preprocessing for LLM training: extraction, filtering, deduplication, scoring, mixing and encoding.

A *document* is a row with ``doc_id`` (long) and ``text`` columns. A *word* is a sequence of characters other than ASCII
whitespace. Throughout this package, null text is treated as an empty string and empty input produces an empty result.
"""
