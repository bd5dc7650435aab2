"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

There is no shuffle and no user function. The ratios and most limits follow Rae et al. (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipehouse.llm.documents import has_word, let, sanitize_text, extract_words

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = (
    *"the be to of and that have with a in is it for as was on by this are from".split(),
    *"le la les de des du et un une en que est dans pour pas sur avec au".split(),
    *"der die das und den von zu mit nicht ist ein eine auf für sich dem".split(),
    *"el los las y del se por con para su no es al".split(),
)


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a count, or on its ratio to the count ``per``. A ratio of 0 to 0 breaks no bound."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def broken(self) -> Column:
        def excess(bound: float) -> Column:
            # Whole numbers are compared, so that a ratio exactly at its bound is never lost to rounding.
            numerator, denominator = (
                Fraction(bound).limit_denominator().as_integer_ratio()
            )
            return (
                F.col(self.count) * denominator
                - (F.col(self.per) if self.per else F.lit(1)) * numerator
            )

        too_low = F.lit(False) if self.at_least is None else excess(self.at_least) < 0
        too_high = F.lit(False) if self.at_most is None else excess(self.at_most) > 0
        return too_low | too_high


BASE_RULES = (
    Rule("length", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def _count_repeat_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more. Sorting makes equal windows adjacent."""
    window_count = F.size(words) - 2

    def window_at(at: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", words[at], words[at + 1], words[at + 2]).alias("phrase"),
            at.alias("at"),
        )

    def covered(windows: Column) -> Column:
        def positions(rank: Column) -> Column:
            return F.array(
                *[
                    windows[rank - back]["at"] + step
                    for back in (0, 1)
                    for step in range(3)
                ]
            )

        ranks = F.sequence(F.lit(1), window_count - 1)
        repeats = F.filter(
            ranks, lambda rank: windows[rank]["phrase"] == windows[rank - 1]["phrase"]
        )
        return F.size(F.array_distinct(F.flatten(F.transform(repeats, positions))))

    in_order = F.sort_array(
        F.transform(F.sequence(F.lit(0), window_count - 1), window_at)
    )
    return F.when(window_count >= 2, let(in_order, covered)).otherwise(0)


def _counts(parts: Column, stop_words: Sequence[str]) -> dict[str, Column]:
    text = parts["text"]
    words = parts["words"]
    lines = parts["lines"]
    spellings = sorted(
        {spelling for word in stop_words for spelling in (word, word.capitalize())}
    )
    return {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeat_words(words),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(spellings))),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(
            F.filter(
                lines, lambda line: F.left(F.ltrim(line), F.lit(1)).isin("-", "*", "•")
            )
        ),
        "n_ellipsis_lines": F.size(
            F.filter(
                lines,
                lambda line: F.rtrim(line).endswith("...")
                | F.rtrim(line).endswith("…"),
            )
        ),
    }


def _compute_metrics(stop_words: Sequence[str]) -> Column:
    """A generator of exactly one row of counts. A later filter would copy plain expressions and run them twice."""
    text = sanitize_text()
    parts = F.struct(
        text,
        extract_words(text).alias("words"),
        F.filter(F.split(text, "\n"), has_word).alias("lines"),
    )

    def as_row(bound: Column) -> Column:
        return F.struct(
            *[
                count.cast("long").alias(name)
                for name, count in _counts(bound, stop_words).items()
            ]
        )

    return F.inline(F.transform(F.array(parts), as_row))


def _failed_rules(rules: Sequence[Rule]) -> Column:
    return F.array_compact(
        F.array(*[F.when(rule.broken(), rule.name) for rule in rules])
    ).cast("array<string>")


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """``doc_id``, the counts that rules can name, the names of the ``broken_rules``, and ``kept`` if there is none.

    Only lines with a word count as lines. A stop word counts in lower case or with a capital first letter, so text in
    capitals has none. Each row is judged alone and whole, also if its id is null or repeated. A null or empty text has
    all counts 0, which breaks the length rule. Other columns are ignored.
    """
    judged = documents.select("doc_id", _compute_metrics(stop_words)).withColumn(
        "broken_rules", _failed_rules(rules)
    )
    return judged.withColumn("kept", F.size("broken_rules") == 0)


def filter_passing_documents(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that ``apply_rules`` marks as kept, with all their columns unchanged."""
    measured = documents.select(
        F.struct("*").alias("row"), _compute_metrics(stop_words)
    )
    return measured.where(F.size(_failed_rules(rules)) == 0).select("row.*")
