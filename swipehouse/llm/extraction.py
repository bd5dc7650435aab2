"""Extract the main text of a web page by maximum subsequence segmentation (Pasternack and Roth, 2009).

A word's score is its probability of being main text (positive). A tag's score is its log probability of occurring in
the main text (negative). Probabilities are estimated from labelled pages, conditioned on element type, class names and
whether the token is inside the page's marked article region. A single pass then finds the highest-scoring span.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from swipehouse.llm.documents import sanitize_text
from swipehouse.llm.markup import INLINE_TAGS, Page, Token
from swipehouse.llm.sampling import SampleLimit
from swipehouse.llm.tasks import Columns, map_batches

PAGE_SAMPLE = SampleLimit(rows=5_000, text_bytes=64 << 20)

_TEXT_TAGS = frozenset(
    "blockquote br dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 p pre tbody td th thead tr".split()
)
# Prior probabilities. _PRIOR_WEIGHT is the pseudocount given to a coarser estimate when smoothing a finer one.
_WORD_PRIORS = {"furniture": 0.005, "a": 0.25}
_TAG_PRIORS = dict.fromkeys(INLINE_TAGS | _TEXT_TAGS, 0.95) | dict.fromkeys(
    ("a", "li", "ol", "table", "ul"), 0.75
)
_OTHER_WORD_PRIOR = 0.9
_OTHER_TAG_PRIOR = 0.2
_PRIOR_WEIGHT = 2
_MIN_TAG_PROBABILITY = 0.02
_LONG_NUMERIC_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# (is_tag, kind, style, in_region). The last item is None if the page has no marked article region.
TokenContext = tuple[bool, str, str, bool | None]


def _get_token_context(token: Token, region: range | None) -> TokenContext:
    return (
        token.words is None,
        token.kind,
        token.style,
        None if region is None else token.start in region,
    )


def _extract_features(context: TokenContext) -> list[str]:
    """Return a token's features, ordered from least to most specific."""
    is_tag, kind, style, in_region = context
    base = f"<{kind}>" if is_tag else f"words in {kind}"
    scopes = (
        [base]
        if in_region is None
        else [base, f"{base}, {'inside' if in_region else 'outside'}"]
    )
    return [feature for scope in scopes for feature in (scope, f"{scope}: {style}")]


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the index range with the largest sum (the earliest on ties), or an empty range if no score is positive."""
    best_span = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = range(start, i + 1)
            best_sum = running_sum
    return best_span


def _decode_entities(text: str) -> str:
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text) if "&#" in text else text)


def _extract_main_text(html: str, weight_fn: Callable[[TokenContext], float]) -> str:
    page = Page.parse(html)
    tokens = page.tokens
    span = find_max_subarray(
        weight_fn(_get_token_context(token, page.marked))
        * (1 if token.words is None else token.words)
        for token in tokens
    )
    if not span:
        return ""
    # Expand the span to block boundaries to keep links at the start or end of a paragraph.
    boundaries = [
        i for i, token in enumerate(tokens) if token.words is None and token.text
    ]
    start = max((i for i in boundaries if i < span.start), default=0)
    stop = min((i for i in boundaries if i >= span.stop), default=len(tokens))
    return " ".join(
        "".join(
            _decode_entities(token.text)
            for token in tokens[start:stop]
            if not token.furniture
        ).split()
    )


def label_by_markup(
    pages: DataFrame, sample_limit: SampleLimit = PAGE_SAMPLE
) -> DataFrame:
    """Label a bounded sample of pages from their ``article`` or ``main`` markup, dropping pages that have neither."""

    def label_batch(batch: pa.RecordBatch) -> Columns:
        spans = [
            Page.parse(html).marked or range(0) for html in batch["html"].to_pylist()
        ]
        return {
            "html": batch["html"],
            "main_start": [s.start for s in spans],
            "main_end": [s.stop for s in spans],
        }

    sampled = sample_limit.draw(
        pages.select("page_id", "html"), "page_id", "html"
    ).select(sanitize_text("html"))
    return map_batches(
        sampled, label_batch, "html string, main_start long, main_end long"
    ).where("main_end > main_start")


@dataclass(frozen=True)
class ContentExtractor:
    """Main text extractor. ``counts`` maps each feature to its (main text, total) token counts."""

    counts: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    @classmethod
    def train(cls, labelled_pages: DataFrame) -> ContentExtractor:
        """Train on ``(html, main_start, main_end)`` rows, skipping any with nulls. Offsets are in code points.

        Counts are collected to the driver, so ``labelled_pages`` must be bounded, like ``label_by_markup`` output.
        """

        def count_features(batch: pa.RecordBatch) -> Columns:
            counts: Counter[tuple[TokenContext, bool]] = Counter()
            for html, start, end in zip(*batch.to_pydict().values(), strict=True):
                page = Page.parse(html)
                counts.update(
                    (
                        _get_token_context(token, page.marked),
                        start <= token.start < end and not token.furniture,
                    )
                    for token in page.tokens
                    if token.words != 0
                )
            rows = [
                (name, is_main * n, n)
                for (context, is_main), n in counts.items()
                for name in _extract_features(context)
            ]
            return {
                name: [row[i] for row in rows]
                for i, name in enumerate(("feature", "main", "total"))
            }

        pages = labelled_pages.select(
            sanitize_text("html"), "main_start", "main_end"
        ).dropna()
        partial_counts = map_batches(
            pages, count_features, "feature string, main long, total long"
        )
        totals = partial_counts.groupBy("feature").sum("main", "total").collect()
        return cls(
            {feature: (main_count, total) for feature, main_count, total in totals}
        )

    def weight(self, context: TokenContext) -> float:
        """Return the score of a single word or tag."""
        is_tag, kind, *_ = context
        prior = (
            _TAG_PRIORS.get(kind, _OTHER_TAG_PRIOR)
            if is_tag
            else _WORD_PRIORS.get(kind, _OTHER_WORD_PRIOR)
        )
        prob = prior
        for level, feature in enumerate(_extract_features(context)):
            main_count, total = self.counts.get(feature, (0, 0))
            prob = (main_count + _PRIOR_WEIGHT * prob) / (total + _PRIOR_WEIGHT)
            if level == 0:
                # Floor the estimate: other sites may put main text in an element the training pages never used for it.
                prob = max(prob, prior / 5)
        return math.log(max(prob, _MIN_TAG_PROBABILITY)) if is_tag else prob

    def main_text(self, html: str) -> str:
        return _extract_main_text(html, cache(self.weight))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Extract the main text from each row's full ``html``, returning ``(page_id, url, text)`` without a shuffle.

        Ads, forms and other boilerplate inside the best span are removed. HTML entities are decoded, and all
        whitespace, including between blocks, is collapsed to single spaces. The text is empty if the page is null or
        has no main text. Ties go to the earliest span. Null and duplicate IDs and URLs are preserved, and other
        columns are ignored.
        """
        extractor_bc = pages.sparkSession.sparkContext.broadcast(self)

        def extract_batch(batch: pa.RecordBatch) -> Columns:
            weight_fn = cache(extractor_bc.value.weight)
            texts = [
                _extract_main_text(html, weight_fn)
                for html in batch["html"].to_pylist()
            ]
            return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

        sanitized_pages = pages.select("page_id", "url", sanitize_text("html"))
        return map_batches(
            sanitized_pages, extract_batch, "page_id long, url string, text string"
        )
