"""Tokenize HTML into a flat sequence of tags and text runs, annotated with context from their enclosing elements.

Real pages contain unclosed elements and unmatched closing tags, so the tokenizer builds no tree and accepts any markup.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# HTML elements grouped by role.
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q ruby s samp small
    source span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SIBLING_CLOSED_TAGS = frozenset("p li dt dd td th option".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)

# Keywords in class names, ids and roles that commonly indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe
    widget""".split()
)
# Boilerplate containers that can have their own articles. An article inside any other boilerplate element means
# that the element wraps the page or is unclosed.
_SECONDARY_ARTICLE_CONTAINERS = frozenset(
    "aside comment comments complementary disqus footer promo related replies sponsored".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s>])(?![^<>]*/>).*?(?:</(?P=raw)[^<>]*>|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_STATE_CLASS = re.compile(r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Token(NamedTuple):
    """A text run with its word count in ``words``, or a tag with ``words=None`` and its replacement as ``text``."""

    start: int
    text: str
    words: int | None
    kind: str
    style: str
    furniture: bool


class _Element(NamedTuple):
    name: str = ""
    start: int = 0
    words_before: int = 0
    block: str = "body"
    style: str = ""
    link: bool = False
    furniture: bool = False
    holds_articles: bool = False
    in_article: bool = False
    claim: int = 0


@lru_cache(maxsize=1 << 12)
def _get_element_hints(name: str, attributes: str) -> tuple[str, frozenset[str], int]:
    """Return an element's style, boilerplate markers and main-content priority (2 for article, 1 for main, else 0)."""
    attrs = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    labels = [
        label for key in ("class", "id", "role") for label in attrs.get(key, "").split()
    ]
    words = [
        word.lower()
        for label in labels
        if not _STATE_CLASS.search(label)
        for word in _NAME_WORD.findall(label)
    ]
    markers = (
        set()
        if name in ("html", "body", "main")
        else BOILERPLATE_NAMES.intersection(words) | {name} & BOILERPLATE_TAGS
    )
    if name not in ("html", "body") and (
        "hidden" in attrs or _INVISIBLE.search(attrs.get("style", ""))
    ):
        markers |= {"hidden"}
    is_article = name == "article" or attrs.get("itemprop") == "articleBody"
    return (
        " ".join(words),
        frozenset(markers),
        2 if is_article else int(name == "main" or attrs.get("role") == "main"),
    )


class _HtmlTokenizer:
    def __init__(self) -> None:
        self.open = [_Element()]
        self.open_names: Counter[str] = Counter()
        self.words = 0
        self.claims: list[tuple[int, int, int, int]] = []

    def text(self, start: int, text: str) -> Token:
        parent = self.open[-1]
        word_count = len(text.split())
        self.words += 0 if parent.furniture else word_count
        kind = "furniture" if parent.furniture else "a" if parent.link else parent.block
        return Token(start, text, word_count, kind, parent.style, parent.furniture)

    def close(self, name: str, end: int) -> _Element:
        while True:
            closed = self.open.pop()
            self.open_names[closed.name] -= 1
            if closed.claim:
                self.claims.append(
                    (closed.claim, self.words - closed.words_before, closed.start, end)
                )
            if closed.name == name:
                return closed

    def enter(self, name: str, attributes: str, tag: re.Match) -> _Element:
        block = self.open[-1].block
        ends_paragraph = block == "p" and name not in INLINE_TAGS and name != "br"
        if ends_paragraph or (name == block and block in SIBLING_CLOSED_TAGS):
            self.close(block, tag.start())
        parent, (style, markers, priority) = self.open[-1], _get_element_hints(
            name, attributes
        )
        if parent.in_article:
            markers -= {"header"}
        is_boilerplate = (
            bool(markers)
            or parent.furniture
            and (not priority or parent.holds_articles)
        )
        element = _Element(
            name=name,
            start=tag.end(),
            words_before=self.words,
            block=parent.block if name in INLINE_TAGS else name,
            style=style or parent.style,
            link=parent.link or name == "a",
            furniture=is_boilerplate,
            holds_articles=parent.holds_articles
            or not markers.isdisjoint(_SECONDARY_ARTICLE_CONTAINERS),
            in_article=parent.in_article or priority == 2,
            claim=0 if is_boilerplate else priority,
        )
        if name not in VOID_TAGS and not (attributes.endswith("/") and name != "a"):
            self.open.append(element)
            self.open_names[name] += 1
        return element

    def tokens(self, html: str) -> Iterator[Token]:
        position = 0
        for tag in _MARKUP.finditer(html):
            if tag.start() > position:
                yield self.text(position, html[position : tag.start()])
            position, (_, closing, name, attributes) = tag.end(), tag.groups()
            if not name:
                continue
            name = name.lower()
            was_boilerplate = self.open[-1].furniture
            if closing:
                element = (
                    self.close(name, tag.start())
                    if self.open_names[name]
                    else self.open[-1]
                )
            else:
                element = self.enter(name, attributes, tag)
            # Emit only the outermost boilerplate tags, so a share bar inside an article does not split the article.
            if not (was_boilerplate and self.open[-1].furniture):
                kind = "furniture" if element.furniture else name
                yield Token(
                    tag.start(),
                    "" if name in INLINE_TAGS else " ",
                    None,
                    kind,
                    element.style,
                    False,
                )
        if position < len(html):
            yield self.text(position, html[position:])
        self.close("", len(html))


@dataclass(frozen=True)
class Page:
    """A tokenized page. ``marked`` is the HTML range marked up as main content, or None if there is no plausible one."""

    tokens: list[Token]
    marked: range | None

    @classmethod
    def parse(cls, html: str) -> Page:
        tokenizer = _HtmlTokenizer()
        tokens = list(tokenizer.tokens(html))
        # Skip articles with less than 10% of the page's words, which are treated as teasers.
        candidates = [
            region for region in tokenizer.claims if 10 * region[1] >= tokenizer.words
        ]
        return cls(
            tokens,
            (
                range(*max(candidates, key=lambda region: region[:2])[2:])
                if candidates
                else None
            ),
        )
