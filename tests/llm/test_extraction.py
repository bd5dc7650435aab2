"""All test pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import html
import random
import re

import pyarrow.parquet as pq
import pytest

from swipehouse.llm import queries
from swipehouse.llm.extraction import (
    ContentExtractor,
    find_max_subarray,
    label_by_markup,
)
from tests.llm.compare import assert_rows_equal
from tests.llm.made_up import generate_text, table, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def page(rng: random.Random, open_tag: str, close_tag: str) -> tuple[str, str]:
    """Return an HTML page with boilerplate around and inside its article, and the expected article text."""
    title, *blocks = [generate_text(rng, n_words) for n_words in (6, 40, 25, 4, 4, 30)]
    menu = "".join(
        f'<li><a href="/{i}?a>b">{generate_text(rng, 2)}</a></li>' for i in range(6)
    )
    markup = f"""<!DOCTYPE html><html><head><title>{title}</title><style>p {{}}</style></head><body class="has-sidebar">
        <div id="cookieNotice"><p>{generate_text(rng, 30)}</p></div><header><h2>{generate_text(rng, 3)}</h2></header>
        <div><ul>{menu}</ul></div><!-- <p>{generate_text(rng, 50)}</p> -->
        {open_tag}<h1>{title}</h1><p>{blocks[0]}<div class="ad-slot">{generate_text(rng, 12)}</div>
        <script>write("<p>{generate_text(rng, 9)}</p>")</script><P>{blocks[1]}</P><ul><li>{blocks[2]}<li>{blocks[3]}</ul>
        <form><label>{generate_text(rng, 5)}</label><input></form><p>{blocks[4]} <a href=x>link</a></p>{close_tag}
        <section class="comments"><article><p>{generate_text(rng, 200)}</p></article></section>
        <aside><p>{generate_text(rng, 60)}</p></aside><footer>&copy; {generate_text(rng, 20)}"""
    return markup, " ".join([title, *blocks, "link"])


def make_pages_df(spark, markups):
    return table(
        spark,
        [
            {"page_id": n, "url": f"u{n}", "html": markup}
            for n, markup in enumerate(markups)
        ],
        PAGE_SCHEMA,
    )


@pytest.fixture(scope="module")
def extractor(spark) -> ContentExtractor:
    rng = random.Random(12)
    markups = [page(rng, "<article>", "</article>")[0] for _ in range(30)]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [*markups, None, "<p>unmarked"])
    )
    return ContentExtractor.train(label_by_markup(pages_df))


def test_max_subarray_matches_brute_force():
    rng = random.Random(13)
    for scores in ([rng.randint(-5, 4) for _ in range(12)] for _ in range(300)):
        max_sum = max(
            sum(scores[start:stop]) for start in range(13) for stop in range(start, 13)
        )
        assert sum(scores[i] for i in find_max_subarray(scores)) == max_sum
    assert find_max_subarray([2, -9, 2]) == range(1)


def test_learned_weights_are_positive_for_words_and_negative_for_tags(extractor):
    def get_weight(is_tag: bool, kind: str, style: str) -> float:
        return extractor.weight((is_tag, kind, style, None))

    assert (
        get_weight(False, "p", "")
        > 0.9
        > 0.05
        > get_weight(False, "furniture", "comments")
        > 0
    )
    assert 0 > get_weight(True, "p", "") > -0.1 > -2 > get_weight(True, "div", "")


@pytest.mark.parametrize(
    "wrapper",
    [("<article>", "</article>"), ("<main>", "</main>"), ("<div class=x1>", "</div>")],
)
def test_extracts_exact_article_text_from_held_out_pages(extractor, wrapper):
    rng = random.Random(14)
    for markup, text in (page(rng, *wrapper) for _ in range(10)):
        assert (
            extractor.main_text(markup) == ContentExtractor().main_text(markup) == text
        )


def test_learns_opaque_class_names_from_manual_labels(spark):
    rng = random.Random(15)

    def make_labelled_page() -> dict:
        main_html = f'<div class="qa"><p>{generate_text(rng, 30)}</p></div>'
        markup = f'{main_html}<div class="zb"><p>{generate_text(rng, 90)}</p></div>'
        return {"html": markup, "main_start": 0, "main_end": len(main_html)}

    train_df = table(
        spark,
        [make_labelled_page() for _ in range(200)],
        "html string, main_start long, main_end long",
    )
    held_out_html = make_labelled_page()["html"]
    assert len(ContentExtractor().main_text(held_out_html).split()) == 120
    assert len(ContentExtractor.train(train_df).main_text(held_out_html).split()) == 30


def test_handles_malformed_and_edge_case_pages(spark, extractor):
    long_text = generate_text(random.Random(16), 100_000)
    cases = {
        None: "",
        "": "",
        "just \n text": "just text",
        "<nav><a href=/>only a menu</a></nav>": "",
        "<article><p>a<b>b</b>c<br>d 1 < 2</article>": "abc d 1 < 2",
        "<article>&lt;p&gt; &amp;amp; &#x1F600;&nbsp;e</article>": "<p> &amp; \U0001f600 e",
        "<nav>unclosed<article></i></div><p>kept</p><script>never closed": "kept",
        f"<p>big &#{'9' * 5000}; number<a href='cut short": "big � number",
        "<div>" * 20_000 + f"<p>{long_text}": long_text,
    }
    rows = [
        {"page_id": n or None, "url": None, "html": markup}
        for n, markup in enumerate(cases)
    ] * 2
    extracted_df = extractor.extract(
        with_conflicting_columns(table(spark, rows, PAGE_SCHEMA))
    )
    assert_rows_equal(
        extracted_df, [(row["page_id"], None, cases[row["html"]]) for row in rows]
    )


def test_main_texts_query_extracts_each_article(spark, sample_dir):
    def build_expected_row(row: dict) -> tuple:
        article = re.search(r"<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article)).split())
        return row["page_id"], row["url"], text, len(text)

    input_rows = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    assert_rows_equal(
        queries.main_texts(spark, sample_dir), map(build_expected_row, input_rows)
    )


def test_empty_input(spark):
    assert (
        ContentExtractor.train(label_by_markup(make_pages_df(spark, [])))
        .extract(make_pages_df(spark, []))
        .isEmpty()
    )
