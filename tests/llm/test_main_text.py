"""Test article extraction across page layouts, and the minimum cut against brute force.

The pages are synthetic, and some are deliberately malformed.
"""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.corpus import prose, read_rows
from tokenmeter.llm import queries
from tokenmeter.llm.main_text import (
    BlockClassifier,
    _extract_page_text,
    extract_main_text,
    fit_block_classifier,
)
from tokenmeter.llm.min_cut import find_source_side

ONE = f"{prose(1, 60)}."
TWO = f"{prose(2, 70)}."
OTHER = f"{prose(3, 14)}."
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Yes</p><p>{TWO}</p>"
ARTICLE = f"Title {ONE} Yes {TWO}"
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
REPLIES = "".join(
    f"<div><b>Reader {n}</b><p>{prose(n, 80)}.</p></div>" for n in range(5, 8)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav>
        <main><article>{BODY}</article><p>{OTHER}</p></main><aside><p>{OTHER}</p></aside>
        <footer>{OTHER}</footer>""",
    "class names": f"""<div class="cookie-notice">{OTHER}</div><div class="page has-sidebar">
        <div class="post">{BODY}</div><div id="sideBar"><p>{OTHER}</p></div></div>""",
    "no hints": f"""<div><ul>{LINKS}</ul></div><div>{OTHER}</div><div>{BODY}</div>
        <div><p>{OTHER}</p></div><div>© 2024 <a href="/">Site</a></div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>© 2024 Site</table>",
    "long comments": f"""<article>{BODY}</article><section id="comments"><h2>Replies</h2>
        <article><p>{prose(4, 900)}</p></article></section>""",
    "unmarked comments": f"<div><div class=x1>{BODY}</div><div class=x2>{REPLIES}</div></div>",
    "comments under a heading": f"<main>{BODY}<div><h3>3 Comments</h3>{REPLIES}</div></main>",
    "nested replies": f"<article>{BODY}<article><p>{prose(4, 900)}</p></article></article>",
    "split article": f"""<div>{OTHER}</div><div><h1>Title</h1><section><p>{ONE}<p>Yes</section>
        <section><p>{TWO}</section></div>""",
    "furniture inside": f"""<article><header><h1>Title</h1><p>By Someone</p></header><p>{ONE}</p>
        <div class="ad">{OTHER}</div><p>Yes</p><form><p>{OTHER}</p><button>Go</button></form>
        <p>{TWO}</p><div class="share"><a href="/s">Share</a></div></article>""",
    "all in a form": f"<form><nav>{LINKS}</nav><div>{BODY}</div></form>",
    "unseen parts": f"""<head><title>Tab</title><style>p {{margin: 0}}</style>
        <script>let p = "<p>no</p>";</script></head><article><!-- <p>no</p> -->{BODY}
        <p hidden>{OTHER}</p><p style="display: none">{OTHER}</p><noscript>No</noscript>""",
    "unclosed tags": f"""<nav><ul><li><a href=/>Home</ul></nav></div><ARTICLE><h1>Title</h1>
        <p><b>{ONE}<br><p>Yes<p>{TWO}</article><![oops[ x ]]><footer>{OTHER}""",
}


@pytest.fixture(scope="module")
def pages(spark):
    return lambda rows: spark.createDataFrame(list(rows), "page_id long, html string")


@pytest.fixture(scope="module")
def trained(spark, sample_dir):
    return fit_block_classifier(
        spark.read.parquet(f"{sample_dir('sf0.01')}/pages.parquet")
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6))),
)
def test_min_cut_matches_brute_force(terminals, edges):
    def cut_cost(sides: tuple[bool, ...]) -> tuple[int, int]:
        terminal_cost = sum(
            abs(weight)
            for weight, side in zip(terminals, sides)
            if side != (weight > 0)
        )
        return terminal_cost + sum(
            weight for a, b, weight in edges if sides[a] != sides[b]
        ), sum(sides)

    expected = min(product([False, True], repeat=7), key=cut_cost)
    assert tuple(find_source_side(terminals, edges)) == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout_with_and_without_training(trained, layout):
    for model in (BlockClassifier(), trained):
        assert _extract_page_text(LAYOUTS[layout], model.weights) == ARTICLE


def test_short_block_is_dropped_alone_but_kept_between_content_blocks():
    weights = BlockClassifier().weights
    assert _extract_page_text("<p>Yes</p>", weights) == ""
    assert (
        _extract_page_text(f"<p>{ONE}</p><p>Yes</p><p>{TWO}</p>", weights)
        == f"{ONE} Yes {TWO}"
    )


def test_html_entities_are_decoded_and_inline_tags_add_no_space():
    page = "<article><p> A&amp;B &lt;i&gt;\n\t<i>caf</i>&#233;<br>x <a href=/>y</a>.</article>"
    assert _extract_page_text(page, BlockClassifier().weights) == "A&B <i> café x y."


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/&;![]-=\"' #x\x00", *"p a li td h1 nav svg hidden".split()]
        )
    )
)
def test_malformed_markup_yields_whitespace_normalized_text(parts):
    text = _extract_page_text("".join(parts), BlockClassifier().weights)
    assert text == " ".join(text.split())


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    rows = sorted(read_rows(sample_dir("sf0.01"), "pages", "page_id", "url", "html"))
    expected = [
        (n, url, extract_article(page), len(extract_article(page)))
        for n, url, page in rows
    ]
    assert (
        collect_sorted_rows(queries.page_texts(spark, sample_dir("sf0.01"))) == expected
    )


def test_training_learns_that_content_is_long_and_has_few_links(trained, pages):
    _, length_weight, link_weight, _ = trained.weights
    assert trained != BlockClassifier() and length_weight > 0 > link_weight
    assert fit_block_classifier(pages([])) == BlockClassifier()


def test_handles_null_duplicate_large_and_deeply_nested_pages(pages):
    rows = [
        *[(None, LAYOUTS["semantic"])] * 2,
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (4, f"<article>{'<p>Go on.</p>' * 50_000}"),
        (5, f"<article>{'<div><b>Go on.' * 20_000}"),
        (6, f"<article><p>Far out: &#{'9' * 5000};</p>"),
    ]
    extracted_df = extract_main_text(pages(rows).withColumn("text", F.lit(7)))
    long_texts = [" ".join(["Go on."] * count) for count in (50_000, 20_000)]
    texts = [text for _, text in collect_sorted_rows(extracted_df, "page_id", "text")]
    assert texts == [ARTICLE, ARTICLE, "", "", "", *long_texts, "Far out: \ufffd"]
    assert collect_sorted_rows(extract_main_text(pages([]))) == []
