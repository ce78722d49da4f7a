"""Tests for main text extraction. All inline HTML pages are synthetic."""

import html
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.decision_tree import fit_tree, predict
from feedloom.llm.html_blocks import FEATURES, block_features, extract_text_blocks
from feedloom.llm.main_text import (
    extract_main_text,
    fit_block_tree,
    standard_labelled_pages,
)
from feedloom.llm.page_examples import generate_example_pages
from feedloom.llm.queries import page_texts
from tests.compare import assert_rows_equal, tuples
from tests.llm.samples import documents, read_stored_rows
from tests.samples import frame

PAGES_SCHEMA = "page_id bigint, url string, html string"
LONG_PARAGRAPH = " ".join(
    ["The council met again on Tuesday to talk about the bridge."] * 6
)
MARKUP_FRAGMENTS = [
    *"<>/=\"' a&;#",
    "<p",
    "</p>",
    "<li>",
    "<a href",
    "<!--",
    "<script",
    "<br>",
]
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(standard_labelled_pages(spark))


def extract_page_texts(spark, tree, pages: list[str]) -> list[str]:
    result_df = extract_main_text(
        documents(
            spark, [(i, None, page) for i, page in enumerate(pages)], PAGES_SCHEMA
        ),
        tree,
    )
    return [text for _, text in sorted(tuples(result_df.select("page_id", "text")))]


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a <b>b</b>c\n\t d<p>e&amp;f &lt;p&gt;&nbsp;&#233;&#x1F600;",
            ["a bc d", "e&f <p> é😀"],
        ),
        ("<p>a<br>b<br> <br>c</p>", ["a b", "c"]),
        (
            '<SCRIPT>var t="</p><p>x";</SCRIPT ><style>p{}</style>a<!-- <p>b -->c<svg/>d',
            ["acd"],
        ),
        ("<p title=\"a > b\" data-x='<p>'>1 < 2 > 0</p></div></b>", ["1 < 2 > 0"]),
        ('<div hidden><p>a</div><p style="display: none">b<p>c', ["c"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("a&#" + "9" * 5000 + ";", ["a�"]),
        ("<p>a <button><div>b</div></button> c<p>d", ["a c", "d"]),
    ],
    ids=[
        "inline",
        "breaks",
        "scripts",
        "attributes",
        "hidden",
        "cells",
        "comment",
        "reference",
        "button",
    ],
)
def test_extract_text_blocks(page, blocks):
    assert [block.text for block in extract_text_blocks(page)] == blocks


def test_block_features_include_neighbour_words_and_links():
    _, middle, _ = block_features(
        extract_text_blocks(
            '<p><a href="/">ab</a><p>one two three<p><a href="/">a</a> bc'
        )
    )
    features_by_name = dict(zip(FEATURES, middle))
    assert [features_by_name[name] for name in FEATURES[:6]] == [3, 0, 1, 1, 2, 0.25]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=25))
def test_arbitrary_markup_yields_normalised_blocks_and_finite_features(fragments):
    blocks = extract_text_blocks("".join(fragments))
    assert all(block.text == " ".join(block.text.split()) != "" for block in blocks)
    assert np.isfinite(np.array(block_features(blocks), float)).all()


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>x</i>", '<a x="', "<a x='>", "<", "<!", "<p x= "]
)
def test_malformed_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    extract_text_blocks(piece * 50_000)
    assert time.process_time() - start_time < 5


def test_extracts_articles_from_common_layouts(spark, tree):
    body = f'<h1>Bridge</h1><p>{LONG_PARAGRAPH}</p><h2>Costs</h2><p>See <a href="/r">the report</a>. {LONG_PARAGRAPH}</p><p>More soon.</p>'
    comments = f"<h3>2 comments</h3><div><p>Ann</p><p>{LONG_PARAGRAPH[:120]}</p></div><div><p>Bob</p><p>First!</p></div>"
    pages = [
        f"<header><h1>Daily</h1>{MENU_HTML}</header><main><article>{body}<aside>{LONG_PARAGRAPH}</aside></article>"
        f'<section id="comments">{comments}</section></main><form><p>Get our letter</p></form><footer>{LONG_PARAGRAPH}</footer>',
        f'<div class="cookieNotice">{LONG_PARAGRAPH}</div><div class="page has-sidebar"><div class="entry-content">{body}'
        f'<div class="ad-slot">Buy shoes now</div></div><div class="comment-list">{comments}</div></div>',
        f"<div>{MENU_HTML}</div><div>We use cookies on this site.</div><div>{body}</div><div>{comments}</div>"
        "<div>(c) Daily</div>",
        f'<form><div class="x1">{MENU_HTML}</div><article>{body}</article><div class="footer">{LONG_PARAGRAPH}</div></form>',
        f"<table><tr><td>{MENU_HTML}<p>Our shop is open</td><td>{body}</td></tr><tr><td>All rights reserved</table>",
        f"<div><div>{body.replace('p>', 'div>')}</div><div><h3>More</h3>{MENU_HTML}</div></div><div>Imprint and terms</div>",
        f"<div>{body}</div><div><div><p>Ann</p><p>{LONG_PARAGRAPH}</p></div><div><p>Bob</p><p>{LONG_PARAGRAPH}</p></div></div>",
    ]
    expected = "\n".join(
        [
            "Bridge",
            LONG_PARAGRAPH,
            "Costs",
            f"See the report. {LONG_PARAGRAPH}",
            "More soon.",
        ]
    )
    assert extract_page_texts(spark, tree, pages) == [expected] * len(pages)


BODY_HTML = f"<p>{LONG_PARAGRAPH}</p><p>It will cost more.</p><p>{LONG_PARAGRAPH}</p>"
ARTICLE_PARAGRAPHS = ["Bridge", LONG_PARAGRAPH, "It will cost more.", LONG_PARAGRAPH]
FOOTER_HTML = "<footer>(c) Daily</footer>"
EDGE_CASE_PAGES = {
    **{
        f"section named {name}": (
            f'{MENU_HTML}<article><h1>Bridge</h1>{BODY_HTML}<section id="{name}"><h2>More</h2><p>{LONG_PARAGRAPH}</p></section></article>',
            [*ARTICLE_PARAGRAPHS, "More", LONG_PARAGRAPH],
        )
        for name in ["discussion", "side-effects", "related-work"]
    },
    "heading with an anchor": (
        f'<article><h1>Bridge</h1>{BODY_HTML}<h2 id="related-work">More</h2><p>{LONG_PARAGRAPH}</p></article>{FOOTER_HTML}',
        [*ARTICLE_PARAGRAPHS, "More", LONG_PARAGRAPH],
    ),
    **{
        name: (page, ARTICLE_PARAGRAPHS)
        for name, page in {
            "button closed by its parent": f"<div><button>Menu</div><article><h1>Bridge</h1>{BODY_HTML}</article>",
            "button never closed": f"<button>Menu<div><h1>Bridge</h1>{BODY_HTML}</div><button>Top</button>{FOOTER_HTML}",
            "drawing never closed": f"<svg><path d='M0'><text>Logo</text><article><h1>Bridge</h1>{BODY_HTML}</article>",
            "fallback of a video": f"<article><h1>Bridge</h1><video><p>No video here.</p></video>{BODY_HTML}</article>",
            "wrapper that names a sidebar": (
                f'<p>Skip to content</p><div class="content-sidebar-wrap"><article><h2>Bridge</h2>{BODY_HTML}</article>'
                f"<aside>{MENU_HTML}</aside></div>{FOOTER_HTML}"
            ),
            "form around the page": f"<p>Welcome</p><form>{MENU_HTML}<div><h2>Bridge</h2>{BODY_HTML}</div>{FOOTER_HTML}</form>",
            "linked title": f'{MENU_HTML}<article><h1><a href="/bridge">Bridge</a></h1>{BODY_HTML}</article>{FOOTER_HTML}',
            "linked title in a header": f'<article><header><h2><a href="/b">Bridge</a></h2></header>{BODY_HTML}</article>',
            "comments as articles": (
                f"<article><h1>Bridge</h1>{BODY_HTML}<section><article><p>Ann</p><p>{LONG_PARAGRAPH}</p></article>"
                f"<article><p>First!</p></article></section></article>{FOOTER_HTML}"
            ),
            "comments named discussion": (
                f'<article><h1>Bridge</h1>{BODY_HTML}</article><div id="discussion"><h2>Replies</h2>'
                f"<div><p>Ann</p><p>{LONG_PARAGRAPH}</p></div></div>"
            ),
            "form with a heading": (
                f"<article><h1>Bridge</h1>{BODY_HTML}<form><h3>Our letter</h3><p>Get the news every morning.</p></form>"
            ),
            "inline advert": (
                f"<article><h1>Bridge</h1>{BODY_HTML}</article>".replace(
                    "cost", '<span class="ad">Buy shoes!</span> cost'
                )
            ),
            "no structure": f"<p>Welcome</p>{MENU_HTML}<h1>Bridge</h1>{BODY_HTML}<h3>Read on</h3>{MENU_HTML}<p>It is all ours.</p>",
        }.items()
    },
}


def test_edge_case_pages(spark, tree):
    actual = extract_page_texts(
        spark, tree, [page for page, _ in EDGE_CASE_PAGES.values()]
    )
    assert dict(zip(EDGE_CASE_PAGES, actual)) == {
        name: "\n".join(lines) for name, (_, lines) in EDGE_CASE_PAGES.items()
    }


def test_neighbour_features_distinguish_identical_blocks(tree):
    link = '<p><a href="/plan">The plan</a></p>'
    page = f"<h1>Bridge</h1><p>{LONG_PARAGRAPH}</p>{link}{BODY_HTML}{MENU_HTML}{link}{MENU_HTML}<p>It will cost more.</p>{MENU_HTML}"
    blocks = extract_text_blocks(page)
    features = np.array(block_features(blocks), float)
    for text in ["The plan", "It will cost more."]:
        pair_features = features[[block.text == text for block in blocks]]
        assert all(
            re.match("previous_|next_", FEATURES[index])
            for index in np.flatnonzero(pair_features[0] != pair_features[1])
        )
        assert predict(tree, pair_features).tolist() == [True, False]


def test_held_out_accuracy(spark, tree):
    pages, expected = zip(*generate_example_pages(seed=1))
    assert (
        np.mean(
            [a == b for a, b in zip(extract_page_texts(spark, tree, pages), expected)]
        )
        > 0.95
    )


def test_stored_pages_match_reference(spark, tables_dir):
    def extract_article_text(page: str) -> str:
        paragraphs = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", p)).split())
                    for p in paragraphs
                ),
            )
        )

    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in read_stored_rows(tables_dir, "pages")
    ]
    assert_rows_equal(
        page_texts(spark, tables_dir), [(*row, len(row[2])) for row in expected]
    )


def test_edge_case_rows(spark, tree):
    long_page = "<article>" + f"<p>{LONG_PARAGRAPH}😀</p>" * 8000
    rows = [
        (1, "u", None),
        (1, "u", None),
        (None, None, ""),
        (2, "u", f"<nav>{MENU_HTML}</nav>"),
        (3, "u", long_page),
    ]
    text = "\n".join([f"{LONG_PARAGRAPH}😀"] * 8000)
    expected = [(*row[:2], "", 0) for row in rows[:-1]] + [(3, "u", text, len(text))]
    assert_rows_equal(
        extract_main_text(documents(spark, rows, PAGES_SCHEMA), tree), expected
    )
    assert extract_page_texts(spark, tree, []) == []


def test_tree_rejects_all_blocks_without_labelled_pages(spark):
    assert (
        fit_block_tree(frame(spark, "html string, main_text string", [(None, None)]))
        is False
    )


def test_tree_learns_two_feature_rule():
    features = np.random.default_rng(1).integers(0, 10, (2000, 3)).astype(float)
    labels = (features[:, 0] > 3) & (features[:, 2] <= 6)
    assert (
        predict(fit_tree(features[:1000], labels[:1000], 2, 5), features[1000:])
        == labels[1000:]
    ).all()
