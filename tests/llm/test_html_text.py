"""Test that HTML extraction returns the full article without boilerplate. All pages are synthetic."""

import re
import time
from html import unescape
from itertools import pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankmargin.llm import queries
from rankmargin.llm.html_lines import extract_lines
from rankmargin.llm.html_text import extract_main_text, extract_main_paragraphs
from tests.llm.support import (
    get_dataset_dir,
    read_dataset_rows,
    make_pages_df,
    generate_text,
)
from tests.support.compare import assert_same_rows

FIRST, SECOND, OTHER = (
    generate_text(Random(seed), 70, line_chance=0) for seed in range(3)
)
LINK_LIST_HTML = (
    "<ul>"
    + "<li><a href='/more'>Another story with a rather long title</a></li>" * 9
    + "</ul>"
)
HTML_FRAGMENTS = [
    *"<p> </p> <nav> </nav> <article> <h1> <form> <a> <li> <td> < > & x <!--".split(),
    *"<header> </header> <div> </div> </h1> </article> <blockquote> <footer> <ad-box>".split(),
    *[
        "<h2>2 comments</h2>",
        "<span class=ad>",
        "<b role=main>",
        "<a name=x>",
        "<i class=header>",
    ],
]


def test_page_texts_query_extracts_articles(spark):
    expected = []
    for page_id, url, html in read_dataset_rows(
        "sf0.01", "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, get_dataset_dir("sf0.01")), expected)


def test_article_tag_keeps_short_lines_and_drops_boilerplate():
    html = f"""<html><head><title>Site</title><script>if (a < b) write("</p><p>")</script></head>
    <body class="sidebar-left"><header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><p>{OTHER}</p>
    <article class="post tag-social"><header><h1>Title</h1></header><p>{FIRST}
    <div class="inlineAd"><div>{OTHER}</div></div><p hidden>{OTHER}</p><!-- <p>{OTHER}</p> -->
    <p><a href="x>y">A link</a></p><div><div><p>Yes.</p></div></div><form>{OTHER}</form>{LINK_LIST_HTML}End.
    <section id="comments"><article><p>{OTHER}</p></article></section></article>
    <aside>{OTHER}</aside><footer>{OTHER}</footer>"""
    assert extract_main_paragraphs(html) == ["Title", FIRST, "A link", "Yes.", "End."]


def test_text_density_finds_article_without_semantic_markup():
    html = f"""<div><div>The Daily Word</div>{LINK_LIST_HTML}</div><div>We use small files. Agree?</div>
    <div><div><h1>Title</h1></div><div><p>{FIRST}<p>Short.<ul><li>one<li>two</ul>
    <div class="ad">Buy</div><p>{SECOND}<p>End.</div></div>
    <div><h3>More</h3>{LINK_LIST_HTML}</div><div>All rights reserved, 2025.</div>"""
    assert extract_main_paragraphs(html) == [
        "Title",
        FIRST,
        "Short.",
        "one",
        "two",
        SECOND,
        "End.",
    ]


def test_extraction_resumes_after_low_density_gap():
    html = f"<div>{FIRST}</div><div class=promo>Buy one now</div><div>So.</div><div>{SECOND}</div>"
    assert extract_main_paragraphs(f"<div>Site</div>{html}<div>Imprint</div>") == [
        FIRST,
        "So.",
        SECOND,
    ]


def test_keeps_short_ending_in_same_element_and_drops_unlabeled_comments():
    article = f"<h1><a href='/'>Title</a></h1><p>{FIRST}<p>{SECOND}<p>{FIRST}"
    ad_html = "<div id=ad><div>Buy</div></div>"
    html = f"<div>{article}{ad_html}<p>End.</div><div><div>{OTHER}</div></div>"
    assert extract_main_paragraphs(html) == ["Title", FIRST, SECOND, FIRST, "End."]


LONG_PARAGRAPH = " ".join([FIRST] * 9)
ARTICLE_START_HTML = f"<h1>Title</h1><p>{FIRST}</p>"
LAYOUTS = {
    "sections": f"<main><section>{ARTICLE_START_HTML}<p>{LONG_PARAGRAPH}</section><section><p>{SECOND}</section></main>",
    "bare sections": f"<section><h2>One</h2><p>{LONG_PARAGRAPH}</section><section><p>{SECOND}</section>",
    "a div each": f"<div><h1>T</h1><div>So.</div><div>{FIRST}</div><div>No.</div></div>",
    "a div each, untitled": f"<div><div>{FIRST}</div><div>No.</div><div>{SECOND}</div></div>",
    "a table": f"<div>{ARTICLE_START_HTML}<div><table><tr><td>1<td>2<tr><td>3</table></div></div>",
    "a state in a class": f"<div class='page nav-open'>{ARTICLE_START_HTML}</div>",
    "a topic in an id": f"<div>{ARTICLE_START_HTML}<section id=social-history><p>{SECOND}</section></div>",
    "a heading's id": f"<article>{ARTICLE_START_HTML}<h2 id=related-work>Related work</h2><p>None.</article>",
    "a link at the end": f"<div>{ARTICLE_START_HTML}<p><a href=/report>The full report</a></p></div>",
    "a lead and a body": f"<div>{ARTICLE_START_HTML}<div class=body><p>{SECOND}<p>End.</div></div>",
    "a title apart": f"<div><div><h1>Title</h1></div><div><p>{FIRST}<p>End.</div></div>",
    "a title in h2": f"<div><h2>Title</h2><p>{FIRST}<p>End.</div>",
    "a table cell": f"<table><tr><td>{ARTICLE_START_HTML}<p>End.</p></td></tr></table>",
    "a named header": f"<article><div class=post-header><h1>Title</h1></div><p>{FIRST}</article>",
    "a header in a div": f"<div><header><h1>Title</h1></header><p>{FIRST}<p>End.</div>",
    "a role": f"<div role=main><div class=page-header><h1>Title</h1></div>{FIRST}</div>",
    "a title above the article": f"<main><h1>Title</h1><article><p>{FIRST}</article></main>",
    "a sponsored article": f"<article class='post sponsored'>{ARTICLE_START_HTML}<p>{LONG_PARAGRAPH}</article>",
    "a brief article": "<article><h1>Title</h1><p>No news today.</p></article>",
    "linked cells": f"<article>{ARTICLE_START_HTML}<table><tr>{'<td><a href=/>x</a>' * 3}<td>1</table></article>",
    "a quotation": f"<div>{ARTICLE_START_HTML}<blockquote><p>So.<footer>A poet</footer></blockquote></div>",
    "an open anchor": f"<div><a name=top>{ARTICLE_START_HTML}<p>{SECOND}</div>",
}
PAGE_TEMPLATES = {
    "alone": "{}",
    "nameless": f"<div>Site</div>{LINK_LIST_HTML}{{}}<div>All rights reserved.</div>",
    "the site in h1": "<div><h1>Site</h1><p>News daily</div>{}<div><p>Imprint</div>",
    "named comments": f"{{}}<div class=kommentare><h2>Kommentare</h2><p>{LONG_PARAGRAPH} {LONG_PARAGRAPH}</div>",
    "plain comments": f"{LINK_LIST_HTML}{{}}<div class=below><div><p>{OTHER} {OTHER}</div></div>",
}


def blocks_of(html):
    return [block for block in re.split("<[^>]*>", html) if block]


@pytest.mark.parametrize("around", PAGE_TEMPLATES)
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout, around):
    html = f"<html><body>{PAGE_TEMPLATES[around].format(LAYOUTS[layout])}</body></html>"
    # A site name above an untitled article is indistinguishable from the article's title.
    title = ["Site", "News daily"] if "untitled" in layout and "h1" in around else []
    assert extract_main_paragraphs(html) == title + blocks_of(LAYOUTS[layout])


@pytest.mark.parametrize("element", ["article", "div"])
@pytest.mark.parametrize(
    "furniture",
    [
        "<span class=ad>Buy now</span>",
        " <ins class=advert><a href=/shop>Buy now</a></ins>",
        "<div aria-label=Advertisement><p>Buy now</div>",
        "<cookie-banner>We use cookies.</cookie-banner>",
        "<div role=alertdialog><p>Agree?</div>",
        "<p style='visibility: hidden'>{}</p><p style='DISPLAY:none'>Gone</p>",
        "<app-comments><p>{}</p></app-comments>",
        "<div itemprop=comment><p>{}</div>",
        "<div><h3>3 Comments</h3>{}</div>",
        "<h2>Comments (2)</h2><p>{}<ol><li>Quite so.</ol>",
        "<div><div><h4>Reader comments</h4></div><div><p>{}</div></div>",
        f"<div><h3>Read next</h3>{LINK_LIST_HTML}</div>",
    ],
    ids=lambda snippet: snippet[:30],
)
def test_removes_boilerplate_inside_article_element(element, furniture):
    html = f"<{element}>{ARTICLE_START_HTML}<p>{SECOND}</p>{furniture.format(LONG_PARAGRAPH)}</{element}>"
    assert extract_main_paragraphs(html) == ["Title", FIRST, SECOND]


@pytest.mark.parametrize(
    "html, paragraphs",
    [
        ("<pre><span class=comment># A note</span></pre>", ["# A note"]),
        ("<div>A <span class=search>search</span> ends.</div>", ["A search ends."]),
        ("<h2>Comments</h2><p>Use a hash.", ["Comments", "Use a hash."]),
        ("<h2 id=cookies>Cookies</h2><p>Bake them.", ["Cookies", "Bake them."]),
        (
            "<h2>5 comments on style</h2><p>Be brief.",
            ["5 comments on style", "Be brief."],
        ),
        ("<p>See <a href=/>a</a>, <a href=/>b</a>, <a href=/>c</a>.", ["See a, b, c."]),
    ],
)
def test_keeps_content_that_resembles_boilerplate(html, paragraphs):
    assert extract_main_paragraphs(
        f"<article>{ARTICLE_START_HTML}{html}</article>"
    ) == ["Title", FIRST, *paragraphs]


def test_wrapper_is_not_treated_as_boilerplate_when_comments_are_long():
    html = f"<div class=layout-sidebar>{ARTICLE_START_HTML}</div><div id=comments>{LONG_PARAGRAPH}</div><div>Imprint</div>"
    assert extract_main_paragraphs(html) == ["Title", FIRST]


def reference_line_blocks(html):
    """Return the lines between the empty blocks on either side of the longest two-line block."""
    html = re.sub(r"<head>.*</head>|<!--.*?-->|<a .*?</a>", "", html.replace("\n", " "))
    html = re.sub("(</?(p|br|h1|li)>)+", "\n", re.sub("</?div>", "\n\n\n", html))
    lines = [
        " ".join(unescape(line).split())
        for line in re.sub("<[^>]*>", "", html).split("\n")
    ]
    block_lengths = [len(first) + len(second) for first, second in pairwise(lines)]
    peak = block_lengths.index(max(block_lengths))
    gaps = [i for i, length in enumerate(block_lengths) if not length]
    start = max(i for i in gaps if i < peak)
    end = min(i for i in gaps if i > peak)
    return list(filter(None, lines[start:end]))


def test_text_density_matches_reference_on_pages_stripped_of_semantic_markup():
    n_matches = 0
    pages = read_dataset_rows("sf0.01", "pages", "html")
    for (html,) in pages:
        stripped_html = re.sub("<(/?)(nav|article|footer|div)[^>]*>", r"<\1div>", html)
        paragraphs = extract_main_paragraphs(stripped_html)
        assert sum(line.mass > 0 for line in extract_lines(stripped_html)) > len(
            paragraphs
        )
        n_matches += (
            paragraphs
            == reference_line_blocks(stripped_html)
            == extract_main_paragraphs(html)
        )
    # The mismatches are articles that are shorter than the adjacent ad or footer.
    assert n_matches >= 0.95 * len(pages)


@pytest.mark.parametrize(
    "html",
    [
        f"<form><div class='content-sidebar-wrap'><h1>Title</h1><p>{FIRST}</div></form>",
        f"<article>Teaser one</article><div><h1>Title</h1><p>{FIRST}</div><article>Two</article>",
        f"<article><h1>Title</h1><p>{FIRST}</article><article><p>{OTHER}</article>",
    ],
    ids=["wrappers", "teasers", "comment"],
)
def test_ignores_misleading_tag_and_class_names(html):
    assert extract_main_paragraphs(html) == ["Title", FIRST]


@pytest.mark.parametrize(
    "html, paragraphs",
    [
        ("a &lt;b&gt; &amp;amp; &#233;&#x1F600;&nbsp;\n z", ["a <b> &amp; é😀 z"]),
        ("<p>un<b>bro</b>ken<br>line</P><P>1 < 2 <3", ["unbroken", "line", "1 < 2 <3"]),
        ("<p>text</p></div></nav><script>never closed <p>more", ["text"]),
        ("<ul><li class=ad>gone<li>kept</ul>", ["kept"]),
        (
            "<p>one <button>x</button>line <svg><text>y</text></svg>still",
            ["one line still"],
        ),
        (f"<nav>{OTHER}</nav>{LINK_LIST_HTML}", []),
    ],
)
def test_handles_entities_whitespace_and_malformed_markup(html, paragraphs):
    assert extract_main_paragraphs(html) == paragraphs


@pytest.mark.parametrize(
    "piece", ["<", "<a b='", '<a b="c', "<!--", "<div>", "<b></i>", "9"]
)
def test_adversarial_pages_take_linear_time(piece):
    start = time.process_time()
    extract_main_paragraphs("&#" + piece * 100_000)
    assert time.process_time() - start < 10


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<section>x</section>",
        "<section><h2>x</h2>y",
        "<div>x<h3>1 comment</h3>",
    ],
)
def test_many_text_blocks_take_linear_time(piece):
    start = time.process_time()
    assert extract_main_paragraphs(piece * 30_000)
    assert time.process_time() - start < 10


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None)
def test_arbitrary_markup_yields_non_empty_trimmed_paragraphs(fragments):
    assert all(
        text and text == text.strip()
        for text in extract_main_paragraphs(" ".join(fragments))
    )


def test_returns_one_row_per_input_row(spark):
    long_html = f"<p>{FIRST}</p>" * 3000
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", "<p>a"),
        (3, "u", long_html),
        (3, "u", long_html),
    ]
    expected_texts = ["", "", "a", *[" ".join([FIRST] * 3000)] * 2]
    result_df = extract_main_text(make_pages_df(spark, rows)).drop("paragraphs")
    assert_same_rows(
        result_df, [(*row[:2], text) for row, text in zip(rows, expected_texts)]
    )
