from __future__ import annotations

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    gaussian_smooth,
    extract_page_text,
)
from tests.llm.support import create_df, prose, add_conflicting_columns
from tests.support import to_multiset

# All pages, notices and user comments in this module are synthetic.
PAGES_SCHEMA = "page_id bigint, url string, html string"
ONE = prose(1, 80)
TWO = prose(2, 60)
ASIDE = prose(3, 25)
BODY = f"<p>{ONE}</p><h2>Next</h2><p>Yes.</p><p>{TWO}</p><p>End.</p>"
ARTICLE = f"Title {ONE} Next Yes. {TWO} End."
MENU = "".join(f"<li><a href='/{n}'>Entry {n}</a></li>" for n in range(8))
USER_COMMENTS = (
    f"<div><a href='/u'>reader</a><p>{ASIDE}</p><a href='#'>Reply</a></div>" * 9
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Title
        </h1></header>{BODY}<footer>Filed here</footer></article><section id=comments>
        <article><p>{prose(4, 900)}</p></article></section></main><aside>{ASIDE}</aside>""",
    "named": f"""<div class=cookie-notice>{ASIDE}</div><div class="page has-sidebar"><h1>Title</h1>
        <div class=text>{BODY}<div class=adSlot>{ASIDE}</div></div><div id=sidebar>{ASIDE}</div>""",
    "nameless": f"""<body><div><div><ul>{MENU}</ul></div><div>{ASIDE}</div><div><h1>Title</h1>{BODY}
        <ul>{MENU}</ul></div><div>{USER_COMMENTS}</div><div>{ASIDE}</div></div></body>""",
    "sections": f"""<div class=a>{ASIDE}</div><div class=b><h1>Title</h1><section><p>{ONE}</section>
        <section><h2>Next</h2><p>Yes.<p>{TWO}<p>End.</section></div><div class=c>{USER_COMMENTS}</div>""",
    "table": f"""<body><table><tr><td>{MENU}<td><h1>Title</h1>{BODY}<td>{ASIDE}
        <tr><td>All about us</table></body>""",
    "form": f"<form><nav>{MENU}</nav><div><h1>Title</h1>{BODY}</div><button>Go</button></form>",
    "flat": f"<body><ul>{MENU}</ul><h1>Title</h1>{BODY}<div><b><i>x</i></b></div></body>",
    "remarks inside": f"<article><h1>Title</h1>{BODY}<div><h3>9 remarks</h3>{USER_COMMENTS}</div>",
    "long remarks": f"""<ul>{MENU}</ul><div class=a><h1>Title</h1>{BODY}</div>
        <div class=b>{USER_COMMENTS.replace(ASIDE, prose(4, 2000))}</div>""",
    "long notice": f"<div class=a><p>{prose(4, 400)}</div><ul>{MENU}</ul><div><h1>Title</h1>{BODY}",
    "box of links": f"<div><h1>Title</h1>{BODY}<div><h3>Read more</h3><ul>{MENU}</ul></div></div>",
    "box of text": f"""<ul>{MENU}</ul><div><h1>Title</h1><div class=a><p>{ONE}</div><h2>Next</h2>
        <p>Yes.<p>{TWO}<p>End.</div><div>{ASIDE}</div>""",
    "numbered parts": f"""<ul>{MENU}</ul><div><h1>Title</h1><div class=part1><p>{ONE}</div>
        <div><a href=/buy>Buy</a></div><div class=part2><h2>Next</h2><p>Yes.<p>{TWO}<p>End.""",
    "site name": f"""<title>Site</title><div><h1>Site</h1><p>All the news of the valley</div>
        <ul>{MENU}</ul><div><h2>Title</h2><div>{BODY}</div></div><div>{ASIDE}</div>""",
    "anchored sections": f"""<ul>{MENU}</ul><div><h1>Title</h1><p>{ONE}</p><div><p><a href=#1>Next
        </a><p>Yes.</div><div><p><a href=#2>{TWO[:5]}</a><p>{TWO[6:]}<p>End.</div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE


SPLIT_LAYOUTS = {
    "main": "<main><h1>Title</h1><div class=intro>{}</div>{}<div class=rest>{}</div></main>",
    "block": "<div><h1>Title</h1><div class=intro>{}</div>{}<div class=rest>{}</div></div>",
    "page": "<h1>Title</h1><div class=intro>{}</div>{}<div class=rest>{}</div><footer>",
    "headed intro": "<div class=intro><h1>Title</h1>{}</div>{}<div class=rest>{}</div>",
    "nested": "<main><div><h1>Title</h1><div>{}</div></div>{}<section><div>{}</section></main>",
    "lesser heading": "<div><h2>Title</h2><div class=intro>{}</div>{}<div class=b>{}</div></div>",
}


@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
@pytest.mark.parametrize("title", ["", "<title>Title</title>"])
@pytest.mark.parametrize(
    ("n_opening", "n_words", "n_rest"), [(5, 67, 50), (8, 8, 90), (50, 67, 2)]
)
def test_extracts_article_split_across_dissimilar_blocks(
    layout, title, n_opening, n_words, n_rest
):
    opening = [prose(("opening", n), n_words) for n in range(n_opening)]
    rest = [*(prose(("rest", n), 67) for n in range(n_rest)), "Yes.", "No.", "End."]
    opening_html, rest_html = (
        "".join(f"<p>{text}</p>" for text in part) for part in (opening, rest)
    )
    article = SPLIT_LAYOUTS[layout].format(
        opening_html, f"<div class=ad>{ASIDE}</div>", rest_html
    )
    page = (
        f"{title}<ul>{MENU}</ul>{article}<div>{USER_COMMENTS}</div><div>{ASIDE}</div>"
    )
    assert extract_page_text(page) == " ".join(["Title", *opening, *rest])


@pytest.mark.parametrize(
    "body", ["<div><h2>Next</h2>{}</div>", "<section><h2>Next</h2><div>{}"]
)
def test_links_below_headline_do_not_truncate_intro(body):
    rest = [prose(n, 67) for n in range(50)]
    opening = (
        f"<h1>Title</h1><ul class=share>{MENU}</ul><div class=intro><p>{ASIDE}</div>"
    )
    page = f"<ul>{MENU}</ul><div>{opening}" + body.format("<p>" + "<p>".join(rest))
    assert extract_page_text(page) == " ".join(["Title", ASIDE, "Next", *rest])


def test_keeps_body_after_byline_and_lead_paragraph():
    header = f"<div class=a><h1>Title</h1><div>By Sam</div><p>{ASIDE}</p></div>"
    page = f"<title>Title</title><ul>{MENU}</ul>{header}<div class=b>{BODY}</div><div>Imprint</div>"
    assert extract_page_text(page) == ARTICLE.replace("Title", f"Title By Sam {ASIDE}")


def test_page_title_identifies_article_shorter_than_footer():
    page = f"<title>Closed</title><ul>{MENU}</ul><div><h1>Closed</h1><p>Today.</div><div>{ASIDE}"
    assert extract_page_text(page) == "Closed Today."


def test_extracts_forum_posts_as_main_content():
    assert (
        extract_page_text(
            f"<ul>{MENU}</ul><div><h1>Title</h1>{USER_COMMENTS}</div>"
        ).count(ASIDE)
        == 9
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F600; un<b>bro</b>ken\n\t x</p>",
            "a&b <i> é😀 unbroken x",
        ),
        (
            "<p>one<br>two</p><script>var p = '<p>no</p>';</script><!-- no --><p>3",
            "one two 3",
        ),
        ("<p>seen<span hidden>no</span><i style='display: none'>no</i></p>", "seen"),
        (
            "<p>See <a href=x>this page</a></p><p><a href=y>Source</a></p>",
            "See this page Source",
        ),
        ("<div><b><p>one</b> two</p></div>", "one two"),
        ("<![if x]><![what]><p>a &#" + "9" * 5000 + "; b</p>", "a � b"),
        ("plain text", "plain text"),
        (f"<nav>{MENU}</nav><footer>{ASIDE}</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(9),
)
def test_extracted_text_matches_browser_rendering(page, text):
    assert extract_page_text(page) == text


HTML_FRAGMENTS = "<p> </p> <li> <td> <tr> <div> </div> <nav> <a> </a> </b> <b> <h1> <article> </html> x <"
HTML_FRAGMENTS += " <title> </title> <h2> </h1> <body> <a/href=y> <div/class=c1>"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS.split(), "<![", "<!", "&#", "<svg>", "<main>", "<?"]
        )
    )
)
def test_handles_malformed_html(fragments):
    assert "  " not in extract_page_text("".join(fragments))


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    ratios = np.array([0.5, 0, 0, 0, 6, 0.5, 6, 0, 0, 0, 0.5])
    smoothed = gaussian_smooth(ratios, 1.0) * (ratios > 0)
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [4, 5, 6]


def test_query_returns_article_element_text(spark, data_dir):
    expected = []
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_multiset(queries.page_main_text(spark, data_dir)) == to_multiset(expected)


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    long_text = prose(5, 100_000)
    pages = [
        (None, None, None),
        (1, "u", ""),
        *[(2, "u", "<p>a</p>")] * 2,
        (2, "v", f"<p>{long_text}"),
    ]
    result = extract_main_text(
        add_conflicting_columns(create_df(spark, pages, PAGES_SCHEMA), "Text")
    )
    expected = [(None, ""), (1, ""), (2, "a"), (2, "a"), (2, long_text)]
    assert to_multiset(result.select("page_id", "text")) == to_multiset(expected)
    assert extract_main_text(create_df(spark, [], PAGES_SCHEMA)).collect() == []
