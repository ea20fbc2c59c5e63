"""Test main-text extraction from HTML. All pages defined here are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from musterbook.llm import queries
from musterbook.llm.html_text import (
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
    find_split_threshold,
)
from tests.compare import get_physical_plan, run_sql, values
from tests.llm.corpora import row_multiset, random_text, table

FIRST = random_text(1, 60)
SECOND = random_text(2, 45)
NOISE = random_text(3, 70)
MENU_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
ARTICLE_HTML = f"<h1>The title</h1><p>{FIRST}<p>Short.<h2>Part two</h2><p>{SECOND}</p>"
ARTICLE_TEXT = "\n\n".join(["The title", FIRST, "Short.", "Part two", SECOND])
LAYOUTS = {
    "semantic": f"""<head><title>Site</title><style>p {{}}</style></head><header>Site</header>
        <nav><ul>{MENU_HTML}</ul></nav><article>{ARTICLE_HTML}</article><aside>{NOISE}</aside>
        <section id="comments"><article><p>{NOISE}</p></article></section><footer>{NOISE}""",
    "named divs": f"""<div class="cookie-notice">{NOISE}</div><div class="page has-sidebar">
        <div class="post">{ARTICLE_HTML}</div><div id="sideBar sidebar">{NOISE}</div></div>
        <div class="commentList"><p>{NOISE}</p></div>""",
    "unnamed divs": f"""<div><ul>{MENU_HTML}</ul></div><div><span>Log in</span></div><div>{ARTICLE_HTML}</div>
        <div><ul>{MENU_HTML}</ul></div><div><b>All</b> <i>rights</i> reserved</div>""",
    "table": f"<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<tr><td><b>All</b> rights reserved</table>",
    "no container": f"<body><ul>{MENU_HTML}</ul>{ARTICLE_HTML}<ul>{MENU_HTML}</ul><p><b>All</b> rights</body>",
    "misleading name": f'<div class="sidebar-left">{ARTICLE_HTML}<div class="sidebar">{NOISE}</div></div>',
    "inside a form": f"<form><ul>{MENU_HTML}</ul><main>{ARTICLE_HTML}</main><button>Send</button></form>",
    "interrupted": f"""<article><header><h1>The title</h1><p>By someone</p></header><p>{FIRST}
        <div class="ad">{NOISE}</div><p>Short.<span hidden>x</span><form><p>Subscribe now</form>
        <h2>Part two</h2><script>var a = "<p>";</script><ul>{MENU_HTML}</ul><p>{SECOND}</article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_decodes_entities_and_collapses_whitespace():
    page = "<article><p> A&amp;B \n\t<b>bo</b>ld<br>&#233;&lt;p&gt; <a href=x>link</a> </p>"
    assert extract_page_text(page) == "A&B bold é<p> link"


def test_smoothing_preserves_constant_input_and_threshold_separates_clusters():
    assert gaussian_smooth(np.full(4, 3.0), sigma=2) == pytest.approx([3] * 4)
    assert 0.3 < find_split_threshold(np.array([0, 0.3, 5, 6, 4, 0.1])) < 4


MARKUP = """<p> </p> <div> </div> <article> </article> <nav> <main> <form> <header> <h1> <li> <td>
    <tr> <svg> <b> </b> <br/> <div/> <!-- --> <![ ]> <script> &# &#x110000; < > words""".split()


@given(
    st.lists(
        st.sampled_from([*MARKUP, "<a href=x>", "&#" + "9" * 5000 + ";"]), max_size=40
    )
)
def test_handles_malformed_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == text.strip()


def test_edge_case_pages(spark):
    long_page = f"<p>{FIRST}</p>" * 5000
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<div>" * 5000 + "x"),
        (3, "u", long_page),
    ]
    pages_df = table(
        spark, [*rows, rows[2]], page_id="int64", url="string", html="string"
    )
    long_text = "\n\n".join([FIRST] * 5000)
    assert row_multiset(extract_main_text(pages_df)) == {
        (1, None, "", 0): 1,
        (None, "u", "", 0): 1,
        (2, "u", "x", 1): 2,
        (3, "u", long_text, len(long_text)): 1,
    }
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_article_element_from_dataset_pages(spark, medium_tables):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = run_sql(medium_tables, "FROM pages").to_pylist()
    extracted_df = queries.extract_page_texts(spark, medium_tables)
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert dict(values(extracted_df, "page_id", "text")) == {
        page["page_id"]: extract_article_text(page["html"]) for page in pages
    }
