"""Tests for main-text extraction. All pages are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumeworks.llm.corpus import read_table
from plumeworks.llm.extraction import extract_main_text, extract_article_text
from plumeworks.llm.jobs import page_main_texts
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, get_physical_plan, table, collect_sorted_rows

BLOCKS = [
    "A title",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 45),
    generate_text(3, 30),
    "End.",
]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 4)}</a></li>' for n in range(8))
    + "</ul>"
)
NOTICE = generate_text("notice", 20)
REMARK = generate_text("remark", 25)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>
        <section id="comments"><article><p>{generate_text(4, 300)}</p></article></section></main>
        <aside>{NOTICE}</aside><form><p>{NOTICE}</p><input></form><footer>{NOTICE}</footer>""",
    "named": f"""<div id="page" class="has-sidebar"><div class="cookieBanner">{NOTICE}</div>
        <div class="post-body">{BODY}<div class="share-bar">Share this</div></div>
        <div class='sidebar'>{generate_text(5, 200)}</div><div class=comment>{REMARK}</div></div>""",
    "unnamed": f"""<div class="x1">{NOTICE}</div><div class="x2">{LINKS}</div><div class="x3">
        <div class="x4">{BODY}</div><div class="x5"><div><b>Ann</b><p>{REMARK}</p></div></div></div>
        <div class="x6">{NOTICE}</div>""",
    "bare": f"<div>{LINKS}</div><div>{NOTICE}</div><div>{BODY}</div><div><p>{REMARK}</p></div>",
    "wrapped": f"<div><div>{NOTICE}</div><div>{BODY}</div><div>{REMARK}</div></div>",
    "table": f"""<table><tr><td>{NOTICE}<tr><td>{LINKS}<td>{BODY}<td>{REMARK}</tr>
        <tr><td>{NOTICE}</table>""",
    "all in a form": f'<form><div>{LINKS}</div><div id="content">{BODY}</div>{NOTICE}</form>',
    "interrupted": "<article>"
    + BODY.replace(
        "<p>", f'<div class="ad"><div>{NOTICE}</div></div><script>a("<p>")</script><p>'
    )
    + "</article>",
    "a div per paragraph": f"<div>{BODY.replace('p>', 'div>')}</div>{LINKS}<div>{NOTICE}</div>",
    "heading apart": f"""<div class="x1"><h1>{BLOCKS[0]}</h1></div>
        <div class="x2">{BODY.partition("</h1>")[2]}</div><div class="x3">{NOTICE}</div>""",
    "unnamed inside main": f"<main><div class=a>{BODY}</div><div class=b>{REMARK}</div></main>",
    "long remark": f"<main><article>{BODY}</article><div><p>{generate_text(6, 150)}</p></div></main>",
    "boxed paragraph": '<div id="content">'
    + BODY.replace("<p>Short.</p>", "<div><div>Short.</div></div>")
    + f"</div><div>{NOTICE}</div>",
    "wrapper named for its sidebar": f"""<div>{NOTICE}</div><div class="page right-sidebar">
        <article>{BODY}</article><div class="sidebar">{generate_text(7, 300)}</div></div>""",
    "article named for its comments": f"""<article class="post comments-open">{BODY}
        <div id="comments"><article><p>{generate_text(8, 300)}</p></article></div></article>""",
    "wrapper named for both parts": f"""<div class="content-sidebar-wrap">
        <div class="content">{BODY}</div><div class="sidebar">{NOTICE}</div></div>""",
    "long teaser with a headline": f"""<article>{BODY}</article>
        <div class="related"><article><h1>Next</h1><p>{generate_text(9, 300)}</p></article></div>""",
    "notice with a headline": f"""<div class="modal-content"><h1>Cookies</h1><p>{NOTICE}</p></div>
        <div>{BODY}</div>""",
    "unclosed": f"<NAV>{LINKS}</NAV><ARTICLE>{BODY.replace('</p>', '').replace('<p>', '<P><b>')}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = (
        "<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style></head><body>"
    )
    assert extract_article_text(f"{head}{LAYOUTS[layout]}").split("\n") == BLOCKS


def test_keeps_both_content_regions_and_drops_boilerplate_between_them():
    first = generate_text(1, 80)
    second = generate_text(2, 70)
    page = f"<div><p>{first}</p></div>{LINKS}<div>Buy now</div>{LINKS}<div><p>{second}</p></div>"
    assert extract_article_text(page) == f"{first}\n{second}"
    assert extract_article_text(page, surge=1) == first


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a &amp;lt; b&nbsp;&#233;&#x41;\n\t c </p>", "a &lt; b éA c"),
        ("<p>un<b>bro</b>ken <a href='/x?a>b'>link</a> text</p>", "unbroken link text"),
        ("<p>1 < 2 &lt;b&gt;<!-- <p>no</p> --> yes<br>next</p>", "1 < 2 <b> yes\nnext"),
        ('<p>seen<span style="display: none">no</span></p><p hidden>no</p>', "seen"),
        (
            "<article><header><h1>T</h1></header><ul><li>a<li>b</ul></article>",
            "T\na\nb",
        ),
        (
            '<article><p>a</p><h2 id="related-work">b</h2><h2 class="ad">no</h2></article>',
            "a\nb",
        ),
        (
            "<p>seen<video src=a>Cannot be played.</video></p><canvas>no</canvas>",
            "seen",
        ),
        ('<b><div class="ad">no</b>seen', "seen"),
        ("no markup", "no markup"),
        ("</div></p>kept<script>never closed <p>no", "kept"),
        ('<p>cut off</p><a href="', "cut off"),
        (f"<p>a&#{'9' * 5000};b</p>", "a�b"),
        (LINKS, ""),
        ("", ""),
    ],
    ids=range(14),
)
def test_handles_markup_entities_and_whitespace(page, text):
    assert extract_article_text(page) == text


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' &;#!-x\n", "div", "p", "a", "script", "td", "li"])
    )
)
@settings(deadline=None)
def test_handles_malformed_html(fragments):
    text = extract_article_text("".join(fragments))
    assert all(line == " ".join(line.split()) for line in text.split("\n"))


@pytest.mark.parametrize(
    "unit", ["<div>x", "<b>x<br>", "<a b='", "<", "<!", "<svg ", "<p>x</i>"]
)
def test_parses_pathological_html_in_linear_time(unit):
    start_time = time.process_time()
    extract_article_text(unit * 50_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_without_shuffle(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (None, None),
        (1, ""),
        (2, f"<p>{long_text}"),
        (3, "<p>twice"),
        (3, "<p>twice"),
    ]
    pages_df = with_conflicting_columns(table(spark, "page_id long, html string", rows))
    extracted_df = extract_main_text(pages_df.selectExpr("*", "'old' AS text"))
    assert "Exchange" not in get_physical_plan(extracted_df)
    expected = [(None, ""), (1, ""), (2, long_text), (3, "twice"), (3, "twice")]
    assert collect_sorted_rows(extracted_df, "page_id", "text") == expected
    assert_conflicting_columns_preserved(extracted_df)
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_job_extracts_article_element_from_each_sample_page(spark):
    def get_expected_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = collect_sorted_rows(
        read_table(spark, data_dir("sf0.1"), "pages"), "page_id", "html"
    )
    expected = [
        (page_id, get_expected_text(page), len(get_expected_text(page)))
        for page_id, page in pages
    ]
    extracted_df = page_main_texts(spark, data_dir("sf0.1"))
    assert collect_sorted_rows(extracted_df, "page_id", "text", "n_chars") == expected
