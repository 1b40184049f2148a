"""Tests for HTML main text extraction. All pages are synthetic."""

import time

import pytest

from tallyward.llm.html_text import extract_main_text, main_text
from tests.llm.corpora import LONG_TEXT, random_text, to_sorted_tuples

FIRST = random_text(1, 60)
SECOND = random_text(2, 40)
NOISE = random_text(3, 30)
MENU_HTML = "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(12))


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{NOISE}</nav>",
        f"<aside><p>{NOISE}</aside>",
        f"<footer>{NOISE}</footer>",
        f"<form><label>{NOISE}</label><input></form>",
        f'<div class="box cookie-notice"><div>{NOISE}</div>{NOISE}</div>',
        f"<p CLASS=ad>{NOISE}",
        f'<section id="comments"><article><p>{NOISE}</p></article></section>',
        f'<div style="display: none">{NOISE}</div>',
        f'<script>var t = "</p>{NOISE}";</script><style>p > b {{}}</style>',
        f"<!-- <p>{NOISE}</p> -->",
    ],
)
def test_removes_boilerplate_at_any_position(furniture):
    page = f"{furniture}<article><p>{FIRST}</p>{furniture}<p>{SECOND}</p></article>{furniture}"
    assert main_text(page) == f"{FIRST} {SECOND}"


def test_text_distribution_finds_content_without_semantic_markup():
    page = f"""<html><head><title>Site</title></head><body>
        <div><ul>{MENU_HTML}</ul></div><div>Welcome back</div>
        <div><h1>Title</h1><p>{FIRST}<p>So.<p><a href="/x">A source</a><p>{SECOND}<p>End.</div>
        <div><div>Opening hours</div><div>{random_text(4, 16)}</div></div><div>Imprint</div>"""
    expected = (
        f"Title {FIRST} So. A source {SECOND} End. Opening hours {random_text(4, 16)}"
    )
    assert main_text(page) == expected


@pytest.mark.parametrize("tag", ["section", "div"])
@pytest.mark.parametrize("n_words", [20, 150])
def test_keeps_short_section_next_to_long_section(tag, n_words):
    long_text = random_text(5, 800)
    short_text = random_text(6, n_words)
    page = f"""<body><div><ul>{MENU_HTML}</ul></div>
        <{tag}><h2>One</h2><p>{long_text}</p></{tag}><{tag}><h2>Two</h2><p>{short_text}</p></{tag}>
        <div><div>Opening hours</div><div>Nine to five</div></div>"""
    assert main_text(page) == f"One {long_text} Two {short_text}"


def test_skips_link_lists_and_keeps_following_content():
    page = f"<p>{FIRST}<ul>{MENU_HTML}</ul><p>{SECOND}<ul>{MENU_HTML}</ul><p>Imprint"
    assert main_text(page) == f"{FIRST} {SECOND}"


def test_handles_html_entities_whitespace_and_inline_markup():
    page = '<article><p> a&amp;amp;b &lt;p&gt;\n\t&#233;<b title="x > y">t</b>&eacute;<br>1 < 2<p>'
    assert main_text(page) == "a&amp;b <p> été 1 < 2"


def test_prefers_short_article_over_longer_surrounding_text():
    assert (
        main_text(f"<div>{NOISE}</div><article><h1>Hi</h1></article><div>{NOISE}</div>")
        == "Hi"
    )


def test_content_wrappers_are_not_treated_as_boilerplate():
    page = f'<body class="sidebar"><div class="has-sidebar"><form><main><p>{FIRST}</main></form>'
    assert main_text(page) == FIRST


@pytest.mark.parametrize(
    "unit", ["<a ", '<a b="', "<!--", "<script>", "<div>", "</b>", "<", "&"]
)
def test_parses_malformed_markup_in_linear_time(unit):
    start_time = time.process_time()
    main_text(unit * 100_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    long_page = "".join(f"<p>{word}" for word in LONG_TEXT.split())
    input_rows = [
        (1, None),
        (2, ""),
        (None, "<nav>x</nav>"),
        (4, "𝄞"),
        (4, "𝄞"),
        (5, long_page),
    ]
    schema = "id long, html string, text string, n_chars string"
    pages_df = spark.createDataFrame(
        [(*row, "old", "old") for row in input_rows], schema
    )
    expected_texts = ["", "", "", "𝄞", "𝄞", LONG_TEXT]
    expected = [
        (row[0], text, len(text)) for row, text in zip(input_rows, expected_texts)
    ]
    assert to_sorted_tuples(extract_main_text(pages_df)) == to_sorted_tuples(expected)
