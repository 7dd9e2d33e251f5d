"""Tests for main text extraction from HTML. Inline pages, both well-formed and malformed, are synthetic."""

import html
import re

import pytest

from tests.builders import create_df
from tests.comparison import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.corpus import generate_text
from threadmart.llm import queries
from threadmart.llm.html_blocks import split_into_blocks
from threadmart.llm.html_extraction import BlockRules, Label, extract_main_text
from threadmart.llm.tables import read_table

FIRST, SECOND, OTHER = (generate_text(seed, 70) for seed in range(3))
MENU = '<div><a href="/">Home</a> <a href="/about">About</a></div>'
KEYWORDS = (
    "cheap flights hotels insurance loans watches tickets rentals cruises visas deals"
)


def extract_lines(page: str) -> list[str]:
    return BlockRules().main_text(page).splitlines()


def test_first_pass_classifies_by_length_stop_words_and_links():
    page = f"<p>{FIRST}<p>{FIRST[:120]}<p>Short.<p>{KEYWORDS}<p><a href=x>{FIRST}</a>"
    labels = [BlockRules().first_pass(block) for block in split_into_blocks(page)]
    assert labels == [Label.GOOD, Label.NEAR_GOOD, Label.SHORT, Label.BAD, Label.BAD]


def test_classifies_short_blocks_by_neighbours_without_semantic_markup():
    page = f"{MENU}<p>Log in<h2>Title</h2><p>{FIRST}<p>Indeed.<p>Yes.<p>{SECOND}<p>Print{MENU}<p>{OTHER[:120]}{MENU}"
    assert extract_lines(page) == ["Title", FIRST, "Indeed.", "Yes.", SECOND]


def test_falls_back_to_near_good_blocks_when_none_are_good():
    assert extract_lines(f"{MENU}<p>{FIRST[:120].strip()}{MENU}") == [
        FIRST[:120].strip()
    ]


@pytest.mark.parametrize(
    "wrapper",
    ["article", "main", 'div class="entry-content"', 'div role="main"', "div"],
)
def test_keeps_article_lists_and_trailing_lines(wrapper):
    body = f"<h1>Title</h1><p>{FIRST}<ul><li>One<li>{KEYWORDS}</ul>{MENU}<p>Share{MENU}<p>{SECOND}<p>End.</p>"
    page = f"<p>{OTHER}</p><{wrapper}>{body}</{wrapper.split()[0]}><div>{OTHER}</div>"
    assert extract_lines(page) == ["Title", FIRST, "One", KEYWORDS, SECOND, "End."]


@pytest.mark.parametrize(
    "furniture",
    [
        *"nav header footer aside form script style noscript".split(),
        'div class="ad"',
        'div id="cookieNotice"',
        'section class="user-comments"',
        'article class="comment"',
        'div role="complementary"',
        "div hidden",
        'div style="display: none"',
    ],
)
@pytest.mark.parametrize("wrapper", ["article", "body"])
def test_removes_boilerplate_regardless_of_text_quality(furniture, wrapper):
    boilerplate = f"<{furniture}><p>{OTHER}</p></{furniture.split()[0]}>"
    assert extract_lines(
        f"<{wrapper}><p>{FIRST}</p>{boilerplate}<p>{SECOND}</p></{wrapper}>"
    ) == [FIRST, SECOND]


def test_extracts_article_from_nested_wrappers():
    article = f"<article><header><h1>Title</h1><p>By Ann</header><div class=post-body><p>{FIRST}</div></article>"
    assert extract_lines(
        f'<body class="sidebar"><form><div class="has-sidebar">{article}</div></form>'
    ) == ["Title", FIRST]


@pytest.mark.parametrize(
    "opening",
    [
        '<div class="content-sidebar-wrap"><article>',
        '<article class="post comments-open">',
        "<nav><article>",
    ],
)
def test_extracts_titled_article_from_boilerplate_like_container(opening):
    article = (
        f"<h1>Title</h1><p>{FIRST}<div class=ad>{OTHER}</div><p>{SECOND}</article>"
    )
    page = f"<header><h1>Site</h1></header>{opening}{article}<div class=sidebar><p>{OTHER}</div>"
    assert extract_lines(page) == ["Title", FIRST, SECOND]


@pytest.mark.parametrize(
    "opening", ["<aside><article>", "<div class=consent>", "<main><div class=modal>"]
)
def test_ignores_titled_boilerplate_when_article_is_missing(opening):
    assert extract_lines(f"{MENU}{opening}<h1>Title</h1><p>{OTHER}") == []


@pytest.mark.parametrize(
    "heading",
    ["Comments", "12 comments", "Reader Comments (3)", "Kommentare", "Leave a reply"],
)
def test_removes_comments_identified_only_by_heading(heading):
    comments = f"<h2>{heading}</h2><h3>Ann</h3><p>{OTHER}</p>{OTHER}"
    assert extract_lines(f"<article><h1>Title</h1>{FIRST}{comments}</article>") == [
        "Title",
        FIRST,
    ]
    assert extract_lines(
        f"<article><p>{FIRST}<section>{comments}</section><p>{SECOND}</article>"
    ) == [FIRST, SECOND]


def test_comment_count_above_body_does_not_truncate_article():
    assert FIRST in extract_lines(
        f"<article><h1>Title</h1><p>By Ann<h4>12 comments</h4><p>{FIRST}</article>"
    )


def test_keeps_article_section_about_comments():
    page = f"<article><h1>Syntax</h1><h2>Comments</h2><p>{FIRST}<h2>Loops</h2><p>{SECOND}</article>"
    sectioned_page = page.replace("<h2>", "</section><section><h2>")
    assert (
        extract_lines(page)
        == extract_lines(sectioned_page)
        == ["Syntax", "Comments", FIRST, "Loops", SECOND]
    )


def test_prefers_titled_article_over_longer_unmarked_comments():
    article = "<article><section><h1>Title</h1><p>A brief story.</section><section><p>End.</section></article>"
    page = f"<main>{article}<div><article><p>{FIRST}<p>{SECOND}</article><p>{OTHER}</div></main>"
    assert extract_lines(page) == ["Title", "A brief story.", "End."]


def test_prefers_titled_content_over_teaser_in_article_tag():
    page = f"<div><h1>Title</h1><div class=post-body><p>{FIRST}<p>{SECOND}</div></div><article><p>{OTHER}</article>"
    assert extract_lines(page) == ["Title", FIRST, SECOND]


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<article><p> A&amp;lt;B\n\t&eacute;&#x1F41E; <b>bo</b>ld<br>line<br> <br>next<!-- <p>no --></p></article>"
    assert extract_lines(page) == ["A&lt;B é🐞 bold line", "next"]


@pytest.mark.parametrize(
    "damage",
    [
        "</div></p></a>",
        "<![odd[",
        "<![if x]>",
        "&#" + "9" * 5000 + ";",
        "<div>" * 20_000,
        "<a href>",
    ],
    ids=len,
)
def test_preserves_text_before_malformed_markup(damage):
    assert extract_lines(f"<article><p>{FIRST}</p>{damage}")[0] == FIRST


def test_handles_edge_case_rows(spark):
    page = f"<article><p>{FIRST}</article>"
    long_page = "<article>" + f"<p>{FIRST}" * 5000
    rows = [
        (1, None, "x"),
        (2, "", None),
        (None, page, "x"),
        (None, page, "x"),
        (3, long_page, "x"),
        (4, MENU, "x"),
    ]
    pages_df = create_df(spark, "page_id long, html string, text string", rows)
    expected = [
        (1, ""),
        (2, ""),
        (None, FIRST),
        (None, FIRST),
        (3, "\n".join([FIRST] * 5000)),
        (4, ""),
    ]
    assert_same_rows(
        collect_tuples(extract_main_text(pages_df), "page_id", "text"), expected
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_data_without_shuffle(spark, data_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = collect_tuples(
        read_table(spark, data_dir, "pages"), "page_id", "url", "html"
    )
    extracted_df = queries.html_extraction(spark, data_dir)
    assert_same_rows(
        collect_tuples(extracted_df),
        [
            (*row, extract_article(page), len(extract_article(page)))
            for *row, page in pages
        ],
    )
    assert "Exchange" not in get_physical_plan(extracted_df)
