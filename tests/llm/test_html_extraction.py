"""Test main-text extraction on HTML pages built around known articles. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from forecourt.llm.html_extraction import extract_main_text, extract_page_text
from forecourt.llm.queries import page_texts
from tests.llm.support import (
    generate_text,
    stored_rows,
    create_df,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_rows

ARTICLE_LINES = [
    f"{generate_text(n, 20)}, {generate_text(n + 50, 15)}, {generate_text(n + 90, 9)}."
    for n in range(4)
] + ["Short one."]
ARTICLE = "\n".join(ARTICLE_LINES)
LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{n}">{generate_text(n, 6)}, {generate_text(-n, 3)}</a>'
        for n in range(12)
    )
    + "</ul>"
)
COMMENT_TEXT = (
    f"{generate_text(200, 30)}, {generate_text(201, 30)}, {generate_text(202, 30)}."
)


def tagged(lines, tag="p"):
    return "".join(f"<{tag}>{line}</{tag}>" for line in lines)


HTML_FRAGMENTS = [
    *"<>/&#;=\"' 9p",
    "<p>",
    "</div>",
    "<a ",
    "<!--",
    "<script>",
    "<li>",
    "&#xD800;",
]
BODY_HTML = tagged(ARTICLE_LINES)
COMMENTS_HTML = tagged([f'<a href="/u">someone</a><p>{COMMENT_TEXT}</p>'] * 9, "div")
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{BODY_HTML}</article></main>"
    f"<aside><p>{COMMENT_TEXT}</p></aside><footer>{COMMENT_TEXT}</footer>",
    "no hints": f"<div>{LINKS_HTML}</div><div><div>{BODY_HTML}</div></div><div>All rights kept</div>",
    "longer comments": f'<div class="post">{BODY_HTML}</div><div id="userComments">{COMMENTS_HTML}</div>',
    "unnamed comments": f"<article>{BODY_HTML}</article><div>{COMMENTS_HTML}</div>",
    "comments and no hints": f"<div><div>{BODY_HTML}</div><div><h3>Said</h3>{COMMENTS_HTML}</div></div>",
    "tagged as social": f'<div>{LINKS_HTML}</div><div class="tag-social">{BODY_HTML}</div>',
    "split by an advert": f'<div class="a">{tagged(ARTICLE_LINES[:4])}</div><div class="ad-slot">{COMMENT_TEXT}</div>'
    f'<div class="a">{tagged(ARTICLE_LINES[4:])}</div><div>{LINKS_HTML}</div>',
    "unlike siblings": f'<div>{LINKS_HTML}</div><div class="a">{tagged(ARTICLE_LINES[:2])}</div>'
    f"<div>{tagged(ARTICLE_LINES[2:])}</div>",
    "clutter within": f"<article>{tagged(ARTICLE_LINES[:2])}<form><label>Mail</label><input></form><div>{LINKS_HTML}</div>"
    '<p hidden>no</p><p style="display: none">no</p><script>a="</p><p>"</script>'
    f"{tagged(ARTICLE_LINES[2:])}</article>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{'<br><br>'.join(ARTICLE_LINES)}<tr><td>All rights kept</table>",
    "divs for paragraphs": f"<div>{LINKS_HTML}</div><div>{tagged(ARTICLE_LINES, 'div')}</div>",
    "form around all": f'<form><div class="menu">{LINKS_HTML}</div><div class="has-sidebar">{BODY_HTML}</div></form>',
    "no end tags": f"<div>{LINKS_HTML}</div><div>"
    + "".join(f"<P><b>{line}" for line in ARTICLE_LINES),
    "deep": "<div>" * 5000 + BODY_HTML,
    "site's name as a headline": f'<div id="header"><h1>Site</h1></div><div>{BODY_HTML}</div>',
    "open to comments": f'<div>{LINKS_HTML}</div><div class="post comments-open">{BODY_HTML}</div>',
    "named after its sidebar": f'<div class="layout-sidebar"><div class="content">{BODY_HTML}</div>{LINKS_HTML}</div>',
}

HEADLINE = "<h1>The headline</h1>"
NOTICE = f"We use cookies, {generate_text(300, 20)}."
DATED_POST = f"<p><b>someone</b> 2 May</p><p>{COMMENT_TEXT}</p>"
ONE_LINE_POST = f'<a href="/u">someone</a> <time>lately</time> {COMMENT_TEXT}'
HEADED_LAYOUTS = {
    "comments under a heading": f"<div>{HEADLINE}{BODY_HTML}</div><div><h3>Comments</h3>{tagged([COMMENT_TEXT] * 9)}",
    "comments in main": f"<main>{HEADLINE}{BODY_HTML}<h2>Kommentare (2)</h2>{tagged([COMMENT_TEXT] * 2)}</main>",
    "comments of one line": f"<div>{HEADLINE}{BODY_HTML}</div><div>{tagged([ONE_LINE_POST] * 9, 'div')}</div>",
    "nested articles": f"<article>{HEADLINE}{BODY_HTML}<section>{tagged([DATED_POST] * 4, 'article')}</section>",
    "comments in the container": f"<div>{HEADLINE}{BODY_HTML}<div>{tagged([DATED_POST] * 2, 'div')}</div></div>",
    "header of a post": f'<header>{LINKS_HTML}</header><div class="post"><header>{HEADLINE}</header>{BODY_HTML}</div>',
    "headline in its own box": f'<div>{LINKS_HTML}</div><div><div>{HEADLINE}</div><div class="a">{BODY_HTML}</div>',
    "loose notices": f"<p>{NOTICE}</p><div>{HEADLINE}{BODY_HTML}</div><div>{LINKS_HTML}</div><p>All rights kept.</p>",
    "sign-up box": f"<div>{HEADLINE}{tagged(ARTICLE_LINES[:2])}<div><p>Get our letter.</p><form><input></form></div>"
    f"{tagged(ARTICLE_LINES[2:])}</div>",
    "outweighed by comments": f'<div class="sidebar-right"><article>{HEADLINE}{BODY_HTML}</article></div>'
    f'<div class="comments">{COMMENTS_HTML}</div>',
    "one very long comment": f'<div>{HEADLINE}{BODY_HTML}</div><div class="comment"><div class="text">'
    f"{tagged([COMMENT_TEXT] * 40)}</div></div>",
    "site header in the main box": f'<div id="main"><div id="header"><h1>Site</h1></div>{HEADLINE}{BODY_HTML}',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article(layout):
    head = (
        "<!DOCTYPE html><html><head><title>Title</title><style>p > a {}</style></head>"
    )
    assert (
        extract_page_text(
            f"{head}<body><!-- <p>gone</p> -->{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE
    )


@pytest.mark.parametrize("layout", HEADED_LAYOUTS)
def test_extracts_article_with_headline(layout):
    assert extract_page_text(HEADED_LAYOUTS[layout]) == f"The headline\n{ARTICLE}"


def test_preserves_lists_and_preformatted_text_between_article_sections():
    page = f'<div class="a">{BODY_HTML * 4}</div><ul><li>one</ul>{LINKS_HTML}<pre>two</pre><div class="a">{BODY_HTML}</div>'
    assert extract_page_text(page) == "\n".join(
        [*ARTICLE_LINES * 4, "one", "two", *ARTICLE_LINES]
    )


def test_sections_and_dated_entries_are_not_classified_as_comments():
    for heading_template in ("Part {}", "{} May"):
        sections = [
            (heading_template.format(n), line)
            for n, line in enumerate(ARTICLE_LINES, 1)
        ]
        page = tagged(
            [f"<h4>{title}</h4><p>{line}</p>" for title, line in sections], "div"
        )
        expected = "\n".join(["The headline", *map("\n".join, sections)])
        assert (
            extract_page_text(f"<div>{LINKS_HTML}</div><div>{HEADLINE}{page}</div>")
            == expected
        )


def test_handles_entities_whitespace_and_inline_markup():
    page = """<article><header><h1> Head
        line </h1><p class="byline">By someone</p></header><p title="a>b">A&amp;B &lt;i&gt; un<em>bro</em>ken
        <a href=x>link</a> &#233;&#x1F642; 1 < 2</p><ul><li>one<li>two</ul></article>"""
    assert (
        extract_page_text(page)
        == "Head line\nA&B <i> unbroken link é🙂 1 < 2\none\ntwo"
    )


def test_prefers_short_article_with_headline_over_longer_unlabeled_notice():
    page = f"<div><p>{ARTICLE_LINES[0]}</p><p>Agree.</p></div><div><h1>News</h1><p>Little to say.</p></div>"
    assert extract_page_text(page) == "News\nLittle to say."


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_produces_normalized_text(fragments):
    text = extract_page_text("".join(fragments))
    assert all(
        line and line == " ".join(line.split())
        for line in text.encode().decode().splitlines()
    )


def test_handles_edge_case_pages_and_conflicting_columns(spark):
    long_page = f"<article>{BODY_HTML * 2000}</article>"
    pages = [
        None,
        "",
        f"<nav>{LINKS_HTML}</nav>",
        "plain",
        "plain",
        long_page,
        "&#" + "9" * 5000,
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, [(None, page) for page in pages], "url string, html string")
    )
    extracted_df = extract_main_text(pages_df.withColumn("text", lit(1)))
    assert extracted_df.columns == [
        *pages_df.columns,
        "text",
    ] and "Exchange" not in get_query_plan(extracted_df)
    expected = ["", "", "", "plain", "plain", "\n".join(ARTICLE_LINES * 2000), "�"]
    assert sorted(text for (text,) in collect_rows(extracted_df, "text")) == sorted(
        expected
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracted_text_matches_article_element_on_stored_pages(spark, medium_dir):
    def extract_article_text(page):
        article = re.search(r"<article>(.*?)(</article>|\Z)", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split(r"<[^>]*>", article)
        )
        return "\n".join(filter(None, blocks))

    pages = [
        (page_id, url, extract_article_text(page))
        for page_id, url, page in stored_rows(
            medium_dir, "pages", "page_id", "url", "html"
        )
    ]
    assert sorted(collect_rows(page_texts(spark, medium_dir))) == [
        (*page, len(page[2])) for page in pages
    ]
