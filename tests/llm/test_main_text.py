"""Main text of pages with odd names, wrappers and broken markup; all pages are made up."""

from __future__ import annotations

import time

import pytest

from clicklens.llm.html import extract, main_text

TEXT = "The harbour was quiet that morning and the boats lay still. " * 3
ARTICLE = f"<h1>Harbour news</h1><p>{TEXT}</p>"
FOUND = f"Harbour news\n{TEXT.strip()}"


@pytest.mark.parametrize("wrapper", [
    '<div class="content no-sidebar">{}</div>',
    '<div id="page" class="has-comments">{}</div>',
    '<div class="entry-content share-enabled">{}</div>',
    '<div class="search"><div>{}</div></div>',
    '<form action="/page">{}</form>',
    '<form action="/page"><nav>Home</nav><article>{}</article></form>',
    '<svg class="logo"/>{}',
    "<nav>{}",
])
def test_wrappers_keep_the_article(wrapper):
    assert main_text(f"<body>{wrapper.format(ARTICLE)}</body>") == FOUND


@pytest.mark.parametrize("aside", [
    '<div class="site-footer">{}</div>', '<div id="sidebarLeft">{}</div>', '<div class="x ad-slot">{}</div>',
    '<div id="comments"><article class="comment-body">{}</article></div>', "<aside><article>{}</article></aside>",
    '<section class="related-posts">{}</section>', '<form>{}</form>', '<div role="navigation">{}</div>',
])
@pytest.mark.parametrize("body", ["<article>{}</article>", "<div>{}</div>"])
def test_asides_go_beside_any_article(aside, body):
    page = f"<body>{body.format(ARTICLE)}{aside.format('<p>Words beside the article, not of it.</p>')}</body>"
    assert main_text(page) == FOUND


def test_comments_go_even_if_they_are_longer_than_the_article():
    assert main_text(f"{ARTICLE}<div class='comments'>{f'<p>{TEXT}</p>' * 20}</div>") == FOUND


@pytest.mark.parametrize("junk", ["<a ", "<svg>", "<!", '<a "', "<a '=\"<a \"='", "<div>", "</script ", "<!--"])
def test_broken_markup_takes_linear_time(junk):
    begin = time.monotonic()
    main_text(junk * (500_000 // len(junk)))
    assert time.monotonic() - begin < 20


def test_column_of_pages(spark):
    long = "<article>" + f"<p>{TEXT}</p>" * 20_000 + "</article>"
    rows = [(1, None), (2, ""), (3, ARTICLE), (3, ARTICLE), (None, "<p></p>"), (4, long)]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    found = pages.select("page_id", extract(pages["html"]).alias("text"))
    texts = sorted((r["page_id"] or 0, r["text"]) for r in found.collect())
    assert texts[:5] == [(0, ""), (1, ""), (2, ""), (3, FOUND), (3, FOUND)]
    assert texts[5][1].split("\n") == [TEXT.strip()] * 20_000
    assert found.where("false").collect() == []
