"""Choice of the element that holds a page's main text."""

import pytest

from opsight.llm.html_text import extract_text, main_text

LONG = "A long sentence, with a comma, that tells what the page is about and goes on for a while."


def test_main_text_outside_of_article_cards_is_chosen():
    cards = "<div><article><p>Card one</p></article><article><p>Card two</p></article></div>"
    page = f"<body><main><div><p>{LONG}</p><p>{LONG}</p></div>{cards}</main></body>"
    assert main_text(page) == f"{LONG}\n{LONG}"


def test_a_list_of_sources_stays_in_the_article():
    links = "".join(f"<li><a href=x>Source {i}</a></li>" for i in range(3))
    page = f"<body><ul>{links}</ul><article><p>{LONG}</p><ul>{links}</ul></article></body>"
    assert main_text(page) == f"{LONG}\nSource 0\nSource 1\nSource 2"


ARTICLE = f"<article><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></article>"
TEXT = f"Title\n{LONG}\n{LONG}"


@pytest.mark.parametrize("page", [
    f"<html><head><title>Site</title><body>{ARTICLE}</body></html>",
    f"<html><head><title>Site</title><div>{ARTICLE}</div></html>",
    f"<body><div class='sidebar-right'><div class=menu>Home</div>{ARTICLE}</div></body>",
    f"<body><div class=sidebar>News</div>{ARTICLE.replace('<article', '<article class=social-ready')}</body>",
    f"<body><form action=/page><input name=state>{ARTICLE}<div class=newsletter>Sign up</div></form></body>",
    f"<body>{ARTICLE.replace('<h1>', '<div class=entry-header><h1>').replace('</h1>', '</h1></div>')}</body>",
    f"<body>{ARTICLE}<div class=comments><article class=comment><p>{LONG * 9}</p></article></div></body>",
    f"<body>{ARTICLE}<div class=sidebar><p>{LONG * 9}</p></div></body>",
])
def test_names_of_parts_and_missing_end_tags_do_not_hide_the_article(page):
    assert main_text(page) == TEXT


def test_comments_in_code_stay():
    code = "<pre><code>x = 1 <span class='comment'># one, the first</span></code></pre>"
    assert main_text(f"<article><p>{LONG}</p>{code}</article>") == f"{LONG}\nx = 1 # one, the first"


def test_very_long_repeated_and_missing_pages(spark):
    page = f"<article>{'<p>word, &amp; more</p>' * 50_000}</article>"
    rows = [(1, page, "old"), (1, page, "old"), (2, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = sorted((r["page_id"], r["text"]) for r in extract_text(pages).collect())
    assert found == [(1, "\n".join(["word, & more"] * 50_000))] * 2 + [(2, "")]
    assert extract_text(pages.limit(0)).count() == 0
