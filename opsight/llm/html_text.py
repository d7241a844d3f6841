"""Main text of web pages by tree scoring.

Each block of text gives points to the elements above it, for its length and its commas, less
for text inside links. The element with most points holds the article; siblings that score
well are kept with it. An article element, or a main one without articles, has the points of
all its text in full, so it wins over its own parts but not over more text elsewhere. Parts named
as menus, adverts or comments are left out, unless the article itself lies in them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm.tables import corpus_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s
samp small span strike strong sub sup time tt u var""".split())
DROPPED = frozenset("""script style noscript template head nav footer aside button select textarea option
iframe object svg canvas menu dialog audio video""".split())
# words in class, id or role that mark parts around an article
AROUND = frozenset("""ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
complementary consent contentinfo cookie cookies footer menu nav navbar navigation newsletter notice popup promo promoted
related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
HEADER = frozenset(["header", "masthead"])  # an article has headers of its own
COMMENTS = frozenset(["comment", "comments", "disqus"])
IN_HEAD = frozenset("base link meta noscript script style template title".split())  # any other tag ends the head
HIDDEN, COMMENTED, NAMED = 3, 2, 1  # how surely an element is no part of the article
ABOUT_PAGE = ("has-", "with-", "no-", "has_", "with_", "no_")
CLOSED_BY = {  # start tags that end an open element of the same list
    "p": frozenset("""address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav
ol p pre section table ul""".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
}


class Element:
    """An element that may hold blocks of text; inline elements are not kept."""

    __slots__ = ("tag", "parent", "dropped", "mark", "titled", "article", "size", "score", "whole", "chars", "linked")

    def __init__(self, tag: str, parent: Element | None, mark: int):
        self.tag, self.parent, self.mark = tag, parent, mark
        self.dropped = mark == HIDDEN or parent is not None and parent.dropped
        self.titled = self.article = False  # whether it holds a title of the first level, and an article
        self.size = 0  # characters of text, comments aside
        self.score, self.whole, self.chars, self.linked = 0.0, 0.0, 0, 0


def mark_of(tag: str, attrs: list[tuple[str, str | None]], inside_article: bool) -> int:
    """How an element is marked as standing around the article: hidden or a menu, comments, by its name, or not (0)."""
    if tag in DROPPED or tag == "header" and not inside_article:
        return HIDDEN
    if tag in ("html", "body", "main"):
        return 0
    mark = NAMED if tag == "form" else 0
    for name, value in attrs:
        value = (value or "").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return HIDDEN
        if name == "style" and "display:none" in value.replace(" ", ""):
            return HIDDEN
        if name in ("class", "id", "role"):
            for part in value.split():
                words = () if part.startswith(ABOUT_PAGE) else re.split(r"[^a-z]+", part)
                if tag not in INLINE and not COMMENTS.isdisjoint(words):  # code has inline comments
                    mark = COMMENTED
                elif not AROUND.isdisjoint(words) or not inside_article and not HEADER.isdisjoint(words):
                    mark = max(mark, NAMED)
    return mark


class PageBlocks(HTMLParser):
    """Collects the blocks of text of a page, each with the element that holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.at = Element("", None, 0)
        self.articles = 0
        self.blocks: list[tuple[Element, str, int, int]] = []  # holder, text, characters in links, links
        self.parts: list[str] = []
        self.in_link, self.linked, self.links = False, 0, 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text and not self.at.dropped:
            self.blocks.append((self.at, text, min(self.linked, len(text)), self.links))
        self.parts, self.linked, self.links = [], 0, 0

    def leave(self, element: Element) -> None:
        self.end_block()
        while True:
            left, self.at = self.at, self.at.parent
            self.articles -= left.tag in ("article", "main")
            if left is element:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            elif tag == "br":
                self.parts.append(" ")
            return
        if tag == "a":
            self.in_link = True
            self.links += 1
        mark = mark_of(tag, attrs, self.articles > 0)
        if tag in INLINE and not mark:
            return
        self.end_block()
        if self.at.tag == "head" and tag not in IN_HEAD:
            self.leave(self.at)
        if self.at.parent is not None and tag in CLOSED_BY.get(self.at.tag, ()):
            self.leave(self.at)
        self.at = Element(tag, self.at, mark)
        self.articles += tag in ("article", "main")
        if tag == "h1":
            for element in above(self.at):
                element.titled = True

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or tag not in INLINE:  # a slash in a start tag means nothing in HTML
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        open_one = self.at
        while open_one.parent is not None and open_one.tag != tag:
            if tag in INLINE and open_one.tag not in INLINE:
                return
            open_one = open_one.parent
        if open_one.parent is not None:
            self.leave(open_one)

    def handle_data(self, data: str) -> None:
        if not self.at.dropped:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data.strip())


def outside_surroundings(blocks: list[tuple[Element, str, int, int]]) -> list[tuple[Element, str, int, int]]:
    """Blocks that lie in no comments and in no part named as a menu, an advert and so on.

    A name alone does not decide about a part with over half of the page's text: it stays if it
    holds an article, or if the page has none.
    """
    def is_comments(element: Element) -> bool:
        return element.mark == COMMENTED and not element.titled

    articles, total = False, 0
    for holder, text, _, _ in blocks:
        chain = above(holder)
        if not any(map(is_comments, chain)):
            total += len(text)
            inside = False
            for element in reversed(chain):
                element.size += len(text)
                inside |= element.tag in ("article", "main")
            if inside:
                articles = True
                for element in chain:
                    element.article = True

    def is_around(element: Element) -> bool:
        return is_comments(element) or element.mark > 0 and (
            2 * element.size <= total or articles and not element.article)

    return [b for b in blocks if not any(map(is_around, above(b[0])))]


def score_tree(blocks: list[tuple[Element, str, int, int]]) -> dict[Element, None]:
    """Pass the points of each block to all elements above it; returns these elements in page order."""
    holders: dict[Element, None] = {}
    for holder, text, linked, _ in blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        share, up = 1.0, holder
        while up is not None:
            holders[up] = None
            up.score += points * share
            up.whole += points
            up.chars += len(text)
            up.linked += linked
            share, up = (share if up.tag in ("p", "li", "td", "tr", "pre", "blockquote") else share * 0.6), up.parent
    return holders


def menus_left(blocks: list[tuple[Element, str, int, int]]) -> set[int]:
    """Blocks of menus without a telling name: three or more links in a row with no text between."""
    found, run, links = set(), [], 0
    for i, (_, text, linked, n) in enumerate([*blocks, (None, "-", 0, 0)]):
        if linked >= 0.9 * len(text):
            run.append(i)
            links += n
        else:
            found.update(run if links >= 3 else ())
            run, links = [], 0
    return found


def above(element: Element | None) -> list[Element]:
    """The element and all that hold it."""
    out = []
    while element is not None:
        out.append(element)
        element = element.parent
    return out


def main_text(html: str | None) -> str:
    """The article of a page, one line per block, in page order.

    White space inside a block becomes one space; character references are decoded. Empty if
    the page has no text outside menus, headers, notices and the like. Unclosed and stray tags
    are taken as browsers take them, roughly.
    """
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    found = outside_surroundings(page.blocks)
    menus = menus_left(found)
    blocks = [b for i, b in enumerate(found) if i not in menus]
    if not blocks:
        return ""
    holders = score_tree(blocks)
    marked = {e for e in holders if e.tag == "article"}
    with_articles = {up for e in marked for up in above(e.parent)}
    marked |= {e for e in holders if e.tag == "main" and e not in with_articles}
    # of equal ones, the marked and then the outer one
    best = max(holders, key=lambda e: ((e.whole if e in marked else e.score) * (1 - e.linked / e.chars), e in marked, e.chars))
    while best.tag in ("p", "li", "td", "tr", "h1", "h2", "h3") and best.parent in holders:
        best = best.parent
    kept = {best}
    for e in holders:
        if e.parent is best.parent and e is not best and e.linked < 0.3 * e.chars:
            if e.score >= 0.2 * best.score or e.tag in ("p", "h1", "h2") and best.tag not in ("article", "main"):
                kept.add(e)

    # lists of links belong to the article inside it, but not where it is the page as a whole
    whole_page = best.tag in ("", "html", "body")
    return "\n".join(text for i, (holder, text, _, _) in enumerate(found)
                     if not kept.isdisjoint(above(holder)) and (i not in menus or not whole_page and best in above(holder)))


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of each page; a null or empty page gives an empty text.

    One row out for each row in, whatever the other columns hold. A column named ``text_col`` that
    the rows have already is replaced.
    """
    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return pages.withColumn(text_col, texts(F.coalesce(F.col(html_col), F.lit(""))))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text and its length for every stored page."""
    pages = corpus_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
