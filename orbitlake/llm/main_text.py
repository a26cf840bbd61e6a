"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that each block becomes one line. Menus, adverts and the
like leave empty lines. The text lengths are summed over a sliding window of
lines: the main text begins where the sum surges and ends where it dives back
to nothing. Where most text is in an article or main element, its lines weigh
more than the others; a long text outside counts even then.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3
SURGE_CHARS = 80
#: Weights of lines in and outside the articles that hold most text of a page.
ARTICLE_WEIGHT, OTHER_WEIGHT = 4, 0.25

BLOCKS = frozenset("""address article blockquote body center dd details div dl dt fieldset figcaption figure
h1 h2 h3 h4 h5 h6 hr li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that never hold main text.
ASIDE_TAGS = frozenset("""aside button canvas dialog footer form iframe menu nav noscript object script select
style svg template textarea title""".split())
#: Words in a class, id or role that mark an element as no part of the article.
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
comments complementary consent contentinfo cookie cookies disclaimer footer gdpr menu modal nav navbar navigation
newsletter notice notices popup promo promoted promotion related respond search share sharing sidebar social
sponsor sponsored subscribe subscription widget widgets""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class Lines(HTMLParser):
    """Collects the text of every block, and empty lines where something was left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []  # text, in an article
        self.text: list[str] = []
        self.skipped, self.depth, self.articles = "", 0, 0

    def end_line(self) -> None:
        if line := " ".join("".join(self.text).split()):
            self.lines.append((line, self.articles > 0))
        self.text.clear()

    def set_apart(self) -> None:
        """Part what follows from what came before, except within an article."""
        if not self.articles:
            self.lines += [("", False)] * WINDOW

    def is_aside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ASIDE_TAGS or tag == "header" and not self.articles:
            return True
        if tag in ("html", "body", "main"):
            return False
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        return bool(marks) and not ASIDE_WORDS.isdisjoint(re.split(r"[\W_]+", marks.lower()))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped:
            self.depth += tag == self.skipped
        elif tag == "br":
            self.text.append(" ")
        elif tag not in VOID and self.is_aside(tag, attrs):
            self.end_line()
            self.skipped, self.depth = tag, 1
            self.set_apart()
        elif tag in BLOCKS or tag == "header":
            self.end_line()
            if tag in ("article", "main"):
                self.set_apart()
                self.articles += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            self.depth -= tag == self.skipped
            if not self.depth:
                self.skipped = ""
        elif tag in BLOCKS or tag == "header":
            self.end_line()
            if tag in ("article", "main"):
                self.articles = max(0, self.articles - 1)
                self.set_apart()

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)


def main_text(html: str) -> str:
    """The main text of a page: its blocks in order, two line feeds between them."""
    parser = Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = [line for line, _ in parser.lines]
    if not any(lines):
        return ""
    size = np.array([len(line) for line in lines])
    inside = np.array([inside for _, inside in parser.lines])
    # An article with less text than the rest of the page may be a mere teaser.
    if 2 * size[inside].sum() >= size.sum():
        size = size * np.where(inside, ARTICLE_WEIGHT, OTHER_WEIGHT)
    summed = np.convolve(size, np.ones(WINDOW, int))  # summed[i]: the window that ends at line i
    flows = np.r_[False, summed > 0, False]
    surges, dives = np.flatnonzero(~flows[:-1] & flows[1:]), np.flatnonzero(flows[:-1] & ~flows[1:])
    least = min(SURGE_CHARS, summed.max())
    kept = [line for a, b in zip(surges, dives) if summed[a:b].max() >= least
            for line in lines[a:b] if line]
    return "\n\n".join(kept)


def extracted(html: Column) -> Column:
    """Main text of a column of whole pages; empty for a NULL page or one without text."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page) if page else "" for page in pages.tolist()], dtype=object)

    return run(F.coalesce(html, F.lit("")))
