"""Main text of web pages by tag-path ratios.

Text nodes with the same path of tags from the root play the same part on a page.
For each path the amount of text and of punctuation per node is taken; both ratios
are smoothed over neighbouring nodes and fused by their product. Paths above a
share of the page's mean hold the content. The article is the innermost container
that holds most of it, wherever on the page and however named. Markup that says what
it is, such as menus and forms, is left out, and so are lists of links, unless the
page itself marks the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immunolake.sources.tables import table_path

SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "select", "textarea"}
ASIDE = SILENT | {"nav", "footer", "aside", "form", "button", "menu", "dialog"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
CONTAINERS = {"html", "body", "div", "section", "article", "main", "center", "table", "tbody", "tr", "td"}
MARKED = {"article", "main"}
# Elements that end where the next of their kind starts, and the elements that may lie between two of them.
CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = CONTAINERS | {"ul", "ol", "dl", "blockquote"}
# Whole names of classes, ids and roles, such as "ad", "site-footer" or "comment-list".
NOT_CONTENT = re.compile(
    r"(?i)(?:(?:site|page|main|top|bottom|side|user|reader|cookie|social|global|primary|secondary)[_-])?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|contentinfo|disqus|footer|masthead|menu|nav\w*|newsletter|"
    r"notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)"
    r"(?:[_-](?:\d+|area|banner|bar|block|box|buttons?|container|content|form|inner|items?|links?|list|menu|posts|section|slot|"
    r"thread|top|unit|wrap\w*))*")
PUNCTUATION = re.compile(r"[.,;:!?…、。，]")
THRESHOLD = 0.25  # of the page's mean fused ratio
MOST = 0.6  # of a container's content that one of its parts needs to stand for all
LINKED = 0.5  # of a block's text that lies in links if it is a list of links


class TextNodes(HTMLParser):
    """The elements of a page and its text nodes outside menus, forms and the like.

    An element is (parent, tag, path), with elements numbered from 1 as they start; a node
    is (element, path, block, in a link, text)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements: list[tuple[int, str, int]] = [(0, "", 0)]
        self.paths: dict[tuple[int, str], int] = {}
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # (tag, element, outside the content)
        self.counts: Counter = Counter()
        self.nodes: list[tuple[int, int, int, bool, str]] = []
        self.block = 0
        self.feed(html)
        self.close()

    def _close_to(self, place: int) -> None:
        for tag, *_ in self.open[place:]:
            self.counts[tag] -= 1
        del self.open[place:]

    def _close_last(self, tags: set[str], stop: set[str]) -> None:
        """Close the innermost open element of these tags, unless one of ``stop`` lies inside it."""
        if any(self.counts[tag] for tag in tags):
            for place in range(len(self.open) - 1, 0, -1):
                if self.open[place][0] in tags:
                    return self._close_to(place)
                if self.open[place][0] in stop:
                    return None
        return None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.block += tag not in INLINE
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        if tag in CLOSED_BY:
            self._close_last(CLOSED_BY[tag], SCOPES - CLOSED_BY[tag])
        parent = self.open[-1]
        path = self.elements[parent[1]][2]
        if tag not in INLINE:
            path = self.paths.setdefault((path, tag), len(self.paths) + 1)
        outside = (parent[2] or tag in ASIDE or tag == "header" and not any(self.counts[t] for t in MARKED)
                   or tag in {"div", "section", "ul", "ol", "li", "p", "span", "table"} and any(
                       NOT_CONTENT.fullmatch(name) for k, v in attrs if k in ("class", "id", "role") for name in (v or "").split()))
        self.open.append((tag, len(self.elements), outside))
        self.counts[tag] += 1
        self.elements.append((parent[1], tag, path))

    def handle_endtag(self, tag: str) -> None:
        self.block += tag not in INLINE
        self._close_last({tag}, SCOPES - {tag} if tag in INLINE or tag in CLOSED_BY else set())

    def handle_data(self, data: str) -> None:
        _, element, outside = self.open[-1]
        if not outside:
            self.nodes.append((element, self.elements[element][2], self.block, self.counts["a"] > 0, data))


def _content_paths(nodes: list[tuple[int, int, int, bool, str]]) -> set[int]:
    paths, inverse = np.unique([path for _, path, *_ in nodes], return_inverse=True)
    count = np.bincount(inverse)
    fused = np.ones(len(nodes))
    for measure in (lambda text: len(text.strip()), lambda text: 1 + len(PUNCTUATION.findall(text))):
        ratio = np.bincount(inverse, [measure(text) for *_, text in nodes]) / count
        fused *= np.convolve(np.pad(ratio[inverse], 1, "edge"), [0.25, 0.5, 0.25], "valid")
    score = np.bincount(inverse, np.sqrt(fused)) / count
    return set(paths[score >= THRESHOLD * np.sqrt(fused).mean()].tolist())


def _sums(elements: list[tuple[int, str, int]], of: Counter) -> list[int]:
    """For each element, the sum over it and all that lies in it."""
    total = [of[e] for e in range(len(elements))]
    for e in range(len(elements) - 1, 0, -1):
        total[elements[e][0]] += total[e]
    return total


def main_text(html: str | None) -> str:
    """The article of a page, one line a block; empty if it has none."""
    page = TextNodes(html or "")
    told = [n for n in page.nodes if n[4].strip()]
    if not told:
        return ""
    content, mass, length, linked = _content_paths(told), Counter(), Counter(), Counter()
    for element, path, _, in_link, text in told:
        size = len(text.strip())
        length[element] += size
        linked[element] += size * in_link
        mass[element] += size * (path in content and not in_link)
    mass, length, linked = (_sums(page.elements, c) for c in (mass, length, linked))

    # Down to the container that holds most of the content, but never past the page's own mark.
    fullest: dict[int, int] = {}  # the part of each element that holds the most
    for e, (parent, tag, _) in enumerate(page.elements[1:], 1):
        if tag in CONTAINERS and (parent not in fullest or mass[e] > mass[fullest[parent]]):
            fullest[parent] = e
    top, marked = 0, False
    while (part := fullest.get(top)) and mass[part] >= MOST * mass[top] > 0:
        if marked and page.elements[part][1] not in MARKED:
            break
        top, marked = part, page.elements[part][1] in MARKED

    inside, has_title = [top == 0], False
    for e, (parent, tag, _) in enumerate(page.elements[1:], 1):
        links = not marked and tag not in INLINE and mass[e] == 0 and linked[e] > LINKED * length[e]
        inside.append(e == top or inside[parent] and not links)
        has_title |= inside[e] and tag == "h1"
    if not has_title:  # a headline above the container belongs to it
        for e, (parent, tag, _) in enumerate(page.elements[1:top], 1):
            inside[e] = inside[e] or tag == "h1" or inside[parent]
    blocks: dict[int, list[str]] = {}
    for element, _, block, _, text in page.nodes:
        if inside[element]:
            blocks.setdefault(block, []).append(text)
    return "\n".join(line for parts in blocks.values() if (line := " ".join("".join(parts).split())))


def _extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield batch.map(main_text, na_action=None)


def extracted(html: Column) -> Column:
    """The main text of whole pages; empty for null and empty ones."""
    return F.pandas_udf(_extract, "string")(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of the ``pages`` table."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return (pages.select("page_id", "url", extracted(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
