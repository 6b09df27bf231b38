"""The main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered by the
share of links in it. The element whose children have the largest sum of
densities is the core of the article. Where no tag marks the whole article, the
lowest density on the path from the core up to the body is the threshold: the
article reaches up to the last element on that path that has text of a like
density, or a title, beside the core; only lists of links are left out there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e, log

from pyspark.sql import DataFrame, SparkSession

from gridclimate.llm.common import map_rows, table

# Comments, declarations and tags. Quotes count after an equals sign alone. What the page's end cuts off reaches up to
# there. Nothing is read twice, so the time grows with the page's length alone.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^=>]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)",
    re.S,
)
LABELS = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements that end an open element of the given kinds when they begin.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NEVER_TEXT = frozenset("script style textarea title noscript iframe template head nav footer aside button select dialog menu".split())
BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement advertisements sponsor sponsored promo promotion banner sidebar comment comments"
    " disqus cookie cookies consent notice notices gdpr newsletter subscribe signup login share sharing social related"
    " recommended breadcrumb breadcrumbs pagination pager menu nav navbar navigation footer popup modal overlay toolbar"
    " widget complementary contentinfo search".split()
)
# Words that only say what part of the page's frame a label names; with any other word it names a subject.
FRAME = frozenset(
    "area background bar block bottom box btn button buttons card column container content holder inner item items"
    " left link links list main mobile outer page panel placeholder post posts right row section site slot small sticky top"
    " unit wrap wrapper zone".split()
)
WHOLE = frozenset(("article", "main"))
PROSE = frozenset(("article", "main", "p"))
LIKE_DENSITY = 0.25  # of the threshold
LEAST_LINKS = 3


def names_boilerplate(attributes: str, boilerplate: frozenset[str]) -> bool:
    """Whether a class, id or role names a part of the page's frame, as ``ad-slot`` does and ``search-strategy`` does not."""
    for match in LABELS.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").split():
            words = {word.lower() for word in LABEL_WORD.findall(name)}
            if words & boilerplate and words <= boilerplate | FRAME:
                return True
    return False


class Page:
    """A page as arrays over its elements, in page order, and the runs of text between tags."""

    def __init__(self, html: str) -> None:
        self.tags, self.parents, self.skipped, self.labelled = ["html"], [-1], [False], [False]
        self.texts: list[tuple[int, str | None]] = []  # element and text; no text: a block begins or ends
        stack, at = [0], 0
        while match := TOKEN.search(html, at):
            if match.start() > at:
                self.texts.append((stack[-1], html[at : match.start()]))
            at = match.end()
            if not match[2]:
                continue
            tag = match[2].lower()
            if tag in BLOCKS:
                self.texts.append((stack[-1], None))
            elif tag in ("br", "td", "th"):
                self.texts.append((stack[-1], " "))
            if match[1]:
                self._end(stack, {tag}, {"table"} if tag in BLOCKS and tag != "table" else set())
            elif tag not in VOID:
                self._begin(stack, tag, match[3])
                if tag in RAW:
                    end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                    at = end.end() if end else len(html)
                    stack.pop()
        if at < len(html):
            self.texts.append((stack[-1], html[at:]))
        self._skip_labelled()

    def _begin(self, stack: list[int], tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._end(stack, {"p"}, {"table", "td", "th", "li", "div", "article"})
        if tag in ENDS:
            self._end(stack, ENDS[tag], {"table", "ul", "ol", "dl"})
        parent = stack[-1]
        outside = not any(self.tags[i] in WHOLE for i in stack)
        structural = tag in WHOLE or tag in ("html", "body")
        named = names_boilerplate(attributes, BOILERPLATE | {"header"} if outside else BOILERPLATE)
        self.skipped.append(self.skipped[parent] or tag in NEVER_TEXT)
        self.labelled.append(not structural and (tag == "form" or (outside and tag == "header") or named))
        self.tags.append(tag)
        self.parents.append(parent)
        stack.append(len(self.tags) - 1)

    def _end(self, stack: list[int], tags: set[str], within: set[str]) -> None:
        """Close the nearest open element of ``tags``, but none outside the nearest one of ``within``."""
        for depth in range(len(stack) - 1, 0, -1):
            if self.tags[stack[depth]] in tags:
                del stack[depth:]
                return
            if self.tags[stack[depth]] in within:
                return

    def _skip_labelled(self) -> None:
        """Skip forms, the page's header and what is labelled as boilerplate, but nothing that wraps most of the text.

        Only the text in articles counts if there is any, else that in the
        main element, else all. A wrapper has a paragraph or an article in it.
        """
        size = len(self.tags)
        prose = [tag in PROSE for tag in self.tags]
        for node in range(size - 1, 0, -1):
            prose[self.parents[node]] |= prose[node]
        rank, chars = [0] * size, [0] * size
        for node in range(1, size):
            rank[node] = max(rank[self.parents[node]], {"main": 1, "article": 2}.get(self.tags[node], 0))
        found = [(node, len(text.strip())) for node, text in self.texts if text and text.strip() and not self.skipped[node]]
        highest = max((rank[node] for node, _ in found), default=0)
        for node, length in found:
            if rank[node] == highest:
                chars[node] += length
        for node in range(size - 1, 0, -1):
            chars[self.parents[node]] += chars[node]
        for node in range(1, size):
            boilerplate = self.labelled[node] and not (prose[node] and 2 * chars[node] > chars[0])
            self.skipped[node] = self.skipped[node] or self.skipped[self.parents[node]] or boilerplate

    def densities(self) -> tuple[list[float], list[bool]]:
        """Of each element its density and whether it is a list of links."""
        size = len(self.tags)
        chars, tags, link_chars, link_tags, links = [0] * size, [1] * size, [0] * size, [0] * size, [0] * size
        for node, text in self.texts:
            if text and not self.skipped[node]:
                chars[node] += len(text.strip())
        for node in range(size - 1, 0, -1):
            if self.skipped[node]:
                continue
            if self.tags[node] == "a":
                link_chars[node], link_tags[node], links[node] = chars[node], tags[node], 1
            parent = self.parents[node]
            chars[parent] += chars[node]
            tags[parent] += tags[node]
            link_chars[parent] += link_chars[node]
            link_tags[parent] += link_tags[node]
            links[parent] += links[node]
        share = link_chars[0] / max(1, chars[0])
        found = [0.0] * size
        for i in range(size):
            if chars[i] and not self.skipped[i]:
                c, linked, other = chars[i], max(1, link_chars[i]), max(1, chars[i] - link_chars[i])
                base = log(c / other * link_chars[i] + share * c + e)
                found[i] = c / tags[i] * max(0.0, log(c / linked * tags[i] / max(1, link_tags[i]) + 1)) / base
        return found, [n >= LEAST_LINKS and c < 2 * linked for n, c, linked in zip(links, chars, link_chars)]

    def main_elements(self) -> list[bool]:
        """Whether each element belongs to the main text."""
        (density, link_list), size = self.densities(), len(self.tags)
        sums = [0.0] * size
        for node in range(1, size):
            sums[self.parents[node]] += density[node]
        best = max(range(size), key=lambda i: sums[i] or density[i] * 1e-9)
        path = [best]
        while path[-1] > 0:
            path.append(self.parents[path[-1]])
        whole = [i for i in path if self.tags[i] in WHOLE]
        top = whole[-1] if whole else self._around(path, density, sums, link_list)
        above = set() if whole else set(path[1:])
        inside = [False] * size
        inside[top] = not self.skipped[top]
        for node in range(top + 1, size):
            parent = self.parents[node]
            beside = parent in above and node not in path and link_list[node]
            inside[node] = inside[parent] and not self.skipped[node] and not beside
        return inside

    def _around(self, path: list[int], density: list[float], sums: list[float], link_list: list[bool]) -> int:
        """The last element of a path to the root that has dense text or a title outside the element before it."""
        least = LIKE_DENSITY * min(density[node] for node in path)
        reached, below = {path[0]}, dict.fromkeys(path)
        listed = [False] * len(self.tags)
        for node, text in self.texts:
            # Text that stands in an element of the path itself counts as one with a single tag.
            if node in below and text and len(text.strip()) * log(len(text.strip()) + 1) >= least > 0:
                reached.add(node)
        for node in range(1, len(self.tags)):
            if node in below:
                continue
            parent = self.parents[node]
            below[node] = parent if parent in path else below[parent]
            listed[node] = listed[parent] or link_list[node]
            dense = max(density[node], sums[node]) >= least > 0 and not listed[node]
            if not self.skipped[node] and (dense or self.tags[node] == "h1"):
                reached.add(below[node])
        return next(node for node in reversed(path) if node in reached)


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    page = Page(html or "")
    inside = page.main_elements()
    blocks, block = [], []
    for node, text in [*page.texts, (0, None)]:
        if text is None:
            blocks.append(" ".join(unescape("".join(block)).split()))
            block = []
        elif inside[node]:
            block.append(text)
    return "\n".join(b for b in blocks if b)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``; a null html counts as empty."""

    def rows(ids: list, urls: list, pages: list) -> Iterator[tuple]:
        for page_id, url, html in zip(ids, urls, pages):
            text = main_text(html)
            yield page_id, url, text, len(text)

    return map_rows(pages, ["page_id", "url", "html"], "page_id long, url string, text string, n_chars long", rows)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract(table(spark, folder, "pages"))
