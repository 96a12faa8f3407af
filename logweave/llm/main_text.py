"""The main text of web pages, by text-to-tag ratios of their lines.

Each page goes through the standard library's streaming parser. Its events
cut the page into lines, one for each block such as a paragraph, a heading or
a list item, and each line gets the ratio of its text outside links to its
tags. The ratios are smoothed with a Gaussian window, so that a short line
between long ones counts as they do, and lines above one standard deviation
are content. Content lines select regions: the page's ``article`` or ``main``
elements that hold any, or else the elements they lie in. A region is kept
whole, short lines included.

Markup that names another use never counts: menus, page headers and footers,
sidebars, notices, adverts, forms, scripts, styles and reader comments, told
by element, role, class or id. Of an article's own header the headings stay.
Three or more lines in a row that are nothing but links are a menu.

Null, empty and broken pages give what text they have, an empty string if
none. Repeated rows are extracted once each.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.words import text_batches

REGIONS = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "ruby", "rb", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
FORMATS = INLINE - {"a"}
# Elements nested deeper than this count as their parents' content, as in browsers.
DEEPEST = 512
# Elements that a new element of the same kind, or a block in the case of ``p``, closes.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Elements that never hold main text.
OTHER_USES = {
    "aside", "audio", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object", "script",
    "select", "style", "svg", "template", "textarea", "title", "video",
}
SPECIAL = OTHER_USES | REGIONS | {"header"}
ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation", "search"}
# Words of class names and ids that name another use than main text.
NAMES = {
    "ad", "ads", "adsbygoogle", "advert", "advertisement", "advertisements", "advertising", "adverts", "alert", "banner", "breadcrumb",
    "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "copyright", "disqus", "footer", "gdpr", "login", "masthead",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "notification", "overlay", "pager", "pagination",
    "popup", "promo", "promotion", "recommended", "related", "replies", "respond", "search", "share", "sharing", "sidebar", "signup",
    "social", "sponsor", "sponsored", "subscribe", "subscription", "toc", "toolbar", "topbar",
}
OWN_HEADER = {"article", "entry", "post", "story"}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none")
GAUSS = np.exp(-np.arange(-2, 3) ** 2 / 2.0)
MENU_LINES = 3


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page of ``page_id, url, html``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_batches(batch["html"]):
                part = batch.slice(first, last - first)
                texts = [page_text(html.as_py() or "") for html in part["html"]]
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    columns = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                           F.col("html").cast("string").alias("html"))
    return columns.mapInArrow(extract, "page_id long, url string, text string")


def page_text(html: str) -> str:
    """The main text of one page: its kept blocks in page order, joined by one space."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = [line for line in parser.lines if not line.other_use]
    if any(line.region for line in lines):
        lines = [line for line in lines if line.region]
    if not lines:
        return ""
    ratios = np.array([line.ratio for line in lines])
    content, deviation = _above_deviation(ratios)
    if lines[0].region:
        chosen = {line.region for line, c in zip(lines, content) if c}
        kept = [line.region in chosen for line in lines]
    else:
        kept = _completed(lines, content, ratios >= deviation)
    for first, last in _link_runs(lines):
        kept[first:last] = [False] * (last - first)
    return " ".join(line.text for line, k in zip(lines, kept) if k)


class _Element:
    """An open element. What it is part of holds for all that lies in it: another use, a header, a region, a heading.

    ``holder`` is the innermost element around its lines that isn't itself a paragraph, a heading or within one.
    """

    __slots__ = ("name", "other_use", "in_header", "region", "heading", "holder")

    def __init__(self, name: str, number: int, parent: _Element | None = None):
        self.name = name
        self.other_use, self.in_header, self.region, self.heading, self.holder = (
            (parent.other_use, parent.in_header, parent.region, parent.heading, parent.holder) if parent else (False, False, 0, False, 0))
        if name in HEADINGS:
            self.heading = True
        elif name != "p" and name not in INLINE:
            self.holder = number


class _Line:
    """A block's text, the element it lies in and its text outside links for each tag."""

    __slots__ = ("text", "ratio", "links_only", "holder", "region", "other_use", "heading")

    def __init__(self, text: str, plain: int, tags: int, element: _Element):
        self.text, self.ratio, self.links_only = text, plain / max(tags, 1), plain == 0
        self.holder, self.region, self.heading = element.holder, element.region, element.heading
        self.other_use = element.other_use or (element.in_header and not element.heading)


class _Lines(HTMLParser):
    """Collects the lines of a page while its markup streams by."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.open = [_Element("", 0)]
        self.counts: defaultdict[str, int] = defaultdict(int)
        self.elements = 0
        self._start_line()

    def _start_line(self) -> None:
        self.parts: list[str] = []
        self.plain = self.tags = 0

    def end_line(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            self.lines.append(_Line(text, self.plain, self.tags, self.open[-1]))
        self._start_line()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE and tag != "br":
            self.end_line()
            while (top := self.open[-1]).name in FORMATS and top.other_use == self.open[-2].other_use:
                self.counts[self.open.pop().name] -= 1  # formatting that was left open
            if self.counts["p"]:
                self._close({"p"})
            if tag in CLOSED_BY:
                self._close(CLOSED_BY[tag], {"ul", "ol", "dl", "table"})
        elif tag == "a" and self.counts["a"]:
            self._close({"a"})
        if tag in VOID or len(self.open) == DEEPEST:
            return
        self.elements += 1
        self.counts[tag] += 1
        parent = self.open[-1]
        element = _Element(tag, self.elements, parent)
        if attrs or tag in SPECIAL:
            named = _names(attrs)
            header = tag == "header" or "header" in named
            own = header and bool(parent.region or named & OWN_HEADER)
            element.other_use |= tag in OTHER_USES or bool(named & NAMES) or (header and not own)
            element.in_header |= own
            if tag in REGIONS and not element.other_use:
                element.region = element.region or self.elements
            if self.parts and element.other_use != parent.other_use:  # marked text within a line is a line of its own
                self.end_line()
        self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if self.counts[tag]:
            self._close({tag})

    def _close(self, names, within=()) -> None:
        """Close the innermost open element of ``names`` and all in it, unless one of ``within`` lies between."""
        at = len(self.open) - 1 if any(self.counts[n] for n in names) else 0
        while at and self.open[at].name not in names:
            if self.open[at].name in within:
                return
            at -= 1
        if not at:
            return
        if self.parts and self.open[-1].other_use != self.open[at - 1].other_use:
            self.end_line()
        for element in self.open[at:]:
            self.counts[element.name] -= 1
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if not self.counts["a"]:
            self.plain += len(data) - data.count(" ")

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers of the markup aren't needed."""
        return j

    def parse_html_declaration(self, i: int) -> int:
        """Sections that browsers take as comments, such as ``<![if IE]>``, end at the next ``>``."""
        if self.rawdata.startswith("<![", i) and not self.rawdata.startswith("<![CDATA[", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)


def _names(attrs: list[tuple[str, str | None]]) -> set[str]:
    """What an element's class, id and role say about its use, in lower-case words."""
    found: set[str] = set()
    for key, value in attrs:
        if key == "hidden" or (key == "style" and value and _HIDDEN.search(value)):
            found.add("overlay")
        elif key == "role" and value and value.lower() in ROLES:
            found.add("nav")
        elif key in ("class", "id") and value:
            for name in value.split():
                words = [w.lower() for w in _NAME_WORD.findall(name)]
                if words and words[0] not in ("has", "with", "no", "without"):
                    found.update(words)
    return found


def _above_deviation(ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Which lines are content, as their smoothed ratio reaches one standard deviation or is the highest, and that limit."""
    weights = np.convolve(np.ones(len(ratios)), GAUSS)[2:-2]
    smooth = np.convolve(ratios, GAUSS)[2:-2] / weights
    limit = min(smooth.std(), smooth.max())
    return smooth >= limit, limit


def _completed(lines: list[_Line], content: np.ndarray, strong: np.ndarray) -> list[bool]:
    """Content lines with all that lies between those of one element, the rest of its own lines and headings before them.

    An element needs a line that is ``strong`` by itself, not only through its neighbours.
    """
    holders = {lines[at].holder for at in np.flatnonzero(content & strong)}
    if not holders:
        return content.tolist()
    spans: dict[int, list[int]] = {}
    for at in np.flatnonzero(content):
        if lines[at].holder in holders:
            spans.setdefault(lines[at].holder, [at, at])[1] = at
    depth = np.zeros(len(lines) + 1, int)
    for first, last in spans.values():
        depth[first] += 1
        depth[last + 1] -= 1
    kept = [bool(d) or line.holder in spans for d, line in zip(np.cumsum(depth), lines)]
    for at in range(len(lines) - 2, -1, -1):
        kept[at] = kept[at] or (lines[at].heading and kept[at + 1])
    return kept


def _link_runs(lines: list[_Line]) -> Iterator[tuple[int, int]]:
    """Ranges of lines that hold nothing but links and are long enough to be a menu."""
    first = 0
    for at in range(len(lines) + 1):
        if at == len(lines) or not lines[at].links_only:
            if at - first >= MENU_LINES:
                yield first, at
            first = at + 1
