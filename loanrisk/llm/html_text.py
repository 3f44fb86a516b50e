"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped so that each block element starts a new line. Menus, adverts and
notices are short lines, or empty ones once their text is discounted, while an article
is a dense run of text. The lengths of a few neighbouring lines are summed in a sliding
window; the text surges where the sum passes a threshold and dives where it falls to
nothing, and the lines between the two points are kept. Text in an article element
weighs more, so text outside counts beside it only where there is far more of it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3
SURGE_CHARS = 80
# Weight of a character in an article element; one outside weighs 1.
ARTICLE_WEIGHT = 30
# Share of the heaviest run's weight from which another run is part of the main text.
RUN_SHARE = 0.1

# Elements whose text is never part of an article. Scripts and the like are skipped as they are read.
HIDDEN = frozenset("noscript template svg annotation object canvas audio video select".split())
FURNITURE = frozenset("nav header footer aside form menu dialog button fieldset".split())
# Words in class, id or role that mark such elements when they have a neutral name.
FURNITURE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary contentinfo cookie cookies consent disqus footer header masthead menu menubar nav navbar
    navigation newsletter notice pagination popup promo promotion related replies search share sharing
    sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
ARTICLE = frozenset(("article", "main"))
PAGE = frozenset(("", "html", "body"))
# Elements that start a new line; all others, icons and images too, stand within one.
BLOCK = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that need no end tag: those that the start of another ends. Any block ends a paragraph.
ENDED_BY = {
    "li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"}, "th": {"p", "td", "th"}, "tr": {"p", "td", "th", "tr"},
}

# Whatever opens and never ends runs to the end of the page, so no part is read twice.
ATTRIBUTES = r"""(?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?+)*+"""
TAG = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(script|style|textarea|title|iframe)(?=[\s/>]){ATTRIBUTES}(?:>.*?(?:</\1(?=[\s/>])[^>]*>?|\Z)|\Z)
    |<[!?][^>]*>?
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>{ATTRIBUTES})>?""",
    re.S | re.I | re.X,
)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORDS = re.compile(r"[a-z]+")


class Element:
    """An element of a page, with what its text adds up to."""

    __slots__ = ("name", "key", "parent", "block", "article", "link", "furniture", "chars", "titled", "dropped")

    def __init__(self, name: str, parent: Element | None, attributes: str = ""):
        self.name, self.parent = name, parent
        self.block = self if parent is None or name in BLOCK else parent.block
        # An end tag within a line closes no element of a block around it.
        self.key = name if self.block is self else (self.block, name)
        self.article = parent and parent.article or (self if name in ARTICLE else None)
        self.link = bool(parent and parent.link) or name == "a" and "href" in attributes.lower()
        self.furniture = name in FURNITURE or name not in PAGE and _has_furniture_word(attributes)
        self.chars, self.titled, self.dropped = 0, name == "h1", False


class Line(NamedTuple):
    """A line of text; one of left-out text is empty. ``home`` is the element that holds its block."""

    text: str
    weight: int
    article: Element | None
    home: Element | None


@lru_cache(1 << 12)
def _has_furniture_word(attributes: str) -> bool:
    marks = (word for m in MARKS.finditer(attributes) for word in WORDS.findall((m[1] or m[2] or m[3] or "").lower()))
    return not FURNITURE_WORDS.isdisjoint(marks)


def _parse(page: str) -> tuple[list[Element], list[tuple[Element, str] | None]]:
    """The elements of a page, outer ones first, and its texts with their elements; None ends a line."""
    top = Element("", None)
    elements, texts, open_, at = [top], [], Counter(), 0

    def close(key) -> None:
        nonlocal top
        while open_[key]:
            closed, top = top, top.parent
            open_[closed.key] -= 1
            if closed.key == key:
                break

    for tag in TAG.finditer(page):
        if tag.start() > at:
            texts.append((top, page[at : tag.start()]))
        at = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        block = name in BLOCK
        if block:
            texts.append(None)
        if tag["end"]:
            close(name if block else (top.block, name))
        elif name not in VOID and not tag["attributes"].endswith("/"):
            while block and top.block.name in ENDED_BY.get(name, ("p",)):
                close(top.block.name)
            if name == "a":
                close((top.block, name))
            top = Element(name, top, tag["attributes"])
            open_[top.key] += 1
            elements.append(top)
    texts += [(top, page[at:]), None]
    return elements, texts


def _drop_furniture(elements: list[Element]) -> None:
    """Mark the elements whose text is left out.

    An element around the page's main article is none of them, whatever it is called. On a
    page without an article element, neither is one that holds a title and most of the text.
    """
    for element in reversed(elements[1:]):
        if element.name not in HIDDEN:
            element.parent.chars += element.chars
            element.parent.titled |= element.titled
    articles = [e for e in elements if e.name in ARTICLE and e.chars]
    around = set()
    if articles:
        element = max(articles, key=lambda e: (e.titled, not e.furniture, e.chars))
        while element:
            around.add(element)
            element = element.parent
    for element in elements[1:]:
        needed = element in around if articles else element.titled and 2 * element.chars > elements[0].chars
        element.dropped = element.parent.dropped or element.name in HIDDEN or element.furniture and not needed


def page_lines(page: str) -> list[Line]:
    """The lines of a page that hold text. Text of links has no weight outside articles."""
    elements, texts = _parse(page)
    for part in texts:
        if part:
            part[0].chars += len(part[1].strip())
    _drop_furniture(elements)
    lines = []
    for ends, parts in groupby(texts, key=lambda part: part is None):
        parts = [] if ends else [part for part in parts if part[1]]
        kept = [part for part in parts if not part[0].dropped]
        line = " ".join(html.unescape("".join(text for _, text in kept)).split())
        if line:
            first = next(element for element, text in kept if text.strip())
            linked = sum(len(text.strip()) for element, text in kept if element.link)
            weight = ARTICLE_WEIGHT * len(line) if first.article else max(0, len(line) - linked)
            home = first.article or first.block.parent
            lines.append(Line(line, weight, first.article, home if home and home.name not in PAGE else None))
        elif any(element.dropped and text.strip() for element, text in parts):
            element = parts[0][0]
            lines.append(Line("", 0, element.article if not element.article or not element.article.dropped else None, None))
    return lines


def _runs(lines: list[Line], sums: list[int], surge: int) -> Iterator[list[Line]]:
    """The lines between each surge and the dive after it, with the short lines right before it."""
    start, last = None, 0
    for i, ahead in enumerate([*sums, 0]):
        if start is None and ahead >= surge and lines[i].weight:
            start = i
            while start > last and lines[start - 1].weight:
                start -= 1
        elif start is not None and not ahead:
            yield lines[start:i]
            start, last = None, i


def main_text(page: str) -> str:
    """The main text of a page, its lines joined by one space.

    It has the heaviest run of lines between a surge and a dive, all runs of at least a
    tenth of its weight, and what else stands in the same article or element as most of
    such a run. Runs end at the borders of articles. A page of links only is taken whole.
    """
    lines = page_lines(page)
    parts = [list(part) for _, part in groupby(lines, key=lambda line: line.article)]
    sums = [[sum(line.weight for line in part[i : i + WINDOW_LINES]) for i in range(len(part))] for part in parts]
    surge = min(SURGE_CHARS, max(map(max, sums), default=0))
    if not surge:
        return " ".join(line.text for line in lines if line.text)
    runs = [run for part, own in zip(parts, sums) for run in _runs(part, own, surge)]
    weights = [sum(line.weight for line in run) for run in runs]
    kept, homes = set(), set()
    for run, weight in zip(runs, weights):
        if weight >= RUN_SHARE * max(weights):
            kept.update(map(id, run))
            held = Counter()
            for line in run:
                held[line.home] += line.weight
            homes.add(held.most_common(1)[0][0])
    homes.discard(None)
    return " ".join(line.text for line in lines if line.text and (id(line) in kept or line.weight and line.home in homes))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: the column html replaced by the page's main text."""
    for batch in batches:
        texts = [main_text(page or "") for page in batch["html"].to_pylist()]
        yield batch.set_column(batch.schema.get_field_index("html"), "text", pa.array(texts, pa.string()))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    A null or empty page has an empty text. Other columns are ignored.
    """
    rows = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
    schema = f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string"
    return rows.mapInArrow(_extract, schema).withColumn("n_chars", F.length("text").cast("long"))
