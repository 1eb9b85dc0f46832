"""Main text of web pages by maximum-scoring subsequence.

A page is read as a sequence of words and tags.  Words score positive and tags
negative, each tag by a weight learned from labelled pages: tags that mostly
stand around the main text cost little, those of navigation much.  One linear
scan finds the contiguous run of highest total, which is the content region.
The region is then completed to the content element around it (an article or main
element, or one named so), so that lists, tables and captions at either end stay.
Elements that are never main text (menus, forms, adverts, reader comments, ...)
are known by their tag, role or class; their words and tags score nothing and are
left out of the region's text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.columns import per_value

RAW = "script|style|noscript|template|iframe|textarea|title|svg|math|object|select|button"
# Attributes up to the end of a tag; a tag that is never closed ends at the next one.
REST = r"(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+"
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({RAW})\b{REST}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({REST}|[^<>]*)>"
    r"|<[!?/][^<>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"([^\s\"'=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+)))?")
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SIDE_TAGS = set("nav footer aside form head dialog menu".split())
SIDE_WORDS = set("ad ads advert adverts advertisement advertising sponsor sponsored promo banner sidebar comment comments "
                 "replies disqus cookie cookies consent notice notices disclaimer newsletter subscribe signup share sharing "
                 "social related recommended breadcrumb breadcrumbs menu nav navbar navigation footer masthead pagination "
                 "pager popup modal widget toolbar complementary contentinfo search alert".split())
MAIN_WORDS = set("article main post entry story content".split())
MAIN_TAGS = ("article", "main")
CLOSED_BY_NEXT = set("p li dt dd tr td th option".split())
# Cost of leaving or entering the whole content element, and the range of learned tag weights.
EDGE, LEAST, MOST = -12.0, -1.0, -0.02


def names(attributes: str) -> set[str] | None:
    """The words that name an element by its class, id or role; None if it is hidden."""
    words: set[str] = set()
    for name, *values in ATTRIBUTE.findall(attributes):
        if name.lower() == "hidden":
            return None
        if name.lower() in ("class", "id", "role"):
            words.update(re.split(r"[^a-z]+", "".join(values).lower()))
    return words


def is_side(tag: str, words: set[str] | None, inside: bool) -> bool:
    """Whether an element never holds main text; ``inside`` tells whether it lies in a main element."""
    if tag in SIDE_TAGS or tag == "header" and not inside:
        return True
    if tag in ("html", "body", "main"):
        return False
    return words is None or bool(words & SIDE_WORDS) and (bool(words & {"comment", "comments"}) or not words & MAIN_WORDS)


class Element:
    """An open element: the part of the page where it begins, and the content element that it lies in."""

    def __init__(self, tag: str, begin: int, parent: Element | None, named: bool) -> None:
        self.tag, self.begin, self.end, self.depth = tag, begin, -1, parent.depth + 1 if parent else 1
        self.inside = tag in MAIN_TAGS or parent is not None and parent.inside
        outer = parent.content if parent else None
        # The nearest article or main element counts, or else the outermost one named like that.
        self.content = self if tag in MAIN_TAGS or named and outer is None else outer


def read(page: str) -> Iterator[tuple[str, str, bool, Element | None]]:
    """Tags and texts in page order; one of the two is empty.

    The other values tell whether it lies in side matter, and the innermost open
    element.  The time is linear in the length of the page, however it is nested.
    """
    stack: list[Element] = []
    open_: Counter = Counter()
    side = 0  # open elements up to the outermost side element; 0 if there is none
    at = number = 0

    def close() -> None:
        element = stack.pop()
        element.end = number
        open_[element.tag] -= 1

    for match in TAG.finditer(page):
        if match.start() > at:
            yield "", page[at:match.start()], side > 0, stack[-1] if stack else None
            number += 1
        at = match.end()
        if match[3] is None:
            continue
        closing, tag, attributes = match[2], match[3].lower(), match[4]
        if closing:
            if open_[tag]:
                while stack[-1].tag != tag:
                    close()
                close()
        elif tag not in VOID and tag not in INLINE or attributes and tag == "span":
            if tag in CLOSED_BY_NEXT and stack and stack[-1].tag == tag:
                close()
                side = side if len(stack) >= side else 0
            parent, words = stack[-1] if stack else None, names(attributes) if attributes else set()
            if not side and is_side(tag, words, parent is not None and parent.inside):
                side = len(stack) + 1
            stack.append(Element(tag, number, parent, not side and tag not in ("html", "body") and bool(words and words & MAIN_WORDS)))
            open_[tag] += 1
        side = side if len(stack) >= side else 0
        yield tag, "", side > 0, stack[-1] if stack else None
        number += 1
    if at < len(page):
        yield "", page[at:], side > 0, stack[-1] if stack else None


def main_text(page: str | None, weights: dict[str, float], unknown: float = -0.5, word: float = 1.0) -> str:
    """Text of the best region: blocks in page order, one per line.

    Null pages and pages without words outside side matter give an empty text.
    Of equally good regions the first and longest is taken.
    """
    parts: list[tuple[str, str]] = []
    total = best = 0.0
    start = first = last = 0
    around = found = None  # the outermost element that the region so far touches
    for tag, text, side, element in read(page or ""):
        if side:
            pass
        elif tag:
            total += EDGE if tag in MAIN_TAGS else weights.get(tag, unknown)
        else:
            text = html.unescape(text) if "&" in text else text
            total += word * len(text.split())
        if start == len(parts) or around and (element is None or element.depth < around.depth):
            around = element
        parts.append((tag, "" if side else text))
        if total < 0:
            total, start = 0.0, len(parts)
        elif total >= best and total > 0:
            best, first, last, found = total, start, len(parts), around
    if found and found.content:
        content = found.content
        first, last = min(first, content.begin), max(last, content.end if content.end >= 0 else len(parts))
    blocks, block = [], []
    for tag, text in parts[first:last] + [("p", "")]:
        if not tag:
            block.append(text)
        elif tag == "br":
            block.append(" ")
        elif tag not in INLINE:
            blocks.append(" ".join("".join(block).split()))
            block = []
    return "\n".join(filter(None, blocks))


def learn_weights(pages: DataFrame, html_column: str = "html", labelled_pages: int = 500) -> dict[str, float]:
    """Tag weights from pages that label their own main text with an article or main element.

    A tag's weight is the log ratio of its frequency inside and outside the
    labelled text, kept between -1 and -0.02.  The sample is the ``labelled_pages``
    different pages with the smallest hashes, from all over the table; copies of a
    page count once.  Without labelled pages the result is empty, and every tag
    weighs the same.
    """

    def tags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for page in batch.column(0):
                counts.update((tag, element is not None and element.inside and not side) for tag, _, side, element in read(page.as_py()) if tag)
        yield pa.RecordBatch.from_pylist([{"tag": t, "inside": i, "n": n} for (t, i), n in counts.items()],
                                         pa.schema({"tag": pa.string(), "inside": pa.bool_(), "n": pa.int64()}))

    labelled = (pages.select(F.col(html_column).alias("page")).where(F.col("page").rlike("(?i)<(article|main)[ >]"))
                .withColumn("hash", F.xxhash64("page")))
    hashes = [row.hash for row in labelled.select("hash").distinct().orderBy("hash").limit(labelled_pages).collect()]
    if not hashes:
        return {}
    sample = (pages.select(F.col(html_column).alias("page")).withColumn("hash", F.xxhash64("page")).where(F.col("hash").isin(hashes))
              .groupBy("hash").agg(F.first("page").alias("page")).select("page"))
    counts = {(row.tag, row.inside): row.n for row in sample.mapInArrow(tags, "tag string, inside boolean, n long")
              .groupBy("tag", "inside").agg(F.sum("n").alias("n")).collect()}
    totals = {side: sum(n for (_, i), n in counts.items() if i is side) for side in (True, False)}

    def share(tag: str, inside: bool) -> float:
        return (counts.get((tag, inside), 0) + 0.5) / (totals[inside] + 1)

    return {tag: min(MOST, max(LEAST, math.log(share(tag, True) / share(tag, False)))) for tag, _ in counts}


def extract(weights: dict[str, float]) -> Callable:
    """A column function from a page's html to its main text."""
    return per_value(lambda page: main_text(page, weights), "string")
