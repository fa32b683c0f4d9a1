"""The main text of web pages, found as the highest-scoring stretch of a page.

Words count for and tags against a stretch: text is dense in the article and thin among menus
and teasers. One pass over a page finds the contiguous stretch with the highest sum. What tags
cost, and which kinds of elements never hold main text, is learned from pages whose authors
marked the article with an ``article`` element.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pages that the weights are learned from, at most about this many, chosen by their hash.
LEARN_PAGES = 20_000
#: Kinds of elements and tags that are kept, the most frequent ones.
LEARN_KINDS = 10_000
#: A kind of element is left out if it is this many times likelier outside the article.
OUTSIDE_ODDS = 20
#: Least and greatest cost of a tag, in words.
TAG_COST = (0.05, 1.0)

# Elements that never hold an article's text.
_SILENT = frozenset("head script style noscript template iframe object svg math canvas audio video form button select textarea "
                    "nav aside footer dialog menu".split())
# The same for parts of class names, ids and roles.
_SILENT_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar comment comments "
                          "replies disqus cookie cookies consent notice notices newsletter subscribe share sharing social related recommended "
                          "breadcrumb breadcrumbs menu nav navbar navigation footer masthead popup modal complementary contentinfo search hidden".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
                    "strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag ends open elements of these names up to the nearest element that may hold it.
_ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
         "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
_NAMES = re.compile(r"[a-z]+")

# Markup begins with these characters; any other "<" is text.
_MARKUP = re.compile(r"<(?=[a-zA-Z/!?])")
_ATTRIBUTE = r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_START = re.compile(rf"<([a-zA-Z][^\s/>]*+)((?:[\s/]++|{_ATTRIBUTE})*+)>")
_ATTRIBUTES = re.compile(_ATTRIBUTE)
# The content of these is no markup.
_RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in ("script", "style", "title", "textarea", "iframe", "noframes", "xmp")}


@dataclass(frozen=True)
class Weights:
    """What tags cost, and the names of elements that never hold main text."""

    costs: dict[str, float] = field(default_factory=dict)
    outside: frozenset[str] = frozenset()

    def cost(self, tag: str) -> float:
        return self.costs.get(tag, TAG_COST[1] if tag == "a" else TAG_COST[0])


@dataclass
class Piece:
    """A run of characters between two tags."""

    text: str
    block: int
    article: int  # number of the article element around it; 0 for none
    before: float  # cost of the tags since the last piece


def _names(attributes: str) -> list[str]:
    """Names in an element's class, id and role; ``no-sidebar`` and the like say nothing about it."""
    found = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTES.findall(attributes)} if attributes.strip() else {}
    words = " ".join(found.get(k, "") for k in ("class", "id", "role")).split()
    names = [n for w in words if not w.startswith(("no-", "has-", "with-", "without-")) for n in _NAMES.findall(w)]
    return names + ["hidden"] * ("hidden" in found)


class Page:
    """The pieces of a page outside all elements that hold no main text."""

    def __init__(self, html: str, weights: Weights):
        self._weights = weights
        self._open: list[tuple[str, bool, int]] = []  # name, whether silent, article
        self._names_open: Counter[str] = Counter()
        self._block, self._cost, self.articles = 0, 0.0, 0
        self.pieces: list[Piece] = []
        self.seen: list[tuple[str, int]] = []  # kind of element and article
        self._read(html)

    def _read(self, html: str) -> None:
        """One pass over the markup. A tag or comment that never ends hides the rest of the page, as in browsers."""
        at = 0
        while markup := _MARKUP.search(html, at):
            start = markup.start()
            self._text(html[at:start])
            if html.startswith("<!--", start):
                at = html.find("-->", start + 2) + 3
                if at == 2:
                    return
            elif tag := _START.match(html, start):
                name, at = tag[1].lower(), tag.end()
                self._begin(name, tag[2])
                if raw := _RAW.get(name):
                    end = raw.search(html, at)
                    if not end:
                        return
                    at = end.start()
            else:
                at = html.find(">", start) + 1
                if at == 0 or html[start + 1].isalpha():
                    return
                if html[start + 1] == "/":
                    self._end(html[start + 2 : at - 1].split(None, 1)[0].lower() if html[start + 2 : at - 1].strip() else "")
        self._text(html[at:])

    def _tag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._block += 1
        self._cost += self._weights.cost(tag)

    def _close(self, first: int) -> None:
        self._names_open.subtract(e[0] for e in self._open[first:])
        del self._open[first:]

    def _begin(self, tag: str, attributes: str) -> None:
        if tag == "body":
            self._close(0)
        while self._open and self._open[-1][0] in _ENDS.get(tag, ()):
            self._close(len(self._open) - 1)
        _, silent, article = self._open[-1] if self._open else ("", False, 0)
        names = _names(attributes)
        own = tag not in ("html", "body", "main") and (
            tag in _SILENT or (tag == "header" and not article) or any(n in _SILENT_NAMES or n in self._weights.outside for n in names))
        if tag == "article" and not (silent or own or article):
            self.articles += 1
            article = self.articles
        self.seen.append((tag, article))
        if not silent:  # what an element outside the article holds says nothing more
            self.seen.extend(("." + n, article) for n in names)
            self._tag(tag)
        if tag not in _VOID:
            self._open.append((tag, silent or own, article))
            self._names_open[tag] += 1

    def _end(self, tag: str) -> None:
        if self._names_open[tag] > 0:
            first = next(k for k in range(len(self._open) - 1, -1, -1) if self._open[k][0] == tag)
            self._close(first)
            if not (self._open and self._open[-1][1]):
                self._tag(tag)

    def _text(self, text: str) -> None:
        _, silent, article = self._open[-1] if self._open else ("", False, 0)
        if text and not silent:
            self.pieces.append(Piece(unescape(text), self._block, article, self._cost))
            self._cost = 0.0


def _score(text: str) -> float:
    """Words of a text; where words aren't spaced, eight characters count as one."""
    return max(len(text.split()), len(text) // 8)


def best_stretch(pieces: list[Piece]) -> tuple[int, int]:
    """First and past-the-end piece of the contiguous stretch with the highest sum."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for k, piece in enumerate(pieces):
        total -= piece.before
        if total <= 0:
            total, start = 0.0, k
        total += _score(piece.text)
        if total > best:
            best, found = total, (start, k + 1)
    return found


def extract(html: str | None, weights: Weights) -> str:
    """Main text of a page, one line for each block."""
    pieces = Page(html or "", weights).pieces
    start, end = best_stretch(pieces)
    chosen = pieces[start:end]
    # The ends of the stretch are exact where it lies mostly in one marked article.
    words = Counter()
    for piece in chosen:
        words[piece.article] += _score(piece.text)
    article, most = max(words.items(), key=lambda w: w[1], default=(0, 0))
    if article and 2 * most > sum(words.values()):
        chosen = [p for p in pieces if p.article == article]
    blocks: dict[int, list[str]] = {}
    for piece in chosen:
        blocks.setdefault(piece.block, []).append(piece.text)
    return "\n".join(" ".join("".join(b).split()) for b in blocks.values())


def learn_weights(pages: DataFrame, html: str = "html") -> Weights:
    """Weights from those of ``pages`` that have exactly one ``article`` element."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inside, outside = Counter(), Counter()
            for text in batch.column(0):
                page = Page(text.as_py() or "", Weights())
                if page.articles == 1:
                    for kind, article in page.seen:
                        (inside if article else outside)[kind] += 1
            kinds = list(inside | outside)
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string())] + [pa.array([c[k] for k in kinds], pa.int64()) for c in (inside, outside)],
                                             ["kind", "inside", "outside"])

    share = min(1.0, LEARN_PAGES / max(pages.count(), 1))
    chosen = pages.where(F.pmod(F.xxhash64(html), F.lit(1_000_000)) < int(share * 1_000_000)).select(html)
    sums = chosen.mapInArrow(count, "kind string, inside bigint, outside bigint").groupBy("kind") \
        .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")) \
        .orderBy((F.col("inside") + F.col("outside")).desc(), "kind").limit(LEARN_KINDS).collect()
    costs, names = {}, set()
    for row in sums:
        odds = (row["outside"] + 1) / (row["inside"] + 1)
        if not row["kind"].startswith("."):
            costs[row["kind"]] = min(max(math.log(odds), TAG_COST[0]), TAG_COST[1])
        elif odds >= OUTSIDE_ODDS:
            names.add(row["kind"][1:])
    return Weights(costs, frozenset(names))


def main_text(html: Column, weights: Weights) -> Column:
    """The article of a page without menus, adverts, forms, comments and markup.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by line feeds in page order. Null and empty pages, and pages without text, give an empty
    string. Pages of any length are read whole, and broken markup is read as browsers do where it
    leaves elements open.
    """
    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return column.map(lambda page: extract(page, weights))

    return text(html)
