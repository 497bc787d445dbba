"""Main text of web pages: the contiguous region with the best sum of learned scores.

Every word and tag of a page gets a score: words in elements that hold main
text on labelled pages score positive, words elsewhere and tags negative.  One
linear scan finds the region of maximum sum.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Weights = dict[int, float]

# Elements whose content is never shown as text.
UNSEEN = "script|style|noscript|template|textarea|title|svg|iframe|object|canvas|select"
# Elements that hold menus, forms and other surroundings of the main text.
AROUND = {"nav", "footer", "aside", "form", "menu", "button", "dialog", "head"}
# The same by class or id, which is a hint only: it lowers the score of each word by HINT.
HINT = 3.0
AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|sponsored|promos?|banners?|cookies?|consent|notices?|popups?|modals?|"
    r"comments?|replies|disqus|sidebars?|menus?|nav|navbar|navigation|breadcrumbs?|footer|masthead|share|sharing|social|"
    r"related|recommended|newsletter|subscribe|signup|login|search|widgets?|pagination|pager)(?:$|[\s_-])",
    re.I,
)
# Elements that don't end a block of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
LABELLED = "article"
# Elements that hold the page or its main text; names on them or on what contains them tell of a layout.
FRAMES = {"html", "body", "main", LABELLED}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Keys share this many weights by their hash, so every key counts and the weights stay small at any number of sites.
SLOTS = 1 << 18
# Elements whose end tag may be missing: what opens next closes them, unless one of the last set lies between.
_BLOCKS = set(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul "
    "li dt dd".split()
)
_ROWS = {"tr", "tbody", "thead", "tfoot"}
IMPLIED_ENDS = (
    (_BLOCKS, {"p"}, {"table", "td", "th", "caption", "button"}),
    ({"li"}, {"li"}, {"ul", "ol", "menu"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl"}),
    ({"td", "th"} | _ROWS, {"td", "th"}, {"table"}),
    (_ROWS, {"tr"}, {"table"}),
    (_ROWS - {"tr"}, _ROWS - {"tr"}, {"table"}),
)

_PART = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{UNSEEN})\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>|(?P<text>[^<]+|<)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NUMBER = re.compile(r"[-_]*[0-9]+")


class Element:
    """An element: the slots its words are scored by, and whether it surrounds or is main text.

    The labelled element counts as a ``div`` here, so that its tag tells
    nothing that other pages don't tell as well.
    """

    __slots__ = ("parent", "name", "tag", "hinted", "around", "beside", "framed", "headed", "sections", "own", "labelled")

    def __init__(self, name: str, attributes: str, parent: Element | None):
        names = " ".join(next(filter(None, m), "") for m in _NAMES.findall(attributes)) if attributes else ""
        self.name, self.parent = name, parent
        self.tag = "div" if name == LABELLED else name
        self.around = bool(parent and parent.around) or name in AROUND or (name == "header" and parent.name in ("page", "html", "body"))
        self.hinted = bool(names and AROUND_NAMES.search(names))
        self.beside = self.framed = self.headed = False
        self.labelled = bool(parent and parent.labelled) or name == LABELLED
        words = {f"in {w}" for w in _NUMBER.sub("", names.lower()).split()} or ({f"in {name}"} if name in ("main", "section", "body") or not parent else None)
        self.sections = [slot(w) for w in sorted(words)] if words else parent.sections
        self.own = parent.own if name in INLINE and name != "a" and parent else slot(f"of {self.tag}")


def slot(key: str) -> int:
    """Number of the weight that a key uses."""
    return crc32(key.encode()) % SLOTS


def parts(html: str) -> list[tuple[str | None, str | None, Element]]:
    """``(tag, text, element)`` for every tag and piece of text, in page order; one of the first two is None.

    What contains the page's first ``h1`` or a frame isn't beside the main text,
    whatever its class says.  A ``header`` right in the body or without a
    heading is the page's own and surrounds the text.
    """
    page = Element("page", "", None)
    stack, opened, elements, seen = [page], Counter(), [page], []
    headline = False
    for m in _PART.finditer(html):
        text, name = m["text"], m["name"]
        if text is not None:
            seen.append((None, text, stack[-1]))
        elif name:
            name = name.lower()
            if m["end"]:
                seen.append(("div" if name == LABELLED else name, None, stack[-1]))
                if opened[name]:
                    while (closed := stack.pop().name) != name:
                        opened[closed] -= 1
                    opened[name] -= 1
                continue
            for openers, ended, walls in IMPLIED_ENDS:
                if name in openers and any(opened[e] for e in ended):
                    at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name in ended or stack[i].name in walls), 0)
                    if at and stack[at].name in ended:
                        opened.subtract(e.name for e in stack[at:])
                        del stack[at:]
            element = Element(name, m["attributes"], stack[-1])
            elements.append(element)
            seen.append((element.tag, None, element))
            first = name == "h1" and not headline and not element.around
            headline |= first
            if first or name in FRAMES:
                mark(stack, "framed")
            if name in HEADINGS:
                mark(stack, "headed")
            if name not in VOID and not m["attributes"].endswith("/"):
                stack.append(element)
                opened[name] += 1
    for element in elements[1:]:  # parents come first
        element.around |= element.parent.around or (element.name == "header" and not element.headed)
        element.beside = element.name not in FRAMES and (element.parent.beside or (element.hinted and not element.framed))
    return seen


def mark(stack: list[Element], flag: str) -> None:
    """Set a flag on all open elements; what contains a marked one is marked already."""
    for element in reversed(stack):
        if getattr(element, flag):
            break
        setattr(element, flag, True)


def learn_weights(pages: DataFrame, html_col: str = "html") -> Weights:
    """Log-odds of being main text for each slot of words and tags, from pages that mark theirs as ``<article>``.

    Pages without that element teach nothing; all others count, with each of
    their keys.  At most ``SLOTS`` sums reach the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            inside, outside = Counter(), Counter()
            for html in batch["html"]:
                for tag, text, element in parts(html):
                    if element.labelled and element.beside:
                        continue  # a hint against the label: neither is sure
                    to = inside if element.labelled and not element.around else outside
                    if tag:
                        to[slot(f"tag {tag}")] += 1
                    elif not element.around and (words := len(text.split())):
                        for key in (*element.sections, element.own):
                            to[key] += words
            keys = list(inside | outside)
            yield pd.DataFrame({"key": keys, "inside": [inside[k] for k in keys], "outside": [outside[k] for k in keys]})

    html = F.col(html_col)
    counted = pages.where(html.contains("<" + LABELLED)).select(html.alias("html")).mapInPandas(count, "key int, inside long, outside long")
    sums = counted.groupBy("key").agg(F.sum("inside").alias("i"), F.sum("outside").alias("o"))
    return {r["key"]: math.log((r["i"] + 1) / (r["o"] + 1)) for r in sums.collect()}


def word_score(element: Element, weights: Weights) -> float:
    """Score of each word right in ``element``: the mean over the names of its section, and its tag's own."""
    if element.around:
        return -5.0
    names = [weights[k] for k in element.sections if k in weights]
    known = [sum(names) / len(names)] if names else []
    if element.own in weights:
        known.append(weights[element.own])
    return max(-5.0, min(5.0, sum(known) if known else 1.0)) - HINT * element.beside


def best_region(scores: Iterable[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the greatest sum, by one scan; ``(0, 0)`` if no sum is positive.

    Of equal runs, the one that ends first wins, and of these the shortest.
    """
    best = total = 0.0
    start = low = high = 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, low, high = total, start, i + 1
    return low, high


def main_text(html: str | None, weights: Weights) -> str:
    """Text of the region with the best score, one line per block; empty if nothing scores positive."""
    seen = parts(html or "")
    low, high = best_region(
        min(weights.get(slot(f"tag {tag}"), 0.0), -0.01) if tag else word_score(element, weights) * len(text.split()) for tag, text, element in seen
    )
    blocks = [[]]
    for tag, text, element in seen[low:high]:
        if tag and tag not in INLINE:
            blocks.append([])
        elif text and not element.around and not (element.beside and word_score(element, weights) <= 0):
            blocks[-1].append(text)
    lines = (" ".join(unescape("".join(b)).split()) for b in blocks)
    return "\n".join(filter(None, lines))


def main_text_column(html: Column, weights: Weights) -> Column:
    """Main text of every page of a string column; a null page has the empty text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, weights) for p in pages], dtype=object)

    return extract(html)
