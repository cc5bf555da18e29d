"""Main text of web pages by a graphical model on the tree of their elements.

Every block element is main text or not.  Its own look speaks for one or the other, and
so do its parent and children, since both are mostly of one kind.  Messages passed up the
tree and down again add up to the probability of each element, given the whole page.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollstream.llm.labelled_pages import labelled_pages

#: Elements whose text isn't part of the visible text.
HIDDEN = {"script", "style", "head", "title", "noscript", "noframes", "template", "iframe", "svg", "select", "datalist", "textarea", "button", "object", "canvas"}
#: Elements that may stand in a head; any other one ends it.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stand inside a line of text and form no block of their own.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "ruby", "rt", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: An opening tag of the key also closes an open element of these.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

TAGS = ["p", "h1", "h2", "h3", "li", "ul", "ol", "div", "section", "article", "main", "header", "footer", "nav", "aside", "form", "td", "blockquote", "pre"]
#: Groups of words in classes, ids and roles.
NAMED = {
    "text": r"article|content|entry|post|story|main|body|text",
    "menu": r"nav|menu|breadcrumb|tabs?\b|toolbar|pagination",
    "frame": r"header|masthead|foot|copyright|legal",
    "side": r"side|widget|related|recommend|popular|share|social|tags\b",
    "advert": r"\bads?\b|\bads?[-_]|advert|promo|sponsor|banner",
    "notice": r"cookie|consent|notice|alert|popup|modal|newsletter|subscri|gdpr",
    "readers": r"comment|repl(y|ies)|disqus|discussion|respond",
    "form": r"form|login|search|signup",
}
_NAMED = [re.compile(pattern, re.I) for pattern in NAMED.values()]


@dataclass
class Element:
    tag: str
    parent: int
    names: str = ""
    label: int = 0
    texts: list[int] = field(default_factory=list)  # places of its blocks in the page's list
    words: int = 0
    linked: int = 0


class PageTree(HTMLParser):
    """Block elements of a page, and its blocks of text in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", -1)]
        self.blocks: list[str] = []
        self._open: list[tuple[str, int]] = [("html", 0)]  # tags, and elements of block tags or -1
        self._at = 0
        self._hidden: list[str] = []
        self._links = 0
        self._line: list[str] = []
        self._ended = False
        self.feed(html)
        self._ended = True
        self.close()
        self._end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip what starts like a section of XML; in HTML it is a comment up to the next ``>``."""
        return self.rawdata.find(">", i) + 1 or -1

    def parse_comment(self, i: int, report: int = 1) -> int:
        """A comment that is never closed holds the rest of the page."""
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 and self._ended else end

    def _end_block(self) -> None:
        text = " ".join("".join(self._line).split())
        self._line = []
        if text:
            self.elements[self._at].texts.append(len(self.blocks))
            self.blocks.append(text)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._hidden == ["head"] and tag not in IN_HEAD and tag != "head":
            self._hidden = []  # the closing tag of a head may be left out
        if self._hidden:
            if tag == self._hidden[-1] != "head" or self._hidden == ["head"] and tag in HIDDEN - {"head"}:
                self._hidden.append(tag)
            return
        if tag in HIDDEN:
            self._hidden.append(tag)
        elif tag in VOID:
            if tag == "hr":
                self._end_block()
            elif tag == "br":
                self._line.append(" ")
        elif tag in INLINE:
            self._open.append((tag, -1))
            self._links += tag == "a"
        elif tag not in ("html", "body"):
            self._end_block()
            if self._open and self.elements[self._at].tag == "p":  # no block stands in a paragraph
                self._close("p")
            if self.elements[self._at].tag in CLOSES.get(tag, ()):
                self._close(self.elements[self._at].tag)
            known = {k: v or "" for k, v in attrs}
            above = self.elements[self._at]
            label = 1 if "data-main" in known else 0 if "data-skip" in known else above.label
            names = " ".join((known.get("class", ""), known.get("id", ""), known.get("role", "")))
            self.elements.append(Element(tag, self._at, names.strip(), label))
            self._at = len(self.elements) - 1
            self._open.append((tag, self._at))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        # A slash at the end of a tag means nothing unless the element is void or a drawing.
        self.handle_starttag(tag, attrs)
        if tag == "svg" and self._hidden and self._hidden[-1] == "svg":
            self._hidden.pop()

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            if tag == self._hidden[-1]:
                self._hidden.pop()
            elif tag == self._hidden[0] == "head":
                self._hidden = []
        elif tag not in INLINE:
            self._end_block()
            self._close(tag)
        elif any(t == tag for t, e in self._since_block()):
            self._close(tag)

    def _since_block(self) -> Iterator[tuple[str, int]]:
        for tag, element in reversed(self._open):
            if element >= 0:
                return
            yield tag, element

    def _close(self, tag: str) -> None:
        if tag == "html" or all(t != tag for t, _ in self._open):
            return
        while True:
            last, element = self._open.pop()
            self._links -= last == "a"
            if element >= 0:
                self._at = self.elements[element].parent
            if last == tag:
                return

    def handle_data(self, data: str) -> None:
        if self._hidden == ["head"] and not data.isspace():
            self._hidden = []
        if not self._hidden:
            self._line.append(data)
            words = data.count(" ") + (not data.isspace())
            self.elements[self._at].words += words
            self.elements[self._at].linked += words if self._links > 0 else 0


def look(tree: PageTree) -> np.ndarray:
    """Features of every element: tag, names, amount of text in it and share of links."""
    elements = tree.elements
    out = np.zeros((len(elements), 1 + len(TAGS) + len(_NAMED) + 5))
    words, linked = [e.words for e in elements], [e.linked for e in elements]
    for i in range(len(elements) - 1, 0, -1):  # children come after their parents
        words[elements[i].parent] += words[i]
        linked[elements[i].parent] += linked[i]
    for i, e in enumerate(elements):
        out[i, 0] = 1
        if e.tag in TAGS:
            out[i, 1 + TAGS.index(e.tag)] = 1
        if e.names:
            out[i, 1 + len(TAGS) : -5] = [bool(p.search(e.names)) for p in _NAMED]
        out[i, -5:] = (
            math.log1p(e.words), math.log1p(words[i]), linked[i] / max(1, words[i]), words[i] < 6, words[i] / max(1, words[0]),
        )
    return out


@dataclass
class PageModel:
    """Weights of an element's look, and of the kinds (other, main) of parent and child."""

    weights: np.ndarray
    ties: np.ndarray

    def marginals(self, tree: PageTree) -> np.ndarray:
        """Probability of each element to be main text, by sum-product."""
        own = look(tree) @ self.weights
        n, tie = len(own), self.ties.tolist()
        # Odds are kept as logarithms; a message is one number, as each kind is one of two.
        belief, up = own.tolist(), [0.0] * n

        def message(odds: float, table: list[list[float]]) -> float:
            e = math.exp(max(-50.0, min(50.0, odds)))
            return math.log((table[0][1] + e * table[1][1]) / (table[0][0] + e * table[1][0]))

        turned = [list(row) for row in zip(*tie)]
        for i in range(n - 1, 0, -1):
            up[i] = message(belief[i], turned)
            belief[tree.elements[i].parent] += up[i]
        for i in range(1, n):
            belief[i] += message(belief[tree.elements[i].parent] - up[i], tie)
        return 1 / (1 + np.exp(-np.clip(belief, -50, 50)))

    def text(self, html: str) -> str:
        tree = PageTree(html)
        main = self.marginals(tree)
        kept = sorted(b for e, p in zip(tree.elements, main) if p > 0.5 for b in e.texts)
        return "\n".join(tree.blocks[b] for b in kept)


def train_page_model(pages: Iterable[str] | None = None, penalty: float = 1.0) -> PageModel:
    """Fit a model to labelled pages (those of ``labelled_pages`` by default).

    The weights are a logistic regression on single elements, found by Newton's method.
    The ties are how much more often parent and child are of two kinds than they would be
    by chance.
    """
    trees = [PageTree(html) for html in (labelled_pages() if pages is None else pages)]
    x = np.concatenate([look(t) for t in trees])
    y = np.array([e.label for t in trees for e in t.elements], dtype=float)
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (y - p) - penalty * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights)), slope)
    pairs = np.ones((2, 2))
    for t in trees:
        for e in t.elements[1:]:
            pairs[t.elements[e.parent].label, e.label] += 1
    joint = pairs / pairs.sum()
    return PageModel(weights, joint / np.outer(joint.sum(axis=1), joint.sum(axis=0)))


def extract_main_text(pages: DataFrame, html: str = "html", model: PageModel | None = None) -> DataFrame:
    """``pages`` without ``html``, with its main ``text`` and ``n_chars`` in code points.

    Blocks are joined by a line break, white space within a block becomes one space, and
    character references are decoded.  A page without main text, with NULL or empty html,
    has an empty text.  Broken markup is read as far as it goes.  Every row stays; columns
    ``text`` and ``n_chars`` of the input are replaced.
    """
    known = pages.sparkSession.sparkContext.broadcast(model or train_page_model())

    @F.pandas_udf("string")
    def main_text(column: pd.Series) -> pd.Series:
        return column.map(lambda page: known.value.text(page) if page else "")

    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in (html.lower(), "text", "n_chars")]
    rows = pages.select(F.struct(*kept).alias("page"), main_text(F.col(f"`{html}`")).alias("text"))
    return rows.select("page.*", "text", F.length("text").cast("long").alias("n_chars"))
