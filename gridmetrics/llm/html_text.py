"""Main text of web pages by a graphical model over the page's element tree."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm.tables import read

#: States of an element: it frames an article, belongs to one, or belongs to the rest of the page.
FRAME, MAIN, REST = range(3)
BUCKETS, STEPS, RATE, DECAY = 1 << 11, 1_000, 0.7, 1e-4

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text: no node of their own unless they carry a class, id or role.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr math mfrac mi mn mo mrow msqrt msub msup mtext".split())
#: Never text for readers.  Not so forms: some pages lie in one as a whole.
HIDDEN = frozenset("head script style template noscript iframe object svg select textarea button label legend".split())
#: An element that starts closes an open one of these, back to the nearest element that holds such content.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
          "option": ("option",)}
HOLDS = frozenset("ul ol dl table select body div section article main aside td th blockquote".split())


@dataclass
class Tree:
    """Elements of one page, parents before children, and its text in page order with the element of each piece."""

    parents: list[int] = field(default_factory=lambda: [-1])
    names: list[list[str]] = field(default_factory=lambda: [["<root>"]])
    regions: list[int] = field(default_factory=lambda: [FRAME])
    letters: list[int] = field(default_factory=lambda: [0])
    linked: list[int] = field(default_factory=lambda: [0])
    text: list[tuple[int, str]] = field(default_factory=list)


class TreeBuilder(HTMLParser):
    """Reads a page into a Tree; open elements may stay open and stray end tags are ignored."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tree, self.open, self.links = Tree(), [("<root>", 0, False)], 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        t, inline = self.tree, tag in INLINE
        if not inline:
            closed = ("p",) + CLOSES.get(tag, ())
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] in closed:
                    self._close(at)
                    break
                if self.open[at][0] in HOLDS:
                    break
        if not inline or tag == "br":
            t.text.append((self.open[-1][1], " "))
        if tag in VOID:
            return
        node, a = self.open[-1][1], dict(attrs)
        marks = " ".join(a.get(k) or "" for k in ("class", "id", "role")).lower()
        if not inline or marks.strip():
            node = len(t.parents)
            t.parents.append(self.open[-1][1])
            t.names.append([f"<{tag}>", *re.findall(r"[a-z]+", marks)])
            t.regions.append({"main": MAIN, "rest": REST}.get(a.get("data-region"), t.regions[t.parents[-1]]))
            t.letters.append(0)
            t.linked.append(0)
        self.open.append((tag, node, self.open[-1][2] or tag in HIDDEN))
        self.links += tag == "a"

    def _close(self, at: int) -> None:
        self.links -= sum(tag == "a" for tag, _, _ in self.open[at:])
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.tree.text.append((self.open[-1][1], " "))
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._close(at)
                break
            if tag in INLINE and self.open[at][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        _, node, hidden = self.open[-1]
        if not hidden:
            self.tree.text.append((node, data))
            self.tree.letters[node] += len(data)
            self.tree.linked[node] += len(data) if self.links else 0


def parse(html: str | None) -> Tree:
    """The element tree of a page; null html has a root only."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.tree


@lru_cache(1 << 14)
def _bucket(name: str) -> int:
    return zlib.crc32(name.encode()) % BUCKETS


@dataclass
class Forest:
    """Trees of many pages side by side: evidence of each node, parents, and nodes by depth."""

    node: np.ndarray
    bucket: np.ndarray
    parents: np.ndarray
    depths: list[np.ndarray]
    starts: np.ndarray


def forest(trees: list[Tree]) -> Forest:
    """Evidence is the element's name, the words of its class, id and role, and how long and how linked its text is."""
    starts = np.cumsum([0, *(len(t.parents) for t in trees)])
    parents = np.concatenate([np.where(np.array(t.parents) < 0, -1, np.array(t.parents) + s) for t, s in zip(trees, starts)])
    nodes, buckets = [], []
    for t, s in zip(trees, starts):
        for k, names in enumerate(t.names):
            size = f"length {min(4, len(str(t.letters[k])) if t.letters[k] else 0)}"
            seen = {*names, size, f"links {4 * t.linked[k] // t.letters[k]}" if t.letters[k] else size}
            nodes += [s + k] * len(seen)
            buckets += map(_bucket, sorted(seen))
    depth = np.zeros(len(parents), np.int64)
    for k, p in enumerate(parents.tolist()):
        if p >= 0:
            depth[k] = depth[p] + 1
    order = np.argsort(depth, kind="stable")
    return Forest(np.array(nodes), np.array(buckets), parents, np.split(order, np.flatnonzero(np.diff(depth[order])) + 1), starts)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


@dataclass
class PageModel:
    """Weights of evidence for each state, and potentials between the states of parent and child."""

    evidence: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS, 3)))
    between: np.ndarray = field(default_factory=lambda: np.zeros((3, 3)))

    def beliefs(self, f: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Marginals of each node, and of each node with its parent, by one pass of messages up and one down."""
        up = np.zeros((len(f.parents), 3))
        np.add.at(up, f.node, self.evidence[f.bucket])
        message = np.zeros_like(up)
        for level in reversed(f.depths[1:]):
            message[level] = _log_sum(self.between + up[level][:, None, :], 2)
            np.add.at(up, f.parents[level], message[level])
        belief, joint = up.copy(), np.zeros((len(up), 3, 3))
        for level in f.depths[1:]:
            rest = belief[f.parents[level]] - message[level]
            pair = rest[:, :, None] + self.between + up[level][:, None, :]
            belief[level] = _log_sum(pair, 1)
            joint[level] = np.exp(pair - _log_sum(belief[level], 1)[:, None, None])
        return np.exp(belief - _log_sum(belief, 1)[:, None]), joint


def train(pages: list[str]) -> PageModel:
    """Fit the potentials to labelled pages by gradient ascent on their likelihood.

    The article carries data-region="main", and what is not part of it inside it
    data-region="rest".  Elements that hold an article are frames, all others rest.
    """
    trees = [parse(p) for p in pages]
    for t in trees:
        holds = [r == MAIN for r in t.regions]
        for k in range(len(holds) - 1, 0, -1):
            holds[t.parents[k]] |= holds[k]
        t.regions = [r if r != FRAME else FRAME if h else REST for r, h in zip(t.regions, holds)]
    f = forest(trees)
    truth = np.eye(3)[np.concatenate([t.regions for t in trees])]
    child = f.parents >= 0
    pairs = truth[f.parents[child]].T @ truth[child]
    model = PageModel()
    for _ in range(STEPS):
        belief, joint = model.beliefs(f)
        grad = np.zeros_like(model.evidence)
        np.add.at(grad, f.bucket, (truth - belief)[f.node])
        model.evidence += RATE * (grad / len(pages) - DECAY * model.evidence)
        model.between += RATE * ((pairs - joint.sum(0)) / len(pages) - DECAY * model.between)
    return model


def labelled_pages() -> list[str]:
    """The training pages that come with the library."""
    return files("gridmetrics.llm").joinpath("layouts.html").read_text("utf-8").split("<!--page-->")[1:]


def without_forms(tree: Tree, main: np.ndarray) -> np.ndarray:
    """`main`, which elements belong to the article, without the forms inside it; a form around the article stays."""
    gone = np.zeros(len(main), bool)
    for k, (parent, names) in enumerate(zip(tree.parents, tree.names)):
        gone[k] = k > 0 and (gone[parent] or names[0] == "<form>" and main[parent])
    return main & ~gone


def main_texts(pages: list[str | None], model: PageModel) -> list[str]:
    """The article of each page: character references decoded, each run of white space one space."""
    trees = [parse(p) for p in pages]
    if not trees:
        return []
    f = forest(trees)
    main = np.split(model.beliefs(f)[0].argmax(1) == MAIN, f.starts[1:-1])
    return [" ".join("".join(text for node, text in t.text if m[node] or text == " ").split())
            for t, m in zip(trees, map(without_forms, trees, main))]


def extract(pages: DataFrame, model: PageModel, html_column: str = "html") -> DataFrame:
    """`pages` with a column `main_text`; empty where a page has no article or is null."""
    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return pd.Series([t for at in range(0, len(html), 256) for t in main_texts(html.iloc[at:at + 256].tolist(), model)], dtype=object)

    return pages.withColumn("main_text", text(F.col(html_column)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = extract(read(spark, folder, "pages"), train(labelled_pages()))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
