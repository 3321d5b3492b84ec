"""Main text of web pages by a graphical model over the page's element tree.

Each block element has a label, article or not. Its tag, names and text give a
potential for the label, and so does the label of its parent. Messages passed up
and down the tree give every element's marginal probability exactly. Potentials
are fitted to labelled pages by gradient ascent on their likelihood.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from hourwise.llm.page_layouts import LABEL, labelled_pages

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html ins label legend li main menu nav ol optgroup option p pre search section select summary table "
    "tbody tfoot thead tr ul".split()
)
#: A new element of the key's kind ends an open one of the values' kinds, unless a list or table stands between.
ENDS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "option": "option", "optgroup": "option optgroup", "tbody": "tr thead tbody", "tfoot": "tr thead tbody"}
HOLDERS = frozenset("ul ol dl menu table select".split())
SECTIONS = frozenset("article aside footer form header main nav section".split())

#: Comments, drawings without content, elements whose content is never shown as
#: text, tags, declarations.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <svg(?=[\s/])(?:[^>"'<]|"[^"<]*"|'[^'<]*')*+(?<=/)>
      | <(script|style|title|textarea|template|iframe|noscript|svg)(?=[\s/>])(?:[^>"'<]|"[^"<]*"|'[^'<]*')*+>.*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][a-z0-9:-]*)((?:[^>"'<]|"[^"<]*"|'[^'<]*')*+>|[^>]*>?)
      | <[!?/][^>]*>?""",
    re.S | re.I | re.X,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
LABELLED = re.compile(rf'{LABEL}="(.)"')


@dataclass
class Tree:
    """Block elements of one or more pages, parents before their children."""

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    tag: list[str] = field(default_factory=list)
    attributes: list[str] = field(default_factory=list)
    chars: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)  # element and its text, in page order

    def add(self, parent: int, tag: str, attributes: str) -> int:
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.tag.append(tag)
        self.attributes.append(attributes)
        self.chars.append(0)
        self.linked.append(0)
        return len(self.parent) - 1

    def read(self, html: str) -> None:
        """Add a page. Missing end tags are implied as browsers do; end tags
        without a start tag are passed over."""
        open_ = [self.add(-1, "page", "")]
        count: Counter[str] = Counter()
        pieces: list[str] = []
        link, linked = False, 0

        def flush() -> None:
            nonlocal linked
            if pieces:
                if text := " ".join(unescape("".join(pieces)).split()):
                    at = open_[-1]
                    self.blocks.append((at, text))
                    self.chars[at] += len(text)
                    self.linked[at] += min(linked, len(text))
                pieces.clear()
            linked = 0

        def close(tags: str, stop: frozenset[str] = frozenset()) -> None:
            """End the innermost open element of ``tags`` and all in it."""
            wanted = tags.split()
            if not any(count[t] for t in wanted):
                return
            for i in range(len(open_) - 1, 0, -1):
                if (tag := self.tag[open_[i]]) in wanted:
                    count.subtract(self.tag[n] for n in open_[i:])
                    del open_[i:]
                    return
                if tag in stop:
                    return

        at = 0
        for m in MARKUP.finditer(html):
            if m.start() > at:
                pieces.append(html[at : m.start()])
                linked += link * (m.start() - at)
            at = m.end()
            if not m[3]:
                continue
            tag = m[3].lower()
            if tag not in BLOCKS:
                if tag == "a":
                    link = not m[2]
                elif tag in ("br", "td", "th"):
                    pieces.append(" ")
                continue
            flush()
            link = False
            if m[2]:
                close(tag)
                continue
            close("p", HOLDERS)
            if tag in ENDS:
                close(ENDS[tag], HOLDERS)
            if tag != "hr":
                open_.append(self.add(open_[-1], tag, m[4]))
                count[tag] += 1
        pieces.append(html[at:])
        flush()

    def shape(self, i: int) -> str:
        """Length of an element's own text and the share of it that is linked."""
        n = self.chars[i]
        return f"text {min(n.bit_length() // 2, 5)} {(3 * self.linked[i] + n - 1) // n}" if n else "no text"


@lru_cache(1 << 16)
def _described(tag: str, attributes: str) -> tuple[str, ...]:
    """The tag and the words in the element's names, also by their first letters."""
    words = {w.lower() for found in NAMES.findall(attributes) for name in found for w in NAME_PARTS.findall(name)}
    return (f"tag {tag}", *(f"name {w}" for w in sorted(words)), *(f"start {s}" for s in sorted({w[:5] for w in words if len(w) > 4})))


@dataclass
class Model:
    """``weights`` by feature, in log-odds of being article text; ``bonds`` by
    kind of element and the labels of parent and child."""

    features: dict[str, int]
    weights: np.ndarray
    bonds: np.ndarray

    def encode(self, tree: Tree, grow: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
        """Elements and features of each present feature, kinds, and elements by depth."""
        at, ids, kind = [], [], np.zeros(len(tree.parent), int)
        for i, (tag, attributes) in enumerate(zip(tree.tag, tree.attributes)):
            described = _described(tag, attributes)
            kind[i] = tag in SECTIONS or len(described) > 1
            for f in (*described, tree.shape(i)):
                if (k := self.features.setdefault(f, len(self.features)) if grow else self.features.get(f)) is not None:
                    at.append(i)
                    ids.append(k)
        depth = np.array(tree.depth)
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
        return np.array(at, int), np.array(ids, int), kind, levels, np.array(tree.parent)

    def marginals(self, encoded: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """By sum-product message passing: every element's log-odds; and from
        below, and from its parent without it, those that its bond joins."""
        at, ids, kind, levels, parent = encoded
        below = np.bincount(at, self.weights[ids], len(parent))
        up = np.zeros(len(parent))
        bond = self.bonds[kind]
        for level in reversed(levels[1:]):
            t, b = bond[level], below[level]
            up[level] = np.logaddexp(t[:, 1, 0], t[:, 1, 1] + b) - np.logaddexp(t[:, 0, 0], t[:, 0, 1] + b)
            np.add.at(below, parent[level], up[level])
        total, rest = below.copy(), np.zeros(len(parent))
        for level in levels[1:]:
            t, r = bond[level], total[parent[level]] - up[level]
            rest[level] = r
            total[level] += np.logaddexp(t[:, 0, 1], t[:, 1, 1] + r) - np.logaddexp(t[:, 0, 0], t[:, 1, 0] + r)
        return total, below, rest

    def extract(self, pages: list[str]) -> list[str]:
        """Article blocks of each page, joined by line breaks."""
        tree, ends = Tree(), []
        for html in pages:
            tree.read(html)
            ends.append(len(tree.blocks))
        content = self.marginals(self.encode(tree))[0] > 0 if pages else []
        return ["\n".join(text for i, text in tree.blocks[a:b] if content[i]) for a, b in zip([0, *ends], ends)]


@lru_cache(4)
def fit(pages: tuple[str, ...] | None = None, steps: int = 200, rate: float = 0.1, decay: float = 1e-4) -> Model:
    """Fit to pages whose elements carry labels; by default those of ``page_layouts``."""
    tree = Tree()
    for html in pages or labelled_pages():
        tree.read(html)
    label = np.zeros(len(tree.parent), int)
    for i, attributes in enumerate(tree.attributes):
        stated = LABELLED.search(attributes)
        label[i] = stated[1] == "1" if stated else label[tree.parent[i]] if tree.parent[i] >= 0 else 0
    model = Model({}, np.zeros(0), np.zeros((2, 2, 2)))
    encoded = at, ids, kind, _, parent = model.encode(tree, grow=True)
    model.weights = np.zeros(len(model.features))
    child = parent >= 0
    seen_bonds = np.zeros((2, 2, 2))
    np.add.at(seen_bonds, (kind[child], label[parent[child]], label[child]), 1)
    # Adam on the likelihood, whose gradient is counts seen less counts expected.
    values = [model.weights, model.bonds]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        total, below, rest = model.marginals(encoded)
        joint = model.bonds[kind] + np.stack([np.zeros_like(rest), rest], 1)[:, :, None] + np.stack([np.zeros_like(below), below], 1)[:, None, :]
        joint = np.exp(joint - joint.max((1, 2), keepdims=True))
        joint /= joint.sum((1, 2), keepdims=True)
        expected = np.zeros((2, 2, 2))
        np.add.at(expected, kind[child], joint[child])
        slopes = [np.bincount(ids, (label - 1 / (1 + np.exp(-total)))[at], len(model.weights)), seen_bonds - expected]
        for v, g, m, s in zip(values, slopes, mean, square):
            g = g / len(label) - decay * v
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v += rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def main_text(html: Column, model: Model | None = None, most_chars: int = 1 << 22) -> Column:
    """Main text of each page, empty for a null or empty page. Pages are read
    whole; about ``most_chars`` of them are worked on at a time."""
    model = model or fit()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        texts, batch, size = [], [], 0
        for page in pages:
            batch.append(page or "")
            size += len(batch[-1])
            if size > most_chars:
                texts += model.extract(batch)
                batch, size = [], 0
        return pd.Series(texts + model.extract(batch), dtype=object)

    return extract(html)
