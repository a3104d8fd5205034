"""Main text of web pages by a linear-chain conditional random field.

A page is read as its sequence of leaf blocks: paragraphs, headings, list items and other
stretches of text that no block element divides. Each block has features of its ancestors
(tags, and words in their class and id) and of its text. The field labels every block as part
of the article or not, from these and the label before it. It is trained on labelled pages,
once, where the job starts, and decoded by Viterbi.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.labelled_pages import MAIN_MARK, labelled_pages

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr br".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NO_TEXT = frozenset("script style template noscript svg iframe object".split())
_WITHIN_BLOCK = _INLINE | _NO_TEXT
# An element whose start closes an open one of the same kind, unless the other lies between.
_CLOSED_BY_NEXT = {"p": "td", "li": "ul", "dd": "dl", "dt": "dl", "td": "table", "th": "table", "tr": "table", "option": "select"}

_TAGS = frozenset(
    "article main section nav header footer aside form ul ol li table td h1 h2 h3 h4 h5 h6 p blockquote pre figure "
    "figcaption head title button label select textarea address dialog menu dl details".split())
# What words in a class or id say about an element.
_ROLES = {
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion banner",
    "comment": "comment comments disqus reply replies respond discussion",
    "side": "sidebar aside widget rail related recommended trending popular more",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs toolbar tabs pagination pager toc",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay paywall",
    "frame": "footer header masthead copyright colophon legal topbar",
    "form": "form search newsletter subscribe signup login",
    "share": "share sharing social follow tags meta byline",
    "content": "content article post entry story body text main page",
}
_ROLE_OF = {word: role for role, words in _ROLES.items() for word in words.split()}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    text: str
    features: list[str]
    main: bool


@dataclass
class _Element:
    tag: str
    features: frozenset[str]
    main: bool


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = [_Element("", frozenset(), False)]
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0
        self.silent = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            top = self.open[-1]
            self.blocks.append(Block(text, [*top.features, *text_features(text, self.linked)], top.main))
        self.parts.clear()
        self.linked = 0

    def _close(self, at: int) -> None:
        self.silent -= sum(e.tag in _NO_TEXT for e in self.open[at:])
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if tag not in _WITHIN_BLOCK:
            self.flush()
        elif tag == "br":
            self.parts.append(" ")
        if tag in _VOID:
            return
        # A paragraph ends where any block begins.
        closed, barrier = (tag, _CLOSED_BY_NEXT[tag]) if tag in _CLOSED_BY_NEXT else ("p", "td")
        if tag not in _WITHIN_BLOCK:
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].tag == closed:
                    self._close(at)
                    break
                if self.open[at].tag == barrier:
                    break
        parent, own = self.open[-1], set()
        if tag in _TAGS:
            own.add(f"in {tag}")
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                own |= {f"role {_ROLE_OF[w]}" for w in map(str.lower, _WORD.findall(value)) if w in _ROLE_OF}
        main = dict(attrs).get(MAIN_MARK, "yes" if parent.main else "no") != "no"
        self.open.append(_Element(tag, parent.features | own if own else parent.features, main))
        self.silent += tag in _NO_TEXT

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in _WITHIN_BLOCK:
            self.flush()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self._close(at)
                break

    def handle_data(self, data):
        if not self.silent:
            self.parts.append(data)
            if any(e.tag == "a" for e in self.open[-3:]):
                self.linked += len(data)


def text_features(text: str, linked: int) -> list[str]:
    words = text.count(" ") + 1
    size = next(name for most, name in ((3, "few"), (10, "some"), (30, "many"), (1 << 60, "very many")) if words <= most)
    found = [f"{size} words"]
    if 2 * linked > len(text):
        found.append("mostly links")
    if text[-1] in ".!?…。\"”»":
        found.append("ends a sentence")
    if "©" in text:
        found.append("copyright sign")
    return found


def page_blocks(html: str | None) -> list[Block]:
    """Leaf blocks of ``html`` in page order; none for None and ""."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


@dataclass
class ChainField:
    """Linear-chain conditional random field with two labels."""

    names: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def scores(self, blocks: list[Block]) -> np.ndarray:
        rows = [[self.names[f] for f in b.features if f in self.names] for b in blocks]
        return np.array([self.emission[r].sum(axis=0) for r in rows]) + self.emission[-1]

    def decode(self, blocks: list[Block]) -> list[int]:
        """The most probable labels, by Viterbi; ties go to 0, not in the article."""
        if not blocks:
            return []
        (best0, best1), ((a, b), (c, d)) = self.scores(blocks[:1])[0].tolist(), self.transition.tolist()
        back = []
        for s0, s1 in self.scores(blocks).tolist()[1:]:
            from0, from1 = best1 + c > best0 + a, best1 + d > best0 + b
            best0, best1 = s0 + (best1 + c if from0 else best0 + a), s1 + (best1 + d if from1 else best0 + b)
            back.append((from0, from1))
        labels = [int(best1 > best0)]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train(pages: list[list[Block]], steps: int = 300, rate: float = 0.3, penalty: float = 0.002) -> ChainField:
    """Fit a field to labelled pages by gradient ascent on their penalised likelihood."""
    names = {f: i for i, f in enumerate(sorted({f for blocks in pages for b in blocks for f in b.features}))}
    model = ChainField(names, np.zeros((len(names) + 1, 2)))
    held = []
    for blocks in pages:
        rows = np.zeros((len(blocks), len(names) + 1))
        for i, b in enumerate(blocks):
            rows[i, [names[f] for f in b.features]] = 1
        rows[:, -1] = 1
        held.append((rows, np.array([int(b.main) for b in blocks])))
    moments = [np.zeros_like(model.emission), np.zeros_like(model.transition)]
    for _ in range(steps):
        emission, transition = -penalty * model.emission, -penalty * model.transition
        for rows, labels in held:
            scores = rows @ model.emission
            forward, backward = [scores[0]], [np.zeros(2)]
            for s in scores[1:]:
                forward.append(s + _log_sum(forward[-1][:, None] + model.transition, 0))
            for s in scores[:0:-1]:
                backward.append(_log_sum(model.transition + s + backward[-1], 1))
            forward, backward = np.array(forward), np.array(backward[::-1])
            total = _log_sum(forward[-1], 0)
            chances = np.exp(forward + backward - total)
            emission += rows.T @ (np.eye(2)[labels] - chances) / len(held)
            pairs = np.exp(forward[:-1, :, None] + model.transition + (scores + backward)[1:, None, :] - total)
            np.add.at(transition, (labels[:-1], labels[1:]), 1 / len(held))
            transition -= pairs.sum(axis=0) / len(held)
        for weights, gradient, moment in zip((model.emission, model.transition), (emission, transition), moments):
            moment += gradient**2
            weights += rate * gradient / (np.sqrt(moment) + 1e-8)
    return model


@lru_cache(maxsize=1)
def standard_model() -> ChainField:
    """The field trained on the labelled pages of this package."""
    return train([page_blocks(page) for page in labelled_pages()])


def article_text(html: Column, model: ChainField) -> Column:
    """Text of the blocks that ``model`` puts in the article, one line each."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        texts = []
        for page in pages:
            blocks = page_blocks(page.as_py())
            texts.append("\n".join(b.text for b, main in zip(blocks, model.decode(blocks)) if main))
        return pa.array(texts, pa.string())

    return extracted(html)


def extract_articles(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html) with its main text and its length.

    A page that is NULL, empty or without an article has an empty text. Repeated rows each get
    their own row.
    """
    text = article_text(F.col("html"), standard_model())
    return pages.select("page_id", "url", text.alias("text")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
