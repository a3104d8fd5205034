"""Benchmark decontamination: every passage of the corpus queries a BM25 index of test items.

The index covers the test items, which are few; the corpus is only ever scanned. Passages are
overlapping windows of words, long enough for any item to lie whole in one of them. An item's
BM25 score is divided by the score it gives itself, so one threshold suits items of any
length. Block-max WAND skips items, blocks of items and whole passages whose best possible
score stays below it. Items above the threshold are verified: a passage leaks one only if it
holds enough of the word runs of its question and of its answer. Short parts have shorter runs,
and the words of a short answer only count next to the question.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.words import normalize, run_hashes

K1, B = 1.2, 0.75
MIN_SCORE = 0.55
MIN_OVERLAP = 0.5
RUN = 5
# Words after a question among which a short answer is looked for; labels may stand between.
NEAR = 16
# Blocks of items in an index, each with the highest score of every word.
BLOCKS = 64
MIN_WINDOW = 64
# Text bytes of the test items that one index holds; more items take more scans.
INDEX_BYTES = 8 << 20


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of a test item: the last sentence answers; a lone one has no answer."""
    ends = [m.end() for m in re.finditer(r"[.?!:]\s+(?=\S)", text)]
    return (text[:ends[-1]], text[ends[-1]:]) if ends else (text, "")


@dataclass(frozen=True)
class Part:
    """Distinct hashes of the runs of ``run`` words in a question or answer of ``words`` words."""

    words: int
    run: int
    hashes: np.ndarray

    @classmethod
    def of(cls, text: str, run: int) -> Part:
        words = normalize(text)
        return cls(len(words.split()), run, np.unique(run_hashes(words, run)))

    def share(self, runs: np.ndarray) -> float:
        return float(np.isin(self.hashes, runs).mean())


@dataclass(frozen=True)
class Item:
    item_id: int | None
    question: Part
    answer: Part | None

    def overlaps(self, words: bytes) -> tuple[float, float]:
        """Shares of the question and of the answer that the passage ``words`` holds."""
        question, answer = self.question, self.answer
        runs = run_hashes(words, question.run)
        hits = np.flatnonzero(np.isin(runs, question.hashes))
        if answer is None or not len(hits):
            return question.share(runs), float(answer is None)
        # The few runs of a short question must lie together.
        short = question.run < RUN
        reach = question.words + RUN if short else len(runs)
        best, asked = 0.0, np.zeros(words.count(b" ") + 1, bool)
        for first in hits if short else hits[:1]:
            inside = hits[(hits >= first) & (hits < first + reach)]
            share = question.share(runs[inside])
            best = max(best, share)
            if share >= MIN_OVERLAP:
                for k in range(question.run):
                    asked[np.minimum(inside + k, len(asked) - 1)] = True
        runs = run_hashes(words, answer.run)
        if answer.run == 1:
            places = np.arange(len(asked))
            last = np.maximum.accumulate(np.where(asked, places, -len(asked) - NEAR))
            runs = runs[~asked & (places - last <= NEAR)]
        return best, answer.share(runs)


class ItemIndex:
    """Inverted index with block maxima over test items given as (item_id, text)."""

    def __init__(self, items: list[tuple[int | None, str]]):
        words = [normalize(text).split() for _, text in items]
        keep = [i for i, w in enumerate(words) if w]
        self.items = [self._item(*items[i]) for i in keep]
        words = [words[i] for i in keep]
        self.window = max([MIN_WINDOW, *map(len, words)])
        mean = sum(map(len, words)) / max(1, len(words))
        seen = Counter(w for ws in words for w in set(ws))
        postings: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        for i, ws in enumerate(words):
            impacts = {}
            for word, n in Counter(ws).items():
                idf = math.log(1 + (len(words) - seen[word] + 0.5) / (seen[word] + 0.5))
                impacts[word] = idf * n * (K1 + 1) / (n + K1 * (1 - B + B * len(ws) / mean))
            own = sum(impacts.values())
            for word, impact in impacts.items():
                postings[word].append((i, impact / own))
        self.terms = {word: t for t, word in enumerate(postings)}
        self.postings = list(postings.values())
        self.block_items = -(-len(words) // BLOCKS) or 1
        # Highest score of each word by block; the last row is for words of no item.
        self.block_most = np.zeros((len(self.postings) + 1, BLOCKS), np.float32)
        for t, posting in enumerate(self.postings):
            for i, score in posting:
                block = i // self.block_items
                self.block_most[t, block] = max(score, self.block_most[t, block])
        self.most = self.block_most.max(axis=1).tolist()

    @staticmethod
    def _item(item_id: int | None, text: str) -> Item:
        question, answer = split_item(text)
        n, m = (len(normalize(part).split()) for part in (question, answer))
        if not n or not m:
            return Item(item_id, Part.of(text, min(RUN, n + m)), None)
        # One changed word spoils at most half of the runs.
        return Item(item_id, Part.of(question, min(RUN, n, max(2, (n + 1) // 3))), Part.of(answer, min(RUN, max(1, (m + 1) // 3))))

    def search(self, terms: list[int], least: float = MIN_SCORE) -> list[tuple[int, float]]:
        """Items scoring at least ``least`` for a passage of distinct ``terms``, by WAND."""
        found = []
        cursors = [[self.postings[t][0][0], 0, t] for t in terms]
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for k, (item, _, t) in enumerate(cursors):
                bound += self.most[t]
                if bound >= least:
                    pivot = item
                    break
            if pivot is None:
                break
            while k + 1 < len(cursors) and cursors[k + 1][0] == pivot:
                k += 1
            block = pivot // self.block_items
            if self.block_most[[t for _, _, t in cursors[:k + 1]], block].sum() < least:
                # No item up to the end of the block, or to the next cursor, can reach the score.
                target = (block + 1) * self.block_items
                if k + 1 < len(cursors):
                    target = min(target, cursors[k + 1][0])
            elif cursors[0][0] == pivot:
                score = sum(self.postings[t][at][1] for _, at, t in cursors[:k + 1])
                if score >= least:
                    found.append((pivot, score))
                target = pivot + 1
            else:
                target = pivot
            for cursor in cursors[:k + 1]:
                postings = self.postings[cursor[2]]
                while cursor[1] < len(postings) and postings[cursor[1]][0] < target:
                    cursor[1] += 1
                cursor[0] = postings[cursor[1]][0] if cursor[1] < len(postings) else -1
            cursors = [c for c in cursors if c[0] >= 0]
        return found

    def leaks(self, text: str | None) -> list[tuple[int | None, float, float, float]]:
        """(item_id, score, question overlap, answer overlap) of items that ``text`` holds."""
        words = normalize(text).split()
        if not words or not self.items:
            return []
        none = len(self.postings)
        get = self.terms.get
        terms = np.fromiter((get(w, none) for w in words), np.int64, len(words))
        found: dict[int | None, tuple[float, float, float]] = {}
        for start in range(0, max(1, len(words) - self.window), self.window):
            end = start + 2 * self.window
            distinct = np.unique(terms[start:end])
            if self.block_most[distinct].sum(axis=0).max() < MIN_SCORE:
                continue
            hits = self.search(distinct[distinct < none].tolist())
            if not hits:
                continue
            passage = b" ".join(words[start:end])
            for i, score in hits:
                item = self.items[i]
                question, answer = item.overlaps(passage)
                if min(question, answer) >= MIN_OVERLAP:
                    found[item.item_id] = max(found.get(item.item_id, (0.0,)), (score, question, answer))
        return sorted(((i, *f) for i, f in found.items()), key=lambda leak: (leak[0] is not None, leak))


_LEAKS = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


def leaked_items(text: Column, index: ItemIndex) -> Column:
    """Array of the test items that ``text`` leaks; empty for clean, empty and NULL texts."""

    @F.arrow_udf(_LEAKS)
    def found(texts: pa.Array) -> pa.Array:
        names = ("item_id", "score", "question_overlap", "answer_overlap")
        kind = pa.list_(pa.struct({n: pa.float64() if i else pa.int64() for i, n in enumerate(names)}))
        return pa.array([[dict(zip(names, leak)) for leak in index.leaks(t.as_py())] for t in texts], kind)

    return found(text)


def item_indexes(items: DataFrame) -> list[ItemIndex]:
    """Indexes over all ``items`` (item_id, text), each of a bounded size."""
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // INDEX_BYTES + 1
    return [ItemIndex([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == p).collect()])
            for p in range(parts)]


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) and test item that it leaks.

    Clean, empty and NULL texts have no row; repeated documents each have theirs. Items without
    an id count as one item, whose id is NULL. Without items the result is empty.
    """
    found = F.concat(*[leaked_items(F.col("text"), index) for index in item_indexes(items)])
    return docs.select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")


def remove_leaking(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that leak a test item."""
    for index in item_indexes(items):
        docs = docs.where(F.size(leaked_items(F.col("text"), index)) == 0)
    return docs
