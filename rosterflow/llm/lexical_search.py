"""Ranked lexical search without a document index: one automaton scans the texts for all items.

The terms of the items, each guarded by a space on both sides, form an Aho-Corasick automaton
that every task gets. A first scan counts documents, terms and the documents holding each term;
a second counts the terms of a text again, adds up the scores of all items at once, and keeps
the best documents of each item. Nothing is stored per document between the scans.

Scores are integers, so they don't depend on the order of additions. With N documents that hold
``L`` terms in all, a term held by df of them weighs floor(1000 * ln((2N + 2) / (2df + 1))); a
document of n terms that has it tf times adds weight * (10^9 tf div (1000 tf + 8m)) to an item,
for every time the item names it, where m = 25 + (75 n N) div L.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP = 10
# Text bytes of the items that one automaton holds; more items take more scans.
ITEM_BYTES = 4 << 20
# Candidates that a task collects before it drops all but the best of each item.
CANDIDATES = 200_000
# Groups in which the best documents of a task are ranked before they meet for an item.
SPREAD = 64
_NO_ID = -(1 << 63)

# ASCII bytes that are neither letters nor digits separate terms; A to Z become lower case.
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def fold(text: str | None) -> bytes:
    """UTF-8 of ``text`` in lower-case ASCII, with spaces for separators and at both ends."""
    return b" %b " % (text or "").encode("utf-8", "replace").translate(_FOLDED)


def count_terms(folded: bytes) -> int:
    """Number of terms in a folded text."""
    gaps = np.frombuffer(folded, np.uint8) == 32
    return int(np.count_nonzero(gaps[:-1] & ~gaps[1:]))


class TermAutomaton:
    """Finds the terms of ``items`` in folded texts and knows which items name them."""

    def __init__(self, items: list[str]):
        terms: dict[bytes, int] = {}
        named = [Counter(terms.setdefault(term, len(terms)) for term in fold(text).split()) for text in items]
        self.n_items, self.n_terms = len(items), len(terms)
        self.automaton = ahocorasick.Automaton()
        for term, number in terms.items():
            self.automaton.add_word(f" {term.decode('latin-1')} ", number)
        self.automaton.make_automaton()
        # Items that name each term, and how often, ordered by term.
        triples = np.array([(t, i, n) for i, counts in enumerate(named) for t, n in counts.items()], np.int64).reshape(-1, 3)
        triples = triples[np.argsort(triples[:, 0], kind="stable")]
        self.items, self.times = triples[:, 1].copy(), triples[:, 2].copy()
        self.starts = np.searchsorted(triples[:, 0], np.arange(self.n_terms + 1))

    def frequencies(self, folded: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Terms of the items in a folded text, and how often it has each."""
        if not self.n_terms:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        # One character per byte, so that any text matches byte by byte.
        found = Counter(map(itemgetter(1), self.automaton.iter(folded.decode("latin-1"))))
        return np.fromiter(found.keys(), np.int64, len(found)), np.fromiter(found.values(), np.int64, len(found))

    def scores(self, terms: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """Score of every item, from the gain of each term that the text has."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        places = np.repeat(self.starts[terms] - (sizes.cumsum() - sizes), sizes) + np.arange(sizes.sum())
        scores = np.zeros(self.n_items, np.int64)
        np.add.at(scores, self.items[places], self.times[places] * np.repeat(gains, sizes))
        return scores


@lru_cache(maxsize=1)
def _automaton(items: tuple[str, ...]) -> TermAutomaton:
    return TermAutomaton(list(items))


def term_statistics(docs: DataFrame, items: Broadcast) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each term of the items."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(items.value)
        holding, n_docs, n_terms = np.zeros(automaton.n_terms, np.int64), 0, 0
        for batch in batches:
            for text in batch.column(0):
                folded = fold(text.as_py())
                n = count_terms(folded)
                if n:
                    n_docs, n_terms = n_docs + 1, n_terms + n
                    holding[automaton.frequencies(folded)[0]] += 1
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(([-2, -1], held))),
                                          pa.array(np.concatenate(([n_docs, n_terms], holding[held])))], ["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = dict(zip(rows.column("term").to_pylist(), rows.column("n").to_pylist()))
    holding = np.array([counts.get(t, 0) for t in range(_automaton(items.value).n_terms)], np.int64)
    return counts.get(-2, 0), counts.get(-1, 0), holding


class BestDocuments:
    """The highest-scoring documents of every item among those offered."""

    def __init__(self, n_items: int, top: int):
        self.top, self.least = top, np.ones(n_items, np.int64)
        self.waiting, self.n_waiting = [], 0

    def offer(self, doc_id: int, scores: np.ndarray) -> None:
        items = np.flatnonzero(scores >= self.least)
        if len(items):
            self.waiting.append((items, scores[items], np.full(len(items), doc_id)))
            self.n_waiting += len(items)
            if self.n_waiting >= max(CANDIDATES, 4 * self.top * len(self.least)):
                self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items, scores and documents; equal scores go to the smaller document id."""
        if not self.waiting:
            return (np.empty(0, np.int64),) * 3
        items, scores, docs = (np.concatenate(column) for column in zip(*self.waiting))
        order = np.lexsort((docs, -scores, items))
        items, scores, docs = items[order], scores[order], docs[order]
        rank = np.arange(len(items)) - np.searchsorted(items, items)
        last = rank == self.top - 1
        self.least[items[last]] = scores[last]
        kept = items[rank < self.top], scores[rank < self.top], docs[rank < self.top]
        self.waiting, self.n_waiting = [kept], len(kept[0])
        return kept


def _best_of_tasks(docs: DataFrame, items: Broadcast, top: int) -> DataFrame:
    """``item`` (its place), ``doc_id`` and ``score`` of the best documents of each task."""
    n_docs, n_terms, holding = term_statistics(docs, items)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(items.value)
        found = BestDocuments(automaton.n_items, top)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                folded = fold(text.as_py())
                terms, tf = automaton.frequencies(folded)
                if len(terms):
                    length = 25 + 75 * count_terms(folded) * n_docs // n_terms
                    gains = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * length))
                    found.offer(_NO_ID if doc_id is None else doc_id, automaton.scores(terms, gains))
        places, scores, ids = found.best()
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)],
                                         ["item", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring rows of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank from 1, doc_id and score; documents that score 0 are left out, so an
    item without a term in any text, an empty or NULL item and an empty table of documents give
    no rows. Equal scores rank by ascending doc_id, NULL first. An item that is given twice is
    ranked once; different texts with one item_id are ranked apart.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").where("text is not null").distinct()
    parts = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // ITEM_BYTES + 1
    ranked = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        texts = spark.sparkContext.broadcast(tuple(rows.column("text").to_pylist()))
        names = spark.createDataFrame(rows.select(["item_id"]).append_column("item", pa.array(range(len(rows)), pa.int64())))
        best = _best_of_tasks(docs, texts, top)
        order = F.desc("score"), F.asc("doc_id")
        spread = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id", "score"), F.lit(SPREAD))).orderBy(*order)
        best = best.withColumn("rank", F.row_number().over(spread)).where(F.col("rank") <= top)
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= top)
        ranked.append(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    result = ranked[0]
    for other in ranked[1:]:
        result = result.unionByName(other)
    return result
