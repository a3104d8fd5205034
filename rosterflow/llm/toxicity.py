"""Toxicity of texts from their nearest labelled examples, found by exact TF-IDF cosine.

A bounded sample of labelled texts serves as examples. The terms are whole words and beginnings
of words that stand clearly more often in toxic examples than in others, and one further term
for the length of a text, so that one unlucky word in a long text makes it little like a toxic
one. Document frequencies come from all texts. The examples lie in an inverted index cut into
blocks; a text looks into blocks by their best possible similarity and stops once no block left
can hold a nearer example. The neighbours vote, nearer ones more, and a logistic curve fitted on
the examples themselves turns the share of toxic votes into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.common import bounded_broadcast, stage_table, temporary_tables

# Labelled texts of each class that serve as examples, about.
EXAMPLES_PER_CLASS = 2000
# Terms of the index at most, the least chi-square of a term, and the examples that must hold it.
MAX_TERMS, MIN_CHI_SQUARE, MIN_EXAMPLES = 4096, 20.0, 5
NEIGHBOURS = 15
BLOCK = 128
# Beginnings of words that are terms of their own, by length.
BEGINNINGS = (4, 5)
LENGTH_WEIGHT = 0.5
EVIDENCE = 3
_ROUNDING = 1e-9

_find_words = re.compile(r"[^\W\d_]+").finditer


def count_words(text: str | None) -> Counter[str]:
    """Lower-cased words of ``text``, each closed by a space to tell it from a beginning."""
    return Counter(map(re.Match.group, _find_words((text or "").lower())))


def terms_of(word: str) -> list[str]:
    """The word as a whole, and its beginnings."""
    return [word + " ", *[word[:n] for n in BEGINNINGS if len(word) > n]]


class Vectorizer:
    """Turns texts into unit vectors over ``terms``; position 0 stands for the text's length."""

    def __init__(self, terms: list[str], idf: np.ndarray | None = None):
        self.terms = {term: i for i, term in enumerate(terms, 1)}
        self.idf = np.ones(len(terms) + 1) if idf is None else idf

    def frequencies(self, text: str | None) -> dict[int, int]:
        words = count_words(text)
        found, get = {0: max(1, words.total())}, self.terms.get
        for word, n in words.items():
            for term in terms_of(word):
                at = get(term)
                if at:
                    found[at] = found.get(at, 0) + n
        return found

    def vector(self, frequencies: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of a text, of length one."""
        order = np.array(sorted(frequencies))
        weights = np.sqrt([frequencies[t] for t in order.tolist()]) * self.idf[order]
        weights[0] *= LENGTH_WEIGHT
        return order, weights / np.linalg.norm(weights)


class ExampleIndex:
    """Inverted index over unit vectors, in blocks with the highest weight of every term."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        # Examples with the same main term lie together, so that few blocks are worth a look.
        main = [int(terms[1 + weights[1:].argmax()]) if len(terms) > 1 else 0 for terms, weights in vectors]
        self.order = np.argsort(main, kind="stable")
        self.n, self.n_terms = len(vectors), n_terms
        place = np.repeat(np.arange(self.n), [len(vectors[i][0]) for i in self.order])
        terms, weights = (np.concatenate([vectors[i][k] for i in self.order]) for k in (0, 1))
        keys = place // BLOCK * n_terms + terms
        order = np.argsort(keys, kind="stable")
        self.places, self.weights = place[order] % BLOCK, weights[order]
        n_blocks = -(-self.n // BLOCK)
        self.starts = np.searchsorted(keys[order], np.arange(n_blocks * n_terms + 1))
        self.most = np.zeros((n_terms, n_blocks))
        np.maximum.at(self.most, (terms, place // BLOCK), weights)

    def _similarities(self, block: int, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        first = self.starts[block * self.n_terms + terms]
        sizes = self.starts[block * self.n_terms + terms + 1] - first
        at = np.repeat(first - (sizes.cumsum() - sizes), sizes) + np.arange(sizes.sum())
        size = min(BLOCK, self.n - block * BLOCK)
        return np.bincount(self.places[at], self.weights[at] * np.repeat(weights, sizes), size)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples most similar to a vector, and their similarities; ties by index order."""
        bounds = weights @ self.most[terms]
        places, best = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable").tolist():
            if len(best) == k and bounds[block] < best[-1] - _ROUNDING:
                break
            found = self._similarities(block, terms, weights).round(12)
            places = np.concatenate((places, block * BLOCK + np.arange(len(found))))
            best = np.concatenate((best, found))
            order = np.lexsort((places, -best))[:k]
            places, best = places[order], best[order]
        return self.order[places], best


def toxic_share(toxic: np.ndarray, similarities: np.ndarray) -> float:
    """Share of the toxic votes; a vote counts by the inverse of its distance."""
    votes = 1 / (0.05 + np.sqrt(np.maximum(0, 2 - 2 * similarities)))
    return float(votes @ toxic / votes.sum())


def fit_curve(shares: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from vote shares to labels, by Newton's method.

    A weak pull towards the plain share keeps the curve finite for labels that it can separate.
    """
    x = np.column_stack((_log_odds(shares), np.ones(len(shares))))
    weights, start = weights / weights.mean(), np.array([1.0, 0.0])
    curve = start.copy()
    for _ in range(30):
        chances = 1 / (1 + np.exp(-x @ curve))
        gradient = x.T @ (weights * (chances - labels)) + curve - start
        curve -= np.linalg.solve((x.T * (weights * chances * (1 - chances))) @ x + np.eye(2), gradient)
    return float(curve[0]), float(curve[1])


def _log_odds(shares: np.ndarray | float) -> np.ndarray | float:
    clipped = np.clip(shares, 0.01, 0.99)
    return np.log(clipped / (1 - clipped))


@dataclass(frozen=True)
class ToxicityModel:
    vectorizer: Vectorizer
    index: ExampleIndex | None
    doc_ids: list[int | None]
    toxic: np.ndarray
    curve: tuple[float, float]

    def score(self, frequencies: dict[int, int]) -> tuple[float, list[dict]]:
        """Probability that a text is toxic, and the nearest examples."""
        if self.index is None:
            return 0.0, []
        near, similarities = self.index.nearest(*self.vectorizer.vector(frequencies))
        slope, offset = self.curve
        chance = 1 / (1 + np.exp(-slope * _log_odds(toxic_share(self.toxic[near], similarities)) - offset))
        return float(chance), [{"doc_id": self.doc_ids[i], "toxic": int(self.toxic[i]), "similarity": s}
                               for i, s in zip(near[:EVIDENCE].tolist(), similarities.tolist())]


def choose_terms(examples: DataFrame) -> list[str]:
    """Terms that mark the toxic among ``examples`` (text, toxic), by chi-square."""

    @F.arrow_udf("array<string>")
    def distinct(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({term for word in count_words(t.as_py()) for term in terms_of(word)}) for t in texts], pa.list_(pa.string()))

    totals = examples.agg(F.count("*").alias("n"), F.sum("toxic").alias("n_toxic"))
    terms = examples.select("toxic", F.explode(distinct("text")).alias("term")).groupBy("term").agg(
        F.count("*").alias("held"), F.sum("toxic").alias("hits"))
    excess = F.expr("hits * n - held * n_toxic").cast("double")
    spread = F.expr("double(held) * (n - held) * n_toxic * (n - n_toxic)")
    marked = terms.where(F.col("held") >= MIN_EXAMPLES).crossJoin(F.broadcast(totals)).where((excess > 0) & (spread > 0))
    marked = marked.withColumn("chi_square", F.col("n") * excess * excess / spread).where(F.col("chi_square") > MIN_CHI_SQUARE)
    return [r["term"] for r in marked.orderBy(F.desc("chi_square"), "term").limit(MAX_TERMS).collect()]


def inverse_frequencies(docs: DataFrame, terms: list[str]) -> np.ndarray:
    """Inverse document frequency of every term over all ``docs`` (text)."""
    vectorizer = Vectorizer(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                held[list(vectorizer.frequencies(text.as_py()))] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held)], ["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(terms) + 1, np.int64)
    held[rows.column("term").to_numpy()] = rows.column("n").to_numpy()
    # Every text has the term of its length, at position 0.
    return np.log((1 + held[0]) / (1 + held)) + 1


@temporary_tables()
def train(docs: DataFrame, labels: DataFrame, examples_per_class: int = EXAMPLES_PER_CLASS) -> ToxicityModel:
    """Choose examples among ``docs`` (doc_id, text) by ``labels`` (doc_id, toxic), and index them."""
    labels = labels.select("doc_id", F.col("toxic").cast("int")).where("toxic in (0, 1) and doc_id is not null").distinct()
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    rate = F.coalesce(*[F.when(F.col("toxic") == label, F.lit(min(1.0, examples_per_class / n))) for label, n in counts.items()], F.lit(0.0))
    chosen = labels.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 11) < rate * 2.0**53)
    # A text counts once however many copies it has.
    examples = stage_table(docs.select("doc_id", "text").join(bounded_broadcast(chosen), "doc_id").groupBy("text", "toxic").agg(
        F.min("doc_id").alias("doc_id")), "examples")
    terms = choose_terms(examples)
    vectorizer = Vectorizer(terms, inverse_frequencies(docs, terms))

    @F.arrow_udf("array<struct<term: int, n: long>>")
    def frequencies(texts: pa.Array) -> pa.Array:
        rows = [[{"term": t, "n": n} for t, n in vectorizer.frequencies(text.as_py()).items()] for text in texts]
        return pa.array(rows, pa.list_(pa.struct({"term": pa.int32(), "n": pa.int64()})))

    rows = examples.select("doc_id", "toxic", frequencies("text").alias("f")).orderBy("doc_id", "toxic").collect()
    if not rows:
        return ToxicityModel(vectorizer, None, [], np.empty(0), (1.0, 0.0))
    vectors = [vectorizer.vector(dict(map(tuple, r["f"]))) for r in rows]
    toxic = np.array([r["toxic"] for r in rows], float)
    index = ExampleIndex(vectors, len(terms) + 1)
    # Each example is scored by the others, and counts for the labelled texts that it stands for.
    shares = np.full(len(rows), toxic.mean())
    for i, vector in enumerate(vectors):
        near, similarities = index.nearest(*vector, NEIGHBOURS + 1)
        if (near != i).any():
            others = np.flatnonzero(near != i)[:NEIGHBOURS]
            shares[i] = toxic_share(toxic[near[others]], similarities[others])
    weights = np.array([counts[int(t)] / (toxic == t).sum() for t in toxic])
    return ToxicityModel(vectorizer, index, [r["doc_id"] for r in rows], toxic, fit_curve(shares, toxic, weights))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of the score of a text, and its evidence."""
    kind = pa.list_(pa.struct({"doc_id": pa.int64(), "toxic": pa.int32(), "similarity": pa.float64()}))

    @F.arrow_udf("score double, evidence array<struct<doc_id: long, toxic: int, similarity: double>>")
    def scored(texts: pa.Array) -> pa.Array:
        # Most texts have no term of the index, and many of these the same result.
        plain = model.score({0: 1})
        rows = []
        for text in texts:
            frequencies = model.vectorizer.frequencies(text.as_py())
            rows.append(model.score(frequencies) if len(frequencies) > 1 else plain)
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.float64()), pa.array([r[1] for r in rows], kind)],
                                          ["score", "evidence"])

    return scored(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): how likely it is toxic, and why.

    ``labels`` has doc_id and toxic (0 or 1; others are ignored). Labels of rows where ``held_out``,
    an expression over doc_id, is true are never learned from. ``predicted`` is 1 from a score
    of 0.5; ``evidence`` names the nearest examples. NULL and empty texts score like texts without
    any marked word; without labels every score is 0.
    """
    model = train(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("t")).select(
        "doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.evidence")
