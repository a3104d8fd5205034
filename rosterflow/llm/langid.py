"""Language identification: sparse multinomial logistic regression on character n-grams.

Features are TF-IDF weights of hashed character 1- to 3-grams of the lower-cased letters of
a text. Document frequencies come from every training document. The weights are learned with
follow-the-regularised-leader and elastic-net penalties on a bounded sample per language, and
the probabilities are calibrated with one temperature fitted on sample rows that the weights
did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BITS = 16
MAX_ORDER = 3
# Different labelled texts per language that the weights are fitted on, about.
SAMPLE_PER_LANGUAGE = 600
_SLICE = 1 << 20
_TF_SCALE = 30.0
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_ids(text: str | None) -> Iterator[np.ndarray]:
    """Hashed n-grams of ``text``, in slices of bounded size; nothing without letters."""
    text = (text or "").lower()
    for at in range(0, len(text), _SLICE):
        codes = np.frombuffer(text[at:at + _SLICE].encode("utf-32-le", "replace"), np.uint32)
        letter = _letters()[codes]
        if not letter.any():
            continue
        codes = np.where(letter, codes, np.uint32(32))
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        codes = np.concatenate(([32], codes[keep], [32])).astype(np.uint32)
        hashed = np.zeros(len(codes), np.uint32)
        for order in range(MAX_ORDER):
            if len(codes) <= order:
                break
            hashed = hashed[:len(codes) - order] + codes[order:] * _MULTIPLIERS[order]
            mixed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            yield (mixed >> np.uint32(32 - BITS)).astype(np.int64)


def _sparse(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    parts = list(gram_ids(text))
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.float32)
    ids, counts = np.unique(np.concatenate(parts), return_counts=True)
    return ids, (counts * (_TF_SCALE / counts.sum())).astype(np.float32)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Number of ``docs`` holding each n-gram, and the number of docs, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, bool)
        n = 0
        for batch in batches:
            for value in batch.column(0):
                seen[:] = False
                for ids in gram_ids(value.as_py()):
                    seen[ids] = True
                total += seen
                n += 1
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(ids, -1), pa.int64()), pa.array(np.append(total[ids], n), pa.int64())], ["gram", "n"])

    rows = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    grams, counts = (rows.column(c).to_numpy() for c in ("gram", "n"))
    frequencies = np.zeros(1 << BITS, np.int64)
    frequencies[grams[grams >= 0]] = counts[grams >= 0]
    return frequencies, int(counts[grams < 0].sum())


class FollowTheLeader:
    """Multinomial logistic regression by FTRL-proximal with L1 and L2 penalties."""

    def __init__(self, features: int, classes: int, alpha: float = 0.5, beta: float = 1.0,
                 l1: float = 0.02, l2: float = 0.01):
        self.z = np.zeros((features, classes))
        self.n = np.zeros((features, classes))
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, ids: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[ids]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(self.n[ids])) / self.alpha + self.l2)

    def learn(self, ids: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(ids)
        error = softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        squares = self.n[ids]
        grown = squares + gradient**2
        self.z[ids] += gradient - (np.sqrt(grown) - np.sqrt(squares)) / self.alpha * weights
        self.n[ids] = grown


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss, by a search over a fine grid."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 20, 121)
    losses = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; (``und``, 0.0) for a text without letters."""
        total, n = np.zeros(max(1, len(self.languages))), 0
        for ids in gram_ids(text):
            total += self.weights.take(ids, axis=0).sum(axis=0)
            n += len(ids)
        if not n or not self.languages:
            return UNDETERMINED, 0.0
        chances = softmax(total * (_TF_SCALE / n) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def train(docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE, epochs: int = 3) -> LanguageModel:
    """Fit a model to ``docs`` (text, lang); rows without a language are ignored.

    The sample takes each language at one rate, chosen from its number of different texts, by
    a hash of the text, so that it is the same on every run. Copies of a text count once: a
    text that fills much of the table adds one row to the sample.
    """
    labelled = docs.select("text", "lang").where("lang is not null and text is not null")
    texts = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n"))
    counts = {r["lang"]: r["n"] for r in texts.collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 1), np.float32), 1.0)
    frequencies, n_docs = document_frequencies(labelled)
    idf = np.log((1 + n_docs) / (1 + frequencies)) + 1

    rates = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample_per_language / counts[lang]))])
    chosen = F.shiftrightunsigned(F.xxhash64("text"), 11) < rates[F.col("lang")] * 2.0**53

    @F.arrow_udf("struct<ids: array<int>, values: array<float>>")
    def features(texts: pa.Array) -> pa.Array:
        rows = [_sparse(value.as_py()) for value in texts]
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.list_(pa.int32())), pa.array([r[1] for r in rows], pa.list_(pa.float32()))],
            ["ids", "values"])

    sample = labelled.where(chosen).dropDuplicates().select("lang", features("text").alias("x"), F.xxhash64("text", F.lit(1)).alias("at"))
    table = sample.toArrow().sort_by("at")
    struct = table.column("x").combine_chunks()
    labels = [languages.index(lang) for lang in table.column("lang").to_pylist()]
    rows = []
    for x, label in zip(struct, labels):
        ids = x["ids"].values.to_numpy()
        if len(ids):
            rows.append((ids, x["values"].values.to_numpy() * idf[ids], label))
    held, rest = rows[::5], [r for i, r in enumerate(rows) if i % 5] or rows
    learner = FollowTheLeader(1 << BITS, len(languages))
    for _ in range(epochs):
        for ids, values, label in rest:
            learner.learn(ids, values, label)
    weights = learner.weights()
    logits = np.array([values @ weights[ids] for ids, values, _ in held]).reshape(-1, len(languages))
    temperature = fit_temperature(logits, np.array([label for *_, label in held], int))
    return LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), temperature)


def predict(text: Column, model: LanguageModel) -> Column:
    """Struct of the predicted language and its calibrated probability."""

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        rows = [model.predict(value.as_py()) for value in texts]
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.float64())],
            ["lang_pred", "score"])

    return predicted(text)


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang) with its predicted language.

    Rows where ``held_out`` is true are never learned from. A text that is NULL, empty or
    without letters gets ``und`` and score 0; so does every text when no row has a language.
    Ties go to the first language by name.
    """
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", "p.*")
