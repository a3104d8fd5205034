"""Lexical search, spelling variants and toxicity against plain versions. All texts are made up."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterflow.llm import lexical_search, spelling, toxicity
from tests.llm.conftest import CLASHING, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def _terms(text):
    return TERM.findall((text or "").translate(ASCII_LOWER))


def _ranked(docs, items, top):
    """All scores of all documents, worked out term by term."""
    texts = [(i, Counter(_terms(t))) for i, t in docs]
    texts = [(i, c, c.total()) for i, c in texts if c]
    n, total = len(texts), sum(size for *_, size in texts)
    held = Counter(term for _, c, _ in texts for term in c)
    rows = set()
    for item_id, text in items:
        found = []
        for doc_id, counts, size in texts:
            m = 25 + 75 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in _terms(text) if t in counts)
            if score > 0:
                found.append((-score, doc_id))
        rows |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:top], 1)}
    return rows


def _some_texts(n, words, seed):
    pick = random.Random(seed)
    return [" ".join(pick.choices(words, k=pick.randint(0, 30))) for _ in range(n)]


def test_search_equals_scoring_every_document(spark):
    words = ["Straße", "straße", "STRASSE", "a", "ab", "b", "x1", "naïve", "词", "词词", "the", "the,", "(the)", "é\tab", "end\n"]
    texts = _some_texts(150, words, 1) + ["", None, "!?", "the " * 20000] + ["ab naïve"] * 30
    docs = list(enumerate(texts))
    items = [(1, "the ab, the 词"), (2, "naïve AB"), (3, "nowhere"), (4, None), (5, "é é é end"), (6, "")]
    for parts in (1, 3):
        found = lexical_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(parts),
                                              spark.createDataFrame(items, "item_id long, text string"), top=7)
        assert {tuple(r) for r in found.collect()} == _ranked(docs, items, 7)


def test_many_items_are_searched_in_parts(spark, monkeypatch):
    docs = list(enumerate(_some_texts(60, ["one", "two", "three", "four", "five"], 2)))
    items = [(i, t) for i, t in enumerate(_some_texts(20, ["one", "two", "three", "six"], 3))]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items + items[:3], "item_id long, text string")
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 300)
    monkeypatch.setattr(lexical_search, "CANDIDATES", 10)
    assert {tuple(r) for r in lexical_search.rank_documents(*tables).collect()} == _ranked(docs, items, 10)


def test_search_of_odd_and_empty_tables(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "two words of é")], "item_id long, text string")
    assert lexical_search.rank_documents(no_documents, items).count() == 0
    assert lexical_search.rank_documents(odd_documents, items.limit(0)).count() == 0
    assert {r["doc_id"] for r in lexical_search.rank_documents(odd_documents, items).collect()} >= {5, 7}


def _near(a, b):
    """Whether one insertion, deletion or replacement turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1:] if len(a) < len(b) else a[at + 1:] == b[at + 1:]


def _variants(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(ASCII_LOWER)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_comparing_all_words(spark):
    pick = random.Random(5)
    words = ["".join(pick.choices("abÉé", k=pick.randint(4, 8))) for _ in range(250)] + ["aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa"]
    texts = [" ".join(pick.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=40)) for _ in range(120)]
    texts += [None, "", "12 !!", "Hello-hello,HELLO hullo hullo hullo", "longword" * 3000]
    texts += ["krumbel " * 3 + "krumbal " * 7 + "krumpal " * 20]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    found = {tuple(r) for r in spelling.group_variants(docs).collect()}
    assert found == _variants(texts)
    assert ("krumbel", "krumbal", "krumpal", 3, 1, 7) in found


def test_pivots_are_the_cheapest_disjoint_places():
    pick = random.Random(6)
    for _ in range(300):
        costs = {place: pick.randint(0, 9) for place in pick.sample(range(12), pick.randint(4, 8))}
        chosen = spelling.choose_pivots(costs)
        pairs = [costs[a] + costs[b] for a in costs for b in costs if b - a >= 2]
        assert chosen[1] - chosen[0] >= 2 and sum(costs[p] for p in chosen) == min(pairs)


def test_variants_of_odd_and_empty_tables(odd_documents, no_documents):
    assert spelling.group_variants(no_documents).count() == 0
    assert spelling.group_variants(odd_documents).where("root is null or n < 3").count() == 0
    with pytest.raises(ValueError):
        spelling.group_variants(no_documents, min_length=4)


def test_nearest_examples_equal_comparing_all():
    pick = np.random.default_rng(7)
    vectors = []
    for _ in range(700):
        terms = np.unique(np.append(pick.zipf(1.5, pick.integers(0, 12)) % 60, 0))
        weights = pick.integers(1, 4, len(terms)).astype(float)
        vectors.append((terms, weights / np.linalg.norm(weights)))
    index = toxicity.ExampleIndex(vectors, 60)
    dense = np.zeros((700, 60))
    for row, (terms, weights) in zip(dense, vectors):
        row[terms] = weights
    for vector, row in zip(vectors[:200], dense):
        near, similarities = index.nearest(*vector)
        cosines = dense @ row
        assert np.allclose(similarities, np.sort(cosines)[::-1][:toxicity.NEIGHBOURS])
        assert np.allclose(cosines[near], similarities) and len(set(near.tolist())) == toxicity.NEIGHBOURS


def _marked(i, toxic):
    """Made-up prose; the toxic has some made-up rude words."""
    words = prose(i, 80).split()
    for at in range(0, 60, 9) if toxic else ():
        words[at] = ("krzdolt", "krzdoofus", "pfrlump")[at % 3]
    return " ".join(words)


def test_toxic_texts_are_told_by_their_nearest_examples(spark):
    rows = [(i, _marked(i, i % 4 == 0), int(i % 4 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows + [(1000, None, None), (1001, "", None), (1002, "krzdolt " * 30000, None)], "doc_id long, text string, toxic int")
    for name in CLASHING:
        docs = docs.withColumn(name, F.lit("taken"))
    labels = docs.select("doc_id", "toxic", F.lit(1).alias("quality"))
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, labels, F.col("doc_id") % 5 == 0).collect()}
    assert len(found) == 303 and all(0 <= r["score"] <= 1 for r in found.values())
    assert all(found[i]["predicted"] == toxic and found[i]["held_out"] == (i % 5 == 0) for i, _, toxic in rows)
    assert found[1000]["predicted"] == found[1001]["predicted"] == 0
    assert {e["toxic"] for e in found[0]["evidence"]} == {1} and not {e["doc_id"] % 5 for e in found[0]["evidence"]} & {0}


def test_toxicity_without_labels_or_documents(odd_documents, no_documents):
    none = odd_documents.selectExpr("doc_id", "cast(null as int) as toxic")
    one_class = odd_documents.selectExpr("doc_id", "1 as toxic")
    held = F.lit(False)
    assert {r["score"] for r in toxicity.score_toxicity(odd_documents, none, held).collect()} == {0.0}
    assert {r["predicted"] for r in toxicity.score_toxicity(odd_documents, one_class, held).collect()} == {1}
    assert toxicity.score_toxicity(no_documents, none, held).count() == 0


def test_held_out_documents_are_scored_right(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = toxicity.score_toxicity(docs, labels, held).where("held_out").join(labels.where("toxic is not null"), "doc_id").collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in rows]) > 0.95
