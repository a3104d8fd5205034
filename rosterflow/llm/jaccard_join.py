"""Jaccard self-join of texts on five-word runs, with Bayesian pruning of candidates.

Texts with the same set of runs are copies and form one class from the start. Classes that
share a band of MinHash values are candidates. Their signatures are compared a few values at a
time, and a pair is dropped as soon as the probability that it reaches the threshold, given the
matches so far, falls below a tolerance. What is left falls into small connected groups, inside
which every pair is verified on the exact sets.

Pairs are compared where they meet and only counted, never written as rows. A band that many
classes share, or a large group, is cut into blocks, and each pair of blocks is a task's work.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.words import mix, normalize, run_hashes
from rosterflow.operators.common import bounded_broadcast, stage_table

RUN = 5
THRESHOLD = 0.8
# With 24 bands of 4 values, a pair at the threshold shares no band once in 300,000 times.
BANDS, ROWS = 24, 4
VALUES = BANDS * ROWS
STEP = 16
TOLERANCE = 1e-4
# Classes, and run hashes, that one side of a block pair holds, about.
BLOCK_CLASSES = 1024
BLOCK_RUNS = 500_000

_FACTORS = mix(np.arange(1, 2 * VALUES + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, VALUES)
_FACTORS[0] |= 1


def min_hashes(runs: np.ndarray) -> np.ndarray:
    """VALUES MinHash values of a non-empty set of run hashes."""
    least = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    short = runs.astype(np.uint32)[:, None]
    for at in range(0, len(short), 2048):
        np.minimum(least, (short[at:at + 2048] * _FACTORS[0] + _FACTORS[1]).min(axis=0), out=least)
    return least


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """For 16, 32, ... compared values: matches below which a pair is dropped.

    From a uniform prior, the chance that the similarity reaches the threshold after m matches
    in n values is that of at most m successes in n + 1 trials at the threshold.
    """
    limits = []
    for n in range(STEP, VALUES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        limits.append(m)
    return limits


class Forest:
    """Union-find over 0..n-1 that keeps the smallest member as root."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, others: np.ndarray) -> None:
        for j in others.tolist():
            a, b = self.root(i), self.root(j)
            self.parent[max(a, b)] = min(a, b)


def _later(i: int, sides: np.ndarray | None, n: int) -> np.ndarray:
    """Partners of row ``i`` after it: all, or only those of the other block."""
    later = np.arange(i + 1, n)
    return later if sides is None else later[sides[later] != sides[i]]


def _sides(table: pa.Table) -> np.ndarray | None:
    mixed = table.column("low")[0].as_py() != table.column("high")[0].as_py()
    return table.column("block").to_numpy() if mixed else None


def _likely_links(table: pa.Table) -> pa.Table:
    """Links between the classes of one block pair of a band that survive the pruning."""
    keys = table.column("key").to_pylist()
    values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(len(keys), VALUES)
    sides, limits, forest = _sides(table), least_matches(), Forest(len(keys))
    for i in range(len(keys) - 1):
        left = _later(i, sides, len(keys))
        matches = np.zeros(len(left), np.int64)
        for step, least in enumerate(limits):
            part = slice(step * STEP, (step + 1) * STEP)
            matches += (values[left, part] == values[i, part]).sum(axis=1)
            left, matches = left[matches >= least], matches[matches >= least]
            if not len(left):
                break
        forest.join(i, left)
    roots = [forest.root(i) for i in range(len(keys))]
    links = [(keys[i], keys[r]) for i, r in enumerate(roots) if i != r]
    return pa.table({"a": pa.array([x[0] for x in links], pa.binary()), "b": pa.array([x[1] for x in links], pa.binary())})


def _exact_links(table: pa.Table) -> pa.Table:
    """Per class of one block pair: documents of other classes at the threshold, and a root."""
    keys, copies = table.column("key").to_pylist(), table.column("copies").to_numpy()
    sets = [np.frombuffer(r, np.uint64) for r in table.column("runs").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    _, members = np.unique(np.concatenate(sets), return_inverse=True)
    starts = sizes.cumsum() - sizes
    sides, forest, linked = _sides(table), Forest(len(keys)), np.zeros(len(keys), np.int64)
    held = np.zeros(int(members.max()) + 1, np.int32)
    for i in range(len(keys) - 1):
        own = members[starts[i]:starts[i] + sizes[i]]
        held[own] = 1
        common = np.add.reduceat(held[members[starts[i + 1]:]], starts[i + 1:] - starts[i + 1])
        held[own] = 0
        similar = i + 1 + np.flatnonzero(common >= THRESHOLD * (sizes[i] + sizes[i + 1:] - common) - 1e-9)
        if sides is not None:
            similar = similar[sides[similar] != sides[i]]
        linked[i] += copies[similar].sum()
        linked[similar] += copies[i]
        forest.join(i, similar)
    return pa.table({"a": pa.array(keys, pa.binary()), "b": pa.array([keys[forest.root(i)] for i in range(len(keys))], pa.binary()),
                     "linked": linked})


def _in_blocks(rows: DataFrame, group: str, blocks: str) -> DataFrame:
    """``rows`` once for each block that their own block of ``group`` is compared with."""
    return (
        rows.withColumn("block", F.pmod(F.xxhash64("key"), F.expr(blocks)))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(blocks) - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .drop("other").repartition(group, "low", "high")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``key`` and ``label``, the least key of its component, for every key in ``links`` (a, b)."""
    both = stage_table(links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a"))).distinct(), "links")
    labels = stage_table(both.groupBy(F.col("a").alias("key")).agg(F.min("b").alias("near"))
                         .select("key", F.least("key", "near").alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("key", "b"), "b").groupBy(F.col("a").alias("key")).agg(F.min("label").alias("near"))
        next_labels = labels.join(near, "key").select("key", F.least("label", "near").alias("next"), "label")
        # Jump to the label's own label, so that long chains shrink by half each time.
        jumps = labels.select(F.col("key").alias("next"), F.col("label").alias("jump"))
        stepped = stage_table(next_labels.join(jumps, "next").select(
            "key", F.least("next", "jump").alias("label"), (F.least("next", "jump") != F.col("label")).alias("moved")), "labels")
        labels = stepped.select("key", "label")
        if stepped.where("moved").isEmpty():
            return labels


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            runs = np.unique(run_hashes(normalize(text.as_py()), RUN))
            if not len(runs):
                rows.append((None, None, None, 0))
                continue
            values = min_hashes(runs)
            bands = mix(values.astype(np.uint64).reshape(BANDS, ROWS) @ _FACTORS[0, :ROWS].astype(np.uint64)
                        + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            rows.append((hashlib.blake2b(runs.tobytes(), digest_size=16).digest(), bands.view(np.int64),
                         (values >> np.uint32(16)).astype(np.uint16).tobytes(), len(runs)))
        key, bands, signature, runs = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(key, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(signature, pa.binary()), pa.array(runs, pa.int64())],
            ["doc_id", "text_hash", "key", "bands", "signature", "n_runs"])


def _run_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.unique(run_hashes(normalize(t.as_py()), RUN)).tobytes() for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sets, pa.binary())], ["key", "runs"])


def join_similar(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the class it belongs to and its links.

    ``n_links`` counts the other documents at a Jaccard similarity of 0.8 or more, copies
    included. ``class_id`` is the least doc_id among all documents that chains of links reach.
    A text without words, NULL or empty, is linked to nothing and its own class. A text of
    fewer than five words has one run, itself. Repeated rows are copies of each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stage_table(docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _signatures, "doc_id long, text_hash long, key binary, bands array<long>, signature binary, n_runs long"), "signatures")
    classes = stage_table(signed.where("key is not null").groupBy("key").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_hash")).alias("first"),
        F.first("bands").alias("bands"), F.first("signature").alias("signature"), F.first("n_runs").alias("n_runs")), "classes")

    # Bands with the same members are compared once.
    banded = classes.select("key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(
        F.count("*").alias("n"), F.min("key").alias("least"), F.bit_xor(F.xxhash64("key")).alias("members")).where("n > 1")
    shared = shared.groupBy("n", "least", "members").agg(F.min("band").alias("band")).select("band", "n")
    members = banded.join(shared, "band").join(classes.select("key", "signature"), "key")
    likely = _in_blocks(members, "band", f"(n - 1) div {BLOCK_CLASSES} + 1").groupBy("band", "low", "high").applyInArrow(
        _likely_links, "a binary, b binary")
    groups = connected_components(likely)

    # The exact sets of the classes in a group, from one document of each.
    sizes = groups.join(classes.select("key", "copies", "first", "n_runs"), "key")
    totals = sizes.groupBy("label").agg(F.sum("n_runs").alias("total"))
    sizes = stage_table(sizes.join(totals, "label").select("key", "label", "copies", "total", "first.*"), "groups")
    wanted = bounded_broadcast(sizes.select("key", "text_hash", F.col("doc_id").alias("first_id")))
    texts = docs.withColumn("text_hash", F.xxhash64("text")).join(wanted, "text_hash").where("doc_id <=> first_id")
    sets = texts.select("key", "text").mapInArrow(_run_sets, "key binary, runs binary").dropDuplicates(["key"])
    exact = _in_blocks(sets.join(sizes.select("key", "label", "copies", "total"), "key"), "label",
                       f"(total - 1) div {BLOCK_RUNS} + 1")
    exact = stage_table(exact.groupBy("label", "low", "high").applyInArrow(_exact_links, "a binary, b binary, linked long"), "exact-links")
    labels = connected_components(exact.where("a != b").select("a", "b"))
    linked = exact.groupBy(F.col("a").alias("key")).agg(F.sum("linked").alias("linked"))

    notable = classes.select("key", "copies", F.col("first.doc_id").alias("first_id")).join(labels, "key", "left").join(
        linked, "key", "left").withColumn("label", F.coalesce("label", "key")).where("copies > 1 or linked > 0")
    least = notable.groupBy("label").agg(F.min("first_id").alias("class_id"))
    notable = stage_table(notable.join(least, "label").select(
        "key", "class_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "similar")
    return signed.select("doc_id", "key").join(bounded_broadcast(notable), "key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, the first, of each class of similar ones."""
    stored = stage_table(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    first = join_similar(stored.select(F.col("_row").alias("doc_id"), "text")).where("doc_id = class_id")
    return stored.join(first.select(F.col("doc_id").alias("_row")), "_row", "left_semi").drop("_row")
