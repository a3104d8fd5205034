"""Spelling variants: words one edit apart, found by pivotal grams, and the form each belongs to.

Two words within one edit share one of any two disjoint bigrams, at most one place apart. Every
word picks two disjoint bigrams, its pivots, out of its three rarest, its prefix. Of two near
words, the one whose prefix reaches less far into the frequent bigrams has a pivot in the prefix
of the other. So only pivots are looked up, and only in prefixes. The edit lies on one side of the
shared bigram, so its place, counted from the start or from the end, and all letters on the other
side must agree too. An edit distance settles what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.common import stage_table

MIN_LENGTH, MIN_COUNT = 5, 3
# How much more frequent a near word must be to count as the form of a word.
DOMINANCE = 2
EDITS, GRAM = 1, 2
# Texts whose words are counted at once.
TEXTS_PER_COUNT = 2000
_BETWEEN_WORDS = "[^a-zÀ-ÿ]+"


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts, from ``min_length`` letters on.

    Only A to Z are lower-cased.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_PER_COUNT):
                texts = pc.ascii_lower(batch.column(0)[at:at + TEXTS_PER_COUNT])
                words = pc.split_pattern(pc.replace_substring_regex(texts, _BETWEEN_WORDS, " "), " ").flatten()
                counts = words.filter(pc.greater_equal(pc.utf8_length(words), min_length)).value_counts()
                yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def choose_pivots(costs: dict[int, int], wanted: int = EDITS + 1) -> list[int]:
    """The ``wanted`` places, each at least a bigram from the next, of the least total cost.

    ``costs`` has the cost of every place. The best choice of k places up to one is the best of k
    without it, or the best of k - 1 that end before it, and it.
    """
    places = sorted(costs)
    best: list[list[tuple[int, list[int]] | None]] = [[(0, [])] * (len(places) + 1)]
    for _ in range(wanted):
        row: list[tuple[int, list[int]] | None] = [None]
        for at, place in enumerate(places):
            before = sum(p <= place - GRAM for p in places[:at])
            earlier = best[-1][before]
            taken = earlier and (earlier[0] + costs[place], [*earlier[1], place])
            row.append(min(filter(None, (row[-1], taken)), default=None))
        best.append(row)
    return best[-1][-1][1]


def letter_set(word: str) -> int:
    """One bit for each letter of ``word``; one edit changes at most two of them."""
    letters = 0
    for letter in word:
        letters |= 1 << ord(letter) % 63
    return letters


def gram_prefix(word: str, ranks: dict[str, int]) -> tuple[int, list[int], list[int]]:
    """Rank of the last bigram of the prefix of ``word``, places of the prefix, and the pivots.

    The prefix takes all places of its last bigram, so that it holds every bigram up to that rank.
    """
    by_place = {i: ranks[word[i:i + GRAM]] for i in range(len(word) - GRAM + 1)}
    last = sorted(by_place.values())[min(len(by_place), GRAM * EDITS + 1) - 1]
    prefix = {i: rank for i, rank in by_place.items() if rank <= last}
    return last, list(prefix), choose_pivots(prefix)


def near_words(words: DataFrame) -> DataFrame:
    """Every pair (word, near) of different ``words`` exactly one edit apart, in both orders."""
    grams = words.select(F.explode(F.expr(f"transform(sequence(1, char_length(word) - 1), i -> substring(word, i, {GRAM}))")).alias("gram"))
    # Bigrams of a fixed alphabet: at most some thousands.
    ranks = {r["gram"]: i for i, r in enumerate(grams.groupBy("gram").count().orderBy("count", "gram").collect())}

    @F.arrow_udf("letters long, last int, prefix array<int>, pivots array<int>")
    def chosen(names: pa.Array) -> pa.Array:
        rows = [(letter_set(name), *gram_prefix(name, ranks)) for name in names.to_pylist()]
        kinds = {"letters": pa.int64(), "last": pa.int32(), "prefix": pa.list_(pa.int32()), "pivots": pa.list_(pa.int32())}
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))

    signed = stage_table(words.select("word", F.char_length("word").alias("length"), chosen("word").alias("s")).select("word", "length", "s.*"), "grams")

    def placed(places: str) -> DataFrame:
        """Every bigram at ``places`` with all before it, and with all after it."""
        parts = F.expr(f"array(struct('before' AS side, left(word, place + {GRAM}) AS part), struct('after' AS side, substring(word, place + 1) AS part))")
        return signed.withColumn("place", F.explode(places)).withColumn("p", F.explode(parts)).select("p.*", "word", "length", "last", "letters")

    lengths = F.sequence(F.col("length") - EDITS, F.col("length") + EDITS)
    pivots = placed("pivots").select("side", "part", F.explode(lengths).alias("length"), F.col("word").alias("near"),
                                     F.col("last").alias("reach"), F.col("letters").alias("near_letters"))
    # The letter sets settle most pairs, so few are left for the edit distance.
    # The table grows as it is exploded, so its size on disk must not make it a broadcast.
    found = placed("prefix").join(pivots.hint("merge"), ["side", "part", "length"]).where(
        (F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2 * EDITS)
        & (F.col("reach") <= F.col("last")) & (F.levenshtein("word", "near", EDITS) == EDITS))
    pairs = found.select(F.least("word", "near").alias("a"), F.greatest("word", "near").alias("b")).distinct()
    return pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")),
                                          F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("p")).select("p.*")


def group_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of ``docs`` (text) with the form that each is a variant of.

    A word is a maximal run of Latin letters up to U+00FF, of ``min_length`` (5 or more) letters
    and ``min_count`` occurrences or more. Returns word, form (its most frequent near word, if at
    least twice as frequent; ties: the first in code-point order), root (where following forms
    ends), n, n_near and form_n. A word without a form is its own root. NULL and empty texts
    hold no words; repeated rows count each time.
    """
    if min_length < MIN_LENGTH:
        raise ValueError(f"words of fewer than {MIN_LENGTH} letters have no two disjoint rare bigrams")
    words = stage_table(count_words(docs, min_length).where(F.col("n") >= min_count), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    joined = words.join(best, "word", "left").withColumn("is_form", F.coalesce(-F.col("best.less") >= DOMINANCE * F.col("n"), F.lit(False)))
    forms = stage_table(joined.select(
        "word", F.when(F.col("is_form"), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("is_form"), -F.col("best.less")).alias("form_n")), "forms")

    # Each step follows twice as many forms; along them, n at least doubles, so steps are few.
    ways = stage_table(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = stage_table(ways.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        ways = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            break
    return forms.join(ways, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
