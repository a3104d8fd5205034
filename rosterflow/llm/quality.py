"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Word statistics of each text are turned into four scores. For every group of one language and
source, the minimum covariance determinant estimate finds the three quarters of its documents
that lie closest together; documents far from those by Mahalanobis distance are rejected.
The fewer documents a group has, the more its estimate leans on that of its whole language.

The estimate starts from two orderings around the group's medians, repeats concentration
steps (estimate mean and covariance of the chosen documents, then choose the closest ones
anew) for both, and keeps the one with the smaller determinant. Each step is one aggregation
over the scores; a group is a few numbers, never a set of rows in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.common import bounded_broadcast, stage_table

_WHITE_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SCORES = ("word_length", "symbols", "dup_lines", "repeats")
# Spread that a score has at least, so that scores which are mostly equal reject no small change.
LEAST_SPREAD = (0.08, 0.10, 0.12, 0.10)
SHARE = 0.75
STEPS = 3
# Documents of a source at which its own estimate weighs as much as that of the language.
EVEN_GROUP = 200
# Medians of the chi-square distribution with 4 degrees of freedom, and the distance, in the
# same units, from which a document is rejected: the tail beyond it is one in a million.
# With the least spreads, each score can reach it alone.
CHI_MEDIAN = 3.357
MAX_DISTANCE = 33.4

_STARTS = ("round", "square")
_MEANS = [f"mean_{s}" for s in SCORES]
_COVARIANCES = [f"c{i}{j}" for i in range(len(SCORES)) for j in range(i + 1)]
_INVERSE = [f"v{i}{j}" for i in range(len(SCORES)) for j in range(i + 1)]


def word_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns of ``docs`` and the statistics of ``text``; NULL texts have no words.

    ``n_repeat_words`` counts the words inside three-word runs that occur more than once.
    """
    white = F.lit(_WHITE_SPACE)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*keep, text.alias("_text")).withColumn(
        "_words", F.array_remove(F.split("_text", r"[ \t\n\x0B\f\r]+"), ""))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, white) != "")
    rows = rows.select(
        *keep, "_words", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("_lines"))
    window = F.when(F.size("_words") > 2, F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))))
    rows = rows.select(
        *keep, "n_words", "word_chars", "n_symbols", F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(window, F.array().cast("array<bigint>")).alias("_runs"))
    # Sorted with their places, equal runs are neighbours.
    repeated = F.size(F.array_distinct("_runs")) < F.size("_runs")
    rows = rows.withColumn("_sorted", F.when(repeated, F.array_sort(
        F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))))
    same = F.filter("_sorted", lambda x, i: (F.get("_sorted", i - 1)["run"] == x["run"]) | (F.get("_sorted", i + 1)["run"] == x["run"]))
    places = F.array_distinct(F.flatten(F.transform(same, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))
    return rows.withColumn("n_repeat_words", F.coalesce(F.when(F.col("_sorted").isNotNull(), F.size(places)), F.lit(0)).cast("long")).drop(
        "_runs", "_sorted")


def _scores() -> list[Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log(F.greatest(F.col("word_chars") / words, F.lit(0.1))).alias("word_length"),
        F.sqrt(F.col("n_symbols") / words).alias("symbols"),
        F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_lines"),
        F.sqrt(F.col("n_repeat_words") / words).alias("repeats"),
    ]


def _moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Means and covariances of the scores, with the inverse Cholesky factor, per group."""
    sums = [F.avg(s).alias(f"mean_{s}") for s in SCORES]
    sums += [F.covar_pop(a, b).alias(f"c{i}{j}") for i, a in enumerate(SCORES) for j, b in enumerate(SCORES[:i + 1])]
    groups = rows.groupBy(*keys).agg(*sums)
    for i in range(len(SCORES)):
        groups = groups.withColumn(f"c{i}{i}", F.col(f"c{i}{i}") + LEAST_SPREAD[i] ** 2)
    return _with_inverse(groups).select(*keys, *_MEANS, *_COVARIANCES, *_INVERSE, "size")


def _with_inverse(groups: DataFrame) -> DataFrame:
    """``groups`` with the inverse Cholesky factor of their covariances and its ``size``."""
    for i in range(len(SCORES)):
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), F.col(f"c{i}{j}"))
            groups = groups.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l{j}{j}"))
    for j in range(len(SCORES)):
        groups = groups.withColumn(f"v{j}{j}", 1 / F.col(f"l{j}{j}"))
        for i in range(j + 1, len(SCORES)):
            rest = reduce(lambda a, k: a + F.col(f"l{i}{k}") * F.col(f"v{k}{j}"), range(j, i), F.lit(0.0))
            groups = groups.withColumn(f"v{i}{j}", -rest / F.col(f"l{i}{i}"))
    size = reduce(lambda a, i: a + F.log(F.col(f"l{i}{i}")), range(len(SCORES)), F.lit(0.0))
    return groups.withColumn("size", size)


def _distance() -> Column:
    """Squared Mahalanobis distance of a row of scores joined with its group's moments."""
    parts = []
    for i in range(len(SCORES)):
        part = reduce(lambda a, j: a + F.col(f"v{i}{j}") * (F.col(SCORES[j]) - F.col(f"mean_{SCORES[j]}")), range(i + 1), F.lit(0.0))
        parts.append(F.pow(part, 2))
    return reduce(Column.__add__, parts)


def _closest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The SHARE of each group with the least ``distance``."""
    limits = rows.groupBy(*keys).agg(F.percentile_approx("distance", SHARE, 1000).alias("limit"))
    return rows.join(bounded_broadcast(limits), keys).where("distance <= limit")


def group_moments(scores: DataFrame) -> DataFrame:
    """Per ``group``: the minimum covariance determinant estimate, scaled to the chi-square
    distribution by the median distance of the group's documents."""
    medians = scores.groupBy("group").agg(*[F.percentile_approx(s, 0.5, 1000).alias(f"mid_{s}") for s in SCORES])
    offsets = [F.abs(F.col(s) - F.col(f"mid_{s}")) / spread for s, spread in zip(SCORES, LEAST_SPREAD)]
    starts = F.array(F.struct(F.lit(_STARTS[0]).alias("start"), reduce(Column.__add__, [o * o for o in offsets]).alias("distance")),
                     F.struct(F.lit(_STARTS[1]).alias("start"), F.greatest(*offsets).alias("distance")))
    keys = ["group", "start"]
    rows = scores.join(bounded_broadcast(stage_table(medians, "quality-medians")), "group")
    rows = rows.select("group", *SCORES, F.explode(starts).alias("s")).select("group", *SCORES, "s.*")
    for _ in range(STEPS):
        moments = stage_table(_moments(_closest(rows, keys), keys), "quality-moments")
        rows = scores.join(bounded_broadcast(moments), "group").select(*keys, *SCORES, _distance().alias("distance"))
    best = moments.groupBy("group").agg(F.min_by("start", F.struct("size", "start")).alias("start"))
    middle = rows.groupBy(*keys).agg(F.percentile_approx("distance", 0.5, 1000).alias("middle"))
    scale = F.greatest(F.col("middle") / CHI_MEDIAN, F.lit(1.0))
    return moments.join(best, keys).join(middle, keys).withColumn("scale", scale).drop("start", "size", "middle")


def _leaning_on_language(groups: DataFrame, limits: DataFrame) -> DataFrame:
    """Moments per ``_key`` of ``groups``: those of the source mixed with those of its language.

    The distance between the two means adds to the spread, as in any mixture of two
    distributions, so a source unlike its language becomes its own norm little by little.
    """
    own, whole = (limits.select(F.col("group").alias(g), F.struct(*_MEANS, *_COVARIANCES, "scale").alias(f"_{g}")) for g in ("own", "whole"))
    weight = F.col("_n") / (F.col("_n") + EVEN_GROUP)

    def mixed(a: Column, b: Column) -> Column:
        return weight * a + (1 - weight) * b

    apart = [F.col(f"_own.{m}") - F.col(f"_whole.{m}") for m in _MEANS]
    means = [mixed(F.col(f"_own.{m}"), F.col(f"_whole.{m}")).alias(m) for m in _MEANS]
    spreads = [(mixed(*(F.col(f"{g}.scale") * F.col(f"{g}.c{i}{j}") for g in ("_own", "_whole")))
                + weight * (1 - weight) * apart[i] * apart[j]).alias(f"c{i}{j}") for i in range(len(SCORES)) for j in range(i + 1)]
    mixture = groups.join(own, "own").join(whole, "whole").select("_key", *means, *spreads)
    # Staged before the factors, whose expressions repeat every column many times.
    return _with_inverse(stage_table(mixture, "quality-mixture")).select("_key", *_MEANS, *_INVERSE)


def judge_documents(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per row of ``docs`` (text, lang, source) with its statistics and verdict.

    ``base_failed`` marks texts of under 50 words, or mostly of repeated three-word runs. Of
    the others, ``kept`` is false for the outliers of their language and source. NULL, empty
    and white-space texts fail; a NULL language or source is a group like any other. Repeated
    rows get equal verdicts. ``keep`` names columns to return before the statistics.
    """
    names = [f"_{i}" for i in range(len(keep))]
    renamed = docs.select(*[F.col(k).alias(n) for k, n in zip(keep, names)], "text",
                          F.struct("lang", "source").alias("_key"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = word_statistics(renamed, *names, "_key").select("*", *_scores(), failed.alias("base_failed"))
    rows = stage_table(rows, "quality-scores")
    passed = rows.where("not base_failed")
    groups = stage_table(passed.groupBy("_key").agg(F.count("*").alias("_n")).select(
        "_key", "_n", F.to_json(F.struct("_key")).alias("own"), F.to_json(F.struct(F.col("_key.lang").alias("lang"))).alias("whole")), "quality-groups")
    same = F.col("r._key").eqNullSafe(F.col("g._key"))
    scores = passed.alias("r").join(bounded_broadcast(groups).alias("g"), same).select(
        F.explode(F.array("own", "whole")).alias("group"), *[f"r.{s}" for s in SCORES])
    limits = _leaning_on_language(groups, stage_table(group_moments(scores), "quality-limits"))
    limits = bounded_broadcast(stage_table(limits, "quality-norms"))
    outlier = F.coalesce(_distance() > MAX_DISTANCE, F.lit(False))
    return rows.alias("r").join(limits.alias("g"), same, "left").select(
        *[F.col(f"r.{n}").alias(k) for k, n in zip(keep, names)],
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~outlier).alias("kept"), _distance().alias("distance"))
