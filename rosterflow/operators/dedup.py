"""Segment deduplication: sizes, priorities, and keeping each row in its best segment.

A row survives exactly when no segment of better priority holds a matching row. Because a
pass of the pairwise loop only ever removes rows that a higher segment still holds, the
loop over all (higher, lower) pairs equals this single rule, so one aggregate of the best
priority per row value and one semi join decide every segment at once, for any number of
segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.text import csv_line_bytes, email_key, normalize_year, parse_long
from rosterflow.operators.common import bounded_broadcast, expand_counts, materialize_small, null_safe_on
from rosterflow.schemas import CSV_HEADER_BYTES, MEMBER_COLUMNS, MERGED_FITMENTS_NAME


def listed_segments(manifest: DataFrame, kind: str = "segment") -> DataFrame:
    """Distinct segment ids of the manifest rows of ``kind``, with the first position listing each.

    Ids are the typed text trimmed and parsed as a long; rows whose id does not parse are left out.
    """
    return (
        manifest.where(F.col("kind") == kind)
        .select(parse_long("segment_id").alias("segment_id"), F.col("pos"))
        .where(F.col("segment_id").isNotNull())
        .groupBy("segment_id")
        .agg(F.min("pos").alias("first_pos"))
    )


def segment_sizes(rows: DataFrame, segments: DataFrame | None = None,
                  columns: Sequence[str] = MEMBER_COLUMNS) -> DataFrame:
    """Rows and CSV bytes of each segment: ``(segment_id, n_rows, size_bytes)``.

    size_bytes is the header line plus every row written as a CSV line of ``columns``. With
    ``segments`` (a table with ``segment_id``), exactly those segments are reported, an
    empty one with 0 rows and the header's bytes; without it, every segment holding rows.
    The per-segment sums are combined map-side, so a hot segment costs no more than others.
    """
    if segments is not None:
        # The segment list comes from a manifest or catalog; Spark broadcasts it when its
        # statistics show it small and shuffles otherwise.
        segments = segments.select("segment_id").distinct()
        rows = rows.join(segments, "segment_id", "left_semi")
    sizes = rows.groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(csv_line_bytes(columns)).alias("line_bytes"),
    )
    if segments is not None:
        sizes = segments.join(sizes, "segment_id", "left")
    return sizes.select(
        "segment_id",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        (F.coalesce(F.col("line_bytes"), F.lit(0)) + CSV_HEADER_BYTES).cast("bigint").alias("size_bytes"),
    )


def rank_by_size(sizes: DataFrame, order_col: str = "first_pos", offset: int = 0) -> DataFrame:
    """Add ``priority`` 1, 2, ... by size_bytes descending, ties by ``order_col`` ascending.

    The window has no partition key on purpose: it sees one row per listed segment.
    """
    w = Window.orderBy(F.col("size_bytes").desc(), F.col(order_col).asc(), F.col("segment_id").asc())
    return sizes.withColumn("priority", (F.row_number().over(w) + offset).cast("bigint"))


def segment_priority(manifest: DataFrame, rows: DataFrame, kind: str = "segment",
                     offset: int = 0) -> DataFrame:
    """Listed segments of ``kind`` with n_rows, size_bytes, first_pos and priority (largest first)."""
    listed = listed_segments(manifest, kind)
    sizes = segment_sizes(rows, listed).join(listed, "segment_id")
    return materialize_small(rank_by_size(sizes, "first_pos", offset))


def with_normalized_year(rows: DataFrame, year_col: str = "YEAR") -> DataFrame:
    """Rows with YEAR replaced by its integer matching value (9999 when missing)."""
    return rows.withColumn(year_col, normalize_year(year_col))


def match_keys(df: DataFrame, keys: Sequence[str], prefix: str) -> tuple[DataFrame, list[str]]:
    """Add NULL-free columns that compare like ``keys`` with NULL equal to NULL.

    Each key becomes its value with NULL replaced by a default, plus one bit mask of which
    keys were NULL; plain equality on these columns is NULL-safe equality on the keys.
    """
    names = [f"{prefix}{i}" for i in range(len(keys))] + [f"{prefix}n"]
    mask = None
    for i, k in enumerate(keys):
        bit = F.when(F.col(k).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
        mask = bit if mask is None else mask + bit
    cols = {}
    for name, k in zip(names, keys):
        default = F.lit("") if dict(df.dtypes)[k] == "string" else F.lit(0).cast(dict(df.dtypes)[k])
        cols[name] = F.coalesce(F.col(k), default)
    cols[names[-1]] = mask
    return df.withColumns(cols), names


def keep_best_priority(ranked: DataFrame, keys: Sequence[str], priority_col: str = "priority") -> DataFrame:
    """Rows of ``ranked`` whose priority is the best (smallest) among rows with equal ``keys``.

    NULL keys are equal to each other. The best priority per key is a partial aggregate, so
    a hot key collapses to one row per task before the shuffle. The semi join back to the
    rows uses the aggregate's grouping columns as its keys, so the aggregated side is not
    shuffled again, and adaptive execution splits a skewed partition of the rows. The
    priority test is written ``<=`` (equal to the minimum) so it stays a join condition,
    not a join key. Repeats of a surviving row all survive.
    """
    keyed, names = match_keys(ranked, keys, "_k")
    best = keyed.groupBy(*names).agg(F.min(priority_col).alias("_best"))
    renamed = best.select(*[F.col(n).alias(f"_b{n[2:]}") for n in names], "_best")
    cond = None
    for n in names:
        c = keyed[n] == renamed[f"_b{n[2:]}"]
        cond = c if cond is None else cond & c
    cond = cond & (keyed[priority_col] <= renamed["_best"])
    return keyed.join(renamed, cond, "left_semi").drop(*names)


def attach_priority(rows: DataFrame, priority: DataFrame) -> DataFrame:
    """Rows of prioritised segments with their ``priority``.

    ``priority`` has one row per listed segment; it is broadcast when it was marked so.
    """
    return rows.join(priority.select("segment_id", "priority"), "segment_id")


def dedup_by_priority(rows: DataFrame, priority: DataFrame,
                      keys: Sequence[str] = MEMBER_COLUMNS) -> DataFrame:
    """Keep each row only in the best-priority segment holding a matching row.

    ``rows`` has ``segment_id`` and ``keys``; ``priority`` maps ``segment_id`` to ``priority``.
    Rows of segments without a priority are dropped.
    """
    ranked = attach_priority(rows, priority)
    return keep_best_priority(ranked, keys)


def dedup_segments_by_size(manifest: DataFrame, rows: DataFrame,
                           columns: Sequence[str] = MEMBER_COLUMNS,
                           priority: DataFrame | None = None) -> DataFrame:
    """The listed segments deduplicated by CSV size, largest first; YEAR made an integer first.

    Output: ``segment_id, priority`` and the member columns, one row per surviving row.
    ``priority`` may be given when the caller already computed it with ``segment_priority``.
    """
    priority = priority if priority is not None else segment_priority(manifest, rows)
    normalized = with_normalized_year(rows.select("segment_id", *columns))
    kept = dedup_by_priority(normalized, priority, columns)
    return kept.select("segment_id", "priority", *columns)


def summary_of(priority: DataFrame, kept: DataFrame) -> DataFrame:
    """Per prioritised segment: size_bytes, priority, rows_in, rows_out and removed.

    ``kept`` may be the dedup result or the table it was written to; only its segment ids
    are counted.
    """
    out = kept.groupBy("segment_id").agg(F.count(F.lit(1)).alias("rows_out"))
    return (
        priority.join(out, "segment_id", "left")
        .select(
            "segment_id", "priority", "size_bytes",
            F.col("n_rows").alias("rows_in"),
            F.coalesce("rows_out", F.lit(0)).cast("bigint").alias("rows_out"),
        )
        .withColumn("removed", F.col("rows_in") - F.col("rows_out"))
    )


def dedup_summary(manifest: DataFrame, rows: DataFrame,
                  columns: Sequence[str] = MEMBER_COLUMNS) -> DataFrame:
    """Per listed segment: size_bytes, priority, rows_in, rows_out and removed."""
    priority = segment_priority(manifest, rows)
    return summary_of(priority, dedup_segments_by_size(manifest, rows, columns, priority))


def listed_rows(manifest: DataFrame, rows: DataFrame, kind: str = "segment",
                columns: Sequence[str] = MEMBER_COLUMNS) -> DataFrame:
    """Every row of each manifest listing of ``kind`` (a segment listed twice gives its rows twice)."""
    listings = (
        manifest.where(F.col("kind") == kind)
        .select("pos", parse_long("segment_id").alias("segment_id"))
        .where(F.col("segment_id").isNotNull())
    )
    return (
        rows.select("segment_id", *columns)
        .join(bounded_broadcast(listings), "segment_id")
        .select("pos", "segment_id", *columns)
    )


def merge_fitments(manifest: DataFrame, rows: DataFrame,
                   columns: Sequence[str] = MEMBER_COLUMNS) -> DataFrame:
    """All rows of the listed fitments as the single segment ``all_fitments_merged``."""
    fitments = listed_segments(manifest, "fitment").select("segment_id")
    return (
        rows.join(bounded_broadcast(fitments), "segment_id", "left_semi")
        .select(
            F.lit(MERGED_FITMENTS_NAME).alias("segment_name"),
            F.col("segment_id").alias("source_segment_id"),
            *columns,
        )
    )


def dedup_fitments_first(manifest: DataFrame, rows: DataFrame,
                         columns: Sequence[str] = MEMBER_COLUMNS) -> DataFrame:
    """Deduplicate with the merged fitments pinned to priority 1, then segments by size.

    Fitment-group rows carry a NULL segment_id; every one of them survives.
    """
    fitments = listed_segments(manifest, "fitment").select("segment_id")
    segments = listed_segments(manifest, "segment").join(fitments, "segment_id", "left_anti")
    sizes = segment_sizes(rows, segments).join(segments, "segment_id")
    priority = rank_by_size(sizes, "first_pos", offset=1)
    # One lookup says for every listed segment under which id and priority its rows count.
    groups = fitments.select("segment_id", F.lit(None).cast("bigint").alias("_group"), F.lit(1).cast("bigint").alias("priority"))
    groups = materialize_small(groups.unionByName(
        priority.select("segment_id", F.col("segment_id").alias("_group"), "priority")))
    ranked = with_normalized_year(rows.select("segment_id", *columns)).join(groups, "segment_id")
    kept = keep_best_priority(ranked, columns)
    return kept.select(F.col("_group").alias("segment_id"), "priority", *columns)


def dedup_by_email(manifest: DataFrame, rows: DataFrame,
                   columns: Sequence[str] = MEMBER_COLUMNS) -> DataFrame:
    """Keep each e-mail key only in the best-priority listed segment holding it.

    The key ignores case and surrounding white space; every row of the winning segment with
    that key survives, and rows keep their original values.
    """
    priority = segment_priority(manifest, rows)
    ranked = attach_priority(rows.select("segment_id", *columns), priority).withColumn("_email_key", email_key())
    kept = keep_best_priority(ranked, ["_email_key"])
    return kept.select("segment_id", "priority", *columns)


def remove_duplicates(first: DataFrame, second: DataFrame,
                      keys: Sequence[str] = MEMBER_COLUMNS) -> DataFrame:
    """Rows of ``second``, repeats kept, with no full match on ``keys`` in ``first``.

    A match removes every copy; NULL matches NULL. ``first`` is reduced to distinct keys
    (map-side) before the anti join so a hot key there cannot skew the join.
    """
    present = first.select(*keys).dropDuplicates()
    renamed = present.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    cond = null_safe_on(second, renamed, keys, [f"_k{i}" for i in range(len(keys))])
    return second.join(renamed, cond, "left_anti").select(*keys)


def compare_segments(left: DataFrame, right: DataFrame,
                     keys: Sequence[str] = MEMBER_COLUMNS) -> DataFrame:
    """Full outer comparison on ``keys`` with NULL equal to NULL.

    m copies of a row on the left against n on the right give m * n rows labelled 'both';
    unmatched rows are 'left_only' or 'right_only'. Copies are counted per side in one
    aggregate, then expanded back into rows in chunks, so no all-pairs join is built.
    """
    tagged = left.select(*keys, F.lit(1).alias("_l")).unionByName(right.select(*keys, F.lit(0).alias("_l")))
    counts = tagged.groupBy(*keys).agg(
        F.sum("_l").alias("_m"), F.sum(1 - F.col("_l")).alias("_n")
    )
    labelled = counts.select(
        *keys,
        F.when((F.col("_m") > 0) & (F.col("_n") > 0), F.lit("both"))
        .when(F.col("_n") == 0, F.lit("left_only"))
        .otherwise(F.lit("right_only")).alias("side"),
        F.when((F.col("_m") > 0) & (F.col("_n") > 0), F.col("_m") * F.col("_n"))
        .when(F.col("_n") == 0, F.col("_m"))
        .otherwise(F.col("_n")).alias("_copies"),
    )
    return expand_counts(labelled, "_copies").select("side", *keys)


def row_fingerprint(keys: Sequence[str], seed: str) -> Column:
    """A 64-bit hash of a whole row; NULL fields are kept so their position counts."""
    as_json = F.to_json(F.struct(*keys), {"ignoreNullFields": "false"})
    return F.xxhash64(F.lit(seed), as_json)


def identical_segments(rows: DataFrame, keys: Sequence[str] = MEMBER_COLUMNS) -> DataFrame:
    """Pairs of segments holding the same rows with the same number of copies, order ignored.

    Each segment gets a fingerprint (row count, distinct rows, two sums of 64-bit hashes of
    row and copy count). Segments with equal fingerprints form a group, and each is confirmed
    by matching its (row, copies) set exactly with that of the group's first segment, so the
    work grows with the group and not with its pairs. Should a fingerprint deceive, the
    segments it put into the wrong group are compared among themselves.
    """
    copies = rows.groupBy("segment_id", *keys).agg(F.count(F.lit(1)).alias("_c"))
    h1 = F.xxhash64(row_fingerprint(keys, "a"), F.col("_c")).cast("decimal(38,0)")
    h2 = F.xxhash64(row_fingerprint(keys, "b"), F.col("_c")).cast("decimal(38,0)")
    prints = materialize_small(copies.groupBy("segment_id").agg(
        F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        F.sum(h1).alias("h1"), F.sum(h2).alias("h2"),
    ))
    alike = ["n_rows", "n_distinct", "h1", "h2"]
    groups = prints.groupBy(*alike).agg(F.min("segment_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    members = materialize_small(prints.join(groups.where("_n > 1"), alike).select(
        "segment_id", "_first", "n_rows", "n_distinct"))

    held = copies.join(members, "segment_id")
    first = held.where(F.col("segment_id") == F.col("_first")).select(
        F.col("_first").alias("_f"), F.col("_c").alias("_fc"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    same_row = null_safe_on(held, first, keys, [f"_k{i}" for i in range(len(keys))])
    matched = held.join(first, same_row & (held["_first"] == first["_f"]) & (held["_c"] == first["_fc"]))
    confirmed = materialize_small(matched.groupBy("segment_id", "_first", "n_rows", "n_distinct").agg(
        F.count(F.lit(1)).alias("_matched")).where("_matched = n_distinct"))
    a = confirmed.select(F.col("segment_id").alias("seg_a"), "_first", "n_rows")
    b = confirmed.select(F.col("segment_id").alias("seg_b"), "_first")
    pairs = a.join(b, "_first").where("seg_a < seg_b").select("seg_a", "seg_b", "n_rows")
    rest = members.join(confirmed, "segment_id", "left_anti")
    if rest.isEmpty():
        return pairs
    return pairs.unionByName(identical_segments(rows.join(rest, "segment_id", "left_semi"), keys))


def _segment_sets(keyed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per distinct key, the sorted set of segments holding it (bounded by the segment count)."""
    return keyed.groupBy(*keys).agg(F.array_sort(F.collect_set("segment_id")).alias("_segs"))


def pairwise_overlap(keyed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(seg_a, seg_b, shared, distinct_a, distinct_b)`` for pairs of segments sharing a key.

    Keys are first grouped by the exact set of segments holding them, and pairs are
    enumerated once per distinct set with its key count as weight, never once per key.
    """
    sets = _segment_sets(keyed, keys)
    distinct = (
        sets.select(F.explode("_segs").alias("segment_id"))
        .groupBy("segment_id").agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    by_set = sets.where(F.size("_segs") > 1).groupBy("_segs").agg(F.count(F.lit(1)).alias("_w"))
    pairs = (
        by_set.select("_w", F.posexplode("_segs").alias("_i", "seg_a"), "_segs")
        .select("_w", "seg_a", F.explode(F.slice("_segs", F.col("_i") + 2, F.size("_segs"))).alias("seg_b"))
        .groupBy("seg_a", "seg_b").agg(F.sum("_w").cast("bigint").alias("shared"))
    )
    da = distinct.select(F.col("segment_id").alias("seg_a"), F.col("n_distinct").alias("distinct_a"))
    db = distinct.select(F.col("segment_id").alias("seg_b"), F.col("n_distinct").alias("distinct_b"))
    return pairs.join(da, "seg_a").join(db, "seg_b").select("seg_a", "seg_b", "shared", "distinct_a", "distinct_b")


def segment_overlap_matrix(rows: DataFrame, keys: Sequence[str] = MEMBER_COLUMNS) -> DataFrame:
    """For every pair of segments sharing whole rows: shared distinct rows and each side's distinct rows."""
    overlap = pairwise_overlap(rows.select("segment_id", *keys), keys)
    return overlap.select("seg_a", "seg_b", F.col("shared").alias("shared_rows"), "distinct_a", "distinct_b")


def near_copy_segments(rows: DataFrame, min_jaccard: float = 0.9) -> DataFrame:
    """Pairs of segments whose e-mail key sets have Jaccard similarity of at least ``min_jaccard``.

    Two sets can only be that similar when the smaller has at least ``min_jaccard`` times the
    keys of the larger. Shared keys are counted for such pairs alone, and the similarity is
    computed exactly from the counts.
    """
    keyed = rows.select("segment_id", email_key().alias("_key")).where(F.col("_key").isNotNull())
    sizes = materialize_small(keyed.distinct().groupBy("segment_id").agg(F.count(F.lit(1)).alias("n")))
    holders = F.array_sort(F.collect_set(F.struct("n", "segment_id")))
    sets = keyed.join(sizes, "segment_id").groupBy("_key").agg(holders.alias("_segs")).where(F.size("_segs") > 1)
    by_set = sets.groupBy("_segs").agg(F.count(F.lit(1)).alias("_w"))
    # By size, the partners of a segment follow it.
    smaller = by_set.select("_w", "_segs", F.posexplode("_segs").alias("_i", "_a"))
    partners = F.filter(F.slice("_segs", F.col("_i") + 2, F.size("_segs")), lambda b: F.col("_a.n") >= min_jaccard * b["n"])
    pairs = smaller.select("_w", "_a", F.explode(partners).alias("_b")).groupBy("_a", "_b").agg(F.sum("_w").alias("shared"))
    j = F.col("shared") / (F.col("_a.n") + F.col("_b.n") - F.col("shared"))
    return pairs.select(
        F.least("_a.segment_id", "_b.segment_id").alias("seg_a"), F.greatest("_a.segment_id", "_b.segment_id").alias("seg_b"),
        j.cast("double").alias("jaccard")).where(F.col("jaccard") >= min_jaccard)


def approx_distinct_members(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct e-mail keys per segment (relative error about ``rsd``)."""
    return rows.groupBy("segment_id").agg(
        F.approx_count_distinct(email_key(), rsd).cast("bigint").alias("approx_distinct")
    )


def removal_matrix(manifest: DataFrame, rows: DataFrame, columns: Sequence[str] = MEMBER_COLUMNS) -> DataFrame:
    """Per (segment, winning segment): how many of the segment's rows dedup by size removes
    because the winning (best-priority) segment holds a matching row.

    The best priority per row value comes from the same partial aggregate as the dedup;
    removed rows are counted per (priority, best priority) pair, so the result has at most
    one row per pair of listed segments.
    """
    priority = segment_priority(manifest, rows)
    ranked = attach_priority(with_normalized_year(rows.select("segment_id", *columns)), priority)
    keyed, names = match_keys(ranked, columns, "_k")
    best = keyed.groupBy(*names).agg(F.min("priority").alias("_best"))
    counts = keyed.groupBy(*names, "priority").agg(F.count(F.lit(1)).alias("_n"))
    removed = counts.join(best, names).where(F.col("priority") > F.col("_best"))
    pairs = removed.groupBy("priority", "_best").agg(F.sum("_n").cast("bigint").alias("removed_rows"))
    seg = priority.select(F.col("segment_id"), F.col("priority"))
    win = priority.select(F.col("segment_id").alias("kept_in"), F.col("priority").alias("_best"))
    return pairs.join(seg, "priority").join(win, "_best").select("segment_id", "kept_in", "removed_rows")
