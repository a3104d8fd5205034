"""Paged export: plans, page ranges, landed pages, completeness and flattening."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.paging import ceil_div, page_size
from rosterflow.functions.payloads import segment_members_path
from rosterflow.operators.common import bounded_broadcast, materialize_small
from rosterflow.operators.ranking import number_rows
from rosterflow.schemas import MEMBER_COLUMNS, TAGS

# Pages generated by one task before page lists are rebalanced across tasks.
PAGE_CHUNK = 10_000


def export_plan(segments: DataFrame) -> DataFrame:
    """Per catalog segment: page size, number of parts, start offset 0 and start counter 1."""
    n = F.col("member_count")
    s = page_size(n)
    return segments.select(
        "segment_id", "member_count", s.alias("page_size"),
        F.when(n > 0, ceil_div(n, s)).otherwise(F.lit(0)).cast("bigint").alias("parts"),
        F.lit(0).cast("bigint").alias("start_offset"), F.lit(1).cast("bigint").alias("start_counter"),
    )


def expand_pages(df: DataFrame, n_pages: Column, chunk: int = PAGE_CHUNK) -> DataFrame:
    """One row per page number 1..n_pages of each input row, as ``page_no``.

    Page lists are generated in chunks that are rebalanced across tasks, so a segment
    with millions of pages is not materialised as one array in one task.
    """
    with_n = df.withColumn("_pages", n_pages.cast("bigint")).where(F.col("_pages") > 0)
    chunks = (
        with_n.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_pages") - 1) / chunk).cast("bigint"))))
        .hint("rebalance")
    )
    first = F.col("_chunk") * chunk + 1
    last = F.least(F.col("_pages"), (F.col("_chunk") + 1) * chunk)
    return chunks.withColumn("page_no", F.explode(F.sequence(first, last))).drop("_pages", "_chunk")


def page_ranges(segments: DataFrame, start: int = 0) -> DataFrame:
    """Every page of every catalog segment from offset ``start``: number, offset and row count.

    The page size is the tier of the member count, unless ``segments`` has a ``page_size``
    column: a non-NULL value there is used instead, as when an export is run with a chosen
    page size.
    """
    n = F.col("member_count")
    s = page_size(n)
    if "page_size" in segments.columns:
        s = F.coalesce(F.col("page_size").cast("bigint"), s)
    base = segments.where(n > start).select("segment_id", "member_count", s.alias("_s"))
    pages = expand_pages(base, ceil_div(F.col("member_count") - start, F.col("_s")))
    offset = F.lit(start) + (F.col("page_no") - 1) * F.col("_s")
    return pages.select(
        "segment_id", "page_no", offset.cast("bigint").alias("page_offset"),
        F.least(F.col("_s"), F.col("member_count") - offset).cast("bigint").alias("page_rows"),
    )


def export_request_ops(segments: DataFrame) -> DataFrame:
    """The GET request of every page of every non-empty catalog segment."""
    n = F.col("member_count")
    s = page_size(n)
    base = segments.where(n > 0).select("segment_id", "list_id", "member_count", s.alias("count"))
    pages = expand_pages(base, ceil_div(F.col("member_count"), F.col("count")))
    return pages.select(
        "segment_id", F.lit("GET").alias("method"), segment_members_path("list_id", "segment_id").alias("path"),
        "count", ((F.col("page_no") - 1) * F.col("count")).cast("bigint").alias("offset"),
    )


def plan_pages(candidates: DataFrame) -> DataFrame:
    """Pages to request for segments with ``member_count`` > 0, with size and page count repeated."""
    n = F.col("member_count")
    base = candidates.where(n > 0).select("segment_id", "member_count", page_size(n).alias("page_size"))
    base = base.withColumn("n_pages", ceil_div("member_count", "page_size"))
    pages = expand_pages(base, F.col("n_pages"))
    offset = (F.col("page_no") - 1) * F.col("page_size")
    return pages.select(
        "segment_id", "page_no", offset.cast("bigint").alias("page_offset"),
        F.least(F.col("page_size"), F.col("member_count") - offset).cast("bigint").alias("page_rows"),
        "page_size", "n_pages", "member_count",
    )


def paginate_members(rows: DataFrame, columns: Sequence[str] = MEMBER_COLUMNS) -> DataFrame:
    """Cut each segment's rows, in member-column order, into pages of the tiered size."""
    counts = rows.groupBy("segment_id").agg(F.count(F.lit(1)).alias("_n"))
    sizes = counts.select("segment_id", page_size("_n").alias("_s"))
    numbered = number_rows(rows.select("segment_id", *columns), "segment_id", list(columns), "_r")
    paged = numbered.join(materialize_small(sizes), "segment_id")
    page_no = F.floor((F.col("_r") - 1) / F.col("_s")) + 1
    return paged.select(
        "segment_id", page_no.cast("bigint").alias("page_no"),
        (F.col("_r") - (page_no - 1) * F.col("_s")).cast("bigint").alias("row_in_page"), *columns,
    )


def page_slice(rows: DataFrame, segment_id: int, offset: int, count: int,
               columns: Sequence[str] = MEMBER_COLUMNS) -> DataFrame:
    """``count`` rows of one segment starting at place ``offset`` (from 0), in member-column order.

    The segment's rows are numbered across tasks, so no task holds the rows before the offset.
    """
    segment = rows.where(F.col("segment_id") == segment_id).select(*columns)
    numbered = number_rows(segment.withColumn("_g", F.lit(0)), "_g", list(columns), "_r")
    wanted = (F.col("_r") > offset) & (F.col("_r") <= offset + count)
    return numbered.where(wanted).select((F.col("_r") - 1).cast("bigint").alias("place"), *columns)


def latest_pages(pages: DataFrame) -> DataFrame:
    """Each (segment_id, page_no) once, as its copy with the latest ``landed_at``, for narrow ``pages``.

    Also returns ``copies``: how many times the page landed. A partial aggregate, so a
    page landed many times never gathers in one task.
    """
    cols = [c for c in pages.columns if c not in ("segment_id", "page_no")]
    return pages.groupBy("segment_id", "page_no").agg(
        F.max_by(F.struct(*cols), "landed_at").alias("_p"),
        F.count_distinct("landed_at").alias("copies"),
    ).select("segment_id", "page_no", "_p.*", "copies")


def drop_superseded(pages: DataFrame) -> DataFrame:
    """``pages`` without the copies that a later landing of the same page replaced.

    The keys alone tell which copies those are, and few pages land again, so the members of
    the others go from the scan to their reader without an aggregate or a shuffle. Only pages
    that landed twice at the same instant are made single by comparing whole rows.
    """
    key = ["segment_id", "page_no"]
    landings = pages.groupBy(*key, "landed_at").agg(F.count(F.lit(1)).alias("alike"))
    again = landings.groupBy(*key).agg(F.count(F.lit(1)).alias("times"), F.max(F.struct("landed_at", "alike")).alias("last"))
    again = materialize_small(again.where("times > 1 or last.alike > 1").select(*key, F.col("last.landed_at").alias("last"), "last.alike"))
    latest = pages.join(again, key, "left").where("last is null or landed_at = last").drop("last")
    if again.where("alike > 1").isEmpty():
        return latest.drop("alike")
    tied = F.coalesce(F.col("alike") > 1, F.lit(False))
    return latest.where(~tied).unionByName(latest.where(tied).dropDuplicates(key)).drop("alike")


def kept_count(n: Column, offset: Column, size: Column) -> Column:
    """Members of a page at index i kept while offset + i < n."""
    return F.greatest(F.lit(0), F.least(size, n - offset)).cast("bigint")


def trimmed_members(pages: DataFrame, segments: DataFrame) -> DataFrame:
    """Members of the latest copy of each page with their position, trimmed to member_count."""
    counts = bounded_broadcast(segments.select("segment_id", "member_count"))
    latest = drop_superseded(pages).join(counts, "segment_id")
    exploded = latest.select(
        "segment_id", "page_no", "page_offset", "landed_at", "member_count",
        F.posexplode("members").alias("_i", "_m"),
    )
    position = F.col("page_offset") + F.col("_i")
    return exploded.where(position < F.col("member_count")).select(
        "segment_id", "page_no", position.cast("bigint").alias("position"), "landed_at", "_m",
    )


def tag_value(tag: str, blank_as_null: bool, field: str = "_m") -> Column:
    v = F.col(f"{field}.merge_fields").getItem(tag)
    return F.when(v != "", v) if blank_as_null else v


def member_columns(field: str = "_m", blank_as_null: bool = True, tags: Sequence[str] = TAGS) -> list[Column]:
    """email_address, status and the tag columns of a nested member."""
    return [F.col(f"{field}.email_address").alias("email_address"), F.col(f"{field}.status").alias("status")] + [
        tag_value(t, blank_as_null, field).alias(t) for t in tags
    ]


def scan_member_pages(pages: DataFrame, segments: DataFrame) -> DataFrame:
    """Kept members of every landed segment: segment_id, page_no, position, email and status."""
    return trimmed_members(pages, segments).select(
        "segment_id", "page_no", "position",
        F.col("_m.email_address").alias("email_address"), F.col("_m.status").alias("status"),
    )


def flatten_members(pages: DataFrame, tags: Sequence[str] = TAGS) -> DataFrame:
    """Every member of every landed page copy as a flat row of the primary fields and ``tags``.

    Values are kept as they are ("" stays ""); a missing tag is NULL; other keys are dropped.
    """
    exploded = pages.select("segment_id", "page_no", "landed_at", F.posexplode("members").alias("_i", "_m"))
    return exploded.select(
        "segment_id", "page_no", "landed_at", F.col("_i").cast("bigint").alias("member_index"),
        *member_columns("_m", blank_as_null=False, tags=tags),
    )


def page_summary(pages: DataFrame, segments: DataFrame) -> DataFrame:
    """One row per landed (segment_id, page_no): latest copy's offset, size, kept members and copies.

    Only the member count of each page is carried into the latest-copy aggregate, never the
    member arrays themselves.
    """
    return summary_of_copies(page_copies(pages), segments)


def page_copies(pages: DataFrame) -> DataFrame:
    """Landed page copies with their number of members in place of the members."""
    return pages.select("segment_id", "page_no", "landed_at", "page_offset", "page_count", F.size("members").alias("n_members"))


def summary_of_copies(copies: DataFrame, segments: DataFrame) -> DataFrame:
    """``page_summary`` from the rows of ``page_copies``."""
    counts = bounded_broadcast(segments.select("segment_id", "member_count"))
    latest = latest_pages(copies).join(counts, "segment_id")
    return latest.select(
        "segment_id", "page_no", "page_offset", "page_count", "landed_at", "member_count", "copies",
        kept_count(F.col("member_count"), F.col("page_offset"), F.col("n_members")).alias("kept"),
    )


def expected_rows(n: Column, s: Column, page_no: Column) -> Column:
    """Members page ``page_no`` must keep: a full page, or what is left of ``n`` on the last one."""
    return F.least(s, n - (page_no - 1) * s)


def completeness_from_summary(summary: DataFrame) -> DataFrame:
    """Per segment: expected, landed, missing and short pages, re-landed pages and completeness.

    Only page numbers that are reported (missing or short) are gathered into arrays; the
    counts are plain aggregates over the page summary.
    """
    stats = summary.groupBy("segment_id").agg(
        F.first("member_count").alias("member_count"),
        F.max("page_count").alias("page_size"),
        F.count_if(F.col("copies") > 1).cast("bigint").alias("relanded_pages"),
    )
    n, s = F.col("member_count"), F.col("page_size")
    stats = stats.withColumn("expected_pages", F.when(n > 0, ceil_div(n, s)).otherwise(F.lit(0)).cast("bigint"))
    in_range = summary.select("segment_id", "page_no", "kept").join(stats, "segment_id").where(
        (F.col("page_no") >= 1) & (F.col("page_no") <= F.col("expected_pages"))
    )
    landed = in_range.groupBy("segment_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("landed_pages"),
        F.collect_list(F.when(F.col("kept") < expected_rows(n, s, F.col("page_no")), F.col("page_no"))).alias("_short"),
    )
    expected = expand_pages(stats.select("segment_id", "expected_pages"), F.col("expected_pages"))
    missing = (
        expected.join(summary.select("segment_id", "page_no"), ["segment_id", "page_no"], "left_anti")
        .groupBy("segment_id").agg(F.collect_list("page_no").alias("_missing"))
    )
    empty = F.array().cast("array<bigint>")
    out = stats.join(landed, "segment_id", "left").join(missing, "segment_id", "left").select(
        "segment_id", "member_count", "page_size", "expected_pages",
        F.coalesce("landed_pages", F.lit(0)).cast("bigint").alias("landed_pages"),
        F.array_sort(F.coalesce("_missing", empty)).cast("array<bigint>").alias("missing_pages"),
        F.array_sort(F.coalesce("_short", empty)).cast("array<bigint>").alias("short_pages"),
        "relanded_pages",
    )
    return out.withColumn(
        "complete", (F.size("missing_pages") == 0) & (F.size("short_pages") == 0) & (F.col("member_count") > 0)
    )


def export_completeness(pages: DataFrame, segments: DataFrame) -> DataFrame:
    """Whether each landed segment has all its pages with the right number of members."""
    return completeness_from_summary(page_summary(pages, segments))


def refetch_missing_pages(pages: DataFrame, segments: DataFrame) -> DataFrame:
    """GET requests for the missing or short pages of incomplete segments."""
    return refetch_from_progress(export_completeness(pages, segments), segments)


def refetch_from_progress(progress: DataFrame, segments: DataFrame) -> DataFrame:
    """GET requests for the missing and short pages listed in an ``export_completeness`` table."""
    lists = bounded_broadcast(segments.select("segment_id", "list_id"))
    missing = progress.select("segment_id", "page_size", F.explode("missing_pages").alias("page_no"),
                              F.lit("missing").alias("reason"))
    short = progress.select("segment_id", "page_size", F.explode("short_pages").alias("page_no"),
                            F.lit("short").alias("reason"))
    todo = missing.unionByName(short).join(lists, "segment_id")
    return todo.select(
        "segment_id", "page_no", F.lit("GET").alias("method"),
        segment_members_path("list_id", "segment_id").alias("path"),
        F.col("page_size").alias("count"), ((F.col("page_no") - 1) * F.col("page_size")).cast("bigint").alias("offset"),
        "reason",
    )


def requests_to_finish(pages: DataFrame, segments: DataFrame) -> DataFrame:
    """GET requests that complete the exports of ``segments``.

    Missing and short pages as in ``refetch_missing_pages``, and every page of the non-empty
    segments of which no page has landed.
    """
    waiting = segments.join(pages.select("segment_id").distinct(), "segment_id", "left_anti")
    untouched = export_request_ops(waiting).select(
        "segment_id", (F.expr("offset div count") + 1).alias("page_no"), "method", "path", "count", "offset", F.lit("missing").alias("reason"))
    landed = pages.join(bounded_broadcast(segments.select("segment_id")), "segment_id", "left_semi")
    return refetch_missing_pages(landed, segments).unionByName(untouched)


def complete_segments(pages: DataFrame, segments: DataFrame) -> DataFrame:
    """Segments whose latest page copies all arrived at their offsets with every expected member.

    Pages that disagree on page_count make a segment incomplete.
    """
    summary = page_summary(pages, segments)
    stats = summary.groupBy("segment_id").agg(
        F.first("member_count").alias("n"),
        F.count_distinct("page_count").alias("_sizes"),
        F.max("page_count").alias("s"),
    )
    n, s = F.col("n"), F.col("s")
    checked = summary.join(stats, "segment_id").withColumn("_expected", ceil_div(n, s))
    good = (
        (F.col("page_no") >= 1) & (F.col("page_no") <= F.col("_expected"))
        & (F.col("page_offset") == (F.col("page_no") - 1) * s)
        & (F.col("kept") == expected_rows(n, s, F.col("page_no")))
    )
    per_segment = checked.groupBy("segment_id").agg(
        F.first("_expected").alias("_expected"), F.first("n").alias("n"), F.first("_sizes").alias("_sizes"),
        F.count_if(good).alias("_good"),
    )
    ok = (F.col("n") > 0) & (F.col("_sizes") == 1) & (F.col("_good") == F.col("_expected"))
    return per_segment.where(ok).select("segment_id")


def export_segments_from_pages(pages: DataFrame, segments: DataFrame) -> DataFrame:
    """Flat member rows, by position, of the segments whose export arrived complete.

    A missing tag or the value "" becomes NULL.
    """
    complete = complete_segments(pages, segments)
    members = trimmed_members(pages.join(complete, "segment_id", "left_semi"), segments)
    return members.select("segment_id", "position", *member_columns("_m", blank_as_null=True))
