"""Page-wise export: every landed page becomes a CSV file, and what is left can go on later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.paging import ceil_div, page_size
from rosterflow.functions.text import remove_space
from rosterflow.operators.common import bounded_broadcast
from rosterflow.operators.paging import expand_pages, kept_count, page_copies


def page_states(pages: DataFrame, segments: DataFrame) -> DataFrame:
    """Every page of the exports of ``segments`` (segment_id, name, member_count), and its state.

    A segment's page size is the greatest that its landed pages were requested with, or the
    tier of its member count before any landed. A page is 'done' if a copy of its latest
    landing has that size, its own offset and all its members, 'missing' if it never landed,
    else 'redo'. ``landed_at`` is the time of the latest landing.
    """
    planned = bounded_broadcast(segments.where("member_count > 0").select("segment_id", "name", "member_count"))
    copies = page_copies(pages).join(planned.select("segment_id"), "segment_id", "left_semi")
    # The few copies that landed at one instant are kept together; earlier ones play no part.
    landings = copies.groupBy("segment_id", "page_no", "landed_at").agg(
        F.collect_set(F.struct("page_offset", "page_count", "n_members")).alias("copies"))
    latest = landings.groupBy("segment_id", "page_no").agg(F.max_by("copies", "landed_at").alias("copies"), F.max("landed_at").alias("landed_at"))
    sizes = latest.groupBy("segment_id").agg(F.max(F.array_max(F.transform("copies", lambda c: c["page_count"]))).alias("landed_size"))
    sized = planned.join(sizes, "segment_id", "left").withColumn("page_size", F.coalesce("landed_size", page_size("member_count")))
    numbered = expand_pages(sized, ceil_div("member_count", "page_size"))
    offset = (F.col("page_no") - 1) * F.col("page_size")
    numbered = numbered.withColumn("page_offset", offset.cast("bigint")).withColumn(
        "page_rows", F.least(F.col("page_size"), F.col("member_count") - F.col("page_offset")).cast("bigint"))

    def whole(copy: Column) -> Column:
        kept = kept_count(F.col("member_count"), copy["page_offset"], copy["n_members"])
        return (copy["page_count"] == F.col("page_size")) & (copy["page_offset"] == F.col("page_offset")) & (kept == F.col("page_rows"))

    state = F.when(F.col("copies").isNull(), "missing").when(F.exists("copies", whole), "done").otherwise("redo")
    return numbered.join(latest, ["segment_id", "page_no"], "left").select(
        "segment_id", "page_no", F.concat(remove_space("name"), F.lit("-part-"), F.col("page_no").cast("string"), F.lit(".csv")).alias("part_file"),
        "page_offset", "page_rows", state.alias("state"), "page_size", "landed_at", "name")


def members_of_pages(pages: DataFrame, done: DataFrame) -> DataFrame:
    """Members of the landed copies that made the pages ``done``, with ``place`` in their page."""
    wanted = bounded_broadcast(done.select("segment_id", "page_no", "part_file", "page_offset", "page_size", "page_rows", "landed_at"))
    copies = pages.withColumnRenamed("page_count", "page_size").join(wanted, ["segment_id", "page_no", "page_offset", "page_size", "landed_at"])
    # A page can have landed twice at one instant; any one whole copy serves.
    whole = copies.where(F.size("members") >= F.col("page_rows"))
    members = whole.select("segment_id", "page_no", "part_file", "page_rows", F.posexplode("members").alias("place", "_m"))
    return members.where(F.col("place") < F.col("page_rows")).dropDuplicates(["segment_id", "page_no", "place"])
