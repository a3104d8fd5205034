"""Deduplicating segments straight from their landed CSV files, and loading the result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.payloads import merge_fields_json
from rosterflow.functions.text import remove_space, trim_space
from rosterflow.operators.audiences import route_members
from rosterflow.operators.common import bounded_broadcast, materialize_small, stage_table
from rosterflow.operators.dedup import keep_best_priority, with_normalized_year
from rosterflow.schemas import MEMBER_COLUMNS, MERGED_FITMENTS_NAME, TAGS
from rosterflow.sources.csv_table import read_headers, read_rows


def csv_layouts(files: DataFrame, expected: Sequence[str] = MEMBER_COLUMNS) -> DataFrame:
    """Header layout of every file, whether it is ``expected``, and how many files share it."""
    # Written once, so that the files' contents are read once for both uses.
    headers = stage_table(read_headers(files), "csv-headers")
    alike = headers.groupBy("columns").agg(F.count(F.lit(1)).alias("files_alike"))
    return headers.join(bounded_broadcast(alike), "columns").select(
        "file_name", "has_bom", "columns",
        (F.col("columns") == F.array(*[F.lit(c) for c in expected])).alias("export_order"), "files_alike")


def listed_names(manifest: DataFrame) -> DataFrame:
    """Distinct segment names of the manifest: whether a fitment has the name, and its first
    position as a segment. Rows without a name are left out."""
    fitment = F.col("kind") == "fitment"
    named = manifest.where(F.col("segment_name").isNotNull() & F.col("kind").isin("segment", "fitment"))
    return named.groupBy("segment_name").agg(
        F.max(fitment).alias("is_fitment"), F.min(F.when(~fitment, F.col("pos"))).alias("first_pos"))


def files_of_names(files: DataFrame, names: DataFrame) -> DataFrame:
    """``(segment_name, file_name, size_bytes)`` of the files that belong to each name.

    A name owns ``<name>.csv`` and, with its white space removed, every
    ``<name>-part-<number>.csv``.
    """
    whole = F.regexp_extract("file_name", r"(?s)\A(.*)\.csv\z", 1)
    part = F.regexp_extract("file_name", r"(?s)\A(.*)-part-[0-9]+\.csv\z", 1)
    owned = files.where(F.endswith("file_name", F.lit(".csv"))).select(
        "file_name", F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.inline(F.array(
            F.struct(F.lit("whole").alias("_how"), whole.alias("_stem")),
            F.struct(F.lit("part").alias("_how"),
                     F.when(F.col("file_name").rlike(r"-part-[0-9]+\.csv\z"), part).alias("_stem")))))
    wanted = names.select("segment_name", F.inline(F.array(
        F.struct(F.lit("whole").alias("_how"), F.col("segment_name").alias("_stem")),
        F.struct(F.lit("part").alias("_how"), remove_space("segment_name").alias("_stem")))))
    return owned.join(bounded_broadcast(wanted), ["_how", "_stem"]).select("segment_name", "file_name", "size_bytes")


def csv_priorities(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """The listed files with the group they count for and its priority.

    All fitments form one group of priority 1. The other names follow by the bytes of their
    files, largest first, ties in manifest order. A name without files has one row with a
    NULL ``file_name``. The ranking sees one row per listed name.
    """
    names = listed_names(manifest)
    owned = materialize_small(files_of_names(files, names))
    sizes = owned.groupBy("segment_name").agg(F.sum("size_bytes").alias("_bytes"))
    by_size = Window.partitionBy("is_fitment").orderBy(
        F.coalesce("_bytes", F.lit(0)).desc(), "first_pos", "segment_name")
    ranked = names.join(sizes, "segment_name", "left").withColumn("_rank", F.row_number().over(by_size))
    return materialize_small(ranked.join(owned, "segment_name", "left").select(
        F.col("segment_name").alias("listed_name"), "file_name",
        F.when(F.col("is_fitment"), F.lit(MERGED_FITMENTS_NAME)).otherwise(F.col("segment_name")).alias("segment_name"),
        F.when(F.col("is_fitment"), F.lit(1)).otherwise(F.col("_rank") + 1).cast("bigint").alias("priority")))


def dedup_csv_files(files: DataFrame, priorities: DataFrame, columns: Sequence[str] = MEMBER_COLUMNS) -> DataFrame:
    """Rows of the listed CSV files, each kept only in the best-priority group holding it.

    ``priorities`` comes from ``csv_priorities``. Columns are found by header name, so their
    order in a file changes nothing. Repeats of a surviving row all survive.
    """
    targets = priorities.where(F.col("file_name").isNotNull()).select("file_name", "segment_name", "priority")
    listed = files.join(targets.select("file_name").distinct(), "file_name", "left_semi")
    # The rows feed both sides of the dedup; parsing them once pays for writing them.
    rows = stage_table(read_rows(listed, columns), "csv-rows").join(targets, "file_name")
    kept = keep_best_priority(with_normalized_year(rows), columns)
    return kept.select("segment_name", "priority", *columns)


def merge_listed_files(lines: DataFrame, files: DataFrame, columns: Sequence[str] = MEMBER_COLUMNS) -> DataFrame:
    """Rows of the files that a list names, one set for each line (pos, line) naming the file.

    Lines are stripped of surrounding white space and then equal a file name exactly. A line
    without a file gives no rows. A file named twice is read once and its rows are repeated.
    """
    named = bounded_broadcast(lines.select("pos", trim_space("line").alias("file_name")))
    listed = files.join(named.select("file_name").distinct(), "file_name", "left_semi")
    return read_rows(listed, columns).join(named, "file_name").select("pos", "file_name", *columns)


def _upload_text(column: str) -> Column:
    """A value as the upload reads it from CSV: blank is "", and spaces after a delimiter are
    skipped unless the value stands in quotes."""
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    return F.when(text.rlike('[,"\r\n]'), text).otherwise(F.ltrim(text))


def load_csv_rows(kept: DataFrame, manifest: DataFrame, registry: DataFrame, tags: Sequence[str] = TAGS) -> DataFrame:
    """Rows of deduplicated segment files as members of the audiences created for them.

    Manifest rows meet audiences by position; a name listed twice is loaded twice. The
    fitment group is not loaded. Fails when the registry is too short.
    """
    names = manifest.select("pos", "segment_name")
    routes = materialize_small(route_members(manifest, registry).join(names, "pos").select("pos", "list_id", "segment_name"))
    return kept.where(F.col("priority") > 1).join(routes, "segment_name").select(
        "pos", "list_id", "segment_name", _upload_text("email_address").alias("email_address"),
        _upload_text("status").alias("status"),
        merge_fields_json(tags, {t: _upload_text(t) for t in tags}).alias("merge_fields_json"))
