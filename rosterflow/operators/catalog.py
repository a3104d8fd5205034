"""The manifest and the segment and audience catalogs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.text import parse_long
from rosterflow.operators.common import bounded_broadcast


def scan_manifest(manifest: DataFrame) -> DataFrame:
    """Typed manifest rows: parsed ``segment_id`` beside the text as typed, and ``rank`` in file order.

    The rank window sees the whole manifest in one task; a manifest is a hand-made list.
    """
    return manifest.select(
        "pos",
        F.row_number().over(Window.orderBy("pos")).cast("bigint").alias("rank"),
        parse_long("segment_id").alias("segment_id"),
        F.col("segment_id").alias("segment_id_text"),
        "segment_name", "list_name", "kind",
    )


def validate_manifest(manifest: DataFrame, segments: DataFrame) -> DataFrame:
    """Each manifest row checked against the catalog: 'ok', 'name_mismatch' or 'unknown_id'."""
    catalog = bounded_broadcast(segments.select("segment_id", F.col("name").alias("catalog_name")))
    typed = manifest.select("pos", parse_long("segment_id").alias("segment_id"), "segment_name")
    joined = typed.join(catalog, "segment_id", "left")
    check = (
        F.when(F.col("catalog_name").isNull(), F.lit("unknown_id"))
        .when(F.col("segment_name").isNull() | (F.col("segment_name") != F.col("catalog_name")), F.lit("name_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("pos", "segment_id", "segment_name", "catalog_name", check.alias("check"))


def segment_counts(segments: DataFrame, rows: DataFrame) -> DataFrame:
    """Per catalog segment: reported member_count, landed rows and distinct e-mail keys."""
    from rosterflow.functions.text import email_key

    landed = rows.groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct(email_key()).alias("distinct_emails"),
    )
    return segments.join(landed, "segment_id", "left").select(
        "segment_id", "name", "kind", "member_count",
        F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
        F.coalesce("distinct_emails", F.lit(0)).cast("bigint").alias("distinct_emails"),
    )


def listed_catalog_segments(manifest: DataFrame, segments: DataFrame) -> DataFrame:
    """Distinct parsed manifest ids of either kind that exist in the catalog, with first position."""
    listed = (
        manifest.select(parse_long("segment_id").alias("segment_id"), "pos")
        .where(F.col("segment_id").isNotNull())
        .groupBy("segment_id").agg(F.min("pos").alias("first_pos"))
    )
    return listed.join(segments.select("segment_id", "name", "member_count"), "segment_id")


def segment_size_report(manifest: DataFrame, segments: DataFrame) -> DataFrame:
    """Listed catalog segments by reported member count, smallest first, indexed from 0."""
    listed = listed_catalog_segments(manifest, segments)
    w = Window.orderBy(F.col("member_count").asc(), F.col("first_pos").asc(), F.col("segment_id").asc())
    return listed.select(
        (F.row_number().over(w) - 1).cast("bigint").alias("idx"), "segment_id", "name", "member_count"
    )


def nonempty_segments(segments: DataFrame) -> DataFrame:
    """Catalog segments flagged ``exportable`` when the service reports members."""
    return segments.select("segment_id", "name", "member_count",
                           (F.col("member_count") != 0).alias("exportable"))


def scan_segments(segments: DataFrame, list_id: str) -> DataFrame:
    """Segments of one audience."""
    return segments.where(F.col("list_id") == list_id).select("segment_id", "name", "kind", "member_count")


def scan_audiences(audiences: DataFrame, fields: Sequence[str] = ("list_id", "name")) -> DataFrame:
    """All audiences projected to ``fields``."""
    return audiences.select(*fields)


TEMPLATE_SETTINGS = ("contact", "campaign_defaults", "permission_reminder", "email_type_option")


def lookup_audience(audiences: DataFrame, list_id: str) -> DataFrame:
    """One audience by id with the settings a new audience copies from it (no row if unknown)."""
    return audiences.where(F.col("list_id") == list_id).select("list_id", "name", *TEMPLATE_SETTINGS)


class UnknownAudienceError(LookupError):
    """No audience has the name, or no segment the id, that a job was given."""


def audience_id_by_name(audiences: DataFrame, name: str) -> str:
    """The list_id of the audience with exactly this name (the smallest id if several).

    An unknown name is an error: as a filter, a missing id would match no row and empty tables.
    """
    found = audiences.where(F.col("name") == name).agg(F.min("list_id").alias("id")).first()["id"]
    if found is None:
        raise UnknownAudienceError(f"no audience is named {name!r}")
    return found


def segment_list_id(segments: DataFrame, segment_id: int) -> str:
    """The audience that owns a catalog segment; a segment that none owns is an error."""
    row = segments.where(F.col("segment_id") == segment_id).select("list_id").first()
    if row is None or row["list_id"] is None:
        raise UnknownAudienceError(f"no audience owns segment {segment_id}")
    return row["list_id"]
