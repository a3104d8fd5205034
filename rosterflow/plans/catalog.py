"""Manifest and catalog queries, and the export-planning job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.text import file_stem_before_dot, remove_space
from rosterflow.operators import catalog as ops
from rosterflow.operators import listings
from rosterflow.operators.paging import plan_pages
from rosterflow.schemas import DEFAULT_TEMPLATE_NAME
from rosterflow.sources.tables import Tables

# The segment the single-segment reports read by default: the all-active-owners segment.
DEFAULT_SEGMENT_ID = 7000000000001


def scan_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest as typed rows in file order."""
    return ops.scan_manifest(Tables(spark, data_dir).manifest)


def validate_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manifest row checked against the segment catalog."""
    t = Tables(spark, data_dir)
    return ops.validate_manifest(t.manifest, t.segments)


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported and landed sizes of every catalog segment."""
    t = Tables(spark, data_dir)
    return ops.segment_counts(t.segments, t.segment_rows)


def segment_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed catalog segments by reported size, smallest first."""
    t = Tables(spark, data_dir)
    return ops.segment_size_report(t.manifest, t.segments)


def nonempty_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog segments split into exportable and empty."""
    return ops.nonempty_segments(Tables(spark, data_dir).segments)


def scan_segments(spark: SparkSession, data_dir: str, segment_id: int = DEFAULT_SEGMENT_ID) -> DataFrame:
    """The segments of the audience owning ``segment_id``."""
    segments = Tables(spark, data_dir).segments
    list_id = ops.segment_list_id(segments, segment_id)
    return ops.scan_segments(segments, list_id)


def scan_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All audiences as (list_id, name)."""
    return ops.scan_audiences(Tables(spark, data_dir).audiences)


def lookup_audience(spark: SparkSession, data_dir: str, template_name: str = DEFAULT_TEMPLATE_NAME) -> DataFrame:
    """The template audience with the settings new audiences copy."""
    audiences = Tables(spark, data_dir).audiences
    try:
        list_id = ops.audience_id_by_name(audiences, template_name)
    except ops.UnknownAudienceError:
        return ops.lookup_audience(audiences, "").limit(0)
    return ops.lookup_audience(audiences, list_id)


def catalog_from_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment catalog as the landed listing responses give it."""
    return listings.segment_catalog(listings.parse_listings(Tables(spark, data_dir).service_listings))


def run_catalog_from_listings(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Rebuild the catalog; writes ``audiences``, ``segments``, ``batches`` and ``errors``
    (responses that hold no listing)."""
    out = out_dir.rstrip("/")
    parsed = listings.parse_listings(Tables(spark, data_dir).service_listings)
    tables = {
        "audiences": listings.latest_items(parsed, "lists"),
        "segments": listings.segment_catalog(parsed),
        "batches": listings.latest_items(parsed, "batches"),
        "errors": listings.error_responses(parsed),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")
    return {name: f"{out}/{name}" for name in tables}


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each segment's audience, name and member count in the landed listings."""
    return listings.segment_versions(listings.segment_states(listings.parse_listings(Tables(spark, data_dir).service_listings)))


def run_segment_history(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Extend the history by the listings that landed since the last run with the same ``out_dir``.

    Writes ``states``, a log of what each listing says, and ``history``. The history comes from
    the whole log, so a listing that lands late takes its place in time.
    """
    out = out_dir.rstrip("/")
    paths = {"states": f"{out}/states", "history": f"{out}/history"}
    states = listings.segment_states(listings.parse_listings(Tables(spark, data_dir).service_listings))
    states.limit(0).write.mode("append").parquet(paths["states"])
    known = spark.read.parquet(paths["states"]).select("response_id", "fetched_at").distinct()
    states.join(known, ["response_id", "fetched_at"], "left_anti").select(states.columns).write.mode("append").parquet(paths["states"])
    listings.segment_versions(spark.read.parquet(paths["states"])).write.mode("overwrite").parquet(paths["history"])
    return paths


def export_candidates(manifest: DataFrame, segments: DataFrame) -> DataFrame:
    """Listed ids (either kind) whose catalog name matches a listing exactly."""
    checked = ops.validate_manifest(manifest, segments).where(F.col("check") == "ok")
    ok_ids = checked.select("segment_id").distinct()
    return segments.join(ok_ids, "segment_id", "left_semi").select("segment_id", "member_count")


def plan_segment_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page to request for the valid, non-empty listed segments."""
    t = Tables(spark, data_dir)
    return plan_pages(export_candidates(t.manifest, t.segments))


def run_plan_export(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Export planning end to end; writes ``checks``, ``empty``, ``size_report`` and ``pages``."""
    t = Tables(spark, data_dir)
    out = out_dir.rstrip("/")
    paths = {name: f"{out}/{name}" for name in ("checks", "empty", "size_report", "pages")}
    ops.validate_manifest(t.manifest, t.segments).write.mode("overwrite").parquet(paths["checks"])
    listed = ops.listed_catalog_segments(t.manifest, t.segments)
    listed.where(F.col("member_count") == 0).write.mode("overwrite").parquet(paths["empty"])
    ops.segment_size_report(t.manifest, t.segments).write.mode("overwrite").parquet(paths["size_report"])
    plan_pages(export_candidates(t.manifest, t.segments)).write.mode("overwrite").parquet(paths["pages"])
    return paths




def artifact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names the export, dedup and upload steps derive from each segment name."""
    return names_of_artifacts(Tables(spark, data_dir).segments)


def names_of_artifacts(segments: DataFrame, page_no: int = 1) -> DataFrame:
    """``<name>.csv``; ``<name without white space>-part-<page>.csv``; ``<text before the first dot>.json``."""
    csv_name = F.concat(F.col("name"), F.lit(".csv"))
    return segments.select(
        "segment_id",
        csv_name.alias("csv_name"),
        F.concat(remove_space("name"), F.lit(f"-part-{page_no}.csv")).alias("part_name"),
        F.concat(file_stem_before_dot(csv_name), F.lit(".json")).alias("json_name"),
    )


def export_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """GET requests of a batch export: every audience's member list and every segment's members."""
    from rosterflow.operators.operations import export_batch_ops

    t = Tables(spark, data_dir)
    ops_df = export_batch_ops(t.audiences, t.segments)
    return ops_df.select("list_id", "segment_id", "method", "path", F.col("params.count").alias("count"),
                         F.col("params.offset").alias("offset"))


def segment_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog segment and member status: landed rows and distinct e-mail keys."""
    from rosterflow.functions.text import email_key

    t = Tables(spark, data_dir)
    counts = t.segment_rows.groupBy("segment_id", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(email_key()).cast("bigint").alias("distinct_emails"),
    )
    return counts.join(t.segments.select("segment_id"), "segment_id", "left_semi")
