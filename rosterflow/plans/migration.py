"""The whole migration: export listed segments, deduplicate, create audiences, load members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.text import parse_long
from rosterflow.operators.audiences import route_members
from rosterflow.operators.catalog import validate_manifest
from rosterflow.operators.common import bounded_broadcast, materialize_small, stage_table
from rosterflow.operators.dedup import dedup_segments_by_size
from rosterflow.operators.operations import batch_ids, load_operations, nest_members
from rosterflow.operators.paging import export_segments_from_pages, requests_to_finish
from rosterflow.plans.audiences import DEFAULT_ID_SEED, write_new_audiences
from rosterflow.plans.dedup import write_partitioned
from rosterflow.schemas import DEFAULT_TEMPLATE_NAME, MEMBER_COLUMNS
from rosterflow.sources.files import read_registry
from rosterflow.sources.tables import Tables


def valid_listings(manifest: DataFrame, checks: DataFrame) -> DataFrame:
    """Manifest segments that name an audience and passed ``validate_manifest``."""
    wanted = manifest.where((F.col("kind") == "segment") & F.col("list_name").isNotNull())
    return wanted.join(checks.where("check = 'ok'").select("pos"), "pos", "left_semi")


def export_listed(listings: DataFrame, pages: DataFrame, segments: DataFrame) -> DataFrame:
    """Member rows of the listed segments whose landed pages are complete."""
    ids = bounded_broadcast(listings.select(parse_long("segment_id").alias("segment_id")).distinct())
    return export_segments_from_pages(pages.join(ids, "segment_id", "left_semi"), segments)


def migrate_segments_to_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member that the migration loads, with the manifest row whose audience gets it."""
    t = Tables(spark, data_dir)
    listings = materialize_small(valid_listings(t.manifest, validate_manifest(t.manifest, t.segments)))
    exported = stage_table(export_listed(listings, t.member_pages, t.segments), "migration-export")
    kept = dedup_segments_by_size(listings, exported)
    targets = bounded_broadcast(listings.select("pos", parse_long("segment_id").alias("segment_id"), "list_name"))
    return nest_members(kept).join(targets, "segment_id").select(
        "pos", "segment_id", "list_name", "email_address", "status", "merge_fields_json")


def run_migration(spark: SparkSession, data_dir: str, out_dir: str, run_id: str,
                  template_name: str = DEFAULT_TEMPLATE_NAME, seed: str = DEFAULT_ID_SEED) -> dict[str, str]:
    """Run the migration step by step; each step reads what the one before it wrote.

    Writes ``checks`` (every manifest row as ok, unknown_id or name_mismatch), ``redo`` (page
    requests that incomplete segments still need, also those that never landed), ``exported`` and ``kept`` (rows by segment,
    before and after deduplication), ``audiences``, ``merge_fields`` and ``registry`` (the
    created audiences), and ``operations`` (create-member requests, one batch per audience).
    """
    t = Tables(spark, data_dir)
    out = out_dir.rstrip("/")
    paths = {name: f"{out}/{name}" for name in ("checks", "redo", "exported", "kept", "operations")}
    validate_manifest(t.manifest, t.segments).write.mode("overwrite").parquet(paths["checks"])
    listings = valid_listings(t.manifest, spark.read.parquet(paths["checks"]))
    ids = listings.select(parse_long("segment_id").alias("segment_id")).distinct()
    listed = t.segments.join(ids, "segment_id", "left_semi")
    requests_to_finish(t.member_pages, listed).write.mode("overwrite").parquet(paths["redo"])

    member_schema = ", ".join(f"{c} string" for c in MEMBER_COLUMNS)
    write_partitioned(export_listed(listings, t.member_pages, t.segments), paths["exported"], "segment_id")
    exported = spark.read.schema(f"{member_schema}, segment_id bigint").parquet(paths["exported"])
    write_partitioned(dedup_segments_by_size(listings, exported), paths["kept"], "segment_id")
    kept = spark.read.schema(f"{member_schema.replace('YEAR string', 'YEAR int')}, segment_id bigint").parquet(paths["kept"])

    paths |= write_new_audiences(listings, t.audiences, t.merge_fields, out, template_name, seed)
    routes = materialize_small(route_members(listings, read_registry(spark, paths["registry"])))
    write_partitioned(batch_ids(load_operations(kept, routes), run_id), paths["operations"], "batch_id", "json")
    return paths
