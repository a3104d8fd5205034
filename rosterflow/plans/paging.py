"""Paged-export queries and the page-export job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators import paging as ops
from rosterflow.plans.catalog import DEFAULT_SEGMENT_ID
from rosterflow.plans.dedup import write_partitioned
from rosterflow.schemas import MEMBER_COLUMNS
from rosterflow.sources.tables import Tables


def export_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page size and parts of every catalog segment."""
    return ops.export_plan(Tables(spark, data_dir).segments)


def page_ranges(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    """Every page of every catalog segment from offset ``start``."""
    return ops.page_ranges(Tables(spark, data_dir).segments, start)


def export_request_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """GET requests exporting every catalog segment page by page."""
    return ops.export_request_ops(Tables(spark, data_dir).segments)


def export_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landed segments have all their pages."""
    t = Tables(spark, data_dir)
    return ops.export_completeness(t.member_pages, t.segments)


def refetch_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page requests still needed to finish incomplete exports."""
    t = Tables(spark, data_dir)
    return ops.refetch_missing_pages(t.member_pages, t.segments)


def export_segments_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat rows of the segments whose pages all arrived."""
    t = Tables(spark, data_dir)
    return ops.export_segments_from_pages(t.member_pages, t.segments)


def flatten_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member of every landed page as a flat row."""
    return ops.flatten_members(Tables(spark, data_dir).member_pages)


def scan_member_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages read in order and trimmed to the reported member count."""
    t = Tables(spark, data_dir)
    return ops.scan_member_pages(t.member_pages, t.segments)


def scan_segment_members(spark: SparkSession, data_dir: str, segment_id: int = DEFAULT_SEGMENT_ID) -> DataFrame:
    """All landed rows of one segment."""
    rows = Tables(spark, data_dir).segment_rows
    return rows.where(F.col("segment_id") == segment_id).select(*MEMBER_COLUMNS)


def paginate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment's rows cut into numbered pages."""
    return ops.paginate_members(Tables(spark, data_dir).segment_rows)


def page_slice(spark: SparkSession, data_dir: str, segment_id: int = DEFAULT_SEGMENT_ID,
               offset: int = 100, count: int = 50) -> DataFrame:
    """``count`` rows of one segment from place ``offset``."""
    return ops.page_slice(Tables(spark, data_dir).segment_rows, segment_id, offset, count)


def run_export_from_pages(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Landed pages to segment tables; writes ``progress``, ``redo`` and ``segments`` (partitioned)."""
    t = Tables(spark, data_dir)
    out = out_dir.rstrip("/")
    paths = {name: f"{out}/{name}" for name in ("progress", "redo", "segments")}
    ops.export_completeness(t.member_pages, t.segments).write.mode("overwrite").parquet(paths["progress"])
    # The redo list is read from the written progress table instead of recomputing it.
    progress = spark.read.parquet(paths["progress"])
    ops.refetch_from_progress(progress, t.segments).write.mode("overwrite").parquet(paths["redo"])
    write_partitioned(ops.export_segments_from_pages(t.member_pages, t.segments), paths["segments"], "segment_id")
    return paths
