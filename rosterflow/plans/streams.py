"""Streaming queries over the landed tables, run until caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterflow.sources.tables import Tables, table_path
from rosterflow.streaming import batches, exports, pages
from rosterflow.streaming.common import StreamRun


def ingest_pages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member pages flattened into a member table as they land."""
    t = Tables(spark, data_dir)
    return pages.ingest_pages_stream(spark, table_path(data_dir, "member_pages"), t.segments)


def stream_export_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export completeness per segment, tracked as pages land."""
    t = Tables(spark, data_dir)
    return pages.stream_export_progress(spark, table_path(data_dir, "member_pages"), t.segments)


def stream_batch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly finished batches and operations from the status stream."""
    return batches.stream_batch_throughput(spark, table_path(data_dir, "batch_snapshots"))


def decode_finished_export_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each export batch's result archive, decoded once when it finishes."""
    t = Tables(spark, data_dir)
    return batches.decode_finished_export_batches(
        spark, table_path(data_dir, "batch_snapshots"), t.result_archives
    )


def verify_batch_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each finished export's archive landed and delivered its whole segment."""
    t = Tables(spark, data_dir)
    return exports.verify_batch_exports(
        spark, table_path(data_dir, "batch_snapshots"), table_path(data_dir, "result_archives"), t.segments)


def run_verify_batch_exports(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Check what landed since the last run with the same ``out_dir``.

    Writes ``report`` and ``download_again``, the archives that are missing or damaged.
    """
    out = out_dir.rstrip("/")
    paths = {name: f"{out}/{name}" for name in ("report", "download_again")}
    run = StreamRun(checkpoint=f"{out}/checkpoint", output=f"{out}/log")
    exports.verify_batch_exports(
        spark, table_path(data_dir, "batch_snapshots"), table_path(data_dir, "result_archives"),
        Tables(spark, data_dir).segments, run).write.mode("overwrite").parquet(paths["report"])
    spark.read.parquet(paths["report"]).where("state != 'read'").select(
        "batch_id", "archive_name", "state").write.mode("overwrite").parquet(paths["download_again"])
    return paths
