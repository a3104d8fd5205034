"""Checking batch exports as their status snapshots and result archives land, in any order.

Two streams keep one log each: finished exports, and archives with what they hold. The report
joins the logs, so an export counts as missing only until its archive lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.text import url_file_name
from rosterflow.operators.common import bounded_broadcast
from rosterflow.sources.archives import inspect_archives
from rosterflow.streaming.common import StreamRun, file_stream, run_until_caught_up, start, write_batch


def track_finished_exports(spark: SparkSession, snapshots_path: str, run: StreamRun, max_files: int | None = None,
                           available_now: bool = True):
    """Log every finished snapshot of an export batch."""
    schema = spark.read.parquet(snapshots_path).schema
    finished = file_stream(spark, snapshots_path, schema, max_files).where(
        (F.col("operation") == "export") & (F.col("status") == "finished")
    ).select("batch_id", "received_at", "segment_id", "response_body_url")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{run.output}/finished", batch_id)

    return start(finished.writeStream.foreachBatch(sink), f"{run.checkpoint}/finished", available_now)


def track_archives(spark: SparkSession, archives_path: str, run: StreamRun, max_files: int | None = None,
                   available_now: bool = True):
    """Log whether each landed archive can be read, and how many members it delivers."""
    schema = spark.read.parquet(archives_path).schema
    landed = file_stream(spark, archives_path, schema, max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(inspect_archives(batch), f"{run.output}/archives", batch_id)

    return start(landed.writeStream.foreachBatch(sink), f"{run.checkpoint}/archives", available_now)


def export_report(spark: SparkSession, segments: DataFrame, run: StreamRun) -> DataFrame:
    """One row per finished export: its archive's state, the members it delivered and those expected.

    The first snapshot to arrive gives a batch's segment and archive; an archive that landed
    again counts as it landed last.
    """
    first = spark.read.parquet(f"{run.output}/finished").groupBy("batch_id").agg(
        F.min(F.struct("received_at", "segment_id", "response_body_url")).alias("_f"))
    archives = spark.read.parquet(f"{run.output}/archives").groupBy(F.col("file_name").alias("archive_name")).agg(
        F.max(F.struct("modified_at", "state", "members")).alias("_a"))
    batches = first.select("batch_id", "_f.segment_id", url_file_name("_f.response_body_url").alias("archive_name"))
    counts = bounded_broadcast(segments.select("segment_id", "member_count"))
    return batches.join(archives, "archive_name", "left").join(counts, "segment_id", "left").select(
        "batch_id", "segment_id", "archive_name", F.coalesce("_a.state", F.lit("missing")).alias("state"),
        F.col("_a.members").alias("members"), "member_count",
        F.coalesce(F.col("_a.members") >= F.col("member_count"), F.lit(False)).alias("complete"))


def verify_batch_exports(spark: SparkSession, snapshots_path: str, archives_path: str, segments: DataFrame,
                         run: StreamRun | None = None, max_files: int | None = None) -> DataFrame:
    """Run both streams until caught up and return the report."""
    run = run or StreamRun.fresh(spark, "export-check")
    running = [track_finished_exports(spark, snapshots_path, run, max_files),
               track_archives(spark, archives_path, run, max_files)]
    for query in running:
        run_until_caught_up(query)
    return export_report(spark, segments, run)
