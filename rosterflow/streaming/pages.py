"""Landed member pages as a stream: flattened member table and export progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.common import bounded_broadcast
from rosterflow.operators.paging import completeness_from_summary, member_columns, page_copies, summary_of_copies
from rosterflow.streaming.common import StreamRun, file_stream, run_until_caught_up, start, write_batch

# Batch number of a compacted log, below that of any micro-batch.
COMPACTED = -1


def _flatten_batch(pages: DataFrame, counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(page copies, kept members) of one micro-batch of landed pages.

    A copy is identified by (segment_id, page_no, landed_at); repeats of it in the batch
    are read once.
    """
    pages = pages.dropDuplicates(["segment_id", "page_no", "landed_at"])
    copies = pages.select("segment_id", "page_no", "landed_at")
    exploded = pages.join(counts, "segment_id").select(
        "segment_id", "page_no", "page_offset", "landed_at", "member_count",
        F.posexplode("members").alias("_i", "_m"),
    )
    position = F.col("page_offset") + F.col("_i")
    members = exploded.where(position < F.col("member_count")).select(
        "segment_id", "page_no", position.cast("bigint").alias("position"), "landed_at",
        *member_columns("_m", blank_as_null=True),
    )
    return copies, members


def ingest_pages(spark: SparkSession, pages_path: str, segments: DataFrame, run: StreamRun,
                 max_files: int | None = None, available_now: bool = True):
    """Flatten pages as they land into a member log; returns the started query.

    Each micro-batch writes the page copies it saw and their kept members (position below
    the segment's member_count) under its batch number, so a replayed batch overwrites its
    own earlier output.
    """
    schema = spark.read.parquet(pages_path).schema
    stream = file_stream(spark, pages_path, schema, max_files)
    counts = bounded_broadcast(segments.select("segment_id", "member_count"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        copies, members = _flatten_batch(batch, counts)
        write_batch(copies, f"{run.output}/copies", batch_id)
        write_batch(members, f"{run.output}/members", batch_id)

    return start(stream.writeStream.foreachBatch(sink), run.checkpoint, available_now)


def latest_copies(spark: SparkSession, run: StreamRun) -> DataFrame:
    """For each page the copy that landed last, and the latest micro-batch that held it."""
    copies = spark.read.parquet(f"{run.output}/copies")
    return copies.groupBy("segment_id", "page_no").agg(F.max(F.struct("landed_at", "batch")).alias("_c")).select(
        "segment_id", "page_no", "_c.landed_at", "_c.batch")


def ingested_members(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The member table so far: for each page only the members of its latest landed copy.

    When the same copy landed in several micro-batches, the latest micro-batch's rows are used.
    """
    members = spark.read.parquet(f"{run.output}/members")
    kept = members.join(latest_copies(spark, run), ["segment_id", "page_no", "landed_at", "batch"], "left_semi")
    return kept.select("segment_id", "page_no", "position", "landed_at", *[
        c for c in members.columns if c not in ("segment_id", "page_no", "position", "landed_at", "batch")])


def compact_pages(spark: SparkSession, run: StreamRun, output: str) -> StreamRun:
    """Copy the log of a stopped ingest to ``output`` without superseded pages.

    Returns the run to go on with: the same checkpoint, writing to ``output``. A micro-batch
    that is replayed after the copy replaces its rows there. The old log stays as it is.
    """
    latest = latest_copies(spark, run)
    for name, rows in (("copies", latest), ("members", ingested_members(spark, run))):
        write_batch(rows.drop("batch"), f"{output}/{name}", COMPACTED)
    return StreamRun(run.checkpoint, output)


def ingest_pages_stream(spark: SparkSession, pages_path: str, segments: DataFrame, run: StreamRun | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Run the page ingest until caught up and return the resolved member table."""
    run = run or StreamRun.fresh(spark, "ingest-pages")
    run_until_caught_up(ingest_pages(spark, pages_path, segments, run, max_files))
    return ingested_members(spark, run)


def track_export_progress(spark: SparkSession, pages_path: str, segments: DataFrame, run: StreamRun,
                          max_files: int | None = None, available_now: bool = True):
    """Log landed page copies, and with each trigger the new progress of the segments it touched.

    The log of copies, without their members, is the state. A trigger writes only folders of
    its own number, so a stop at any moment leaves the progress of the trigger before readable,
    and a replay replaces its own rows.
    """
    schema = spark.read.parquet(pages_path).schema
    stream = file_stream(spark, pages_path, schema, max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        log = f"{run.output}/landings"
        write_batch(page_copies(batch), log, batch_id)
        touched = spark.read.parquet(f"{log}/batch={batch_id}").select("segment_id").distinct()
        # A replayed trigger must not see what later ones logged.
        copies = spark.read.parquet(log).where(F.col("batch") <= batch_id).drop("batch")
        summary = summary_of_copies(copies.join(bounded_broadcast(touched), "segment_id", "left_semi"), segments)
        write_batch(completeness_from_summary(summary), f"{run.output}/progress", batch_id)

    return start(stream.writeStream.foreachBatch(sink), run.checkpoint, available_now)


def progress_table(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The newest progress of every segment of which a page landed."""
    log = spark.read.parquet(f"{run.output}/progress")
    latest = log.groupBy("segment_id").agg(F.max("batch").alias("batch"))
    return log.join(latest, ["segment_id", "batch"], "left_semi").drop("batch")


def stream_export_progress(spark: SparkSession, pages_path: str, segments: DataFrame, run: StreamRun | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Run the progress tracker until caught up and return the progress table."""
    run = run or StreamRun.fresh(spark, "export-progress")
    run_until_caught_up(track_export_progress(spark, pages_path, segments, run, max_files))
    return progress_table(spark, run)
