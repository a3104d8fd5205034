"""Streaming jobs: the final table equals the batch result, and a restart loses or repeats nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rosterflow.plans import sql, streams
from rosterflow.sources.tables import Tables, table_path
from rosterflow.streaming import batches as batch_streams
from rosterflow.streaming import pages as page_streams
from rosterflow.streaming.common import StreamRun
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

STREAMS = {
    "ingest_pages_stream": streams.ingest_pages_stream,
    "stream_export_progress": streams.stream_export_progress,
    "stream_batch_throughput": streams.stream_batch_throughput,
}


def test_throughput_takes_the_first_finished_snapshot(spark, tmp_path):
    """Every batch finishes twice with other values, in files that one trigger reads together."""
    snapshots = spark.read.parquet(table_path(data_dir("sf0.01"), "batch_snapshots"))
    again = snapshots.where("status = 'finished'").selectExpr(
        "* except (completed_at, received_at, operation)", "completed_at + interval 3 hours as completed_at",
        "received_at + interval 1 hour as received_at", "'delete' as operation")
    # The later snapshots lie in the file that is read first.
    for rows in (again.select(snapshots.columns), snapshots):
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "landed"))
    got = batch_streams.stream_batch_throughput(spark, str(tmp_path / "landed"))
    assert_same_rows(rows_of_spark(got), rows_of_sql(duck(data_dir("sf0.01")), sql.load("stream_batch_throughput")), "finished twice")


def split_table(spark, source: str, order_col: str, parts: int) -> str:
    """Copy a table into ``parts`` files, one per slice of ``order_col``, landing in that order."""
    folder = tempfile.mkdtemp(prefix="landing-")
    df = spark.read.parquet(source)
    bounds = df.select(F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)).alias("_slice"), *df.columns)
    for i in range(1, parts + 1):
        piece = bounds.where(F.col("_slice") == i).drop("_slice")
        path = os.path.join(folder, f"part-{i:03d}")
        piece.coalesce(1).write.mode("overwrite").parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.rename(os.path.join(path, f), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def _stop_after(query, batches: int) -> None:
    import time

    while query.isActive and len(query.recentProgress) < batches:
        time.sleep(0.2)
    query.stop()


def test_page_ingest_survives_a_restart(spark):
    where = data_dir("sf0.01")
    t = Tables(spark, where)
    landing = split_table(spark, table_path(where, "member_pages"), "landed_at", 4)
    run = StreamRun.fresh(spark, "test-ingest")
    first = page_streams.ingest_pages(spark, landing, t.segments, run, max_files=1, available_now=False)
    _stop_after(first, 2)
    page_streams.run_until_caught_up(page_streams.ingest_pages(spark, landing, t.segments, run, max_files=1))
    got = rows_of_spark(page_streams.ingested_members(spark, run))
    want = rows_of_sql(duck(where), sql.load("ingest_pages_stream"))
    assert_same_rows(got, want, "ingest after restart")


def test_compacted_page_log_goes_on(spark, tmp_path):
    where = data_dir("odd")
    t = Tables(spark, where)
    landing = split_table(spark, table_path(where, "member_pages"), "landed_at", 3)
    run = StreamRun.fresh(spark, "test-compact")
    first = page_streams.ingest_pages(spark, landing, t.segments, run, max_files=1, available_now=False)
    _stop_after(first, 2)
    before = rows_of_spark(page_streams.ingested_members(spark, run))
    run = page_streams.compact_pages(spark, run, str(tmp_path / "log"))
    assert rows_of_spark(page_streams.ingested_members(spark, run)) == before
    copies = spark.read.parquet(f"{run.output}/copies")
    assert copies.count() == copies.select("segment_id", "page_no").distinct().count()
    page_streams.run_until_caught_up(page_streams.ingest_pages(spark, landing, t.segments, run, max_files=1))
    got = rows_of_spark(page_streams.ingested_members(spark, run))
    assert_same_rows(got, rows_of_sql(duck(where), sql.load("ingest_pages_stream")), "ingest after compaction")


def test_throughput_counts_late_and_repeated_snapshots_once(spark):
    where = data_dir("sf0.01")
    landing = split_table(spark, table_path(where, "batch_snapshots"), "received_at", 5)
    run = StreamRun.fresh(spark, "test-throughput")
    first = batch_streams.track_throughput(spark, landing, run, max_files=1, available_now=False)
    _stop_after(first, 2)
    batch_streams.run_until_caught_up(batch_streams.track_throughput(spark, landing, run, max_files=1))
    got = rows_of_spark(batch_streams.throughput_table(spark, run))
    want = rows_of_sql(duck(where), sql.load("stream_batch_throughput"))
    assert_same_rows(got, want, "throughput after restart")


def test_finished_exports_are_decoded_once(spark):
    where = data_dir("sf0.01")
    t = Tables(spark, where)
    landing = split_table(spark, table_path(where, "batch_snapshots"), "received_at", 3)
    run = StreamRun.fresh(spark, "test-exports")
    first = batch_streams.decode_finished_exports(spark, landing, t.result_archives, run, max_files=1,
                                                  available_now=False)
    _stop_after(first, 1)
    batch_streams.run_until_caught_up(
        batch_streams.decode_finished_exports(spark, landing, t.result_archives, run, max_files=1))
    got = batch_streams.decoded_members(spark, run)
    once = streams.decode_finished_export_batches(spark, where)
    assert rows_of_spark(got) == rows_of_spark(once)
    keys = got.groupBy("batch_id", "result_index", "member_index").count()
    assert keys.where(F.col("count") > 1).count() == 0
    finished = t.batch_snapshots.where((F.col("operation") == "export") & (F.col("status") == "finished"))
    decoded = {r["batch_id"] for r in got.select("batch_id").distinct().collect()}
    assert decoded <= {r["batch_id"] for r in finished.select("batch_id").distinct().collect()}
    missing = spark.read.parquet(f"{run.output}/missing_archives")
    assert not decoded & {r["batch_id"] for r in missing.select("batch_id").collect()}
