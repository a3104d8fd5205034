"""Batch status snapshots as a stream: hourly throughput and decoding finished exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.text import url_file_name
from rosterflow.operators.common import bounded_broadcast
from rosterflow.schemas import MEMBER_COLUMNS
from rosterflow.sources.archives import inspect_archives, read_members
from rosterflow.streaming.common import StreamRun, file_stream, run_until_caught_up, start, write_batch

# By default batches are remembered for good, so a snapshot counts however late it lands.
DEFAULT_LATENESS = None

# Archive names that are sent to the scan as a filter.
MAX_FILTERED_NAMES = 5000
# Batch number under which the last look at late archives is logged.
LATE = -1


def finished_once(snapshots: DataFrame, lateness: str | None, operation: str | None = None) -> DataFrame:
    """Each batch once, from the first finished snapshot that arrives for it.

    Without ``lateness`` the state store keeps one small key per finished batch, so a
    repeated or late snapshot of a batch is never counted again, also across restarts.
    With ``lateness`` (e.g. "4 days") a watermark on completed_at bounds that state: a
    batch is forgotten once the watermark passes it, and snapshots completed before the
    watermark are dropped.
    """
    done = snapshots.where(F.col("status") == "finished")
    if operation:
        done = done.where(F.col("operation") == operation)
    if lateness:
        return done.withWatermark("completed_at", lateness).dropDuplicatesWithinWatermark(["batch_id"])
    return done.dropDuplicates(["batch_id"])


def track_throughput(spark: SparkSession, snapshots_path: str, run: StreamRun, max_files: int | None = None,
                     available_now: bool = True):
    """Log the first finished snapshot of each batch in every trigger.

    Which snapshot of a batch is its first is settled when the log is read, so neither the
    order of the rows in a trigger nor a snapshot that lands late or again changes a count.
    """
    schema = spark.read.parquet(snapshots_path).schema
    finished = file_stream(spark, snapshots_path, schema, max_files).where(F.col("status") == "finished")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(first_finished(batch), f"{run.output}/finished", batch_id)

    return start(finished.writeStream.foreachBatch(sink), run.checkpoint, available_now)


def first_finished(snapshots: DataFrame) -> DataFrame:
    """Of each batch's finished snapshots the one received first; ties: polled, then completed first."""
    fields = ("received_at", "polled_at", "completed_at", "operation", "finished_operations", "errored_operations")
    return snapshots.groupBy("batch_id").agg(F.min(F.struct(*fields)).alias("_f")).select("batch_id", "_f.*")


def throughput_table(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Finished batches and their operations by hour of completion and operation type."""
    finished = first_finished(spark.read.parquet(f"{run.output}/finished"))
    # date_trunc keeps a batch without completed_at, under a NULL hour; window() would drop it.
    return finished.groupBy(F.date_trunc("hour", "completed_at").alias("window_start"), "operation").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_batches"),
        F.sum("finished_operations").cast("bigint").alias("operations_finished"),
        F.sum("errored_operations").cast("bigint").alias("operations_errored"))


def stream_batch_throughput(spark: SparkSession, snapshots_path: str, run: StreamRun | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Run the throughput stream until caught up and return the hourly table."""
    run = run or StreamRun.fresh(spark, "batch-throughput")
    run_until_caught_up(track_throughput(spark, snapshots_path, run, max_files))
    return throughput_table(spark, run)


def decode_finished_exports(spark: SparkSession, snapshots_path: str, archives: DataFrame, run: StreamRun,
                            lateness: str | None = DEFAULT_LATENESS, max_files: int | None = None,
                            available_now: bool = True):
    """Decode the result archive of each export batch once, when it first reports finished.

    Per micro-batch: the newly finished export batches are matched to their archive by
    file name (the URL's last path element), only those archives are read, and their
    members are written partitioned by batch_id with dynamic overwrite, so a replay
    replaces the same batches. Batches whose archive has not landed are logged in
    ``missing_archives`` and those with a damaged one in ``damaged_archives``; the stream goes
    on, and ``decode_late_archives`` takes both up once a good archive is there.
    """
    schema = spark.read.parquet(snapshots_path).schema
    stream = file_stream(spark, snapshots_path, schema, max_files)
    finished = finished_once(stream, lateness, "export").select(
        "batch_id", "segment_id", url_file_name("response_body_url").alias("file_name")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        landed = archives_named(archives, batch)
        damaged = _decode_batches(spark, batch, landed, run, str(batch_id))
        write_batch(damaged, f"{run.output}/damaged_archives", batch_id)
        missing = batch.join(landed.select("file_name"), "file_name", "left_anti")
        write_batch(missing, f"{run.output}/missing_archives", batch_id)
        batch.unpersist()

    return start(finished.writeStream.foreachBatch(sink), run.checkpoint, available_now)


def archives_named(archives: DataFrame, batches: DataFrame) -> DataFrame:
    """``archives`` with a ``file_name`` of ``batches``.

    The names of a usual micro-batch are few and go to the scan as a filter, so that the
    contents of other archives are skipped there; more names are joined.
    """
    names = batches.select("file_name").where("file_name is not null").distinct()
    some = [r["file_name"] for r in names.limit(MAX_FILTERED_NAMES + 1).collect()]
    if len(some) > MAX_FILTERED_NAMES:
        return archives.join(names, "file_name", "left_semi")
    return archives.where(F.col("file_name").isin(some))


def _decode_batches(spark: SparkSession, batches: DataFrame, archives: DataFrame, run: StreamRun, name: str) -> DataFrame:
    """Write the members of ``batches`` (batch_id, segment_id, file_name) whose archive is whole.

    Returns the other batches that have an archive, with the time it landed. Each archive is
    read to its end before any of its members is written.
    """
    path = f"{run.output}/checked_archives/{name}"
    inspect_archives(archives).write.mode("overwrite").parquet(path)
    checked = spark.read.parquet(path)
    whole = archives_named(archives, checked.where("state = 'read'"))
    members = read_members(whole, MEMBER_COLUMNS).join(bounded_broadcast(batches), "file_name")
    (members.select("batch_id", "segment_id", "result_index", "member_index", *MEMBER_COLUMNS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{run.output}/members"))
    return batches.join(checked.where("state = 'damaged'").select("file_name", "modified_at"), "file_name")


def decode_late_archives(spark: SparkSession, archives: DataFrame, run: StreamRun) -> None:
    """Decode the archives that landed, or landed again whole, after their batch was logged.

    Batches decoded before are left alone, so this can run as often as archives land.
    """
    done = decoded_members(spark, run).select("batch_id").distinct()
    waiting = spark.read.parquet(f"{run.output}/missing_archives").unionByName(
        spark.read.parquet(f"{run.output}/damaged_archives"), allowMissingColumns=True)
    waiting = waiting.groupBy("batch_id", "segment_id", "file_name").agg(F.max("modified_at").alias("seen")).join(done, "batch_id", "left_anti")
    newer = F.col("seen").isNull() | (F.col("modified_at") > F.col("seen"))
    landed = waiting.join(archives.select("file_name", "modified_at"), "file_name").where(newer).drop("modified_at", "seen").persist()
    if not landed.isEmpty():
        damaged = _decode_batches(spark, landed, archives_named(archives, landed), run, "late")
        write_batch(damaged, f"{run.output}/damaged_archives", LATE)
    landed.unpersist()


def decoded_members(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The decoded member table, in member-column order."""
    # Named types: the ids are folder names, which Spark would otherwise take for numbers.
    columns = ", ".join(f"{c} string" for c in MEMBER_COLUMNS)
    schema = f"segment_id long, result_index long, member_index long, {columns}, batch_id string"
    out = spark.read.schema(schema).parquet(f"{run.output}/members")
    return out.select("batch_id", "segment_id", "result_index", "member_index", *MEMBER_COLUMNS)


def decode_finished_export_batches(spark: SparkSession, snapshots_path: str, archives: DataFrame,
                                   run: StreamRun | None = None, lateness: str | None = DEFAULT_LATENESS,
                                   max_files: int | None = None) -> DataFrame:
    """Run the export decoder until caught up, late archives included, and return the members."""
    run = run or StreamRun.fresh(spark, "finished-exports")
    run_until_caught_up(decode_finished_exports(spark, snapshots_path, archives, run, lateness, max_files))
    decode_late_archives(spark, archives, run)
    return decoded_members(spark, run)
