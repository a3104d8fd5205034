"""Batch status and result-archive queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators import batches as ops
from rosterflow.sources import archives
from rosterflow.sources.tables import Tables


def batch_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest status of every batch."""
    return ops.batch_status_report(Tables(spark, data_dir).batch_snapshots)


def first_finished_batch(snapshots: DataFrame) -> str | None:
    """The smallest batch id with a finished snapshot."""
    row = snapshots.where(F.col("status") == "finished").agg(F.min("batch_id").alias("b")).first()
    return row["b"] if row else None


def lookup_batch(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """Status and result URL of one batch (default: the first finished one)."""
    snapshots = Tables(spark, data_dir).batch_snapshots
    return ops.lookup_batch(snapshots, batch_id or first_finished_batch(snapshots))


def batch_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished batches, operations and error share per audience and operation."""
    return ops.batch_error_summary(Tables(spark, data_dir).batch_snapshots)


def stalled_batches(spark: SparkSession, data_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """Unfinished batches idle for over ``gap_seconds`` as of the latest poll."""
    snapshots = Tables(spark, data_dir).batch_snapshots
    as_of = snapshots.agg(F.max("polled_at").alias("t")).first()["t"]
    return ops.stalled_batches(snapshots, as_of, gap_seconds)


def archive_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive file name of every result URL."""
    return ops.archive_names(Tables(spark, data_dir).batch_snapshots)


def scan_batch_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry of every downloaded result archive."""
    return archives.scan_batch_archives(Tables(spark, data_dir).result_archives)


def pick_data_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest entry of each archive."""
    return archives.pick_data_entry(Tables(spark, data_dir).result_archives).select("file_name", "entry_name", "size")


def decode_batch_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of every result in each archive's data entry, in batch column order."""
    return archives.read_members(Tables(spark, data_dir).result_archives)
