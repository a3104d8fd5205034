"""Batch operations: status snapshots and downloaded result archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.text import url_file_name
from rosterflow.schemas import BATCH_STATUS_ORDER

SNAPSHOT_FIELDS = (
    "list_id", "segment_id", "operation", "status", "total_operations", "finished_operations",
    "errored_operations", "submitted_at", "completed_at", "response_body_url", "received_at",
)


def status_rank(status: str | Column = "status") -> Column:
    """Position of a status in the order a batch moves through (0 if unknown)."""
    c = F.col(status) if isinstance(status, str) else status
    return F.array_position(F.array(*[F.lit(s) for s in BATCH_STATUS_ORDER]), c)


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each batch's latest snapshot: greatest polled_at, then later status, then more finished ops.

    A partial aggregate over a struct whose leading fields are the ordering, so the pick
    is deterministic and a batch polled many times never gathers in one task. Also
    reports ``n_snapshots``, the batch's distinct rows.
    """
    fields = [c for c in SNAPSHOT_FIELDS if c in snapshots.columns]
    ordered = F.struct(
        "polled_at", status_rank().alias("_rank"), "finished_operations", *[c for c in fields if c != "finished_operations"]
    )
    whole_row = F.struct(*snapshots.columns)
    agg = snapshots.groupBy("batch_id").agg(
        F.max(ordered).alias("_s"), F.count_distinct(whole_row).alias("n_snapshots")
    )
    return agg.select(
        "batch_id", *[F.col(f"_s.{c}").alias(c) for c in fields],
        F.col("_s.polled_at").alias("last_polled_at"), F.col("n_snapshots").cast("bigint").alias("n_snapshots"),
    )


def batch_status_report(snapshots: DataFrame) -> DataFrame:
    """Latest status of every batch with counters, times, result file name and snapshot count."""
    latest = latest_snapshots(snapshots)
    return latest.select(
        "batch_id", "list_id", "operation", "status", "total_operations", "finished_operations",
        "errored_operations", "submitted_at", "completed_at", "response_body_url",
        url_file_name("response_body_url").alias("archive_name"), "n_snapshots",
    )


def lookup_batch(snapshots: DataFrame, batch_id: str) -> DataFrame:
    """Status and result URL of one batch, from its latest snapshot."""
    return latest_snapshots(snapshots.where(F.col("batch_id") == batch_id)).select(
        "batch_id", "status", "response_body_url"
    )


def batch_error_summary(snapshots: DataFrame) -> DataFrame:
    """Per audience and operation: finished batches, operation sums and the error share."""
    done = latest_snapshots(snapshots).where(F.col("status") == "finished")
    agg = done.groupBy("list_id", "operation").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_batches"),
        F.sum("total_operations").cast("bigint").alias("total"),
        F.sum("finished_operations").cast("bigint").alias("finished"),
        F.sum("errored_operations").cast("bigint").alias("errored"),
    )
    return agg.withColumn(
        "error_rate", F.when(F.col("total") != 0, F.col("errored").cast("double") / F.col("total"))
    )


def stalled_batches(snapshots: DataFrame, as_of, gap_seconds: int = 3600) -> DataFrame:
    """Unfinished batches not polled within ``gap_seconds`` before ``as_of``."""
    latest = latest_snapshots(snapshots)
    as_of_col = F.lit(as_of).cast("timestamp")
    idle = (F.unix_micros(as_of_col) - F.unix_micros("last_polled_at"))
    return latest.where(
        (F.col("status") != "finished") & (idle > gap_seconds * 1_000_000)
    ).select(
        "batch_id", "list_id", "operation", "status", "last_polled_at",
        F.floor(idle / 1_000_000).cast("bigint").alias("idle_seconds"),
    )


def archive_names(snapshots: DataFrame) -> DataFrame:
    """Distinct result URLs with the archive file name each one links to."""
    urls = snapshots.where(F.col("response_body_url").isNotNull()).select(
        F.col("response_body_url").alias("url")
    ).distinct()
    return urls.select("url", url_file_name("url").alias("archive_name"))
