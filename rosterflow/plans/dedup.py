"""Deduplication queries and the dedup job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.text import normalize_year as normalize_year_expr
from rosterflow.operators import dedup as ops
from rosterflow.functions.text import parse_long
from rosterflow.operators.catalog import validate_manifest
from rosterflow.operators.common import bounded_broadcast
from rosterflow.sources.tables import Tables


def _largest_two(rows: DataFrame) -> tuple[int, int]:
    """The segments with the most rows and the second most (ties: smaller id)."""
    counts = rows.groupBy("segment_id").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("segment_id").asc()).limit(2).collect()
    if len(top) < 2:
        raise ValueError("need at least two segments with rows")
    return top[0]["segment_id"], top[1]["segment_id"]


def dedup_segments_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member row kept only in the largest listed segment holding it."""
    t = Tables(spark, data_dir)
    return ops.dedup_segments_by_size(t.manifest, t.segment_rows)


def dedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed segment: size, priority, rows in, rows out and removed."""
    t = Tables(spark, data_dir)
    return ops.dedup_summary(t.manifest, t.segment_rows)


def dedup_fitments_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dedup with all fitments merged into one group of first priority."""
    t = Tables(spark, data_dir)
    return ops.dedup_fitments_first(t.manifest, t.segment_rows)


def dedup_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each e-mail kept only in the largest listed segment holding it."""
    t = Tables(spark, data_dir)
    return ops.dedup_by_email(t.manifest, t.segment_rows)


def segment_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and CSV bytes of every catalog segment."""
    t = Tables(spark, data_dir)
    return ops.segment_sizes(t.segment_rows, t.segments.select("segment_id"))


def segment_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed segments ranked by CSV size, largest first, ties in manifest order."""
    t = Tables(spark, data_dir)
    return ops.segment_priority(t.manifest, t.segment_rows).select("segment_id", "size_bytes", "priority")


def normalize_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw YEAR text with the integer year used for matching."""
    t = Tables(spark, data_dir)
    raw = t.segment_rows.select(F.col("YEAR").alias("year_raw")).distinct()
    return raw.select("year_raw", normalize_year_expr("year_raw").alias("year"))


def union_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the listed segments, one copy per listing."""
    t = Tables(spark, data_dir)
    return ops.listed_rows(t.manifest, t.segment_rows)


def merge_fitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All listed fitments concatenated into one segment."""
    t = Tables(spark, data_dir)
    return ops.merge_fitments(t.manifest, t.segment_rows)


def compare_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer comparison of the two largest segments."""
    t = Tables(spark, data_dir)
    rows = t.segment_rows
    a, b = _largest_two(rows)
    return ops.compare_segments(rows.where(F.col("segment_id") == a), rows.where(F.col("segment_id") == b))


def remove_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the second-largest segment with no full match in the largest."""
    t = Tables(spark, data_dir)
    rows = t.segment_rows
    a, b = _largest_two(rows)
    return ops.remove_duplicates(rows.where(F.col("segment_id") == a), rows.where(F.col("segment_id") == b))


def identical_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of segments holding exactly the same rows."""
    return ops.identical_segments(Tables(spark, data_dir).segment_rows)


def segment_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared distinct rows of every pair of overlapping segments."""
    return ops.segment_overlap_matrix(Tables(spark, data_dir).segment_rows)


def near_copy_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of segments whose e-mail sets are nearly the same."""
    return ops.near_copy_segments(Tables(spark, data_dir).segment_rows)


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct e-mails per segment."""
    return ops.approx_distinct_members(Tables(spark, data_dir).segment_rows)


def run_dedup(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The dedup step end to end: read, report, deduplicate and write.

    Writes under ``out_dir``: ``unknown_ids`` (manifest rows naming no catalog segment),
    ``kept`` (surviving rows, partitioned by segment_id) and ``summary`` (size, priority,
    rows in and out per listed segment, empty ones included). Priorities are computed once
    and the summary counts the written table, so member rows are deduplicated only once.
    """
    t = Tables(spark, data_dir)
    out = out_dir.rstrip("/")
    paths = {name: f"{out}/{name}" for name in ("unknown_ids", "summary", "kept")}
    checks = validate_manifest(t.manifest, t.segments)
    checks.where(F.col("check") == "unknown_id").write.mode("overwrite").parquet(paths["unknown_ids"])
    priority = ops.segment_priority(t.manifest, t.segment_rows)
    write_partitioned(ops.dedup_segments_by_size(t.manifest, t.segment_rows, priority=priority), paths["kept"],
                      "segment_id")
    summary = ops.summary_of(priority, spark.read.parquet(paths["kept"]).select("segment_id"))
    summary.write.mode("overwrite").parquet(paths["summary"])
    return paths


def run_dedup_fitments_first(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Dedup with fitments first; writes ``fitments_merged`` and ``kept`` (partitioned by segment)."""
    t = Tables(spark, data_dir)
    out = out_dir.rstrip("/")
    paths = {"fitments_merged": f"{out}/fitments_merged", "kept": f"{out}/kept"}
    ops.merge_fitments(t.manifest, t.segment_rows).write.mode("overwrite").parquet(paths["fitments_merged"])
    write_partitioned(ops.dedup_fitments_first(t.manifest, t.segment_rows), paths["kept"], "segment_id")
    return paths


def write_partitioned(df: DataFrame, path: str, column: str, fmt: str = "parquet") -> None:
    """Write ``df`` as one table partitioned by ``column``.

    The rebalance hint shuffles rows by the partition column and lets adaptive execution
    split a hot value over several tasks and merge small ones, so each task writes few,
    well-sized files instead of one file per value per task.
    """
    df.hint("rebalance", column).write.mode("overwrite").partitionBy(column).format(fmt).save(path)




def segment_rows_from_files(manifest: DataFrame, rows: DataFrame) -> DataFrame:
    """Member rows read from ``<segment name>.csv`` files given the manifest's segment ids.

    A file belongs to every manifest listing whose segment name equals its stem exactly;
    the manifest is small and broadcast when its size allows.
    """
    names = manifest.select(parse_long("segment_id").alias("segment_id"), "segment_name").where(
        F.col("segment_id").isNotNull()).dropDuplicates(["segment_id"])
    return rows.join(bounded_broadcast(names), "segment_name").drop("segment_name")


class MissingSegmentFileError(FileNotFoundError):
    """A listed segment has no member CSV that Spark can read."""


def check_segment_files(manifest: DataFrame, file_names: set[str]) -> None:
    """Fail unless every listed segment with a valid id has its ``<segment name>.csv``.

    Spark's file sources skip names starting with '_' or '.', so such a file counts as
    missing: its rows would otherwise be lost without notice. Only the manifest's names
    reach the Spark driver.
    """
    listed = manifest.where(F.col("kind") == "segment").select(
        parse_long("segment_id").alias("segment_id"), "segment_name"
    ).where(F.col("segment_id").isNotNull()).select("segment_name").distinct().collect()
    missing = sorted(r["segment_name"] for r in listed if f"{r['segment_name']}.csv" not in file_names)
    if missing:
        hidden = [m for m in missing if m.startswith(("_", "."))]
        note = f"; Spark cannot read files named {hidden} (leading '_' or '.'), rename them" if hidden else ""
        raise MissingSegmentFileError(f"no readable member CSV for listed segments {missing}{note}")


def run_dedup_files(spark: SparkSession, manifest_csv: str, segments_folder: str, out_dir: str,
                    multi_line: bool | None = None) -> dict[str, str]:
    """Dedup straight from files: a manifest CSV and a folder of member CSVs in, CSVs out.

    Member CSVs in either column order are aligned by name; each is matched to the
    manifest by its file name, and a listed segment without a readable file fails the job
    before anything is written. ``files`` lists each member CSV with its header columns and
    whether it was read whole (it holds a quoted line break). The kept rows are deduplicated
    once and written as Parquet (``kept``, partitioned by segment_id); ``segments`` (one CSV
    folder per segment name, paged column order, YEAR as its integer text) and ``summary``
    are made from that table.
    """
    from rosterflow.schemas import MEMBER_COLUMNS
    from rosterflow.sources import files

    manifest = files.scan_manifest_csv(spark, manifest_csv)
    layouts = files.header_layouts(spark, segments_folder)
    check_segment_files(manifest, files.layout_file_names(layouts))
    rows = segment_rows_from_files(manifest, files.union_layouts(spark, layouts, multi_line=multi_line))
    for c in MEMBER_COLUMNS:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("string"))
    out = out_dir.rstrip("/")
    paths = {name: f"{out}/{name}" for name in ("files", "kept", "summary", "segments")}
    files.layout_report(spark, layouts).write.mode("overwrite").parquet(paths["files"])
    priority = ops.segment_priority(manifest, rows)
    write_partitioned(ops.dedup_segments_by_size(manifest, rows, priority=priority), paths["kept"], "segment_id")
    kept = spark.read.parquet(paths["kept"])
    ops.summary_of(priority, kept.select("segment_id")).write.mode("overwrite").parquet(paths["summary"])
    names = manifest.select("segment_name", parse_long("segment_id").alias("segment_id"))
    named = kept.join(bounded_broadcast(names.dropDuplicates(["segment_id"])), "segment_id")
    files.sink_segment_csv(named.withColumn("YEAR", F.col("YEAR").cast("string")), paths["segments"], "segment_name",
                           MEMBER_COLUMNS)
    return paths


def dedup_removal_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each listed segment loses to each higher-priority segment in dedup by size."""
    t = Tables(spark, data_dir)
    return ops.removal_matrix(t.manifest, t.segment_rows)
