"""Page-wise export to CSV files: the state of every page, and the job that writes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.payloads import segment_members_path
from rosterflow.operators import page_export as ops
from rosterflow.operators.catalog import validate_manifest
from rosterflow.operators.common import bounded_broadcast
from rosterflow.operators.paging import member_columns
from rosterflow.schemas import MEMBER_COLUMNS
from rosterflow.sources.files import read_page_csv, sink_ordered_csv, sink_page_csv
from rosterflow.sources.tables import Tables

# Pages that are written before they are logged; a stop repeats no more than these.
PAGES_PER_STEP = 100_000


def _listed_segments(t: Tables) -> DataFrame:
    """Catalog segments that a manifest row lists by id and exact name."""
    valid = validate_manifest(t.manifest, t.segments).where(F.col("check") == "ok").select("segment_id").distinct()
    return t.segments.join(valid, "segment_id", "left_semi")


def export_pages_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page of the listed segments, the CSV file it becomes, and whether it can be written."""
    t = Tables(spark, data_dir)
    return ops.page_states(t.member_pages, _listed_segments(t)).select(
        "segment_id", "page_no", "part_file", "page_offset", "page_rows", "state")


def run_export_pages(spark: SparkSession, data_dir: str, out_dir: str, pages_per_step: int = PAGES_PER_STEP) -> dict[str, str]:
    """Write every landed page as a CSV file of its own, going on where an earlier run stopped.

    Writes ``pages`` (a folder per page, named as its file), ``segments`` (a folder
    ``<name>.csv`` per segment whose pages are all there, in page order) and ``requests`` (the
    GET request of every other page). ``written`` and ``merged`` log what is done: pages are
    written in steps and logged after each, so the next run writes only what is left. A page
    that landed again replaces its file and its segment's.
    """
    t = Tables(spark, data_dir)
    out = out_dir.rstrip("/")
    paths = {name: f"{out}/{name}" for name in ("states", "requests", "pages", "written", "segments", "merged")}
    listed = _listed_segments(t)
    ops.page_states(t.member_pages, listed).write.mode("overwrite").parquet(paths["states"])
    states = spark.read.parquet(paths["states"])
    owners = bounded_broadcast(listed.select("segment_id", "list_id"))
    states.where("state != 'done'").join(owners, "segment_id").select(
        "segment_id", "page_no", F.lit("GET").alias("method"), segment_members_path("list_id", "segment_id").alias("path"),
        F.col("page_size").alias("count"), F.col("page_offset").alias("offset"), "state",
    ).write.mode("overwrite").parquet(paths["requests"])

    done, key = states.where("state = 'done'"), ["segment_id", "page_no", "page_size", "landed_at"]
    left = _not_logged(done, key, paths["written"])
    steps = -(-left.count() // pages_per_step)
    for step in range(steps):
        some = left.where(F.pmod(F.xxhash64(*key), F.lit(steps)) == step)
        rows = ops.members_of_pages(t.member_pages, some).select(
            "segment_id", "part_file", "place", *member_columns("_m", blank_as_null=True))
        sink_page_csv(rows, paths["pages"], MEMBER_COLUMNS, "segment_id", "part_file", "place")
        some.select(key).write.mode("append").parquet(paths["written"])

    whole = states.groupBy("segment_id", F.concat("name", F.lit(".csv")).alias("file")).agg(
        F.every(F.col("state") == "done").alias("done"), F.bit_xor(F.xxhash64(*key)).alias("pages")).where("done").drop("done")
    new = _not_logged(whole, ["segment_id", "pages"], paths["merged"])
    numbers = states.join(new.select("segment_id", "file"), "segment_id").select("segment_id", "part_file", "page_no", "file")
    rows = read_page_csv(spark, paths["pages"], MEMBER_COLUMNS, "segment_id bigint, part_file string")
    # A page is one small file, read by one task, so the ids keep its order.
    rows = rows.withColumn("place", F.monotonically_increasing_id()).join(bounded_broadcast(numbers), ["segment_id", "part_file"])
    sink_ordered_csv(rows, paths["segments"], MEMBER_COLUMNS, ["segment_id", "file"], ["page_no", "place"])
    new.select("segment_id", "pages").write.mode("append").parquet(paths["merged"])
    return paths


def _not_logged(rows: DataFrame, key: list[str], log: str) -> DataFrame:
    """``rows`` whose ``key`` is not in the table ``log``, which is begun if there is none."""
    rows.select(key).limit(0).write.mode("append").parquet(log)
    # Checkpointed, since the log grows while its missing rows are worked on.
    return rows.join(rows.sparkSession.read.parquet(log), key, "left_anti").checkpoint()
