"""Queries and jobs over member CSV files landed as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.payloads import members_path
from rosterflow.functions.text import trim_space
from rosterflow.operators import csv_dedup as ops
from rosterflow.operators.common import temporary_tables
from rosterflow.operators.operations import batch_ids
from rosterflow.plans.dedup import write_partitioned
from rosterflow.schemas import MEMBER_COLUMNS, TAGS, WHOLE_STRINGS
from rosterflow.sources.csv_table import read_headers
from rosterflow.sources.files import read_registry, sink_ordered_csv, sink_segment_csv
from rosterflow.sources.tables import Tables


def segment_csv_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header layout of every landed member CSV file."""
    return ops.csv_layouts(Tables(spark, data_dir).member_csv_files)


def dedup_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed CSV files deduplicated, fitments first, then segments by file size."""
    t = Tables(spark, data_dir)
    return ops.dedup_csv_files(t.member_csv_files, ops.csv_priorities(t.manifest, t.member_csv_files))


def load_csv_files_to_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members that the deduplicated CSV files add to the created audiences."""
    t = Tables(spark, data_dir)
    return ops.load_csv_rows(dedup_csv_files(spark, data_dir), t.manifest, t.audience_registry)


@temporary_tables()
def run_dedup_csv_files(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Deduplicate the landed CSV files and write them back as clean ones.

    Writes ``kept`` (Parquet by priority, which ``run_load_csv_files`` reads), ``segments``
    (one CSV folder per segment and one for the merged fitments, all in one column order)
    and ``missing`` (listed names without a file).
    """
    t = Tables(spark, data_dir)
    out = out_dir.rstrip("/")
    paths = {name: f"{out}/{name}" for name in ("missing", "kept", "segments")}
    priorities = ops.csv_priorities(t.manifest, t.member_csv_files)
    priorities.where(F.col("file_name").isNull()).select("listed_name").write.mode("overwrite").parquet(paths["missing"])
    write_partitioned(ops.dedup_csv_files(t.member_csv_files, priorities), paths["kept"], "priority")
    kept = spark.read.parquet(paths["kept"])
    sink_segment_csv(kept.withColumn("YEAR", F.col("YEAR").cast("string")), paths["segments"], "segment_name", MEMBER_COLUMNS)
    return paths


@temporary_tables()
def run_load_csv_files(spark: SparkSession, data_dir: str, kept_path: str, out_dir: str, run_id: str) -> dict[str, str]:
    """Load what ``run_dedup_csv_files`` kept into the created audiences.

    Writes ``members`` (nested member JSON, one folder per segment) and ``operations`` (the
    create-member requests, one batch per audience). A segment without rows gives neither; a
    short registry fails the job before it writes anything.
    """
    t = Tables(spark, data_dir)
    out = out_dir.rstrip("/")
    paths = {"members": f"{out}/members", "operations": f"{out}/operations"}
    loaded = ops.load_csv_rows(spark.read.parquet(kept_path), t.manifest, t.audience_registry)
    fields = F.from_json("merge_fields_json", ", ".join(f"{tag} string" for tag in TAGS), WHOLE_STRINGS).alias("merge_fields")
    nested = loaded.select("list_id", "segment_name", "email_address", "status", fields)
    write_partitioned(nested.drop("list_id"), paths["members"], "segment_name", "json")
    requests = nested.select("list_id", F.lit("POST").alias("method"), members_path("list_id").alias("path"),
                             F.to_json(F.struct("email_address", "status", "merge_fields")).alias("body"))
    write_partitioned(batch_ids(requests, run_id), paths["operations"], "batch_id", "json")
    return paths


def _manifest_lines(manifest: DataFrame) -> DataFrame:
    """The CSV file name of every named manifest row, as a list file would hold them."""
    return manifest.where("segment_name is not null").select("pos", F.concat("segment_name", F.lit(".csv")).alias("line"))


def merge_listed_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the landed CSV files that the manifest names, in one table."""
    t = Tables(spark, data_dir)
    return ops.merge_listed_files(_manifest_lines(t.manifest), t.member_csv_files)


def run_merge_listed_csv(spark: SparkSession, data_dir: str, list_path: str, out_dir: str) -> dict[str, str]:
    """Concatenate the landed CSV files that the text file ``list_path`` names, one a line.

    Writes ``merged``, one CSV folder in the order of the list with every column that a listed
    file has, and ``missing``, the names without a file.
    """
    files, out = Tables(spark, data_dir).member_csv_files, out_dir.rstrip("/")
    paths = {"merged": f"{out}/merged", "missing": f"{out}/missing"}
    lines = read_registry(spark, list_path).select(F.col("line_no").alias("pos"), "line").where(trim_space("line") != "")
    names = lines.select(trim_space("line").alias("file_name")).distinct()
    names.join(files.select("file_name"), "file_name", "left_anti").write.mode("overwrite").parquet(paths["missing"])
    headers = read_headers(files.join(names, "file_name", "left_semi")).select(F.posexplode("columns").alias("place", "column"))
    columns = [r["column"] for r in headers.groupBy("column").agg(F.min("place").alias("place")).orderBy("place", "column").collect()]
    if columns:
        rows = ops.merge_listed_files(lines, files, columns).withColumn("place", F.monotonically_increasing_id())
        sink_ordered_csv(rows, paths["merged"], columns, [], ["pos", "place"])
    return paths
