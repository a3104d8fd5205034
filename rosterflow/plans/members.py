"""Member snapshot queries and the snapshot-changing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators import members as ops
from rosterflow.operators.common import bounded_broadcast, stage_table, temporary_tables
from rosterflow.operators.catalog import audience_id_by_name, segment_list_id
from rosterflow.operators.operations import batch_ids
from rosterflow.operators.operations import create_member_ops as create_ops
from rosterflow.operators.operations import nest_members as nest
from rosterflow.plans.catalog import DEFAULT_SEGMENT_ID
from rosterflow.plans.dedup import write_partitioned
from rosterflow.schemas import DEFAULT_TEMPLATE_NAME
from rosterflow.sources.tables import Tables, table_path


def filter_subscribed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribed current members of every audience."""
    return ops.filter_subscribed(Tables(spark, data_dir).audience_members).select("list_id", "member_id", "email_address")


def subscriber_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member hash of every subscribed current member."""
    return ops.subscriber_hashes(Tables(spark, data_dir).audience_members)


def subscribed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribed current members per audience."""
    t = Tables(spark, data_dir)
    return ops.subscribed_counts(t.audience_members, t.audiences)


def scan_audience_members(spark: SparkSession, data_dir: str, template_name: str = DEFAULT_TEMPLATE_NAME) -> DataFrame:
    """Current members of the template audience."""
    t = Tables(spark, data_dir)
    return ops.scan_audience_members(t.audience_members, audience_id_by_name(t.audiences, template_name))


def cross_audience_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mails that are current members of several audiences."""
    return ops.cross_audience_duplicates(Tables(spark, data_dir).audience_members)


def latest_audience_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per member with its version count."""
    return ops.latest_audience_members(Tables(spark, data_dir).audience_members)


def upload_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment, rows that would create an already existing member."""
    t = Tables(spark, data_dir)
    return ops.upload_conflicts(t.segment_rows, t.segments, t.audience_members)


def verify_audience_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member sent to its segment's audience: missing, same or changed there."""
    t = Tables(spark, data_dir)
    return ops.verify_load(t.segment_rows, t.segments, t.audience_members)


def delete_member_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permanent-delete requests for cleaned members."""
    return ops.delete_member_ops(Tables(spark, data_dir).audience_members)


def delete_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member snapshot without the cleaned members."""
    members = Tables(spark, data_dir).audience_members
    return ops.delete_members(members, ops.cleaned_members(members))


def clear_audience(spark: SparkSession, data_dir: str, template_name: str = DEFAULT_TEMPLATE_NAME) -> DataFrame:
    """The member snapshot with the template audience emptied."""
    t = Tables(spark, data_dir)
    return ops.clear_audience(t.audience_members, audience_id_by_name(t.audiences, template_name))


def clear_segment(spark: SparkSession, data_dir: str, segment_id: int = DEFAULT_SEGMENT_ID) -> DataFrame:
    """Segment rows with one segment emptied."""
    return ops.clear_segment(Tables(spark, data_dir).segment_rows, segment_id)


def _audience_tables(t: Tables, list_id: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """(before, after) of every table holding rows of audience ``list_id``."""
    owned = t.segments.where(F.col("list_id") == list_id).select("segment_id")
    return {
        "audiences": (t.audiences, t.audiences.where(F.col("list_id") != list_id)),
        "merge_fields": (t.merge_fields, t.merge_fields.where(F.col("list_id") != list_id)),
        "segments": (t.segments, t.segments.where(F.col("list_id") != list_id)),
        "segment_rows": (t.segment_rows, t.segment_rows.join(bounded_broadcast(owned), "segment_id", "left_anti")),
        "audience_members": (t.audience_members, t.audience_members.where(F.col("list_id") != list_id)),
    }


def delete_audience(spark: SparkSession, data_dir: str, template_name: str = DEFAULT_TEMPLATE_NAME) -> DataFrame:
    """Rows each table holds before and after deleting the template audience and all it owns."""
    t = Tables(spark, data_dir)
    list_id = audience_id_by_name(t.audiences, template_name)
    parts = []
    for name, (before, after) in _audience_tables(t, list_id).items():
        b = before.agg(F.count(F.lit(1)).alias("rows_before"))
        a = after.agg(F.count(F.lit(1)).alias("rows_after"))
        # Both sides are one-row global aggregates joined on a constant key.
        parts.append(
            b.withColumn("_k", F.lit(1)).join(a.withColumn("_k", F.lit(1)), "_k")
            .select(F.lit(name).alias("table_name"), "rows_before", "rows_after")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_delete_audience(spark: SparkSession, data_dir: str, out_dir: str,
                        template_name: str = DEFAULT_TEMPLATE_NAME) -> dict[str, str]:
    """Write a new snapshot of each table without the audience's rows; inputs stay unchanged."""
    t = Tables(spark, data_dir)
    list_id = audience_id_by_name(t.audiences, template_name)
    out = out_dir.rstrip("/")
    paths = {}
    for name, (_, after) in _audience_tables(t, list_id).items():
        paths[name] = table_path(out, name)
        after.write.mode("overwrite").parquet(paths[name])
    return paths


def upsert_members_snapshot(spark: SparkSession, data_dir: str, segment_id: int = DEFAULT_SEGMENT_ID) -> DataFrame:
    """A segment's rows added to its audience's snapshot, with the rejected rows."""
    t = Tables(spark, data_dir)
    list_id = segment_list_id(t.segments, segment_id)
    incoming = t.segment_rows.where(F.col("segment_id") == segment_id)
    return ops.upsert_members(t.audience_members, incoming, list_id)


@temporary_tables()
def run_upsert_members(spark: SparkSession, data_dir: str, out_dir: str,
                       segment_id: int = DEFAULT_SEGMENT_ID) -> dict[str, str]:
    """Write the new snapshot version of the audience (``snapshot``) and the ``rejects``.

    The result is staged once, so both tables come from one run of the upsert.
    """
    result = stage_table(upsert_members_snapshot(spark, data_dir, segment_id), "upsert-members")
    out = out_dir.rstrip("/")
    paths = {"snapshot": f"{out}/snapshot", "rejects": f"{out}/rejects"}
    result.where(F.col("source") != "rejected").write.mode("overwrite").parquet(paths["snapshot"])
    result.where(F.col("source") == "rejected").write.mode("overwrite").parquet(paths["rejects"])
    return paths


def run_delete_members(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the snapshot without cleaned members, whole rows, as a new version of the table."""
    path = table_path(out_dir, "audience_members")
    members = Tables(spark, data_dir).audience_members
    ops.delete_members(members, ops.cleaned_members(members), members.columns).write.mode("overwrite").parquet(path)
    return path


def run_clear_audience(spark: SparkSession, data_dir: str, out_dir: str,
                       template_name: str = DEFAULT_TEMPLATE_NAME) -> str:
    """Write the member snapshot, whole rows, with one audience emptied; the audiences table is untouched."""
    path = table_path(out_dir, "audience_members")
    t = Tables(spark, data_dir)
    list_id = audience_id_by_name(t.audiences, template_name)
    ops.clear_audience(t.audience_members, list_id, t.audience_members.columns).write.mode("overwrite").parquet(path)
    return path


def create_member_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """A create-member request per landed segment row."""
    t = Tables(spark, data_dir)
    return create_ops(t.segment_rows, t.segments)


def nest_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment rows in the nested upload shape."""
    return nest(Tables(spark, data_dir).segment_rows)


def dedup_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members to delete so that everyone is subscribed in one audience only."""
    return ops.dedup_audiences(Tables(spark, data_dir).audience_members)


def run_dedup_audiences(spark: SparkSession, data_dir: str, out_dir: str, run_id: str) -> dict[str, str]:
    """Remove the overlap between audiences.

    Writes ``deletions``, ``operations`` (the permanent-delete requests, one batch per audience)
    and ``audience_members``, the snapshot without the deleted members.
    """
    out = out_dir.rstrip("/")
    paths = {"deletions": f"{out}/deletions", "operations": f"{out}/operations", "members": table_path(out, "audience_members")}
    members = Tables(spark, data_dir).audience_members
    ops.dedup_audiences(members).write.mode("overwrite").parquet(paths["deletions"])
    deletions = spark.read.parquet(paths["deletions"])
    write_partitioned(batch_ids(ops.delete_ops(deletions), run_id, "delete"), paths["operations"], "batch_id", "json")
    gone = deletions.withColumnRenamed("member_id", "_id")
    ops.delete_members(members, gone, members.columns).write.mode("overwrite").parquet(paths["members"])
    return paths


def screen_lapsed_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported subscribers who have since left their source audience."""
    t = Tables(spark, data_dir)
    return ops.lapsed_subscribers(t.segment_rows, t.segments, t.audience_members)


def run_screen_lapsed(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write ``lapsed`` and ``segment_rows`` without their rows, as input for the dedup."""
    t = Tables(spark, data_dir)
    paths = {"lapsed": f"{out_dir.rstrip('/')}/lapsed", "segment_rows": table_path(out_dir, "segment_rows")}
    screen_lapsed_subscribers(spark, data_dir).write.mode("overwrite").parquet(paths["lapsed"])
    ops.without_lapsed(t.segment_rows, spark.read.parquet(paths["lapsed"])).write.mode("overwrite").parquet(paths["segment_rows"])
    return paths
