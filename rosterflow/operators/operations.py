"""Outbox operations: the service requests a run would send, as rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.payloads import member_body_json, members_path, merge_fields_json, segment_members_path
from rosterflow.operators.common import bounded_broadcast
from rosterflow.schemas import MEMBER_COLUMNS, TAGS


def nest_members(rows: DataFrame, tags: Sequence[str] = TAGS) -> DataFrame:
    """Flat rows in the nested upload shape: primary fields plus the merge fields as JSON.

    Routing columns (segment_id, source_file) never enter the merge fields.
    """
    return rows.select("segment_id", "email_address", "status", merge_fields_json(tags).alias("merge_fields_json"))


def create_member_ops(rows: DataFrame, segments: DataFrame, tags: Sequence[str] = TAGS) -> DataFrame:
    """One create-member request per segment row, addressed to the segment's audience."""
    owners = bounded_broadcast(segments.select("segment_id", "list_id"))
    return rows.join(owners, "segment_id").select(
        "list_id", "segment_id", F.lit("POST").alias("method"), members_path("list_id").alias("path"),
        member_body_json(tags).alias("body"),
    )


def load_operations(kept: DataFrame, routes: DataFrame, tags: Sequence[str] = TAGS) -> DataFrame:
    """Create-member requests for deduplicated rows, sent to the audience routed to each listing.

    ``routes`` maps a manifest listing (``pos``, ``segment_id``) to ``list_id``; a segment
    listed twice is loaded into both audiences.
    """
    lookup = bounded_broadcast(routes.select("segment_id", "list_id", "pos"))
    return kept.join(lookup, "segment_id").select(
        "list_id", "segment_id", "pos", F.lit("POST").alias("method"), members_path("list_id").alias("path"),
        member_body_json(tags).alias("body"),
    )


def batch_ids(ops: DataFrame, run_id: str, action: str = "create") -> DataFrame:
    """Operations with the id of the batch that would carry them: one per (run, audience, action)."""
    return ops.withColumn(
        "batch_id", F.substring(F.sha2(F.concat_ws(":", F.lit(run_id), F.col("list_id"), F.lit(action)), 256), 1, 10)
    )


def nested_members(rows: DataFrame, columns: Sequence[str] = MEMBER_COLUMNS,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Rows as nested members (email_address, status, merge_fields map) for JSON files.

    Every column but the two primary ones becomes a merge field with a string value, ""
    for NULL; ``keep`` columns are carried along outside the member.
    """
    tags = [c for c in columns if c not in ("email_address", "status")]
    merge = F.create_map(*[x for t in tags for x in (F.lit(t), F.coalesce(F.col(t).cast("string"), F.lit("")))])
    return rows.select(*keep, "email_address", "status", merge.alias("merge_fields"))


def export_batch_ops(audiences: DataFrame, segments: DataFrame, count: int = 100, offset: int = 0) -> DataFrame:
    """The GET requests of a batch export: every audience's member list and every segment's members.

    Each carries ``params`` (count, offset), as one request of a batch operation.
    """
    params = F.struct(F.lit(count).cast("bigint").alias("count"), F.lit(offset).cast("bigint").alias("offset"))
    lists = audiences.select(
        "list_id", F.lit(None).cast("bigint").alias("segment_id"), F.lit("GET").alias("method"),
        members_path("list_id").alias("path"), params.alias("params"),
    )
    segs = segments.select(
        "list_id", "segment_id", F.lit("GET").alias("method"),
        segment_members_path("list_id", "segment_id").alias("path"), params.alias("params"),
    )
    return lists.unionByName(segs)
