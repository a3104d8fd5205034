"""The service's catalog rebuilt from its landed listing responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.operators.common import bounded_broadcast
from rosterflow.schemas import WHOLE_STRINGS

# The items of a listing response by the name of their array.
LISTINGS = {
    "lists": (
        "array<struct<id:string,name:string,"
        "contact:struct<company:string,address1:string,address2:string,city:string,state:string,zip:string,country:string>,"
        "campaign_defaults:struct<from_name:string,from_email:string,subject:string,language:string>,"
        "permission_reminder:string,email_type_option:boolean>>"
    ),
    "segments": "array<struct<id:bigint,list_id:string,name:string,member_count:bigint>>",
    "batches": (
        "array<struct<id:string,status:string,total_operations:bigint,finished_operations:bigint,"
        "errored_operations:bigint,submitted_at:string,completed_at:string,response_body_url:string>>"
    ),
}


def parse_listings(responses: DataFrame) -> DataFrame:
    """Responses with one array column per kind of listing; all are NULL for an error response."""
    schema = ", ".join(f"{name} {kind}" for name, kind in LISTINGS.items())
    return responses.select("response_id", "path", "fetched_at", "body",
                            F.from_json("body", schema, WHOLE_STRINGS).alias("_b")).select("*", "_b.*").drop("_b")


def latest_items(parsed: DataFrame, kind: str) -> DataFrame:
    """Each item of ``kind`` once, as in the latest listing that holds it, with its ``fetched_at``.

    Ties go to the greater response id, then to the later item. An item that later listings
    no longer hold stays.
    """
    items = parsed.select("fetched_at", "response_id", F.posexplode(kind).alias("_at", "_item"))
    return items.where(F.col("_item.id").isNotNull()).groupBy(F.col("_item.id").alias("_id")).agg(
        F.max_by(F.struct("_item", "fetched_at"), F.struct("fetched_at", "response_id", "_at")).alias("_l")
    ).select("_l._item.*", "_l.fetched_at")


def error_responses(parsed: DataFrame) -> DataFrame:
    """Responses that hold no listing."""
    return parsed.where(F.coalesce(*[F.size(name) for name in LISTINGS]).isNull()).select(
        "response_id", "path", "fetched_at", "body")


def segment_catalog(parsed: DataFrame) -> DataFrame:
    """Current segments with the name of the audience that owns them (NULL if never listed)."""
    owners = latest_items(parsed, "lists").select(F.col("id").alias("list_id"), F.col("name").alias("list_name"))
    return latest_items(parsed, "segments").join(bounded_broadcast(owners), "list_id", "left").select(
        F.col("id").alias("segment_id"), "list_id", "list_name", "name", "member_count", "fetched_at")


def segment_states(parsed: DataFrame) -> DataFrame:
    """What each listing says of a segment: its state at the time that the listing was fetched.

    Of several items for one segment and time, that of the greatest response id counts, then
    the last one in the array.
    """
    items = parsed.select("fetched_at", "response_id", F.posexplode("segments").alias("_at", "_item")).where("_item.id is not null")
    states = items.groupBy(F.col("_item.id").alias("segment_id"), "fetched_at").agg(
        F.max(F.struct("response_id", "_at", F.struct("_item.list_id", "_item.name", "_item.member_count").alias("state"))).alias("_l"))
    return states.select("segment_id", "fetched_at", F.col("_l.response_id").alias("response_id"), F.col("_l._at").alias("place"), "_l.state")


def segment_versions(states: DataFrame) -> DataFrame:
    """The versions of each segment, from rows of ``segment_states``: equal states in a row are one.

    ``valid_to`` is the next version's ``valid_from``, NULL for the last. A segment has one
    state per fetched listing, so its history is short enough for one task.
    """
    latest = states.groupBy("segment_id", "fetched_at").agg(F.max(F.struct("response_id", "place", "state"))["state"].alias("state"))
    in_time = Window.partitionBy("segment_id").orderBy("fetched_at")
    # A first state has no row before it, which differs from a row of NULLs.
    begins = ~F.lag(F.struct("state")).over(in_time).eqNullSafe(F.struct("state"))
    first = latest.withColumn("begins", begins).where("begins")
    return first.select("segment_id", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_time).alias("valid_to"), "state.*")
