"""Audience member snapshots: current rows, subscribers, deletions and additions.

A snapshot is never changed in place; each operator returns the rows of a new snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.ids import email_hash, member_hash
from rosterflow.functions.payloads import delete_member_path
from rosterflow.functions.text import email_key
from rosterflow.operators.common import bounded_broadcast, expand_counts, materialize_small
from rosterflow.schemas import MEMBER_COLUMNS, TAGS

SNAPSHOT_COLUMNS = ("list_id", "member_id", "email_address", "status", "last_changed")


def with_member_hash(members: DataFrame, out: str = "_id") -> DataFrame:
    """Members with their id: member_id, or the hash of the e-mail when the service gave none."""
    return members.withColumn(out, member_hash("member_id", "email_address"))


def current_members(members: DataFrame) -> DataFrame:
    """One current row per (list_id, id): the latest ``last_changed``, ties to the greater status.

    ``member_id`` of the result is the id. The choice is a partial aggregate over a struct
    ordered by (last_changed, status, email_address), so a member with many versions never
    gathers in one task, and the pick is deterministic.
    """
    keyed = with_member_hash(members)
    latest = keyed.groupBy("list_id", "_id").agg(
        F.max(F.struct("last_changed", "status", "email_address")).alias("_c")
    )
    return latest.select(
        "list_id", F.col("_id").alias("member_id"), F.col("_c.email_address").alias("email_address"),
        F.col("_c.status").alias("status"), F.col("_c.last_changed").alias("last_changed"),
    )


def latest_audience_members(members: DataFrame) -> DataFrame:
    """Current row per member with ``n_versions``, the distinct rows seen for it.

    Exact repeats count once; merge_fields are compared by content, whatever their key order.
    """
    keyed = with_member_hash(members).withColumn(
        "_row",
        F.struct("member_id", "email_address", "status", "last_changed",
                 F.array_sort(F.map_entries("merge_fields")).alias("merge_fields")),
    )
    agg = keyed.groupBy("list_id", "_id").agg(
        F.max(F.struct("last_changed", "status", "email_address")).alias("_c"),
        F.count_distinct("_row").alias("n_versions"),
    )
    return agg.select(
        "list_id", F.col("_id").alias("member_id"), F.col("_c.email_address").alias("email_address"),
        F.col("_c.status").alias("status"), F.col("_c.last_changed").alias("last_changed"),
        F.col("n_versions").cast("bigint").alias("n_versions"),
    )


def filter_subscribed(members: DataFrame) -> DataFrame:
    """Current members whose status is exactly 'subscribed'."""
    return current_members(members).where(F.col("status") == "subscribed")


def subscriber_hashes(members: DataFrame) -> DataFrame:
    """The member hash of each subscribed current member."""
    return filter_subscribed(members).select("list_id", F.col("member_id").alias("member_hash"))


def subscribed_counts(members: DataFrame, audiences: DataFrame) -> DataFrame:
    """Subscribed current members per audience, 0 for an audience without any."""
    counts = filter_subscribed(members).groupBy("list_id").agg(F.count(F.lit(1)).alias("subscribed"))
    return audiences.select("list_id").join(counts, "list_id", "left").select(
        "list_id", F.coalesce("subscribed", F.lit(0)).cast("bigint").alias("subscribed")
    )


def scan_audience_members(members: DataFrame, list_id: str) -> DataFrame:
    """Current members of one audience, any status."""
    return (
        current_members(members.where(F.col("list_id") == list_id))
        .select("member_id", "email_address", "status", "last_changed")
    )


def cross_audience_duplicates(members: DataFrame) -> DataFrame:
    """E-mail keys that are current members of at least two audiences, with those audiences."""
    current = current_members(members).select(email_key().alias("email_key"), "list_id")
    return (
        current.groupBy("email_key")
        .agg(F.array_sort(F.collect_set("list_id")).alias("list_ids"))
        .select("email_key", F.size("list_ids").cast("bigint").alias("n_audiences"), "list_ids")
        .where(F.col("n_audiences") >= 2)
    )


def cleaned_members(members: DataFrame) -> DataFrame:
    """(list_id, id) pairs whose current row has status exactly 'cleaned': the delete set."""
    return current_members(members).where(F.col("status") == "cleaned").select(
        "list_id", F.col("member_id").alias("_id")
    )


def delete_member_ops(members: DataFrame) -> DataFrame:
    """One permanent-delete operation per member of the delete set."""
    return cleaned_members(members).select(
        "list_id", F.lit("POST").alias("method"), delete_member_path("list_id", "_id").alias("path"),
        F.col("_id").alias("body"),
    )


def delete_members(members: DataFrame, delete_set: DataFrame,
                   columns: Sequence[str] = SNAPSHOT_COLUMNS) -> DataFrame:
    """Snapshot rows (all versions and repeats) whose (list_id, id) is not in ``delete_set``.

    ``delete_set`` has ``list_id`` and ``_id``.
    """
    keyed = with_member_hash(members)
    return keyed.join(delete_set.select("list_id", "_id").distinct(), ["list_id", "_id"], "left_anti").select(
        *columns
    )


def clear_audience(members: DataFrame, list_id: str, columns: Sequence[str] = SNAPSHOT_COLUMNS) -> DataFrame:
    """Snapshot rows of every audience but ``list_id``; the audience itself is kept."""
    return members.where(F.col("list_id") != list_id).select(*columns)


def clear_segment(rows: DataFrame, segment_id: int, columns: Sequence[str] = MEMBER_COLUMNS) -> DataFrame:
    """Segment rows of every segment but ``segment_id``; the catalog still lists it."""
    return rows.where(F.col("segment_id") != segment_id).select("segment_id", *columns)


def upload_conflicts(rows: DataFrame, segments: DataFrame, members: DataFrame) -> DataFrame:
    """Per segment with rows: rows, distinct member ids, and ids already in its audience."""
    owners = bounded_broadcast(segments.select("segment_id", "list_id"))
    per_id = (
        rows.join(owners, "segment_id")
        .select("segment_id", "list_id", email_hash().alias("_id"))
        .groupBy("segment_id", "list_id", "_id").agg(F.count(F.lit(1)).alias("_c"))
    )
    existing = with_member_hash(members).select("list_id", "_id").distinct().withColumn("_known", F.lit(1))
    return (
        per_id.join(existing, ["list_id", "_id"], "left")
        .groupBy("segment_id", "list_id")
        .agg(
            F.sum("_c").cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_ids"),
            F.count("_known").cast("bigint").alias("existing_ids"),
        )
    )


def upsert_members(members: DataFrame, incoming: DataFrame, list_id: str,
                   columns: Sequence[str] = MEMBER_COLUMNS) -> DataFrame:
    """Add incoming segment rows to audience ``list_id`` without touching existing members.

    Existing current members are kept ('existing'). For each incoming id not yet in the
    audience, its first row in member-column order (NULLs first) is 'added'; every other
    incoming row, repeats and ids already present, is 'rejected'.
    """
    return upsert_into_audiences(
        members.where(F.col("list_id") == list_id), incoming.withColumn("list_id", F.lit(list_id)), columns
    )


def upsert_into_audiences(members: DataFrame, incoming: DataFrame, columns: Sequence[str] = MEMBER_COLUMNS,
                          order: Sequence[str] = ()) -> DataFrame:
    """Add incoming rows to the audiences named by their ``list_id``, never touching existing members.

    ``members`` is the snapshot of the target audiences. Their current members are kept
    ('existing'). Per (audience, id) absent from the audience, the first incoming row by
    ``order`` and then ``columns`` (NULLs first) is 'added'; every other incoming row is
    'rejected'. The ``order`` columns are carried to the result, NULL for existing members.
    Rows are counted per distinct value first, so a hot id is settled by aggregates, not in
    one task.
    """
    existing = current_members(members)
    carried = [F.lit(None).cast(incoming.schema[c].dataType).alias(c) for c in order]
    kept = existing.select(
        "list_id", "member_id", "email_address", "status", *carried, F.lit("existing").alias("source")
    )
    fields = [*order, *columns]
    keys = ["list_id", "_id"]
    rows = incoming.select("list_id", *fields).withColumn("_id", email_hash())
    counted = rows.groupBy(*keys, F.struct(*fields).alias("_row")).agg(F.count(F.lit(1)).alias("_c"))
    # The first row of an id is the least of its distinct rows, so it comes from the counts
    # and the incoming rows are aggregated only once.
    first = counted.groupBy(*keys).agg(F.min("_row").alias("_first"))
    known = existing.select("list_id", F.col("member_id").alias("_id")).withColumn("_known", F.lit(True))
    flagged = (
        counted.join(first, keys)
        .join(known, keys, "left")
        .withColumn("_adds", F.when(F.col("_known").isNull() & (F.col("_row") == F.col("_first")), 1).otherwise(0))
    )
    picked = [F.col("_row.email_address").alias("email_address"), F.col("_row.status").alias("status"),
              *[F.col(f"_row.{c}").alias(c) for c in order]]
    # One pass over the flagged rows yields both outcomes with their copy counts.
    outcomes = F.array(
        F.struct(F.lit("added").alias("source"), F.col("_adds").cast("bigint").alias("_n")),
        F.struct(F.lit("rejected").alias("source"), (F.col("_c") - F.col("_adds")).cast("bigint").alias("_n")),
    )
    both = flagged.select(*keys, *picked, F.inline(outcomes))
    new_rows = expand_counts(both, "_n").select(
        "list_id", F.col("_id").alias("member_id"), "email_address", "status", *order, "source"
    )
    return kept.unionByName(new_rows)


def verify_load(rows: DataFrame, segments: DataFrame, members: DataFrame, tags: Sequence[str] = TAGS) -> DataFrame:
    """Per member sent to an audience: whether it arrived with the values of some row sent.

    ``rows`` go to the audience of their segment. A member is 'missing' when the audience has
    no such id, 'same' when a current row of it equals a sent row in status and ``tags`` (NULL,
    "" and an absent field are equal), else 'changed'. Sent and current rows are counted
    together per distinct value, so a hot id is settled by aggregates and needs no join.
    """
    def values(fields: Sequence[Column]) -> Column:
        return F.struct(*[F.coalesce(f, F.lit("")).alias(f"v{i}") for i, f in enumerate(fields)]).alias("_values")

    owners = bounded_broadcast(segments.select("segment_id", "list_id"))
    sent = rows.join(owners, "segment_id").select(
        "list_id", email_hash().alias("_id"), values([F.col("status"), *[F.col(t) for t in tags]]),
        F.lit(1).alias("_sent"), F.lit(False).alias("_current"))
    keyed = with_member_hash(members)
    order = F.struct("last_changed", "status")
    latest = keyed.groupBy("list_id", "_id").agg(F.max(order).alias("_latest"))
    current = keyed.join(latest, ["list_id", "_id"]).where(order == F.col("_latest")).select(
        "list_id", "_id", values([F.col("status"), *[F.col("merge_fields").getItem(t) for t in tags]]),
        F.lit(0).alias("_sent"), F.lit(True).alias("_current"))
    by_value = sent.unionByName(current).groupBy("list_id", "_id", "_values").agg(
        F.sum("_sent").alias("_sent"), F.max("_current").alias("_current"))
    return by_value.groupBy("list_id", F.col("_id").alias("member_id")).agg(
        F.sum("_sent").cast("bigint").alias("sent_rows"),
        F.when(~F.max("_current"), F.lit("missing"))
        .when(F.max((F.col("_sent") > 0) & F.col("_current")), F.lit("same"))
        .otherwise(F.lit("changed")).alias("state"),
    ).where("sent_rows > 0")


def dedup_audiences(members: DataFrame) -> DataFrame:
    """Deletions that leave everyone subscribed in one audience, the largest that they are in.

    Audiences rank by their subscribed members before any deletion, ties by ``list_id``. Only
    current members with status 'subscribed' count. A person's audiences meet in one row, so
    the members are shuffled once; there are at most as many as audiences.
    """
    subscribed = filter_subscribed(members).select("list_id", "member_id")
    sizes = subscribed.groupBy("list_id").agg(F.count(F.lit(1)).alias("_n"))
    ranked = subscribed.join(materialize_small(sizes), "list_id")
    places = ranked.groupBy("member_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("_n")).alias("_less"), "list_id"))).alias("_in"))
    return places.where(F.size("_in") > 1).select(
        F.explode(F.expr("slice(_in, 2, size(_in) - 1).list_id")).alias("list_id"), "member_id", F.col("_in")[0]["list_id"].alias("kept_list_id"))


def delete_ops(deletions: DataFrame) -> DataFrame:
    """The permanent-delete request of every (list_id, member_id) in ``deletions``."""
    return deletions.select("list_id", F.lit("POST").alias("method"), delete_member_path("list_id", "member_id").alias("path"))


def exported_id(email: str = "email_address") -> Column:
    """Member id of an exported row, whose e-mail may be padded or capitalised."""
    return F.md5(F.encode(email_key(email), "UTF-8"))


def lapsed_subscribers(rows: DataFrame, segments: DataFrame, members: DataFrame) -> DataFrame:
    """Per segment, exported subscribers who have since left the audience they came from.

    Someone has left if the source audience knows them with another current status than
    'subscribed'; whoever it does not know stays. ``n_rows`` counts their exported rows. Rows
    are counted per person before they meet the members, so a repeated row costs no more.
    """
    owners = bounded_broadcast(segments.select("segment_id", "list_id"))
    exported = rows.where(F.col("status") == "subscribed").join(owners, "segment_id").groupBy(
        "segment_id", "list_id", exported_id().alias("member_id")).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    left = current_members(members).where(F.col("status") != "subscribed").select("list_id", "member_id", "status", "last_changed")
    return exported.join(left, ["list_id", "member_id"]).select(
        "segment_id", "member_id", "list_id", "status", "last_changed", "n_rows")


def without_lapsed(rows: DataFrame, lapsed: DataFrame) -> DataFrame:
    """``rows`` without the subscriber rows of the people in ``lapsed`` (segment_id, member_id)."""
    keyed = rows.withColumn("member_id", F.when(F.col("status") == "subscribed", exported_id()))
    return keyed.join(lapsed.select("segment_id", "member_id"), ["segment_id", "member_id"], "left_anti").select(rows.columns)
