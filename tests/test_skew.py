"""A hot row value holding a third of all rows: results stay whole and exact.

Adaptive execution's skew thresholds are lowered so that the hot partition is actually
split in a local run.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rosterflow.operators import dedup, members, paging
from rosterflow.operators.common import expand_counts
from rosterflow.operators.dedup import identical_segments
from rosterflow.operators.ranking import number_rows
from rosterflow.schemas import MEMBER_COLUMNS
from tests.conftest import data_dir

HOT_COPIES = 30_000

SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture()
def skewed(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def rows_df(spark):
    """Made-up segments: segment 1 holds the hot row 30,000 times, segment 2 three times."""
    cols = ", ".join(f"{c} string" for c in MEMBER_COLUMNS)
    hot = ["hot@example.com", "subscribed", "H", "Ot", None, "ON", "00001", "2015", "Make", "Model"]
    base = spark.range(HOT_COPIES).select(F.lit(1).cast("bigint").alias("segment_id"),
                                          *[F.lit(v).cast("string").alias(c) for c, v in zip(MEMBER_COLUMNS, hot)])
    others = spark.range(60_000).select(
        (F.col("id") % 3 + 1).cast("bigint").alias("segment_id"),
        F.concat(F.lit("m"), (F.col("id") % 20_000).cast("string"), F.lit("@example.com")).alias("email_address"),
        *[F.lit("x").alias(c) for c in MEMBER_COLUMNS[1:]],
    )
    extra = spark.createDataFrame([(2, *hot)] * 3, f"segment_id bigint, {cols}")
    return base.unionByName(others).unionByName(extra)


def test_dedup_keeps_every_copy_of_a_hot_row(skewed):
    spark = skewed
    rows = rows_df(spark)
    prio = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "segment_id bigint, priority bigint")
    kept = dedup.dedup_by_priority(rows, prio)
    hot = kept.where(F.col("email_address") == "hot@example.com").groupBy("segment_id").count().collect()
    assert {r["segment_id"]: r["count"] for r in hot} == {1: HOT_COPIES}
    kept.collect()
    executed = kept._jdf.queryExecution().executedPlan().toString()
    assert "isSkewJoin=true" in executed or "skew=true" in executed
    local = rows.select("segment_id", "email_address").collect()
    by_email = {}
    for r in local:
        by_email.setdefault(r["email_address"], set()).add(r["segment_id"])
    want = Counter()
    for r in local:
        if r["segment_id"] == min(by_email[r["email_address"]]):
            want[r["segment_id"]] += 1
    got = Counter({r["segment_id"]: r["n"] for r in kept.groupBy("segment_id").agg(F.count(F.lit(1)).alias("n")).collect()})
    assert got == want


def test_compare_expands_hot_matches_in_full(skewed):
    spark = skewed
    rows = rows_df(spark)
    a = rows.where(F.col("segment_id") == 1)
    b = rows.where(F.col("segment_id") == 2)
    out = dedup.compare_segments(a, b)
    hot_both = out.where((F.col("side") == "both") & (F.col("email_address") == "hot@example.com")).count()
    assert hot_both == HOT_COPIES * 3


def test_hot_segment_is_numbered_without_gaps(skewed):
    spark = skewed
    rows = rows_df(spark)
    numbered = paging.paginate_members(rows)
    stats = numbered.withColumn("_r", (F.col("page_no") - 1) * 500 + F.col("row_in_page")).groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("_r").alias("lo"), F.max("_r").alias("hi"),
        F.count_distinct("_r").alias("d"))
    for r in stats.collect():
        assert (r["lo"], r["hi"], r["d"]) == (1, r["n"], r["n"])


def test_hot_incoming_id_adds_one_row(skewed):
    spark = skewed
    rows = rows_df(spark).where(F.col("segment_id") == 1)
    snapshot = spark.createDataFrame([], "list_id string, member_id string, email_address string, status string, "
                                         "merge_fields map<string,string>, last_changed timestamp")
    out = members.upsert_members(snapshot, rows, "L1")
    hot = out.where(F.col("email_address") == "hot@example.com").groupBy("source").count().collect()
    assert {r["source"]: r["count"] for r in hot} == {"added": 1, "rejected": HOT_COPIES - 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_slice_equals_sorted_rows(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/segment_rows.parquet")
    seg = rows.groupBy("segment_id").count().orderBy(F.col("count").desc(), "segment_id").first()["segment_id"]
    whole = [tuple(r) for r in rows.where(F.col("segment_id") == seg).select(*MEMBER_COLUMNS).collect()]
    whole.sort(key=lambda r: [(v is not None, (v or "").encode()) for v in r])
    for offset, count in ((0, 50), (37, 200), (500, 100000)):
        found = sorted((tuple(r) for r in paging.page_slice(rows, seg, offset, count).collect()), key=lambda r: r[0])
        assert found == [(offset + i, *r) for i, r in enumerate(whole[offset:offset + count])] != []


def test_equal_rows_spread_over_tasks(spark):
    """A third of the rows are one row; no part of the written numbering holds most of them."""
    rows = spark.range(0, 90_000, 1, 8).select(
        F.lit(1).alias("g"), F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("v"))
    numbered = number_rows(rows, "g", ["v"], partitions=16)
    largest = numbered.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert largest < 3 * 90_000 / 16
    assert numbered.agg(F.count_distinct("row_no")).first()[0] == 90_000


def test_counts_beyond_two_billion_copies(spark):
    one = spark.createDataFrame([("a", 2_200_000_000)], "v string, n long")
    assert expand_counts(one, "n").limit(5).count() == 5


def test_identical_segments_in_a_large_group(spark):
    """120 copies of one segment, and one that repeats another of its rows."""
    rows = spark.range(121).select(F.col("id").alias("segment_id"), F.explode(F.sequence(F.lit(1), F.lit(5))).alias("v"))
    rows = rows.withColumn("v", F.when(F.col("v") < 5, F.col("v")).when(F.col("segment_id") == 120, 1).otherwise(2))
    pairs = identical_segments(rows.withColumn("x", F.lit(None).cast("string")), ["v", "x"])
    assert pairs.agg(F.count("*"), F.max("seg_b"), F.max("n_rows")).first() == (120 * 119 // 2, 119, 5)


def test_hot_id_routed_to_two_audiences_adds_one_row_each(skewed):
    """Segments 1 and 2 go to audience A (positions 1 and 2), segment 3 to B (position 3)."""
    spark = skewed
    routes = spark.createDataFrame([(1, 1, "A"), (2, 2, "A"), (3, 3, "B")], "pos bigint, segment_id bigint, list_id string")
    incoming = rows_df(spark).join(F.broadcast(routes), "segment_id")
    snapshot = spark.createDataFrame([], "list_id string, member_id string, email_address string, status string, "
                                         "merge_fields map<string,string>, last_changed timestamp")
    out = members.upsert_into_audiences(snapshot, incoming, MEMBER_COLUMNS, order=("pos", "segment_id"))
    hot = out.where(F.col("email_address") == "hot@example.com").groupBy("list_id", "source", "pos").count().collect()
    # The first hot row by position is segment 1's; every other copy in A is rejected.
    assert {(r["list_id"], r["source"], r["pos"]): r["count"] for r in hot} == {
        ("A", "added", 1): 1, ("A", "rejected", 1): HOT_COPIES - 1, ("A", "rejected", 2): 3}
    per_list = {r["list_id"]: r["count"] for r in out.where(F.col("source") == "added").groupBy("list_id").count().collect()}
    # A gets the hot id plus the 20,000 made-up addresses of segments 1 and 2; B those of segment 3.
    assert per_list == {"A": 20_001, "B": 20_000}
    assert out.count() == HOT_COPIES + 60_000 + 3
