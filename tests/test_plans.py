"""Physical plans: pushdown, pruning, shuffles of member rows and where Python runs."""

from __future__ import annotations

import re

from rosterflow.plans import audiences, batches, catalog, dedup, members, paging
from tests.conftest import data_dir


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_reads_only_member_columns(spark):
    text = plan_text(dedup.dedup_segments_by_size(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    rows_schema = [s for s in schemas if "email_address" in s]
    assert rows_schema and all("source_file" not in s for s in rows_schema)


def test_flagship_has_no_window_over_member_rows(spark):
    """Dedup decides each row by an aggregate and a semi join; only the per-segment
    priority table is ranked by a window."""
    df = dedup.dedup_segments_by_size(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in text
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert all("email_address" not in w for w in windows)


def test_single_segment_filters_reach_the_scan(spark):
    text = plan_text(paging.scan_segment_members(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(segment_id), EqualTo(segment_id,7000000000001)]" in text


def test_only_archive_decoding_runs_python(spark):
    where = data_dir("sf0.01")
    jvm_only = [
        dedup.dedup_segments_by_size(spark, where), dedup.compare_segments(spark, where),
        dedup.segment_overlap_matrix(spark, where), catalog.segment_counts(spark, where),
        paging.paginate_members(spark, where), paging.export_completeness(spark, where),
        members.upsert_members_snapshot(spark, where), audiences.load_members_to_audiences(spark, where),
        audiences.load_members_snapshot(spark, where),
        batches.batch_status_report(spark, where),
    ]
    python_operators = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                        "FlatMapCoGroupsInPandas", "PythonUDF", "AggregateInPandas", "WindowInPandas")
    for df in jvm_only:
        text = plan_text(df)
        assert not [op for op in python_operators if op in text]
    assert "MapInArrow" in plan_text(batches.scan_batch_archives(spark, where))


def test_latest_member_pick_is_an_aggregate_not_a_window(spark):
    text = members.latest_audience_members(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in text


def test_dedup_shuffles_as_often_for_thirty_segments_as_for_three(spark):
    """The shuffles of member rows do not grow with the number of segments."""
    from pyspark.sql import functions as F

    from rosterflow.operators import dedup as ops
    from rosterflow.schemas import MEMBER_COLUMNS

    def exchanges(n_segments):
        # Made-up member rows spread over the given number of segments.
        rows = spark.range(3000).select(
            (F.col("id") % n_segments).alias("segment_id"),
            *[F.concat(F.lit(c), (F.col("id") % 97).cast("string")).alias(c) for c in MEMBER_COLUMNS],
        )
        prio = spark.range(n_segments).select(F.col("id").alias("segment_id"), (F.col("id") + 1).alias("priority"))
        df = ops.dedup_by_priority(rows, prio)
        return len(re.findall(r"Arguments: hashpartitioning", plan_text(df)))

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few, many = exchanges(3), exchanges(30)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert few == many and few > 0


def test_members_of_pages_stay_out_of_aggregates(spark, sf001):
    plan = plan_text(paging.scan_member_pages(spark, sf001))
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "members" in line]
    assert "hashpartitioning" not in plan
