"""End-to-end jobs write their tables; a failing precondition writes nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rosterflow.operators.audiences import ShortRegistryError
from rosterflow.operators.common import stage_table, temporary_tables
from rosterflow.plans import audiences, catalog, dedup, members, paging
from rosterflow.session import exists
from tests.conftest import data_dir


def out_dir() -> str:
    return tempfile.mkdtemp(prefix="job-")


def test_dedup_job_writes_reports_and_partitioned_rows(spark):
    where = data_dir("sf0.01")
    paths = dedup.run_dedup(spark, where, out_dir())
    kept = spark.read.parquet(paths["kept"])
    assert kept.count() == dedup.dedup_segments_by_size(spark, where).count()
    assert any(name.startswith("segment_id=") for name in os.listdir(paths["kept"]))
    summary = spark.read.parquet(paths["summary"])
    assert summary.agg(F.sum("rows_out")).first()[0] == kept.count()
    top = summary.where(F.col("priority") == 1).first()
    assert top["rows_out"] == top["rows_in"]
    empty = summary.where(F.col("rows_in") == 0).collect()
    assert all(r["size_bytes"] == 72 for r in empty)
    spark.read.parquet(paths["unknown_ids"]).collect()


def test_fitments_job_writes_merged_group(spark):
    where = data_dir("sf0.01")
    paths = dedup.run_dedup_fitments_first(spark, where, out_dir())
    merged = spark.read.parquet(paths["fitments_merged"])
    assert merged.select("segment_name").distinct().collect()[0][0] == "all_fitments_merged"
    kept = spark.read.parquet(paths["kept"])
    assert kept.where(F.col("segment_id").isNull()).count() == merged.count()


def test_export_planning_job(spark):
    paths = catalog.run_plan_export(spark, data_dir("odd"), out_dir())
    checks = {r["check"] for r in spark.read.parquet(paths["checks"]).collect()}
    assert checks <= {"ok", "unknown_id", "name_mismatch"}
    assert spark.read.parquet(paths["pages"]).count() > 0


def test_export_from_pages_job(spark):
    paths = paging.run_export_from_pages(spark, data_dir("sf0.01"), out_dir())
    progress = spark.read.parquet(paths["progress"])
    done = {r["segment_id"] for r in progress.where("complete").collect()}
    written = {r["segment_id"] for r in spark.read.parquet(paths["segments"]).select("segment_id").distinct().collect()}
    assert written == done
    redo = spark.read.parquet(paths["redo"])
    assert {r["segment_id"] for r in redo.collect()}.isdisjoint(done)


def test_create_audiences_job(spark):
    where = data_dir("sf0.01")
    paths = audiences.run_create_audiences(spark, where, out_dir())
    new = spark.read.parquet(paths["audiences"])
    ids = [r["list_id"] for r in new.collect()]
    assert len(ids) == len(set(ids))
    assert all(len(i) == 10 and all(c in "0123456789abcdef" for c in i) for i in ids)
    lines = spark.read.text(paths["registry"]).collect()
    assert lines[0]["value"] == "# id  name"
    fields = spark.read.parquet(paths["merge_fields"])
    assert fields.where(F.col("tag").isin("FNAME", "LNAME")).count() == 0
    assert fields.where(~F.col("public")).count() == 0


def test_load_job_refuses_a_short_registry(spark):
    folder = tempfile.mkdtemp(prefix="short-")
    src = data_dir("sf0.01")
    for name in ("manifest", "segment_rows", "segments"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    registry = spark.read.parquet(f"{src}/audience_registry.parquet")
    registry.where(F.col("line_no") < 5).write.parquet(f"{folder}/audience_registry.parquet")
    target = out_dir()
    with pytest.raises(ShortRegistryError):
        audiences.run_load_members(spark, folder, target, run_id="r1")
    assert os.listdir(target) == []


def test_load_job_writes_members_and_outbox(spark):
    paths = audiences.run_load_members(spark, data_dir("sf0.01"), out_dir(), run_id="r1")
    ops = spark.read.json(paths["operations"])
    assert ops.select("batch_id").distinct().count() == ops.select("list_id").distinct().count()
    nested = spark.read.json(paths["members"])
    assert nested.count() == ops.count()


def test_snapshot_jobs_leave_inputs_unchanged(spark):
    where = data_dir("sf0.01")
    before = spark.read.parquet(f"{where}/audience_members.parquet").count()
    members.run_delete_members(spark, where, out_dir())
    members.run_clear_audience(spark, where, out_dir())
    paths = members.run_upsert_members(spark, where, out_dir())
    assert spark.read.parquet(f"{where}/audience_members.parquet").count() == before
    assert spark.read.parquet(paths["rejects"]).where(F.col("source") != "rejected").count() == 0
    deleted = members.run_delete_audience(spark, where, out_dir())
    assert set(deleted) == {"audiences", "merge_fields", "segments", "segment_rows", "audience_members"}



def test_routed_load_job_splits_snapshot_and_rejects(spark):
    where = data_dir("sf0.01")
    paths = audiences.run_load_members_snapshot(spark, where, out_dir())
    snapshot = spark.read.parquet(paths["snapshot"])
    rejects = spark.read.parquet(paths["rejects"])
    assert any(name.startswith("list_id=") for name in os.listdir(paths["snapshot"]))
    assert snapshot.groupBy("list_id", "member_id").count().where(F.col("count") > 1).count() == 0
    assert rejects.where(F.col("source") != "rejected").count() == 0
    loaded = audiences.load_members_to_audiences(spark, where).count()
    assert snapshot.where(F.col("source") == "added").count() + rejects.count() == loaded

def test_checkpoint_folder_comes_from_the_session(spark):
    from rosterflow.session import checkpoint_root, new_run_folder

    root = checkpoint_root(spark)
    assert root and checkpoint_root(spark) == root
    assert new_run_folder(spark, "x").startswith(root.rstrip("/") + "/x-")


def test_staged_tables_go_with_their_job(spark):
    df = spark.range(5)
    kept = stage_table(df, "test-kept")
    with temporary_tables():
        outer = stage_table(df, "test-outer")
        with temporary_tables():
            inner = stage_table(df, "test-inner")
        assert not exists(os.path.dirname(inner.inputFiles()[0])) and outer.count() == 5
    assert not exists(os.path.dirname(outer.inputFiles()[0])) and kept.count() == 5
    with pytest.raises(ZeroDivisionError), temporary_tables():
        failed = stage_table(df, "test-failed")
        1 / 0
    assert not exists(os.path.dirname(failed.inputFiles()[0]))
