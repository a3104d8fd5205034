"""Batch exports checked while snapshots and archives land in any order."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import json
import tarfile
import zipfile

from pyspark.sql import functions as F

from rosterflow.streaming.batches import archives_named, decode_finished_export_batches
from rosterflow.streaming.common import StreamRun
from rosterflow.streaming.exports import verify_batch_exports

NOW = dt.datetime(2026, 3, 1)


def packed(members: int, kind: str) -> bytes:
    """An archive of two results with ``members`` members in all, and one result without any."""
    page = [{"id": "1", "email_address": "a@example.com", "status": "subscribed", "merge_fields": {}}]
    results = [{"status_code": 200, "operation_id": "1", "response": json.dumps(body)}
               for body in ({"members": page}, {"members": page * (members - 1)}, {"title": "error"})]
    data, out = json.dumps(results).encode(), io.BytesIO()
    if kind == "zip":
        with zipfile.ZipFile(out, "w") as archive:
            archive.writestr("empty.json", "[]")
            archive.writestr("data.json", data)
    else:
        with tarfile.open(fileobj=out, mode="w:gz") as archive:
            info = tarfile.TarInfo("data.json")
            info.size = len(data)
            archive.addfile(info, io.BytesIO(data))
    return out.getvalue()


def land(spark, folder, snapshots, archives):
    rows = [(b, o, s, seg, f"https://example.com/x/{b}.{ext}?k=1", NOW + dt.timedelta(hours=h)) for b, o, s, seg, ext, h in snapshots]
    spark.createDataFrame(rows, "batch_id string, operation string, status string, segment_id long, response_body_url string, "
                                "received_at timestamp").coalesce(1).write.mode("append").parquet(f"{folder}/snapshots")
    spark.createDataFrame([(n, bytearray(c), NOW) for n, c in archives], "file_name string, content binary, modified_at timestamp"
                          ).coalesce(1).write.mode("append").parquet(f"{folder}/archives")


def test_late_archives_complete_the_report(spark, tmp_path):
    segments = spark.createDataFrame([(1, 3), (2, 4)], "segment_id long, member_count long")
    run = StreamRun(f"{tmp_path}/checkpoint", f"{tmp_path}/out")

    def report():
        rows = verify_batch_exports(spark, f"{tmp_path}/snapshots", f"{tmp_path}/archives", segments, run).collect()
        return {r["batch_id"]: (r["segment_id"], r["state"], r["members"], r["member_count"], r["complete"]) for r in rows}

    whole = packed(3, "tar")
    land(spark, tmp_path, [
        ("0001", "export", "finished", 1, "tar.gz", 2), ("0001", "export", "finished", 2, "tar.gz", 3),
        ("0002", "export", "finished", 2, "zip", 1), ("0003", "export", "finished", 9, "zip", 1),
        ("0004", "export", "started", 1, "zip", 1), ("0005", "upload", "finished", 1, "zip", 1),
        ("0006", "export", "finished", 1, "tar.gz", 1), ("0007", "export", "finished", 1, "zip", 1),
    ], [("0002.zip", packed(3, "zip")), ("0003.zip", packed(3, "zip")), ("0006.tar.gz", whole[:-9]),
        ("0007.zip", gzip.compress(b"no tar")), ("other.txt", b"text")])
    first = {
        "0001": (1, "missing", None, 3, False), "0002": (2, "read", 3, 4, False), "0003": (9, "read", 3, None, False),
        "0006": (1, "damaged", None, 3, False), "0007": (1, "damaged", None, 3, False),
    }
    assert report() == first
    land(spark, tmp_path, [("0002", "export", "finished", 1, "zip", 9)], [("0001.tar.gz", whole)])
    assert report() == first | {"0001": (1, "read", 3, 3, True)}


def test_members_of_late_archives_are_decoded(spark, tmp_path):
    run = StreamRun(f"{tmp_path}/checkpoint", f"{tmp_path}/out")

    def decoded():
        archives = spark.read.parquet(f"{tmp_path}/archives")
        rows = decode_finished_export_batches(spark, f"{tmp_path}/snapshots", archives, run).groupBy("batch_id").count()
        return {r["batch_id"]: r["count"] for r in rows.collect()}

    land(spark, tmp_path, [("0001", "export", "finished", 1, "zip", 1), ("0002", "export", "finished", 2, "zip", 1)],
         [("0002.zip", packed(4, "zip"))])
    assert decoded() == {"0002": 4}
    land(spark, tmp_path, [], [("0001.zip", packed(3, "zip"))])
    assert decoded() == decoded() == {"0001": 3, "0002": 4}


def test_a_damaged_archive_is_set_aside_until_it_lands_whole(spark, tmp_path):
    run = StreamRun(f"{tmp_path}/checkpoint", f"{tmp_path}/out")

    def decoded():
        archives = spark.read.parquet(f"{tmp_path}/archives")
        newest = archives.groupBy("file_name").agg(F.max_by("content", "modified_at").alias("content"), F.max("modified_at").alias("modified_at"))
        rows = decode_finished_export_batches(spark, f"{tmp_path}/snapshots", newest, run).groupBy("batch_id").count()
        return {r["batch_id"]: r["count"] for r in rows.collect()}

    land(spark, tmp_path, [("0001", "export", "finished", 1, "zip", 1), ("0002", "export", "finished", 2, "zip", 1)],
         [("0001.zip", packed(3, "zip")[:-30]), ("0002.zip", packed(4, "zip"))])
    assert decoded() == decoded() == {"0002": 4}
    assert [r["batch_id"] for r in spark.read.parquet(f"{run.output}/damaged_archives").select("batch_id").distinct().collect()] == ["0001"]
    spark.createDataFrame([("0001.zip", bytearray(packed(3, "zip")), NOW + dt.timedelta(days=1))],
                          "file_name string, content binary, modified_at timestamp").write.mode("append").parquet(f"{tmp_path}/archives")
    assert decoded() == {"0001": 3, "0002": 4}


def test_only_the_archives_of_a_batch_are_scanned(spark, tmp_path):
    land(spark, tmp_path, [], [("0001.zip", packed(3, "zip")), ("0002.zip", packed(4, "zip"))])
    wanted = archives_named(spark.read.parquet(f"{tmp_path}/archives"), spark.createDataFrame([("0002.zip",)], "file_name string"))
    plan = wanted._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(file_name,0002.zip)" in plan or "In(file_name" in plan
    assert [r["file_name"] for r in wanted.collect()] == ["0002.zip"]
