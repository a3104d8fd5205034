"""CSV, JSON and text files in and out: awkward CSVs round-trip and align by column name."""

from __future__ import annotations

import io
import os
import tarfile
import tempfile
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rosterflow.schemas import MEMBER_COLUMNS
from rosterflow.sources import archives, files
from tests.conftest import data_dir

PAGED = "email_address,status,FNAME,LNAME,CITY,PROVINCE,ZIP_CODE,YEAR,MAKE,MODEL"
BATCH = "email_address,status,FNAME,LNAME,PROVINCE,CITY,ZIP_CODE,MAKE,MODEL,YEAR"


def write(folder, name, text, bom=False, newline="\n"):
    data = text.replace("\n", newline).encode("utf-8")
    if bom:
        data = b"\xef\xbb\xbf" + data
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


@pytest.fixture()
def csv_folder():
    folder = tempfile.mkdtemp(prefix="csv-")
    # Invented member rows; the addresses are made up for the test.
    write(folder, "Auto Owners.csv", PAGED + "\n"
          'a@example.com,subscribed,Ann,"O""Neil",Toronto,ON,01234,2015.0,Ford,"F-150, XL"\n'
          "b@example.com,subscribed,Bob,Lee,NA,QC,,,Kia,\"Soul\nEV\"\n", bom=True)
    write(folder, "Signups v1.2.csv", BATCH + "\n"
          "c@example.com,pending,Cé,Roy,BC,Vancouver,V5K,Audi,A4,1999\n", newline="\r\n")
    write(folder, "Plus+Name%20.csv", PAGED + "\n")
    return folder


def test_union_aligns_layouts_by_name(spark, csv_folder):
    rows = files.union_segment_csvs(spark, csv_folder)
    got = {r["email_address"]: r for r in rows.collect()}
    assert set(got) == {"a@example.com", "b@example.com", "c@example.com"}
    assert got["c@example.com"]["CITY"] == "Vancouver" and got["c@example.com"]["PROVINCE"] == "BC"
    assert got["a@example.com"]["LNAME"] == 'O"Neil'
    assert got["a@example.com"]["MODEL"] == "F-150, XL"
    assert got["a@example.com"]["ZIP_CODE"] == "01234"
    assert got["a@example.com"]["YEAR"] == "2015.0"
    assert got["b@example.com"]["CITY"] == "NA"
    assert got["b@example.com"]["YEAR"] is None
    assert got["b@example.com"]["MODEL"] == "Soul\nEV"
    assert got["c@example.com"]["segment_name"] == "Signups v1.2"
    assert got["a@example.com"]["segment_name"] == "Auto Owners"


def test_headers_are_listed_per_file(spark, csv_folder):
    heads = files.scan_headers(spark, csv_folder).where(F.col("position") == 0).collect()
    assert {r["column"] for r in heads} == {"email_address"}
    layouts = files.header_layouts(spark, csv_folder)
    assert len(layouts) == 2


def test_only_files_with_quoted_line_breaks_need_a_whole_file_read(spark, csv_folder):
    facts = {r["file"]: r for r in files.csv_files(spark, csv_folder).collect()}
    assert {f: r["multi_line"] for f, r in facts.items()} == {
        "Auto Owners.csv": True, "Signups v1.2.csv": False, "Plus+Name%20.csv": False}
    assert facts["Auto Owners.csv"]["header"] == PAGED
    assert facts["Signups v1.2.csv"]["header"] == BATCH


def test_split_reads_skip_each_header_once(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up members; the file is split into several byte ranges read by separate tasks.
    body = "".join(f'm{i}@example.com,subscribed,"N ""{i}"", Jr"\n' for i in range(3000))
    write(folder, "big.csv", "email_address,status,FNAME\n" + body, bom=True, newline="\r\n")
    write(folder, "small.csv", "\nFNAME,email_address\nZed,z@example.com\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = files.union_segment_csvs(spark, folder)
        assert rows.rdd.getNumPartitions() > 2
        got = rows.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 3001
    assert {r["email_address"] for r in got} == {f"m{i}@example.com" for i in range(3000)} | {"z@example.com"}
    assert all(r["FNAME"] == f'N "{r["email_address"][1:-12]}", Jr' for r in got if r["segment_name"] == "big")


def test_extra_column_is_kept_and_null_elsewhere(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up members; one file carries a column the member layout lacks.
    write(folder, "With Note.csv", "email_address,NOTE,status\na@example.com,call back,subscribed\n")
    write(folder, "Plain.csv", "status,email_address\npending,b@example.com\n")
    got = {r["email_address"]: r for r in files.union_segment_csvs(spark, folder).collect()}
    assert got["a@example.com"]["NOTE"] == "call back" and got["a@example.com"]["status"] == "subscribed"
    assert got["b@example.com"]["NOTE"] is None and got["b@example.com"]["status"] == "pending"


def test_upload_scan_keeps_blanks_as_empty_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    write(folder, "x.csv", "email_address,status,CITY,YEAR\na@example.com, subscribed,,9999\n")
    row = files.scan_segment_csv(spark, os.path.join(folder, "x.csv"), upload=True).first()
    assert row["status"] == "subscribed" and row["CITY"] == "" and row["YEAR"] == "9999"


def test_segment_csv_round_trip(spark, csv_folder):
    rows = files.union_segment_csvs(spark, csv_folder)
    out = tempfile.mkdtemp(prefix="out-") + "/segments"
    cols = PAGED.split(",")
    files.sink_segment_csv(rows, out, "segment_name", cols)
    back = spark.read.options(header="true", escape='"', multiLine="true").csv(out)
    key = cols
    a = sorted(tuple(r[c] for c in key) for r in rows.select(*key).collect())
    b = sorted(tuple(r[c] for c in key) for r in back.select(*key).collect())
    assert a == b


def test_manifest_csv_keeps_order_and_text(spark):
    folder = tempfile.mkdtemp(prefix="manifest-")
    write(folder, "segments.csv", "Segment id,Segment Name,List Name\n 101 ,Auto Owners,Auto List\n"
          "abc,Bad id,Bad List\n102,\"High, Balance\",Balance List\n", bom=True)
    rows = files.scan_manifest_csv(spark, os.path.join(folder, "segments.csv")).orderBy("pos").collect()
    assert [r["pos"] for r in rows] == [1, 2, 3]
    assert rows[0]["segment_id"] == " 101 " and rows[2]["segment_name"] == "High, Balance"
    assert {r["kind"] for r in rows} == {"segment"}


def test_registry_round_trip(spark):
    from rosterflow.operators.audiences import parse_audience_registry, registry_lines

    created = spark.createDataFrame([(2, "bbbbbbbbbb", "Two  Spaces List"), (1, "aaaaaaaaaa", "One")],
                                    "pos bigint, list_id string, name string")
    path = tempfile.mkdtemp(prefix="registry-") + "/registry"
    files.write_registry(registry_lines(created), path)
    back = parse_audience_registry(files.read_registry(spark, path)).orderBy("line_no").collect()
    assert [(r["list_id"], r["name"]) for r in back] == [("aaaaaaaaaa", "One"), ("bbbbbbbbbb", "Two  Spaces List")]


def test_member_json_round_trip(spark):
    rows = spark.createDataFrame(
        [("a@example.com", "subscribed", {"CITY": "", "YEAR": "9999"})],
        "email_address string, status string, merge_fields map<string,string>",
    )
    path = tempfile.mkdtemp(prefix="json-") + "/members"
    files.sink_member_json(rows, path)
    back = files.read_member_json(spark, path).first()
    assert back["merge_fields"] == {"CITY": "", "YEAR": "9999"}
    arr = tempfile.mkdtemp(prefix="json-")
    write(arr, "members.json", '[{"email_address":"a@example.com","status":"subscribed","merge_fields":{"CITY":""}}]')
    assert files.read_member_json(spark, arr, array_files=True).first()["merge_fields"] == {"CITY": ""}


def test_json_listings(spark):
    folder = tempfile.mkdtemp(prefix="listing-")
    write(folder, "lists.json", '{"lists":[{"id":"L1","name":"One ","contact":{"city":"X"},"email_type_option":true}]}\n')
    assert files.scan_audiences_json(spark, os.path.join(folder, "lists.json")).collect()[0]["name"] == "One "
    write(folder, "segments.json", '{"list_id":"L1","segments":[{"id":5,"name":"S","member_count":3}]}\n')
    seg = files.scan_segments_json(spark, os.path.join(folder, "segments.json"), "L1").first()
    assert (seg["segment_id"], seg["member_count"]) == (5, 3)
    write(folder, "batches.json", '{"batches":[{"id":"b1","status":"finished","total_operations":3,'
          '"finished_operations":3,"errored_operations":1,"submitted_at":"2026-02-02T00:00:00+00:00",'
          '"completed_at":"bad","response_body_url":"https://example.com/x/b1-response.tar.gz?y=1"}]}\n')
    b = files.scan_batches_json(spark, os.path.join(folder, "batches.json")).first()
    assert b["errored_operations"] == 1 and b["completed_at"] is None and b["submitted_at"] is not None


def _tar_gz(entries):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for name, data in entries:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def _zip(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in entries:
            zf.writestr(name, data)
    return buf.getvalue()


def test_tar_and_zip_give_the_same_members(spark):
    page = '{"members":[{"id":"x","email_address":"a@example.com","status":"subscribed","merge_fields":{"YEAR":"2015","CITY":""}}]}'
    import json

    data = json.dumps([{"status_code": 200, "operation_id": "o1", "response": page},
                       {"status_code": 200, "operation_id": "o2", "response": '{"members":[]}'}]).encode()
    rows = [("b1-response.tar.gz", bytearray(_tar_gz([("a/small.json", b"[]"), ("a/data.json", data)]))),
            ("b1-response.zip", bytearray(_zip([("small.json", b"[]"), ("data.json", data)]))),
            ("notes.txt", bytearray(b"neither archive"))]
    df = spark.createDataFrame(rows, "file_name string, content binary")
    entries = archives.scan_batch_archives(df)
    assert entries.count() == 4
    picked = {r["file_name"]: r["entry_name"] for r in archives.pick_data_entry(df).collect()}
    assert picked == {"b1-response.tar.gz": "a/data.json", "b1-response.zip": "data.json"}
    members = archives.read_members(df).collect()
    assert len(members) == 2
    assert {(m["email_address"], m["YEAR"], m["CITY"]) for m in members} == {("a@example.com", "2015", None)}


def test_dedup_from_files_equals_dedup_from_tables(spark):
    """Member CSVs written from the landed rows (half in batch order with a BOM) dedup the same way."""
    import csv

    import pandas as pd

    from rosterflow.plans import dedup

    where = data_dir("sf0.001")
    manifest = pd.read_parquet(f"{where}/manifest.parquet").sort_values("pos")
    rows = pd.read_parquet(f"{where}/segment_rows.parquet")
    folder = tempfile.mkdtemp(prefix="segments-")
    names = {}
    for r in manifest.itertuples():
        try:
            sid = int(str(r.segment_id).strip())
        except ValueError:
            continue
        names.setdefault(sid, r.segment_name)
    for i, (sid, name) in enumerate(sorted(names.items())):
        seg = rows[rows.segment_id == sid]
        if "/" in name or any(v == "" for v in seg[PAGED.split(",")].stack()):
            continue
        # An empty segment is a file holding only the header.
        order = PAGED.split(",") if i % 2 == 0 else BATCH.split(",")
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="", encoding="utf-8-sig" if i % 2 else "utf-8") as f:
            w = csv.writer(f, lineterminator="\n")
            w.writerow(order)
            for rec in seg[order].itertuples(index=False):
                w.writerow(["" if v is None else v for v in rec])
    manifest_csv = os.path.join(tempfile.mkdtemp(prefix="manifest-"), "segments.csv")
    with open(manifest_csv, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, lineterminator="\n")
        w.writerow(["Segment id", "Segment Name", "List Name"])
        for r in manifest.itertuples():
            if r.kind == "segment":
                w.writerow([r.segment_id, r.segment_name, r.list_name or ""])
    written = {n for n in os.listdir(folder)}
    paths = dedup.run_dedup_files(spark, manifest_csv, folder, tempfile.mkdtemp(prefix="out-") + "/dedup")
    listed = {r["file"]: r for r in spark.read.parquet(paths["files"]).collect()}
    assert set(listed) == set(os.listdir(folder))
    assert {tuple(r["columns"]) for r in listed.values()} == {tuple(PAGED.split(",")), tuple(BATCH.split(","))}
    out = spark.read.options(header="true", escape='"', multiLine="true").csv(paths["segments"])
    got = sorted(tuple(r) for r in out.select("segment_name", *PAGED.split(",")).collect())
    ok_names = {n[:-4] for n in written}
    table_kept = dedup.dedup_segments_by_size(spark, where)
    name_of = {sid: n for sid, n in names.items()}
    table_rows = [r for r in table_kept.collect() if name_of.get(r["segment_id"]) in ok_names]
    skipped = {sid for sid, n in names.items() if n not in ok_names}
    assert not skipped and got
    want = sorted((name_of[r["segment_id"]], *[None if r[c] is None else str(r[c]) for c in PAGED.split(",")])
                  for r in table_rows)
    assert got == want


def test_file_dedup_fails_on_a_missing_segment_file(spark):
    from rosterflow.plans import dedup

    folder = tempfile.mkdtemp(prefix="segments-")
    # Made-up member; the manifest also lists a segment that has no file.
    write(folder, "Kept.csv", PAGED + "\n" + "a@example.com,subscribed,,,,,,,,\n")
    manifest_dir = tempfile.mkdtemp(prefix="manifest-")
    write(manifest_dir, "segments.csv", "Segment id,Segment Name,List Name\n1,Kept,L\n3,Absent,L\n")
    target = tempfile.mkdtemp(prefix="out-") + "/dedup"
    with pytest.raises(dedup.MissingSegmentFileError, match=r"\['Absent'\]"):
        dedup.run_dedup_files(spark, os.path.join(manifest_dir, "segments.csv"), folder, target)
    assert not os.path.exists(target)


def test_csv_files_spark_would_skip_are_refused(spark):
    folder = tempfile.mkdtemp(prefix="segments-")
    # Made-up members; "_Hidden" and ".dot" are names Spark's file listing skips.
    write(folder, "Kept.csv", PAGED + "\n" + "a@example.com,subscribed,,,,,,,,\n")
    write(folder, "_Hidden.csv", PAGED + "\n" + "b@example.com,subscribed,,,,,,,,\n")
    write(folder, ".dot.csv", PAGED + "\n" + "c@example.com,subscribed,,,,,,,,\n")
    for path in (folder, folder + "/*"):
        assert [p.rsplit("/", 1)[-1] for p in files.hidden_csv_files(spark, path)] == [".dot.csv", "_Hidden.csv"]
        with pytest.raises(files.HiddenCsvFilesError, match="rename"):
            files.union_segment_csvs(spark, path)


def test_page_csv_and_file_sizes(spark):
    """Pages written one CSV per (segment, page); file sizes read from metadata only."""
    rows = spark.createDataFrame(
        [("Seg A", 1, "a@example.com", "x"), ("Seg A", 2, "b@example.com", "y,z"), ("Seg B", 1, "c@example.com", None)],
        "segment_name string, page_no bigint, email_address string, MODEL string",
    )
    out = tempfile.mkdtemp(prefix="pages-") + "/pages"
    files.sink_page_csv(rows, out, ["email_address", "MODEL"])
    back = spark.read.options(header="true", escape='"').csv(out)
    got = sorted((r["segment_name"], int(r["page_no"]), r["email_address"], r["MODEL"]) for r in back.collect())
    assert got == [("Seg A", 1, "a@example.com", "x"), ("Seg A", 2, "b@example.com", "y,z"),
                   ("Seg B", 1, "c@example.com", None)]
    folder = tempfile.mkdtemp(prefix="sizes-")
    write(folder, "One Seg.csv", PAGED + "\n" + "a,b,,,,,,,,\n")
    sizes = files.segment_file_bytes(spark, folder).collect()
    assert [(r["segment_name"], r["size_bytes"]) for r in sizes] == [("One Seg", 72 + len("a,b,,,,,,,,\n"))]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_rows_round_trip_through_segment_csvs(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/segment_rows.parquet")
    out = tempfile.mkdtemp(prefix="out-") + "/segments"
    files.sink_segment_csv(rows, out, "segment_id", MEMBER_COLUMNS)

    def values(df):
        # A CSV cannot tell a blank from a missing value.
        return Counter(tuple(None if r[c] == "" else r[c] for c in MEMBER_COLUMNS) for r in df.collect())

    want = values(rows)
    assert values(files.union_segment_csvs(spark, out + "/*")) == want
    assert values(files.union_segment_csvs(spark, out + "/*", multi_line=True)) == want
