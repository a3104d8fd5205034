"""Member CSV files held in a table: layouts, deduplication by file size, and loading."""

from __future__ import annotations

import json
import os

from rosterflow.plans import csv_files
from rosterflow.schemas import MEMBER_COLUMNS

HEADER = ",".join(MEMBER_COLUMNS)
BATCH_HEADER = "email_address,status,FNAME,LNAME,PROVINCE,CITY,ZIP_CODE,MAKE,MODEL,YEAR"

# Members made up for the tests.
ANN = "ann@example.com,subscribed,Ann,Lee,Rome,BC,01234,2015,Calwes,Ro"
ANN_BATCH = "ann@example.com,subscribed,Ann,Lee,BC,Rome,01234,Calwes,Ro,2015.0"
BOB = "bob@example.com,subscribed,  Bob ,\"  Lee, Jr\",,BC,,,Calwes,\"two\r\nlines\""
CAT = "cat@example.com,cleaned,Cat,,,,,,,"

FILES = {
    "Big One.csv": f"﻿{HEADER}\r\n{ANN}\r\n{BOB}\r\n{BOB}\r\n",
    "BigOne-part-2.csv": f"{HEADER}\n{CAT}\n",
    "BigOne-part-x.csv": f"{HEADER}\n{CAT}\n{CAT}\n",
    "Small.csv": f"{BATCH_HEADER}\n{ANN_BATCH}\ndan@example.com,subscribed,,,,,,,,\n",
    "Parts.csv": f"{HEADER}\n{CAT}\n",
    "Unlisted.csv": f"{HEADER}\n{ANN}\n",
    "empty.csv": "﻿",
}
MANIFEST = [
    (1, "segment", "Small"), (2, "segment", "Big One"), (3, "segment", "Big One"), (4, "fitment", "Parts"),
    (5, "segment", "No File"), (6, "segment", None), (7, "segment", "Parts"),
]


def write_tables(spark, folder) -> str:
    where = str(folder)
    spark.createDataFrame([(n, bytearray(t.encode())) for n, t in FILES.items()], "file_name string, content binary").write.parquet(
        f"{where}/member_csv_files.parquet")
    spark.createDataFrame([(p, "1", n, "x", k) for p, k, n in MANIFEST],
                          "pos long, segment_id string, segment_name string, list_name string, kind string").write.parquet(
        f"{where}/manifest.parquet")
    lines = ["# id  name", *[f"list{i}  Name {i}" for i in range(1, 7)]]
    spark.createDataFrame(list(enumerate(lines)), "line_no long, line string").write.parquet(f"{where}/audience_registry.parquet")
    return where


def test_layouts(spark, tmp_path):
    rows = {r["file_name"]: r for r in csv_files.segment_csv_layouts(spark, write_tables(spark, tmp_path)).collect()}
    assert rows.keys() == FILES.keys()
    assert rows["empty.csv"]["columns"] == [] and rows["empty.csv"]["has_bom"] and not rows["empty.csv"]["export_order"]
    assert rows["Big One.csv"]["export_order"] and rows["Big One.csv"]["has_bom"] and rows["Big One.csv"]["files_alike"] == 5
    assert rows["Small.csv"]["columns"] == BATCH_HEADER.split(",") and rows["Small.csv"]["files_alike"] == 1


def test_dedup_keeps_rows_in_fitments_then_largest_files(spark, tmp_path):
    rows = csv_files.dedup_csv_files(spark, write_tables(spark, tmp_path)).collect()
    found = sorted((r["priority"], r["segment_name"], r["email_address"], r["YEAR"]) for r in rows)
    assert found == [
        (1, "all_fitments_merged", "cat@example.com", 9999),
        (2, "Big One", "ann@example.com", 2015),
        (2, "Big One", "bob@example.com", 9999), (2, "Big One", "bob@example.com", 9999),
        (3, "Small", "dan@example.com", 9999),
    ]
    bob = next(r for r in rows if r["email_address"].startswith("bob"))
    assert (bob["FNAME"], bob["LNAME"], bob["CITY"], bob["MODEL"]) == ("  Bob ", "  Lee, Jr", None, "two\r\nlines")


def test_load_follows_positions_and_trims_like_the_upload(spark, tmp_path):
    rows = csv_files.load_csv_files_to_audiences(spark, write_tables(spark, tmp_path)).collect()
    assert sorted((r["pos"], r["list_id"], r["email_address"]) for r in rows) == [
        (1, "list1", "dan@example.com"),
        *[(p, f"list{p}", f"{n}@example.com") for p in (2, 3) for n in ("ann", "bob", "bob")],
    ]
    bob = json.loads(next(r for r in rows if r["email_address"].startswith("bob"))["merge_fields_json"])
    assert bob == {"FNAME": "Bob ", "LNAME": "  Lee, Jr", "CITY": "", "PROVINCE": "BC", "ZIP_CODE": "", "YEAR": "9999",
                   "MAKE": "Calwes", "MODEL": "two\r\nlines"}


def test_jobs_chain(spark, tmp_path):
    where, out = write_tables(spark, tmp_path / "in"), str(tmp_path / "out")
    written = csv_files.run_dedup_csv_files(spark, where, out)
    assert [r[0] for r in spark.read.parquet(written["missing"]).collect()] == ["No File"]
    assert len([d for d in os.listdir(written["segments"]) if d.startswith("segment_name=")]) == 3
    loaded = csv_files.run_load_csv_files(spark, where, written["kept"], out, "run")
    requests = spark.read.json(loaded["operations"])
    assert requests.count() == 7 and requests.select("batch_id").distinct().count() == 3
    assert json.loads(requests.where("path like '%list1/%'").first()["body"])["merge_fields"]["YEAR"] == "9999"
