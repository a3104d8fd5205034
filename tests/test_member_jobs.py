"""Jobs over audiences, listings and listed files: what they write, and that it fits together."""

from __future__ import annotations

import csv
import io

from pyspark.sql import functions as F

from rosterflow.plans import catalog, csv_files, members
from rosterflow.schemas import MEMBER_COLUMNS
from tests.conftest import assert_same_rows, duck, rows_of_spark


def test_everyone_stays_subscribed_once(spark, sf001, tmp_path):
    paths = members.run_dedup_audiences(spark, sf001, str(tmp_path), "run")
    before, after = (members.filter_subscribed(spark, where) for where in (sf001, str(tmp_path)))
    assert after.count() == after.select("member_id").distinct().count() == before.select("member_id").distinct().count()
    assert spark.read.json(paths["operations"]).count() == spark.read.parquet(paths["deletions"]).count() > 0
    assert members.dedup_audiences(spark, str(tmp_path)).count() == 0


def test_screened_rows_hold_no_lapsed_subscriber(spark, sf001, tmp_path):
    paths = members.run_screen_lapsed(spark, sf001, str(tmp_path))
    n_lapsed = spark.read.parquet(paths["lapsed"]).agg(F.sum("n_rows")).first()[0]
    rows = spark.read.parquet(f"{sf001}/segment_rows.parquet")
    kept = spark.read.parquet(paths["segment_rows"])
    assert n_lapsed > 0 and kept.count() == rows.count() - n_lapsed
    assert kept.columns == rows.columns


def test_history_takes_late_listings_in(spark, sf001, tmp_path):
    listings = spark.read.parquet(f"{sf001}/service_listings.parquet")
    # The later half lands first.
    middle = listings.selectExpr("percentile(unix_micros(fetched_at), 0.5) as m").first()["m"]
    late = F.unix_micros("fetched_at") <= middle
    for number, rows in enumerate((listings.where(~late), listings, listings)):
        rows.write.mode("overwrite").parquet(str(tmp_path / f"in{number}" / "service_listings.parquet"))
        paths = catalog.run_segment_history(spark, str(tmp_path / f"in{number}"), str(tmp_path / "out"))
    assert_same_rows(rows_of_spark(spark.read.parquet(paths["history"])), rows_of_spark(catalog.segment_history(spark, sf001)), "history")


def _listed_rows(where: str, names: list[tuple[int, str]]) -> list[tuple]:
    """Rows of the named files by the standard library's reader."""
    contents = dict(duck(where).execute("SELECT file_name, content FROM member_csv_files").fetchall())
    found = []
    for pos, name in names:
        for row in csv.DictReader(io.StringIO(contents.get(name, b"").decode("utf-8-sig"), newline="")):
            found.append((pos, name, *[row.get(c) or None for c in MEMBER_COLUMNS]))
    return sorted(found, key=repr)


def test_listed_files_are_merged(spark, sf001, odd):
    for where in (sf001, odd):
        manifest = duck(where).execute("SELECT pos, segment_name FROM manifest WHERE segment_name IS NOT NULL").fetchall()
        want = _listed_rows(where, [(pos, f"{name}.csv".strip()) for pos, name in manifest])
        assert want and rows_of_spark(csv_files.merge_listed_csv_files(spark, where)) == want


def test_a_list_file_gives_one_merged_file(spark, sf001, tmp_path):
    files = spark.read.parquet(f"{sf001}/member_csv_files.parquet")
    names = [r["file_name"] for r in files.orderBy(F.octet_length("content")).limit(6).collect()]
    (tmp_path / "list.txt").write_text("\n".join([f"  {names[5]} ", *names[2:6], "nowhere.csv", ""]))
    paths = csv_files.run_merge_listed_csv(spark, sf001, str(tmp_path / "list.txt"), str(tmp_path / "out"))
    merged = spark.read.options(header=True, escape='"', multiLine=True).csv(paths["merged"])
    want = _listed_rows(sf001, list(enumerate([names[5], *names[2:6]])))
    assert sorted((tuple(r) for r in merged.select(*MEMBER_COLUMNS).collect()), key=repr) == sorted((r[2:] for r in want), key=repr)
    assert [r[0] for r in spark.read.parquet(paths["missing"]).collect()] == ["nowhere.csv"]
