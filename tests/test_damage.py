"""Inputs that must not lose rows without an error: damage, great lengths and mistyped names."""

from __future__ import annotations

import io
import json
import tarfile
import zipfile

import pytest

from rosterflow.operators import catalog
from rosterflow.plans import audiences, members
from rosterflow.sources import files
from rosterflow.sources.archives import array_items, read_members, scan_batch_archives


def _archives() -> tuple[bytes, bytes]:
    """A tar.gz and a zip, each with two entries that do not compress well."""
    import random

    payloads = {f"{n}.json": random.Random(n).randbytes(40_000) for n in (1, 2)}
    tar_file, zip_file = io.BytesIO(), io.BytesIO()
    with tarfile.open(fileobj=tar_file, mode="w:gz") as tar, zipfile.ZipFile(zip_file, "w") as zipped:
        for name, payload in payloads.items():
            info = tarfile.TarInfo(name)
            info.size = len(payload)
            tar.addfile(info, io.BytesIO(payload))
            zipped.writestr(name, payload)
    return tar_file.getvalue(), zip_file.getvalue()


def test_half_an_archive_fails(spark):
    for content in _archives():
        whole = spark.createDataFrame([("a", content)], "file_name string, content binary")
        assert scan_batch_archives(whole).count() == 2
        half = spark.createDataFrame([("a", content[:len(content) // 2])], "file_name string, content binary")
        with pytest.raises(Exception, match="archive a is damaged"):
            scan_batch_archives(half).collect()


def _zipped(text: str) -> bytearray:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("data.json", text)
    return bytearray(out.getvalue())


def test_long_response_keeps_its_members(spark):
    member = {"id": "1", "email_address": "a@example.com", "status": "subscribed", "merge_fields": {"MODEL": "x" * 1000, "YEAR": 2015.0}}
    text = json.dumps([{"status_code": 200, "operation_id": "1", "response": json.dumps({"members": [member] * 21_000})}])
    found = read_members(spark.createDataFrame([("a", _zipped(text))], "file_name string, content binary"))
    assert found.count() == 21_000
    assert found.select("YEAR", "CITY", "result_index").distinct().collect() == [("2015.0", None, 0)]


@pytest.mark.parametrize("text", ['{"members": []}', '[{"response": "{\\"members\\": ["}]', '[{"response": null}', "", "[1, 2,]", "[] x"])
def test_data_that_is_no_list_of_results_fails(spark, text):
    archives = spark.createDataFrame([("a", _zipped(text))], "file_name string, content binary")
    with pytest.raises(Exception, match="archive a is damaged"):
        read_members(archives).collect()


def test_array_items_do_not_depend_on_where_reads_end():
    class Dripping(io.StringIO):
        def read(self, size=-1):
            return super().read(step)

    for value in ([], [1], [12, {"a": [1, "]"]}, "x,y", None, [[]], -5], ["é" * 50, ""]):
        want = json.loads(json.dumps(value), parse_int=str)
        for step in (1, 2, 7, 1000):
            assert list(array_items(Dripping(json.dumps(value, indent=1)))) == want


def test_unknown_names_write_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    for job in (members.run_clear_audience, members.run_delete_audience, audiences.run_create_audiences):
        with pytest.raises(catalog.UnknownAudienceError):
            job(spark, sf001, out, template_name="Typo Audience")
    with pytest.raises(catalog.UnknownAudienceError):
        members.run_upsert_members(spark, sf001, out, segment_id=-1)
    assert not (tmp_path / "out").exists()


def test_new_snapshots_keep_merge_fields_and_chain(spark, sf001, tmp_path):
    path = members.run_delete_members(spark, sf001, str(tmp_path))
    before = spark.read.parquet(f"{sf001}/audience_members.parquet")
    after = spark.read.parquet(path)
    assert after.columns == before.columns
    assert after.where("merge_fields is not null").count() > 0
    # The written table is where the next job looks for it.
    assert members.latest_audience_members(spark, str(tmp_path)).count() > 0


def test_headers_do_not_depend_on_splits(spark, tmp_path):
    for i in range(6):
        (tmp_path / f"s{i}.csv").write_text(f"\ufeffemail_address,c{i}\n" + "a@example.com,1\n" * 50)
    found = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.files.minPartitionNum", parts)
        found.append(sorted((r["file"], r["header"]) for r in files.csv_files(spark, str(tmp_path)).collect()))
    spark.conf.unset("spark.sql.files.minPartitionNum")
    assert len(found[0]) == 6 and found[0] == found[1]
