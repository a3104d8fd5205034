"""Queries without expected SQL, checked by brute force, bounds or properties."""

from __future__ import annotations

import io
import json
import re
import tarfile
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rosterflow.plans import audiences, batches, dedup, streams
from rosterflow.schemas import BATCH_COLUMN_ORDER, MEMBER_COLUMNS
from tests.conftest import data_dir, duck

TAGS = MEMBER_COLUMNS[2:]


def python_entries(content: bytes):
    """Regular entries of a tar.gz or zip, decoded with the standard library."""
    if content[:2] == b"\x1f\x8b":
        try:
            with tarfile.open(fileobj=io.BytesIO(content), mode="r:gz") as tar:
                return [(m.name, tar.extractfile(m).read()) for m in tar if m.isfile()]
        except tarfile.TarError:
            return []
    if content[:4] in (b"PK\x03\x04", b"PK\x05\x06"):
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            return [(i.filename, zf.read(i)) for i in zf.infolist() if not i.is_dir()]
    return []


def python_decode(folder: str, order=BATCH_COLUMN_ORDER):
    """Every member of every result of each archive's largest entry, as flat tuples."""
    archives = pd.read_parquet(f"{folder}/result_archives.parquet")
    out = []
    for name, content in zip(archives.file_name, archives.content):
        entries = python_entries(bytes(content))
        if not entries:
            continue
        entry = max(entries, key=lambda e: (len(e[1]), e[0]))
        for ri, result in enumerate(json.loads(entry[1].decode("utf-8"))):
            for mi, m in enumerate(json.loads(result["response"]).get("members") or []):
                fields = m.get("merge_fields") or {}
                values = {"email_address": m.get("email_address"), "status": m.get("status")}
                values.update({t: (fields.get(t) if fields.get(t) != "" else None) for t in TAGS})
                out.append((name, ri, mi, *[values[c] for c in order]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_decode_batch_response_equals_python_decoding(spark, folder):
    where = data_dir(folder)
    got = sorted((tuple(r) for r in batches.decode_batch_response(spark, where).collect()), key=repr)
    assert got == python_decode(where)


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_archive_listing_equals_python(spark, folder):
    where = data_dir(folder)
    archives = pd.read_parquet(f"{where}/result_archives.parquet")
    want = sorted((n, e, len(b)) for n, c in zip(archives.file_name, archives.content)
                  for e, b in python_entries(bytes(c)))
    got = sorted((r["file_name"], r["entry_name"], r["size"]) for r in batches.scan_batch_archives(spark, where).collect())
    assert got == want
    picked = {r["file_name"]: r["entry_name"] for r in batches.pick_data_entry(spark, where).collect()}
    for name in {n for n, _, _ in want}:
        best = max((x for x in want if x[0] == name), key=lambda x: (x[2], x[1]))
        assert picked[name] == best[1]


def test_finished_exports_equal_python_decoding(spark):
    where = data_dir("sf0.01")
    snaps = pd.read_parquet(f"{where}/batch_snapshots.parquet")
    done = snaps[(snaps.operation == "export") & (snaps.status == "finished")].drop_duplicates("batch_id")
    by_file = {}
    for row in python_decode(where, MEMBER_COLUMNS):
        by_file.setdefault(row[0], []).append(row[1:])
    want = []
    for b in done.itertuples():
        name = re.sub(r"\?.*$", "", b.response_body_url or "").rsplit("/", 1)[-1]
        for r in by_file.get(name, []):
            want.append((b.batch_id, int(b.segment_id) if pd.notna(b.segment_id) else None, *r))
    got = [tuple(r) for r in streams.decode_finished_export_batches(spark, where).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_approx_distinct_within_five_percent(spark, folder):
    where = data_dir(folder)
    got = {r["segment_id"]: r["approx_distinct"] for r in dedup.approx_distinct_members(spark, where).collect()}
    exact = dict(duck(where).execute(
        "SELECT segment_id, count(DISTINCT lower(trim(email_address))) FROM segment_rows GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for seg, n in exact.items():
        assert abs(got[seg] - n) <= 0.05 * n, (seg, got[seg], n)


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_new_audiences_copy_the_template(spark, folder):
    where = data_dir(folder)
    created = audiences.create_audiences_from_template(spark, where).collect()
    con = duck(where)
    eligible = {p for (p,) in con.execute(
        "SELECT pos FROM manifest WHERE kind = 'segment' AND list_name IS NOT NULL").fetchall()}
    assert {r["pos"] for r in created} == eligible
    existing = {i for (i,) in con.execute("SELECT list_id FROM audiences").fetchall()}
    ids = [r["list_id"] for r in created]
    assert len(set(ids)) == len(ids) and not set(ids) & existing
    assert all(re.fullmatch(r"[0-9a-f]{10}", i) for i in ids)
    template = con.execute(
        "SELECT list_id, permission_reminder, email_type_option FROM audiences "
        "WHERE name = 'Template Master Audience' ORDER BY list_id LIMIT 1").fetchone()
    tags = [t for (t,) in con.execute(
        "SELECT tag FROM merge_fields WHERE list_id = ? AND tag NOT IN ('FNAME', 'LNAME') ORDER BY display_order, tag",
        [template[0]]).fetchall()]
    names = dict(con.execute("SELECT pos, list_name FROM manifest").fetchall())
    for r in created:
        assert r["name"] == names[r["pos"]]
        assert (r["permission_reminder"], r["email_type_option"]) == template[1:]
        assert list(r["field_tags"]) == tags
