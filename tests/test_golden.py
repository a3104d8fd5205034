"""Hand-worked cases: dedup semantics, page tiers and the scalar rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rosterflow.functions.ids import member_hash
from rosterflow.functions.paging import page_size
from rosterflow.functions.text import csv_line_bytes, normalize_year, parse_long, url_file_name
from rosterflow.operators import dedup, paging
from rosterflow.operators.members import upsert_into_audiences
from rosterflow.operators.audiences import add_text_fields, template_fields
from rosterflow.plans.catalog import names_of_artifacts
from rosterflow.schemas import MEMBER_COLUMNS

COLS = ", ".join(f"{c} string" for c in MEMBER_COLUMNS)


def member(letter: str, **over):
    """A made-up member row named by a letter; keyword arguments override columns."""
    base = {c: f"{letter}-{c}" for c in MEMBER_COLUMNS}
    base["YEAR"] = "2015"
    base.update(over)
    return base


def segments_df(spark, segments):
    """Rows of segments given highest priority first; priority = position in the list."""
    rows = []
    for prio, seg in enumerate(segments, start=1):
        for m in seg:
            m = m if isinstance(m, dict) else member(m)
            rows.append((prio, *[m[c] for c in MEMBER_COLUMNS]))
    df = spark.createDataFrame(rows, f"segment_id bigint, {COLS}")
    prio = spark.createDataFrame([(i, i) for i in range(1, len(segments) + 1)], "segment_id bigint, priority bigint")
    return df, prio


def kept_letters(spark, segments):
    df, prio = segments_df(spark, segments)
    kept = dedup.dedup_by_priority(dedup.with_normalized_year(df), prio).collect()
    out = [[] for _ in segments]
    for r in kept:
        out[r["segment_id"] - 1].append(r["email_address"].split("-")[0])
    return [sorted(x) for x in out]


@pytest.mark.parametrize("segments, expected", [
    ([list("abcd"), list("cef"), list("aeg")], [list("abcd"), list("ef"), list("g")]),
    ([list("abbde"), list("aacc")], [list("abbde"), list("cc")]),
    ([list("ab"), list("ab")], [list("ab"), []]),
    ([list("ab"), list("ba")], [list("ab"), []]),
    ([list("abc"), list("ax"), list("bx")], [list("abc"), list("x"), []]),
])
def test_dedup_cases(spark, segments, expected):
    assert kept_letters(spark, segments) == [sorted(e) for e in expected]


def test_same_email_other_model_is_not_a_duplicate(spark):
    a2 = member("a", MODEL="other")
    assert kept_letters(spark, [[member("a"), member("b")], [a2]]) == [["a", "b"], ["a"]]


def test_blank_city_matches_blank_city(spark):
    a = member("a", CITY=None)
    assert kept_letters(spark, [[a, member("b"), member("c")], [dict(a), member("d")]]) == [["a", "b", "c"], ["d"]]


def test_blank_year_matches_9999_everywhere(spark):
    a = member("a", YEAR=None)
    d = member("a", YEAR=" 9999 ")
    assert kept_letters(spark, [[a, member("b")], [d, member("e")]]) == [["a", "b"], ["e"]]


def test_year_rule(spark):
    df = spark.createDataFrame([("2015",), ("2015.0",), ("2015.7",), (None,), ("",), (" 2015 ",), ("abc",), ("-3.9",)],
                               "y string")
    got = [r[0] for r in df.select(normalize_year("y")).collect()]
    assert got == [2015, 2015, 2015, 9999, 9999, 2015, 9999, -3]


@pytest.mark.parametrize("n, size, parts", [
    (0, 50, 0), (1, 50, 1), (199, 50, 4), (200, 500, 1), (201, 100, 3), (599, 100, 6), (600, 500, 2),
    (601, 150, 5), (799, 150, 6), (800, 500, 2), (801, 200, 5), (999, 200, 5), (1000, 500, 2), (1001, 500, 3),
])
def test_page_tiers(spark, n, size, parts):
    seg = spark.createDataFrame([(1, n)], "segment_id bigint, member_count bigint")
    row = paging.export_plan(seg).first()
    assert (row["page_size"], row["parts"], row["start_offset"], row["start_counter"]) == (size, parts, 0, 1)
    pages = paging.page_ranges(seg).collect()
    assert sum(p["page_rows"] for p in pages) == n and len(pages) == parts


def test_chosen_page_sizes_override_the_tiers(spark):
    plan = [(1, 125, 150), (2, 158, 200), (3, 161, 200), (4, 224, 300), (5, 673, 300), (6, 673, None)]
    seg = spark.createDataFrame(plan, "segment_id bigint, member_count bigint, page_size bigint")
    pages = paging.page_ranges(seg).collect()
    parts = {sid: sum(1 for p in pages if p["segment_id"] == sid) for sid, _, _ in plan}
    assert parts == {1: 1, 2: 1, 3: 1, 4: 1, 5: 3, 6: 5}
    assert sorted((p["page_no"], p["page_offset"], p["page_rows"]) for p in pages if p["segment_id"] == 5) == [
        (1, 0, 300), (2, 300, 300), (3, 600, 73)]


def test_pages_start_mid_segment(spark):
    seg = spark.createDataFrame([(1, 673), (2, 100)], "segment_id bigint, member_count bigint")
    pages = sorted((p["segment_id"], p["page_no"], p["page_offset"], p["page_rows"])
                   for p in paging.page_ranges(seg, start=150).collect())
    assert pages == [(1, 1, 150, 150), (1, 2, 300, 150), (1, 3, 450, 150), (1, 4, 600, 73)]


def test_artifact_names(spark):
    seg = spark.createDataFrame([(1, "Signups v1.2"), (2, "A B\tC")], "segment_id bigint, name string")
    rows = {r["segment_id"]: r for r in names_of_artifacts(seg, page_no=3).collect()}
    assert (rows[1]["csv_name"], rows[1]["part_name"], rows[1]["json_name"]) == (
        "Signups v1.2.csv", "Signupsv1.2-part-3.csv", "Signups v1.json")
    assert rows[2]["part_name"] == "ABC-part-3.csv"


def test_archive_name_and_ids(spark):
    df = spark.createDataFrame([("https://example.com/a/b1-response.tar.gz?x=/y", " 42 ", None, "A@Example.com")],
                               "u string, i string, m string, e string")
    row = df.select(url_file_name("u"), parse_long("i"), member_hash("m", "e")).first()
    import hashlib

    assert row[0] == "b1-response.tar.gz" and row[1] == 42
    assert row[2] == hashlib.md5(b"a@example.com").hexdigest()


def test_csv_line_bytes_quotes_only_when_needed(spark):
    df = spark.createDataFrame([('a,b', 'say "hi"', None, "é")], "a string, b string, c string, d string")
    got = df.select(csv_line_bytes(["a", "b", "c", "d"])).first()[0]
    assert got == len('"a,b","say ""hi""",,é\n'.encode())


def test_create_member_body(spark):
    from rosterflow.operators.operations import create_member_ops

    rows = spark.createDataFrame([(1, "a@example.com", "subscribed", None, "9999")],
                                 "segment_id bigint, email_address string, status string, CITY string, YEAR string")
    segs = spark.createDataFrame([(1, "L1")], "segment_id bigint, list_id string")
    op = create_member_ops(rows, segs, tags=("CITY", "YEAR")).first()
    assert (op["method"], op["path"]) == ("POST", "/lists/L1/members")
    assert op["body"] == '{"email_address":"a@example.com","status":"subscribed","merge_fields":{"CITY":"","YEAR":"9999"}}'


def test_delete_member_op(spark):
    from rosterflow.operators.members import delete_member_ops

    m = spark.createDataFrame([("L1", "h", "x@example.com", "cleaned", "2026-02-02 00:00:00")],
                              "list_id string, member_id string, email_address string, status string, last_changed string")
    m = m.withColumn("last_changed", F.to_timestamp("last_changed"))
    op = delete_member_ops(m).first()
    assert (op["method"], op["path"], op["body"]) == ("POST", "/lists/L1/members/h/actions/delete-permanent", "h")


def test_template_fields_and_text_fields(spark):
    aud = spark.createDataFrame([("T", "Tmpl")], "list_id string, name string")
    fields = spark.createDataFrame(
        [("T", t, t.title(), "text", False, i) for i, t in enumerate(["FNAME", "LNAME", "fname", "CITY"])],
        "list_id string, tag string, name string, type string, public boolean, display_order bigint")
    got = sorted((r["tag"], r["public"]) for r in template_fields(aud, fields, "Tmpl").collect())
    assert got == [("CITY", True), ("fname", True)]
    zip_field = add_text_fields(aud, ("ZIP_CODE",)).first()
    assert (zip_field["name"], zip_field["type"], zip_field["tag"]) == ("zip_code", "text", "ZIP_CODE")


def test_page_size_tiers_expression(spark):
    df = spark.createDataFrame([(n,) for n in (199, 200, 201, 600, 800, 1000)], "n bigint")
    assert [r[0] for r in df.select(page_size("n")).collect()] == [50, 500, 100, 500, 500, 500]


def test_routed_load_into_audiences(spark):
    """Two manifest positions route to audience L1, one to L2; L1 already holds b."""
    snapshot = spark.createDataFrame(
        [("L1", None, "b-email_address", "subscribed", {}, "2024-01-01 00:00:00")],
        "list_id string, member_id string, email_address string, status string, "
        "merge_fields map<string,string>, last_changed string",
    ).withColumn("last_changed", F.to_timestamp("last_changed"))
    plan = [("L1", 3, 10, "a"), ("L1", 3, 10, "b"), ("L1", 5, 20, "a"), ("L1", 5, 20, "c"),
            ("L2", 7, 10, "a"), ("L2", 7, 10, "a")]
    rows = [(lid, pos, seg, *[member(x)[c] for c in MEMBER_COLUMNS]) for lid, pos, seg, x in plan]
    incoming = spark.createDataFrame(rows, f"list_id string, pos bigint, segment_id bigint, {COLS}")
    out = upsert_into_audiences(snapshot, incoming, MEMBER_COLUMNS, order=("pos", "segment_id")).collect()
    got = sorted((r["list_id"], r["email_address"][0], -1 if r["pos"] is None else r["pos"], r["source"])
                 for r in out)
    assert got == sorted([
        ("L1", "b", -1, "existing"),
        ("L1", "a", 3, "added"), ("L1", "b", 3, "rejected"),
        ("L1", "a", 5, "rejected"), ("L1", "c", 5, "added"),
        ("L2", "a", 7, "added"), ("L2", "a", 7, "rejected"),
    ])
