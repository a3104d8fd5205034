"""Properties of deduplication (against a brute-force pairwise loop), nesting and paging."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterflow.operators import dedup, paging
from rosterflow.operators.operations import nested_members
from rosterflow.schemas import MEMBER_COLUMNS

VALUES = st.sampled_from(["a", "A", " a", None, "b", "2015", "2015.0"])
ROW = st.tuples(*[VALUES for _ in range(3)])
SEGMENTS = st.lists(st.lists(ROW, max_size=6), min_size=1, max_size=4)


def as_member(row):
    """A member row whose first three columns vary; the rest are fixed made-up text."""
    full = list(row) + ["x"] * (len(MEMBER_COLUMNS) - 3)
    full[7] = "2015"
    return tuple(full)


def brute_force(segments):
    """Remove, for each pair (higher, lower), the lower segment's rows found in the higher one."""
    kept = [list(s) for s in segments]
    for j in range(len(kept)):
        for i in range(j):
            higher = set(segments[i])
            kept[j] = [r for r in kept[j] if r not in higher]
    return kept


def run(spark, segments, partitions=None):
    rows = [(i + 1, *as_member(r)) for i, seg in enumerate(segments) for r in seg]
    schema = "segment_id bigint, " + ", ".join(f"{c} string" for c in MEMBER_COLUMNS)
    df = spark.createDataFrame(rows, schema)
    if partitions:
        df = df.repartition(partitions)
    prio = spark.createDataFrame([(i + 1, i + 1) for i in range(len(segments))], "segment_id bigint, priority bigint")
    out = dedup.dedup_by_priority(df, prio).collect()
    got = [[] for _ in segments]
    for r in out:
        got[r["segment_id"] - 1].append(tuple(r[c] for c in MEMBER_COLUMNS))
    return got


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(SEGMENTS)
def test_one_rule_equals_the_pairwise_loop(spark, segments):
    members = [[as_member(r) for r in seg] for seg in segments]
    got = run(spark, segments)
    want = brute_force(members)
    assert [Counter(g) for g in got] == [Counter(w) for w in want]
    seen = {}
    for i, seg in enumerate(got):
        for r in set(seg):
            assert r not in seen, "a row survives in two segments"
            seen[r] = i
    assert set(seen) == {r for seg in members for r in seg}, "a distinct row was lost"
    again = run(spark, [[r[:3] for r in seg] for seg in got])
    assert [Counter(g) for g in again] == [Counter(g) for g in got], "not idempotent"
    spread = run(spark, segments, partitions=7)
    assert [Counter(g) for g in spread] == [Counter(g) for g in got], "depends on partitioning"


# Made-up field values: blank, plain, non-ASCII, a quote and a comma.
TEXT = st.sampled_from([None, "", "x", "Ünal", 'q"t', "a,b"])


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(*[TEXT for _ in MEMBER_COLUMNS]), min_size=1, max_size=8))
def test_flatten_undoes_nest_up_to_blank(spark, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in MEMBER_COLUMNS))
    nested = nested_members(df).select(F.struct("email_address", "status", "merge_fields").alias("_m"))
    back = nested.select(*paging.member_columns("_m", blank_as_null=True)).collect()

    def expected(row):
        return tuple(v if i < 2 or v != "" else None for i, v in enumerate(row))

    assert Counter(tuple(r) for r in back) == Counter(expected(r) for r in rows)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=5000), min_size=1, max_size=6), st.integers(0, 600))
def test_page_rows_sum_to_the_members_after_the_start(spark, counts, start):
    segments = spark.createDataFrame([(i, n) for i, n in enumerate(counts)], "segment_id bigint, member_count bigint")
    pages = paging.page_ranges(segments, start).collect()
    for i, n in enumerate(counts):
        mine = sorted((p["page_no"], p["page_offset"], p["page_rows"]) for p in pages if p["segment_id"] == i)
        assert sum(rows for _, _, rows in mine) == max(0, n - start)
        assert [no for no, _, _ in mine] == list(range(1, len(mine) + 1))
        assert all(0 < rows for _, _, rows in mine)
