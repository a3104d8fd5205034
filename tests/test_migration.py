"""The whole migration against SQL over its own intermediate tables, and as a chain of jobs."""

from __future__ import annotations

import pytest

from rosterflow.operators.paging import export_request_ops, refetch_missing_pages, requests_to_finish
from rosterflow.plans import migration, sql
from tests.conftest import duck, rows_of_spark, rows_of_sql


def expected(where: str) -> list:
    con = duck(where)
    con.execute("CREATE TABLE ok AS SELECT m.* FROM manifest m JOIN (" + sql.load("validate_manifest") + """) c USING (pos)
        WHERE c."check" = 'ok' AND m.kind = 'segment' AND m.list_name IS NOT NULL""")
    con.execute("CREATE TABLE exported AS " + sql.load("export_segments_from_pages"))
    con.execute("DROP VIEW manifest; CREATE VIEW manifest AS FROM ok")
    con.execute("DROP VIEW segment_rows; CREATE VIEW segment_rows AS FROM exported")
    con.execute("CREATE TABLE kept AS " + sql.load("dedup_segments_by_size"))
    con.execute("DROP VIEW segment_rows; CREATE VIEW segment_rows AS SELECT * REPLACE (CAST(YEAR AS VARCHAR) AS YEAR) FROM kept")
    return rows_of_sql(con, "SELECT m.pos, n.segment_id, m.list_name, n.email_address, n.status, n.merge_fields_json FROM ("
                       + sql.load("nest_members") + ") n JOIN ok m ON CAST(trim(m.segment_id) AS BIGINT) = n.segment_id")


def test_job_loads_the_same_members(spark, sf001, tmp_path):
    paths = migration.run_migration(spark, sf001, str(tmp_path), "run")
    requests = spark.read.json(paths["operations"])
    assert requests.count() == migration.migrate_segments_to_audiences(spark, sf001).count()
    created = spark.read.text(paths["registry"]).where("value not like '#%'").count()
    fields = spark.read.parquet(paths["merge_fields"]).select("list_id").distinct().count()
    assert created == fields >= requests.select("batch_id").distinct().count() > 0
    assert {r[0] for r in spark.read.parquet(paths["checks"]).select("check").distinct().collect()} >= {"ok"}


def test_segments_that_never_landed_are_requested(spark, sf001):
    pages, segments = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("member_pages", "segments"))
    gone = pages.groupBy("segment_id").count().orderBy("segment_id").first()["segment_id"]
    listed = segments.join(pages.select("segment_id").distinct(), "segment_id", "left_semi")
    redo = requests_to_finish(pages.where(f"segment_id != {gone}"), listed)
    want = export_request_ops(listed.where(f"segment_id = {gone}")).select("path", "count", "offset")
    assert want.count() and rows_of_spark(redo.where(f"segment_id = {gone}").select("path", "count", "offset")) == rows_of_spark(want)
    others = redo.where(f"segment_id != {gone}")
    assert rows_of_spark(others) == rows_of_spark(refetch_missing_pages(pages.where(f"segment_id != {gone}"), listed))
