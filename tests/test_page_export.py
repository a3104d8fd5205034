"""Page-wise export: states against SQL, and a job that is stopped and goes on."""

from __future__ import annotations

import os

import pytest

from rosterflow.operators.paging import export_segments_from_pages
from rosterflow.plans import page_export, sql
from rosterflow.schemas import MEMBER_COLUMNS
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_states_match_expected_sql(spark, folder):
    where = data_dir(folder)
    got = rows_of_spark(page_export.export_pages_to_csv(spark, where))
    assert_same_rows(got, rows_of_sql(duck(where), sql.load("export_pages_to_csv")), folder)


def _files(path) -> dict[str, int]:
    """When each CSV file under ``path`` was written, by folder."""
    return {root: os.stat(os.path.join(root, name)).st_mtime_ns
            for root, _, names in os.walk(path) for name in names if name.endswith(".csv")}


def test_a_stopped_export_goes_on(spark, sf001, tmp_path, monkeypatch):
    out = tmp_path / "out"
    real, steps = page_export.sink_page_csv, []

    def stop_at_third(*args):
        if len(steps) == 2:
            raise OSError("stopped")
        steps.append(1)
        real(*args)

    done = page_export.export_pages_to_csv(spark, sf001).where("state = 'done'").count()
    monkeypatch.setattr(page_export, "sink_page_csv", stop_at_third)
    with pytest.raises(OSError, match="stopped"):
        page_export.run_export_pages(spark, sf001, str(out), pages_per_step=-(-done // 4))
    first = _files(out / "pages")
    monkeypatch.undo()
    paths = page_export.run_export_pages(spark, sf001, str(out))
    second = _files(out / "pages")
    assert 0 < len(first) < len(second) == done
    assert first.items() <= second.items()

    # Each segment's file has its rows in the order of the export.
    pages, segments = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("member_pages", "segments"))
    merged = page_export.read_page_csv(spark, paths["segments"], MEMBER_COLUMNS, "segment_id bigint, file string")
    exported = export_segments_from_pages(pages, segments)
    ids = merged.select("segment_id").distinct()
    assert ids.count() > 0
    want = exported.join(ids, "segment_id", "left_semi").orderBy("segment_id", "position").select("segment_id", *MEMBER_COLUMNS).collect()
    assert merged.selectExpr("*", "monotonically_increasing_id() as at").orderBy("segment_id", "at").select(
        "segment_id", *MEMBER_COLUMNS).collect() == want

    # Nothing is left to write, and every other page is requested.
    page_export.run_export_pages(spark, sf001, str(out))
    assert _files(out / "pages") == second
    assert spark.read.parquet(paths["requests"]).count() == spark.read.parquet(paths["states"]).where("state != 'done'").count()
