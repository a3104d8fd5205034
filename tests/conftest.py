"""Shared fixtures: one local Spark session, the landed-table folders and DuckDB views."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = (
    "audiences", "merge_fields", "segments", "manifest", "audience_registry", "segment_rows",
    "member_pages", "audience_members", "batch_snapshots", "result_archives", "member_csv_files", "service_listings",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[*]")
        .appName("rosterflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    """A comparable, hashable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        if hasattr(v, "asDict"):
            return tuple(canon(x) for x in v)
        return tuple(canon(x) for x in v)
    return v


def rows_of_spark(df):
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str):
    return sorted((tuple(canon(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(got, want, name: str):
    if got == want:
        return
    from collections import Counter

    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:5]
    missing = list((w - g).elements())[:5]
    raise AssertionError(
        f"{name}: {len(got)} rows vs {len(want)} expected\n  unexpected: {extra}\n  missing: {missing}"
    )
