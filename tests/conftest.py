"""Shared fixtures: one local Spark session and DuckDB views of the tables."""

import os
import time
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

import hourtally

# Collected timestamps are rendered in the process time zone; compare them in UTC.
os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["request_log", "request_lines", "report_runs", "sort_records"]
LIBRARY = Path(hourtally.__file__).resolve().parent


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("hourtally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small tables with NULLs, repeated rows and repeated keys."""
    return str(data_root() / "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def library_sql(name: str) -> str:
    matches = list(LIBRARY.rglob(f"{name}.sql"))
    assert len(matches) == 1, matches
    return matches[0].read_text()


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql, columns=None):
    got = rows_of(df)
    want = duck_rows(con, sql)
    if columns is not None:
        assert df.columns == columns
    assert sum(got.values()) == sum(want.values()), (sum(got.values()), sum(want.values()))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
