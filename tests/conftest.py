"""Shared fixtures: one local Spark session, the test tables and a SQL oracle."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "fd_leagues", "fd_games", "fd_players", "fd_shots", "tm_players",
    "tm_games", "tm_appearances", "mv_values", "html_pages",
    "fd_lineups", "tm_valuations",
]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="touchline-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("touchline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    """The small scale used for comparisons against the SQL oracle."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


def duck_for(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf):
    return duck_for(sf)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_for(odd)


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = "NaN" if math.isnan(x) else f"{x:.5g}" if abs(x) > 1e-6 else "0"
        out.append((x is None, str(type(x)), str(x)))
    return tuple(out)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b


def sql_rows(con, sql: str):
    return con.execute(sql).fetchall()


def assert_same_rows(df, expected_rows, columns=None):
    """The DataFrame holds exactly the expected rows as a multiset."""
    if columns is not None:
        assert df.columns == columns, df.columns
    got = normalise([tuple(r) for r in df.collect()])
    want = normalise(expected_rows)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert close(g, w), (g, w)
