"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import decimal
import glob
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from paisaje.session import build_session


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    # Tests own a fresh checkpoint folder so streaming checkpoints and
    # published tables never leak between runs.
    session = build_session("local[4]", **{
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="paisaje-test-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


def _views(folder: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(small_dir):
    return _views(small_dir)


@pytest.fixture(scope="session")
def odd_dir() -> str:
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy of the tables next to the scale folders")
    return folder


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    return _views(odd_dir)


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    got, want = rows_of(df), sql_rows(con, sql)
    assert got == want, (
        f"spark-only: {list((got - want).elements())[:5]} duckdb-only: {list((want - got).elements())[:5]}")
