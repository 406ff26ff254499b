"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB comparison helper."""

from __future__ import annotations

import datetime
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["access_log", "corpus_lines", "histories", "matrix_entries", "dense_left", "dense_right",
          "faculty", "quakes", "car_models"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]").appName("tessera-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-ck-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tessera-test-", dir="/tmp")


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9) if abs(value) < 1e6 else float(f"{value:.12g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, folder: str, sql: str) -> None:
    got = normalised(spark_rows(df))
    want = normalised(duck_rows(folder, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; "
        f"extra {sum(extra.values())} e.g. {list(extra)[:3]}")
