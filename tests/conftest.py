from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "airports", "airlines", "routes", "airport_feed", "airline_feed", "route_feed",
    "validation_history", "planes", "route_reviews",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="airlint-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("airlint-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 5)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    return v


def rows_of(df) -> list[tuple]:
    return sorted(
        (tuple(_norm(v) for v in r) for r in df.collect()), key=lambda t: repr(t)
    )


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted(
        (tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=lambda t: repr(t)
    )


def assert_same(df, con, sql: str):
    got = rows_of(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want


@pytest.fixture(scope="session")
def data_root_dir():
    return data_root()
