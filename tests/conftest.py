"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from fundscope.session import DEFAULT_CONF

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["campaigns", "campaign_exports", "lexicon", "shifters"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[*]")
               .appName("fundscope-tests")
               .config(map=DEFAULT_CONF)
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", checkpoints)
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck_sf001():
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir('sf0.01')}/{t}.parquet')")
    yield con
    con.close()


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    return v


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, cols, expected_rows, key=None, rel=1e-9, abs_tol=1e-9):
    """Compare a Spark result with expected rows (order-insensitive by key)."""
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected_rows), (len(got), len(expected_rows))
    key_idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort_key(row):
        return tuple((0, "") if row[i] is None else (1, str(_norm(row[i]))) for i in key_idx)
    got.sort(key=sort_key)
    exp = sorted(expected_rows, key=sort_key)
    for g, e in zip(got, exp):
        for name, a, b in zip(cols, g, e):
            assert _close(a, b, rel, abs_tol), (name, g, e)
