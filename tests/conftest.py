"""Shared fixtures: one local Spark session and the folder of test tables."""

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from clipframe.session import build_session


def tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="clipframe-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clipframe-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(tables_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(tables_root(), "sf0.001")


def local_scratch(spark) -> str:
    """A new local folder under the session's work folder, for one test."""
    from clipframe.session import work_dir
    root = work_dir(spark)
    root = root[len("file:"):] if root.startswith("file:") else root
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix="test-", dir=root)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every Parquet table of a folder as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(records) -> list:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, tables_dir: str):
    con = duck(tables_dir)
    expected = con.sql(sql)
    exp_cols = expected.columns
    exp_rows = rows_of(expected.fetchall())
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in exp_cols], (got_cols, exp_cols)
    got_rows = rows_of([tuple(r) for r in spark_df.collect()])
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    for g, e in zip(got_rows, exp_rows):
        assert g == e, (g, e)
