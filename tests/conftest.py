"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from loglens.session import build_session

TABLES = ("log_lines", "log_files", "hosts", "analysis_configs", "job_requests")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="loglens-test-")
    s = build_session("local[8]", "loglens-tests", 8, **{"spark.checkpoint.dir": ckpt})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(ckpt)
    yield s
    s.stop()


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
