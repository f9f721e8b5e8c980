"""Shared fixtures: a local Spark session, the test-data folders and DuckDB result checks."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = (
    "providers",
    "vbp_performance",
    "penalties",
    "quality_measures",
    "health_citations",
    "citation_tags",
    "landing_files",
)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="carelake-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("carelake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoint)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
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


def duck_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    return v


def canonical(rows):
    """Rows as sorted tuples with floats rounded, so an order-insensitive comparison is possible."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(actual, expected, rel=1e-9):
    a = canonical(actual)
    e = canonical(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), (ra, re_)
            else:
                assert x == y, (ra, re_)
