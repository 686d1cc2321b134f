"""Shared fixtures: one local Spark session and the sample warehouse folders.

``TEST_DATA_DIR`` must name the folder that holds ``sf0.001``, ``sf0.01``
and ``sf0.1`` (and the dirty copy ``odd``).
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "shop_log", "ip_ranges", "access_log", "url_log", "traffic_log",
    "doc_index", "basket_snapshots", "province_counts",
)


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("clicklens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    has_dir = session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()
    if not has_dir:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clicklens-test-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


@pytest.fixture
def tmp_dir() -> str:
    return tempfile.mkdtemp(prefix="clicklens-")


def norm(v):
    """Comparable form of a collected value: rows and structs become tuples."""
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(norm(tuple(r)) for r in rows)


def duck_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()
