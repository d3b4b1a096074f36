"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB connection over them.

The folder that holds the sf0.001, sf0.01 and sf0.1 tables comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from marketlens.session import JOB_CONF

TABLES = ["client", "category", "item", "transactions", "terms", "search_pages", "item_responses", "batch_responses"]


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marketlens-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("marketlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return data_dir("sf0.01")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_mid(mid_dir):
    return duck(mid_dir)


@pytest.fixture(scope="session")
def duck_small(small_dir):
    return duck(small_dir)


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def oracle_case(request):
    """A scale to cross-check against plain SQL: the regular tables, and the small copy with nulls, repeated rows
    and repeated keys."""
    base = data_dir(request.param)
    return base, duck(base)
