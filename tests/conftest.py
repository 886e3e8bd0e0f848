"""Shared fixtures: one local Spark session, the test data folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "api_responses", "channel_hierarchy", "landing_files", "load_runs", "load_file_history",
    "credit_usage", "resource_monitors",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("creatorlake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="creatorlake-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    yield con
    con.close()


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def duck_sf0001(sf0001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf0001, t)}.parquet')")
    yield con
    con.close()
