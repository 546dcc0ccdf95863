"""Shared Spark session and test-table locations.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table sets and the ``odd`` set (nulls, repeated rows and keys).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def table_set(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def _builder(extra: dict[str, str]):
    builder = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false"))
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder


@pytest.fixture(scope="session")
def spark():
    session = _builder({}).getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        # Only when the deployment names no shared folder: a scratch one.
        session.stop()
        scratch = tempfile.mkdtemp(prefix="tripwright-tests-")
        session = _builder({"spark.checkpoint.dir": scratch}).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small() -> str:
    return table_set("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return table_set("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            path = os.path.join(folder, f)
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con
