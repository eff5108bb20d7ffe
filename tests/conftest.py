"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest

from support import data_dir
from tabulon.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tabulon-test-ckpt-")
    s = build_session(
        "local[4]",
        app="tabulon-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": ckpt,
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="tabulon-test-wh-"),
            "spark.driver.memory": "4g",
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return data_dir("sf0.01")


def duck_views(folder: str):
    """A DuckDB connection with one view per Parquet table of a folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duck_views(sf_dir)
    yield con
    con.close()


@pytest.fixture(scope="session")
def odd_dir() -> str:
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables next to the scale folders")
    return folder


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    con = duck_views(odd_dir)
    yield con
    con.close()
