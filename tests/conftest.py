"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the environment
variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from courierbook.session import RECOMMENDED_CONF, ensure_checkpoint_dir


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("courierbook-tests")
               .config("spark.sql.shuffle.partitions", "8"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _norm(value):
    if isinstance(value, Decimal):
        return ("d", value.normalize())
    if isinstance(value, float):
        return ("f", round(value, 6))
    return value


def normalised_rows(rows) -> Counter:
    """Rows as a multiset, with decimals compared by value."""
    out = Counter()
    for row in rows:
        out[tuple(_norm(v) for v in row)] += 1
    return out


def duckdb_rows(root: str, sql: str, tables=None):
    """Run ``sql`` in DuckDB over the Parquet tables of ``root`` registered as views."""
    import duckdb
    con = duckdb.connect()
    names = tables or [p[:-len(".parquet")] for p in os.listdir(root) if p.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def assert_same_rows(df, expected_rows, expected_columns=None):
    if expected_columns is not None:
        assert df.columns == list(expected_columns)
    got = normalised_rows(tuple(r) for r in df.collect())
    want = normalised_rows(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
