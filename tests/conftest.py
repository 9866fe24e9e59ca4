"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tidemark.session import local_session

RAW_TABLES = [
    "city_pair_traffic", "flight_seats", "shop_events", "checkin_lines", "headline_lines", "stop_words",
    "set_record_lines", "route_passengers",
]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="tidemark-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def as_bag(rows) -> list:
    return sorted((tuple(normalise(v) for v in row) for row in rows), key=repr)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    result = con.sql(sql)
    return list(result.columns), result.fetchall()


def assert_same_rows(df, root: str, sql: str) -> None:
    """The DataFrame holds the same rows (as a bag) and columns as the SQL over ``root``."""
    columns, expected = duckdb_rows(root, sql)
    assert df.columns == columns
    assert as_bag(df.collect()) == as_bag(expected)
