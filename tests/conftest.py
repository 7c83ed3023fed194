"""Shared fixtures: a local Spark session, the test table folders and a DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from feedrecon.schemas import TABLE_SCHEMAS
from feedrecon.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", spark_sql_shuffle_partitions="8")
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedrecon-tests-"))
    yield session


@pytest.fixture(scope="session")
def tables_dirs() -> dict[str, str]:
    root = data_root()
    return {name: os.path.join(root, name) for name in ("sf0.001", "sf0.01", "sf0.1", "odd")}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each landed table as a view of the same name."""
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if value is pd.NaT:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return value.item()
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same_rows(df, sql: str, tables_dir: str) -> None:
    """The Spark result and the DuckDB result hold the same rows (as multisets, in the same columns)."""
    columns, rows = spark_rows(df)
    relation = duck(tables_dir).sql(sql)
    assert list(relation.columns) == columns, (list(relation.columns), columns)
    got = sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))
    want = sorted(
        (tuple(_norm(v) for v in row) for row in relation.fetchall()),
        key=lambda r: tuple((v is None, str(v)) for v in r),
    )
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got {g}\nwant {w}"
