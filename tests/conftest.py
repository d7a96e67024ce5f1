"""Shared fixtures: a local Spark session, data folders and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from starforge.schemas import BRONZE
from starforge.session import build_session

BRONZE_TABLES = list(BRONZE) + ["landing_lines"]


def data_dir(scale: str) -> str:
    """The folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starforge-tests-")
    session = build_session("starforge-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
    })
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the bronze tables of ``source_dir`` as views."""
    con = duckdb.connect()
    for table in BRONZE_TABLES:
        path = os.path.join(source_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    return v


def normalised(rows) -> list[tuple]:
    """Rows as sortable tuples with floats rounded (a multiset for comparison)."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_df, duck_rel, columns_only: bool = False):
    """Same column names and the same multiset of rows."""
    names = [c.lower() for c in spark_df.columns]
    assert names == [c.lower() for c in duck_rel.columns], (spark_df.columns, duck_rel.columns)
    if columns_only:
        return
    got = normalised(spark_df.collect())
    want = normalised(duck_rel.fetchall())
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, f"first differences: {diff[:3]}"
