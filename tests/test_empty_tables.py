"""Every job runs on tables without rows."""

from __future__ import annotations

import inspect

import pytest

from starforge.plans import jobs
from starforge.schemas import BRONZE
from starforge.sources.files import LINES_SCHEMA

JOBS = sorted(name for name, fn in vars(jobs).items()
              if inspect.isfunction(fn) and list(inspect.signature(fn).parameters) == ["spark", "source_dir"] and name != "warehouse")


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table, schema in {**BRONZE, "landing_lines": LINES_SCHEMA}.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{table}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_runs_without_rows(spark, empty, name):
    assert getattr(jobs, name)(spark, empty).collect() is not None
