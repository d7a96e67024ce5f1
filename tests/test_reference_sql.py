"""Every query that has reference SQL returns the same rows as DuckDB does on that SQL.

Runs on the 0.01 scale tables and on the small table copy full of NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck
from starforge.plans import jobs
from starforge.plans.reference_sql import REFERENCE_SQL

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, scale, name):
    source = data_dir(scale)
    con = duck(source)
    got = getattr(jobs, name)(spark, source)
    assert_same_rows(got, con.sql(REFERENCE_SQL[name]))
