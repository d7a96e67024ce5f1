"""Reports over a few made-up sales, with every expected row written out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from starforge.plans import audits, checks, reports
from starforge.plans.refresh import Warehouse
from starforge.schemas import BRONZE

START = dt.datetime(2023, 1, 1)
# Product P3 is listed under two categories, one of them unknown, so its sale counts twice.
# Order SO4 has no date and names neither a known product nor a known customer.
ROWS = {
    "crm_cust_info": [(i, f"CU{i}", "Ann", "Lee", "S", "F", dt.date(2023, 1, 1)) for i in (1, 2, 3)],
    "crm_prd_info": [(1, "AA-BB-P1", "Bike", 5, "R", START, None), (2, "AA-BB-P2", "Bell", 1, "R", START, None),
                     (3, "AA-CC-P3", "Cap", 1, "S", START, None), (4, "AA-BB-P3", "Cap", 1, "S", START, None)],
    "crm_sales_details": [
        ("SO1", "P1", 1, 20240105, 20240107, 20240110, 20, 2, 10), ("SO1", "P2", 1, 20240105, 20240107, 20240110, 5, 1, 5),
        ("SO2", "P1", 2, 20240210, 20240211, 20240215, 10, 1, 10), ("SO3", "P1", 1, 20240301, 20240302, 20240305, 30, 3, 10),
        ("SO4", "P9", 9, 0, 20240302, 20240305, 7, 1, 7), ("SO5", "P3", 2, 20240310, 20240311, 20240315, 4, 1, 4)],
    "erp_cust_az12": [("NASCU1", dt.date(1980, 1, 1), "F")],
    "erp_loc_a101": [("CU-1", "DE")],
    "erp_px_cat_g1v2": [("AA_BB", "Bikes", "Road", "Yes")],
}
JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


@pytest.fixture(scope="module")
def wh(spark, tmp_path_factory):
    source = tmp_path_factory.mktemp("source")
    for table, rows in ROWS.items():
        spark.createDataFrame(rows, BRONZE[table]).write.parquet(str(source / f"{table}.parquet"))
    return Warehouse(spark, str(source), dt.datetime(2025, 1, 1), root=str(tmp_path_factory.mktemp("warehouse")))


EXPECTED = {
    reports.customer_behavior: [
        (1, "CU1", 2, 55, 6, dt.date(2024, 1, 5), dt.date(2024, 3, 1)),
        (2, "CU2", 2, 18, 3, dt.date(2024, 2, 10), dt.date(2024, 3, 10)), (3, "CU3", 0, None, None, None, None)],
    reports.product_performance: [
        (1, "P1", "Bikes", 60, 6, 2, 1), (2, "P2", "Bikes", 5, 1, 1, 2), (3, "P3", None, 4, 1, 1, 1), (4, "P3", "Bikes", 4, 1, 1, 3)],
    reports.sales_trends: [(JAN, 25, 3, 1), (FEB, 10, 1, 1), (MAR, 38, 5, 2), (None, 7, 1, 1)],
    reports.cohort_retention: [(JAN, 0, 1, 1, 1.0), (JAN, 2, 1, 1, 1.0), (FEB, 0, 1, 1, 1.0), (FEB, 1, 1, 1, 1.0)],
    reports.revenue_by_category_year: [("Bikes", 2024, 69, 8), (None, 2024, 4, 1), (None, None, 7, 1)],
    checks.check_lookup_fanout: [("dim_products", "P3", 2, 2)],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda f: f.__name__)
def test_rows(wh, report):
    assert Counter(map(tuple, report(wh).collect())) == Counter(EXPECTED[report])


def test_counts_per_key_do_not_write_the_whole_fact(wh, tmp_path):
    fresh = Warehouse(wh.spark, wh.source_dir, wh.as_of, root=str(tmp_path))
    assert list(map(tuple, checks.check_lookup_fanout(fresh).collect())) == [("dim_products", "P3", 2, 2)]
    assert fresh.store.is_complete("gold", "dim_products") and not fresh.store.is_complete("gold", "fact_sales")


def _with_sales(spark, folder, sales):
    """A warehouse over the made-up tables above, with other order lines."""
    for table, rows in (ROWS | {"crm_sales_details": sales}).items():
        spark.createDataFrame(rows, BRONZE[table]).coalesce(1).write.parquet(f"{folder}/in/{table}.parquet")
    return Warehouse(spark, f"{folder}/in", dt.datetime(2025, 1, 1), root=f"{folder}/warehouse")


def test_active_months_are_counted_over_many_years(spark, tmp_path):
    days = [20141231, 20150101, 20150131, 20191201, 20200101, 20241231, 20241201, 0]
    fresh = _with_sales(spark, tmp_path, [(f"SO{i}", "P1", 1, day, 20250101, 20250101, 10, 1, 10) for i, day in enumerate(days)])
    sold = next(tuple(r) for r in reports.product_lifecycle(fresh).collect() if r.product_number == "P1")
    assert sold == (1, "P1", 8, dt.date(2014, 12, 31), dt.date(2024, 12, 31), 3654, 5)
    assert not fresh.store.is_complete("gold", "fact_sales")  # only products and dates are needed


def test_lines_of_one_file_are_compared_in_parts(spark, tmp_path, monkeypatch, capsys):
    line = ("SO1", "P1", 1, 20240105, 20240107, None, 20, 2, 10)
    wh = _with_sales(spark, tmp_path, [line] * 30 + [(f"SO{i}", *line[1:]) for i in range(2, 40)])
    monkeypatch.setattr(audits, "LINES_PER_PART", 10)
    found = audits.duplicate_sales_lines(wh)
    assert list(map(tuple, found.collect())) == [(*line, 30)]
    found.explain()
    assert "7), REPARTITION_BY_NUM" in capsys.readouterr().out
