"""New deliveries and published names: every query sees changed input and leaves its table under its name."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from conftest import data_dir
from starforge.operators import column_profile
from starforge.plans import jobs
from starforge.plans.models import forecast_revenue
from tests_support import copy_tables


def test_a_changed_delivery_is_loaded_again(spark, tmp_path):
    folder = copy_tables(tmp_path / "in", ["landing_lines", "erp_loc_a101"])
    before = jobs.csv_ingest_locations(spark, folder).count()
    # A delivery made up for the test.
    lines = [("loc_a101_001.csv", i + 1, line) for i, line in enumerate(["cid,cntry", "CU-1,DE", "CU-2,US"])]
    spark.createDataFrame(lines, "file_name string, line_no long, line string") \
        .write.mode("overwrite").parquet(f"{folder}/landing_lines.parquet")
    assert before > 2 and jobs.csv_ingest_locations(spark, folder).count() == 2
    assert spark.table("bronze.erp_loc_a101").count() == 2


def test_single_table_queries_publish_their_table(spark, tmp_path):
    folder = copy_tables(tmp_path / "in", ["erp_loc_a101"])
    rows = jobs.silver_locations(spark, folder).count()
    assert spark.table("silver.silver_locations").count() == rows
    spark.sql("DROP VIEW silver.silver_locations")  # as in a new session
    jobs.silver_locations(spark, folder)
    assert spark.table("silver.silver_locations").count() == rows


def test_profile_of_an_empty_table_has_a_row_per_column(spark):
    rows = column_profile(spark.createDataFrame([], "a int, b string"), "t").collect()
    assert [tuple(r) for r in rows] == [("t", "a", 0, 0, 0), ("t", "b", 0, 0, 0)]


def test_forecasts_reach_past_a_year_and_keep_the_growth(spark):
    months = [(dt.date(2020 + i // 12, i % 12 + 1, 1), 100 if i < 12 else 300) for i in range(24)]
    monthly = spark.createDataFrame([("Bikes", m, r) for m, r in months], "category string, month date, revenue long")
    rows = {r.month: r.forecast_revenue for r in forecast_revenue(monthly, 18).collect()}
    assert len(rows) == 18 and rows[dt.date(2022, 1, 1)] == 900 and rows[dt.date(2023, 6, 1)] == 2700


def test_a_delivery_reaches_the_published_star(spark, tmp_path):
    folder = copy_tables(tmp_path / "in", ["landing_lines"])
    assert jobs.refresh_from_delivery(spark, folder).count() == spark.table("gold.fact_sales").count() > 2
    # A delivery made up for the test: one sale of a delivered product to an unknown customer, and a bad line.
    header = "header"
    files = {"sales_details_001.csv": [header, "SO1,BK-1,7,20240105,20240106,20240107,10,2,5", "SO2,BK-1"],
             "prd_info_001.csv": [header, "1,AB-CD-BK-1,Bike,3,R,2020-01-01 00:00:00,"]}
    lines = [(name, i + 1, line) for name, texts in files.items() for i, line in enumerate(texts)]
    spark.createDataFrame(lines, "file_name string, line_no long, line string") \
        .write.mode("overwrite").parquet(f"{folder}/landing_lines.parquet")
    row = jobs.refresh_from_delivery(spark, folder).collect()
    assert [(r.order_number, r.product_name, r.sales_amount, r.customer_number) for r in row] == [("SO1", "Bike", 10, None)]
    assert spark.table("gold.fact_sales").count() == 1 and spark.table("silver.silver_customers").count() == 0
    store = jobs.warehouse(spark, folder).store
    loads = {r.table_name: (r.rows, r.rejected) for r in store.audit().where(f"run_id = '{store.run_id}'").collect()}
    assert loads["crm_sales_details"] == (1, 1) and loads["erp_loc_a101"] == (0, 0)
    written = {r.table_name for r in store.audit().collect()}
    assert {"silver_sales", "dim_products", "fact_sales"} <= written


def test_a_further_delivery_updates_the_published_star(spark):
    source = data_dir("odd")
    before = Counter(map(tuple, jobs.sales_wide(spark, source).collect()))
    changes = jobs.incremental_star_refresh(spark, source).collect()
    after = Counter(map(tuple, spark.table("marts.sales_wide").collect()))
    assert {r[-1] > 0 for r in changes} == {True, False}
    for r in changes:
        before[tuple(r)[:-1]] += r[-1]
    assert after == +before
    # A rerun neither applies the delivery again nor loses it.
    assert sorted(map(str, jobs.incremental_star_refresh(spark, source).collect())) == sorted(map(str, changes))
    assert Counter(map(tuple, spark.table("marts.sales_wide").collect())) == after
