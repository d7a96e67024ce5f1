"""Refresh runs: publishing, resuming, failure safety and plan shape."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from conftest import data_dir

from starforge.plans import jobs, reports
from starforge.plans.refresh import RefreshError, Warehouse, build_gold, load_silver

AS_OF = dt.datetime(2025, 1, 1)


def test_views_survive_a_failed_refresh(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    good = Warehouse(spark, data_dir("odd"), AS_OF, root=root)
    load_silver(good)
    before = spark.table("silver.silver_sales").count()
    # A copy of the source with one table missing makes the next run fail part-way.
    broken_src = tempfile.mkdtemp(prefix="src-")
    for name in os.listdir(data_dir("odd")):
        if name.endswith(".parquet") and name != "erp_loc_a101.parquet":
            shutil.copy(os.path.join(data_dir("odd"), name), broken_src)
    broken = Warehouse(spark, broken_src, dt.datetime(2025, 2, 1), root=root)
    with pytest.raises(RefreshError):
        load_silver(broken)
    assert spark.table("silver.silver_sales").count() == before
    assert spark.table("silver.silver_locations").count() > 0


def test_rerun_resumes_and_gives_the_same_tables(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    first = build_gold(Warehouse(spark, data_dir("odd"), AS_OF, root=root)).collect()
    again = build_gold(Warehouse(spark, data_dir("odd"), AS_OF, root=root)).collect()
    assert sorted(first) == sorted(again)
    fresh = build_gold(Warehouse(spark, data_dir("odd"), AS_OF, root=tempfile.mkdtemp(prefix="wh-"))).collect()
    assert sorted(first) == sorted(fresh)


def test_keys_do_not_depend_on_range_size(spark):
    small = Warehouse(spark, data_dir("odd"), AS_OF, root=tempfile.mkdtemp(prefix="wh-"), rows_per_range=37)
    big = Warehouse(spark, data_dir("odd"), AS_OF, root=tempfile.mkdtemp(prefix="wh-"))
    for name in ("dim_customers", "dim_products", "fact_sales"):
        a = sorted(map(tuple, small.gold(name).collect()), key=str)
        b = sorted(map(tuple, big.gold(name).collect()), key=str)
        assert a == b


def test_plans_use_no_python_and_no_single_task_key_window(spark):
    wh = Warehouse(spark, data_dir("sf0.01"), AS_OF, root=tempfile.mkdtemp(prefix="wh-"), rows_per_range=500)
    for fn in (reports.customer_behavior, reports.sales_trends, reports.product_performance):
        plan = fn(wh)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    from starforge.plans import gold
    keyed = gold.number_customers(wh.gold("dim_customers").drop("customer_key"), rows_per_range=500)
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_every_job_runs_on_odd_rows(spark):
    for name in ("superseded_customer_records", "column_profile", "code_mapping_audit", "quality_scorecard",
                 "approx_distinct_buyers_by_month", "approx_order_value_quantiles", "approx_top_products",
                 "publish_star_views", "refresh_warehouse", "load_audit"):
        getattr(jobs, name)(spark, data_dir("odd")).collect()


def test_refresh_resumes_after_a_stop(spark):
    from starforge.plans.refresh import refresh_warehouse

    root = tempfile.mkdtemp(prefix="wh-")
    stopped = Warehouse(spark, data_dir("odd"), AS_OF, root=root)
    stopped.silver("silver_customers")
    stopped.silver("silver_sales")
    # A write killed half-way leaves files but no completion marker.
    partial = stopped.store.path("silver", "silver_products")
    os.makedirs(partial)
    with open(os.path.join(partial, "part-00000.parquet"), "wb") as f:
        f.write(b"not parquet")
    resumed = refresh_warehouse(Warehouse(spark, data_dir("odd"), AS_OF, root=root)).collect()
    clean = refresh_warehouse(Warehouse(spark, data_dir("odd"), AS_OF, root=tempfile.mkdtemp(prefix="wh-"))).collect()
    assert sorted(resumed) == sorted(clean)
    for name in ("fact_sales", "dim_customers", "dim_products"):
        assert spark.table(f"gold.{name}").count() == {r["table_name"]: r["rows"] for r in clean}[name]


def test_year_partitioned_fact_reads_back_as_the_fact(spark):
    from conftest import normalised
    from pyspark.sql import functions as F

    wh = Warehouse(spark, data_dir("odd"), AS_OF, root=tempfile.mkdtemp(prefix="wh-"))
    summary = reports.partition_fact_by_year(wh).collect()
    back = wh.store.read("marts", "fact_sales_by_year")
    fact = wh.gold("fact_sales")
    assert normalised(back.select(*fact.columns).collect()) == normalised(fact.collect())
    assert sum(r["rows"] for r in summary) == fact.count()
    years = {r["order_year"] for r in back.select("order_year").distinct().collect()}
    assert years == {r[0] for r in fact.select(F.year("order_date")).distinct().collect()}


def test_scorecard_is_recorded_with_the_load_time(spark):
    from starforge.plans import checks

    wh = Warehouse(spark, data_dir("odd"), AS_OF, root=tempfile.mkdtemp(prefix="wh-"))
    card = checks.quality_scorecard(wh).collect()
    assert len(card) == len(checks.CHECKS)
    recorded = spark.table("checks.quality_scorecard").collect()
    assert {r["as_of"] for r in recorded} == {AS_OF}
