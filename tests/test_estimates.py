"""Estimates and audits without reference SQL, checked against exact brute-force answers."""

from __future__ import annotations

import math

from conftest import data_dir
from pyspark.sql import functions as F

from starforge.plans import jobs


def test_distinct_buyers_within_five_percent(spark):
    src = data_dir("sf0.01")
    est = {r["month"]: (r["buyers_estimate"], r["lines"]) for r in jobs.approx_distinct_buyers_by_month(spark, src).collect()}
    fact = jobs.fact_sales(spark, src).where(F.col("order_date").isNotNull())
    exact = fact.groupBy(F.trunc("order_date", "month").alias("m")).agg(
        F.count_distinct("customer_key").alias("b"), F.count(F.lit(1)).alias("n")).collect()
    assert len(exact) == len(est)
    for r in exact:
        buyers, lines = est[r["m"]]
        assert lines == r["n"]
        assert abs(buyers - r["b"]) <= 0.05 * r["b"]


def test_order_value_quantiles_have_the_right_rank(spark):
    src = data_dir("sf0.01")
    orders = jobs.order_summary(spark, src).where(F.col("revenue").isNotNull() & F.col("order_date").isNotNull())
    values = {}
    for r in orders.select(F.year("order_date").alias("y"), "revenue").collect():
        values.setdefault(r["y"], []).append(r["revenue"])
    got = jobs.approx_order_value_quantiles(spark, src).collect()
    assert len(got) == 3 * len(values)
    for r in got:
        vals = sorted(values[r["order_year"]])
        n = len(vals)
        assert r["n"] == n
        q = r["quantile"]
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["value"]]
        assert ranks and any((q - 0.01) * n <= k <= (q + 0.01) * n + 1 for k in ranks)


def test_top_products_cover_every_heavy_hitter(spark):
    src = data_dir("sf0.01")
    s = jobs.silver_sales(spark, src).select(F.upper(F.rtrim("sls_prd_key")).alias("p")).where(F.col("p").isNotNull())
    total = s.count()
    exact = {r["p"]: r["count"] for r in s.groupBy("p").count().collect()}
    got = {r["product"]: r["lines_estimate"] for r in jobs.approx_top_products(spark, src).collect()}
    for p, n in exact.items():
        if n >= 0.01 * total:
            assert p in got
        if n < 0.009 * total:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * total


def test_superseded_records_complete_the_silver_customers(spark):
    for scale in ("odd", "sf0.01"):
        src = data_dir(scale)
        bronze = jobs.warehouse(spark, src).bronze("crm_cust_info")
        dropped = jobs.superseded_customer_records(spark, src)
        kept = jobs.silver_customers(spark, src)
        assert dropped.count() + kept.count() == bronze.count()
        per_id = dropped.where(F.col("cst_id").isNotNull()).groupBy("cst_id").count()
        bronze_ids = bronze.groupBy("cst_id").count().withColumnRenamed("count", "b")
        mismatch = per_id.join(bronze_ids, "cst_id").where(F.col("count") + 1 != F.col("b"))
        assert mismatch.count() == 0
        assert dropped.where((F.col("reason") == "null_id") != F.col("cst_id").isNull()).count() == 0


def test_column_profile_counts_each_column(spark):
    src = data_dir("odd")
    prof = {(r["table_name"], r["column_name"]): r for r in jobs.column_profile(spark, src).collect()}
    sales = jobs.warehouse(spark, src).bronze("crm_sales_details")
    for c in sales.columns:
        r = prof[("crm_sales_details", c)]
        assert r["rows"] == sales.count()
        assert r["nulls"] == sales.where(F.col(c).isNull()).count()
        assert r["distinct_values"] == sales.select(c).where(F.col(c).isNotNull()).distinct().count()


def test_revenue_concentration_top_count(spark):
    src = data_dir("odd")
    r = jobs.customer_revenue_concentration(spark, src).first()
    assert r["top_customers"] == math.ceil(r["customers"] / 5)
