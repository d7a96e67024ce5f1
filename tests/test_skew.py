"""The star stays exact when keys are hot on either side of its lookups.

The input is a made-up variant of the odd tables: one ERP customer number is repeated a
hundred times and one product number is shared by a dozen current product versions; the
thresholds for hot keys are lowered so that these count as hot.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from conftest import assert_same_rows, data_dir, duck, normalised
from pyspark.sql import functions as F

from starforge.operators import lookup
from starforge.plans import reports
from starforge.plans.reference_sql import REFERENCE_SQL
from starforge.plans.refresh import Warehouse

AS_OF = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def skewed_source(spark):
    src = data_dir("odd")
    out = tempfile.mkdtemp(prefix="skewed-")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(src, name), out)
    demo = spark.read.parquet(f"{src}/erp_cust_az12.parquet")
    hot_cid = demo.where(F.col("cid").isNotNull()).orderBy("cid").first()["cid"]
    extra = spark.range(100).select(F.lit(hot_cid).alias("cid"),
                                    F.date_add(F.lit(dt.date(1960, 1, 1)), F.col("id").cast("int")).alias("bdate"),
                                    F.lit("F").alias("gen"))
    demo.unionByName(extra).write.parquet(f"{out}/skewed_demo")
    prd = spark.read.parquet(f"{src}/crm_prd_info.parquet")
    key = prd.orderBy("prd_key").first()["prd_key"]
    versions = spark.range(12).select(
        (F.col("id") + 900000).alias("prd_id"),
        F.concat(F.lit("ZZ-"), F.lpad(F.col("id").cast("string"), 2, "0"), F.lit(key[5:])).alias("prd_key"),
        F.lit("made up").alias("prd_nm"), F.lit(1).alias("prd_cost"), F.lit("M").alias("prd_line"),
        F.lit(dt.datetime(2020, 1, 1)).cast("timestamp_ntz").alias("prd_start_dt"),
        F.lit(None).cast("timestamp_ntz").alias("prd_end_dt"))
    prd.unionByName(versions).write.parquet(f"{out}/skewed_prd")
    for table, folder in (("erp_cust_az12", "skewed_demo"), ("crm_prd_info", "skewed_prd")):
        os.remove(f"{out}/{table}.parquet")
        os.rename(f"{out}/{folder}", f"{out}/{table}.parquet")
    return out


@pytest.mark.parametrize("name", ["dim_customers", "dim_products", "fact_sales"])
def test_star_is_exact_under_hot_keys(spark, skewed_source, monkeypatch, name):
    monkeypatch.setattr(lookup, "HOT_MIN_ROWS", 10)
    monkeypatch.setattr(lookup, "HOT_SHARE", 0.01)
    wh = Warehouse(spark, skewed_source, AS_OF, root=tempfile.mkdtemp(prefix="wh-"), rows_per_range=100)
    assert_same_rows(wh.gold(name), duck(skewed_source).sql(REFERENCE_SQL[name]))


class _Star:
    """A made-up star: customer 1 has nearly all lines, some lines have no customer, and one order has two customers."""

    as_of = AS_OF

    def __init__(self, spark):
        day = F.lit(dt.date(2024, 5, 3)).alias("order_date")
        many = spark.range(4000).select(F.concat(F.lit("SO"), F.col("id") % 1000).alias("order_number"), F.lit(1).alias("product_key"),
                                        F.when(F.col("id") >= 400, 1).cast("long").alias("customer_key"), day, F.lit(2).alias("sales_amount"),
                                        F.lit(1).alias("quantity"), F.lit(2).alias("price"))
        few = spark.range(2).select(F.lit("SHARED").alias("order_number"), F.lit(2).alias("product_key"), (F.col("id") + 2).alias("customer_key"),
                                    day, F.lit(5).alias("sales_amount"), F.lit(1).alias("quantity"), F.lit(5).alias("price"))
        customers = [(1, "C1", "Norway", "Female", "Single", dt.date(1990, 1, 1)), (2, "C2", None, "Male", "Single", None),
                     (3, "C3", None, "Male", "Single", None)]
        self.tables = {
            "fact_sales": many.unionByName(few),
            "dim_customers": spark.createDataFrame(customers, "customer_key long, customer_number string, country string, gender string, "
                                                              "marital_status string, birthdate date"),
            "dim_products": spark.createDataFrame([(1, "Tents"), (2, None)], "product_key long, category string")}

    def gold(self, name):
        return self.tables[name]


@pytest.fixture
def one_large_customer(spark, monkeypatch):
    monkeypatch.setattr(lookup, "HOT_MIN_ROWS", 100)
    # Joins as between large tables.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield _Star(spark)
    for name, value in before.items():
        spark.conf.set(name, value)


def test_lines_of_one_customer_or_product_do_not_gather_in_one_task(one_large_customer):
    for columns in ({"customer_cols": ["country"]}, {"product_cols": ["category"]}):
        rows = reports._fact_with(one_large_customer, **columns)
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 4002 and max(sizes) < 2000


def test_reports_count_shared_orders_and_lines_without_customer(one_large_customer):
    month = dt.date(2024, 5, 1)
    assert normalised(reports.sales_by_country_month(one_large_customer).collect()) == normalised([
        ("Norway", month, 7200, 1000, 1), (None, month, 810, 401, 2)])
    assert normalised(reports.category_by_country(one_large_customer).collect()) == normalised([
        ("Norway", "Tents", 7200, 3600, 1), (None, "Tents", 800, 400, 0), (None, None, 10, 2, 2)])
    assert normalised(reports.customer_demographic_revenue(one_large_customer).collect()) == normalised([
        ("Female", "Single", "35-44", 1, 1000, 7200), ("Male", "Single", "unknown", 2, 1, 10)])
