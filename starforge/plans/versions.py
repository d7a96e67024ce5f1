"""Sales matched to the product version that was valid on the order date.

The star looks up current products only; these reports look back instead.
Sales are first summed per product and order date, so a product with a huge
number of lines enters the join with at most one row per calendar day.
Versions that end before they start are never valid and left out, which also
keeps the valid ones of a product apart in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from starforge import functions as sf
from starforge.plans.gold import enrich_category
from starforge.plans.refresh import Warehouse


def _valid(products: DataFrame) -> DataFrame:
    return products.where(F.col("prd_start_dt").isNotNull()
                          & (F.col("prd_end_dt").isNull() | (F.col("prd_end_dt") >= F.col("prd_start_dt"))))


def _daily(sales: DataFrame) -> DataFrame:
    """Lines, units and revenue per product (normal form ``_sold``) and order date."""
    return sales.groupBy(sf.key("sls_prd_key").alias("_sold"), F.col("sls_order_dt").alias("_day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sls_quantity").alias("units"), F.sum("sls_sales").alias("revenue"))


def _ordered_within(key: str, start: str, end: str) -> Column:
    """A day's sales of a product fall into a version's validity, both ends included."""
    return ((F.col("_sold") == F.col(key)) & (F.col("_day") >= F.col(start))
            & (F.col(end).isNull() | (F.col("_day") <= F.col(end))))


def sales_by_version(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Lines, units and revenue of every product version, and a row of NULLs for lines without any."""
    measures = ("lines", "units", "revenue")
    periods = _valid(products).select(sf.key("prd_key").alias("_key"), F.col("prd_start_dt").alias("_start"),
                                      F.col("prd_end_dt").alias("_end")).distinct()
    sold = _daily(sales).join(periods, _ordered_within("_key", "_start", "_end"), "left") \
        .groupBy("_key", "_start", "_end").agg(*[F.sum(m).alias(m) for m in measures])
    same = ((sf.key("prd_key") == F.col("_key")) & (F.col("prd_start_dt") == F.col("_start"))
            & F.col("prd_end_dt").eqNullSafe(F.col("_end")))
    totals = [F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in measures]
    versions = products.join(sold, same, "left").select(
        F.col("prd_id").alias("product_id"), F.col("cat_id").alias("category_id"),
        F.col("prd_key").alias("product_number"), F.col("prd_nm").alias("product_name"),
        F.col("prd_cost").alias("cost"), F.col("prd_start_dt").alias("valid_from"),
        F.col("prd_end_dt").alias("valid_to"), *totals)
    # An aggregate without groups always has its one row.
    unmatched = sold.where(F.col("_key").isNull()).agg(*[F.sum(m).alias(m) for m in measures]).select(*totals)
    return versions.unionByName(unmatched, allowMissingColumns=True)


def margin_by_month(products: DataFrame, categories: DataFrame, sales: DataFrame) -> DataFrame:
    """Revenue, cost and margin per category and month at the cost valid on the order date."""
    complete = sales.where(F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull())
    versions = enrich_category(_valid(products), categories).select(
        sf.key("prd_key").alias("_key"), "prd_start_dt", "prd_end_dt",
        F.coalesce("prd_cost", F.lit(0)).cast("long").alias("_cost"), F.col("cat").alias("category"))
    revenue, cost = F.col("revenue"), F.col("cost")
    return _daily(complete).join(versions, _ordered_within("_key", "prd_start_dt", "prd_end_dt")) \
        .groupBy("category", sf.month_start("_day").alias("month")).agg(
            F.sum("revenue").cast("long").alias("revenue"),
            F.sum(F.col("units") * F.col("_cost")).cast("long").alias("cost")) \
        .select("category", "month", "revenue", "cost", (revenue - cost).alias("margin"),
                F.when(revenue != 0, (revenue - cost) / revenue).alias("margin_share"))


def slowly_changing_products(wh: Warehouse) -> DataFrame:
    """Every product version with its validity and what was sold under it."""
    return sales_by_version(wh.silver("silver_products"), wh.silver("silver_sales"))


def gross_margin(wh: Warehouse) -> DataFrame:
    """Gross margin per product category and order month, at the cost valid when each line was ordered."""
    return margin_by_month(wh.silver("silver_products"), wh.silver("silver_categories"), wh.silver("silver_sales"))
