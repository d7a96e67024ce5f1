"""Small daily summaries from which buyers and order values of any period follow.

One row per country and day holds two mergeable sketches: a HyperLogLog sketch
of the buying customers, and a KLL sketch of the order values.  An order value
belongs to one country and one day, so the sketches of a period merge into those
of all its orders, and customers who bought on several days count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starforge import functions as sf
from starforge.plans.refresh import Warehouse

BUYER_BITS = 14   # standard error of 0.8 % of the buyers
VALUE_SIZE = 800  # rank error of about 0.4 % of the order values


def daily_sketches(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """``country``, ``day``, ``buyers`` (sketch), ``order_values`` (number) and ``amounts`` (sketch; NULL without any)."""
    lines = fact.where("order_date is not null").join(customers.select("customer_key", "country"), "customer_key", "left")
    orders = lines.groupBy("country", "order_date", "order_number").agg(
        F.sum("sales_amount").cast("long").alias("amount"))
    amounts = orders.groupBy("country", F.col("order_date").alias("day")).agg(
        F.count("amount").alias("order_values"), F.kll_sketch_agg_bigint("amount", VALUE_SIZE).alias("amounts"))
    buyers = lines.groupBy(F.col("country").alias("_country"), F.col("order_date").alias("_day")).agg(
        F.hll_sketch_agg("customer_key", BUYER_BITS).alias("buyers"))
    return amounts.join(buyers, F.col("country").eqNullSafe(F.col("_country")) & (F.col("day") == F.col("_day"))) \
        .select("country", "day", "buyers", "order_values", "amounts")


def summarise(sketches: DataFrame, *group: str) -> DataFrame:
    """Merge the sketches of each ``group``: ``buyers_estimate``, ``order_values`` and ``median_estimate``."""
    merged = sketches.groupBy(*group).agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("buyers_estimate"),
        F.sum("order_values").alias("order_values"),
        F.kll_merge_agg_bigint(F.when(F.col("order_values") > 0, F.col("amounts"))).alias("_amounts"))
    return merged.select(*group, "buyers_estimate", "order_values", F.when(
        F.col("order_values") > 0, F.kll_sketch_get_quantile_bigint("_amounts", F.lit(0.5))).alias("median_estimate"))


def stored_sketches(wh: Warehouse) -> DataFrame:
    """The run's table of daily summaries, written on first use and published as ``marts.daily_sales_sketches``."""
    if not wh.store.is_complete("marts", "daily_sales_sketches"):
        wh.store.write(daily_sketches(wh.gold("fact_sales"), wh.gold("dim_customers")), "marts", "daily_sales_sketches")
    wh.store.publish("marts", "daily_sales_sketches")
    return wh.store.read("marts", "daily_sales_sketches")


def sales_sketches(wh: Warehouse, months: int = 12) -> DataFrame:
    """Buyers, orders and median order value per country over the ``months`` up to each month with sales."""
    daily = stored_sketches(wh)
    first = sf.month_start("day")
    spread = daily.withColumn("month", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months(first, i))))
    wanted = daily.select(F.col("country").alias("_country"), first.alias("_month")).distinct()
    rows = spread.join(wanted, F.col("country").eqNullSafe(F.col("_country")) & (F.col("month") == F.col("_month")), "left_semi")
    return summarise(rows, "country", "month")
