"""Customer, product and sales-trend reports on the gold star.

Reports aggregate the fact first (map-side combined) and join the small
aggregates to the dimensions, rather than joining every fact line.  Windows
only run over bounded inputs: per-customer distinct dates or months (bounded
by the calendar), per-month rows, or a top-k that Spark limits map-side.
Global rankings use the parallel range numbering of
:func:`starforge.operators.assign_surrogate_key` instead of a single-task
window.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, functions as F

from starforge import functions as sf
from starforge.operators import assign_surrogate_key, dimension_lookup, hot_keys, rank_within
from starforge.plans import gold
from starforge.plans.refresh import Warehouse
from starforge.sources import table_scan


def _sum(c: str) -> Column:
    return F.sum(c).cast("long")


def _as_of_date(wh: Warehouse) -> Column:
    return F.lit(wh.as_of.date())


def _dated_customer_rows(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())


def _with_dimension(wh: Warehouse, rows: DataFrame, dimension: str, columns: Sequence[str]) -> DataFrame:
    """Fact rows, or sums of them, with ``columns`` of their customer or product (NULL without one)."""
    key = {"dim_customers": "customer_key", "dim_products": "product_key"}[dimension]
    return dimension_lookup(rows, wh.gold(dimension), key, columns, hot_keys(wh.gold("fact_sales"), F.col(key)))


def _with_orders(totals: DataFrame, rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """``totals`` (``customers`` and ``revenue`` by group) with ``orders``, the distinct order numbers of each group's ``rows``.

    Counting customers and orders apart spares a copy of every row for each distinct count.
    """
    orders = rows.select(*by, "order_number").distinct().groupBy(*by).agg(F.count("order_number").alias("orders"))
    return totals.withColumn("orders", F.lit(0)).unionByName(orders.withColumn("customers", F.lit(0)), allowMissingColumns=True) \
        .groupBy(*by).agg(*[_sum(c).alias(c) for c in ("revenue", "orders", "customers")])


# -- order-level reports on silver -------------------------------------------------

def order_summary(wh: Warehouse) -> DataFrame:
    """One row per order: lines, units, revenue, order date, last ship date and span."""
    s = wh.silver("silver_sales")
    agg = s.groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).alias("lines"), _sum("sls_quantity").alias("units"),
        _sum("sls_sales").alias("revenue"), F.min("sls_order_dt").alias("order_date"),
        F.max("sls_ship_dt").alias("last_ship_date"))
    return agg.withColumn("days_to_ship", F.datediff("last_ship_date", "order_date"))


def shipping_lead_times(wh: Warehouse) -> DataFrame:
    """Per order month: lines, mean days to ship, late lines and their share."""
    s = wh.silver("silver_sales").where(F.col("sls_order_dt").isNotNull())
    ship, due = F.col("sls_ship_dt"), F.col("sls_due_dt")
    both = ship.isNotNull() & due.isNotNull()
    agg = s.groupBy(sf.month_start("sls_order_dt").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(F.datediff(ship, F.col("sls_order_dt"))).alias("avg_ship_days"),
        F.count_if(both & (ship > due)).alias("late_lines"),
        F.count_if(both).alias("_with_both"))
    return agg.select("month", "lines", F.col("avg_ship_days").cast("double"), "late_lines",
                      F.when(F.col("_with_both") > 0, F.col("late_lines") / F.col("_with_both"))
                      .cast("double").alias("late_share"))


def late_shipments(wh: Warehouse) -> DataFrame:
    """Every order line shipped after its due date, with the days late."""
    s = wh.silver("silver_sales")
    late = s.where(F.col("sls_ship_dt") > F.col("sls_due_dt"))
    return late.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                       "sls_due_dt", F.datediff("sls_ship_dt", "sls_due_dt").alias("days_late"))


def order_value_distribution(wh: Warehouse) -> DataFrame:
    """Orders and revenue per fixed band of order value."""
    v = F.col("revenue")
    band = (F.when(v.isNull(), "unknown").when(v < 0, "negative").when(v <= 49, "0-49")
            .when(v <= 99, "50-99").when(v <= 249, "100-249").when(v <= 499, "250-499")
            .when(v <= 999, "500-999").when(v <= 2499, "1000-2499").when(v <= 4999, "2500-4999")
            .otherwise("5000+"))
    return order_summary(wh).groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("orders"), _sum("revenue").alias("revenue"))


# -- customer reports -------------------------------------------------------------

def customer_behavior(wh: Warehouse) -> DataFrame:
    """Per dimension customer: orders, revenue, units, first and last order date."""
    fact = wh.gold("fact_sales").where(F.col("customer_key").isNotNull())
    per = fact.groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("orders"), _sum("sales_amount").alias("revenue"),
        _sum("quantity").alias("units"), F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    dim = wh.gold("dim_customers").select("customer_key", "customer_number")
    return dim.join(per, "customer_key", "left").select(
        "customer_key", "customer_number", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        "revenue", "units", "first_order_date", "last_order_date")


def top_customers(wh: Warehouse, limit: int = 100) -> DataFrame:
    """The ``limit`` customers with the highest revenue, with their distinct orders."""
    fact = wh.gold("fact_sales").where(F.col("customer_key").isNotNull())
    per = fact.groupBy("customer_key").agg(_sum("sales_amount").alias("revenue"),
                                          F.count_distinct("order_number").alias("orders"))
    top = per.where(F.col("revenue").isNotNull()) \
        .orderBy(F.col("revenue").desc(), F.col("customer_key").asc()).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("customer_key").asc())))
    dim = wh.gold("dim_customers").select("customer_key", "customer_number")
    # The ranked side holds at most ``limit`` rows, a proven bound.
    return dim.join(F.broadcast(ranked), "customer_key").select(
        "rank", "customer_key", "customer_number", "revenue", "orders")


def customer_rfm(wh: Warehouse) -> DataFrame:
    """Recency, frequency and monetary value per customer as of the load date."""
    fact = _dated_customer_rows(wh.gold("fact_sales"))
    per = fact.groupBy("customer_key").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_number").alias("frequency"), _sum("sales_amount").alias("monetary"))
    return per.select("customer_key", "last_order_date",
                      F.datediff(_as_of_date(wh), F.col("last_order_date")).alias("recency_days"),
                      "frequency", "monetary")


def customer_segments(wh: Warehouse) -> DataFrame:
    """Customers and revenue per recency band and order-frequency band."""
    r, f = F.col("recency_days"), F.col("frequency")
    recency = F.when(r <= 90, "0-90").when(r <= 365, "91-365").when(r <= 730, "366-730").otherwise("731+")
    frequency = F.when(f == 1, "1").when(f <= 3, "2-3").when(f <= 9, "4-9").otherwise("10+")
    return customer_rfm(wh).groupBy(recency.alias("recency_band"), frequency.alias("frequency_band")) \
        .agg(F.count(F.lit(1)).alias("customers"), _sum("monetary").alias("revenue"))


def _customer_months(wh: Warehouse) -> DataFrame:
    """Distinct (customer, order month) pairs with each customer's first month."""
    fact = _dated_customer_rows(wh.gold("fact_sales"))
    months = fact.select("customer_key", sf.month_start("order_date").alias("month")).distinct()
    first = Window.partitionBy("customer_key")
    return months.withColumn("first_month", F.min("month").over(first))


def cohort_retention(wh: Warehouse) -> DataFrame:
    """Share of each first-order-month cohort ordering again n months later."""
    cm = _customer_months(wh)
    since = F.months_between("month", "first_month").cast("int")
    active = cm.groupBy(F.col("first_month").alias("cohort_month"), since.alias("months_since")) \
        .agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = cm.where(F.col("month") == F.col("first_month")).groupBy(
        F.col("first_month").alias("cohort_month")).agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"))


def new_vs_returning_customers(wh: Warehouse) -> DataFrame:
    """Per month: first-time versus returning customers and their revenue."""
    fact = _dated_customer_rows(wh.gold("fact_sales"))
    per = fact.groupBy("customer_key", sf.month_start("order_date").alias("month")) \
        .agg(_sum("sales_amount").alias("revenue"))
    per = per.withColumn("_new", F.col("month") == F.min("month").over(Window.partitionBy("customer_key")))
    new, ret = F.col("_new"), ~F.col("_new")
    return per.groupBy("month").agg(
        F.count_if(new).alias("new_customers"), F.count_if(ret).alias("returning_customers"),
        F.sum(F.when(new, F.col("revenue"))).cast("long").alias("new_revenue"),
        F.sum(F.when(ret, F.col("revenue"))).cast("long").alias("returning_revenue"))


def customer_revenue_concentration(wh: Warehouse, top_fraction: float = 0.2) -> DataFrame:
    """Share of revenue earned from the top fifth of customers.

    Customers are ranked with the parallel range numbering, so no single task
    sorts every customer.
    """
    fact = wh.gold("fact_sales").where(F.col("customer_key").isNotNull())
    per = fact.groupBy("customer_key").agg(_sum("sales_amount").alias("revenue")) \
        .where(F.col("revenue").isNotNull()).withColumn("_desc", -F.col("revenue"))
    per = per.checkpoint()
    customers = per.count()
    share = Fraction(top_fraction).limit_denominator(1_000_000)
    top_n = -((-customers * share.numerator) // share.denominator)  # exact ceiling
    ranked = assign_surrogate_key(per, ["_desc", "customer_key"], "_rank",
                                  rows_per_range=wh.rows_per_range)
    totals = ranked.agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.coalesce(_sum("revenue"), F.lit(0)).cast("long").alias("total_revenue"),
        F.coalesce(F.sum(F.when(F.col("_rank") <= top_n, F.col("revenue"))), F.lit(0))
        .cast("long").alias("top_revenue"))
    return totals.select(
        "customers", F.lit(top_n).cast("long").alias("top_customers"), "total_revenue", "top_revenue",
        F.when(F.col("total_revenue") != 0, F.col("top_revenue") / F.col("total_revenue"))
        .cast("double").alias("top_share"))


def customer_demographic_revenue(wh: Warehouse) -> DataFrame:
    """Revenue, orders and customers by gender, marital status and age band."""
    fact = wh.gold("fact_sales").where(F.col("customer_key").isNotNull())
    age = sf.whole_years_between("birthdate", _as_of_date(wh))
    band = (F.when(F.col("birthdate").isNull(), "unknown").when(age < 25, "<25").when(age < 35, "25-34")
            .when(age < 45, "35-44").when(age < 55, "45-54").when(age < 65, "55-64").otherwise("65+"))
    groups = wh.gold("dim_customers").select("customer_key", "gender", "marital_status", band.alias("age_band"))
    by = ["gender", "marital_status", "age_band"]
    totals = fact.groupBy("customer_key").agg(_sum("sales_amount").alias("revenue")).join(groups, "customer_key", "left") \
        .groupBy(*by).agg(F.count("customer_key").alias("customers"), _sum("revenue").alias("revenue"))
    orders = dimension_lookup(fact.select("customer_key", "order_number").distinct(), groups, "customer_key", by,
                              hot_keys(fact, F.col("customer_key")))
    return _with_orders(totals, orders, by).select(*by, "customers", "orders", "revenue")


def inactive_customers(wh: Warehouse, days: int = 365) -> DataFrame:
    """Customers with no order in the ``days`` before the load date, or none at all."""
    fact = wh.gold("fact_sales").where(F.col("customer_key").isNotNull())
    last = fact.groupBy("customer_key").agg(F.max("order_date").alias("last_order_date"))
    dim = wh.gold("dim_customers").select("customer_key", "customer_number")
    inactive = F.datediff(_as_of_date(wh), F.col("last_order_date"))
    return dim.join(last, "customer_key", "left") \
        .where(F.col("last_order_date").isNull() | (inactive > days)) \
        .select("customer_key", "customer_number", "last_order_date", inactive.alias("days_inactive"))


def repurchase_intervals(wh: Warehouse) -> DataFrame:
    """Per customer: mean and longest gap between consecutive distinct order dates."""
    dates = _dated_customer_rows(wh.gold("fact_sales")).select("customer_key", "order_date").distinct()
    w = Window.partitionBy("customer_key").orderBy("order_date")
    gaps = dates.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(w)))
    per = gaps.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_dates"), F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"), F.max("_gap").alias("max_gap_days"))
    return per.where(F.col("order_dates") >= 2).select(
        "customer_key", "order_dates",
        (F.datediff("_last", "_first") / (F.col("order_dates") - 1)).cast("double").alias("avg_gap_days"),
        F.col("max_gap_days").cast("int"))


# -- product reports --------------------------------------------------------------

def product_performance(wh: Warehouse) -> DataFrame:
    """Per dimension product: revenue, units, buyers and revenue rank within its category.

    The per-product aggregates are materialised, then ranked with the
    parallel ``rank_within`` (highest revenue first, NULL last, ties share a
    rank) rather than a window that would sort a whole category in one task.
    """
    fact = wh.gold("fact_sales").where(F.col("product_key").isNotNull())
    per = fact.groupBy("product_key").agg(
        _sum("sales_amount").alias("revenue"), _sum("quantity").alias("units"),
        F.count_distinct("customer_key").alias("buyers"))
    dim = wh.gold("dim_products").select("product_key", "product_number", "category")
    joined = dim.join(per, "product_key", "left").select(
        "product_key", "product_number", "category", "revenue", "units",
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"))
    staged = wh.staged("product_performance_base", joined)
    ranked = rank_within(staged, ["category"], "revenue", "category_rank", tiebreak="product_key",
                         rows_per_range=wh.rows_per_range)
    return ranked.select("product_key", "product_number", "category", "revenue", "units", "buyers",
                         "category_rank")


def top_products_per_category(wh: Warehouse, limit: int = 5) -> DataFrame:
    """The ``limit`` products with the highest revenue within each category."""
    fact = wh.gold("fact_sales").where(F.col("product_key").isNotNull())
    per = fact.groupBy("product_key").agg(_sum("sales_amount").alias("revenue")) \
        .where(F.col("revenue").isNotNull())
    dim = wh.gold("dim_products").select("product_key", "product_number", "category")
    joined = per.join(dim, "product_key")
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_key").asc())
    return joined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit) \
        .select("category", "rank", "product_key", "product_number", "revenue")


def product_lifecycle(wh: Warehouse) -> DataFrame:
    """Per dimension product: first and last sale, days on sale, lines and active months.

    Months with sales are bits of one number per product and five years, so
    most lines are combined where they are read.
    """
    fact = wh.once("gold", "fact_sales").where(F.col("product_key").isNotNull())
    month = F.year("order_date") * 12 + F.month("order_date")
    spans = fact.groupBy("product_key", F.floor(month / 60).alias("span")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("order_date").alias("first"), F.max("order_date").alias("last"),
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(month, F.lit(60)))).alias("months"))
    per = spans.groupBy("product_key").agg(
        F.sum("lines").alias("lines"), F.min("first").alias("first_sale_date"), F.max("last").alias("last_sale_date"),
        F.sum(F.bit_count("months")).alias("active_months"))
    dim = wh.gold("dim_products").select("product_key", "product_number")
    return dim.join(wh.staged("product_lifecycle_base", per), "product_key", "left").select(
        "product_key", "product_number", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        "first_sale_date", "last_sale_date",
        (F.datediff("last_sale_date", "first_sale_date") + 1).alias("days_on_sale"),
        F.coalesce("active_months", F.lit(0)).cast("long").alias("active_months"))


def revenue_by_category_year(wh: Warehouse) -> DataFrame:
    """Revenue and units per product category and order year."""
    return gold.revenue_by_category_year(wh.silver("silver_sales"), wh.gold("dim_products"))


def category_growth_yoy(wh: Warehouse) -> DataFrame:
    """Year-over-year revenue growth per category."""
    cur = revenue_by_category_year(wh).where(F.col("order_year").isNotNull()) \
        .select("category", "order_year", "revenue")
    prev = cur.select(F.col("category").alias("_c"), (F.col("order_year") + 1).alias("_y"),
                      F.col("revenue").alias("prev_revenue"))
    joined = cur.join(prev, F.col("category").eqNullSafe(F.col("_c")) & (F.col("order_year") == F.col("_y")),
                      "left")
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"))
    return joined.select("category", "order_year", "revenue", "prev_revenue",
                         growth.cast("double").alias("growth"))


def revenue_change_drivers(wh: Warehouse) -> DataFrame:
    """Each category's revenue change from the year before, split into volume, price, and products gained or lost.

    Units sold more or less count at last year's average price, and what is
    left of a product's change is due to its price.  Products without units in
    one of the two years are gained or lost.
    """
    years = wh.gold("fact_sales").where("order_date is not null").groupBy("product_key", F.year("order_date").alias("order_year")).agg(
        F.coalesce(_sum("sales_amount"), F.lit(0)).alias("now"), F.coalesce(_sum("quantity"), F.lit(0)).alias("units"))
    nothing = F.lit(0).cast("long")
    both = years.select("*", F.lit(True).alias("current"), nothing.alias("before"), nothing.alias("units_before")).unionByName(
        years.select("product_key", (F.col("order_year") + 1).alias("order_year"), F.lit(False).alias("current"),
                     F.col("now").alias("before"), F.col("units").alias("units_before"), nothing.alias("now"), nothing.alias("units"))) \
        .groupBy("product_key", "order_year").agg(
            *[F.sum(c).alias(c) for c in ("now", "units", "before", "units_before")],
            F.bool_or("current").alias("current"), F.bool_or(~F.col("current")).alias("earlier"))
    now, before = F.col("now"), F.col("before")
    kept = (F.col("units") > 0) & (F.col("units_before") > 0)
    volume = (F.col("units") - F.col("units_before")) * before / F.col("units_before")

    def total(value: Column, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, value)), F.lit(0))

    return (both.join(wh.gold("dim_products").select("product_key", "category"), "product_key", "left")
            .groupBy("category", "order_year").agg(
                F.sum("now").alias("revenue"), F.sum("before").alias("prev_revenue"),
                total(volume, kept).cast("double").alias("volume_effect"),
                total(now - before - volume, kept).cast("double").alias("price_effect"),
                total(now, ~kept).alias("gained_revenue"), total(-before, ~kept).alias("lost_revenue"),
                (F.bool_or("current") & F.bool_or("earlier")).alias("_both"))
            .where("_both").drop("_both"))


def product_line_mix(wh: Warehouse) -> DataFrame:
    """Revenue and units per product line and order year, with the line's share of the year."""
    fact = wh.gold("fact_sales")
    per = fact.groupBy("product_key", F.year("order_date").alias("order_year")).agg(
        _sum("sales_amount").alias("revenue"), _sum("quantity").alias("units"))
    lines = wh.gold("dim_products").select("product_key", "product_line")
    mix = per.join(lines, "product_key", "left").groupBy("product_line", "order_year").agg(
        _sum("revenue").alias("revenue"), _sum("units").alias("units"))
    year_total = F.sum("revenue").over(Window.partitionBy("order_year"))
    return mix.select("product_line", "order_year", "revenue", "units",
                      F.when(year_total != 0, F.col("revenue") / year_total).cast("double").alias("share"))


# -- trend reports ----------------------------------------------------------------

def sales_trends(wh: Warehouse) -> DataFrame:
    """Per order month (NULL for undated lines): revenue, units and orders."""
    fact = wh.gold("fact_sales")
    return fact.groupBy(sf.month_start("order_date").alias("month")).agg(
        _sum("sales_amount").alias("revenue"), _sum("quantity").alias("units"),
        F.count_distinct("order_number").alias("orders"))


def sales_trend_running(wh: Warehouse) -> DataFrame:
    """Monthly revenue over a gap-free calendar with year-to-date total and 3-month average."""
    fact = wh.gold("fact_sales").where(F.col("order_date").isNotNull())
    monthly = fact.groupBy(sf.month_start("order_date").alias("month")).agg(
        F.coalesce(_sum("sales_amount"), F.lit(0)).alias("revenue"))
    span = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = calendar.join(monthly, "month", "left") \
        .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast("long"))
    ytd = Window.partitionBy(F.year("month")).orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The calendar has one row per month, so this window is bounded by the date span.
    seq = Window.orderBy("month")
    prev = lambda k: F.coalesce(F.lag("revenue", k).over(seq), F.lit(0))
    return filled.select("month", "revenue", F.sum("revenue").over(ytd).cast("long").alias("ytd_revenue"),
                         ((F.col("revenue") + prev(1) + prev(2)) / 3).cast("double").alias("moving_avg_3"))


def _fact_with(wh: Warehouse, customer_cols=(), product_cols=()) -> DataFrame:
    fact = wh.gold("fact_sales")
    if customer_cols:
        fact = _with_dimension(wh, fact, "dim_customers", customer_cols)
    if product_cols:
        fact = _with_dimension(wh, fact, "dim_products", product_cols)
    return fact


def sales_by_country_month(wh: Warehouse) -> DataFrame:
    """Revenue, orders and active customers per customer country and order month.

    Customers and revenue come from one row per (customer, month), orders from
    one row per (customer, month, order), each with the customer's country.
    """
    fact = wh.gold("fact_sales").withColumn("month", sf.month_start("order_date"))
    per = fact.groupBy("customer_key", "month").agg(_sum("sales_amount").alias("revenue"))
    totals = per.join(wh.gold("dim_customers").select("customer_key", "country"), "customer_key", "left") \
        .groupBy("country", "month").agg(F.count("customer_key").alias("customers"), _sum("revenue").alias("revenue"))
    orders = _with_dimension(wh, fact.select("customer_key", "month", "order_number").distinct(), "dim_customers", ["country"])
    return _with_orders(totals, orders, ["country", "month"])


def category_by_country(wh: Warehouse) -> DataFrame:
    """Revenue, units and buying customers per customer country and product category.

    The fact is first reduced to one row per (customer, product), then joined
    to the customer's country and the product's category.
    """
    per = wh.gold("fact_sales").groupBy("customer_key", "product_key").agg(
        _sum("sales_amount").alias("revenue"), _sum("quantity").alias("units"))
    rows = _with_dimension(wh, _with_dimension(wh, per, "dim_customers", ["country"]), "dim_products", ["category"])
    return rows.groupBy("country", "category").agg(
        _sum("revenue").alias("revenue"), _sum("units").alias("units"),
        F.count_distinct("customer_key").alias("customers"))


def sales_wide(wh: Warehouse) -> DataFrame:
    """One denormalised row per fact line with customer and product attributes, written as a table."""
    rows = _fact_with(wh, customer_cols=["customer_number", "country", "gender"],
                      product_cols=["product_number", "product_name", "category", "subcategory",
                                    "product_line"])
    wide = rows.select("order_number", "order_date", "sales_amount", "quantity", "price",
                       "customer_number", "country", "gender", "product_number", "product_name",
                       "category", "subcategory", "product_line")
    if not wh.store.is_complete("marts", "sales_wide"):
        wh.store.write(wide, "marts", "sales_wide")
    return table_scan(wh.spark, wh.store.publish("marts", "sales_wide"), wide.columns)


def partition_fact_by_year(wh: Warehouse, writers_per_year: int | None = None) -> DataFrame:
    """Write the fact partitioned by order year; report rows and revenue per partition.

    Rows are spread over ``writers_per_year`` tasks per year (default: a
    quarter of the shuffle partitions), so one year is never written by a
    single task; undated rows form their own partition.
    """
    spread = writers_per_year or max(1, int(wh.spark.conf.get("spark.sql.shuffle.partitions")) // 4)
    fact = wh.gold("fact_sales").withColumn("order_year", F.year("order_date"))
    writer_slot = F.pmod(F.xxhash64(*wh.gold("fact_sales").columns), F.lit(spread))
    if not wh.store.is_complete("marts", "fact_sales_by_year"):
        wh.store.write(fact.repartition(F.col("order_year"), writer_slot), "marts", "fact_sales_by_year",
                       partition_by=["order_year"])
    back = wh.spark.read.schema(fact.schema).parquet(wh.store.path("marts", "fact_sales_by_year"))
    return back.groupBy(F.col("order_year").cast("int").alias("order_year")).agg(
        F.count(F.lit(1)).alias("rows"), _sum("sales_amount").alias("revenue"))
