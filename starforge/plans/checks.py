"""Data-quality checks of the warehouse and the post-load scorecard.

Each check returns the violating rows (empty means pass).  Checks on raw
values read bronze; checks of cleansing results read silver; star checks
read gold.  All are filters or map-side-combined aggregations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from starforge import functions as sf
from starforge.operators import duplicate_or_null_keys, duplicated_values, distinct_sorted
from starforge.plans.refresh import Warehouse


def check_customer_id(wh: Warehouse) -> DataFrame:
    """Customer ids that are NULL or on several raw CRM records."""
    return duplicate_or_null_keys(wh.bronze("crm_cust_info"), "cst_id")


def check_product_id(wh: Warehouse) -> DataFrame:
    """Product version ids that are NULL or on several raw CRM rows."""
    return duplicate_or_null_keys(wh.bronze("crm_prd_info"), "prd_id")


def check_name_whitespace(wh: Warehouse) -> DataFrame:
    """Names with leading or trailing spaces in the raw extracts, one row per value."""
    def padded(table: str, column: str) -> DataFrame:
        return (wh.bronze(table).where(sf.untrimmed(column))
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                        F.col(column).alias("value")))
    parts = [padded("crm_cust_info", "cst_firstname"), padded("crm_cust_info", "cst_lastname"),
             padded("crm_prd_info", "prd_nm")]
    return reduce(DataFrame.unionByName, parts)


def check_product_cost(wh: Warehouse) -> DataFrame:
    """Cleansed product versions with a missing or negative cost."""
    p = wh.silver("silver_products")
    return p.where(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)).select("prd_id", "prd_key", "prd_cost")


def check_validity_order(wh: Warehouse) -> DataFrame:
    """Cleansed product versions whose rebuilt end precedes their start."""
    p = wh.silver("silver_products")
    return p.where(F.col("prd_end_dt") < F.col("prd_start_dt")) \
        .select("prd_id", "cat_id", "prd_key", "prd_start_dt", "prd_end_dt")


def check_int_dates(wh: Warehouse) -> DataFrame:
    """Raw order and due dates that are not positive or not eight digits; 0 shown as NULL."""
    s = wh.bronze("crm_sales_details")
    parts = [s.where(sf.int_date_is_malformed(c)).select(
        F.lit(c).alias("column_name"), F.nullif(F.col(c), F.lit(0)).alias("value"))
        for c in ("sls_order_dt", "sls_due_dt")]
    return parts[0].unionByName(parts[1])


def check_date_sequence(wh: Warehouse) -> DataFrame:
    """Cleansed order lines ordered after they shipped or were due."""
    s = wh.silver("silver_sales")
    o = F.col("sls_order_dt")
    return s.where((o > F.col("sls_ship_dt")) | (o > F.col("sls_due_dt"))).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt")


def check_sales_consistency(wh: Warehouse) -> DataFrame:
    """Distinct measure triples still inconsistent after cleansing, sorted."""
    s = wh.silver("silver_sales")
    bad = s.where(sf.sales_inconsistent("sls_sales", "sls_quantity", "sls_price"))
    return distinct_sorted(bad, ["sls_sales", "sls_quantity", "sls_price"])


def check_future_birthdates(wh: Warehouse) -> DataFrame:
    """Raw ERP birth dates after the as-of date, shown as stored."""
    d = wh.bronze("erp_cust_az12")
    return d.where(F.col("bdate") > F.lit(wh.as_of.date())).select("cid", "bdate")


def check_surrogate_unique(wh: Warehouse) -> DataFrame:
    """Surrogate key values on more than one dimension row (empty when keys are sound)."""
    parts = [duplicated_values(wh.gold(t), k, "surrogate_key")
             .select(F.lit(t).alias("table_name"), "surrogate_key", "duplicate_count")
             for t, k in (("dim_customers", "customer_key"), ("dim_products", "product_key"))]
    return parts[0].unionByName(parts[1])


def check_fact_orphans(wh: Warehouse) -> DataFrame:
    """Fact rows whose customer or product key finds no dimension row."""
    fact = wh.gold("fact_sales")
    cust = wh.gold("dim_customers").select(F.col("customer_key").alias("_ck"), F.lit(True).alias("_has_c"))
    prod = wh.gold("dim_products").select(F.col("product_key").alias("_pk"), F.lit(True).alias("_has_p"))
    joined = (fact.join(cust, F.col("customer_key") == F.col("_ck"), "left")
              .join(prod, F.col("product_key") == F.col("_pk"), "left"))
    no_c, no_p = F.col("_has_c").isNull(), F.col("_has_p").isNull()
    missing = F.when(no_c & no_p, "both").when(no_c, "customer").when(no_p, "product")
    return joined.where(no_c | no_p).select(*fact.columns, missing.alias("missing"))


def check_lookup_fanout(wh: Warehouse) -> DataFrame:
    """Natural keys shared by several dimension rows, with the fact rows they touch.

    One pass over the fact counts its rows per customer and per product.
    """
    fact = wh.once("gold", "fact_sales").select("customer_key", "product_key")
    per_key = fact.groupingSets([["customer_key"], ["product_key"]], "customer_key", "product_key") \
        .agg(F.count(F.lit(1)).alias("n"))
    counted = wh.staged("fact_rows_per_key", per_key)
    out = []
    for table, natural, surrogate in (("dim_customers", F.col("customer_id").cast("string"), "customer_key"),
                                      ("dim_products", sf.key("product_number"), "product_key")):
        dim = wh.gold(table).select(natural.alias("natural_key"), surrogate)
        shared = dim.groupBy("natural_key").agg(F.count(F.lit(1)).alias("dimension_rows")) \
            .where(F.col("dimension_rows") > 1)
        keys = dim.join(shared.select("natural_key"), "natural_key")
        hits = counted.where(F.col(surrogate).isNotNull()).select(surrogate, "n")
        fact_rows = keys.join(hits, surrogate, "left").groupBy("natural_key") \
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("fact_rows"))
        out.append(shared.join(fact_rows, "natural_key", "left").select(
            F.lit(table).alias("table_name"), "natural_key", F.col("dimension_rows").cast("long"),
            F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows")))
    return out[0].unionByName(out[1])


def check_missing_categories(wh: Warehouse) -> DataFrame:
    """Category ids of current products unknown to the ERP category extract."""
    dim = wh.gold("dim_products")
    known = wh.silver("silver_categories").select(sf.key("id").alias("_id")).distinct()
    unknown = dim.join(known, sf.key("category_id") == F.col("_id"), "left_anti")
    return unknown.groupBy("category_id").agg(F.count(F.lit(1)).alias("products"))


CHECKS = {
    "check_customer_id": check_customer_id,
    "check_product_id": check_product_id,
    "check_name_whitespace": check_name_whitespace,
    "check_product_cost": check_product_cost,
    "check_validity_order": check_validity_order,
    "check_int_dates": check_int_dates,
    "check_date_sequence": check_date_sequence,
    "check_sales_consistency": check_sales_consistency,
    "check_future_birthdates": check_future_birthdates,
    "check_surrogate_unique": check_surrogate_unique,
    "check_fact_orphans": check_fact_orphans,
    "check_lookup_fanout": check_lookup_fanout,
    "check_missing_categories": check_missing_categories,
}


def scorecard_rows(wh: Warehouse) -> DataFrame:
    """One row per check: its violation count and whether it passed (computed, not recorded).

    All counts are computed in one job: each check contributes a one-row
    count and the rows are unioned.
    """
    counts = [fn(wh).agg(F.count(F.lit(1)).alias("violations"))
              .select(F.lit(name).alias("check_name"), "violations") for name, fn in CHECKS.items()]
    union = reduce(DataFrame.unionByName, counts)
    return union.select("check_name", F.col("violations").cast("long"),
                        (F.col("violations") == 0).alias("passed"))


def quality_scorecard(wh: Warehouse) -> DataFrame:
    """The post-load gate: one row per check with its violation count and whether it passed.

    The scorecard is recorded once per run under ``checks/quality_scorecard``
    together with the run's ``as_of``.
    """
    if not wh.store.is_complete("checks", "quality_scorecard"):
        recorded = scorecard_rows(wh).withColumn(
            "as_of", F.lit(wh.as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
        wh.store.write(recorded, "checks", "quality_scorecard")
    wh.store.publish("checks", "quality_scorecard")
    return wh.store.read("checks", "quality_scorecard").select("check_name", "violations", "passed")
