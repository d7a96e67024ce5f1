"""Lineage, decoding and source-integration audits."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from starforge import functions as sf
from starforge.operators import column_profile as profile_columns
from starforge.operators import not_kept_rows, value_counts
from starforge.plans import gold
from starforge.plans.refresh import Warehouse
from starforge.schemas import BRONZE
from starforge.sources import read_bronze

# Order lines that one task compares at a time when it looks for copies.
LINES_PER_PART = 1_000_000

# (bronze table, column, silver table, cleansing rule) of every coded column.
CODED_COLUMNS = [
    ("crm_cust_info", "cst_marital_status", "silver_customers", sf.decode_marital_status),
    ("crm_cust_info", "cst_gndr", "silver_customers", sf.decode_gender_code),
    ("crm_prd_info", "prd_line", "silver_products", sf.decode_product_line),
    ("erp_cust_az12", "gen", "silver_demographics", sf.normalize_gender_text),
    ("erp_loc_a101", "cntry", "silver_locations", sf.normalize_country),
]


def code_mapping_audit(wh: Warehouse) -> DataFrame:
    """Each raw code value, what cleansing maps it to, and how many bronze rows hold it."""
    parts = []
    for table in dict.fromkeys(t for t, _, _, _ in CODED_COLUMNS):
        rules = {c: rule for t, c, _, rule in CODED_COLUMNS if t == table}
        counts = value_counts(wh.bronze(table), table, list(rules),
                              clean=lambda name, col, rules=rules: rules[name](col),
                              value_name="raw_value")
        parts.append(counts)
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", "raw_value", "clean_value", "rows")


def profile_code_domains(wh: Warehouse) -> DataFrame:
    """Distinct values of every coded column after cleansing, with row counts."""
    parts = []
    for silver_table in dict.fromkeys(s for _, _, s, _ in CODED_COLUMNS):
        cols = [c for _, c, s, _ in CODED_COLUMNS if s == silver_table]
        parts.append(value_counts(wh.silver(silver_table), silver_table, cols))
    return reduce(DataFrame.unionByName, parts)


def column_profile(wh: Warehouse) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every bronze column."""
    # Every cell becomes a row here, so the scans are spread over the cluster first.
    tables = [read_bronze(wh.spark, wh.source_dir, t) for t in BRONZE]
    return reduce(DataFrame.unionByName, [profile_columns(df, t) for df, t in zip(tables, BRONZE)])


def _erp_keys(wh: Warehouse, name: str) -> DataFrame:
    return wh.silver(name).select(sf.key("cid").alias("_k")).where(F.col("_k").isNotNull()).distinct()


def customer_source_coverage(wh: Warehouse) -> DataFrame:
    """Silver customers counted by whether ERP demographics and locations know them."""
    cust = wh.silver("silver_customers").select(sf.key("cst_key").alias("_k"))
    demo = _erp_keys(wh, "silver_demographics").withColumn("has_demographics", F.lit(True))
    loc = _erp_keys(wh, "silver_locations").withColumn("has_location", F.lit(True))
    flagged = cust.join(demo, "_k", "left").join(loc, "_k", "left")
    return flagged.groupBy(F.coalesce("has_demographics", F.lit(False)).alias("has_demographics"),
                           F.coalesce("has_location", F.lit(False)).alias("has_location")) \
        .agg(F.count(F.lit(1)).alias("customers"))


def erp_orphan_customers(wh: Warehouse) -> DataFrame:
    """Cleansed ERP customer numbers matching no CRM customer, with their row counts."""
    crm = wh.silver("silver_customers").select(sf.key("cst_key").alias("_k")).distinct()
    parts = []
    for source, table in (("demographics", "silver_demographics"), ("location", "silver_locations")):
        erp = wh.silver(table).select("cid", sf.key("cid").alias("_k"))
        orphans = erp.join(crm, "_k", "left_anti")
        parts.append(orphans.groupBy("cid").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(source).alias("source"), "cid", "rows"))
    return parts[0].unionByName(parts[1])


def sales_reconciliation(wh: Warehouse) -> DataFrame:
    """Line counts and revenue of bronze, silver and gold side by side, with fanned-out lines."""
    bronze = wh.bronze("crm_sales_details").agg(
        F.count(F.lit(1)).alias("bronze_lines"), F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("raw_revenue"))
    silver = wh.silver("silver_sales")
    # Fact rows per silver line = matching products x matching customers (unmatched counts 1).
    prd = wh.gold("dim_products").groupBy(sf.key("product_number").alias("_pk")) \
        .agg(F.count(F.lit(1)).alias("_pm"))
    cst = wh.gold("dim_customers").groupBy(F.col("customer_id").alias("_cid")) \
        .agg(F.count(F.lit(1)).alias("_cm"))
    lines = silver.join(prd, sf.key("sls_prd_key") == F.col("_pk"), "left") \
        .join(cst, F.col("sls_cust_id") == F.col("_cid"), "left")
    fan = F.coalesce("_pm", F.lit(1)) * F.coalesce("_cm", F.lit(1))
    silver_agg = lines.agg(F.count(F.lit(1)).alias("silver_lines"),
                           F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("silver_revenue"),
                           F.count_if(fan > 1).alias("fanned_out_lines"))
    fact = wh.gold("fact_sales").agg(F.count(F.lit(1)).alias("fact_rows"),
                                     F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("fact_revenue"))
    # Three one-row aggregates, stacked as (metric, value) and folded into one row.
    metrics = [agg.select(F.explode(F.create_map(*[c for name in agg.columns for c in (F.lit(name), F.col(name).cast("long"))]))
                          .alias("metric", "value")) for agg in (bronze, silver_agg, fact)]
    stacked = reduce(DataFrame.unionByName, metrics)
    names = ("bronze_lines", "silver_lines", "fact_rows", "raw_revenue", "silver_revenue",
             "fact_revenue", "fanned_out_lines")
    return stacked.agg(*[F.max(F.when(F.col("metric") == n, F.col("value"))).alias(n) for n in names])


def duplicate_sales_lines(wh: Warehouse) -> DataFrame:
    """Raw order lines identical in every column that occur more than once.

    Hardly any line repeats, so a task that combined a whole file's lines
    would hold nearly all of them; they are first dealt out in parts of about
    ``LINES_PER_PART``.  Dealing by row rather than by value keeps a large group of copies
    spread until its copies are combined.
    """
    b = wh.bronze("crm_sales_details", with_row_id=True)
    parts = max(1, math.ceil(b.count() / LINES_PER_PART))
    columns = [c for c in b.columns if c != "_row_id"]
    return b.repartition(parts, "_row_id").groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def sales_repair_log(wh: Warehouse) -> DataFrame:
    """Order lines whose sales amount or unit price the silver repair changed."""
    b = wh.bronze("crm_sales_details")
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    fixed = b.select("sls_ord_num", "sls_prd_key", q, F.col(s).alias("raw_sales"), F.col(p).alias("raw_price"),
                     sf.repair_sales_amount(s, q, p).alias("sales"), sf.repair_unit_price(s, q, p).alias("price"))
    changed = ~F.col("sales").eqNullSafe(F.col("raw_sales")) | ~F.col("price").eqNullSafe(F.col("raw_price"))
    return fixed.where(changed)


def superseded_customer_records(wh: Warehouse) -> DataFrame:
    """CRM customer records the silver cleansing drops, with the reason."""
    b = wh.bronze("crm_cust_info", with_row_id=True)
    cols = [c for c in b.columns if c != "_row_id"]
    null_ids = b.where(F.col("cst_id").isNull()).select(*cols, F.lit("null_id").alias("reason"))
    dropped = not_kept_rows(b.where(F.col("cst_id").isNotNull()), ["cst_id"], "cst_create_date")
    return null_ids.unionByName(dropped.select(*cols, F.lit("superseded").alias("reason")))


def gender_source_breakdown(wh: Warehouse) -> DataFrame:
    """Customers by where their gender came from: the CRM, the ERP fallback or neither."""
    rows = gold.customers_unkeyed(wh.silver("silver_customers"), wh.silver("silver_demographics"),
                                  wh.silver("silver_locations"))
    source = F.when(F.col("_crm_gender") != "n/a", "crm").when(F.col("_erp_matched"), "erp").otherwise("none")
    return rows.groupBy(source.alias("source"), "gender").agg(F.count(F.lit(1)).alias("customers"))
