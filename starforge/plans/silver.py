"""Bronze -> silver cleansing, one function per table.

Each function takes the bronze DataFrame and the run's ``as_of`` timestamp
and returns the silver DataFrame with ``dwh_create_date`` stamped.  Only
customers (top-1 per id) and products (validity windows) shuffle; the others
are single projections.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from starforge import functions as sf
from starforge.operators import close_validity, drop_null_keys, latest_per_key, stamp_load_time


def customers(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One current record per customer id with names trimmed and codes decoded.

    NULL ids are dropped; per id the newest ``cst_create_date`` wins (NULL
    lowest), remaining ties go to the row sorting first by the other columns.
    """
    chosen = latest_per_key(drop_null_keys(bronze, ["cst_id"]), ["cst_id"], "cst_create_date")
    out = chosen.select(
        "cst_id", "cst_key",
        sf.trim_spaces("cst_firstname").alias("cst_firstname"),
        sf.trim_spaces("cst_lastname").alias("cst_lastname"),
        sf.decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        sf.decode_gender_code("cst_gndr").alias("cst_gndr"),
        "cst_create_date")
    return stamp_load_time(out, as_of)


def products(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every product version with category id, product number, decoded line and rebuilt validity.

    The end date is rebuilt from the start dates of versions sharing the full
    product key (compared as a key), ordered by start, then version id, then
    the other columns; the source end date is ignored.
    """
    order = ["prd_start_dt", "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]
    tiebreak = "_row_id" if "_row_id" in bronze.columns else None
    closed = close_validity(bronze, [sf.key("prd_key")], order, "prd_start_dt", "_end", tiebreak=tiebreak)
    out = closed.select(
        "prd_id",
        sf.derive_category_id("prd_key").alias("cat_id"),
        sf.derive_product_number("prd_key").alias("prd_key"),
        "prd_nm",
        sf.default_missing_cost("prd_cost").alias("prd_cost"),
        sf.decode_product_line("prd_line").alias("prd_line"),
        sf.timestamp_to_date("prd_start_dt").alias("prd_start_dt"),
        F.col("_end").alias("prd_end_dt"))
    return stamp_load_time(out, as_of)


def sales(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every order line with parsed dates and repaired measures (one projection, no shuffle)."""
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    out = bronze.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        sf.parse_int_date("sls_order_dt").alias("sls_order_dt"),
        sf.parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        sf.parse_int_date("sls_due_dt").alias("sls_due_dt"),
        sf.repair_sales_amount(s, q, p).alias("sls_sales"),
        F.col(q),
        sf.repair_unit_price(s, q, p).alias("sls_price"))
    return stamp_load_time(out, as_of)


def demographics(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """ERP demographics aligned with CRM customer numbers; future birth dates blanked."""
    out = bronze.select(
        sf.strip_prefix("cid", "NAS").alias("cid"),
        sf.null_future_date("bdate", as_of).alias("bdate"),
        sf.normalize_gender_text("gen").alias("gen"))
    return stamp_load_time(out, as_of)


def locations(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """ERP locations with hyphen-free customer numbers and country names."""
    out = bronze.select(sf.strip_chars("cid", "-").alias("cid"),
                        sf.normalize_country("cntry").alias("cntry"))
    return stamp_load_time(out, as_of)


def categories(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """ERP categories copied unchanged."""
    return stamp_load_time(bronze.select("id", "cat", "subcat", "maintenance"), as_of)


# Silver table name -> (bronze table, cleansing function).
BUILDERS = {
    "silver_customers": ("crm_cust_info", customers),
    "silver_products": ("crm_prd_info", products),
    "silver_sales": ("crm_sales_details", sales),
    "silver_demographics": ("erp_cust_az12", demographics),
    "silver_locations": ("erp_loc_a101", locations),
    "silver_categories": ("erp_px_cat_g1v2", categories),
}
