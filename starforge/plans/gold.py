"""Silver -> gold: the star schema.

The dimensions number their rows with gap-free surrogate keys computed in
parallel (:func:`starforge.operators.assign_surrogate_key`); the fact swaps
natural keys for those surrogate keys with two left lookups.  Lookups keep
the source semantics on purpose: an unmatched row stays once with NULL keys,
and a key matching several dimension rows multiplies the fact row.

Join strategy: the category table is a fixed code list and is broadcast
after its size is checked.  The dimensions grow with the business: the
fact broadcasts them while they are small, after the same check, and otherwise
uses shuffled hash joins.  Adaptive execution splits their skewed partitions (a
customer or product holding a large share of the lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starforge import functions as sf
from starforge.operators import assign_surrogate_key, checked_broadcast, hashed_or_broadcast, left_lookup
from starforge.schemas import GOLD
from starforge.sources.bronze import row_identity

# The category code list is small and does not grow with sales; it is
# broadcast only after proving it has at most this many rows.
CATEGORY_BROADCAST_ROWS = 100_000
# Dimensions with more rows than this are dealt out with the order lines.
DIMENSION_BROADCAST_ROWS = 100_000


def enrich_demographics(customers: DataFrame, demographics: DataFrame, key_col: str = "_cust_key") -> DataFrame:
    """Add ERP birth date and gender (``bdate``, ``gen``) and whether a record matched."""
    return left_lookup(customers, demographics, F.col(key_col), sf.key("cid"), ["bdate", "gen"],
                       matched="_erp_matched")


def enrich_location(customers: DataFrame, locations: DataFrame, key_col: str = "_cust_key") -> DataFrame:
    """Add the ERP country (``cntry``); NULL when no location matched, ``n/a`` for a blank one."""
    return left_lookup(customers, locations, F.col(key_col), sf.key("cid"), ["cntry"])


def customers_unkeyed(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customers enriched with ERP birth date, fallback gender and country (no key yet).

    Both lookups use the same normalised key column, so the second join reuses
    the first one's partitioning instead of shuffling the customers again.
    """
    keyed = customers.withColumn("_cust_key", sf.key("cst_key"))
    joined = enrich_location(enrich_demographics(keyed, demographics), locations)
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        sf.prefer_source("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
        F.col("cst_gndr").alias("_crm_gender"),
        "_erp_matched")


def number_customers(unkeyed: DataFrame, rows_per_range: int = 2_000_000) -> DataFrame:
    """Add ``customer_key`` 1..N by customer id, then the other columns (``unkeyed`` is read from files)."""
    order = [c for c in GOLD["dim_customers"].fieldNames() if c != "customer_key"]
    return assign_surrogate_key(unkeyed.select(*order, row_identity().alias("_copy")), order, "customer_key",
                                rows_per_range=rows_per_range, tiebreak="_copy")


def enrich_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add category, subcategory and maintenance; the code list is broadcast after a size check."""
    cats = checked_broadcast(categories.select(sf.key("id").alias("_cat_key"), "cat", "subcat", "maintenance"),
                             CATEGORY_BROADCAST_ROWS)
    # A broadcast side is never skewed, so no hot-key salting is needed.
    return left_lookup(products, cats, sf.key("cat_id"), F.col("_cat_key"), ["cat", "subcat", "maintenance"],
                       salt_hot_keys=False)


def products_unkeyed(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category (no key yet)."""
    current = products.where(F.col("prd_end_dt").isNull())
    joined = enrich_category(current, categories)
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"))


def number_products(unkeyed: DataFrame, rows_per_range: int = 2_000_000) -> DataFrame:
    """Add ``product_key`` 1..N by start date, product number, then the rest (``unkeyed`` is read from files)."""
    rest = [c for c in GOLD["dim_products"].fieldNames()
            if c not in ("product_key", "start_date", "product_number")]
    keyed = assign_surrogate_key(unkeyed.withColumn("_copy", row_identity()), ["start_date", "product_number", *rest],
                                 "product_key", rows_per_range=rows_per_range, tiebreak="_copy")
    return keyed.select(*GOLD["dim_products"].fieldNames())


def lookup_product_key(sales: DataFrame, dim: DataFrame, columns=("product_key",)) -> DataFrame:
    """Add the current product version's surrogate key (and other ``columns``) by product number.

    Not an as-of join: the current version is used whatever the order date.
    Two current versions sharing a product number give two rows.
    """
    return left_lookup(sales, dim, sf.key("sls_prd_key"), sf.key("product_number"), list(columns))


def lookup_customer_key(sales: DataFrame, dim: DataFrame) -> DataFrame:
    """Add the customer surrogate key by customer id."""
    return left_lookup(sales, dim, F.col("sls_cust_id"), F.col("customer_id"), ["customer_key"])


def fact_sales(sales: DataFrame, dim_prd: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Order lines with surrogate keys in place of product and customer natural keys."""
    # Hashing a dimension's part in each task spares sorting all order lines, twice.
    products, customers = [hashed_or_broadcast(dim, DIMENSION_BROADCAST_ROWS) for dim in (dim_prd, dim_cust)]
    joined = lookup_customer_key(lookup_product_key(sales, products), customers)
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"))


def sales_with_category(sales: DataFrame, dim_prd: DataFrame) -> DataFrame:
    """Silver lines matched to current products exactly as the fact does, with category."""
    return lookup_product_key(sales, dim_prd, columns=("category",))


def revenue_by_category_year(sales: DataFrame, dim_prd: DataFrame) -> DataFrame:
    """Revenue and units per product category and order year (NULL groups kept).

    Lines are summed per product and year before the lookup, so only those sums are joined.
    """
    sums = sales.groupBy("sls_prd_key", F.year("sls_order_dt").alias("order_year")).agg(
        F.sum("sls_sales").alias("sls_sales"), F.sum("sls_quantity").alias("sls_quantity"))
    return sales_with_category(sums, dim_prd).groupBy("category", "order_year").agg(
        F.sum("sls_sales").cast("long").alias("revenue"),
        F.sum("sls_quantity").cast("long").alias("units"))
