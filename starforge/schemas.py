"""Table schemas of the three layers, in column order, with descriptions.

Bronze schemas are positional: a delivered CSV line binds its fields to
these columns in this order.  Every column is nullable; keys are checked by
the quality checks, not by constraints.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DateType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Source extract names (file name stem of a delivery) and their bronze tables.
EXTRACTS = {
    "cust_info": "crm_cust_info",
    "prd_info": "crm_prd_info",
    "sales_details": "crm_sales_details",
    "cust_az12": "erp_cust_az12",
    "loc_a101": "erp_loc_a101",
    "PX_CAT_G1V2": "erp_px_cat_g1v2",
}

BRONZE = {
    "crm_cust_info": _schema(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D)),
    "crm_prd_info": _schema(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", I),
        ("prd_line", S), ("prd_start_dt", TS), ("prd_end_dt", TS)),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L),
        ("sls_order_dt", I), ("sls_ship_dt", I), ("sls_due_dt", I),
        ("sls_sales", I), ("sls_quantity", I), ("sls_price", I)),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S)),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S)),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

# Longest text a bronze text column accepts (NVARCHAR(50) in the source system).
MAX_TEXT_LENGTH = 50

LOAD_TIME = ("dwh_create_date", TS)

SILVER = {
    "crm_cust_info": _schema(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D), LOAD_TIME),
    "crm_prd_info": _schema(
        ("prd_id", L), ("cat_id", S), ("prd_key", S), ("prd_nm", S), ("prd_cost", I),
        ("prd_line", S), ("prd_start_dt", D), ("prd_end_dt", D), LOAD_TIME),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L),
        ("sls_order_dt", D), ("sls_ship_dt", D), ("sls_due_dt", D),
        ("sls_sales", I), ("sls_quantity", I), ("sls_price", I), LOAD_TIME),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S), LOAD_TIME),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S), LOAD_TIME),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S), LOAD_TIME),
}

# Silver tables by the name the loads report them under.
SILVER_NAMES = {
    "silver_customers": "crm_cust_info",
    "silver_products": "crm_prd_info",
    "silver_sales": "crm_sales_details",
    "silver_demographics": "erp_cust_az12",
    "silver_locations": "erp_loc_a101",
    "silver_categories": "erp_px_cat_g1v2",
}

# Gold views: column, type and the description published with the view.
GOLD_COLUMNS = {
    "dim_customers": [
        ("customer_key", L, "Surrogate key, 1..N in customer id order"),
        ("customer_id", L, "CRM customer id"),
        ("customer_number", S, "CRM customer number, used to match ERP records"),
        ("first_name", S, "First name, trimmed"),
        ("last_name", S, "Last name, trimmed"),
        ("country", S, "Country from the ERP location extract; NULL without a match"),
        ("marital_status", S, "Single, Married or n/a"),
        ("gender", S, "Female, Male or n/a; CRM value, else the ERP value"),
        ("birthdate", D, "Birth date from the ERP demographics extract"),
        ("create_date", D, "When the CRM record was created"),
    ],
    "dim_products": [
        ("product_key", L, "Surrogate key, 1..N in start date and product number order"),
        ("product_id", L, "CRM product version id"),
        ("product_number", S, "Product number shared by all versions of a product"),
        ("product_name", S, "Product name"),
        ("category_id", S, "Category id derived from the product key"),
        ("category", S, "Category; NULL when the id is unknown to the ERP"),
        ("subcategory", S, "Subcategory"),
        ("maintenance", S, "Whether the product needs maintenance"),
        ("cost", I, "Unit cost in whole currency units; missing costs are 0"),
        ("product_line", S, "Mountain, Road, Other Sales, Touring or n/a"),
        ("start_date", D, "Start of the current product version"),
    ],
    "fact_sales": [
        ("order_number", S, "Sales order number"),
        ("product_key", L, "Product surrogate key; NULL when the product is unknown"),
        ("customer_key", L, "Customer surrogate key; NULL when the customer is unknown"),
        ("order_date", D, "Order date; NULL when the source date was invalid"),
        ("shipping_date", D, "Shipping date"),
        ("due_date", D, "Due date"),
        ("sales_amount", I, "Line amount in whole currency units, repaired"),
        ("quantity", I, "Units"),
        ("price", I, "Unit price in whole currency units, repaired"),
    ],
}

GOLD = {name: _schema(*[(c, t) for c, t, _ in cols]) for name, cols in GOLD_COLUMNS.items()}
