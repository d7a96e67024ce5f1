"""Reference SQL stating what warehouse queries return (DuckDB dialect).

The bronze tables are expected as views named like the tables
(``crm_sales_details``, ...).  Each query is composed from the layer
definitions below, so the silver and gold rules are stated once.  The tests
run these statements on DuckDB and compare the results with the Spark jobs;
the load time is fixed at 2025-01-01 00:00:00.

NULL ordering is spelled out everywhere because DuckDB sorts NULL last by
default while the warehouse sorts it first.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2025-01-01 00:00:00'"
AS_OF_DATE = "DATE '2025-01-01'"


def _code(c: str) -> str:
    return f"upper(trim({c}, ' '))"


def _key(c: str) -> str:
    return f"upper(rtrim({c}, ' '))"


def _int_date(c: str) -> str:
    return (f"CASE WHEN {c} <> 0 AND length(CAST({c} AS VARCHAR)) = 8 "
            f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")


_EXPECTED = "sls_quantity * abs(sls_price)"
_REPAIRED_SALES = (f"CASE WHEN sls_sales IS NULL OR sls_sales < 0 OR ({_EXPECTED} IS NOT NULL AND "
                   f"sls_sales <> {_EXPECTED}) THEN {_EXPECTED} ELSE sls_sales END")
_REPAIRED_PRICE = ("CASE WHEN sls_price IS NULL OR sls_price < 0 "
                   "THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END")

# name -> (definition, dependencies)
LAYERS: dict[str, tuple[str, tuple[str, ...]]] = {
    "silver_customers": (f"""
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
  CASE {_code('cst_marital_status')} WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
  CASE {_code('cst_gndr')} WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
  cst_create_date, {AS_OF} AS dwh_create_date
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
        cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
        cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
      FROM crm_cust_info WHERE cst_id IS NOT NULL) t
WHERE rn = 1""", ()),
    "silver_products": (f"""
SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id, substring(prd_key, 7) AS prd_key, prd_nm,
  coalesce(prd_cost, 0) AS prd_cost,
  CASE {_code('prd_line')} WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
       WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
  CAST(prd_start_dt AS DATE) AS prd_start_dt,
  CAST(lead(prd_start_dt) OVER (PARTITION BY {_key('prd_key')} ORDER BY prd_start_dt ASC NULLS FIRST,
       prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST, prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST,
       prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST) AS DATE) - 1 AS prd_end_dt,
  {AS_OF} AS dwh_create_date
FROM crm_prd_info""", ()),
    "silver_sales": (f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
  {_int_date('sls_order_dt')} AS sls_order_dt, {_int_date('sls_ship_dt')} AS sls_ship_dt,
  {_int_date('sls_due_dt')} AS sls_due_dt,
  {_REPAIRED_SALES} AS sls_sales, sls_quantity, {_REPAIRED_PRICE} AS sls_price,
  {AS_OF} AS dwh_create_date
FROM crm_sales_details""", ()),
    "silver_demographics": (f"""
SELECT CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS cid,
  CASE WHEN bdate <= {AS_OF_DATE} THEN bdate END AS bdate,
  CASE WHEN {_code('gen')} IN ('F', 'FEMALE') THEN 'Female' WHEN {_code('gen')} IN ('M', 'MALE') THEN 'Male'
       ELSE 'n/a' END AS gen,
  {AS_OF} AS dwh_create_date
FROM erp_cust_az12""", ()),
    "silver_locations": (f"""
SELECT replace(cid, '-', '') AS cid,
  CASE WHEN coalesce({_code('cntry')}, '') = '' THEN 'n/a' WHEN {_code('cntry')} = 'DE' THEN 'Germany'
       WHEN {_code('cntry')} IN ('US', 'USA') THEN 'United States' ELSE trim(cntry, ' ') END AS cntry,
  {AS_OF} AS dwh_create_date
FROM erp_loc_a101""", ()),
    "silver_categories": (f"""
SELECT id, cat, subcat, maintenance, {AS_OF} AS dwh_create_date FROM erp_px_cat_g1v2""", ()),
    "customers_enriched": (f"""
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
  c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
  coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender, d.bdate AS birthdate,
  c.cst_create_date AS create_date, c.cst_gndr AS crm_gender, d.cid IS NOT NULL AS erp_matched
FROM silver_customers c
LEFT JOIN silver_demographics d ON {_key('c.cst_key')} = {_key('d.cid')}
LEFT JOIN silver_locations l ON {_key('c.cst_key')} = {_key('l.cid')}""",
                           ("silver_customers", "silver_demographics", "silver_locations")),
    "dim_customers": ("""
SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
         first_name NULLS FIRST, last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST,
         gender NULLS FIRST, birthdate NULLS FIRST, create_date NULLS FIRST) AS BIGINT) AS customer_key,
  customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate, create_date
FROM customers_enriched""", ("customers_enriched",)),
    "dim_products": (f"""
SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
         product_id NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
         subcategory NULLS FIRST, maintenance NULLS FIRST, cost NULLS FIRST, product_line NULLS FIRST)
       AS BIGINT) AS product_key,
  product_id, product_number, product_name, category_id, category, subcategory, maintenance, cost,
  product_line, start_date
FROM (SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
        p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
        p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
      FROM silver_products p LEFT JOIN silver_categories c ON {_key('p.cat_id')} = {_key('c.id')}
      WHERE p.prd_end_dt IS NULL) t""", ("silver_products", "silver_categories")),
    "fact_sales": (f"""
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
  s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
  s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_sales s
LEFT JOIN dim_products p ON {_key('s.sls_prd_key')} = {_key('p.product_number')}
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id""", ("silver_sales", "dim_products", "dim_customers")),
    "order_summary": ("""
SELECT sls_ord_num, count(*) AS lines, CAST(sum(sls_quantity) AS BIGINT) AS units,
  CAST(sum(sls_sales) AS BIGINT) AS revenue, min(sls_order_dt) AS order_date, max(sls_ship_dt) AS last_ship_date,
  CAST(max(sls_ship_dt) - min(sls_order_dt) AS INTEGER) AS days_to_ship
FROM silver_sales GROUP BY sls_ord_num""", ("silver_sales",)),
    "revenue_by_category_year": (f"""
SELECT p.category, CAST(year(s.sls_order_dt) AS INTEGER) AS order_year,
  CAST(sum(s.sls_sales) AS BIGINT) AS revenue, CAST(sum(s.sls_quantity) AS BIGINT) AS units
FROM silver_sales s LEFT JOIN dim_products p ON {_key('s.sls_prd_key')} = {_key('p.product_number')}
GROUP BY 1, 2""", ("silver_sales", "dim_products")),
    "customer_rfm": (f"""
SELECT customer_key, max(order_date) AS last_order_date,
  CAST({AS_OF_DATE} - max(order_date) AS INTEGER) AS recency_days,
  count(DISTINCT order_number) AS frequency, CAST(sum(sales_amount) AS BIGINT) AS monetary
FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key""",
                     ("fact_sales",)),
    "customer_months": ("""
SELECT customer_key, month, min(month) OVER (PARTITION BY customer_key) AS first_month
FROM (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
      FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL) t""", ("fact_sales",)),
}


def compose(final: str, needs: tuple[str, ...]) -> str:
    """``WITH`` every layer ``final`` needs (dependencies first), then ``final``."""
    ordered: list[str] = []

    def visit(name: str) -> None:
        if name in ordered:
            return
        for dep in LAYERS[name][1]:
            visit(dep)
        ordered.append(name)

    for name in needs:
        visit(name)
    ctes = ",\n".join(f"{name} AS ({LAYERS[name][0]}\n)" for name in ordered)
    return f"WITH {ctes}\n{final.strip()}"


def _layer(name: str) -> str:
    return compose(f"SELECT * FROM {name}", (name,))


_FACT = ("fact_sales",)
_STAR = ("fact_sales", "dim_customers", "dim_products")

REFERENCE_SQL: dict[str, str] = {
    name: _layer(name) for name in (
        "silver_customers", "silver_products", "silver_sales", "silver_demographics",
        "silver_locations", "silver_categories", "dim_customers", "dim_products", "fact_sales",
        "order_summary", "revenue_by_category_year", "customer_rfm")
}

REFERENCE_SQL.update({
    # -- checks -------------------------------------------------------------------
    "check_customer_id": "SELECT cst_id, count(*) AS record_count FROM crm_cust_info GROUP BY cst_id "
                         "HAVING count(*) > 1 OR cst_id IS NULL",
    "check_product_id": "SELECT prd_id, count(*) AS record_count FROM crm_prd_info GROUP BY prd_id "
                        "HAVING count(*) > 1 OR prd_id IS NULL",
    "check_name_whitespace": """
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value
FROM crm_cust_info WHERE cst_firstname <> trim(cst_firstname, ' ')
UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname FROM crm_cust_info
WHERE cst_lastname <> trim(cst_lastname, ' ')
UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info WHERE prd_nm <> trim(prd_nm, ' ')""",
    "check_product_cost": compose("SELECT prd_id, prd_key, prd_cost FROM silver_products "
                                  "WHERE prd_cost IS NULL OR prd_cost < 0", ("silver_products",)),
    "check_validity_order": compose("SELECT prd_id, cat_id, prd_key, prd_start_dt, prd_end_dt FROM silver_products "
                                    "WHERE prd_end_dt < prd_start_dt", ("silver_products",)),
    "check_int_dates": """
SELECT 'sls_order_dt' AS column_name, nullif(sls_order_dt, 0) AS value FROM crm_sales_details
WHERE sls_order_dt <= 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8
UNION ALL SELECT 'sls_due_dt', nullif(sls_due_dt, 0) FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8""",
    "check_date_sequence": compose("""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt FROM silver_sales
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt""", ("silver_sales",)),
    "check_sales_consistency": compose("""
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0
   OR sls_price <= 0 OR sls_sales <> sls_quantity * sls_price
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST""", ("silver_sales",)),
    "check_future_birthdates": f"SELECT cid, bdate FROM erp_cust_az12 WHERE bdate > {AS_OF_DATE}",
    "check_surrogate_unique": compose("""
SELECT 'dim_customers' AS table_name, customer_key AS surrogate_key, count(*) AS duplicate_count
FROM dim_customers GROUP BY customer_key HAVING count(*) > 1
UNION ALL SELECT 'dim_products', product_key, count(*) FROM dim_products GROUP BY product_key
HAVING count(*) > 1""", ("dim_customers", "dim_products")),
    "check_fact_orphans": compose("""
SELECT f.*, CASE WHEN c.customer_key IS NULL AND p.product_key IS NULL THEN 'both'
                 WHEN c.customer_key IS NULL THEN 'customer' ELSE 'product' END AS missing
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE c.customer_key IS NULL OR p.product_key IS NULL""", _STAR),
    "check_lookup_fanout": compose(f"""
SELECT 'dim_customers' AS table_name, CAST(d.customer_id AS VARCHAR) AS natural_key,
  count(*) AS dimension_rows,
  CAST(coalesce(sum((SELECT count(*) FROM fact_sales f WHERE f.customer_key = d.customer_key)), 0) AS BIGINT)
    AS fact_rows
FROM dim_customers d GROUP BY d.customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', {_key('d.product_number')}, count(*),
  CAST(coalesce(sum((SELECT count(*) FROM fact_sales f WHERE f.product_key = d.product_key)), 0) AS BIGINT)
FROM dim_products d GROUP BY {_key('d.product_number')} HAVING count(*) > 1""", _STAR),
    "check_missing_categories": compose(f"""
SELECT category_id, count(*) AS products FROM dim_products d
WHERE NOT EXISTS (SELECT 1 FROM silver_categories c WHERE {_key('c.id')} = {_key('d.category_id')})
GROUP BY category_id""", ("dim_products", "silver_categories")),
    # -- order reports ------------------------------------------------------------
    "shipping_lead_times": compose("""
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, count(*) AS lines,
  CAST(avg(sls_ship_dt - sls_order_dt) AS DOUBLE) AS avg_ship_days,
  count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late_lines,
  CAST(count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS DOUBLE)
    / nullif(count(*) FILTER (WHERE sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL), 0) AS late_share
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1""", ("silver_sales",)),
    "late_shipments": compose("""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
  CAST(sls_ship_dt - sls_due_dt AS INTEGER) AS days_late
FROM silver_sales WHERE sls_ship_dt > sls_due_dt""", ("silver_sales",)),
    "order_value_distribution": compose("""
SELECT CASE WHEN revenue IS NULL THEN 'unknown' WHEN revenue < 0 THEN 'negative' WHEN revenue <= 49 THEN '0-49'
  WHEN revenue <= 99 THEN '50-99' WHEN revenue <= 249 THEN '100-249' WHEN revenue <= 499 THEN '250-499'
  WHEN revenue <= 999 THEN '500-999' WHEN revenue <= 2499 THEN '1000-2499' WHEN revenue <= 4999 THEN '2500-4999'
  ELSE '5000+' END AS band, count(*) AS orders, CAST(sum(revenue) AS BIGINT) AS revenue
FROM order_summary GROUP BY 1""", ("order_summary",)),
    # -- customer reports ---------------------------------------------------------
    "customer_behavior": compose("""
SELECT d.customer_key, d.customer_number, count(DISTINCT f.order_number) AS orders,
  CAST(sum(f.sales_amount) AS BIGINT) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS units,
  min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM dim_customers d LEFT JOIN fact_sales f ON f.customer_key = d.customer_key
GROUP BY d.customer_key, d.customer_number""", _STAR),
    "top_customers": compose("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_key) AS INTEGER) AS rank, customer_key,
  customer_number, revenue, orders
FROM (SELECT f.customer_key, d.customer_number, CAST(sum(f.sales_amount) AS BIGINT) AS revenue,
        count(DISTINCT f.order_number) AS orders
      FROM fact_sales f JOIN dim_customers d ON d.customer_key = f.customer_key
      GROUP BY f.customer_key, d.customer_number HAVING sum(f.sales_amount) IS NOT NULL) t
QUALIFY rank <= 100""", _STAR),
    "customer_segments": compose("""
SELECT CASE WHEN recency_days <= 90 THEN '0-90' WHEN recency_days <= 365 THEN '91-365'
            WHEN recency_days <= 730 THEN '366-730' ELSE '731+' END AS recency_band,
  CASE WHEN frequency = 1 THEN '1' WHEN frequency <= 3 THEN '2-3' WHEN frequency <= 9 THEN '4-9'
       ELSE '10+' END AS frequency_band,
  count(*) AS customers, CAST(sum(monetary) AS BIGINT) AS revenue
FROM customer_rfm GROUP BY 1, 2""", ("customer_rfm",)),
    "cohort_retention": compose("""
SELECT a.cohort_month, a.months_since, a.active_customers, s.cohort_size,
  CAST(a.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM (SELECT first_month AS cohort_month,
        CAST(date_diff('month', first_month, month) AS INTEGER) AS months_since, count(*) AS active_customers
      FROM customer_months GROUP BY 1, 2) a
JOIN (SELECT first_month AS cohort_month, count(*) AS cohort_size FROM customer_months
      WHERE month = first_month GROUP BY 1) s USING (cohort_month)""", ("customer_months",)),
    "new_vs_returning_customers": compose("""
SELECT month, count(*) FILTER (WHERE is_new) AS new_customers,
  count(*) FILTER (WHERE NOT is_new) AS returning_customers,
  CAST(sum(revenue) FILTER (WHERE is_new) AS BIGINT) AS new_revenue,
  CAST(sum(revenue) FILTER (WHERE NOT is_new) AS BIGINT) AS returning_revenue
FROM (SELECT customer_key, month, revenue, month = min(month) OVER (PARTITION BY customer_key) AS is_new
      FROM (SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month,
              sum(sales_amount) AS revenue
            FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2) t) u
GROUP BY month""", _FACT),
    "customer_revenue_concentration": compose("""
SELECT count(*) AS customers, CAST(ceil(count(*) * 0.2) AS BIGINT) AS top_customers,
  CAST(coalesce(sum(revenue), 0) AS BIGINT) AS total_revenue,
  CAST(coalesce(sum(revenue) FILTER (WHERE rn <= ceil(n * 0.2)), 0) AS BIGINT) AS top_revenue,
  CAST(sum(revenue) FILTER (WHERE rn <= ceil(n * 0.2)) AS DOUBLE) / nullif(sum(revenue), 0) AS top_share
FROM (SELECT revenue, row_number() OVER (ORDER BY revenue DESC, customer_key) AS rn, count(*) OVER () AS n
      FROM (SELECT customer_key, sum(sales_amount) AS revenue FROM fact_sales
            WHERE customer_key IS NOT NULL GROUP BY 1 HAVING sum(sales_amount) IS NOT NULL) t) u""", _FACT),
    "customer_demographic_revenue": compose(f"""
SELECT gender, marital_status,
  CASE WHEN birthdate IS NULL THEN 'unknown' WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34'
       WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band,
  count(DISTINCT customer_key) AS customers, count(DISTINCT order_number) AS orders,
  CAST(sum(sales_amount) AS BIGINT) AS revenue
FROM (SELECT f.customer_key, f.order_number, f.sales_amount, d.gender, d.marital_status, d.birthdate,
        year({AS_OF_DATE}) - year(d.birthdate)
          - CASE WHEN month({AS_OF_DATE}) < month(d.birthdate)
                   OR (month({AS_OF_DATE}) = month(d.birthdate) AND day({AS_OF_DATE}) < day(d.birthdate))
                 THEN 1 ELSE 0 END AS age
      FROM fact_sales f LEFT JOIN dim_customers d ON d.customer_key = f.customer_key
      WHERE f.customer_key IS NOT NULL) t
GROUP BY 1, 2, 3""", _STAR),
    "inactive_customers": compose(f"""
SELECT d.customer_key, d.customer_number, max(f.order_date) AS last_order_date,
  CAST({AS_OF_DATE} - max(f.order_date) AS INTEGER) AS days_inactive
FROM dim_customers d LEFT JOIN fact_sales f ON f.customer_key = d.customer_key
GROUP BY d.customer_key, d.customer_number
HAVING max(f.order_date) IS NULL OR {AS_OF_DATE} - max(f.order_date) > 365""", _STAR),
    "repurchase_intervals": compose("""
SELECT customer_key, count(*) AS order_dates,
  CAST(max(order_date) - min(order_date) AS DOUBLE) / (count(*) - 1) AS avg_gap_days,
  CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (SELECT customer_key, order_date,
        order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap
      FROM (SELECT DISTINCT customer_key, order_date FROM fact_sales
            WHERE customer_key IS NOT NULL AND order_date IS NOT NULL) t) u
GROUP BY customer_key HAVING count(*) >= 2""", _FACT),
    # -- product reports ----------------------------------------------------------
    "product_performance": compose("""
SELECT product_key, product_number, category, revenue, units, buyers,
  CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS category_rank
FROM (SELECT d.product_key, d.product_number, d.category, CAST(sum(f.sales_amount) AS BIGINT) AS revenue,
        CAST(sum(f.quantity) AS BIGINT) AS units, count(DISTINCT f.customer_key) AS buyers
      FROM dim_products d LEFT JOIN fact_sales f ON f.product_key = d.product_key
      GROUP BY d.product_key, d.product_number, d.category) t""", _STAR),
    "top_products_per_category": compose("""
SELECT category, CAST(rank AS INTEGER) AS rank, product_key, product_number, revenue
FROM (SELECT d.category, d.product_key, d.product_number, CAST(sum(f.sales_amount) AS BIGINT) AS revenue,
        row_number() OVER (PARTITION BY d.category ORDER BY sum(f.sales_amount) DESC, d.product_key) AS rank
      FROM fact_sales f JOIN dim_products d ON d.product_key = f.product_key
      GROUP BY d.category, d.product_key, d.product_number HAVING sum(f.sales_amount) IS NOT NULL) t
WHERE rank <= 5""", _STAR),
    "product_lifecycle": compose("""
SELECT d.product_key, d.product_number, count(f.product_key) AS lines, min(f.order_date) AS first_sale_date,
  max(f.order_date) AS last_sale_date, CAST(max(f.order_date) - min(f.order_date) + 1 AS INTEGER) AS days_on_sale,
  count(DISTINCT date_trunc('month', f.order_date)) AS active_months
FROM dim_products d LEFT JOIN fact_sales f ON f.product_key = d.product_key
GROUP BY d.product_key, d.product_number""", _STAR),
    "category_growth_yoy": compose("""
SELECT c.category, c.order_year, c.revenue, p.revenue AS prev_revenue,
  CAST(c.revenue - p.revenue AS DOUBLE) / nullif(p.revenue, 0) AS growth
FROM (SELECT * FROM revenue_by_category_year WHERE order_year IS NOT NULL) c
LEFT JOIN revenue_by_category_year p
  ON p.category IS NOT DISTINCT FROM c.category AND p.order_year = c.order_year - 1""",
                                   ("revenue_by_category_year",)),
    "product_line_mix": compose("""
SELECT product_line, order_year, revenue, units,
  CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER (PARTITION BY order_year), 0) AS share
FROM (SELECT p.product_line, CAST(year(f.order_date) AS INTEGER) AS order_year,
        CAST(sum(f.sales_amount) AS BIGINT) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS units
      FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY 1, 2) t""", _STAR),
    # -- trends -------------------------------------------------------------------
    "sales_trends": compose("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(sales_amount) AS BIGINT) AS revenue,
  CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_number) AS orders
FROM fact_sales GROUP BY 1""", _FACT),
    "sales_trend_running": compose("""
SELECT month, revenue,
  CAST(sum(revenue) OVER (PARTITION BY year(month) ORDER BY month) AS BIGINT) AS ytd_revenue,
  (revenue + coalesce(lag(revenue, 1) OVER (ORDER BY month), 0)
           + coalesce(lag(revenue, 2) OVER (ORDER BY month), 0)) / 3.0 AS moving_avg_3
FROM (SELECT CAST(m.month AS DATE) AS month, CAST(coalesce(r.revenue, 0) AS BIGINT) AS revenue
      FROM (SELECT unnest(generate_series(min(date_trunc('month', order_date)),
                                          max(date_trunc('month', order_date)), INTERVAL 1 MONTH)) AS month
            FROM fact_sales WHERE order_date IS NOT NULL) m
      LEFT JOIN (SELECT date_trunc('month', order_date) AS month, coalesce(sum(sales_amount), 0) AS revenue
                 FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1) r ON r.month = m.month) t""", _FACT),
    "sales_by_country_month": compose("""
SELECT d.country, CAST(date_trunc('month', f.order_date) AS DATE) AS month,
  CAST(sum(f.sales_amount) AS BIGINT) AS revenue, count(DISTINCT f.order_number) AS orders,
  count(DISTINCT f.customer_key) AS customers
FROM fact_sales f LEFT JOIN dim_customers d ON d.customer_key = f.customer_key GROUP BY 1, 2""", _STAR),
    "category_by_country": compose("""
SELECT c.country, p.category, CAST(sum(f.sales_amount) AS BIGINT) AS revenue,
  CAST(sum(f.quantity) AS BIGINT) AS units, count(DISTINCT f.customer_key) AS customers
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY 1, 2""", _STAR),
    "sales_wide": compose("""
SELECT f.order_number, f.order_date, f.sales_amount, f.quantity, f.price, c.customer_number, c.country, c.gender,
  p.product_number, p.product_name, p.category, p.subcategory, p.product_line
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_products p ON p.product_key = f.product_key""", _STAR),
    "partition_fact_by_year": compose("""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS rows, CAST(sum(sales_amount) AS BIGINT) AS revenue
FROM fact_sales GROUP BY 1""", _FACT),
    # -- audits -------------------------------------------------------------------
    "duplicate_sales_lines": """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
  sls_price, count(*) AS copies
FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1""",
    "sales_repair_log": f"""
SELECT * FROM (SELECT sls_ord_num, sls_prd_key, sls_quantity, sls_sales AS raw_sales, sls_price AS raw_price,
  {_REPAIRED_SALES} AS sales, {_REPAIRED_PRICE} AS price FROM crm_sales_details) t
WHERE sales IS DISTINCT FROM raw_sales OR price IS DISTINCT FROM raw_price""",
    "customer_source_coverage": compose(f"""
SELECT EXISTS (SELECT 1 FROM silver_demographics d WHERE {_key('d.cid')} = {_key('c.cst_key')}) AS has_demographics,
  EXISTS (SELECT 1 FROM silver_locations l WHERE {_key('l.cid')} = {_key('c.cst_key')}) AS has_location,
  count(*) AS customers
FROM silver_customers c GROUP BY 1, 2""", ("silver_customers", "silver_demographics", "silver_locations")),
    "erp_orphan_customers": compose(f"""
SELECT 'demographics' AS source, cid, count(*) AS rows FROM silver_demographics d
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE {_key('c.cst_key')} = {_key('d.cid')}) GROUP BY cid
UNION ALL
SELECT 'location', cid, count(*) FROM silver_locations l
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE {_key('c.cst_key')} = {_key('l.cid')}) GROUP BY cid""",
                                    ("silver_customers", "silver_demographics", "silver_locations")),
    "gender_source_breakdown": compose("""
SELECT CASE WHEN crm_gender <> 'n/a' THEN 'crm' WHEN erp_matched THEN 'erp' ELSE 'none' END AS source, gender,
  count(*) AS customers
FROM customers_enriched GROUP BY 1, 2""", ("customers_enriched",)),
    "sales_reconciliation": compose(f"""
SELECT (SELECT count(*) FROM crm_sales_details) AS bronze_lines,
  (SELECT count(*) FROM silver_sales) AS silver_lines,
  (SELECT count(*) FROM fact_sales) AS fact_rows,
  (SELECT CAST(coalesce(sum(sls_sales), 0) AS BIGINT) FROM crm_sales_details) AS raw_revenue,
  (SELECT CAST(coalesce(sum(sls_sales), 0) AS BIGINT) FROM silver_sales) AS silver_revenue,
  (SELECT CAST(coalesce(sum(sales_amount), 0) AS BIGINT) FROM fact_sales) AS fact_revenue,
  (SELECT count(*) FROM silver_sales s
   WHERE (SELECT count(*) FROM dim_products p WHERE {_key('p.product_number')} = {_key('s.sls_prd_key')}) > 1
      OR (SELECT count(*) FROM dim_customers c WHERE c.customer_id = s.sls_cust_id) > 1)
    AS fanned_out_lines""", _STAR),
})


# -- raw CSV delivery ---------------------------------------------------------------

# Extract name -> bronze columns and DuckDB types, in file order.
_EXTRACT_COLUMNS = {
    "cust_info": [("cst_id", "BIGINT"), ("cst_key", "VARCHAR"), ("cst_firstname", "VARCHAR"),
                  ("cst_lastname", "VARCHAR"), ("cst_marital_status", "VARCHAR"), ("cst_gndr", "VARCHAR"),
                  ("cst_create_date", "DATE")],
    "prd_info": [("prd_id", "BIGINT"), ("prd_key", "VARCHAR"), ("prd_nm", "VARCHAR"), ("prd_cost", "INTEGER"),
                 ("prd_line", "VARCHAR"), ("prd_start_dt", "TIMESTAMP"), ("prd_end_dt", "TIMESTAMP")],
    "sales_details": [("sls_ord_num", "VARCHAR"), ("sls_prd_key", "VARCHAR"), ("sls_cust_id", "BIGINT"),
                      ("sls_order_dt", "INTEGER"), ("sls_ship_dt", "INTEGER"), ("sls_due_dt", "INTEGER"),
                      ("sls_sales", "INTEGER"), ("sls_quantity", "INTEGER"), ("sls_price", "INTEGER")],
    "cust_az12": [("cid", "VARCHAR"), ("bdate", "DATE"), ("gen", "VARCHAR")],
    "loc_a101": [("cid", "VARCHAR"), ("cntry", "VARCHAR")],
    "PX_CAT_G1V2": [("id", "VARCHAR"), ("cat", "VARCHAR"), ("subcat", "VARCHAR"), ("maintenance", "VARCHAR")],
}

_FAILURE = {
    "BIGINT": ("not a number", "NOT regexp_full_match({x}, '-?[0-9]+') OR TRY_CAST({x} AS BIGINT) IS NULL"),
    "INTEGER": ("not a number", "NOT regexp_full_match({x}, '-?[0-9]+') OR TRY_CAST({x} AS INTEGER) IS NULL"),
    "DATE": ("not a date", "NOT regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                           "OR TRY_CAST({x} AS DATE) IS NULL"),
    "TIMESTAMP": ("not a timestamp",
                  "NOT regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
                  "(\\.[0-9]{{1,9}})?') OR TRY_CAST({x} AS TIMESTAMP) IS NULL"),
    "VARCHAR": ("text too long", "length({x}) > 50"),
}


def _parsed(extract: str) -> str:
    """One row per data line of the extract with typed columns and the reject reason."""
    cols = _EXTRACT_COLUMNS[extract]
    n = len(cols)
    reasons = [f"CASE WHEN len(p) <> {n} THEN 'field count: expected {n}, found ' || len(p) END"]
    values = []
    for i, (name, typ) in enumerate(cols, start=1):
        x = f"p[{i}]"
        label, test = _FAILURE[typ]
        reasons.append(f"CASE WHEN len(p) = {n} AND {x} <> '' AND ({test.format(x=x)}) "
                       f"THEN '{label} in field {i} ({name})' END")
        values.append(f"CASE WHEN len(p) = {n} AND {x} <> '' AND NOT ({test.format(x=x)}) "
                      f"THEN CAST({x} AS {typ}) END AS {name}")
    return f"""
SELECT file_name, line_no, line, {', '.join(values)}, coalesce({', '.join(reasons)}) AS reason
FROM (SELECT file_name, line_no, line, string_split(text, ',') AS p
      FROM (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM landing_lines
            WHERE regexp_full_match(file_name, '{extract}_[0-9]{{3}}\\.csv') AND line_no > 1) t
      WHERE text <> '') u"""


for _extract, _name in (("cust_info", "csv_ingest_customers"), ("prd_info", "csv_ingest_products"),
                        ("sales_details", "csv_ingest_sales"), ("cust_az12", "csv_ingest_demographics"),
                        ("loc_a101", "csv_ingest_locations"), ("PX_CAT_G1V2", "csv_ingest_categories")):
    _cols = ", ".join(c for c, _ in _EXTRACT_COLUMNS[_extract])
    REFERENCE_SQL[_name] = f"SELECT {_cols} FROM ({_parsed(_extract)}) v WHERE reason IS NULL"

REFERENCE_SQL["csv_rejects"] = "\nUNION ALL\n".join(
    f"SELECT file_name, line_no, line, reason FROM ({_parsed(e)}) v WHERE reason IS NOT NULL"
    for e in _EXTRACT_COLUMNS)

REFERENCE_SQL["load_bronze"] = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{e}' AS extract, count(*) FILTER (WHERE reason IS NULL) AS rows, "
    f"count(*) FILTER (WHERE reason IS NOT NULL) AS rejected, "
    f"CASE WHEN count(*) FILTER (WHERE reason IS NOT NULL) <= 10 THEN 'loaded' ELSE 'failed' END AS status "
    f"FROM ({_parsed(e)}) v) w WHERE EXISTS (SELECT 1 FROM landing_lines "
    f"WHERE regexp_full_match(file_name, '{e}_[0-9]{{3}}\\.csv'))"
    for e in _EXTRACT_COLUMNS)

# -- streams and incremental loads: same results as their batch counterparts ------------
REFERENCE_SQL["stream_silver_sales"] = REFERENCE_SQL["silver_sales"]
REFERENCE_SQL["stream_landing_sales"] = REFERENCE_SQL["csv_ingest_sales"]
REFERENCE_SQL["merge_customer_updates"] = REFERENCE_SQL["silver_customers"]
REFERENCE_SQL["stream_monthly_sales"] = compose("""
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, CAST(sum(sls_sales) AS BIGINT) AS revenue,
  CAST(sum(sls_quantity) AS BIGINT) AS units, count(DISTINCT sls_ord_num) AS orders
FROM silver_sales GROUP BY 1""", ("silver_sales",))
REFERENCE_SQL["load_silver"] = compose("\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows FROM {n}" for n in (
        "silver_customers", "silver_products", "silver_sales", "silver_demographics", "silver_locations",
        "silver_categories")), ("silver_customers", "silver_products", "silver_sales", "silver_demographics",
                                "silver_locations", "silver_categories"))
REFERENCE_SQL["build_gold"] = compose("\nUNION ALL\n".join(
    f"SELECT '{n}' AS view_name, count(*) AS rows FROM {n}" for n in ("dim_customers", "dim_products", "fact_sales")),
    _STAR)


# -- profiles and audits ----------------------------------------------------------------

def _decode_sql(c: str, mapping: dict[str, str]) -> str:
    arms = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {_code(c)} {arms} ELSE 'n/a' END"


_MARITAL = {"S": "Single", "M": "Married"}
_GENDER_CODE = {"F": "Female", "M": "Male"}
_PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
_GENDER_TEXT = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
_COUNTRY_SQL = ("CASE WHEN coalesce({c}, '') = '' THEN 'n/a' WHEN {c} = 'DE' THEN 'Germany' "
                "WHEN {c} IN ('US', 'USA') THEN 'United States' ELSE trim(cntry, ' ') END").format(c=_code("cntry"))

_CODED = [
    ("crm_cust_info", "cst_marital_status", _decode_sql("cst_marital_status", _MARITAL)),
    ("crm_cust_info", "cst_gndr", _decode_sql("cst_gndr", _GENDER_CODE)),
    ("crm_prd_info", "prd_line", _decode_sql("prd_line", _PRODUCT_LINE)),
    ("erp_cust_az12", "gen", _decode_sql("gen", _GENDER_TEXT)),
    ("erp_loc_a101", "cntry", _COUNTRY_SQL),
]

REFERENCE_SQL["code_mapping_audit"] = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value, {rule} AS clean_value, count(*) AS rows "
    f"FROM {t} GROUP BY {c}" for t, c, rule in _CODED)

REFERENCE_SQL["profile_code_domains"] = compose("\nUNION ALL\n".join(
    f"SELECT '{s}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows FROM {s} GROUP BY {c}"
    for s, c in (("silver_customers", "cst_marital_status"), ("silver_customers", "cst_gndr"),
                 ("silver_products", "prd_line"), ("silver_demographics", "gen"), ("silver_locations", "cntry"))),
    ("silver_customers", "silver_products", "silver_demographics", "silver_locations"))

_BRONZE_COLUMNS = {
    "crm_cust_info": ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
                      "cst_create_date"],
    "crm_prd_info": ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"],
    "crm_sales_details": ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                          "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"],
    "erp_cust_az12": ["cid", "bdate", "gen"],
    "erp_loc_a101": ["cid", "cntry"],
    "erp_px_cat_g1v2": ["id", "cat", "subcat", "maintenance"],
}

REFERENCE_SQL["column_profile"] = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM {t}"
    for t, cols in _BRONZE_COLUMNS.items() for c in cols)

_CUSTOMER_COLS = ", ".join(_BRONZE_COLUMNS["crm_cust_info"])
REFERENCE_SQL["superseded_customer_records"] = f"""
SELECT {_CUSTOMER_COLS}, 'null_id' AS reason FROM crm_cust_info WHERE cst_id IS NULL
UNION ALL
SELECT {_CUSTOMER_COLS}, 'superseded' FROM (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
    cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
    cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL) t
WHERE rn > 1"""

_CHECKS = ["check_customer_id", "check_product_id", "check_name_whitespace", "check_product_cost",
           "check_validity_order", "check_int_dates", "check_date_sequence", "check_sales_consistency",
           "check_future_birthdates", "check_surrogate_unique", "check_fact_orphans", "check_lookup_fanout",
           "check_missing_categories"]
REFERENCE_SQL["quality_scorecard"] = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS check_name, violations, violations = 0 AS passed FROM "
    f"(SELECT count(*) AS violations FROM ({REFERENCE_SQL[c]}) q) n" for c in _CHECKS)

REFERENCE_SQL["refresh_warehouse"] = compose("\nUNION ALL\n".join(
    [f"SELECT 'silver' AS layer, '{n}' AS table_name, count(*) AS rows FROM {n}" for n in (
        "silver_customers", "silver_products", "silver_sales", "silver_demographics", "silver_locations",
        "silver_categories")]
    + [f"SELECT 'gold', '{n}', count(*) FROM {n}" for n in ("dim_customers", "dim_products", "fact_sales")]),
    ("silver_customers", "silver_products", "silver_sales", "silver_demographics", "silver_locations",
     "silver_categories", "dim_customers", "dim_products", "fact_sales"))


def _published_columns() -> str:
    from starforge.schemas import GOLD_COLUMNS

    rows = [f"('{view}', '{name}', {pos}, '{dtype.simpleString()}')"
            for view, cols in GOLD_COLUMNS.items() for pos, (name, dtype, _) in enumerate(cols, start=1)]
    return ("SELECT view_name, column_name, CAST(position AS INTEGER) AS position, data_type FROM (VALUES "
            + ", ".join(rows) + ") v(view_name, column_name, position, data_type)")


REFERENCE_SQL["publish_star_views"] = _published_columns()

REFERENCE_SQL["approx_top_products"] = compose(f"""
SELECT product, count(*) AS lines_estimate
FROM (SELECT {_key('sls_prd_key')} AS product FROM silver_sales WHERE sls_prd_key IS NOT NULL) p
GROUP BY product
HAVING count(*) * 100 >= (SELECT count(*) FROM silver_sales WHERE sls_prd_key IS NOT NULL)""", ("silver_sales",))

# -- product versions valid on the order date -------------------------------------------
_IN_VERSION = (f"{_key('p.prd_key')} = {_key('s.sls_prd_key')} AND s.sls_order_dt >= p.prd_start_dt "
               "AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)")

REFERENCE_SQL["slowly_changing_products"] = compose(f"""
SELECT prd_id AS product_id, cat_id AS category_id, prd_key AS product_number, prd_nm AS product_name, prd_cost AS cost,
  prd_start_dt AS valid_from, prd_end_dt AS valid_to, count(sold) AS lines,
  CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue
FROM (SELECT row_number() OVER () AS version, * FROM silver_products) p
LEFT JOIN (SELECT true AS sold, * FROM silver_sales) s ON {_IN_VERSION}
GROUP BY version, 1, 2, 3, 4, 5, 6, 7
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, count(*), CAST(coalesce(sum(sls_quantity), 0) AS BIGINT),
  CAST(coalesce(sum(sls_sales), 0) AS BIGINT)
FROM silver_sales s WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE {_IN_VERSION})""",
    ("silver_products", "silver_sales"))

REFERENCE_SQL["gross_margin"] = compose(f"""
SELECT category, month, revenue, cost, revenue - cost AS margin,
  CASE WHEN revenue <> 0 THEN (revenue - cost) / revenue END AS margin_share
FROM (SELECT c.cat AS category, CAST(date_trunc('month', sls_order_dt) AS DATE) AS month,
        CAST(sum(sls_sales) AS BIGINT) AS revenue, CAST(sum(CAST(sls_quantity AS BIGINT) * prd_cost) AS BIGINT) AS cost
      FROM silver_sales s JOIN silver_products p ON {_IN_VERSION}
      LEFT JOIN silver_categories c ON {_key('p.cat_id')} = {_key('c.id')}
      WHERE sls_sales IS NOT NULL AND sls_quantity IS NOT NULL GROUP BY 1, 2) m""",
    ("silver_products", "silver_sales", "silver_categories"))

# -- whole deliveries ---------------------------------------------------------------------
_LOADED = {"crm_cust_info": "csv_ingest_customers", "crm_prd_info": "csv_ingest_products",
           "crm_sales_details": "csv_ingest_sales", "erp_cust_az12": "csv_ingest_demographics",
           "erp_loc_a101": "csv_ingest_locations", "erp_px_cat_g1v2": "csv_ingest_categories"}

REFERENCE_SQL["refresh_from_delivery"] = (
    "WITH " + ",\n".join(f"{table} AS ({REFERENCE_SQL[name]})" for table, name in _LOADED.items())
    + f"\nSELECT * FROM ({REFERENCE_SQL['sales_wide']}) w")


def _compared(extract: str, table: str) -> str:
    key, columns = _EXTRACT_COLUMNS[extract][0][0], ", ".join(c for c, _ in _EXTRACT_COLUMNS[extract])
    new, old = f"({REFERENCE_SQL[_LOADED[table]]})", f"(SELECT {columns} FROM {table})"
    keys = "SELECT DISTINCT {0} FROM {1} k WHERE {0} IS NOT NULL"
    new_keys, old_keys = keys.format(key, new), keys.format(key, old)
    return f"""
SELECT '{extract}' AS extract, (SELECT count(*) FROM {new} a) AS new_rows, (SELECT count(*) FROM {old} a) AS old_rows,
  (SELECT count(*) FROM ({new} INTERSECT ALL {old}) a) AS unchanged_rows,
  (SELECT count(*) FROM ({new_keys} EXCEPT {old_keys}) a) AS added_keys,
  (SELECT count(*) FROM ({old_keys} EXCEPT {new_keys}) a) AS missing_keys,
  (SELECT count(*) FROM (({new_keys} INTERSECT {old_keys}) INTERSECT
     (SELECT {key} FROM ({new} EXCEPT ALL {old}) a UNION SELECT {key} FROM ({old} EXCEPT ALL {new}) b)) c) AS changed_keys"""


REFERENCE_SQL["compare_delivery"] = "\nUNION ALL\n".join(
    _compared(e, t) for e, t in zip(_EXTRACT_COLUMNS, _LOADED))


# -- baskets, journeys and suggestions ----------------------------------------------------
_ITEMS = f"""items AS (SELECT DISTINCT sls_ord_num AS o, {_key('sls_prd_key')} AS p FROM silver_sales WHERE sls_prd_key IS NOT NULL),
pairs AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders
  FROM items a JOIN items b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2 HAVING count(*) >= 2)"""

REFERENCE_SQL["product_affinity"] = compose(f"SELECT * FROM (WITH {_ITEMS} SELECT * FROM pairs) t", ("silver_sales",))

REFERENCE_SQL["product_recommendations"] = compose(f"""
SELECT * FROM (WITH {_ITEMS},
held AS (SELECT p, count(*) AS n FROM items GROUP BY p),
alike AS (SELECT product_a AS p, product_b AS q, orders FROM pairs UNION ALL SELECT product_b, product_a, orders FROM pairs),
bought AS (SELECT DISTINCT sls_cust_id AS c, {_key('sls_prd_key')} AS p FROM silver_sales
  WHERE sls_cust_id IS NOT NULL AND sls_prd_key IS NOT NULL),
scores AS (SELECT b.c, a.q, sum(CAST(a.orders AS DOUBLE) / (x.n + y.n - a.orders)) AS score
  FROM bought b JOIN alike a ON a.p = b.p JOIN held x ON x.p = a.p JOIN held y ON y.p = a.q
  WHERE NOT EXISTS (SELECT 1 FROM bought z WHERE z.c = b.c AND z.p = a.q) GROUP BY 1, 2)
SELECT c AS customer_id, CAST(row_number() OVER (PARTITION BY c ORDER BY round(ln(score), 10) DESC, q) AS INTEGER) AS rank,
  q AS product, score FROM scores QUALIFY rank <= 5) t""", ("silver_sales",))

REFERENCE_SQL["repurchase_survival"] = compose(f"""
SELECT days, at_risk, ended, still_open,
  CASE WHEN ended = at_risk THEN 0.0
       ELSE exp(sum(CASE WHEN ended < at_risk THEN ln(1 - ended / at_risk) END) OVER (ORDER BY days)) END AS waiting_share
FROM (SELECT days, CAST(sum(count(*)) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk,
        count(*) FILTER (WHERE following IS NOT NULL) AS ended, count(*) FILTER (WHERE following IS NULL) AS still_open
      FROM (SELECT following, CAST(coalesce(following, {AS_OF_DATE}) - order_date AS INTEGER) AS days
            FROM (SELECT order_date, lead(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS following
                  FROM (SELECT DISTINCT customer_key, order_date FROM fact_sales
                        WHERE customer_key IS NOT NULL AND order_date < {AS_OF_DATE}) d) n) w
      GROUP BY days) t""", _FACT)

REFERENCE_SQL["orphan_key_suggestions"] = compose(f"""
SELECT o.source, o.cid, c.cst_id AS customer_id, c.cst_key AS customer_number,
  NOT EXISTS (SELECT 1 FROM (SELECT 'demographics' AS source, cid FROM silver_demographics
                             UNION ALL SELECT 'location', cid FROM silver_locations) k
              WHERE k.source = o.source AND {_key('k.cid')} = {_key('c.cst_key')}) AS unmatched
FROM (SELECT DISTINCT source, cid FROM (SELECT 'demographics' AS source, cid FROM silver_demographics
                                        UNION ALL SELECT 'location', cid FROM silver_locations) e
      WHERE NOT EXISTS (SELECT 1 FROM silver_customers m WHERE {_key('m.cst_key')} = {_key('e.cid')})) o
JOIN silver_customers c ON abs(length({_key('o.cid')}) - length({_key('c.cst_key')})) <= 1
  AND levenshtein({_key('o.cid')}, {_key('c.cst_key')}) = 1""",
                                                  ("silver_customers", "silver_demographics", "silver_locations"))

REFERENCE_SQL["revenue_change_drivers"] = compose("""
SELECT * FROM (WITH per AS (
  SELECT p.category, f.product_key AS p, CAST(year(f.order_date) AS INTEGER) AS y,
    coalesce(sum(f.sales_amount), 0) AS r, coalesce(sum(f.quantity), 0) AS u
  FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key WHERE f.order_date IS NOT NULL GROUP BY 1, 2, 3),
years AS (SELECT DISTINCT a.category, a.y FROM per a JOIN per b ON a.category IS NOT DISTINCT FROM b.category AND a.y = b.y + 1),
moves AS (
  SELECT y.category, y.y, coalesce(a.r, 0) AS r, coalesce(a.u, 0) AS u, coalesce(b.r, 0) AS pr, coalesce(b.u, 0) AS pu
  FROM years y JOIN (SELECT DISTINCT category, p FROM per) k ON k.category IS NOT DISTINCT FROM y.category
  LEFT JOIN per a ON a.category IS NOT DISTINCT FROM k.category AND a.p IS NOT DISTINCT FROM k.p AND a.y = y.y
  LEFT JOIN per b ON b.category IS NOT DISTINCT FROM k.category AND b.p IS NOT DISTINCT FROM k.p AND b.y = y.y - 1)
SELECT category, y AS order_year, CAST(sum(r) AS BIGINT) AS revenue, CAST(sum(pr) AS BIGINT) AS prev_revenue,
  coalesce(sum((u - pu) * CAST(pr AS DOUBLE) / pu) FILTER (WHERE u > 0 AND pu > 0), 0.0) AS volume_effect,
  coalesce(sum(r - pr - (u - pu) * CAST(pr AS DOUBLE) / pu) FILTER (WHERE u > 0 AND pu > 0), 0.0) AS price_effect,
  CAST(coalesce(sum(r) FILTER (WHERE NOT (u > 0 AND pu > 0)), 0) AS BIGINT) AS gained_revenue,
  CAST(coalesce(sum(-pr) FILTER (WHERE NOT (u > 0 AND pu > 0)), 0) AS BIGINT) AS lost_revenue
FROM moves GROUP BY 1, 2) t""", ("fact_sales", "dim_products"))

REFERENCE_SQL["stream_revenue_alerts"] = compose(f"""
SELECT product, day, revenue, usual_revenue
FROM (SELECT *, avg(revenue) OVER earlier AS usual_revenue, stddev_pop(revenue) OVER earlier AS spread, count(*) OVER earlier AS days
      FROM (SELECT {_key('sls_prd_key')} AS product, sls_order_dt AS day, CAST(sum(sls_sales) AS BIGINT) AS revenue FROM silver_sales
            WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_sales IS NOT NULL GROUP BY 1, 2) d
      WINDOW earlier AS (PARTITION BY product ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) t
WHERE days >= 30 AND abs(revenue - usual_revenue) > 3 * spread""", ("silver_sales",))

# The given tables stand aside under other names, and the delivery joins them under their own.
_CLEANSED_KEYS = {"erp_cust_az12": _key("CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END"),
                  "erp_loc_a101": _key("replace(cid, '-', '')"), "erp_px_cat_g1v2": _key("id")}


def _with_delivery(table: str) -> str:
    columns = ", ".join(c for c, _ in next(_EXTRACT_COLUMNS[e] for e, t in zip(_EXTRACT_COLUMNS, _LOADED) if t == table))
    key = _CLEANSED_KEYS.get(table)
    kept = f"WHERE NOT coalesce({key} IN (SELECT {key} FROM new_{table} WHERE {key} IS NOT NULL), false)" if key else ""
    return f"{table} AS (SELECT {columns} FROM old_{table} {kept} UNION ALL SELECT {columns} FROM new_{table})"


_STAR_COLUMNS = ("order_number, order_date, sales_amount, quantity, price, customer_number, country, gender, product_number, "
                 "product_name, category, subcategory, product_line")
REFERENCE_SQL["incremental_star_refresh"] = (
    "WITH " + ",\n".join(f"old_{t} AS (SELECT * FROM {t}), new_{t} AS ({REFERENCE_SQL[n]})" for t, n in _LOADED.items())
    + f",\nbefore AS ({REFERENCE_SQL['sales_wide']}),\nafterwards AS (WITH " + ",\n".join(map(_with_delivery, _LOADED))
    + f"\nSELECT * FROM ({REFERENCE_SQL['sales_wide']}) w)\n"
    + f"SELECT {_STAR_COLUMNS}, CAST(sum(n) AS BIGINT) AS change FROM (SELECT *, 1 AS n FROM afterwards UNION ALL SELECT *, -1 FROM before) u "
    + f"GROUP BY {_STAR_COLUMNS} HAVING sum(n) <> 0")
