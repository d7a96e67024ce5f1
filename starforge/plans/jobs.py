"""One entry point per warehouse query: ``fn(spark, source_dir) -> DataFrame``.

``source_dir`` holds the bronze tables as ``<table>.parquet``.  Every job
opens the session's warehouse for that folder at the fixed load time
:data:`AS_OF`; silver and gold tables are materialised once and shared by
all jobs of the session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starforge.plans import (
    audits, baskets, checks, estimates, increments, ingest, journeys, models, refresh, reports, sketches, suggestions, versions,
)
from starforge.plans.refresh import Warehouse
from starforge.schemas import BRONZE
from starforge.sources.bronze import read_stream
from starforge.streaming import (
    landing_sales_stream, merge_customer_batches, monthly_sales_stream, read_merged_customers, read_monthly_sales,
    silver_sales_stream,
)
from starforge.streaming.alerts import read_alerts, revenue_alert_stream
from starforge.streaming.sales import read_sales_stream

AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.open(spark, source_dir, AS_OF)


def _job(fn, name):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(warehouse(spark, source_dir))
    run.__name__ = name
    run.__doc__ = fn.__doc__
    return run


def _silver(name):
    return _job(lambda wh: wh.publish("silver", name), name)


def _gold(name):
    return _job(lambda wh: wh.publish("gold", name), name)


def _ingest(extract, name):
    return _job(lambda wh: ingest.csv_ingest(wh, extract), name)


silver_customers = _silver("silver_customers")
silver_products = _silver("silver_products")
silver_sales = _silver("silver_sales")
silver_demographics = _silver("silver_demographics")
silver_locations = _silver("silver_locations")
silver_categories = _silver("silver_categories")
dim_customers = _gold("dim_customers")
dim_products = _gold("dim_products")
fact_sales = _gold("fact_sales")

load_silver = _job(refresh.load_silver, "load_silver")
build_gold = _job(refresh.build_gold, "build_gold")
publish_star_views = _job(refresh.publish_star_views, "publish_star_views")
refresh_warehouse = _job(refresh.refresh_warehouse, "refresh_warehouse")
load_audit = _job(refresh.load_audit, "load_audit")

check_customer_id = _job(checks.check_customer_id, "check_customer_id")
check_product_id = _job(checks.check_product_id, "check_product_id")
check_name_whitespace = _job(checks.check_name_whitespace, "check_name_whitespace")
check_product_cost = _job(checks.check_product_cost, "check_product_cost")
check_validity_order = _job(checks.check_validity_order, "check_validity_order")
check_int_dates = _job(checks.check_int_dates, "check_int_dates")
check_date_sequence = _job(checks.check_date_sequence, "check_date_sequence")
check_sales_consistency = _job(checks.check_sales_consistency, "check_sales_consistency")
check_future_birthdates = _job(checks.check_future_birthdates, "check_future_birthdates")
check_surrogate_unique = _job(checks.check_surrogate_unique, "check_surrogate_unique")
check_fact_orphans = _job(checks.check_fact_orphans, "check_fact_orphans")
check_lookup_fanout = _job(checks.check_lookup_fanout, "check_lookup_fanout")
check_missing_categories = _job(checks.check_missing_categories, "check_missing_categories")
quality_scorecard = _job(checks.quality_scorecard, "quality_scorecard")

revenue_by_category_year = _job(reports.revenue_by_category_year, "revenue_by_category_year")
category_growth_yoy = _job(reports.category_growth_yoy, "category_growth_yoy")
order_summary = _job(reports.order_summary, "order_summary")
shipping_lead_times = _job(reports.shipping_lead_times, "shipping_lead_times")
late_shipments = _job(reports.late_shipments, "late_shipments")
order_value_distribution = _job(reports.order_value_distribution, "order_value_distribution")
customer_behavior = _job(reports.customer_behavior, "customer_behavior")
top_customers = _job(reports.top_customers, "top_customers")
customer_rfm = _job(reports.customer_rfm, "customer_rfm")
customer_segments = _job(reports.customer_segments, "customer_segments")
cohort_retention = _job(reports.cohort_retention, "cohort_retention")
new_vs_returning_customers = _job(reports.new_vs_returning_customers, "new_vs_returning_customers")
customer_revenue_concentration = _job(reports.customer_revenue_concentration, "customer_revenue_concentration")
customer_demographic_revenue = _job(reports.customer_demographic_revenue, "customer_demographic_revenue")
inactive_customers = _job(reports.inactive_customers, "inactive_customers")
repurchase_intervals = _job(reports.repurchase_intervals, "repurchase_intervals")
product_performance = _job(reports.product_performance, "product_performance")
top_products_per_category = _job(reports.top_products_per_category, "top_products_per_category")
product_lifecycle = _job(reports.product_lifecycle, "product_lifecycle")
product_line_mix = _job(reports.product_line_mix, "product_line_mix")
sales_trends = _job(reports.sales_trends, "sales_trends")
sales_trend_running = _job(reports.sales_trend_running, "sales_trend_running")
sales_by_country_month = _job(reports.sales_by_country_month, "sales_by_country_month")
category_by_country = _job(reports.category_by_country, "category_by_country")
sales_wide = _job(reports.sales_wide, "sales_wide")
partition_fact_by_year = _job(reports.partition_fact_by_year, "partition_fact_by_year")

code_mapping_audit = _job(audits.code_mapping_audit, "code_mapping_audit")
profile_code_domains = _job(audits.profile_code_domains, "profile_code_domains")
column_profile = _job(audits.column_profile, "column_profile")
customer_source_coverage = _job(audits.customer_source_coverage, "customer_source_coverage")
erp_orphan_customers = _job(audits.erp_orphan_customers, "erp_orphan_customers")
sales_reconciliation = _job(audits.sales_reconciliation, "sales_reconciliation")
duplicate_sales_lines = _job(audits.duplicate_sales_lines, "duplicate_sales_lines")
sales_repair_log = _job(audits.sales_repair_log, "sales_repair_log")
superseded_customer_records = _job(audits.superseded_customer_records, "superseded_customer_records")
gender_source_breakdown = _job(audits.gender_source_breakdown, "gender_source_breakdown")

csv_ingest_customers = _ingest("cust_info", "csv_ingest_customers")
csv_ingest_products = _ingest("prd_info", "csv_ingest_products")
csv_ingest_sales = _ingest("sales_details", "csv_ingest_sales")
csv_ingest_demographics = _ingest("cust_az12", "csv_ingest_demographics")
csv_ingest_locations = _ingest("loc_a101", "csv_ingest_locations")
csv_ingest_categories = _ingest("PX_CAT_G1V2", "csv_ingest_categories")
csv_rejects = _job(ingest.csv_rejects, "csv_rejects")
load_bronze = _job(ingest.load_bronze, "load_bronze")
refresh_from_delivery = _job(ingest.refresh_from_delivery, "refresh_from_delivery")
incremental_star_refresh = _job(increments.incremental_star_refresh, "incremental_star_refresh")
compare_delivery = _job(ingest.compare_delivery, "compare_delivery")

slowly_changing_products = _job(versions.slowly_changing_products, "slowly_changing_products")
gross_margin = _job(versions.gross_margin, "gross_margin")

approx_distinct_buyers_by_month = _job(estimates.approx_distinct_buyers_by_month, "approx_distinct_buyers_by_month")
approx_order_value_quantiles = _job(estimates.approx_order_value_quantiles, "approx_order_value_quantiles")
approx_top_products = _job(estimates.approx_top_products, "approx_top_products")

sales_sketches = _job(sketches.sales_sketches, "sales_sketches")

product_affinity = _job(baskets.product_affinity, "product_affinity")
product_recommendations = _job(baskets.product_recommendations, "product_recommendations")
repurchase_survival = _job(journeys.repurchase_survival, "repurchase_survival")
purchase_sequences = _job(journeys.purchase_sequences, "purchase_sequences")
orphan_key_suggestions = _job(suggestions.orphan_key_suggestions, "orphan_key_suggestions")
revenue_change_drivers = _job(reports.revenue_change_drivers, "revenue_change_drivers")

customer_clusters = _job(models.customer_clusters, "customer_clusters")
revenue_forecast = _job(models.revenue_forecast, "revenue_forecast")
customer_churn_model = _job(models.customer_churn_model, "customer_churn_model")


# -- streaming and incremental loads ------------------------------------------------

def _stream_folder(wh: Warehouse, table: str, name: str) -> str:
    """The lasting home of a streamed table and its progress, whatever the session, run or code.

    New files in a folder continue its stream.  A table that is one file can
    only be replaced as a whole, and a replaced file starts a new stream.
    """
    fs, path = wh.store._fs(f"{wh.source_dir}/{table}.parquet")
    home = f"{wh.store.root}/streams/{name}"
    if fs.isDirectory(path):
        return home
    status = fs.getFileStatus(path)
    return f"{home}-{status.getLen()}-{status.getModificationTime()}"


def stream_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleanse order lines as a stream into the silver sales table (exactly once); return the table."""
    wh = warehouse(spark, source_dir)
    folder = _stream_folder(wh, "crm_sales_details", "silver_sales")
    lines = read_sales_stream(spark, f"{wh.source_dir}/crm_sales_details.parquet")
    silver_sales_stream(lines, AS_OF, f"{folder}/data", f"{folder}/_progress").awaitTermination()
    # The file sink's own log decides which files belong to the table, also for SQL readers.
    wh.store.publish("silver", "silver_sales", path=f"{folder}/data")
    return spark.read.parquet(f"{folder}/data")


def stream_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain monthly revenue, units and orders from the order-line stream; return the table."""
    wh = warehouse(spark, source_dir)
    folder = _stream_folder(wh, "crm_sales_details", "monthly_changes")
    lines = read_sales_stream(spark, f"{wh.source_dir}/crm_sales_details.parquet")
    monthly_sales_stream(lines, AS_OF, folder, f"{folder}/_progress").awaitTermination()
    return read_monthly_sales(spark, folder)


def stream_landing_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest delivered sales CSV lines as a stream into the bronze sales table and a quarantine; return the table."""
    wh = warehouse(spark, source_dir)
    folder = _stream_folder(wh, "landing_lines", "landing_sales")
    lines = read_stream(spark, f"{wh.source_dir}/landing_lines.parquet")
    landing_sales_stream(lines, "sales_details", folder, f"{folder}/_progress").awaitTermination()
    columns = BRONZE["crm_sales_details"].fieldNames()
    wh.store.publish("bronze", "crm_sales_details", path=f"{folder}/rows", select=columns)
    return spark.read.parquet(f"{folder}/rows").select(*columns)


def merge_customer_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the raw customer records, read as a stream of batches, into the current-customer table."""
    wh = warehouse(spark, source_dir)
    folder = _stream_folder(wh, "crm_cust_info", "customers")
    records = read_stream(spark, f"{wh.source_dir}/crm_cust_info.parquet")
    merge_customer_batches(records, f"{folder}/table", f"{folder}/_progress").awaitTermination()
    return read_merged_customers(spark, f"{folder}/table", AS_OF)


def stream_revenue_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Watch the order-line stream for days on which a product's revenue is far from usual; return the alerts in force."""
    wh = warehouse(spark, source_dir)
    folder = _stream_folder(wh, "crm_sales_details", "revenue_alerts_by_group")
    lines = read_sales_stream(spark, f"{wh.source_dir}/crm_sales_details.parquet")
    revenue_alert_stream(lines, AS_OF, f"{folder}/data", f"{folder}/_progress").awaitTermination()
    return read_alerts(spark, f"{folder}/data")
