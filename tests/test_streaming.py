"""Streams and incremental loads: restarts and batch splits give the batch results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
from conftest import data_dir, normalised
from pyspark.sql import functions as F

from starforge.plans import silver
from starforge.schemas import BRONZE
from starforge.sources import read_bronze
from starforge.sources.bronze import read_stream
from starforge.streaming import (
    merge_batch, merge_customer_batches, monthly_sales_stream, read_merged_customers, read_monthly_sales,
    silver_sales_stream,
)
from starforge.streaming.alerts import add_revenue, read_alerts, revenue_alert_stream
from starforge.streaming.sales import read_sales_stream

AS_OF = dt.datetime(2025, 1, 1)


def _split_into_files(df, folder, parts, key):
    """Write ``df`` as ``parts`` files in ``folder``, one per slice of ``key`` values."""
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i).coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def _stage(spark, src_folders, landing, upto):
    """Copy the first ``upto`` slices into the stream's landing folder as plain files."""
    for i, src in enumerate(src_folders[:upto]):
        spark.read.parquet(src).coalesce(1).write.mode("overwrite").parquet(f"{landing}/tmp{i}")
        for name in os.listdir(f"{landing}/tmp{i}"):
            if name.endswith(".parquet"):
                os.replace(f"{landing}/tmp{i}/{name}", f"{landing}/batch{i}.parquet")


def test_silver_stream_restarts_without_loss_or_duplicates(spark):
    bronze = read_bronze(spark, data_dir("odd"), "crm_sales_details")
    scratch = tempfile.mkdtemp(prefix="stream-")
    slices = _split_into_files(bronze, f"{scratch}/src", 3, "sls_ord_num")
    landing, out, progress = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/progress"
    os.makedirs(landing)
    _stage(spark, slices, landing, 2)
    silver_sales_stream(read_sales_stream(spark, landing, files_per_batch=1), AS_OF, out, progress).awaitTermination()
    _stage(spark, slices, landing, 3)  # a restart after new data arrived
    silver_sales_stream(read_sales_stream(spark, landing, files_per_batch=1), AS_OF, out, progress).awaitTermination()
    silver_sales_stream(read_sales_stream(spark, landing), AS_OF, out, progress).awaitTermination()  # no new data
    want = silver.sales(bronze, AS_OF)
    assert normalised(spark.read.parquet(out).collect()) == normalised(want.collect())


def test_monthly_stream_absorbs_late_lines(spark):
    bronze = read_bronze(spark, data_dir("odd"), "crm_sales_details")
    scratch = tempfile.mkdtemp(prefix="stream-")
    slices = _split_into_files(bronze, f"{scratch}/src", 3, "sls_prd_key")
    landing, folder = f"{scratch}/landing", f"{scratch}/monthly"
    os.makedirs(landing)
    for upto in (2, 3):  # a restart after new data arrived
        _stage(spark, slices, landing, upto)
        monthly_sales_stream(read_sales_stream(spark, landing, files_per_batch=1), AS_OF, folder,
                             f"{scratch}/progress").awaitTermination()
    s = silver.sales(bronze, AS_OF)
    want = s.groupBy(F.trunc("sls_order_dt", "month").alias("month")).agg(
        F.sum("sls_sales").cast("long"), F.sum("sls_quantity").cast("long"), F.count_distinct("sls_ord_num"))
    assert normalised(read_monthly_sales(spark, folder).collect()) == normalised(want.collect())


def test_customer_merge_is_order_independent_and_idempotent(spark):
    bronze = read_bronze(spark, data_dir("odd"), "crm_cust_info")
    want = normalised(silver.customers(bronze.where(F.col("cst_id").isNotNull()), AS_OF).collect())
    scratch = tempfile.mkdtemp(prefix="merge-")
    slices = _split_into_files(bronze, f"{scratch}/src", 4, "cst_firstname")
    for name, order in (("forward", [0, 1, 2, 3]), ("backward", [3, 2, 1, 0])):
        folder = f"{scratch}/{name}"
        for version, i in enumerate(order):
            merge_batch(folder, spark.read.parquet(slices[i]), version)
        assert normalised(read_merged_customers(spark, folder, AS_OF).collect()) == want
    # Re-applying a batch changes nothing.
    merge_batch(f"{scratch}/forward", spark.read.parquet(slices[1]), 4)
    assert normalised(read_merged_customers(spark, f"{scratch}/forward", AS_OF).collect()) == want


def test_customer_merge_stream(spark):
    scratch = tempfile.mkdtemp(prefix="merge-")
    bronze = read_bronze(spark, data_dir("odd"), "crm_cust_info")
    slices = _split_into_files(bronze, f"{scratch}/src", 3, "cst_key")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _stage(spark, slices, landing, 3)
    merge_customer_batches(read_stream(spark, landing, files_per_batch=1), f"{scratch}/table",
                           f"{scratch}/progress").awaitTermination()
    want = silver.customers(bronze.where(F.col("cst_id").isNotNull()), AS_OF)
    assert normalised(read_merged_customers(spark, f"{scratch}/table", AS_OF).collect()) == normalised(want.collect())


def test_alerts_of_a_group_of_products():
    """One call keeps the revenue of several products apart, also when it goes on from what it stored."""
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state, days = State(), list(range(100, 140))
    first = pd.DataFrame([(p, d, 10 + d % 2) for d in days for p in ("b", 'a "1"', "c")], columns=["product", "day", "revenue"])
    assert sum(map(len, add_revenue((0,), iter([first]), state))) == 0
    later = pd.DataFrame([("c", 140, 11), ("b", 140, 500), ('a "1"', 141, 900)], columns=["product", "day", "revenue"])
    got = pd.concat(add_revenue((0,), iter([later[:1], later[1:]]), state))
    assert got.to_numpy().tolist() == [['a "1"', dt.date(1970, 5, 22), 900, 10.5, 1], ["b", dt.date(1970, 5, 21), 500, 10.5, 1]]


def test_alerts_do_not_depend_on_batches(spark):
    """Lines in any order and split, with a restart in between, give the alerts of all lines at once."""
    rng = np.random.default_rng(12)
    start = dt.date(2024, 1, 1)
    rows = [("SO1", p, 1, int((start + dt.timedelta(days=int(d))).strftime("%Y%m%d")), int(r), 1)
            for p, d, r in zip(rng.choice(["A ", "a", "B", None], 900), rng.integers(0, 90, 900), rng.normal(100, 15, 900))]
    rows += [("SO2", "B", 1, 20240315, 9000, 1), ("SO3", "A", 1, 20240320, None, None), ("SO4", "A", 1, 0, 5, 1)]
    lines = spark.createDataFrame([(o, p, c, d, d, d, r, q, r) for o, p, c, d, r, q in rows], BRONZE["crm_sales_details"])
    scratch = tempfile.mkdtemp(prefix="alerts-")
    slices = _split_into_files(lines, f"{scratch}/src", 4, "sls_sales")
    landing = f"{scratch}/landing"
    for n in (0, 2):
        for i in (n, n + 1):
            _append(spark.read.parquet(slices[i]), landing, f"batch{i}")
        revenue_alert_stream(read_sales_stream(spark, landing, 1), AS_OF, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    revenue = {}
    for r in silver.sales(lines, AS_OF).collect():
        if None not in (r["sls_prd_key"], r["sls_order_dt"], r["sls_sales"]):
            key = r["sls_prd_key"].rstrip().upper(), r["sls_order_dt"]
            revenue[key] = revenue.get(key, 0) + r["sls_sales"]
    want = set()
    for p in "AB":
        days = sorted((d, v) for (q, d), v in revenue.items() if q == p)
        for i in range(30, len(days)):
            earlier = np.array([v for _, v in days[:i]], float)
            if abs(days[i][1] - earlier.mean()) > 3 * earlier.std():
                want.add((p, *days[i], round(earlier.mean(), 6)))
    got = [(r[0], r[1], r[2], round(r[3], 6)) for r in read_alerts(spark, f"{scratch}/out").collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def _append(df, folder, name):
    """Add ``df`` to a folder table as one more file."""
    df.coalesce(1).write.parquet(f"{folder}-{name}")
    os.makedirs(folder, exist_ok=True)
    part = next(n for n in os.listdir(f"{folder}-{name}") if n.endswith(".parquet"))
    os.replace(f"{folder}-{name}/{part}", f"{folder}/{name}.parquet")


def test_streamed_tables_continue_with_appended_files(spark, tmp_path):
    """Opened anew, each registered stream takes up only the new file, and a file without rows does no harm."""
    from starforge.plans import jobs, refresh

    source = str(tmp_path / "source")
    sales = read_bronze(spark, data_dir("odd"), "crm_sales_details")
    people = read_bronze(spark, data_dir("odd"), "crm_cust_info")
    for i, part in enumerate((sales.where("false"), sales.where("sls_quantity = 1"),
                              sales.where("sls_quantity IS NULL OR sls_quantity <> 1"))):
        _append(part, f"{source}/crm_sales_details.parquet", f"f{i}")
        _append(people.where(F.pmod(F.xxhash64("cst_id"), F.lit(3)) == i), f"{source}/crm_cust_info.parquet", f"f{i}")
        refresh._OPEN.clear()  # as in a new session
        lines = jobs.stream_silver_sales(spark, source)
        months = jobs.stream_monthly_sales(spark, source)
        merged = jobs.merge_customer_updates(spark, source)
    wanted = silver.sales(sales, AS_OF)
    assert normalised(lines.collect()) == normalised(wanted.collect())
    assert spark.table("silver.silver_sales").count() == lines.count()
    assert sum(r["revenue"] or 0 for r in months.collect()) == wanted.agg(F.sum("sls_sales")).first()[0]
    assert normalised(merged.collect()) == normalised(silver.customers(people, AS_OF).collect())
