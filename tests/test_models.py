"""Modelling queries, checked against brute-force recomputation and held-out data."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from conftest import data_dir
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from starforge.plans import jobs, models, reports


def test_clusters_assign_every_customer_to_its_nearest_centre(spark):
    wh = jobs.warehouse(spark, data_dir("sf0.01"))
    rfm = reports.customer_rfm(wh)
    model = models.fit_customer_clusters(rfm, k=4, seed=7)
    scaled = model.transform(models._rfm_features(rfm)).select(
        "customer_key", vector_to_array("features").alias("x"), "_cluster").collect()
    centres = np.array([c for c in model.stages[-1].clusterCenters()])
    for row in scaled:
        distances = ((centres - np.array(row["x"])) ** 2).sum(axis=1)
        assert np.isclose(distances[row["_cluster"]], distances.min())
    out = models.customer_clusters(wh)
    assert out.count() == rfm.count() == out.select("customer_key").distinct().count()
    spend = [r["cluster_monetary"] for r in out.select("cluster", "cluster_monetary").distinct()
             .orderBy("cluster").collect()]
    assert spend == sorted(spend, reverse=True) and len(spend) == 4


def test_forecast_matches_its_definition(spark):
    wh = jobs.warehouse(spark, data_dir("sf0.01"))
    monthly = models.monthly_category_revenue(wh).toPandas()
    monthly["month"] = monthly["month"].astype("datetime64[ns]")
    last = monthly["month"].max()
    want = {}
    for cat, g in monthly.groupby("category", dropna=False):
        cat = None if pd.isna(cat) else cat
        recent = g[g["month"] > last - pd.DateOffset(months=12)]
        before = g[(g["month"] <= last - pd.DateOffset(months=12)) & (g["month"] > last - pd.DateOffset(months=24))]
        growth = 1.0
        if before["revenue"].sum() > 0:
            growth = recent["revenue"].sum() / before["revenue"].sum()
        for _, r in recent.iterrows():
            month = (r["month"] + pd.DateOffset(months=12)).to_pydatetime().date()
            want[(cat, month)] = r["revenue"] * growth
    got = {(r["category"], r["month"]): r["forecast_revenue"] for r in jobs.revenue_forecast(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-6 * max(1.0, abs(v))


def test_forecast_beats_no_forecast_on_held_out_months(spark):
    wh = jobs.warehouse(spark, data_dir("sf0.01"))
    bt = models.backtest_revenue_forecast(models.monthly_category_revenue(wh)).agg(
        F.sum(F.abs(F.col("revenue") - F.col("forecast_revenue"))).alias("err"), F.sum("revenue").alias("total")).first()
    assert bt["err"] / bt["total"] < 0.5


def test_churn_model_ranks_held_out_customers(spark):
    wh = jobs.warehouse(spark, data_dir("sf0.01"))
    _, auc = models.train_churn_model(wh)
    assert auc > 0.55
    scored = jobs.customer_churn_model(spark, data_dir("sf0.01"))
    assert scored.count() == reports.customer_rfm(wh).count()
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_churn_labels_follow_the_next_year(spark):
    wh = jobs.warehouse(spark, data_dir("odd"))
    cutoff, as_of = dt.date(2024, 1, 2), dt.date(2025, 1, 1)
    labels = {r["customer_key"]: r["churned"] for r in models.churn_labels(wh, cutoff, as_of).collect()}
    fact = wh.gold("fact_sales").where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull()).collect()
    before = {r["customer_key"] for r in fact if r["order_date"] <= cutoff}
    later = {r["customer_key"] for r in fact if cutoff < r["order_date"] <= as_of}
    assert set(labels) == before
    assert all(labels[k] == (0.0 if k in later else 1.0) for k in before)


def test_forecast_keeps_revenue_without_a_category(spark):
    months = [dt.date(2022 + i // 12, i % 12 + 1, 1) for i in range(36)]
    rows = [(c, m, 100 + i) for c in ("Bikes", None) for i, m in enumerate(months)]
    monthly = spark.createDataFrame(rows, "category string, month date, revenue long")
    forecast = {c: f for c, f in models.forecast_revenue(monthly).groupBy("category").sum("forecast_revenue").collect()}
    assert forecast[None] == pytest.approx(forecast["Bikes"]) and forecast[None] > 1200
    tested = models.backtest_revenue_forecast(monthly).groupBy("category").sum("forecast_revenue").collect()
    assert len(tested) == 2 and tested[0][1] == pytest.approx(tested[1][1]) and tested[0][1] > 1200


def test_history_holds_all_dated_revenue(spark):
    wh = jobs.warehouse(spark, data_dir("sf0.01"))
    total = wh.gold("fact_sales").where("order_date is not null").selectExpr("sum(sales_amount)").first()[0]
    assert models.monthly_category_revenue(wh).selectExpr("sum(revenue)").first()[0] == total
