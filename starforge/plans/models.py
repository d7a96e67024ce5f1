"""Customer segmentation, revenue forecasting and churn scoring on the star.

All three train with Spark ML or plain aggregations, so the work is
distributed: k-means and logistic regression iterate over partial sums
computed per partition, and the forecast works on the monthly revenue table
(one row per category and month, bounded by the calendar).
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window, functions as F

from starforge import functions as sf
from starforge.plans import reports
from starforge.plans.refresh import Warehouse

RFM_FEATURES = ["log_recency", "log_frequency", "log_monetary"]


def _rfm_features(rfm: DataFrame) -> DataFrame:
    return rfm.select(
        "customer_key", "recency_days", "frequency", "monetary",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")).alias("log_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("log_frequency"),
        F.log1p(F.greatest(F.coalesce("monetary", F.lit(0)), F.lit(0)).cast("double")).alias("log_monetary"))


def fit_customer_clusters(rfm: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 50) -> PipelineModel:
    """k-means on standardised log recency, frequency and spend."""
    stages = [VectorAssembler(inputCols=RFM_FEATURES, outputCol="_raw"),
              StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
              KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="_cluster")]
    return Pipeline(stages=stages).fit(_rfm_features(rfm))


def customer_clusters(wh: Warehouse, k: int = 4, seed: int = 7) -> DataFrame:
    """Each customer's behavioural cluster, numbered 0..k-1 by falling mean spend.

    Returns ``customer_key, recency_days, frequency, monetary, cluster`` and the
    cluster's mean recency, frequency and spend; no rows without dated orders.
    """
    rfm = wh.staged("cluster_features", reports.customer_rfm(wh))
    if rfm.isEmpty():
        nothing = [F.lit(0.0).alias(f"cluster_{c}") for c in ("recency_days", "frequency", "monetary")]
        return rfm.select("customer_key", "recency_days", "frequency", "monetary", F.lit(0).alias("cluster"), *nothing)
    model = fit_customer_clusters(rfm, k, seed)
    assigned = model.transform(_rfm_features(rfm))
    profile = assigned.groupBy("_cluster").agg(
        F.avg("recency_days").alias("cluster_recency_days"), F.avg("frequency").alias("cluster_frequency"),
        F.avg(F.coalesce("monetary", F.lit(0))).alias("cluster_monetary"))
    # k rows: number clusters by falling mean spend so that cluster 0 is the most valuable.
    order = Window.orderBy(F.col("cluster_monetary").desc(), F.col("_cluster"))
    profile = profile.withColumn("cluster", (F.row_number().over(order) - 1).cast("int"))
    return assigned.join(F.broadcast(profile), "_cluster").select(
        "customer_key", "recency_days", "frequency", "monetary", "cluster",
        "cluster_recency_days", "cluster_frequency", "cluster_monetary")


# -- revenue forecast -------------------------------------------------------------------

def _join_categories(left: DataFrame, right: DataFrame, *also: str) -> DataFrame:
    """Left join on ``category``, where NULL is a category like any other, and on the columns ``also``."""
    keys = ["category", *also]
    renamed = right.withColumnsRenamed({c: f"_{c}" for c in keys})
    same = F.col("category").eqNullSafe(F.col("_category"))
    for c in also:
        same = same & (F.col(c) == F.col(f"_{c}"))
    return left.join(renamed, same, "left").drop(*[f"_{c}" for c in keys])


def monthly_category_revenue(wh: Warehouse) -> DataFrame:
    """Revenue per product category and order month over a gap-free calendar (missing months 0)."""
    fact = wh.gold("fact_sales").where(F.col("order_date").isNotNull())
    rows = fact.join(wh.gold("dim_products").select("product_key", "category"), "product_key", "left")
    monthly = rows.groupBy("category", sf.month_start("order_date").alias("month")).agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("revenue"))
    lo, hi = fact.agg(F.min(sf.month_start("order_date")), F.max(sf.month_start("order_date"))).first()
    calendar = monthly.select("category").distinct().select("category", F.explode(F.sequence(
        F.lit(lo).cast("date"), F.lit(hi).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return _join_categories(calendar, monthly, "month") \
        .select("category", "month", F.coalesce("revenue", F.lit(0)).cast("long").alias("revenue"))


def forecast_revenue(monthly: DataFrame, horizon: int = 12) -> DataFrame:
    """Seasonal naive forecast with drift, per category.

    The forecast for a month is the revenue of the same month of the latest
    observed year times the category's growth, once for every year between
    them.  Growth is the last twelve months' revenue over the twelve before,
    and 1 when the earlier total is not positive.
    """
    last = F.lit(monthly.agg(F.max("month")).first()[0]).cast("date")
    recent = monthly.where(F.col("month") > F.add_months(last, -12))
    before = monthly.where((F.col("month") <= F.add_months(last, -12)) & (F.col("month") > F.add_months(last, -24)))
    growth = _join_categories(recent.groupBy("category").agg(F.sum("revenue").alias("_recent")),
                              before.groupBy("category").agg(F.sum("revenue").alias("_before"))) \
        .select("category", F.when(F.col("_before") > 0, F.col("_recent") / F.col("_before")).otherwise(F.lit(1.0)).alias("growth"))
    years = F.explode(F.sequence(F.lit(1), F.lit(max(1, -(-horizon // 12))))).alias("_years")
    base = recent.select("category", "month", "revenue", years).withColumn("month", F.add_months("month", F.col("_years") * 12))
    future = base.where(F.col("month") <= F.add_months(last, horizon))
    return _join_categories(future, growth).select(
        "category", "month", (F.col("revenue") * F.pow("growth", "_years")).alias("forecast_revenue"), "growth")


def revenue_forecast(wh: Warehouse, horizon: int = 12) -> DataFrame:
    """Monthly revenue per category for the ``horizon`` months after the last sales month."""
    return forecast_revenue(wh.staged("monthly_category_revenue", monthly_category_revenue(wh)), horizon)


def backtest_revenue_forecast(monthly: DataFrame, holdout: int = 12) -> DataFrame:
    """Forecast the last ``holdout`` months from the months before; per category actual vs forecast."""
    cutoff = F.add_months(F.lit(monthly.agg(F.max("month")).first()[0]).cast("date"), -holdout)
    train = monthly.where(F.col("month") <= cutoff)
    actual = monthly.where(F.col("month") > cutoff)
    predicted = forecast_revenue(train, holdout)
    return _join_categories(actual, predicted, "month").select(
        "category", "month", "revenue", F.coalesce("forecast_revenue", F.lit(0.0)).alias("forecast_revenue"))


# -- churn model --------------------------------------------------------------------------

CHURN_DAYS = 365
_NUMERIC = ["recency_days", "frequency", "monetary", "tenure_days", "avg_order_value", "age", "age_known"]
_CATEGORICAL = ["gender", "marital_status"]


def churn_features(wh: Warehouse, as_of: dt.date) -> DataFrame:
    """Per customer with an order on or before ``as_of``: order-history and demographic features."""
    fact = wh.gold("fact_sales").where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull()
                                       & (F.col("order_date") <= F.lit(as_of)))
    per = fact.groupBy("customer_key").agg(
        F.max("order_date").alias("_last"), F.min("order_date").alias("_first"),
        F.count_distinct("order_number").alias("frequency"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("double").alias("monetary"))
    dim = wh.gold("dim_customers").select("customer_key", "gender", "marital_status", "birthdate")
    age = sf.whole_years_between("birthdate", F.lit(as_of))
    return per.join(dim, "customer_key", "left").select(
        "customer_key",
        F.datediff(F.lit(as_of), "_last").cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"), "monetary",
        F.datediff(F.lit(as_of), "_first").cast("double").alias("tenure_days"),
        (F.col("monetary") / F.col("frequency")).alias("avg_order_value"),
        F.coalesce(age, F.lit(0)).cast("double").alias("age"),
        age.isNotNull().cast("double").alias("age_known"),
        F.coalesce("gender", F.lit("n/a")).alias("gender"),
        F.coalesce("marital_status", F.lit("n/a")).alias("marital_status"))


def churn_labels(wh: Warehouse, cutoff: dt.date, as_of: dt.date) -> DataFrame:
    """``churned`` = 1 when a customer ordered by ``cutoff`` but not in (cutoff, as_of]."""
    fact = wh.gold("fact_sales").where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    later = fact.where((F.col("order_date") > F.lit(cutoff)) & (F.col("order_date") <= F.lit(as_of))) \
        .select("customer_key").distinct().withColumn("_active", F.lit(1))
    return churn_features(wh, cutoff).join(later, "customer_key", "left") \
        .withColumn("churned", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0)).drop("_active")


def _churn_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"_{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
                for c in _CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"_{c}_idx" for c in _CATEGORICAL],
                            outputCols=[f"_{c}_vec" for c in _CATEGORICAL], handleInvalid="keep")
    logs = VectorAssembler(inputCols=_NUMERIC, outputCol="_numeric")
    scaler = StandardScaler(inputCol="_numeric", outputCol="_scaled", withMean=True, withStd=True)
    assembled = VectorAssembler(inputCols=["_scaled", *[f"_{c}_vec" for c in _CATEGORICAL]], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="churned", maxIter=100, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, logs, scaler, assembled, model])


def _holdout(df: DataFrame, share: int = 5) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by a hash of the customer key: 1 in ``share`` customers held out."""
    test = F.pmod(F.xxhash64("customer_key"), F.lit(share)) == 0
    return df.where(~test), df.where(test)


def train_churn_model(wh: Warehouse) -> tuple[PipelineModel | None, float | None]:
    """Train on customers as they were a year before the load date; return the model and held-out AUC.

    Without customers of that time there is no model, and without held-out ones no AUC.
    """
    as_of = wh.as_of.date()
    cutoff = as_of - dt.timedelta(days=CHURN_DAYS)
    labelled = wh.staged("churn_labels", churn_labels(wh, cutoff, as_of))
    train, test = _holdout(labelled)
    if train.isEmpty():
        return None, None
    model = _churn_pipeline().fit(train)
    if test.isEmpty():
        return model, None
    auc = BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(model.transform(test))
    return model, float(auc) if not math.isnan(auc) else float("nan")


def customer_churn_model(wh: Warehouse) -> DataFrame:
    """Each ordering customer's probability of not ordering in the year after the load date.

    The model learns from history: features as of one year before the load
    date, labelled by whether the customer ordered in the following year.
    Scores use the same features as of the load date.  ``holdout_auc`` is
    the model's area under the ROC curve on held-out customers.  Both are NULL
    if no customer is old enough to learn from.
    """
    model, auc = train_churn_model(wh)
    features = churn_features(wh, wh.as_of.date())
    probability = vector_to_array("probability")[1] if model else F.lit(None).cast("double")
    return (model.transform(features) if model else features).select(
        "customer_key", "recency_days", "frequency", "monetary", probability.alias("churn_probability"),
        F.lit(auc).cast("double").alias("holdout_auc"))
