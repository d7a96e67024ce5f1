"""Days on which a product's revenue is far from usual, kept current as order lines arrive.

The state of a product is its revenue per day, bounded by the calendar.  Products
share their state in groups, as calling Python for each product takes longer than
judging it.  When lines arrive, however late, a product's alerts are judged anew;
those that appear are written with change 1 and those that no longer hold with
change -1.  The alerts in force are the sums of all changes, so nothing written is
ever rewritten.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starforge import functions as sf
from starforge.plans import silver

LEAST_DAYS, DEVIATIONS = 30, 3.0
PRODUCT_GROUPS = 16_384
CHANGES = "product string, day date, revenue long, usual_revenue double, change int"


def alerts_of(days: np.ndarray, revenue: np.ndarray) -> dict[tuple[int, int], float]:
    """The mean of the earlier days for each day (number and revenue) that lies too far from it; ``days`` are sorted."""
    if len(days) <= LEAST_DAYS:
        return {}
    before = np.arange(1, len(days))
    centred = revenue - revenue.mean()  # keeps the squares small
    mean = np.cumsum(centred)[:-1] / before
    spread = np.sqrt(np.maximum(np.cumsum(centred**2)[:-1] / before - mean**2, 0))
    usual = np.cumsum(revenue)[:-1] / before
    far = (before >= LEAST_DAYS) & (np.abs(centred[1:] - mean) > DEVIATIONS * spread * (1 + 1e-12) + 1e-9)
    return {(int(d), int(r)): float(u) for d, r, u in zip(days[1:][far], revenue[1:][far], usual[far])}


def add_revenue(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add the new revenue of a group's products to its state and give the alerts that come or go."""
    kept = {}
    if state.exists:
        names, sizes, days, revenue = state.get
        ends = np.cumsum(np.frombuffer(sizes, np.int64))[:-1]
        kept = dict(zip(json.loads(names), zip(*(np.split(np.frombuffer(x, np.int64), ends) for x in (days, revenue)))))
    new = pd.concat(batches).sort_values("product", kind="stable")
    names, starts = np.unique(new["product"].to_numpy(object), return_index=True)
    changes = []
    for product, new_days, new_revenue in zip(names, *(np.split(new[c].to_numpy(np.int64), starts[1:]) for c in ("day", "revenue"))):
        days, revenue = kept.get(product, (np.zeros(0, np.int64),) * 2)
        earlier = alerts_of(days, revenue)
        days, place = np.unique(np.concatenate([days, new_days]), return_inverse=True)
        total = np.zeros(len(days), np.int64)
        np.add.at(total, place, np.concatenate([revenue, new_revenue]))
        kept[product] = days, total
        now = alerts_of(days, total)
        changes += [(product, *a, u, -1) for a, u in earlier.items() if now.get(a) != u]
        changes += [(product, *a, u, 1) for a, u in now.items() if earlier.get(a) != u]
    state.update((json.dumps(list(kept)), np.array([len(d) for d, _ in kept.values()], np.int64).tobytes(),
                  *(np.concatenate(x).tobytes() for x in zip(*kept.values()))))
    out = pd.DataFrame(changes, columns=["product", "day", "revenue", "usual_revenue", "change"])
    out["day"] = [dt.date(1970, 1, 1) + dt.timedelta(days=int(d)) for d in out["day"]]
    yield out


def _daily(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums per product and day of each batch of rows, so that a hot product sends few rows to its task."""
    for batch in batches:
        yield batch.groupby(["product", "day"], as_index=False)["revenue"].sum()


def revenue_alert_stream(lines: DataFrame, as_of: dt.datetime, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append the changes of alerts to ``output`` as order lines arrive; restarts neither lose nor repeat any."""
    sold = silver.sales(lines, as_of).select(
        sf.key("sls_prd_key").alias("product"), F.unix_date("sls_order_dt").cast("long").alias("day"),
        F.col("sls_sales").cast("long").alias("revenue")).dropna()
    changes = sold.mapInPandas(_daily, "product string, day long, revenue long") \
        .withColumn("group", F.pmod(F.xxhash64("product"), F.lit(PRODUCT_GROUPS))).groupBy("group").applyInPandasWithState(
        add_revenue, CHANGES, "products string, sizes binary, days binary, revenue binary", "append", GroupStateTimeout.NoTimeout)
    writer = changes.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts in force: ``product``, ``day``, ``revenue`` and ``usual_revenue``."""
    columns = ["product", "day", "revenue", "usual_revenue"]
    return spark.read.schema(CHANGES).parquet(folder).groupBy(*columns).agg(F.sum("change").alias("n")).where("n > 0").select(*columns)
