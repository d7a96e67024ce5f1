"""What customers do over time: how long they wait for the next order, and what they buy in turn."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from starforge.plans.refresh import Warehouse


def order_waits(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """From each of a customer's order dates before ``as_of``: ``days`` to the next one, or to ``as_of`` if still ``open``."""
    dates = fact.where(F.col("customer_key").isNotNull() & (F.col("order_date") < F.lit(as_of))) \
        .select("customer_key", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("customer_key").orderBy("order_date"))  # bounded by the calendar
    return dates.withColumn("next", following).select(
        F.datediff(F.coalesce("next", F.lit(as_of)), "order_date").alias("days"), F.col("next").isNull().alias("open"))


def survival(waits: DataFrame) -> DataFrame:
    """The share of waits that last longer than each length (Kaplan-Meier estimate), with the counts behind it."""
    lengths = waits.groupBy("days").agg(F.count_if(~F.col("open")).alias("ended"), F.count_if("open").alias("still_open"))
    # One row per length in days from here on.
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = lengths.withColumn("at_risk", F.sum(F.col("ended") + F.col("still_open")).over(longer))
    lasting = F.col("at_risk") - F.col("ended")  # 0 for the longest waits only
    logs = F.sum(F.when(lasting > 0, F.ln(lasting / F.col("at_risk")))).over(shorter)
    return counted.select("days", "at_risk", "ended", "still_open",
                          F.when(lasting == 0, 0.0).otherwise(F.exp(logs)).alias("waiting_share"))


def repurchase_survival(wh: Warehouse) -> DataFrame:
    """How likely a customer is still to order again after a number of days without an order."""
    return survival(order_waits(wh.gold("fact_sales"), wh.as_of.date()))


def _completed(bought: dict[str, np.ndarray], item: str, span: int, who: np.ndarray, done: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the customers ``who``, those that bought ``item`` after the day ``done``, and the first such day."""
    times = bought.get(item)
    if times is None:
        return who[:0], done[:0]
    place = np.searchsorted(times, who * span + done, side="right")
    first = times[np.minimum(place, len(times) - 1)]
    found = (place < len(times)) & (first // span == who)
    return who[found], first[found] % span


def _follow(histories: pd.DataFrame, tree: dict, counts: Counter) -> None:
    """Add to ``counts`` how many customers follow each sequence of ``tree``, whose branches are items and whose leaves are numbers."""
    who = np.repeat(np.arange(len(histories)), histories["items"].map(len))
    days = np.concatenate(histories["days"].to_numpy()).astype(np.int64)
    days -= days.min() - 1
    span = int(days.max()) + 1
    times = pd.Series(who * span + days).groupby(np.concatenate(histories["items"].to_numpy()))
    bought = {item: np.sort(own.to_numpy()) for item, own in times}

    def walk(branch: dict, who: np.ndarray, done: np.ndarray) -> None:
        for item, rest in branch.items():
            still, then = _completed(bought, item, span, who, done)
            if not isinstance(rest, dict):
                counts[rest] += len(still)
            elif len(still):
                walk(rest, still, then)

    walk(tree, np.arange(len(histories)), np.zeros(len(histories), np.int64))


def _count_followers(histories: DataFrame, sequences: list[tuple[str, ...]]) -> dict[tuple[str, ...], int]:
    """How many customers follow each of ``sequences``; every task sends one number for each."""
    tree: dict = {}
    for number, sequence in enumerate(sequences):
        branch = tree
        for item in sequence[:-1]:
            branch = branch.setdefault(item, {})
        branch[sequence[-1]] = number

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            if len(batch):
                _follow(batch, tree, counts)
        yield pd.DataFrame({"number": list(counts.keys()), "customers": list(counts.values())}, dtype="int64")

    found = histories.mapInPandas(count, "number long, customers long").groupBy("number").agg(F.sum("customers")).collect()
    return {sequences[number]: customers for number, customers in found}


def _longer(frequent: list[tuple[str, ...]], items: list[str]) -> list[tuple[str, ...]]:
    """Sequences with one more item that can be frequent: all that is left of them without one item is."""
    known = set(frequent)
    return [s for f in frequent for s in ((*f, item) for item in items) if all(s[:i] + s[i + 1:] in known for i in range(len(s) - 1))]


def frequent_sequences(purchases: DataFrame, min_share: float, min_customers: int) -> DataFrame:
    """Lists of two or more items that many customers bought in this order, on later dates each time.

    ``purchases`` holds ``customer``, ``day`` and ``item``.  Each customer's
    history is stored once, bounded by the calendar.  Sequences grow by one item
    per round, and only frequent ones grow on; a round reads the histories and
    counts who follows each candidate, without storing who does.  Only the
    candidates, as many as the result asks for, pass through the driver.
    Returns ``sequence``, ``customers`` and ``share``.
    """
    histories = purchases.dropna().distinct().groupBy("customer").agg(F.collect_list(F.struct("item", F.unix_date("day").alias("day"))).alias("bought")) \
        .select(F.col("bought.item").alias("items"), F.col("bought.day").alias("days")).checkpoint()
    customers = histories.count()
    least = max(min_customers, math.ceil(min_share * customers - 1e-9))
    many = histories.select(F.explode(F.array_distinct("items")).alias("item")).groupBy("item").count().where(F.col("count") >= least)
    items = sorted(r["item"] for r in many.collect())
    frequent, result = [(item,) for item in items], []
    while candidates := _longer(frequent, items):
        counts = {s: n for s, n in _count_followers(histories, candidates).items() if n >= least}
        frequent = list(counts)
        result += [(list(s), n, n / customers) for s, n in counts.items()]
    return purchases.sparkSession.createDataFrame(result, "sequence array<string>, customers long, share double")


def purchase_sequences(wh: Warehouse, min_share: float = 0.2, min_customers: int = 20) -> DataFrame:
    """Product subcategories that at least a fifth of the customers (and 20) bought one after another."""
    names = wh.gold("dim_products").select("product_key", F.trim("subcategory").alias("item")).where("item is not null")
    bought = wh.gold("fact_sales").select(F.col("customer_key").alias("customer"), F.col("order_date").alias("day"), "product_key").dropna()
    return frequent_sequences(bought.join(names, "product_key").select("customer", "day", "item"), min_share, min_customers)
