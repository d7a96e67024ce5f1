"""Joins in which a few keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

FREQUENT_KEYS = 1000


def join_totals(rows: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``totals``, which has one row and a row count ``n`` for each ``key``.

    The most frequent keys, a bounded number, are broadcast, so that their rows
    stay where they are; only the others are shuffled.  Pass materialised ``totals``.
    """
    frequent = F.broadcast(totals.orderBy(F.desc("n"), key).limit(FREQUENT_KEYS))
    totals = totals.drop("n")
    return rows.join(frequent.drop("n"), key).unionByName(rows.join(frequent.select(key), key, "left_anti").join(totals, key))
