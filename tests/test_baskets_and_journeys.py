"""Pairs, sequences, summaries and suggestions compared with plain versions on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.plans import journeys, sketches, suggestions


def test_sequences(spark):
    rng = np.random.default_rng(8)
    start = dt.date(2024, 1, 1)
    rows = [(int(c), start + dt.timedelta(days=int(d)), str(i)) for c, d, i in
            zip(rng.integers(0, 30, 260), rng.integers(0, 12, 260), rng.choice(list("abcd"), 260, p=[.5, .3, .15, .05]))]
    rows += rows[:20] + [(None, start, "a"), (1, None, "a"), (2, start, None)]
    history = defaultdict(list)
    for c, d, i in rows:
        if None not in (c, d, i):
            history[c].append((d, i))

    def follows(bought, sequence):
        done = dt.date.min
        for item in sequence:
            later = [d for d, i in bought if i == item and d > done]
            if not later:
                return False
            done = min(later)
        return True

    want = {}
    for length in range(2, 8):
        for sequence in product("abcd", repeat=length):
            n = sum(follows(b, sequence) for b in history.values())
            if n >= max(5, 0.2 * len(history)):
                want[sequence] = n
    assert max(map(len, want)) > 3
    purchases = spark.createDataFrame(rows, "customer long, day date, item string")
    got = {tuple(r["sequence"]): r["customers"] for r in journeys.frequent_sequences(purchases, 0.2, 5).collect()}
    assert got == want
    assert journeys.frequent_sequences(purchases.where("false"), 0.2, 5).isEmpty()


def test_sequences_are_counted_without_being_stored(spark, tmp_path):
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        rows = spark.range(3000).select(F.col("id").alias("customer"), F.explode(F.sequence(F.lit(0), F.lit(31))).alias("n")) \
            .select("customer", F.date_add(F.lit("2024-01-01"), (F.col("n") / 16).cast("int")).alias("day"), (F.col("n") % 16).cast("string").alias("item"))
        assert {tuple(r) for r in journeys.frequent_sequences(rows, 0.5, 5).select("customers", "share").collect()} == {(3000, 1.0)}
    finally:
        spark.sparkContext.setCheckpointDir(before)
    assert sum(f.stat().st_size for f in tmp_path.rglob("*") if f.is_file()) < 3000 * 32 * 40  # 768,000 customers and sequences need more


def test_summaries_of_any_period(spark):
    rng = np.random.default_rng(6)
    start = dt.date(2024, 1, 1)
    rows = [(f"o{o}", int(c) if c else None, start + dt.timedelta(days=int(o) % 90), int(a) if a else None)
            for o, c, a in zip(rng.integers(0, 4000, 9000), rng.integers(0, 700, 9000), rng.integers(0, 900, 9000))]
    fact = spark.createDataFrame(rows, "order_number string, customer_key long, order_date date, sales_amount int")
    customers = spark.createDataFrame([(i, ["France", None, "Peru"][i % 3]) for i in range(700)], "customer_key long, country string")
    daily = sketches.daily_sketches(fact, customers).where("day >= '2024-01-20'").checkpoint()
    found = {r["country"]: r for r in sketches.summarise(daily, "country").collect()}
    assert set(found) == {"France", "Peru", None}
    for country, r in found.items():
        own = [x for x in rows if (None if x[1] is None else ["France", None, "Peru"][x[1] % 3]) == country and x[2] >= dt.date(2024, 1, 20)]
        buyers = len({x[1] for x in own} - {None})
        assert abs(r["buyers_estimate"] - buyers) <= 0.05 * buyers
        amounts = defaultdict(int)
        for o, _, d, a in own:
            if a is not None:
                amounts[o, d] += a
        values = sorted(amounts.values())
        n, middle = len(values), r["median_estimate"]
        assert r["order_values"] == n and middle in values
        assert bisect_left(values, middle) + 1 <= n / 2 + 0.02 * n + 1 and bisect_right(values, middle) >= n / 2 - 0.02 * n - 1


def test_one_change_apart(spark):
    words = ["", "a", "ab", "ba", "aab", "abb", "CU12", "CU1", "CU21", "XU12", "CU123", "CU1é2", "CUé2", None]

    def apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        long, short = (a, b) if len(a) > len(b) else (b, a)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    left = spark.createDataFrame([(w,) for w in words * 2], "x string")
    right = spark.createDataFrame([(w,) for w in words], "y string")
    got = [tuple(r) for r in suggestions.one_change_apart(left, right, "x", "y").collect()]
    known = [w for w in words if w is not None]
    assert sorted(got) == sorted((a, b) for a in known for b in known if apart(a, b))


def test_shortened_numbers_are_not_broadcast(spark, capsys):
    numbers = spark.range(100).select(F.col("id").cast("string").alias("x"))
    suggestions.one_change_apart(numbers, numbers.toDF("y"), "x", "y").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
