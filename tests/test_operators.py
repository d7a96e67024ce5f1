"""Generic operators on small rows made up for the test, including NULLs and exact copies."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window, functions as F

from starforge.operators import (
    assign_surrogate_key, checked_broadcast, close_validity, latest_per_key, not_kept_rows, rank_within,
)

D = dt.date


def test_latest_per_key_prefers_newest_and_breaks_ties(spark):
    rows = [(1, D(2020, 1, 1), "a"), (1, D(2021, 1, 1), "b"), (1, None, "c"),
            (2, None, "z"), (3, D(2020, 1, 1), "y"), (3, D(2020, 1, 1), "x"), (3, D(2020, 1, 1), "x")]
    df = spark.createDataFrame(rows, "k int, d date, v string")
    for parts in (1, 3):
        got = sorted(tuple(r) for r in latest_per_key(df.repartition(parts), ["k"], "d").collect())
        assert got == [(1, D(2021, 1, 1), "b"), (2, None, "z"), (3, D(2020, 1, 1), "x")]


def test_not_kept_rows_returns_all_but_one_copy_of_the_chosen(spark):
    rows = [(1, D(2021, 1, 1), "b"), (1, D(2021, 1, 1), "b"), (1, D(2021, 1, 1), "b"), (1, D(2020, 1, 1), "a"),
            (2, None, "z")]
    df = spark.createDataFrame(rows, "k int, d date, v string")
    dropped = sorted(tuple(r) for r in not_kept_rows(df, ["k"], "d").collect())
    assert dropped == [(1, D(2020, 1, 1), "a"), (1, D(2021, 1, 1), "b"), (1, D(2021, 1, 1), "b")]


def test_close_validity(spark):
    rows = [("K", D(2020, 1, 1), 1), ("K", D(2020, 3, 1), 2), ("k ", D(2020, 5, 1), 3),
            ("J", D(2020, 1, 1), 4), ("J", D(2020, 1, 1), 5)]
    df = spark.createDataFrame(rows, "key string, start date, id int")
    want = {1: D(2020, 2, 29), 2: D(2020, 4, 30), 3: None, 4: D(2019, 12, 31), 5: None, 6: None, 7: None}
    df = df.unionByName(spark.createDataFrame([(None, D(2020, 1, 1), 6), ("L", None, 7)], "key string, start date, id int"))
    for per_range in (2, 1000):
        out = close_validity(df.repartition(3), [F.upper(F.rtrim("key"))], ["start", "id"], "start", "end",
                             rows_per_range=per_range)
        assert {r["id"]: r["end"] for r in out.collect()} == want


def test_surrogate_keys_match_a_global_row_number(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([None, 1, 2, 3, 5, 8]), rnd.choice([None, "a", "b", "é", "B"]),
             rnd.choice([None, D(2020, 1, 1), D(2021, 6, 1)])) for _ in range(700)]
    df = spark.createDataFrame(rows, "a int, b string, c date")
    order = ["a", "b", "c"]
    want = df.withColumn("k", F.row_number().over(
        Window.orderBy(*[F.col(c).asc_nulls_first() for c in order]))).collect()
    want = sorted((r["k"], r["a"], r["b"], r["c"]) for r in want)
    for parts, per_range in ((1, 1000), (4, 50), (7, 13)):
        got = assign_surrogate_key(df.repartition(parts), order, "k", rows_per_range=per_range)
        keys = sorted((r["k"], r["a"], r["b"], r["c"]) for r in got.collect())
        assert [k[0] for k in keys] == list(range(1, 701))
        # Same key -> same sort tuple as the global numbering (exact copies are interchangeable).
        assert [k[1:] for k in keys] == [w[1:] for w in want]


def test_checked_broadcast_only_hints_small_sides(spark):
    small = spark.range(10)
    assert "broadcast" in checked_broadcast(small, 100)._jdf.queryExecution().logical().toString().lower()
    big = spark.range(1000)
    assert checked_broadcast(big, 100) is big


def test_surrogate_keys_split_a_large_group_of_copies(spark, tmp_path):
    # 600 identical rows and 100 others, materialised so each row has a stable identity.
    rows = [(1, "same")] * 600 + [(i, f"v{i}") for i in range(100)]
    path = str(tmp_path / "copies")
    spark.createDataFrame(rows, "a int, b string").repartition(3).write.parquet(path)
    scan = spark.read.parquet(path)
    tagged = scan.withColumn("_id", F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")))
    keyed = assign_surrogate_key(tagged, ["a", "b"], "k", rows_per_range=50, tiebreak="_id")
    assert keyed.columns == ["k", "a", "b"]
    got = sorted((r["k"], r["a"], r["b"]) for r in keyed.collect())
    assert [g[0] for g in got] == list(range(1, 701))
    want = sorted(rows, key=lambda r: (r[0], r[1]))
    assert [g[1:] for g in got] == want


def test_rank_within_matches_sql_rank(spark, tmp_path):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([None, "a", "b", "c"]), rnd.choice([None, 1, 2, 2, 3, 5, 8])) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, g string, v int")
    path = str(tmp_path / "rank")
    df.write.parquet(path)
    want = {r["id"]: r["rk"] for r in df.withColumn("rk", F.rank().over(
        Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last()))).collect()}
    for per_range in (1000, 17):
        got = rank_within(spark.read.parquet(path), ["g"], "v", "rk", tiebreak="id", rows_per_range=per_range)
        assert {r["id"]: r["rk"] for r in got.collect()} == want


def test_left_lookup_salts_hot_right_keys_without_changing_the_result(spark, monkeypatch):
    from starforge.operators import lookup

    # One right key holds most right rows; one left key has no match; NULL keys never match.
    right = spark.createDataFrame([("H", i) for i in range(300)] + [("a", 1), ("a", 2), ("b", 3), (None, 4)],
                                  "k string, v int")
    left = spark.createDataFrame([("H", "x"), ("H", "y"), ("a", "z"), ("c", "w"), (None, "n")], "k string, tag string")
    plain = lookup.left_lookup(left, right, F.col("k"), F.col("k"), ["v"], matched="hit", salt_hot_keys=False)
    monkeypatch.setattr(lookup, "HOT_MIN_ROWS", 10)
    assert lookup.hot_keys(right, F.col("k"), min_rows=10) == ["H"]
    salted = lookup.left_lookup(left, right, F.col("k"), F.col("k"), ["v"], matched="hit")
    assert "_lsalt" in salted._jdf.queryExecution().optimizedPlan().toString()
    assert salted.columns == plain.columns
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    assert salted.count() == 2 * 300 + 2 + 1 + 1


def test_small_operators(spark, tmp_path):
    from starforge.operators import drop_null_keys, group_count_having, stamp_load_time, value_counts
    from starforge.sources import table_scan

    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "c"), (2, None)], "k int, v string")
    assert drop_null_keys(df, ["k"]).count() == 3
    groups = group_count_having(df, ["k"], F.col("count") > 1)
    # NULL keys form one group.
    assert sorted((r["k"] if r["k"] is not None else -1, r["count"]) for r in groups.collect()) == [(-1, 2), (1, 2)]
    stamped = stamp_load_time(df, dt.datetime(2025, 1, 1, 6, 30))
    assert stamped.schema["dwh_create_date"].dataType.simpleString() == "timestamp_ntz"
    assert {r["dwh_create_date"] for r in stamped.collect()} == {dt.datetime(2025, 1, 1, 6, 30)}
    counts = value_counts(df, "t", ["v"], clean=lambda name, c: F.upper(c))
    assert sorted((r["value"], r["clean_value"], r["rows"]) for r in counts.collect() if r["value"]) == \
        [("a", "A", 1), ("b", "B", 1), ("c", "C", 2)]
    spark.sql("CREATE SCHEMA IF NOT EXISTS scan_test")
    df.write.mode("overwrite").parquet(str(tmp_path / "t"))
    spark.sql(f"CREATE OR REPLACE VIEW scan_test.t AS SELECT * FROM parquet.`{tmp_path / 't'}`")
    scanned = table_scan(spark, "scan_test.t", {"k": "key", "v": "value"})
    assert scanned.columns == ["key", "value"] and scanned.count() == 5
