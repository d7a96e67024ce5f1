"""Literal cases for every cleansing rule, built from small rows made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starforge import functions as sf

AS_OF = dt.datetime(2025, 1, 1)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, rule, values, dtype="string"):
    return [r[0] for r in one_column(spark, values, dtype).select(rule(F.col("v"))).collect()]


def test_measure_repair_truth_table(spark):
    # (sales, qty, price) -> (sales out, price out)
    cases = [
        ((20, 2, 10), (20, 10)), ((None, 2, 10), (20, 10)), ((0, 2, 10), (20, 10)),
        ((-20, 2, 10), (20, 10)), ((25, 2, 10), (20, 10)), ((20, 2, -10), (20, 10)),
        ((25, 2, -10), (20, 12)), ((None, 2, -10), (20, None)), ((25, 2, None), (25, 12)),
        ((-25, 2, None), (None, -12)), ((None, 2, None), (None, None)), ((20, 2, 0), (0, 0)),
        ((20, 0, None), (20, None)), ((20, None, 10), (20, 10)), ((-20, -2, 10), (-20, 10)),
    ]
    df = spark.createDataFrame([c[0] for c in cases], "s int, q int, p int")
    got = df.select(sf.repair_sales_amount("s", "q", "p"), sf.repair_unit_price("s", "q", "p")).collect()
    assert [tuple(r) for r in got] == [c[1] for c in cases]


def test_decodings(spark):
    assert apply(spark, sf.decode_marital_status, [" s ", "M", "x", "", None]) == \
        ["Single", "Married", "n/a", "n/a", "n/a"]
    assert apply(spark, sf.decode_gender_code, ["f", " female ", "m ", None]) == ["Female", "n/a", "Male", "n/a"]
    assert apply(spark, sf.normalize_gender_text, ["f", " female ", "MALE", "x", None]) == \
        ["Female", "Female", "Male", "n/a", "n/a"]
    assert apply(spark, sf.decode_product_line, ["R ", "s", "t", "", None]) == \
        ["Road", "Other Sales", "Touring", "n/a", "n/a"]
    assert apply(spark, sf.normalize_country, ["de", " USA", "us", " ", None, " peru ", "Germany"]) == \
        ["Germany", "United States", "United States", "n/a", "n/a", "peru", "Germany"]


def test_keys_and_text(spark):
    assert apply(spark, sf.derive_category_id, ["AA-BB-X-1", "AA-BB"]) == ["AA_BB", "AA_BB"]
    assert apply(spark, sf.derive_product_number, ["AA-BB-X-1", "AA-BB"]) == ["X-1", ""]
    assert apply(spark, lambda c: sf.strip_prefix(c, "NAS"), ["NASCU1", "nasCU1", "CU1", "NASNAS1"]) == \
        ["CU1", "CU1", "CU1", "NAS1"]
    assert apply(spark, lambda c: sf.strip_chars(c, "-"), ["C-U-1"]) == ["CU1"]
    # Only spaces are trimmed; tabs stay.
    assert apply(spark, sf.trim_spaces, [" a\t ", None]) == ["a\t", None]
    assert apply(spark, sf.key, ["ab ", " ab"]) == ["AB", " AB"]
    assert apply(spark, sf.untrimmed, ["a ", "a", "\ta", None]) == [True, False, False, False]


def test_cost_and_dates(spark):
    assert apply(spark, sf.default_missing_cost, [None, -1, 5], "int") == [0, -1, 5]
    assert apply(spark, sf.parse_int_date, [20120229, 0, 32154, 2013011, None, 20130230], "int") == \
        [dt.date(2012, 2, 29), None, None, None, None, None]
    assert apply(spark, sf.int_date_is_malformed, [20120229, 0, -20120229, 2013011, None, 20130230], "int") == \
        [False, True, True, True, False, False]
    days = [dt.date(2025, 1, 1), dt.date(1900, 1, 1), dt.date(2025, 1, 2), None]
    assert apply(spark, lambda c: sf.null_future_date(c, AS_OF), days, "date") == \
        [dt.date(2025, 1, 1), dt.date(1900, 1, 1), None, None]


def test_age_in_whole_years(spark):
    births = [dt.date(2000, 1, 1), dt.date(2000, 1, 2), dt.date(2000, 2, 29), dt.date(1999, 12, 31)]
    df = one_column(spark, births, "date")
    got = [r[0] for r in df.select(sf.whole_years_between("v", F.lit(dt.date(2025, 1, 1)))).collect()]
    assert got == [25, 24, 24, 25]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, None)], "a string, b string")
    assert [r[0] for r in df.select(sf.prefer_source("a", "b")).collect()] == ["Male", "Female", "n/a", "n/a"]


def test_sales_inconsistent(spark):
    df = spark.createDataFrame([(20, 2, 10), (20, 2, 0), (None, 1, 1), (21, 2, 10), (-2, -1, 2)], "s int, q int, p int")
    assert [r[0] for r in df.select(sf.sales_inconsistent("s", "q", "p")).collect()] == \
        [False, True, True, True, True]
