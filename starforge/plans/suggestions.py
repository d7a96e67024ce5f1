"""Likely meanings of ERP customer numbers that match no customer.

Two numbers that differ by one character share a shortened form: the number
itself or what is left of it without one of its characters.  Joining on these
forms finds every such pair without comparing all numbers with each other.
Pairs that share a form but differ by more are then sorted out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from starforge import functions as sf
from starforge.plans import audits
from starforge.plans.refresh import Warehouse


def shortened(text: Column) -> Column:
    """Hashes of ``text`` and of every text that is left when one character is taken out."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    without = F.transform(places, lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substr(text, i + 1))))
    return F.array_distinct(F.array_append(without, F.xxhash64(text)))


def one_change_apart(left: DataFrame, right: DataFrame, left_text: str, right_text: str) -> DataFrame:
    """Distinct texts of both sides that one inserted, removed or replaced character turns into each other.

    A text has a form for each of its characters, so the forms are far larger
    than the tables they come from.  They are always merged, never broadcast.
    """
    sides = [df.select(c).where(F.col(c).isNotNull()).distinct().withColumn("_form", F.explode(shortened(F.col(c))))
             for df, c in ((left, left_text), (right, right_text))]
    return sides[0].join(sides[1].hint("merge"), "_form").where(F.levenshtein(left_text, right_text) == 1) \
        .select(left_text, right_text).distinct()


def orphan_key_suggestions(wh: Warehouse) -> DataFrame:
    """CRM customers whose number differs by one character from an ERP number without a match.

    ``unmatched`` tells that the number's own source knows nothing of the
    suggested customer, which makes the suggestion likelier.
    """
    orphans = audits.erp_orphan_customers(wh).select("source", "cid", sf.key("cid").alias("_orphan"))
    customers = wh.silver("silver_customers").select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"), sf.key("cst_key").alias("_number"))
    near = one_change_apart(orphans, customers, "_orphan", "_number")
    known = reduce(DataFrame.unionByName, [
        wh.silver(table).select(F.lit(source).alias("source"), sf.key("cid").alias("_number"))
        for source, table in (("demographics", "silver_demographics"), ("location", "silver_locations"))])
    found = orphans.join(near, "_orphan").join(customers.hint("merge"), "_number")
    matched = known.join(near.select("_number").distinct(), "_number", "left_semi").distinct().withColumn("_known", F.lit(True))
    return found.join(matched, ["source", "_number"], "left").select(
        "source", "cid", "customer_id", "customer_number", F.col("_known").isNull().alias("unmatched"))
