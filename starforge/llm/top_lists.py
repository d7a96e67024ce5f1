"""Best lists of many parts, merged into one list per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

BRANCHES = 256


def merge_lists(lists: DataFrame, group: str, k: int) -> DataFrame:
    """The ``k`` first entries of every ``group`` from the sorted lists ``best`` of its parts.

    ``lists`` has the columns ``group``, ``part`` (a number) and ``best`` (an
    array that sorts best first).  Lists are merged as a tree of two levels, so
    no task holds those of all parts.
    """
    for part in (F.pmod("part", F.lit(BRANCHES)), F.lit(0)):
        lists = lists.groupBy(group, part.alias("part")).agg(
            F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
    return lists.select(group, "best")
