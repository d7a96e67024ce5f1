"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starforge.llm.frequent import join_totals


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member that each member of ``links`` (``a``, ``b``) can reach.

    Returns ``id`` and ``component`` for every id that has a link to another.
    Links are rewritten in rounds until they form stars around the smallest
    members: first every id's larger neighbours are linked to its smallest
    neighbour, then its smaller ones.  The number of rounds grows with the
    logarithm of the longest chain.  Links are combined before shuffling, and
    those of the ids with most links are never gathered.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .distinct().checkpoint()
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        large = _relink(both, F.col("b") > F.col("a")).checkpoint()
        small = _relink(large, F.lit(True)).checkpoint()
        # Stars: every id has one centre, and no centre is itself linked to something smaller.
        if (small.groupBy("a").count().where("count > 1").isEmpty()
                and small.join(small.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()):
            return small.select(F.col("a").alias("id"), F.col("b").alias("component"))
        edges = small


def _relink(edges: DataFrame, keep) -> DataFrame:
    """Link the neighbours of ``a`` that ``keep`` chooses, and ``a``, to the smallest of ``a`` and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n")).withColumn("low", F.least("a", "low")).checkpoint()
    moved = join_totals(edges.where(keep), least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("a", "low")).where("a <> b") \
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
