"""Gap-free surrogate keys 1..N in a given order, computed in parallel.

``row_number()`` over an unpartitioned window moves every row into a single
task.  Instead the rows are partitioned by ranges of the sort columns, sorted
inside each partition and written once with their partition and position.  A
row's key is its position plus the number of rows in the partitions before it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, functions as F

# ``monotonically_increasing_id`` holds the position in its low bits and the partition above them.
POSITION_BITS = 33


def assign_surrogate_key(df: DataFrame, order: Sequence[str], name: str,
                         rows_per_range: int = 2_000_000, tiebreak: str | None = None) -> DataFrame:
    """Prepend ``name``: 1..N without gaps, ascending by ``order``, NULL first.

    ``order`` should make the order total (list every column) so that the
    numbering does not depend on partitioning.  ``tiebreak`` names a column
    that tells apart rows equal in ``order`` (a stable per-row identity); it
    only orders interchangeable copies, but lets a large group of copies spread
    over several partitions.  It is dropped from the result.  The numbered rows
    are checkpointed.
    """
    columns = [F.col(c).asc_nulls_first() for c in [*order, *([tiebreak] if tiebreak else [])]]
    ranges = max(1, math.ceil(df.count() / rows_per_range))
    placed = (df.repartitionByRange(ranges, *columns).sortWithinPartitions(*columns)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    part, position = F.shiftright("_place", POSITION_BITS), F.col("_place").bitwiseAND((1 << POSITION_BITS) - 1)
    # One row per partition.
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    before = accumulate((n for _, n in sizes), initial=0)
    offsets = df.sparkSession.createDataFrame([(p, n) for (p, _), n in zip(sizes, before)], "_part long, _offset long")
    return (placed.join(F.broadcast(offsets), part == F.col("_part"))
            .select((F.col("_offset") + position + 1).cast("long").alias(name), *[c for c in df.columns if c != tiebreak]))


def rank_within(df: DataFrame, group: Sequence[str], value: str, name: str, descending: bool = True,
                tiebreak: str | None = None, rows_per_range: int = 2_000_000) -> DataFrame:
    """Add ``name``: the SQL ``rank()`` of ``value`` within each ``group`` (ties share a rank, gaps follow).

    NULL values rank last; NULL groups form one group.  Rows are numbered in
    (group, value) order in parallel; a row's rank is the first position of
    its (group, value) tie group minus the group's first position, plus one.
    Both first positions are aggregates combined map-side, so a group holding
    a large share of all rows is never sorted in one task.  ``tiebreak``
    names a column that makes the order total (for example a unique key).
    The input is evaluated several times; pass a materialised DataFrame.
    """
    missing = F.col(value).isNull().alias("_rank_missing")
    ordered = (-F.col(value) if descending else F.col(value)).alias("_rank_value")
    tagged = df.select(*df.columns, missing, ordered)
    order = [*group, "_rank_missing", "_rank_value", *([tiebreak] if tiebreak else [])]
    numbered = assign_surrogate_key(tagged, order, "_rank_pos", rows_per_range=rows_per_range)
    group_start = numbered.groupBy(*[F.col(c).alias(f"_gs_{c}") for c in group]) \
        .agg(F.min("_rank_pos").alias("_group_start"))
    tie_cols = [*group, "_rank_value"]
    tie_start = numbered.groupBy(*[F.col(c).alias(f"_ts_{c}") for c in tie_cols]) \
        .agg(F.min("_rank_pos").alias("_tie_start"))

    def same(prefix: str, cols: Sequence[str]) -> Column:
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
        return cond

    with_tie = (numbered.join(group_start, same("_gs_", group), "left")
                .join(tie_start, same("_ts_", tie_cols), "left"))
    rank = (F.col("_tie_start") - F.col("_group_start") + 1).cast("int")
    return with_tie.select(*df.columns, rank.alias(name))
