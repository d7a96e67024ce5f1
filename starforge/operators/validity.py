"""Validity intervals rebuilt from start dates.

The successor of a version is the next row in the order (entity key,
version order).  Rather than a window per entity, which sorts all versions
of one entity in one task, every row gets its position in that global order
from the parallel range numbering, and the successor is found by a
one-to-one join on position + 1.  An entity with a huge number of versions
is therefore spread over many tasks like any other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from starforge.operators.surrogate import assign_surrogate_key


def close_validity(df: DataFrame, partition_by: Sequence[Column], order_by: Sequence[str],
                   start: str, end_name: str, rows_per_range: int = 2_000_000,
                   tiebreak: str | None = None) -> DataFrame:
    """Add ``end_name``: the next version's start date minus one day; NULL for the last.

    Versions of one entity share the ``partition_by`` values (NULL equal to
    NULL) and are ordered by the columns ``order_by``, ascending with NULL
    first; list enough columns to make the order total.  Two versions with
    the same start get an end before their start, which the validity check
    reports.  ``tiebreak`` optionally names a per-row identity that orders
    exact copies (see :func:`assign_surrogate_key`); it is dropped.  The input
    is evaluated a few times; it should be deterministic.
    """
    keys = [f"_entity{i}" for i in range(len(partition_by))]
    tagged = df.select(*df.columns, *[c.alias(k) for c, k in zip(partition_by, keys)])
    numbered = assign_surrogate_key(tagged, [*keys, *order_by], "_pos", rows_per_range=rows_per_range,
                                    tiebreak=tiebreak)
    successor = numbered.select((F.col("_pos") - 1).alias("_pos"),
                                *[F.col(k).alias(f"_next{k}") for k in keys],
                                F.col(start).alias("_next_start"))
    joined = numbered.join(successor, "_pos", "left")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_next{k}"))
    end = F.when(F.col("_next_start").isNotNull() & same, F.date_sub(F.col("_next_start").cast("date"), 1))
    return joined.select(*[c for c in df.columns if c != tiebreak], end.alias(end_name))
