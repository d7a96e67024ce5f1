"""Lookups (left outer equi-joins) and size-checked broadcasts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after proving the side has at most ``max_rows`` rows.

    The proof reads at most ``max_rows + 1`` rows.  Larger sides are returned
    unhinted; the planner then shuffles them (and adaptive execution may still
    broadcast them after measuring the actual size).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def hashed_or_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast for at most ``max_rows`` rows, else a shuffled hash join, for a side much smaller than the other."""
    checked = checked_broadcast(df, max_rows)
    return df.hint("shuffle_hash") if checked is df else checked


# A right-side key is hot when it holds more than this share of the right rows
# (and at least HOT_MIN_ROWS rows); there can be at most 1 / HOT_SHARE of them.
HOT_SHARE = 0.001
HOT_MIN_ROWS = 10_000
SALTS = 32


def hot_keys(right: DataFrame, key: Column, share: float | None = None, min_rows: int | None = None) -> list:
    """Key values holding more than ``share`` of the rows (and at least ``min_rows``).

    The count per key combines map-side; at most ``1 / share`` keys can
    qualify, so the list returned to the driver is bounded.  All rows are only
    counted if some key has enough of them.  Defaults are the module settings
    ``HOT_SHARE`` and ``HOT_MIN_ROWS``.
    """
    share = HOT_SHARE if share is None else share
    min_rows = HOT_MIN_ROWS if min_rows is None else min_rows
    counted = right.select(key.alias("_k")).where(F.col("_k").isNotNull()).groupBy("_k").count()
    most = counted.where(F.col("count") > min_rows).orderBy(F.desc("count")).limit(int(1 / share)).collect()
    least = int(share * right.count()) if most else 0
    return [r["_k"] for r in most if r["count"] > least]


def left_lookup(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
                columns: Sequence[str | Column], matched: str | None = None,
                salt_hot_keys: bool = True) -> DataFrame:
    """Add ``columns`` of ``right`` to every row of ``left`` by an equi-join on the two keys.

    Left outer semantics: an unmatched row stays once with NULLs, a key that
    matches several right rows multiplies the left row, and NULL keys never
    match.  ``matched`` names an optional boolean column telling whether a
    right row was found.

    Skew: adaptive execution splits a hot key on the left side, but in a left
    outer join it cannot split the right side.  With ``salt_hot_keys``, keys
    holding a large share of the right rows are found first (a bounded list);
    their right rows are spread over ``SALTS`` salts by a hash of the row and
    only the left rows with those keys are replicated once per salt, so each
    (left, right) pair is still produced exactly once.
    """
    extra = [F.lit(True).alias(matched)] if matched else []
    r = right.select(right_key.alias("_lookup_key"), *columns, *extra)
    hot = hot_keys(r, F.col("_lookup_key")) if salt_hot_keys else []
    if not hot:
        out = left.join(r, left_key == F.col("_lookup_key"), "left").drop("_lookup_key")
    else:
        # Rows of hot keys: every right row goes to one salt, every left row to all salts, and an
        # inner join yields each pair once (a hot key always has right rows, so no left row is lost).
        left_hot = F.coalesce(left_key.isin(hot), F.lit(False))
        right_hot = F.col("_lookup_key").isin(hot)
        cold = left.where(~left_hot).join(r.where(~right_hot), left_key == F.col("_lookup_key"), "left") \
            .drop("_lookup_key")
        r_hot = r.where(right_hot).withColumn("_rsalt", F.pmod(F.xxhash64(*r.columns), F.lit(SALTS)).cast("int"))
        l_hot = left.where(left_hot).withColumn("_left_key", left_key) \
            .withColumn("_lsalt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        pair = (F.col("_left_key") == F.col("_lookup_key")) & (F.col("_lsalt") == F.col("_rsalt"))
        hot_rows = l_hot.join(r_hot, pair, "inner").drop("_lsalt", "_rsalt", "_left_key", "_lookup_key")
        out = cold.unionByName(hot_rows.select(*cold.columns))
    return out.withColumn(matched, F.coalesce(F.col(matched), F.lit(False))) if matched else out


def dimension_lookup(rows: DataFrame, dimension: DataFrame, key: str, columns: Sequence[str], common: Sequence[int]) -> DataFrame:
    """Add ``columns`` of the one row of ``dimension`` with the same surrogate ``key`` (1 or more) to every row.

    ``common`` names keys that many rows share (see :func:`hot_keys`); they
    may be any, as they only decide how rows travel.  Their few dimension rows
    are broadcast.  In the join with the whole dimension, rows with such a key
    or none are spread by negative numbers that match nothing, so they never
    gather in one task.
    """
    shared = F.col(key).isin(list(common))
    few = dimension.where(shared).select(F.col(key).alias("_common"), F.struct(*columns).alias("_few"))
    every = dimension.select(F.col(key).alias("_key"), F.struct(*columns).alias("_one"))
    spread = F.when(F.col(key).isNull() | shared, -1 - F.pmod(F.xxhash64(*rows.columns), F.lit(1_000_000))).otherwise(F.col(key))
    return (rows.join(F.broadcast(few), F.col(key) == F.col("_common"), "left").withColumn("_spread", spread)
            .join(every, F.col("_spread") == F.col("_key"), "left")
            .select(*rows.columns, *[F.coalesce(F.col("_few")[c], F.col("_one")[c]).alias(c) for c in columns]))


def stamp_load_time(df: DataFrame, as_of: dt.datetime, name: str = "dwh_create_date") -> DataFrame:
    """Add the load timestamp, one fixed value for the whole run."""
    return df.withColumn(name, F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
