"""Building blocks of data-quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all present."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.where(cond) if cond is not None else df


def group_count_having(df: DataFrame, keys: Sequence[str | Column], predicate: Column,
                       count_name: str = "count") -> DataFrame:
    """Rows per key group (NULL keys form one group), keeping the groups ``predicate`` accepts."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    return counted.where(predicate)


def duplicate_or_null_keys(df: DataFrame, key: str, count_name: str = "record_count") -> DataFrame:
    """Key values that are NULL or occur on more than one row, with their row counts."""
    return group_count_having(df, [key], (F.col(count_name) > 1) | F.col(key).isNull(), count_name)


def duplicated_values(df: DataFrame, key: Column | str, key_name: str,
                      count_name: str = "duplicate_count") -> DataFrame:
    """Values of ``key`` occurring more than once, with their counts."""
    k = F.col(key) if isinstance(key, str) else key
    counted = df.groupBy(k.alias(key_name)).agg(F.count(F.lit(1)).alias(count_name))
    return counted.where(F.col(count_name) > 1)


def distinct_sorted(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns``, sorted ascending with NULL first."""
    return df.select(*columns).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in columns])
