"""Column profiles and value frequency tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, functions as F


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: table row count, NULL count and number of distinct non-NULL values.

    Values are compared exactly: every column is unpivoted into (column,
    value-as-text) cells (casts to text are one-to-one for the warehouse's
    types), counted per distinct cell with map-side combining, then summed per
    column.  One scan of the table serves all columns.
    """
    columns = df.columns
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("_c")).select("_c.column_name", "_c.value")
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    stats = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"))
    # One row per column, also for a table without rows.
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "_pos int, column_name string")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return names.join(stats, "column_name", "left").orderBy("_pos").select(
        F.lit(table_name).alias("table_name"), "column_name", count("rows"), count("nulls"), count("distinct_values"))


def value_counts(df: DataFrame, table_name: str, columns: Sequence[str],
                 clean: Callable[[str, Column], Column] | None = None,
                 value_name: str = "value") -> DataFrame:
    """Rows per (column, value); with ``clean``, also what each raw value maps to."""
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias(value_name),
                 *([clean(c, F.col(c)).alias("clean_value")] if clean else []))
        for c in columns])).alias("_c")).select("_c.*")
    keys = ["column_name", value_name] + (["clean_value"] if clean else [])
    return cells.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("rows")) \
        .select(F.lit(table_name).alias("table_name"), *keys, "rows")
