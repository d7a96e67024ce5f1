"""Reading delivered CSV files as numbered lines.

The delivery parser works on ``(file_name, line_no, line)`` rows.  This
reader produces them from files on any Hadoop-compatible storage.  Lines are
split at line feeds only, so carriage returns stay part of the line as the
parser expects.  All files are read by one scan.  A line's number is its
position within its block of the file plus the lines of all blocks before it,
so no file has to fit in one task; only the line counts of the blocks are
gathered.  A byte-order mark at the start of a file is dropped (it can only
precede the header line).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

LINES_SCHEMA = "file_name string, line_no long, line string"


def read_delivery_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The lines of the given files as ``file_name, line_no, line`` (line numbers from 1)."""
    if not paths:
        return spark.createDataFrame([], LINES_SCHEMA)
    lines = spark.read.option("lineSep", "\n").text(list(paths)).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_id"))  # consecutive within a block
    blocks = lines.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.partitionBy("_file").orderBy("_block")) - F.col("_lines")
    return lines.join(blocks.withColumn("_before", before), ["_file", "_block"]).select(
        "file_name", (F.col("_id") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "line")
