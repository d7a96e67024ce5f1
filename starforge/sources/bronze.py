"""Reading bronze tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.schemas import BRONZE


def row_identity() -> Column:
    """A per-row identity of a Parquet scan: a hash of the file path and row position.

    It tells apart exact copies and stays the same when a lost task is
    recomputed.  Use it on a DataFrame read directly from files.
    """
    return F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read ``<root>/<table>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def read_bronze(spark: SparkSession, root: str, table: str, with_row_id: bool = False) -> DataFrame:
    """A bronze table with exactly its declared columns and types, in order.

    ``with_row_id`` adds ``_row_id``, a per-row identity (see
    :func:`row_identity`).
    """
    df = read_table(spark, root, table)
    schema = BRONZE[table]
    cols = [df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]
    if with_row_id:
        cols.append(row_identity().alias("_row_id"))
    return df.select(*cols)


def read_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet under ``path`` as a stream of appended files.

    ``path`` may be a folder (new files in it become new batches) or a single
    file (streamed from its folder, restricted to that file name).
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.isDirectory(jpath):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())
