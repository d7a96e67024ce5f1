"""Table store with snapshot refreshes and published views.

A refresh never overwrites what readers see.  Each run writes its tables
into a new snapshot folder ``<root>/snapshots/<run_id>/<layer>/<table>``; a
table is complete once Spark's job commit has written its ``_SUCCESS``
marker.  Only after every table of the run is complete are the catalog views
``<layer>.<table>`` re-pointed at the new snapshot, so a failed or stopped
run leaves the previous snapshot readable, never an empty or partial table.
Re-running with the same run id skips tables that are already complete,
which makes a stopped refresh resumable.  (Re-pointing several views is not
one atomic step: a reader querying two views during the switch may see one
old and one new table.)
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T


@dataclass
class WriteResult:
    layer: str
    table: str
    rows: int
    seconds: float
    status: str
    error: str | None = None
    rejected: int = 0


AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("rejected", T.LongType()),
])


class TableStore:
    """Snapshot folders under ``root`` plus catalog views naming the current ones."""

    def __init__(self, spark: SparkSession, root: str, run_id: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id
        self.audit_path = f"{self.root}/audit"

    # -- paths -----------------------------------------------------------------
    def path(self, layer: str, table: str, run_id: str | None = None) -> str:
        return f"{self.root}/snapshots/{run_id or self.run_id}/{layer}/{table}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def exists(self, path: str) -> bool:
        fs, jpath = self._fs(path)
        return bool(fs.exists(jpath))

    def is_complete(self, layer: str, table: str) -> bool:
        return self.exists(self.path(layer, table) + "/_SUCCESS")

    # -- writes ----------------------------------------------------------------
    def write(self, df: DataFrame, layer: str, table: str,
              partition_by: Sequence[str] = (), force: bool = False) -> WriteResult:
        """Write ``df`` as this run's ``layer/table``; skip when already complete.

        The row count is read back from the written Parquet files.  (Counting
        with ``DataFrame.observe`` would save that job, but once a session has
        observed a query some Spark ML evaluators fail to serialise their tasks.)
        """
        start = time.time()
        path = self.path(layer, table)
        if force or not self.is_complete(layer, table):
            # Static overwrite: the snapshot folder belongs to this run, and only a
            # static overwrite leaves the _SUCCESS marker that completes a table.
            writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
        rows = self.spark.read.schema(df.schema).parquet(path).count()
        return WriteResult(layer, table, rows, time.time() - start, "ok")

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, table))

    # -- catalog ---------------------------------------------------------------
    def publish(self, layer: str, table: str, columns: Sequence[tuple[str, str]] | None = None,
                path: str | None = None, select: Sequence[str] = (), where: str = "true") -> str:
        """Point view ``layer.table`` at this run's table; ``columns`` adds descriptions.

        ``path`` names the Parquet folder when it is not this run's copy of the table,
        ``select`` and ``where`` the columns and rows to show when the folder holds more.
        """
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
        path = (path or self.path(layer, table)).replace("`", "``")
        column_list = ""
        if columns:
            parts = [f"`{c}` COMMENT '{d.replace(chr(39), chr(39) * 2)}'" for c, d in columns]
            column_list = " (" + ", ".join(parts) + ")"
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{table}{column_list} AS "
                       f"SELECT {', '.join(select) or '*'} FROM parquet.`{path}` WHERE {where}")
        return f"{layer}.{table}"

    def record_audit(self, results: Sequence[WriteResult]) -> DataFrame:
        """Append one audit row per write to the audit and return them."""
        now = F.current_timestamp().cast("timestamp_ntz")
        rows = [(self.run_id, r.layer, r.table, r.rows, float(r.seconds), r.status, r.error, None, r.rejected)
                for r in results]
        audit = self.spark.createDataFrame(rows, AUDIT_SCHEMA).withColumn("recorded_at", now)
        audit.write.mode("append").parquet(self.audit_path)
        return audit

    def audit(self) -> DataFrame:
        """Every recorded write, with the columns of ``AUDIT_SCHEMA``."""
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_path)


def table_scan(spark: SparkSession, table: str, columns: Sequence[str] | dict[str, str]) -> DataFrame:
    """Read a published table or view (``layer.table``), selecting and renaming columns.

    ``columns`` is a list of names or a mapping from stored name to output name.
    """
    mapping = columns if isinstance(columns, dict) else {c: c for c in columns}
    return spark.table(table).select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
