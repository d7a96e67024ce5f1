"""Refresh runs and the :class:`Warehouse` handle.

A :class:`Warehouse` binds a bronze source folder, an ``as_of`` load time and
a :class:`~starforge.sources.TableStore`.  Silver and gold tables are built
on first use and materialised once per run; later reads come from the
written tables.  The run id is derived from ``as_of``, the bronze files'
sizes and modification times and the library's code, so a rerun with the
same inputs resumes the same run while changed inputs or code start a new
one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from starforge.plans import gold, silver
from starforge.schemas import BRONZE, GOLD_COLUMNS
from starforge.session import shared_dir
from starforge.sources import TableStore, read_bronze
from starforge.sources.store import WriteResult


def _code_fingerprint() -> str:
    """A digest of the code that decides what the warehouse's tables hold."""
    package, digest = Path(__file__).resolve().parents[1], hashlib.sha256()
    for part in ("functions", "operators", "plans", "sources"):
        for path in sorted((package / part).rglob("*.py")):
            digest.update(path.read_bytes())
    digest.update((package / "schemas.py").read_bytes())
    return digest.hexdigest()[:12]


_CODE = _code_fingerprint()

# Session setting naming the folder for warehouse snapshots; by default a
# ``starforge`` folder under ``spark.checkpoint.dir``.
WAREHOUSE_ROOT_CONF = "starforge.warehouse.root"
_OPEN: dict[tuple, "Warehouse"] = {}
_LOCKS: dict[tuple, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()

SILVER_ORDER = ["silver_customers", "silver_products", "silver_sales",
                "silver_demographics", "silver_locations", "silver_categories"]
GOLD_ORDER = ["dim_customers", "dim_products", "fact_sales"]


class RefreshError(RuntimeError):
    """A refresh step failed; the previously published tables stay in place."""


class Warehouse:
    """One warehouse run over a bronze source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.datetime,
                 root: str | None = None, rows_per_range: int = 2_000_000):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.as_of = as_of
        self.rows_per_range = rows_per_range
        base = root or spark.conf.get(WAREHOUSE_ROOT_CONF, None) or f"{shared_dir(spark)}/starforge"
        base = f"{base.rstrip('/')}/{_slug(self.source_dir)}"
        self.store = TableStore(spark, base, self._run_id())
        # Rows written per (layer, table) in this process, counted after each write.
        self.rows: dict[tuple[str, str], int] = {}

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str, as_of: dt.datetime) -> "Warehouse":
        """The session's warehouse for this source and load time; a new one once any source file has changed."""
        ident = (id(spark), source_dir.rstrip("/"), as_of)
        if ident not in _OPEN or _OPEN[ident].store.run_id != _OPEN[ident]._run_id():
            _OPEN[ident] = cls(spark, source_dir, as_of)
        return _OPEN[ident]

    def _run_id(self) -> str:
        digest = hashlib.sha256(f"{self.as_of.isoformat()}|{_CODE}".encode())
        store = TableStore(self.spark, self.source_dir, "")
        for table in [*BRONZE, "landing_lines"]:
            fs, jpath = store._fs(f"{self.source_dir}/{table}.parquet")
            if fs.exists(jpath):
                files = fs.listFiles(jpath, True)  # also inside partition folders
                found = []
                while files.hasNext():
                    status = files.next()
                    found.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
                digest.update("\n".join([table, *sorted(found)]).encode())
        return self.as_of.strftime("%Y%m%dT%H%M%S") + "-" + digest.hexdigest()[:12]

    # -- layers ----------------------------------------------------------------
    def bronze(self, table: str, with_row_id: bool = False) -> DataFrame:
        """A bronze table; ``with_row_id`` adds ``_row_id``, a stable per-row identity."""
        return read_bronze(self.spark, self.source_dir, table, with_row_id=with_row_id)

    def build_silver(self, name: str) -> DataFrame:
        table, build = silver.BUILDERS[name]
        return build(self.bronze(table, with_row_id=True), self.as_of)

    def _lock(self, layer: str, name: str) -> threading.Lock:
        with _LOCKS_GUARD:
            return _LOCKS.setdefault((self.store.root, self.store.run_id, layer, name), threading.Lock())

    def silver(self, name: str) -> DataFrame:
        """The run's materialised silver table ``name`` (e.g. ``silver_sales``)."""
        with self._lock("silver", name):
            if not self.store.is_complete("silver", name):
                self._write(self.build_silver(name), "silver", name)
        return self.store.read("silver", name)

    def once(self, layer: str, name: str) -> DataFrame:
        """A table's rows for a single read: as written if it was, else as computed, so that only needed columns are made."""
        with self._lock(layer, name):
            if self.store.is_complete(layer, name):
                return self.store.read(layer, name)
        if name == "fact_sales":
            return self._fact(self.once("silver", "silver_sales"))
        return self.build_silver(name) if layer == "silver" else self.build_gold(name)

    def _fact(self, sales: DataFrame) -> DataFrame:
        return gold.fact_sales(sales, *self._together(self.gold, "dim_products", "dim_customers"))

    def _together(self, build: Callable[[str], DataFrame], *names: str) -> list[DataFrame]:
        """Build tables that do not need each other at the same time."""
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            return [table.result() for table in [pool.submit(inheritable_thread_target(self.spark)(build), n) for n in names]]

    def _write(self, df: DataFrame, layer: str, name: str) -> None:
        """Write a table of this run and record the write in the audit."""
        result = self.store.write(df, layer, name)
        self.rows[(layer, name)] = result.rows
        self.record(result)

    def record(self, *results: WriteResult) -> None:
        """Add writes to the audit."""
        with self._lock("audit", "audit"):  # appends to one folder exclude each other
            self.store.record_audit(results)

    def publish(self, layer: str, name: str) -> DataFrame:
        """Build ``name`` if needed, point the view ``layer.name`` at it, and return it."""
        df = self.silver(name) if layer == "silver" else self.gold(name)
        self.store.publish(layer, name, [(c, d) for c, _, d in GOLD_COLUMNS[name]] if layer == "gold" else None)
        return df

    def staged(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` once to the run's staging area and read it back (cuts the lineage)."""
        with self._lock("staging", name):
            if not self.store.is_complete("staging", name):
                self.store.write(df, "staging", name, partition_by)
        return self.spark.read.schema(df.schema).parquet(self.store.path("staging", name))

    def build_gold(self, name: str) -> DataFrame:
        if name == "dim_customers":
            sources = self._together(self.silver, "silver_customers", "silver_demographics", "silver_locations")
            unkeyed = self.staged("customers_unkeyed", gold.customers_unkeyed(*sources).drop("_crm_gender", "_erp_matched"))
            return gold.number_customers(unkeyed, self.rows_per_range)
        if name == "dim_products":
            sources = self._together(self.silver, "silver_products", "silver_categories")
            unkeyed = self.staged("products_unkeyed", gold.products_unkeyed(*sources))
            return gold.number_products(unkeyed, self.rows_per_range)
        if name == "fact_sales":
            return self._fact(self.silver("silver_sales"))
        raise KeyError(name)

    def gold(self, name: str) -> DataFrame:
        """The run's materialised gold table ``name``; dimensions and fact share one run."""
        with self._lock("gold", name):
            if not self.store.is_complete("gold", name):
                self._write(self.build_gold(name), "gold", name)
        return self.store.read("gold", name)


def _slug(path: str) -> str:
    tail = "".join(ch if ch.isalnum() else "_" for ch in path.rstrip("/").split("/")[-1])
    return f"{tail}-{hashlib.sha256(path.encode()).hexdigest()[:8]}"


def _write_one(wh: Warehouse, layer: str, name: str, tag: str) -> WriteResult:
    start = time.time()
    try:
        wh.spark.sparkContext.addJobTag(tag)
        df = wh.silver(name) if layer == "silver" else wh.gold(name)
        rows = wh.rows[(layer, name)] if (layer, name) in wh.rows else df.count()
        return WriteResult(layer, name, rows, time.time() - start, "ok")
    except Exception as exc:  # recorded in the audit, then raised by _write_all
        return WriteResult(layer, name, 0, time.time() - start, "failed", f"{type(exc).__name__}: {exc}")


def _write_all(wh: Warehouse, layer: str, names: list[str]) -> list[WriteResult]:
    """Write independent tables as concurrent Spark jobs; the first failure cancels the others and is raised.

    Nothing is published here, so a failure leaves the previous views in place.
    """
    tag, results, failed = f"refresh-{uuid.uuid4().hex}", {}, []
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        for future in as_completed([pool.submit(_write_one, wh, layer, n, tag) for n in names]):
            result = future.result()
            results[result.table] = result
            if result.status != "ok":
                failed.append(result)
                wh.spark.sparkContext.cancelJobsWithTag(tag)
    if failed:
        wh.record(*failed)
        raise RefreshError(f"{layer} table {failed[0].table} failed ({failed[0].error}); "
                           "previous tables stay published")
    return [results[name] for name in names]


_ROWS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                             T.StructField("rows", T.LongType())])


def load_silver(wh: Warehouse) -> DataFrame:
    """Write the six silver tables, then publish them; stop at the first error.

    Returns one row per silver table: ``table_name`` and ``rows``.
    """
    results = _write_all(wh, "silver", SILVER_ORDER)
    for name in SILVER_ORDER:
        wh.store.publish("silver", name)
    return wh.spark.createDataFrame([(r.table, r.rows) for r in results], _ROWS_SCHEMA)


def build_gold(wh: Warehouse) -> DataFrame:
    """Materialise both dimensions and the fact from one run and publish them as ``gold`` views.

    Returns one row per view: ``view_name`` and ``rows``.
    """
    _write_all(wh, "silver", SILVER_ORDER)
    results = _write_all(wh, "gold", ["dim_customers", "dim_products"]) + _write_all(wh, "gold", ["fact_sales"])
    for name in GOLD_ORDER:
        wh.store.publish("gold", name, [(c, d) for c, _, d in GOLD_COLUMNS[name]])
    schema = T.StructType([T.StructField("view_name", T.StringType()), T.StructField("rows", T.LongType())])
    return wh.spark.createDataFrame([(r.table, r.rows) for r in results], schema)


def publish_star_views(wh: Warehouse) -> DataFrame:
    """Publish the star and describe every view column from the catalog."""
    build_gold(wh)
    rows = []
    for name in GOLD_ORDER:
        for pos, col in enumerate(wh.spark.catalog.listColumns(f"gold.{name}"), start=1):
            rows.append((name, col.name, pos, col.dataType, col.description))
    schema = T.StructType([
        T.StructField("view_name", T.StringType()), T.StructField("column_name", T.StringType()),
        T.StructField("position", T.IntegerType()), T.StructField("data_type", T.StringType()),
        T.StructField("description", T.StringType())])
    return wh.spark.createDataFrame(rows, schema).drop("description")


def refresh_warehouse(wh: Warehouse) -> DataFrame:
    """Silver, then gold, then the quality scorecard; returns (layer, table_name, rows)."""
    from starforge.plans import checks

    silver_rows = load_silver(wh)
    gold_rows = build_gold(wh)
    checks.quality_scorecard(wh)
    return (silver_rows.select(F.lit("silver").alias("layer"), "table_name", "rows")
            .unionByName(gold_rows.select(F.lit("gold").alias("layer"),
                                          F.col("view_name").alias("table_name"), "rows")))


def load_audit(wh: Warehouse) -> DataFrame:
    """Refresh silver and gold, then return the audit rows recorded for this run.

    One row per table write: ``layer, table_name, rows, rejected, seconds, status, error``
    (the latest record per table when a run was resumed).
    """
    build_gold(wh)
    audit = wh.store.audit().where(F.col("run_id") == wh.store.run_id)
    from starforge.operators import latest_per_key
    latest = latest_per_key(audit, ["layer", "table_name"], "recorded_at")
    return latest.select("layer", "table_name", "rows", F.coalesce("rejected", F.lit(0)).alias("rejected"), "seconds", "status", "error")
