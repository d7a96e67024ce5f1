"""Order lines cleansed and aggregated as they arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge import functions as sf
from starforge.plans import silver
from starforge.schemas import BRONZE
from starforge.sources.bronze import read_stream


def read_sales_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Bronze order lines appended under ``path`` (Parquet), as a typed stream."""
    raw = read_stream(spark, path, files_per_batch)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                        for f in BRONZE["crm_sales_details"].fields])


def silver_sales_stream(lines: DataFrame, as_of: dt.datetime, output: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Cleanse each arriving line exactly as the batch silver load does and append it to ``output``.

    ``as_of`` is fixed for the whole stream.  Nothing is dropped for lateness:
    the cleansing is per row and keeps no state.  The file sink records every
    committed batch in its log, so restarts neither lose nor duplicate rows.
    """
    writer = (silver.sales(lines, as_of).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)


_MONTHLY = "month date, revenue long, units long, orders long"


def _monthly(changes: DataFrame) -> DataFrame:
    return changes.groupBy("month").agg(*[F.sum(c).cast("long").alias(c) for c in ("revenue", "units", "orders")])


def monthly_sales_stream(lines: DataFrame, as_of: dt.datetime, folder: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep per-month revenue, units and distinct orders current as lines arrive.

    Each micro-batch appends what it adds to every month it touches, a row for
    each, to ``changes/batch_id=<id>``, so a late line corrects its own month
    however old it is and no batch reads what earlier ones wrote.  Which orders
    a month has already counted is kept in the stream's state.  A replayed batch
    rewrites the same folder, which keeps the result exactly-once.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        _monthly(batch).coalesce(1).write.mode("overwrite").parquet(f"{folder}/changes/batch_id={batch_id}")

    sold = silver.sales(lines, as_of).withColumn("month", sf.month_start("sls_order_dt"))
    sums = sold.select("month", F.col("sls_sales").cast("long").alias("revenue"), F.col("sls_quantity").cast("long").alias("units"),
                       F.lit(0).cast("long").alias("orders"))
    none = F.lit(None).cast("long")
    orders = sold.where("sls_ord_num is not null").select("month", "sls_ord_num").dropDuplicates() \
        .select("month", none.alias("revenue"), none.alias("units"), F.lit(1).cast("long").alias("orders"))
    writer = sums.union(orders).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The current monthly table: ``month, revenue, units, orders``."""
    return _monthly(spark.read.schema(_MONTHLY).parquet(f"{folder}/changes"))
