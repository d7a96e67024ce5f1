"""Upserting raw customer records, arriving in batches, into a current-customer table.

The table is a Parquet folder partitioned by batch.  A batch keeps, per customer
id, the record that ranks highest under the silver choice rule (newest create
date, NULL lowest, then the first by the other columns), and the same rule
chooses among the batches when the table is read.  So the result is the same
whatever the split or order of the batches, merging a batch again changes
nothing, and a replayed batch replaces its own partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.operators import latest_per_key
from starforge.plans import silver
from starforge.schemas import BRONZE

_COLUMNS = BRONZE["crm_cust_info"].fieldNames()


def merge_batch(folder: str, batch: DataFrame, batch_id: int) -> None:
    """Merge ``batch`` (raw bronze records) into the table, as its partition ``batch_id``."""
    records = batch.select(*_COLUMNS).where(F.col("cst_id").isNotNull())
    latest_per_key(records, ["cst_id"], "cst_create_date").write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def merge_customer_batches(records: DataFrame, folder: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of arriving raw customer records into the table under ``folder``."""
    writer = records.writeStream.foreachBatch(lambda batch, batch_id: merge_batch(folder, batch, batch_id)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_merged_customers(spark: SparkSession, folder: str, as_of: dt.datetime) -> DataFrame:
    """The current customers, cleansed as the silver customer table."""
    return silver.customers(spark.read.schema(BRONZE["crm_cust_info"]).parquet(folder).select(*_COLUMNS), as_of)
