"""Incremental and streaming variants of the warehouse loads.

All of them use Structured Streaming with a checkpoint folder, so a stopped
stream resumes from its recorded progress.  Outputs are exactly-once: either
Spark's file sink (which commits files through its own log) or a
``foreachBatch`` writer that writes each micro-batch into a folder named by
its batch id, so a replayed batch overwrites its own earlier attempt.
"""

from starforge.streaming.sales import (
    monthly_sales_stream, silver_sales_stream, read_monthly_sales,
)
from starforge.streaming.landing import landing_sales_stream
from starforge.streaming.customers import merge_customer_batches, merge_batch, read_merged_customers

__all__ = ["silver_sales_stream", "monthly_sales_stream", "read_monthly_sales",
           "landing_sales_stream", "merge_customer_batches", "merge_batch", "read_merged_customers"]
