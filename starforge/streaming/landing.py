"""Delivered CSV lines ingested continuously into bronze, with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starforge.sources.landing import accepted_rows, parse_delivery, rejected_lines


def landing_sales_stream(lines: DataFrame, extract: str, folder: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Parse arriving delivery lines of one extract into ``rows/`` and ``rejects/``.

    Both outputs are written per micro-batch into ``batch_id=<id>`` folders,
    replaced if the batch is replayed after a failure, so a restart neither
    loses nor duplicates rows in either output.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_delivery(batch, extract).persist()
        try:
            accepted_rows(parsed, extract).write.mode("overwrite").parquet(f"{folder}/rows/batch_id={batch_id}")
            rejected_lines(parsed).write.mode("overwrite").parquet(f"{folder}/rejects/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
