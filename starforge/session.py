"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the warehouse relies on.  ANSI mode makes overflow and bad casts
# raise instead of silently wrapping; AQE re-plans joins at run time, turns
# small sides into broadcasts after measuring them and splits skewed
# partitions of sort-merge joins.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keeps what streams remember on disk rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "starforge", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for materialised tables and stream progress.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder),
    which on a cluster names shared storage every executor can reach.  There
    is deliberately no fallback to a machine-local temporary folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)")
    return value.rstrip("/")
