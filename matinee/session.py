"""Build a SparkSession tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Capturing a Python call site for every column slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A catalogue just over the broadcast threshold would make every join shuffle the event log.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Unlike the default INT96, this type has statistics that let timestamp filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing a month or two of daily partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Use RocksDB because the state for exact distinct counts outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "matinee", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster config override ``SQL_DEFAULTS``."""
    builder_config = {**_STARTUP_CONFIG, **(settings or {})}
    spark = SparkSession.builder.appName(name).config(map=builder_config).getOrCreate()
    explicit_config = builder_config | dict(spark.sparkContext.getConf().getAll())
    for key in SQL_DEFAULTS.keys() - explicit_config.keys():
        spark.conf.set(key, SQL_DEFAULTS[key])
    return spark
