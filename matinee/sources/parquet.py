"""Batch and streaming readers for Parquet tables in a data directory."""

import math

from pyspark.sql import DataFrame, SparkSession

from matinee.sources.filesystem import HadoopPath
from matinee.tables import Table

MAX_BATCH_BYTES = 64 * 2**30


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of ``table`` under ``data_dir``. It may be a file or a directory."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``table`` with its declared schema."""
    return read_files(spark, table_path(data_dir, table), table)


def read_files(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a Parquet file or directory with the schema of ``table``."""
    return spark.read.schema(table.ddl).parquet(path)


def estimate_batch_count(spark: SparkSession, data_dir: str, table: Table) -> int:
    """Estimate the micro-batches needed to stream ``table`` at ``MAX_BATCH_BYTES`` per batch."""
    return math.ceil(
        HadoopPath(spark, table_path(data_dir, table)).size() / MAX_BATCH_BYTES
    )


def stream_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Stream the existing files of ``table``, then new files as they arrive."""
    # The file stream source only accepts a single file if its path is a glob.
    return stream_files(spark, f"{data_dir}/{{{table.name}.parquet}}", table)


def stream_files(
    spark: SparkSession,
    pattern: str,
    table: Table,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that match a glob, processing any backlog in bounded batches."""
    reader = spark.readStream.schema(table.ddl).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(pattern)
