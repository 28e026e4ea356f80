"""Partition rows into blocks for work that is compute-intensive relative to its input size."""

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64


def compute_block_count(
    spark: SparkSession, num_rows: int, block_size_range: tuple[int, int]
) -> int:
    """Return a block count that is a multiple of the core count where ``block_size_range`` allows."""
    (min_rows, max_rows), num_cores = (
        block_size_range,
        spark.sparkContext.defaultParallelism,
    )
    return max(
        min(
            num_rows // min_rows, num_cores * math.ceil(num_rows / max_rows / num_cores)
        ),
        1,
    )


def hash_block_id(key: str, num_blocks: int) -> Column:
    """Hash ``key`` to a zero-based block id."""
    return pmod(xxhash64(key), lit(num_blocks)).cast("int")


def explode_block_ids(num_blocks: int) -> Column:
    """Return an expression that replicates each row once per block id."""
    return explode(sequence(lit(0), lit(num_blocks - 1)))
