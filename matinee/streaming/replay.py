"""Replay of historical data through a streaming job in its original order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from matinee.execution import create_scratch_dir
from matinee.operators.ordering import SortOrder
from matinee.sources.filesystem import HadoopPath
from matinee.streaming.sink import await_queries

DEFAULT_NUM_BATCHES = 3

# Number of keys sampled per batch to estimate the range boundaries between batches.
_KEY_SAMPLE_SIZE = 100


def replay_in_order(
    df: DataFrame,
    sort_order: SortOrder,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Stream ``df`` unchanged in roughly equal batches, split on a unique integer ``sort_order``.

    Stored files are unordered, which affects jobs with a watermark or an offset audit. The job is
    started once per batch and resumes from its checkpoint. Order within a batch is irrelevant, so
    no sort or shuffle is needed.
    """
    spark = df.sparkSession
    replay_dir = HadoopPath(spark, create_scratch_dir(spark, "replay"))
    batch_index = _batch_index(df, array(*sort_order), num_batches)
    df.withColumn("waiting", batch_index).write.partitionBy("waiting").parquet(
        str(replay_dir)
    )

    stream = spark.readStream.schema(df.schema).parquet(f"{replay_dir}/released-*")
    for i in range(num_batches):
        if (pending_dir := replay_dir / f"waiting={i}").exists():
            pending_dir.move_to(replay_dir / f"released-{i}")
            await_queries(start_job(stream))


def _batch_index(df: DataFrame, key: Column, num_batches: int) -> Column:
    """Return each row's batch index, based on sampled range boundaries of ``key``."""
    hash_ordered = df.select(key.alias("key")).orderBy(xxhash64("key"))
    sample = sorted(
        row.key for row in hash_ordered.take(_KEY_SAMPLE_SIZE * num_batches)
    )
    boundaries = (
        sample[len(sample) * i // num_batches] for i in range(1, num_batches) if sample
    )
    return sum(((key >= lit(boundary)).cast("int") for boundary in boundaries), lit(0))
