"""Streaming sink that applies each micro-batch to a warehouse exactly once."""

import logging
from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matinee.execution import cached
from matinee.jobs.upkeep import compact
from matinee.sources.filesystem import HadoopPath
from matinee.sources.warehouse import ConcurrentChange, Transaction, Warehouse

logger = logging.getLogger(__name__)

# Number of batches between compactions of the small segments that a job appends.
COMPACT_EVERY = 50
# How long a running job retains superseded segments for readers of older snapshots.
READER_GRACE_PERIOD = timedelta(days=1)

_POLL_SECONDS = 1


class MicroBatch(NamedTuple):
    """A micro-batch. ``query`` and ``id`` are stable across replays.

    ``size`` is the row count, or None if batch caching is disabled for the job.
    """

    query: str
    id: int
    rows: DataFrame
    size: int | None


def checkpoint_location(warehouse: Warehouse, job_name: str) -> HadoopPath:
    """Return the checkpoint path of a streaming job."""
    return warehouse.root / f"_progress/{job_name}"


def start_job(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    apply_batch: Callable[[Transaction, MicroBatch], object],
    interval: str | None = None,
    output_mode: str = "append",
    *,
    cache: bool = True,
) -> StreamingQuery:
    """Start or resume a job that applies each batch in one transaction.

    The batch id is committed atomically with the batch's changes, so a batch that Spark replays
    after a failure is detected and skipped. See :func:`start_query` for the last three arguments.
    """
    progress_key = f"progress of {job_name}"

    def commit_batch(batch: MicroBatch) -> None:
        with warehouse.transaction() as txn:
            query_id, last_batch_id = txn.mark(progress_key, (batch.query, -1))
            if query_id != batch.query:
                raise RuntimeError(
                    f"{job_name} has lost its checkpoint and would repeat its input"
                )
            if batch.id <= last_batch_id:
                return
            apply_batch(txn, batch)
            if (batch.id + 1) % COMPACT_EVERY == 0:
                for table in txn.appended_tables():
                    compact(txn, table)
            txn.set_mark(progress_key, (batch.query, batch.id))
        warehouse.free_space(READER_GRACE_PERIOD)
        logger.info("%s applied batch %d", job_name, batch.id)

    def commit_with_retry(batch: MicroBatch) -> None:
        try:
            commit_batch(batch)
        except ConcurrentChange as conflict:
            logger.warning("%s tries batch %d again. %s", job_name, batch.id, conflict)
            commit_batch(batch)

    checkpoint = str(checkpoint_location(warehouse, job_name))
    return start_query(
        stream_df, checkpoint, commit_with_retry, interval, output_mode, cache=cache
    )


def start_query(
    stream_df: DataFrame,
    checkpoint: str,
    handle_batch: Callable[[MicroBatch], None],
    interval: str | None = None,
    output_mode: str = "append",
    *,
    cache: bool = True,
) -> StreamingQuery:
    """Start a streaming query that calls ``handle_batch`` for each micro-batch.

    With a trigger ``interval`` such as ``"2 seconds"``, the query runs until stopped. Without one,
    it processes the available data and terminates. By default, each batch is cached and counted
    first; ``cache=False`` is faster for a stateless stream that reads a batch only once or twice.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not cache:
            handle_batch(MicroBatch(query_id, batch_id, batch_df, None))
            return
        # The count also fully evaluates a stateful batch, which Spark needs to commit the state.
        with cached(batch_df):
            handle_batch(MicroBatch(query_id, batch_id, batch_df, batch_df.count()))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. Stop them all if one fails or the wait is interrupted."""
    running = queries
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
