"""Helpers for testing streaming job failures, restarts and micro-batch replay."""

from contextlib import suppress
from unittest.mock import patch

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter
from matinee.streaming.sink import await_queries


def crash_after_first_batch(start_job):
    """Process one micro-batch, then fail before Spark commits it so it is replayed on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    processed_batch_ids = []

    def failing_foreach_batch(writer, handler):
        def process_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            raise RuntimeError("a crash that is made up for the test")

        return original_foreach_batch(writer, process_then_fail)

    with patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch):
        with suppress(StreamingQueryException):
            await_queries(start_job())
    assert processed_batch_ids
