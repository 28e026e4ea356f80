"""The topic's producer and its consumers: the event log, implicit ratings and a raw archive.

Each consumer has its own checkpoint and an audit table of what each batch read and appended.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from matinee.jobs import event_log
from matinee.jobs.pending import append_new_requests
from matinee.jobs.serial_ids import append_with_ids
from matinee.operators import accounts, messages
from matinee.operators.ratings import IMPLICIT_SCORES, message_ratings
from matinee.operators.requests import select_by_routes
from matinee.sources.topics import LATEST, Topic
from matinee.sources.warehouse import Transaction, Warehouse
from matinee.streaming.sink import MicroBatch, checkpoint_location, start_job
from matinee.tables import (
    EVENT_MESSAGES,
    MOVIES,
    TRACED_EVENTS,
    TRACED_RATINGS,
    USERS,
    WEB_REQUESTS,
    Table,
)

MESSAGE_ARCHIVE = Table(
    "message_archive", {**EVENT_MESSAGES.types, "run_number": "int"}
)

_PUBLISHED_ACTIONS = WEB_REQUESTS.projected(
    "published_actions", "request_id", *accounts.ACTION_COLUMNS
)
_ARCHIVE_RUN_COUNT_KEY = "starts of the message archive"


def publish_actions(
    web_requests: DataFrame,
    warehouse: Warehouse,
    topic: Topic,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish deduplicated clicks and watches, using each account's identity at that time."""

    def process_batch(txn: Transaction, batch: MicroBatch) -> None:
        new_actions = append_new_requests(txn, _PUBLISHED_ACTIONS, batch.rows)
        if not new_actions.isEmpty():
            events = accounts.attribute_actions(
                new_actions, txn.read(USERS), txn.read(MOVIES)
            )
            payloads = messages.encode_events(events, "requested_at")
            topic.publish(payloads, f"{batch.query}-{batch.id}")

    actions = select_by_routes(
        web_requests, accounts.ACTION_ROUTES, *accounts.ACTION_COLUMNS
    )
    return start_job(
        actions,
        warehouse,
        _PUBLISHED_ACTIONS.name,
        process_batch,
        interval,
        cache=False,
    )


def log_events(
    topic_messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append valid messages to the event log, however late, and quarantine invalid ones."""

    def write_batch(txn: Transaction, validated: DataFrame) -> None:
        sort_order = None
        if txn.has(event_log.BACKFILL_AUDIT):
            validated = event_log.get_unaudited_messages(
                validated, txn.read(event_log.BACKFILL_AUDIT)
            )
            # Partitioning may be non-deterministic after a join, so use an explicit sort order.
            sort_order = messages.POSITION
        event_log.log_messages(txn, validated, datetime.now(UTC), sort_order)

    validated = messages.check_messages(topic_messages)
    is_valid = messages.is_faultless()
    return _start_consumer(
        validated, warehouse, TRACED_EVENTS, write_batch, is_valid, interval
    )


def rate_events(
    topic_messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append one rating per click or watch. Unparseable IDs and timestamps become null."""

    def write_batch(txn: Transaction, decoded: DataFrame) -> None:
        append_with_ids(txn, TRACED_RATINGS, message_ratings(decoded))

    decoded = messages.decode_messages(topic_messages).drop("value")
    has_score = col("event_type").isin(*IMPLICIT_SCORES)
    return _start_consumer(
        decoded, warehouse, TRACED_RATINGS, write_batch, has_score, interval
    )


def archive_messages(
    topic_messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Archive every raw message, tagged with the number of the job run that received it."""
    with warehouse.transaction() as txn:
        run_number = txn.mark(_ARCHIVE_RUN_COUNT_KEY, 0) + 1
        txn.set_mark(_ARCHIVE_RUN_COUNT_KEY, run_number)

    def write_batch(txn: Transaction, raw_messages: DataFrame) -> None:
        txn.append(
            MESSAGE_ARCHIVE, raw_messages.withColumn("run_number", lit(run_number))
        )

    return _start_consumer(
        topic_messages, warehouse, MESSAGE_ARCHIVE, write_batch, lit(True), interval
    )


# Consumers are keyed by the name of their target table.
CONSUMERS = {
    TRACED_RATINGS.name: rate_events,
    TRACED_EVENTS.name: log_events,
    MESSAGE_ARCHIVE.name: archive_messages,
}
DEFAULT_CONSUMER = TRACED_RATINGS.name


def subscribe(
    topic: Topic,
    warehouse: Warehouse,
    consumer: str = DEFAULT_CONSUMER,
    starting: str = LATEST,
    interval: str | None = None,
) -> StreamingQuery:
    """Start one of ``CONSUMERS``. On restart, its checkpoint overrides ``starting``."""
    start_consumer = CONSUMERS[consumer]
    stream = topic.subscribe(checkpoint_location(warehouse, consumer), starting)
    return start_consumer(stream, warehouse, interval)


def _start_consumer(
    stream: DataFrame,
    warehouse: Warehouse,
    table: Table,
    write_batch: Callable[[Transaction, DataFrame], None],
    is_accepted: Column,
    interval: str | None,
) -> StreamingQuery:
    """Write and audit each batch. ``is_accepted`` must match the rows ``write_batch`` appends."""

    def process_batch(txn: Transaction, batch: MicroBatch) -> None:
        if batch.size:
            write_batch(txn, batch.rows)
            offset_ranges = messages.offset_ranges(batch.rows, is_accepted)
            audit_records = offset_ranges.withColumn("batch_id", lit(batch.id))
            txn.append(event_log.audit_table(table.name), audit_records)

    return start_job(stream, warehouse, table.name, process_batch, interval)
