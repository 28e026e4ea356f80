"""Jobs that ingest messages into the event log, derive ratings from it and enforce retention."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from matinee.execution import cached
from matinee.functions import times
from matinee.jobs.serial_ids import append_with_ids
from matinee.jobs.upkeep import delete_where
from matinee.operators import messages
from matinee.operators.joins import join_summary
from matinee.operators.ordering import SortOrder
from matinee.operators.ratings import implicit_ratings
from matinee.sources.warehouse import Transaction, Warehouse
from matinee.tables import EVENT_MESSAGES, RATINGS, TRACED_EVENTS, USER_EVENTS, Table

logger = logging.getLogger(__name__)

RETENTION = timedelta(days=30)

REJECTED_MESSAGES = Table(
    "rejected_messages", {**EVENT_MESSAGES.types, "reasons": "string"}
)

_RATING_WATERMARK_KEY = "last event with an implicit rating"


def audit_table(consumer: str) -> Table:
    """Return the audit table where a topic consumer records each batch's offsets and size."""
    columns = (
        "batch_id",
        "topic_partition",
        "first_offset",
        "last_offset",
        "records",
        "appended",
    )
    return Table(f"{consumer}_audit", dict.fromkeys(columns, "bigint"))


SUBSCRIBER_AUDIT = audit_table(USER_EVENTS.name)
BACKFILL_AUDIT = audit_table("backfill")


def quarantine_invalid_messages(txn: Transaction, validated_df: DataFrame) -> DataFrame:
    """Quarantine and return the messages that failed validation, preserving their raw bytes."""
    return txn.append(REJECTED_MESSAGES, validated_df.filter(~messages.is_faultless()))


def log_messages(
    txn: Transaction,
    validated_df: DataFrame,
    processed_at: datetime,
    order: SortOrder | None = None,
) -> int:
    """Append valid messages to the event log and quarantine the rest. Return the logged count."""
    events = messages.to_events(validated_df, times.timestamp_literal(processed_at))
    num_logged = append_with_ids(txn, TRACED_EVENTS, events, order)
    quarantine_invalid_messages(txn, validated_df)
    return num_logged


def get_unaudited_messages(topic_messages: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Return the messages outside the offset range audited for their partition."""
    offset_ranges = audit_df.groupBy("topic_partition").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    )
    is_consumed = col("topic_offset").between(col("first_offset"), col("last_offset"))
    joined_df = join_summary(topic_messages, offset_ranges, "topic_partition", "left")
    return joined_df.filter(~is_consumed.eqNullSafe(True)).select(
        topic_messages.columns
    )


def backfill(
    warehouse: Warehouse, topic_messages: DataFrame, run_time: datetime
) -> int:
    """Append a topic's messages to the event log in arrival order and return the logged count.

    Offsets already consumed by the subscriber or an earlier backfill are skipped.
    """
    with warehouse.transaction() as txn:
        for audit in (SUBSCRIBER_AUDIT, BACKFILL_AUDIT):
            topic_messages = get_unaudited_messages(topic_messages, txn.read(audit))
        with cached(messages.check_messages(topic_messages)) as validated_df:
            txn.append(
                BACKFILL_AUDIT,
                messages.offset_ranges(validated_df, messages.is_faultless()),
            )
            num_logged = log_messages(
                txn, validated_df, run_time, ["arrived_at", *messages.POSITION]
            )
    logger.info("Backfilled %d events", num_logged)
    return num_logged


def rate_logged_events(warehouse: Warehouse) -> int:
    """Append a rating for each click and watch logged since the last run and return the count."""
    with warehouse.transaction() as txn:
        events = txn.read(USER_EVENTS).withColumnRenamed("id", "event_id")
        if (watermark := txn.mark(_RATING_WATERMARK_KEY)) is not None:
            events = events.filter(col("event_id") > watermark)
        if (max_event_id := events.agg(F.max("event_id")).first()[0]) is None:
            return 0
        epoch_seconds = unix_seconds("event_timestamp").alias("timestamp")
        actions = events.select("event_id", *messages.REQUEST_FIELDS, epoch_seconds)
        num_appended = append_with_ids(
            txn, RATINGS, implicit_ratings(actions), "event_id"
        )
        txn.set_mark(_RATING_WATERMARK_KEY, max_event_id)
    logger.info("Appended %d implicit ratings", num_appended)
    return num_appended


def expire_events(
    warehouse: Warehouse,
    as_of: datetime,
    retention: timedelta = RETENTION,
    grace_period: timedelta = timedelta(0),
) -> int:
    """Delete events older than ``as_of - retention`` and return the deleted count.

    The log is partitioned by day, so fully expired partitions are dropped and only the cutoff day
    is rewritten. :meth:`Warehouse.free_space` deletes eligible files, subject to ``grace_period``.
    """
    is_expired = col("event_timestamp") < times.timestamp_literal(as_of - retention)
    with warehouse.transaction(rewrite_only=True) as txn:
        num_deleted = delete_where(txn, TRACED_EVENTS, is_expired)
    warehouse.free_space(grace_period)
    logger.info("Removed %d expired events", num_deleted)
    return num_deleted
