"""Event ingestion plans: from web requests, through the gateway and topic, to warehouse tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.jobs import event_log, gateway
from matinee.operators import messages
from matinee.operators.messages import MESSAGE_FIELDS, POSITION, REQUEST_FIELDS
from matinee.operators.ratings import normalize_times
from matinee.plans.common import (
    create_scratch_topic,
    create_scratch_warehouse,
    create_seeded_warehouse,
)
from matinee.sources.parquet import read_table
from matinee.tables import (
    EVENT_MESSAGES,
    GATEWAY_REQUESTS,
    MOVIES,
    RATINGS,
    TRACED_EVENTS,
    USER_EVENTS,
    USERS,
    WEB_REQUESTS,
)

BACKFILL_TIME = datetime(2025, 3, 18, tzinfo=UTC)


def track_account_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert account clicks and watches to events and write them as gateway request bodies."""
    warehouse = create_seeded_warehouse(spark, data_dir, USERS, MOVIES)
    posted = gateway.post_actions(warehouse, read_table(spark, data_dir, WEB_REQUESTS))
    return posted.select(
        "request_id", *REQUEST_FIELDS, col("received_at").alias("requested_at")
    )


def gateway_publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate request bodies, publish the accepted ones and return each request's outcome."""
    warehouse = create_scratch_warehouse(spark)
    requests = read_table(spark, data_dir, GATEWAY_REQUESTS)
    gateway.publish_requests(warehouse, requests, create_scratch_topic(spark))
    outcomes = warehouse.read(gateway.GATEWAY_LOG)
    return outcomes.select("request_id", "accepted", "timestamp", "message")


def decode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into its four fields. Malformed messages are kept, with null fields."""
    decoded = messages.decode_messages(read_table(spark, data_dir, EVENT_MESSAGES))
    return decoded.select(*POSITION, *MESSAGE_FIELDS)


def rejected_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid event messages and return them with all rejection reasons."""
    validated = messages.check_messages(read_table(spark, data_dir, EVENT_MESSAGES))
    with create_scratch_warehouse(spark).transaction() as txn:
        return event_log.quarantine_invalid_messages(txn, validated).select(
            *POSITION, "arrived_at", "reasons"
        )


def encode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the event log to a topic and return the messages as a consumer reads them."""
    topic = create_scratch_topic(spark)
    topic.publish(
        messages.encode_events(read_table(spark, data_dir, USER_EVENTS)), "history"
    )
    decoded = messages.decode_messages(topic.read())
    return decoded.select(col("value").cast("string").alias("message"), *MESSAGE_FIELDS)


def backfill_event_log(
    spark: SparkSession, data_dir: str, run_time: datetime = BACKFILL_TIME
) -> DataFrame:
    """Backfill a copy of the event log from the full topic and return the appended events."""
    warehouse = create_seeded_warehouse(spark, data_dir, USER_EVENTS)
    event_log.backfill(warehouse, read_table(spark, data_dir, EVENT_MESSAGES), run_time)
    appended = warehouse.read(TRACED_EVENTS).filter(col("topic_offset").isNotNull())
    return appended.select(USER_EVENTS.columns)


def append_implicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the ratings with an implicit rating appended per logged click or watch."""
    warehouse = create_seeded_warehouse(spark, data_dir, USER_EVENTS, RATINGS)
    event_log.rate_logged_events(warehouse)
    return warehouse.read(RATINGS)


def normalize_rating_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize rating timestamps that mix epoch seconds and epoch milliseconds."""
    return normalize_times(read_table(spark, data_dir, RATINGS))
