"""Plans that run streaming jobs over all available input and return their output."""

from collections.abc import Callable
from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from matinee.jobs import serving, training
from matinee.jobs.event_log import audit_table
from matinee.jobs.importing import import_delivery
from matinee.operators.audits import reconcile_users
from matinee.operators.dashboard import DASHBOARD, dashboard_rows
from matinee.operators.messages import POSITION
from matinee.plans.common import (
    AS_OF,
    SEED,
    read_source_lines,
    create_scratch_topic,
    create_scratch_warehouse,
    read_tables,
    create_seeded_warehouse,
)
from matinee.sources.parquet import estimate_batch_count, read_table, stream_table
from matinee.sources.topics import EARLIEST
from matinee.sources.warehouse import Warehouse
from matinee.streaming import histories, ingest, monitors, requests
from matinee.streaming.dashboard import track_dashboard
from matinee.streaming.replay import DEFAULT_NUM_BATCHES, replay_in_order
from matinee.streaming.sink import await_queries
from matinee.tables import (
    EDIT_REQUESTS,
    EVENT_MESSAGES,
    MOVIE_EMBEDDINGS,
    MOVIES,
    RATINGS,
    TRACED_EVENTS,
    TRACED_RATINGS,
    USER_EMBEDDINGS,
    USER_EVENTS,
    USERS,
    WEB_REQUESTS,
    Table,
)


def stream_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's valid messages to a new event log and return it."""
    events = _run_stream_to_completion(
        spark, data_dir, EVENT_MESSAGES, ingest.log_events
    ).read(TRACED_EVENTS)
    return events.select(*POSITION, *USER_EVENTS.columns).drop("created_at")


def stream_implicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a rating for each click and watch in the topic to a new table and return it."""
    ratings = _run_stream_to_completion(
        spark, data_dir, EVENT_MESSAGES, ingest.rate_events
    ).read(TRACED_RATINGS)
    return ratings.select(*POSITION, *RATINGS.attributes)


def stream_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic in offset order, across restarts, and return the per-batch audit log."""
    warehouse = create_scratch_warehouse(spark)
    replay_in_order(
        read_table(spark, data_dir, EVENT_MESSAGES),
        ["topic_offset", "topic_partition"],
        partial(ingest.archive_messages, warehouse=warehouse),
        _micro_batch_count(spark, data_dir, EVENT_MESSAGES),
    )
    return warehouse.read(audit_table(ingest.MESSAGE_ARCHIVE.name)).drop("appended")


def stream_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Incrementally update the admin dashboard and return its latest snapshot by section."""
    job = partial(track_dashboard, clock=lambda: as_of)
    return dashboard_rows(
        _run_stream_to_completion(spark, data_dir, USER_EVENTS, job, MOVIES).read(
            DASHBOARD
        )
    )


def stream_hourly_views(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Incrementally update hourly event counts without dropping late events."""
    job = partial(monitors.track_hourly_views, clock=lambda: as_of)
    return monitors.read_hourly_views(
        _run_stream_to_completion(spark, data_dir, USER_EVENTS, job).snapshot()
    )


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log in ingest order, across restarts, and emit finalized hourly windows."""
    warehouse = create_scratch_warehouse(spark)
    replay_in_order(
        read_table(spark, data_dir, USER_EVENTS).select(
            "id", "event_timestamp", "processed_at"
        ),
        [unix_micros("processed_at"), "id"],
        partial(monitors.close_hours, warehouse=warehouse),
        _micro_batch_count(spark, data_dir, USER_EVENTS),
    )
    return warehouse.read(monitors.CLOSED_HOURS)


def stream_processing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update per-minute ingest throughput and average latency."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, USER_EVENTS, monitors.track_processing_rate
    )
    return monitors.read_processing_rate(warehouse.snapshot())


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the top 10 trending catalogue movies."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, USER_EVENTS, monitors.track_trending, MOVIES
    )
    return warehouse.read(monitors.TRENDING_MOVIES)


def stream_event_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update statistics per event type, with exact distinct counts."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, USER_EVENTS, monitors.track_event_types
    )
    return warehouse.read(monitors.EVENT_TYPE_STATS)


def stream_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the 100 most recent events for each user."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, USER_EVENTS, histories.track_histories
    )
    return histories.read_histories(warehouse.snapshot())


def stream_movie_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streaming movie updates into a copy of the catalogue and return it."""
    return _run_stream_to_completion(
        spark, data_dir, EDIT_REQUESTS, requests.patch_movies, MOVIES
    ).read(MOVIES)


def stream_recommendation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of recommendation requests and return all responses."""
    static_tables = (USERS, MOVIES, USER_EMBEDDINGS, MOVIE_EMBEDDINGS)
    warehouse = _run_stream_to_completion(
        spark, data_dir, WEB_REQUESTS, requests.answer_recommendations, *static_tables
    )
    return warehouse.read(requests.RECOMMENDATION_ANSWERS)


def serve_requests_from_index(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Publish the model, serve streaming requests from its index and return all responses."""
    warehouse = create_seeded_warehouse(spark, data_dir, USERS, MOVIES)
    embeddings = read_tables(spark, data_dir, USER_EMBEDDINGS, MOVIE_EMBEDDINGS)
    training.publish_model(warehouse, *embeddings)
    request_stream = stream_table(spark, data_dir, WEB_REQUESTS)
    await_queries(requests.serve_from_index(request_stream, warehouse, seed=seed))
    return warehouse.read(requests.SERVED_MOVIES)


def actions_to_log_and_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream clicks and watches via a topic into the event log and ratings, then reconcile them."""
    topic = create_scratch_topic(spark)
    producer = partial(ingest.publish_actions, topic=topic)
    warehouse = _run_stream_to_completion(
        spark, data_dir, WEB_REQUESTS, producer, USERS, MOVIES
    )
    targets = (USER_EVENTS, RATINGS)
    await_queries(
        *(ingest.subscribe(topic, warehouse, table.name, EARLIEST) for table in targets)
    )
    return reconcile_users(*map(warehouse.read, targets))


def import_to_recommendations(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Import into an empty warehouse, ingest the topic, retrain and return all accounts' cards."""
    warehouse = create_scratch_warehouse(spark)
    import_delivery(warehouse, read_source_lines(spark, data_dir))
    messages = stream_table(spark, data_dir, EVENT_MESSAGES)
    await_queries(
        ingest.log_events(messages, warehouse), ingest.rate_events(messages, warehouse)
    )
    with suppress(training.NoTrainingDataError):
        training.retrain(warehouse)
    return serving.recommend_for_accounts(warehouse, seed)


def _micro_batch_count(spark: SparkSession, data_dir: str, table: Table) -> int:
    return max(DEFAULT_NUM_BATCHES, estimate_batch_count(spark, data_dir, table))


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    source: Table,
    job: Callable,
    *static_tables: Table
) -> Warehouse:
    """Run ``job`` over all of ``source`` in a warehouse seeded with ``static_tables``."""
    warehouse = create_seeded_warehouse(spark, data_dir, *static_tables)
    await_queries(job(stream_table(spark, data_dir, source), warehouse))
    return warehouse
