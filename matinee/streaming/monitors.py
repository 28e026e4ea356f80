"""Streaming metrics over the event log.

Only :func:`close_hours` uses a watermark. The other jobs count events however late they arrive.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from matinee.functions import times
from matinee.operators import analytics
from matinee.sources.warehouse import Snapshot, Transaction, Warehouse
from matinee.streaming.pieces import append_segment
from matinee.streaming.sink import MicroBatch, start_job
from matinee.tables import MOVIES, Table

MINUTE_TOTALS = Table(
    "minute_totals",
    {
        "minute_start": "timestamp",
        "events_processed": "bigint",
        "latency_micros": "double",
    },
)
VIEW_COUNTS = Table("view_counts", {"period_start": "timestamp", "views": "bigint"})
CLOSED_HOURS = Table("closed_hours", {"hour_start": "timestamp", "views": "bigint"})
TRENDING_MOVIES = Table(
    "trending_movies",
    {
        "rank": "int",
        "id": "bigint",
        "title": "string",
        "genres": "string",
        "poster_url": "string",
        "view_count": "bigint",
    },
)
EVENT_TYPE_STATS = Table(
    "event_type_stats",
    {
        "event_type": "string",
        "total_events": "bigint",
        "unique_users": "bigint",
        "unique_movies": "bigint",
        "first_event": "timestamp",
        "last_event": "timestamp",
    },
)

_VIEWS_AS_OF_KEY = "time of the last view counts"


def track_processing_rate(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain totals for :func:`read_processing_rate`, writing only each batch's minutes."""

    def process_batch(txn: Transaction, batch: MicroBatch) -> None:
        append_segment(txn, MINUTE_TOTALS, batch.rows, _sum_by_minute)

    increments = events.select(
        times.truncate_timestamp("processed_at", times.MINUTE).alias("minute_start"),
        lit(1).alias("events_processed"),
        analytics.latency_micros().alias("latency_micros"),
    )
    return start_job(
        increments, warehouse, MINUTE_TOTALS.name, process_batch, interval, cache=False
    )


def read_processing_rate(stored: Snapshot) -> DataFrame:
    """Return the events ingested per minute and their average latency as of the last batch."""
    avg_latency = (
        col("latency_micros") / col("events_processed") / times.MICROS_PER_SECOND
    )
    totals = _sum_by_minute(stored.read(MINUTE_TOTALS))
    return totals.select(
        "minute_start", "events_processed", avg_latency.alias("avg_latency_seconds")
    )


def close_hours(
    events: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    watermark_delay: str = "1 hour",
) -> StreamingQuery:
    """Append each hourly window's count to ``closed_hours`` once the watermark passes its end.

    The window's state is then evicted, and any further late events for it are dropped.
    """

    def process_batch(txn: Transaction, batch: MicroBatch) -> None:
        if batch.size:
            txn.append(CLOSED_HOURS, batch.rows.coalesce(1))

    hourly_counts = (
        events.withWatermark("event_timestamp", watermark_delay)
        .groupBy(window("event_timestamp", "1 hour"))
        .agg(count("*").alias("views"))
        .select(col("window.start").alias("hour_start"), "views")
    )
    return start_job(
        hourly_counts, warehouse, CLOSED_HOURS.name, process_batch, interval
    )


def track_trending(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``trending_movies``. The catalogue is joined last so deletes apply immediately."""

    def process_batch(txn: Transaction, batch: MicroBatch) -> None:
        txn.replace(
            TRENDING_MOVIES, analytics.rank_movies(batch.rows, txn.read(MOVIES))
        )

    counts = analytics.count_events(events, "movie_id")
    return start_job(
        counts, warehouse, TRENDING_MOVIES.name, process_batch, interval, "complete"
    )


def track_hourly_views(
    events: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    clock: times.Clock = times.utc_now,
) -> StreamingQuery:
    """Maintain counts for :func:`read_hourly_views`, writing only each batch's time buckets."""

    def process_batch(txn: Transaction, batch: MicroBatch) -> None:
        as_of = clock()
        period = view_period("period_start", as_of).alias("period_start")
        views = F.sum("views").alias("views")
        append_segment(
            txn, VIEW_COUNTS, batch.rows, lambda df: df.groupBy(period).agg(views)
        )
        txn.set_mark(_VIEWS_AS_OF_KEY, as_of.isoformat())

    increments = events.selectExpr("event_timestamp AS period_start", "1 AS views")
    return start_job(
        increments, warehouse, VIEW_COUNTS.name, process_batch, interval, cache=False
    )


def read_hourly_views(stored: Snapshot) -> DataFrame:
    """Return hourly view counts, both in total and within 24 hours of the last batch."""
    as_of = datetime.fromisoformat(
        stored.mark(_VIEWS_AS_OF_KEY, times.utc_now().isoformat())
    )
    recent_views = when(_is_in_last_day("period_start", as_of), col("views")).otherwise(
        0
    )
    return (
        stored.read(VIEW_COUNTS)
        .groupBy(
            times.truncate_timestamp("period_start", times.HOUR).alias("hour_start")
        )
        .agg(F.sum("views").alias("views"), F.sum(recent_views).alias("views_last_24h"))
        .withColumn("label", times.format_hour_minute("hour_start"))
        .select("hour_start", "label", "views", "views_last_24h")
    )


def view_period(time_col: str, as_of: datetime) -> Column:
    """Return the start of the time bucket for a view at ``time_col``.

    The rolling 24-hour cutoff is not aligned to hour boundaries. Views after it are therefore
    bucketed by second, then rolled up by hour once they fall outside the window.
    """
    second, hour = (
        times.truncate_timestamp(time_col, period)
        for period in (times.SECOND, times.HOUR)
    )
    return when(_is_in_last_day(time_col, as_of), second).otherwise(hour)


def track_event_types(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``event_type_stats`` with exact distinct counts of users and movies.

    Spark's state store tracks the users and movies seen per event type. Each batch emits only the
    updated keys, and those seen for the first time increment the stored counts.
    """

    def process_batch(txn: Transaction, batch: MicroBatch) -> None:
        kind, is_new = col("kind"), col("is_new")
        updates = batch.rows.withColumns(
            {
                "total_events": when(kind == "type", col("events")),
                "unique_users": (is_new & (kind == "user_id")).cast("bigint"),
                "unique_movies": (is_new & (kind == "movie_id")).cast("bigint"),
            }
        )
        combined = txn.read(EVENT_TYPE_STATS).union(EVENT_TYPE_STATS.conform(updates))
        merged = combined.groupBy("event_type").agg(
            F.max("total_events").alias("total_events"),
            F.sum("unique_users").alias("unique_users"),
            F.sum("unique_movies").alias("unique_movies"),
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
        )
        txn.replace(EVENT_TYPE_STATS, merged)

    stats = _aggregate_event_stats(events)
    return start_job(
        stats, warehouse, EVENT_TYPE_STATS.name, process_batch, interval, "update"
    )


def _sum_by_minute(totals: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("events_processed", "latency_micros"))
    return totals.groupBy("minute_start").agg(*sums)


def _is_in_last_day(time_col: str, as_of: datetime) -> Column:
    return col(time_col) >= times.timestamp_literal(
        as_of.replace(microsecond=0) - times.DAY
    )


def _aggregate_event_stats(events: DataFrame) -> DataFrame:
    """Compute running totals per event type, and per user and per movie within each type.

    Unlike ``dropDuplicates``, an aggregation combines a hot key's events before the shuffle.
    ``current_timestamp`` is constant within a micro-batch, so it can identify new keys.
    """
    id_cols = ["event_type", "event_timestamp", "batch_time"]
    value_cols = ["type", "user_id", "movie_id"]
    return (
        events.withColumns({"type": lit(0), "batch_time": current_timestamp()})
        .unpivot(id_cols, value_cols, "kind", "key")
        .groupBy("event_type", "kind", "key")
        .agg(
            count("*").alias("events"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
