"""Event log reports. Every ranking breaks ties on a unique key, so its order is deterministic."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    row_number,
)

from matinee.functions import times
from matinee.operators.catalogue import select_keyed_by_movie_id, movie_cards
from matinee.operators.joins import skew_aware_join
from matinee.operators.ordering import number_rows, top_rows, top_rows_per_key
from matinee.tables import USER_EVENTS

TOP_LIMIT = 10
HISTORY_LIMIT = 100
HISTORY_COLUMNS = ["id", "movie_id", "event_type", "event_timestamp"]
PUBLIC_EVENT_COLUMNS = [name for name in USER_EVENTS.columns if name != "created_at"]

# 2**14 registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# A KLL sketch of this size has a normalised rank error within 0.15% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 2000
_PERCENTILES = (50, 95, 99)


def latest_first_order(timestamp_col: str = "event_timestamp") -> list[Column]:
    """Return sort expressions for descending ``timestamp_col``, breaking ties by descending id."""
    return [desc(timestamp_col), desc("id")]


def latency_micros() -> Column:
    """Return the latency from event time to ingestion time, in microseconds."""
    return times.micros_between("event_timestamp", "processed_at")


def avg_latency() -> Column:
    """Return the aggregate expression for ``avg_latency_seconds``."""
    return (avg(latency_micros()) / times.MICROS_PER_SECOND).alias(
        "avg_latency_seconds"
    )


def count_events(
    events: DataFrame, key: Column | str, count_col: str = "events"
) -> DataFrame:
    """Count events grouped by ``key``."""
    return events.groupBy(key).agg(count("*").alias(count_col))


def event_totals(events: DataFrame) -> DataFrame:
    """Return one row with the event count and exact distinct user and movie counts."""
    return events.agg(
        count("*").alias("events"),
        count_distinct("user_id").alias("users"),
        count_distinct("movie_id").alias("movies"),
    )


def event_type_stats(events: DataFrame) -> DataFrame:
    """Return the event count, exact distinct user and movie counts, and time range per event type."""
    return events.groupBy("event_type").agg(
        count("*").alias("total_events"),
        count_distinct("user_id").alias("unique_users"),
        count_distinct("movie_id").alias("unique_movies"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )


def hourly_views(
    events: DataFrame, as_of: datetime, lookback: timedelta = times.DAY
) -> DataFrame:
    """Count events per clock hour from ``as_of - lookback`` (inclusive), omitting empty hours."""
    recent = events.filter(
        col("event_timestamp") >= times.timestamp_literal(as_of - lookback)
    )
    hour = times.truncate_timestamp("event_timestamp", times.HOUR).alias("hour_start")
    return count_events(recent, hour, "views").select(
        "hour_start", times.format_hour_minute("hour_start").alias("label"), "views"
    )


def processing_rate(
    events: DataFrame, as_of: datetime, lookback: timedelta = times.HOUR
) -> DataFrame:
    """Count events ingested per minute after ``as_of - lookback``, numbered latest minute first."""
    minute = times.truncate_timestamp("processed_at", times.MINUTE).alias(
        "minute_start"
    )
    counts = count_events(
        _filter_after(events, "processed_at", as_of - lookback),
        minute,
        "events_processed",
    )
    latest_first = Window.orderBy(desc("minute_start"))
    return counts.withColumn("position", row_number().over(latest_first))


def ingest_latency(
    events: DataFrame, as_of: datetime, lookback: timedelta = times.HOUR
) -> DataFrame:
    """Return one row with the count and mean latency of events ingested after ``as_of - lookback``."""
    recent = _filter_after(events, "processed_at", as_of - lookback)
    return recent.agg(count("*").alias("events"), avg_latency())


def get_events_since(
    events: DataFrame, as_of: datetime, lookback: timedelta = times.HOUR
) -> DataFrame:
    """Return events with an event time after ``as_of - lookback``, numbered latest first."""
    recent = _filter_after(events, "event_timestamp", as_of - lookback)
    return number_rows(recent, latest_first_order(), "position").rows.select(
        "position", *events.columns
    )


def rank_movies(
    movie_counts: DataFrame, movies: DataFrame, limit: int = TOP_LIMIT
) -> DataFrame:
    """Return the top catalogue movies, given event counts as ``movie_id`` and ``events``."""
    counts = movie_counts.select(
        col("movie_id").alias("id"), col("events").alias("view_count")
    )
    movies_with_counts = (
        movie_cards(movies)
        .select("id", "title", "genres", "poster_url")
        .join(counts, "id")
    )
    return top_rows(movies_with_counts, [desc("view_count"), "id"], limit, "rank")


def trending_movies(
    events: DataFrame, movies: DataFrame, limit: int = TOP_LIMIT
) -> DataFrame:
    """Return the top catalogue movies by event count, aggregating first to avoid joining the log."""
    return rank_movies(count_events(events, "movie_id"), movies, limit)


def top_keys_by_event_count(
    events: DataFrame, key: str, count_col: str, limit: int = TOP_LIMIT
) -> DataFrame:
    """Return the most frequent ``key`` values, including unknown ids, with counts in ``count_col``."""
    return top_rows(
        count_events(events, key, count_col), [desc(count_col), key], limit, "rank"
    )


def recent_events(events: DataFrame, limit: int = TOP_LIMIT) -> DataFrame:
    """Return the most recently ingested events, regardless of event time."""
    public_events = events.select(PUBLIC_EVENT_COLUMNS)
    return top_rows(
        public_events, latest_first_order("processed_at"), limit, "position"
    )


def user_histories(events: DataFrame, limit: int = HISTORY_LIMIT) -> DataFrame:
    """Return the latest events for each user."""
    latest_events = top_rows_per_key(
        events, "user_id", latest_first_order(), limit, "position"
    )
    return latest_events.select("user_id", "position", *HISTORY_COLUMNS)


def events_with_movies(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Build the activity feed: events on catalogue movies, enriched with title and genres."""
    return skew_aware_join(
        events, select_keyed_by_movie_id(movies, "title", "genres"), "movie_id"
    ).select(
        col("id").alias("event_id"),
        "user_id",
        "movie_id",
        "event_type",
        "event_timestamp",
        "title",
        "genres",
    )


def format_public_events(events: DataFrame) -> DataFrame:
    """Format events for external use, with ISO-8601 timestamps and no internal columns."""
    iso_timestamps = {
        name: times.format_iso_timestamp(name)
        for name in ("event_timestamp", "processed_at")
    }
    return events.select(PUBLIC_EVENT_COLUMNS).withColumns(iso_timestamps)


def approx_audience_stats(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct users and movies, per UTC day and for the period ``all``.

    The log is read once: the overall row merges the daily HyperLogLog sketches.
    """
    daily_sketches = events.groupBy(
        times.truncate_timestamp("event_timestamp", times.DAY).alias("day")
    ).agg(
        count("*").alias("events"),
        hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
        hll_sketch_agg("movie_id", _SKETCH_BITS).alias("movies"),
    )
    overall = daily_sketches.agg(
        lit("all").alias("period"),
        coalesce(F.sum("events"), lit(0)).alias("events"),
        hll_union_agg("users").alias("users"),
        hll_union_agg("movies").alias("movies"),
    )
    daily = daily_sketches.select(
        times.format_date("day").alias("period"), "events", "users", "movies"
    )
    return daily.unionByName(overall).select(
        "period",
        "events",
        hll_sketch_estimate("users").alias("approx_users"),
        hll_sketch_estimate("movies").alias("approx_movies"),
    )


def approx_latency_percentiles(events: DataFrame) -> DataFrame:
    """Compute the exact maximum latency and approximate latency percentiles per ingestion hour."""
    hourly_stats = events.groupBy(
        times.truncate_timestamp("processed_at", times.HOUR).alias("hour_start")
    ).agg(
        count("*").alias("events"),
        (F.max(latency_micros()) / times.MICROS_PER_SECOND).alias("max_seconds"),
        kll_sketch_agg_bigint(latency_micros(), _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )

    def estimate_percentile(percentile: int) -> Column:
        micros = kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100))
        return (micros / times.MICROS_PER_SECOND).alias(f"p{percentile}_seconds")

    return hourly_stats.select(
        "hour_start", "events", "max_seconds", *map(estimate_percentile, _PERCENTILES)
    )


def _filter_after(events: DataFrame, timestamp_col: str, start: datetime) -> DataFrame:
    return events.filter(col(timestamp_col) > times.timestamp_literal(start))
