"""Reports on the event log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matinee.jobs.serving import publish_dashboard
from matinee.operators import analytics, dashboard
from matinee.operators.ordering import number_rows, top_rows
from matinee.operators.sql_routines import register_event_routines
from matinee.plans.common import AS_OF, read_tables, create_seeded_warehouse
from matinee.sources.parquet import read_table
from matinee.tables import MOVIES, USER_EVENTS, Table

_ROUTINE_RESULTS = Table(
    "routine_results",
    {
        "routine": "string",
        "position": "int",
        "event_type": "string",
        "id": "bigint",
        "movie_id": "bigint",
        "event_timestamp": "timestamp",
        "total_events": "bigint",
        "unique_users": "bigint",
        "unique_movies": "bigint",
    },
)


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the admin dashboard as one JSON document and return its sections as rows."""
    warehouse = create_seeded_warehouse(spark, data_dir, USER_EVENTS, MOVIES)
    return dashboard.dashboard_rows(publish_dashboard(warehouse, as_of))


def event_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type."""
    return analytics.count_events(_read_events(spark, data_dir), "event_type")


def event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total events, distinct users and distinct movies."""
    return analytics.event_totals(_read_events(spark, data_dir))


def event_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each event type: volume, distinct users and movies, first and last event."""
    return analytics.event_type_stats(_read_events(spark, data_dir))


def hourly_views(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count events in hourly buckets over the last 24 hours."""
    return analytics.hourly_views(_read_events(spark, data_dir), as_of)


def processing_rate(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the events ingested in each minute of the last hour."""
    return analytics.processing_rate(_read_events(spark, data_dir), as_of)


def ingest_latency(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the mean latency of the events ingested in the last hour."""
    return analytics.ingest_latency(_read_events(spark, data_dir), as_of)


def events_last_hour(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List the events with an event time in the last hour, newest first."""
    return analytics.get_events_since(_read_events(spark, data_dir), as_of)


def trending_movies(
    spark: SparkSession, data_dir: str, limit: int = analytics.TOP_LIMIT
) -> DataFrame:
    """Rank the catalogue movies with the most events, by default the top ten."""
    return analytics.trending_movies(
        *read_tables(spark, data_dir, USER_EVENTS, MOVIES), limit
    )


def top_movies_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bar chart rows for the ten most viewed movies: truncated labels, top movie last."""
    events, movies = read_tables(spark, data_dir, USER_EVENTS, MOVIES)
    chart = dashboard.top_movies_chart(
        analytics.count_events(events, "movie_id"), movies
    )
    return dashboard.chart_rows(chart, "top_movies")


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten user ids by event count."""
    return analytics.top_keys_by_event_count(
        _read_events(spark, data_dir), "user_id", "event_count"
    )


def top_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten movie ids by event count, including ids missing from the catalogue."""
    return analytics.top_keys_by_event_count(
        _read_events(spark, data_dir), "movie_id", "interaction_count"
    )


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently ingested events."""
    return analytics.recent_events(_read_events(spark, data_dir))


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest events on catalogue movies, with their titles."""
    return dashboard.recent_activity(*read_tables(spark, data_dir, USER_EVENTS, MOVIES))


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 events for each user."""
    return analytics.user_histories(_read_events(spark, data_dir))


def events_with_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the activity feed: every event on a catalogue movie, with title and genres."""
    return analytics.events_with_movies(
        *read_tables(spark, data_dir, USER_EVENTS, MOVIES)
    )


def public_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the event log with ISO-8601 timestamps and drop internal columns."""
    return analytics.format_public_events(_read_events(spark, data_dir))


def approx_audience_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts per day and overall."""
    return analytics.approx_audience_stats(_read_events(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail ingest latency per hour."""
    return analytics.approx_latency_percentiles(_read_events(spark, data_dir))


def sql_event_routines(
    spark: SparkSession, data_dir: str, history_limit: int = 50
) -> DataFrame:
    """Register and run the SQL routines: statistics, recent events and the top user's history."""
    events = _read_events(spark, data_dir)
    register_event_routines(events)
    top_user = analytics.top_keys_by_event_count(
        events, "user_id", "events", limit=1
    ).first()
    stats = spark.sql("SELECT * FROM user_events_stats")
    recent = spark.sql("SELECT * FROM get_recent_events()")
    history = spark.sql(
        "SELECT * FROM get_user_events(:user, :max_rows)",
        args={"user": top_user and top_user.user_id, "max_rows": history_limit},
    )
    ingest_order = analytics.latest_first_order("processed_at")
    results = {
        "stats": number_rows(stats, ["event_type"], "position").rows,
        "recent": top_rows(recent, ingest_order, analytics.TOP_LIMIT, "position"),
        "user": top_rows(
            history, analytics.latest_first_order(), history_limit, "position"
        ),
    }
    stats, recent, history = (
        _ROUTINE_RESULTS.conform(df.withColumn("routine", lit(routine)))
        for routine, df in results.items()
    )
    return stats.union(recent).union(history)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, USER_EVENTS)
