"""Build the admin dashboard as a nested document and flatten it into rows."""

from collections.abc import Sequence
from datetime import datetime
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, expr, isnotnull, when

from matinee.functions import times
from matinee.operators import analytics
from matinee.operators.catalogue import select_keyed_by_movie_id
from matinee.operators.joins import skew_aware_join
from matinee.operators.ordering import top_rows
from matinee.tables import Table

RECENT_LIMIT = 5
LABEL_LENGTH = 30
# Placeholder label for an empty top movies chart ("no data yet").
NO_DATA_LABEL = "Chưa có dữ liệu"

_CHARTS = ("event_distribution", "top_movies", "views_over_time")

DASHBOARD = Table(
    "dashboard",
    {
        **dict.fromkeys(_CHARTS, "struct<labels array<string>, data array<bigint>>"),
        "totals": "struct<events bigint, users bigint, movies bigint>",
        "recent_events": (
            "array<struct<user_id bigint, movie_title string, event_type string, timestamp string>>"
        ),
        "timestamp": "string",
    },
    file_format="json",
)
_DASHBOARD_ROWS = Table(
    "dashboard_rows",
    {
        "section": "string",
        "position": "int",
        "label": "string",
        "amount": "bigint",
        "user_id": "bigint",
        "event_type": "string",
        "event_time": "string",
    },
)


class ActivitySummary(NamedTuple):
    """Event log summary for the dashboard, computed in batch or maintained by a stream.

    Each row of ``tallies`` holds either the ``events`` count for one ``event_type``, ``movie_id``
    or recent ``hour_start``, or a count of distinct ``users``. The other grouping keys are null.
    """

    tallies: DataFrame
    newest: DataFrame  # Includes at least the latest RECENT_LIMIT events per movie


def aggregate_by_each_key(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute ``agg_exprs`` for each of ``keys`` separately, in a single pass over ``df``."""
    return df.groupingSets([[key] for key in keys], *keys).agg(*agg_exprs)


def summarize_activity(events: DataFrame, as_of: datetime) -> ActivitySummary:
    """Summarize the full event log, with one scan for all counts and one for the latest events."""
    events_with_hour = events.withColumn(
        "hour_start", recent_hour("event_timestamp", as_of)
    )
    keys = ("event_type", "movie_id", "hour_start", "user_id")
    user_count = isnotnull("user_id").cast("bigint")
    counts = aggregate_by_each_key(
        events_with_hour, keys, count("*").alias("events")
    ).withColumn("users", user_count)
    return ActivitySummary(counts, events)


def recent_hour(time_col: str, as_of: datetime) -> Column:
    """Truncate ``time_col`` to the hour; return null if it is over 24 hours before ``as_of``."""
    return when(
        col(time_col) >= times.timestamp_literal(as_of - times.DAY),
        times.truncate_timestamp(time_col, times.HOUR),
    )


def recent_activity(
    events: DataFrame, movies: DataFrame, limit: int = RECENT_LIMIT
) -> DataFrame:
    """Return the latest events for catalogue movies, with titles and formatted timestamps."""
    events_with_title = skew_aware_join(
        events, select_keyed_by_movie_id(movies, "title"), "movie_id"
    )
    return top_rows(
        events_with_title, analytics.latest_first_order(), limit, "position"
    ).select(
        "position",
        "user_id",
        col("title").alias("movie_title"),
        "event_type",
        times.format_timestamp("event_timestamp").alias("timestamp"),
    )


def top_movies_chart(movie_counts: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the ``top_movies`` chart as one row, with truncated titles, most viewed last."""
    return _rank_most_viewed(movie_counts, movies).selectExpr(
        f"{_top_movies_chart_sql()} AS top_movies"
    )


def dashboard_document(
    activity: ActivitySummary, movies: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the full dashboard as a single row with the ``DASHBOARD`` schema.

    The counts and both top-N lists are unioned, then one aggregation selects each chart's rows.
    """
    # Keep the join's null filter from being pushed below the aggregation, which would prevent
    # the two consumers from reusing the same shuffle.
    movie_counts = activity.tallies.withColumn(
        "movie_id", expr("IF(events > 0, movie_id, NULL)")
    )
    recent_events = (
        skew_aware_join(
            activity.newest, select_keyed_by_movie_id(movies, "title"), "movie_id"
        )
        .orderBy(*analytics.latest_first_order())
        .limit(RECENT_LIMIT)
        .withColumn("timestamp", times.format_timestamp("event_timestamp"))
        .selectExpr(
            "struct(event_timestamp, id, struct(user_id, title, event_type, timestamp) AS entry)"
            " AS recent"
        )
    )
    section_exprs = {
        "event_distribution": _chart_agg_sql("event_type", "event_type", "events"),
        "top_movies": _top_movies_chart_sql(),
        "views_over_time": _chart_agg_sql("hour_start", "hour_label", "events"),
        "totals": (
            "struct(ifnull(sum(IF(movie_id IS NULL, 0, events)), 0), ifnull(sum(users), 0),"
            " count(movie_id))"
        ),
        "recent_events": "sort_array(collect_list(recent), false).entry",
    }
    document = (
        activity.tallies.withColumn(
            "hour_label", times.format_hour_minute("hour_start")
        )
        .unionByName(_rank_most_viewed(movie_counts, movies), allowMissingColumns=True)
        .unionByName(recent_events, allowMissingColumns=True)
        .selectExpr(
            *(f"{agg_sql} AS {name}" for name, agg_sql in section_exprs.items())
        )
    )
    return DASHBOARD.conform(
        document.withColumn(
            "timestamp", times.format_iso_timestamp(times.timestamp_literal(as_of))
        )
    )


def chart_rows(document: DataFrame, chart: str) -> DataFrame:
    """Explode one dashboard chart into rows of ``position``, ``label`` and ``amount``."""
    explode_sql = f"posexplode({chart}.labels) AS (index, label)"
    exploded = document.selectExpr(explode_sql, f"{chart}.data AS data")
    return exploded.selectExpr(
        "index + 1 AS position", "label", "data[index] AS amount"
    )


def dashboard_rows(document: DataFrame) -> DataFrame:
    """Flatten the dashboard to one row per section and position, for tools that need a table."""

    def section_sql(name: str, array_sql: str, *values: str) -> str:
        padded = zip_longest(
            _DASHBOARD_ROWS.types.items(),
            (f"'{name}'", "n + 1", *values),
            fillvalue="NULL",
        )
        fields = ", ".join(
            f"CAST({value} AS {data_type}) AS {column}"
            for (column, data_type), value in padded
        )
        return f"transform({array_sql}, (entry, n) -> struct({fields}))"

    total_sql = "array(totals.events, totals.users, totals.movies)[n]"
    event_exprs = (
        "entry.movie_title",
        "NULL",
        "entry.user_id",
        "entry.event_type",
        "entry.timestamp",
    )
    sections = [
        *(
            section_sql(chart, f"{chart}.labels", "entry", f"{chart}.data[n]")
            for chart in _CHARTS
        ),
        section_sql("totals", "array('events', 'users', 'movies')", "entry", total_sql),
        section_sql("recent_events", "recent_events", *event_exprs),
    ]
    return document.selectExpr(f"inline(concat({', '.join(sections)}))")


def _rank_most_viewed(movie_counts: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the top catalogue movies as ``standing`` (sort key), ``short_title`` and ``views``."""
    short_title_sql = f"IF(length(title) > {LABEL_LENGTH}, left(title, {LABEL_LENGTH}) || '...', title)"
    return (
        movie_counts.join(select_keyed_by_movie_id(movies, "title"), "movie_id")
        .orderBy(desc("events"), "movie_id")
        .limit(analytics.TOP_LIMIT)
        .selectExpr(
            "struct(events, ~movie_id) AS standing",
            f"{short_title_sql} AS short_title",
            "events AS views",
        )
    )


def _top_movies_chart_sql() -> str:
    no_data_sql = f"named_struct('labels', array('{NO_DATA_LABEL}'), 'data', array(0L))"
    return f"IF(count(standing) > 0, {_chart_agg_sql('standing', 'short_title', 'views')}, {no_data_sql})"


def _chart_agg_sql(sort_col: str, label_col: str, amount_col: str) -> str:
    """Build SQL that aggregates rows into parallel ``labels`` and ``data`` arrays.

    Rows with a null ``sort_col`` are skipped.
    """
    entry = f"struct({sort_col} AS place, {label_col} AS label, {amount_col} AS amount)"
    entries = f"sort_array(collect_list(IF({sort_col} IS NULL, NULL, {entry})))"
    return f"named_struct('labels', {entries}.label, 'data', {entries}.amount)"
