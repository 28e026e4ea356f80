"""DuckDB reference queries for the final output of the plans in :mod:`matinee.plans.streams`."""

from matinee.plans import analytics_sql, editing_sql
from matinee.plans.common_sql import (
    AS_OF,
    IMPLICIT_RATING,
    LATENCY_MICROS,
    requests_for_route,
    format_utc,
    utc_text,
)
from matinee.plans.messaging_sql import (
    VALIDATED_MESSAGES,
    DECODED_MESSAGES,
    TRACK_ACCOUNT_ACTIONS,
)
from matinee.plans.recommending_sql import PERSONAL_CARDS

STREAM_DASHBOARD = analytics_sql.DASHBOARD_SNAPSHOT
STREAM_TRENDING_MOVIES = analytics_sql.TRENDING_MOVIES
STREAM_EVENT_TYPE_STATS = analytics_sql.EVENT_TYPE_STATS
STREAM_USER_HISTORIES = analytics_sql.USER_HISTORIES
STREAM_MOVIE_PATCHES = editing_sql.PATCH_MOVIES

# Expected output of stream_event_log, excluding the ids and processing times the job assigns.
LOGGED_MESSAGES = f"""
SELECT topic_partition, topic_offset, user_id, movie_id, event_type,
    to_timestamp(timestamp) AS event_timestamp
FROM {VALIDATED_MESSAGES} WHERE reasons = ''
"""

STREAM_IMPLICIT_RATINGS = f"""
SELECT topic_partition, topic_offset, user_id, movie_id, {IMPLICIT_RATING} AS rating,
    CASE WHEN timestamp BETWEEN 0 AND 253402300799 THEN timestamp END AS timestamp
FROM {DECODED_MESSAGES} WHERE event_type IN ('click', 'watch')
"""

STREAM_HOURLY_VIEWS = f"""
SELECT {format_utc("hour", "event_timestamp")} AS hour_start,
    {utc_text("event_timestamp", "%H:00")} AS label, count(*) AS views,
    count(*) FILTER (event_timestamp >= {AS_OF} - INTERVAL 24 HOUR) AS views_last_24h
FROM user_events GROUP BY 1, 2
"""

STREAM_PROCESSING_RATE = f"""
SELECT {format_utc("minute", "processed_at")} AS minute_start, count(*) AS events_processed,
    avg({LATENCY_MICROS}) / 1e6 AS avg_latency_seconds
FROM user_events GROUP BY 1
"""

# Count bounds per window emitted by stream_closed_hours: on-time events (min), all events (max).
CLOSED_HOUR_BOUNDS = f"""
SELECT hour_start, count(*) FILTER (newest_so_far < hour_start + INTERVAL 2 HOUR) AS on_time,
    count(*) AS events
FROM (
    SELECT {format_utc("hour", "event_timestamp")} AS hour_start,
        max(event_timestamp) OVER (ORDER BY processed_at, id) AS newest_so_far
    FROM user_events
)
WHERE hour_start + INTERVAL 2 HOUR <= (SELECT max(event_timestamp) FROM user_events)
GROUP BY hour_start
"""

STREAM_RECOMMENDATION_REQUESTS = f"""
SELECT request_id, account_id, coalesce(position, 0) AS position, cards.movie_id, title
FROM {requests_for_route("recommend")} LEFT JOIN ({PERSONAL_CARDS}) cards USING (account_id)
WHERE account_id IN (SELECT id FROM users)
"""

ACTIONS_TO_LOG_AND_RATINGS = f"""
SELECT user_id, count(*) AS events, count(DISTINCT movie_id) AS movies,
    max({format_utc("second", "requested_at")}) AS last_event, count(*) AS ratings,
    sum({IMPLICIT_RATING}) AS rating_sum
FROM ({TRACK_ACCOUNT_ACTIONS}) GROUP BY user_id
"""
