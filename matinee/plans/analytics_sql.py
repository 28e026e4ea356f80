"""DuckDB reference queries for the plans in :mod:`matinee.plans.analytics`."""

from matinee.plans.common_sql import AS_OF, LATENCY_MICROS, POSTER, format_utc, utc_text

EVENT_DISTRIBUTION = (
    "SELECT event_type, count(*) AS events FROM user_events GROUP BY event_type"
)

EVENT_TOTALS = """
SELECT count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies
FROM user_events
"""

EVENT_TYPE_STATS = """
SELECT event_type, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
    count(DISTINCT movie_id) AS unique_movies, min(event_timestamp) AS first_event,
    max(event_timestamp) AS last_event
FROM user_events GROUP BY event_type
"""

HOURLY_VIEWS = f"""
SELECT {format_utc("hour", "event_timestamp")} AS hour_start,
    {utc_text("event_timestamp", "%H:00")} AS label, count(*) AS views
FROM user_events WHERE event_timestamp >= {AS_OF} - INTERVAL 24 HOUR
GROUP BY 1, 2
"""

PROCESSING_RATE = f"""
SELECT *, row_number() OVER (ORDER BY minute_start DESC)::INT AS position
FROM (
    SELECT {format_utc("minute", "processed_at")} AS minute_start, count(*) AS events_processed
    FROM user_events WHERE processed_at > {AS_OF} - INTERVAL 1 HOUR
    GROUP BY 1
)
"""

INGEST_LATENCY = f"""
SELECT count(*) AS events, avg({LATENCY_MICROS}) / 1e6 AS avg_latency_seconds
FROM user_events WHERE processed_at > {AS_OF} - INTERVAL 1 HOUR
"""

EVENTS_LAST_HOUR = f"""
SELECT row_number() OVER (ORDER BY event_timestamp DESC, id DESC) AS position, *
FROM user_events WHERE event_timestamp > {AS_OF} - INTERVAL 1 HOUR
"""

TRENDING_MOVIES = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, movies.id)::INT AS rank, movies.id, title, genres,
    {POSTER} AS poster_url, count(*) AS view_count
FROM user_events JOIN movies ON movies.id = movie_id
GROUP BY movies.id, title, genres, movies.poster_url
QUALIFY rank <= 10
"""

TOP_MOVIES_CHART = f"""
WITH top AS ({TRENDING_MOVIES})
SELECT row_number() OVER (ORDER BY rank DESC)::INT AS position,
    CASE WHEN length(title) > 30 THEN left(title, 30) || '...' ELSE title END AS label,
    view_count AS amount
FROM top
UNION ALL SELECT 1, 'Chưa có dữ liệu', 0 WHERE NOT EXISTS (FROM top)
"""

TOP_USERS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS rank, user_id,
    count(*) AS event_count
FROM user_events GROUP BY user_id QUALIFY rank <= 10
"""

TOP_MOVIE_IDS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, movie_id)::INT AS rank, movie_id,
    count(*) AS interaction_count
FROM user_events GROUP BY movie_id QUALIFY rank <= 10
"""

RECENT_EVENTS = """
SELECT row_number() OVER (ORDER BY processed_at DESC, id DESC)::INT AS position,
    * EXCLUDE (created_at)
FROM user_events QUALIFY position <= 10
"""

RECENT_ACTIVITY = f"""
SELECT row_number() OVER (ORDER BY event_timestamp DESC, user_events.id DESC)::INT AS position,
    user_id, title AS movie_title, event_type,
    {utc_text("event_timestamp", "%Y-%m-%d %H:%M:%S")} AS timestamp
FROM user_events JOIN movies ON movies.id = movie_id
QUALIFY position <= 5
"""

DASHBOARD_SNAPSHOT = f"""
SELECT 'event_distribution' AS section, row_number() OVER (ORDER BY event_type)::INT AS position,
    event_type AS label, events AS amount
FROM ({EVENT_DISTRIBUTION})
UNION ALL SELECT 'top_movies', * FROM ({TOP_MOVIES_CHART})
UNION ALL SELECT 'views_over_time', row_number() OVER (ORDER BY hour_start)::INT, label, views
FROM ({HOURLY_VIEWS})
UNION ALL SELECT 'totals', unnest([1, 2, 3]), unnest(['events', 'users', 'movies']),
    unnest([events, users, movies])
FROM ({EVENT_TOTALS})
UNION ALL BY NAME
SELECT 'recent_events' AS section, position, movie_title AS label, user_id, event_type,
    timestamp AS event_time
FROM ({RECENT_ACTIVITY})
"""

USER_HISTORIES = """
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp DESC, id DESC)::INT
        AS position,
    id, movie_id, event_type, event_timestamp
FROM user_events QUALIFY position <= 100
"""

EVENTS_WITH_MOVIES = """
SELECT user_events.id AS event_id, user_id, movie_id, event_type, event_timestamp, title, genres
FROM user_events JOIN movies ON movies.id = movie_id
"""

_ISO_FORMAT = "%Y-%m-%dT%H:%M:%S.%f"

PUBLIC_EVENT_RECORDS = f"""
SELECT id, user_id, movie_id, event_type,
    replace({utc_text("event_timestamp", _ISO_FORMAT)}, '.000000', '') AS event_timestamp,
    replace({utc_text("processed_at", _ISO_FORMAT)}, '.000000', '') AS processed_at
FROM user_events
"""

SQL_EVENT_ROUTINES = f"""
SELECT 'recent' AS routine, position, event_type, id, movie_id, event_timestamp
FROM ({RECENT_EVENTS})
UNION ALL
SELECT 'user', position, event_type, id, movie_id, event_timestamp
FROM ({USER_HISTORIES}) JOIN ({TOP_USERS}) USING (user_id)
WHERE rank = 1 AND position <= 50
UNION ALL BY NAME
SELECT 'stats' AS routine, row_number() OVER (ORDER BY event_type)::INT AS position, event_type,
    total_events, unique_users, unique_movies
FROM ({EVENT_TYPE_STATS})
"""

# The exact counts that approx_audience_stats estimates.
EXACT_AUDIENCE_STATS = f"""
SELECT coalesce(day, 'all') AS period, count(*) AS events, count(DISTINCT user_id) AS users,
    count(DISTINCT movie_id) AS movies
FROM (SELECT *, {utc_text("event_timestamp", "%Y-%m-%d")} AS day FROM user_events)
GROUP BY ROLLUP (day)
"""

# The latencies whose percentiles approx_latency_percentiles estimates.
SORTED_LATENCIES_PER_HOUR = f"""
SELECT {format_utc("hour", "processed_at")} AS hour_start,
    list_sort(list({LATENCY_MICROS} / 1e6)) AS latencies
FROM user_events GROUP BY 1
"""
