"""DuckDB reference queries for the plans in :mod:`matinee.plans.messaging`."""

from matinee.plans.common_sql import IMPLICIT_RATING, epoch_second


def _json_integer_field(name: str) -> str:
    return f"""CASE WHEN json_type(body, '$.{name}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(body, '$.{name}') AS BIGINT) END AS {name}"""


DECODED_MESSAGES = f"""(
    SELECT topic_partition, topic_offset, arrived_at, body IS NOT NULL AS is_object,
        {_json_integer_field("user_id")},
        {_json_integer_field("movie_id")},
        CASE WHEN json_type(body, '$.event_type') = 'VARCHAR'
            THEN json_extract_string(body, '$.event_type') END AS event_type,
        {_json_integer_field("timestamp")}
    FROM (
        SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body
        FROM (SELECT *, try(decode(value)) AS text FROM event_messages)
    )
)"""

VALIDATED_MESSAGES = f"""(
    SELECT *, CASE WHEN NOT is_object THEN 'not_json_object' ELSE concat_ws(',',
        CASE WHEN user_id IS NULL THEN 'user_id' END,
        CASE WHEN movie_id IS NULL THEN 'movie_id' END,
        CASE WHEN length(event_type) <= 50 THEN NULL ELSE 'event_type' END,
        CASE WHEN timestamp BETWEEN 0 AND 253402300799 THEN NULL ELSE 'timestamp' END
    ) END AS reasons
    FROM {DECODED_MESSAGES}
)"""

TRACK_ACCOUNT_ACTIONS = """
SELECT DISTINCT request_id, coalesce(nullif(dataset_user_id, 0), id) AS user_id, movie_id,
    route AS event_type, requested_at
FROM web_requests JOIN users ON id = account_id
WHERE (route = 'click' AND movie_id <> 0)
    OR (route = 'watch' AND dataset_user_id <> 0 AND movie_id IN (SELECT id FROM movies))
"""

DECODE_EVENT_MESSAGES = f"""
SELECT topic_partition, topic_offset, user_id, movie_id, event_type, timestamp
FROM {DECODED_MESSAGES}
"""

REJECTED_EVENT_MESSAGES = f"""
SELECT topic_partition, topic_offset, arrived_at, reasons
FROM {VALIDATED_MESSAGES} WHERE reasons <> ''
"""

ENCODE_EVENT_MESSAGES = f"""
SELECT to_json(members)::VARCHAR AS message, *
FROM (
    SELECT user_id, movie_id, event_type, {epoch_second("event_timestamp")} AS timestamp
    FROM user_events
) members
"""

BACKFILL_EVENT_LOG = f"""
SELECT (SELECT coalesce(max(id), 0) FROM user_events)
        + row_number() OVER (ORDER BY arrived_at, topic_partition, topic_offset) AS id,
    user_id, movie_id, event_type, to_timestamp(timestamp) AS event_timestamp,
    TIMESTAMPTZ '2025-03-18 00:00:00+00' AS processed_at, processed_at AS created_at
FROM {VALIDATED_MESSAGES} WHERE reasons = ''
"""

APPEND_IMPLICIT_RATINGS = f"""
SELECT * FROM ratings
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM ratings) + row_number() OVER (ORDER BY id),
    user_id, movie_id, {IMPLICIT_RATING}, {epoch_second("event_timestamp")}
FROM user_events WHERE event_type IN ('click', 'watch')
"""

NORMALIZE_RATING_TIMES = """
SELECT id,
    CASE WHEN timestamp BETWEEN 0 AND 253402300799 THEN 'seconds'
        WHEN timestamp BETWEEN 0 AND 253402300799999 THEN 'milliseconds'
        ELSE 'unknown' END AS unit,
    CASE unit WHEN 'seconds' THEN timestamp WHEN 'milliseconds' THEN timestamp // 1000 END
        AS epoch_seconds,
    to_timestamp(epoch_seconds) AS rated_at, epoch_seconds * 1000 AS epoch_millis
FROM ratings
"""
