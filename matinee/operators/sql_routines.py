"""Temporary views and table functions that let analysts query the event log from SQL."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import analytics
from matinee.operators.ordering import window_group_limit_threshold, salt_bucket_sql
from matinee.tables import USER_EVENTS


def register_event_routines(events: DataFrame) -> None:
    """Create or replace these views and table functions in the session of ``events``:

    - ``event_log``: all events
    - ``user_events_stats``: statistics per event type
    - ``get_recent_events(max_rows = 10)``: the most recently ingested events
    - ``get_user_events(wanted_user, max_rows = 100)``: one user's latest events
    """
    events.createOrReplaceTempView("event_log")
    analytics.event_type_stats(events).createOrReplaceTempView("user_events_stats")
    statements = [
        _latest_events_routine_sql(
            events.sparkSession,
            f"get_recent_events(max_rows INT DEFAULT {analytics.TOP_LIMIT})",
            columns=analytics.PUBLIC_EVENT_COLUMNS,
            time="processed_at",
        ),
        _latest_events_routine_sql(
            events.sparkSession,
            f"get_user_events(wanted_user BIGINT, max_rows INT DEFAULT {analytics.HISTORY_LIMIT})",
            columns=analytics.HISTORY_COLUMNS,
            time="event_timestamp",
            condition="user_id = wanted_user",
        ),
    ]
    for statement in statements:
        events.sparkSession.sql(statement)


def _latest_events_routine_sql(
    spark: SparkSession,
    signature: str,
    columns: list[str],
    time: str,
    condition: str = "TRUE",
) -> str:
    """Build the DDL for a table function that returns the latest ``max_rows`` events.

    ``LIMIT`` cannot take a parameter, but a small row number limit gives the same top-k plan. A
    larger limit would sort all events in one task, so the top rows per salt bucket are selected
    first. The optimizer removes that step from calls that do not need it.
    """
    order_by_sql = f"ORDER BY {time} DESC, id DESC"
    salt_sql = salt_bucket_sql(spark, "id")
    return f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {signature}
        RETURNS TABLE ({", ".join(f"{name} {USER_EVENTS.types[name]}" for name in columns)})
        RETURN SELECT {", ".join(columns)}
        FROM (
            SELECT *, row_number() OVER ({order_by_sql}) AS place
            FROM (
                SELECT *, row_number() OVER (PARTITION BY {salt_sql} {order_by_sql}) AS in_lane
                FROM event_log
                WHERE {condition}
            )
            WHERE max_rows <= {window_group_limit_threshold(spark)} OR in_lane <= max_rows
        )
        WHERE place <= max_rows
    """
