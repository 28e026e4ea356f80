"""Incremental, exact updates to the admin dashboard without rescanning the event log.

Each batch writes a summary segment of roughly its own size, then the dashboard document. The
summary is bounded: a few rows per movie and one per second of the last day, however long the job
runs. Spark's state store tracks seen users so that only new ones are emitted. The catalogue is
joined when the document is built, so deleted movies drop out of the rankings and others move up.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from matinee.functions import times
from matinee.operators import dashboard
from matinee.operators.analytics import HISTORY_COLUMNS, latest_first_order
from matinee.operators.dashboard import DASHBOARD, RECENT_LIMIT
from matinee.operators.ordering import top_rows_per_key
from matinee.sources.warehouse import Transaction, Warehouse
from matinee.streaming.monitors import view_period
from matinee.streaming.pieces import append_segment
from matinee.streaming.sink import MicroBatch, start_job
from matinee.tables import MOVIES, USER_EVENTS

_EVENT_COLUMNS = ["user_id", *HISTORY_COLUMNS]
# Rows with a non-null `id` are a movie's latest events. Rows with non-null `events` are counts.
SUMMARY = USER_EVENTS.projected("dashboard_summary", *_EVENT_COLUMNS).extended(
    period="timestamp", events="bigint", users="bigint"
)


def track_dashboard(
    events: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    clock: times.Clock = times.utc_now,
) -> StreamingQuery:
    """Publish an updated ``dashboard`` document after every batch."""

    def process_batch(txn: Transaction, batch: MicroBatch) -> None:
        as_of = clock()
        append_segment(txn, SUMMARY, batch.rows, partial(_merge_summary, as_of=as_of))
        summary = txn.read(SUMMARY)
        with_hour = summary.withColumn(
            "hour_start", dashboard.recent_hour("period", as_of)
        )
        activity = dashboard.ActivitySummary(
            _aggregate_counts(with_hour, "hour_start"), _extract_events(summary)
        )
        document = dashboard.dashboard_document(activity, txn.read(MOVIES), as_of)
        txn.replace(DASHBOARD, document)

    event_counts = events.selectExpr(
        *_EVENT_COLUMNS, "event_timestamp AS period", "1 AS events"
    )
    updates = event_counts.unionByName(
        _count_new_users(events), allowMissingColumns=True
    )
    return start_job(
        updates, warehouse, DASHBOARD.name, process_batch, interval, "update"
    )


def _count_new_users(events: DataFrame) -> DataFrame:
    """Emit a row with ``users = 1`` for each user first seen in the current batch.

    Unlike ``dropDuplicates``, an aggregation combines a hot key's events before the shuffle.
    ``current_timestamp`` is constant within a micro-batch, so it can identify new users.
    """
    user_batch_times = events.select("user_id", current_timestamp().alias("batch_time"))
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    new_users = user_batch_times.groupBy("user_id").agg(is_new).filter("is_new")
    return new_users.selectExpr("0 AS events", "1 AS users")


def _merge_summary(summary: DataFrame, as_of: datetime) -> DataFrame:
    counts = _aggregate_counts(
        summary.withColumn("period", view_period("period", as_of)), "period"
    )
    latest_events = top_rows_per_key(
        _extract_events(summary), "movie_id", latest_first_order(), RECENT_LIMIT, "rank"
    )
    return counts.unionByName(latest_events, allowMissingColumns=True)


def _aggregate_counts(summary: DataFrame, time_col: str) -> DataFrame:
    """Return event counts per type, per movie and per ``time_col``, plus a total users row."""
    counts = summary.filter("events IS NOT NULL").withColumn(
        "of_users", col("users") > 0
    )
    sums = (F.sum(name).alias(name) for name in ("events", "users"))
    keys = ["event_type", "movie_id", time_col, "of_users"]
    return dashboard.aggregate_by_each_key(counts, keys, *sums).dropna(
        how="all", subset=keys
    )


def _extract_events(summary: DataFrame) -> DataFrame:
    return summary.filter("id IS NOT NULL").select(_EVENT_COLUMNS)
