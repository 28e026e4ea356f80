"""Expose warehouse tables as temporary SQL views for analysts."""

from matinee.jobs import editing, event_log, gateway, loading, serving, training
from matinee.operators.dashboard import DASHBOARD
from matinee.operators.delivery import REJECTED_LINES
from matinee.operators.sql_routines import register_event_routines
from matinee.sources.warehouse import Snapshot
from matinee.streaming import histories, ingest, monitors, requests
from matinee.tables import MOVIES, RATINGS, USER_EVENTS, USERS

_MAIN_TABLES = (USERS, MOVIES, RATINGS, USER_EVENTS)

PUBLIC_TABLES = (
    *_MAIN_TABLES,
    *(side.indexed for side in training.SIDES),
    *(side.centres for side in training.SIDES),
    serving.ACCOUNT_CARDS,
    serving.CO_LIKED_RECOMMENDATIONS,
    requests.RECOMMENDATION_ANSWERS,
    requests.SERVED_MOVIES,
    DASHBOARD,
    monitors.TRENDING_MOVIES,
    monitors.CLOSED_HOURS,
    monitors.EVENT_TYPE_STATS,
    editing.EDIT_OUTCOMES,
    gateway.GATEWAY_LOG,
    ingest.MESSAGE_ARCHIVE,
    *map(event_log.audit_table, ingest.CONSUMERS),
    event_log.BACKFILL_AUDIT,
    REJECTED_LINES,
    event_log.REJECTED_MESSAGES,
    training.REJECTED_VECTORS,
    *map(loading.rejects_of, _MAIN_TABLES),
)
# Merge-on-read views: each reader combines the partial results written by a streaming job.
MERGED_VIEWS = {
    "user_histories": histories.read_histories,
    "hourly_views": monitors.read_hourly_views,
    "processing_rate": monitors.read_processing_rate,
}


def register_views(snapshot: Snapshot) -> None:
    """Register ``PUBLIC_TABLES`` and ``MERGED_VIEWS`` as temp views, plus the event routines.

    All of them read the same warehouse snapshot. A table that was never written is empty.
    """
    for table in PUBLIC_TABLES:
        snapshot.read(table).createOrReplaceTempView(table.name)
    for name, read_view in MERGED_VIEWS.items():
        read_view(snapshot).createOrReplaceTempView(name)
    register_event_routines(snapshot.read(USER_EVENTS))
