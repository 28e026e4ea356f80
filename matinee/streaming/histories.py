"""Incremental maintenance of each user's latest events.

Rewriting all histories on every batch would get more expensive over time. Instead, each batch
appends only its own latest events per user. Segments are merged on read and occasionally compacted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matinee.operators.analytics import HISTORY_COLUMNS, HISTORY_LIMIT, user_histories
from matinee.sources.warehouse import Snapshot, Transaction, Warehouse
from matinee.streaming.sink import MicroBatch, start_job
from matinee.tables import USER_EVENTS, Table

_HISTORIES = Table(
    "user_histories",
    {
        "user_id": "bigint",
        "position": "int",
        **{name: USER_EVENTS.types[name] for name in HISTORY_COLUMNS},
    },
)
# Tracks the row count after the last compaction and the number of rows appended since.
_ROW_COUNTS_KEY = "merged and unmerged history rows"


def track_histories(
    events: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    limit: int = HISTORY_LIMIT,
) -> StreamingQuery:
    """Maintain the histories for :func:`read_histories`, keeping late events correctly ordered.

    Compaction runs once the appended rows outnumber the compacted rows, so amortised write
    amplification is constant.
    """

    def process_batch(txn: Transaction, batch: MicroBatch) -> None:
        merged_count, unmerged_count = txn.mark(_ROW_COUNTS_KEY, (0, 0))
        appended_count = txn.append(
            _HISTORIES, user_histories(batch.rows, limit)
        ).count()
        if not merged_count:
            merged_count = appended_count
        elif unmerged_count + appended_count > merged_count:
            histories = txn.replace(
                _HISTORIES, user_histories(txn.read(_HISTORIES), limit)
            )
            merged_count = histories.count()
            unmerged_count = 0
        else:
            unmerged_count += appended_count
        txn.set_mark(_ROW_COUNTS_KEY, (merged_count, unmerged_count))

    user_events = events.select("user_id", *HISTORY_COLUMNS)
    return start_job(
        user_events, warehouse, _HISTORIES.name, process_batch, interval, cache=False
    )


def read_histories(stored: Snapshot, limit: int = HISTORY_LIMIT) -> DataFrame:
    """Return each user's latest events as of the last batch. User filters are pushed down."""
    _, unmerged_count = stored.mark(_ROW_COUNTS_KEY, (0, 0))
    df = stored.read(_HISTORIES)
    return (
        user_histories(df, limit) if unmerged_count else df.filter(df.position <= limit)
    )
