"""Helpers for skipping requests already processed by an earlier run or batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from matinee.sources.warehouse import Snapshot, Transaction
from matinee.tables import Table


def filter_unprocessed(
    snapshot: Snapshot, log_table: Table, requests: DataFrame, key: str
) -> DataFrame:
    """Return the ``requests`` whose ``key`` is not already in ``log_table``.

    Only the requests' key range is scanned. Keys increase over time, so most files are skipped.
    """
    if not snapshot.segments(log_table):
        return requests
    min_key, max_key = requests.agg(F.min(key), F.max(key)).first()
    processed_df = snapshot.read(log_table).filter(
        col(key).between(lit(min_key), lit(max_key))
    )
    return requests.join(processed_df, key, "left_anti")


def append_new_requests(
    txn: Transaction, log_table: Table, requests: DataFrame
) -> DataFrame:
    """Deduplicate ``requests``, then append and return those not already in ``log_table``.

    Unlike streaming ``dropDuplicates``, this combines duplicates before the shuffle and keeps no
    state on the executors.
    """
    return txn.append(
        log_table, filter_unprocessed(txn, log_table, requests.distinct(), "request_id")
    )
