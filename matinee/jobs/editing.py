"""Jobs that apply edit requests to the movie catalogue and accounts.

Every processed request, accepted or rejected, is recorded in ``edit_outcomes`` in the same commit
as the table changes. Requests already recorded there are skipped, making reruns idempotent. Each
job returns the outcomes that it appended.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.execution import cached
from matinee.jobs.pending import filter_unprocessed
from matinee.operators import claims, edits, uniqueness
from matinee.operators.ordering import get_max_id
from matinee.sources.warehouse import Transaction, Warehouse
from matinee.tables import MOVIES, USERS, Table

logger = logging.getLogger(__name__)

# ``id`` is the target of an update or delete, or the id assigned to an insert.
EDIT_OUTCOMES = Table(
    "edit_outcomes",
    {
        "seq": "bigint",
        "kind": "string",
        "id": "bigint",
        "form": "map<string,string>",
        "status": "string",
        "bad_fields": "string",
    },
)

# The request that last set each movie field. Stops late-arriving requests overwriting newer values.
MOVIE_FIELD_VERSIONS = Table(
    "movie_field_versions", {"id": "bigint", "field": "string", "seq": "bigint"}
)

RequestValidator = Callable[[DataFrame, DataFrame], DataFrame]


def edit_movies(
    warehouse: Warehouse,
    edit_requests: DataFrame,
    kinds: Sequence[str] = edits.MOVIE_KINDS,
) -> DataFrame:
    """Apply movie creates, updates and deletes, optionally limited to the given ``kinds``."""
    requests = edits.select_requests_by_kind(edit_requests, *kinds)
    return _process_edit_requests(
        warehouse, MOVIES, requests, partial(edits.vet_requests, table=MOVIES)
    )


def insert_accounts(warehouse: Warehouse, edit_requests: DataFrame) -> DataFrame:
    """Insert admin-created accounts, rejecting any whose username or email is already taken."""
    requests = edits.select_requests_by_kind(edit_requests, "account_create")
    return _process_edit_requests(
        warehouse, USERS, requests, uniqueness.vet_new_accounts
    )


def register_signups(
    warehouse: Warehouse, edit_requests: DataFrame, seed: int = 0
) -> DataFrame:
    """Insert accounts from viewer signups, assigning each a random dataset user id."""
    requests = uniqueness.assign_dataset_user_ids(
        edits.select_requests_by_kind(edit_requests, edits.SIGNUP), seed
    )
    return _process_edit_requests(
        warehouse, USERS, requests, uniqueness.vet_new_accounts
    )


def patch_accounts(warehouse: Warehouse, edit_requests: DataFrame) -> DataFrame:
    """Apply field-level account updates, keeping usernames unique."""
    requests = edits.select_requests_by_kind(edit_requests, "account_update")
    return _process_edit_requests(
        warehouse, USERS, requests, uniqueness.vet_account_updates
    )


def delete_accounts(warehouse: Warehouse, edit_requests: DataFrame) -> DataFrame:
    """Delete accounts without cascading to their events, ratings or vectors."""
    requests = edits.select_requests_by_kind(edit_requests, "account_delete")
    return _process_edit_requests(
        warehouse, USERS, requests, partial(edits.vet_requests, table=USERS)
    )


def edit_accounts(warehouse: Warehouse, edit_requests: DataFrame) -> DataFrame:
    """Apply account creates, updates and deletes as if they ran sequentially."""
    requests = edits.select_requests_by_kind(edit_requests, *edits.ACCOUNT_KINDS)
    return _process_edit_requests(warehouse, USERS, requests, claims.vet_one_at_a_time)


def apply_validated_edits(
    txn: Transaction, table: Table, validated_df: DataFrame
) -> DataFrame:
    """Record validated requests and apply the accepted ones. Insert-only batches just append."""
    target_df = txn.read(table)
    with cached(validated_df):
        status_counts = dict(validated_df.groupBy("status").count().collect())
        if edits.INSERTED in status_counts:
            validated_df = edits.assign_ids(validated_df, get_max_id(target_df))
        outcomes = txn.append(EDIT_OUTCOMES, validated_df)

    if edits.DELETED in status_counts:
        target_df = edits.apply_deletes(target_df, outcomes)
    if edits.UPDATED in status_counts:
        updates = edits.latest_values(outcomes, table)
        if table is MOVIES:
            updates = _record_latest_field_values(txn, updates)
        target_df = edits.apply_updates(target_df, updates, table)
    if status_counts.keys() & {edits.DELETED, edits.UPDATED}:
        txn.replace(table, target_df)
    if edits.INSERTED in status_counts:
        txn.append(table, edits.build_inserted_rows(outcomes, table))
    logger.info("Requests to edit %s: %s", table.name, status_counts)
    return outcomes


def _process_edit_requests(
    warehouse: Warehouse, table: Table, requests: DataFrame, validate: RequestValidator
) -> DataFrame:
    with warehouse.transaction() as txn:
        pending_requests = filter_unprocessed(txn, EDIT_OUTCOMES, requests, "seq")
        return apply_validated_edits(
            txn, table, validate(pending_requests, txn.read(table))
        )


def _record_latest_field_values(txn: Transaction, updates: DataFrame) -> DataFrame:
    """Record each movie field's latest version and return the updates that are not superseded."""
    keys = ["id", "field"]
    all_versions = txn.read(MOVIE_FIELD_VERSIONS).unionByName(updates.drop("value"))
    latest_df = all_versions.groupBy(keys).agg(F.max("seq").alias("seq"))
    return updates.join(
        txn.replace(MOVIE_FIELD_VERSIONS, latest_df), [*keys, "seq"], "left_semi"
    )
