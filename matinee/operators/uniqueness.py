"""Username and email uniqueness checks for batches of account inserts and updates.

Requests are validated against the stored accounts, and the earliest request wins a conflict within
the batch. Names released in the same batch are never reused; :mod:`matinee.operators.claims`
supports that.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    least,
    lit,
    map_from_arrays,
    min_by,
    pmod,
    xxhash64,
)

from matinee.operators import edits, forms
from matinee.operators.accounts import get_min_id_per_value
from matinee.operators.joins import join_summary
from matinee.tables import USERS

LOGIN_FIELDS = ("username", "email")

# Each sign-up is mapped to one of the imported dataset's user ids, 1 to 6040.
AUDIENCE_SIZE = 6040


def find_account_conflicts(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Find the owner of each requested username and email. Sign-ups conflict on email only."""
    username_taken = (col("kind") != edits.SIGNUP) & col("username_holder").isNotNull()
    is_taken = username_taken | col("email_holder").isNotNull()
    return _with_existing_owners(requests, users).select(
        "seq", "kind", "username_holder", "email_holder", is_taken.alias("taken")
    )


def vet_new_accounts(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Validate account creation requests.

    A request is rejected as ``taken`` if an existing account has its username or email, and as
    ``clash`` if an earlier request that is neither invalid nor taken uses either value.
    """
    is_accepted = edits.has_status(edits.INSERTED)
    is_taken = coalesce("username_holder", "email_holder").isNotNull()
    validated = _with_existing_owners(edits.validate_forms(requests, USERS), users)
    validated = edits.reject_where(validated, is_accepted & is_taken, edits.TAKEN)

    candidates = validated.filter(is_accepted)
    for field in LOGIN_FIELDS:
        first_seqs = candidates.groupBy(field).agg(F.min("seq").alias(f"first_{field}"))
        validated = join_summary(validated, first_seqs, field, "left")
    is_duplicate = least("first_username", "first_email") < col("seq")
    return _select_outcomes(
        edits.reject_where(validated, is_accepted & is_duplicate, edits.CLASH), requests
    )


def assign_dataset_user_ids(
    signups: DataFrame, seed: int, audience_size: int = AUDIENCE_SIZE
) -> DataFrame:
    """Reduce sign-up forms to username and email, and add a random ``dataset_user_id``."""
    dataset_user_id = pmod(xxhash64(lit(seed), "seq"), lit(audience_size)) + 1
    values = {field: forms.raw_value(field) for field in LOGIN_FIELDS}
    values["dataset_user_id"] = dataset_user_id.cast("string")
    form = map_from_arrays(lit(list(values)), array(*values.values()))
    return signups.withColumn("form", form)


def vet_account_updates(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Validate account update requests.

    A request is rejected as ``taken`` if another stored account has the requested username, and as
    ``clash`` if another account requested that username first. Duplicate emails are allowed.
    """
    is_accepted = edits.has_status(edits.UPDATED)
    account_id = col("id")
    validated = edits.vet_requests(requests, users, USERS)
    validated = validated.withColumn("username", forms.raw_value("username"))

    owners = users.groupBy("username").agg(
        F.min("id").alias("low"), F.max("id").alias("high")
    )
    validated = join_summary(validated, owners, "username", "left")
    owned_by_other = (col("low") != account_id) | (col("high") != account_id)
    validated = edits.reject_where(validated, is_accepted & owned_by_other, edits.TAKEN)

    first_requesters = (
        validated.filter(is_accepted)
        .groupBy("username")
        .agg(min_by("id", "seq").alias("winner"))
    )
    validated = join_summary(validated, first_requesters, "username", "left")
    is_duplicate = col("winner") != account_id
    return _select_outcomes(
        edits.reject_where(validated, is_accepted & is_duplicate, edits.CLASH), requests
    )


def _with_existing_owners(requests: DataFrame, users: DataFrame) -> DataFrame:
    for field in LOGIN_FIELDS:
        owners = get_min_id_per_value(users, field, f"{field}_holder")
        requests = requests.withColumn(field, forms.raw_value(field))
        requests = join_summary(requests, owners, field, "left")
    return requests


def _select_outcomes(validated: DataFrame, requests: DataFrame) -> DataFrame:
    return validated.select(*requests.columns, "status", "bad_fields")
