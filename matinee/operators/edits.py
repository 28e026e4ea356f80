"""Validate and apply create, update and delete requests in bulk.

Validation assigns each request a ``status``. Requests marked ``inserted``, ``updated`` or
``deleted`` are then applied; any other status is a rejection reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    max_by,
    struct,
    when,
)

from matinee.operators import forms
from matinee.operators.joins import join_summary
from matinee.operators.ordering import number_rows
from matinee.tables import Table

MOVIE_KINDS = ("movie_create", "movie_update", "movie_delete")
ACCOUNT_KINDS = ("account_create", "account_update", "account_delete")
SIGNUP = "signup"

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
INVALID = "invalid"
NOT_FOUND = "not_found"
TAKEN = "taken"
CLASH = "clash"

# Defaults for columns omitted from a create form. Unlisted columns default to null.
_CREATE_DEFAULTS = {"rating_avg": 0.0}


def has_status(*statuses: str) -> Column:
    """Check whether a validated request has one of ``statuses``."""
    return col("status").isin(*statuses)


def select_requests_by_kind(edit_requests: DataFrame, *kinds: str) -> DataFrame:
    """Select ``seq``, ``kind``, ``id`` and ``form`` for requests of the given ``kinds``.

    ``id`` is the target of an update or delete, and null for a create.
    """
    target_id = (
        when(_is_create(), None)
        .when(col("kind").isin(*MOVIE_KINDS), col("movie_id"))
        .otherwise(col("account_id"))
    )
    filtered = edit_requests.filter(col("kind").isin(*kinds))
    return filtered.select("seq", "kind", target_id.alias("id"), "form")


def validate_forms(requests: DataFrame, table: Table) -> DataFrame:
    """Validate only the request forms, listing ``bad_fields`` for each ``invalid`` request."""
    status = (
        when(_is_delete(), DELETED)
        .when(col("bad_fields").isNotNull(), INVALID)
        .when(_is_create(), INSERTED)
        .otherwise(UPDATED)
    )
    checked = requests.withColumn("bad_fields", forms.invalid_fields(table))
    return checked.withColumn("status", status)


def vet_requests(requests: DataFrame, rows: DataFrame, table: Table) -> DataFrame:
    """Validate each request's form and check that its target exists.

    An update or delete is ``not_found`` if its target is not in ``rows`` or an earlier request
    deletes it.
    """
    first_deletes = (
        requests.filter(_is_delete())
        .groupBy("id")
        .agg(F.min("seq").alias("deleted_at"))
    )
    targets = rows.select("id", lit(True).alias("stored")).join(
        first_deletes, "id", "left"
    )
    is_missing = ~_is_create() & (
        col("stored").isNull() | (col("deleted_at") < col("seq"))
    )
    validated = join_summary(validate_forms(requests, table), targets, "id", "left")
    return reject_where(validated, is_missing, NOT_FOUND).drop("stored", "deleted_at")


def reject_where(validated: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``status`` to ``reason`` for requests that match ``condition``."""
    return validated.withColumn(
        "status", when(condition, reason).otherwise(col("status"))
    )


def assign_ids(validated: DataFrame, last_id: int) -> DataFrame:
    """Assign consecutive ids after ``last_id`` to accepted inserts, in ``seq`` order."""
    inserts = number_rows(
        validated.filter(has_status(INSERTED)), ["seq"], "id", last_id + 1
    ).rows
    return validated.filter(~has_status(INSERTED)).unionByName(inserts)


def build_inserted_rows(validated: DataFrame, table: Table) -> DataFrame:
    """Build the rows for accepted inserts, with the request's ``seq`` as the first column."""
    values = forms.typed_values(table)
    for name in values.keys() & _CREATE_DEFAULTS.keys():
        values[name] = when(forms.has_field(name), values[name]).otherwise(
            _CREATE_DEFAULTS[name]
        )
    return (
        validated.filter(has_status(INSERTED))
        .withColumns(values)
        .select("seq", *table.columns)
    )


def apply_deletes(rows: DataFrame, validated: DataFrame) -> DataFrame:
    """Remove the ``rows`` targeted by accepted deletes. Deletes do not cascade."""
    return rows.join(
        validated.filter(has_status(DELETED)).select("id"), "id", "left_anti"
    )


def with_dependent_counts(
    validated: DataFrame, dependents: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the count of ``dependents`` still referencing each deleted ``key``."""
    counts = dependents.groupBy(key).agg(count("*").alias(output_col))
    orphan_count = when(has_status(DELETED), coalesce(output_col, lit(0))).alias(
        output_col
    )
    return join_summary(validated, counts, key, "left").select(
        *validated.columns, orphan_count
    )


def latest_values(validated: DataFrame, table: Table) -> DataFrame:
    """Return the ``seq`` and ``value`` of the latest update for each ``id`` and ``field``."""
    return (
        validated.filter(has_status(UPDATED))
        .select("id", "seq", explode("form").alias("field", "value"))
        .filter(col("field").isin(table.attributes))
        .groupBy("id", "field")
        .agg(F.max("seq").alias("seq"), max_by("value", "seq").alias("value"))
    )


def apply_updates(rows: DataFrame, updates: DataFrame, table: Table) -> DataFrame:
    """Overwrite fields of ``rows`` with ``updates`` from :func:`latest_values`, including nulls."""
    merged_forms = updates.groupBy("id").agg(
        map_from_entries(collect_list(struct("field", "value"))).alias("form")
    )
    updated_cols = {
        name: when(forms.has_field(name), value).otherwise(col(name))
        for name, value in forms.typed_values(table).items()
    }
    return rows.join(merged_forms, "id", "left").withColumns(updated_cols).drop("form")


def _is_create() -> Column:
    return col("kind").isin("movie_create", "account_create", SIGNUP)


def _is_delete() -> Column:
    return col("kind").isin("movie_delete", "account_delete")
