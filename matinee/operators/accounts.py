"""Account identity mapping, event attribution and lookups.

An account has two ids. ``id`` is its primary key. ``dataset_user_id`` is the *identity* that ratings,
events and vectors are keyed by; several accounts may share one, and null or 0 means unmapped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, nullif, struct

from matinee.operators.catalogue import select_keyed_by_movie_id
from matinee.operators.joins import skew_aware_join, join_summary
from matinee.operators.ordering import number_rows
from matinee.operators.search import PAGE_SIZE
from matinee.tables import USERS

ACTION_ROUTES = ("click", "watch")
ACTION_COLUMNS = ("route", "account_id", "movie_id", "requested_at")


def get_account_identities(users: DataFrame) -> DataFrame:
    """Map each ``account_id`` to its identity ``user_id``, which is null for unmapped accounts."""
    return users.select(
        col("id").alias("account_id"),
        nullif("dataset_user_id", lit(0)).alias("user_id"),
    )


def get_min_id_per_value(users: DataFrame, field: str, output_col: str) -> DataFrame:
    """Return the minimum id for each non-null value of ``field``, aliased as ``output_col``."""
    return (
        users.filter(col(field).isNotNull())
        .groupBy(field)
        .agg(F.min("id").alias(output_col))
    )


def attribute_actions(
    actions: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Convert signed-in accounts' click and watch requests into events.

    A click only requires a non-zero movie id, and falls back to the account id if the account has
    no identity. A watch requires both an identity and a catalogue movie.
    """
    route = col("route")
    is_valid_click = (route == "click") & (col("movie_id") != 0)
    is_valid_watch = (route == "watch") & col("user_id").isNotNull() & col("listed")
    account_actions = skew_aware_join(
        actions, get_account_identities(users), "account_id"
    )
    catalogue_ids = select_keyed_by_movie_id(movies).withColumn("listed", lit(True))
    return (
        skew_aware_join(
            account_actions, catalogue_ids, "movie_id", "left", like=actions
        )
        .filter(is_valid_click | is_valid_watch)
        .select(
            "request_id",
            coalesce("user_id", "account_id").alias("user_id"),
            "movie_id",
            route.alias("event_type"),
            "requested_at",
        )
    )


def find_accounts_by_email(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Return the oldest account with an exact ``email`` match, if any, for each ``request_id``."""
    oldest_accounts = users.groupBy("email").agg(
        F.min(struct(*USERS.columns)).alias("account")
    )
    return join_summary(logins, oldest_accounts, "email").select(
        "request_id", "account.*"
    )


def paginate_accounts(users: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Assign each account a page and a position within that page, ordered by id."""
    numbered, total = number_rows(users, ["id"], "line", start=0)
    return numbered.select(
        expr(f"line DIV {page_size} + 1").alias("page"),
        (col("line") % page_size + 1).cast("int").alias("position"),
        lit(total).cast("bigint").alias("total"),
        lit((total + page_size - 1) // page_size).cast("bigint").alias("pages"),
        *USERS.columns,
    )
