"""Plans that validate and apply pending edits to movies and accounts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.jobs import editing
from matinee.jobs.editing import EDIT_OUTCOMES
from matinee.operators import edits, forms, uniqueness
from matinee.plans.common import SEED, create_seeded_warehouse
from matinee.sources.parquet import read_table
from matinee.sources.warehouse import Warehouse
from matinee.tables import EDIT_REQUESTS, MOVIES, RATINGS, USER_EVENTS, USERS, Table


def clean_movie_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and validate the new-movie forms using the admin page's rules."""
    return forms.clean_movie_forms(_read_edit_requests(spark, data_dir, "movie_create"))


def clean_account_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and validate the new-account forms using the admin page's rules."""
    return forms.clean_account_forms(
        _read_edit_requests(spark, data_dir, "account_create")
    )


def account_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the existing owners of the username and email in each new-account request."""
    requests = _read_edit_requests(spark, data_dir, "account_create", edits.SIGNUP)
    return uniqueness.find_account_conflicts(
        requests, read_table(spark, data_dir, USERS)
    )


def insert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the requested movies with the next sequential ids and return the new movies."""
    warehouse = _run_edit_job(
        spark, data_dir, MOVIES, editing.edit_movies, ["movie_create"]
    )
    return edits.build_inserted_rows(warehouse.read(EDIT_OUTCOMES), MOVIES)


def patch_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the movie updates field by field and return the catalogue."""
    return _run_edit_job(
        spark, data_dir, MOVIES, editing.edit_movies, ["movie_update"]
    ).read(MOVIES)


def delete_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested movies and count the events and ratings orphaned by each delete."""
    warehouse = _run_edit_job(
        spark, data_dir, MOVIES, editing.edit_movies, ["movie_delete"]
    )
    report = warehouse.read(EDIT_OUTCOMES).select(
        "seq", col("id").alias("movie_id"), "status"
    )
    for count_column, table in (
        ("events_left", USER_EVENTS),
        ("ratings_left", RATINGS),
    ):
        report = edits.with_dependent_counts(
            report, read_table(spark, data_dir, table), "movie_id", count_column
        )
    return report


def apply_movie_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all movie creates, updates and deletes into one new catalogue and return it."""
    return _run_edit_job(spark, data_dir, MOVIES, editing.edit_movies).read(MOVIES)


def insert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the admin-created accounts and return each request's outcome."""
    outcomes = _run_edit_job(spark, data_dir, USERS, editing.insert_accounts).read(
        EDIT_OUTCOMES
    )
    login_columns = (
        forms.raw_value(field).alias(field) for field in uniqueness.LOGIN_FIELDS
    )
    return outcomes.select("seq", "status", "id", *login_columns)


def register_signups(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Register the sign-ups and return the new accounts with their assigned dataset user ids."""
    outcomes = _run_edit_job(
        spark, data_dir, USERS, editing.register_signups, seed
    ).read(EDIT_OUTCOMES)
    new_accounts = edits.build_inserted_rows(outcomes, USERS)
    return new_accounts.select("seq", "id", *uniqueness.LOGIN_FIELDS, "dataset_user_id")


def patch_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the account updates field by field and return all accounts."""
    return _run_edit_job(spark, data_dir, USERS, editing.patch_accounts).read(USERS)


def delete_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested accounts and return the remaining ones."""
    return _run_edit_job(spark, data_dir, USERS, editing.delete_accounts).read(USERS)


def apply_account_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all account edits in order, so released names are reusable, and return all accounts."""
    return _run_edit_job(spark, data_dir, USERS, editing.edit_accounts).read(USERS)


def _read_edit_requests(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return edits.select_requests_by_kind(
        read_table(spark, data_dir, EDIT_REQUESTS), *kinds
    )


def _run_edit_job(
    spark: SparkSession, data_dir: str, table: Table, job: Callable, *job_args: object
) -> Warehouse:
    """Seed a warehouse with ``table``, run ``job`` on the edit requests and return the warehouse."""
    warehouse = create_seeded_warehouse(spark, data_dir, table)
    job(warehouse, read_table(spark, data_dir, EDIT_REQUESTS), *job_args)
    return warehouse
