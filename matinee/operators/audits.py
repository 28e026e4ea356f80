"""Warehouse-wide data quality checks: row counts, constraints and referential integrity."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    ifnull,
    length,
    lit,
)

from matinee.functions.text import concat_matching_names
from matinee.operators.accounts import get_account_identities
from matinee.operators.catalogue import DEFAULT_POSTER
from matinee.operators.joins import join_summary
from matinee.tables import Table

_ID_COLUMNS = ("user_id", "movie_id")


def dataset_counts(
    users: DataFrame, movies: DataFrame, ratings: DataFrame, events: DataFrame
) -> DataFrame:
    """Count rows per table, movies with a non-default poster, and users and movies with ratings."""
    row_count = count("*")
    has_custom_poster = ~col("poster_url").isin("", DEFAULT_POSTER)
    count_dfs = [
        _aggregate_measures(users, users=row_count),
        _aggregate_measures(
            movies, movies=row_count, movies_with_poster=count_if(has_custom_poster)
        ),
        _aggregate_measures(
            ratings,
            ratings=row_count,
            rated_users=count_distinct("user_id"),
            rated_movies=count_distinct("movie_id"),
        ),
        _aggregate_measures(events, user_events=row_count),
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def check_constraints(rows: DataFrame, table: Table) -> DataFrame:
    """Add a ``violations`` column listing the constraints each row violates, or null if none.

    Entries have the form ``<column>:missing``, ``<column>:too_long`` or ``<column>:duplicate``.
    """
    checked_df = rows
    conditions = _row_violation_conditions(table)
    for col_name in table.unique:
        count_col = f"_copies_of_{col_name}"
        checked_df = join_summary(
            checked_df,
            _find_duplicate_values(rows, col_name).toDF(col_name, count_col),
            col_name,
            "left",
        )
        conditions[f"{col_name}:duplicate"] = col(count_col).isNotNull()
    return checked_df.select(
        *rows.columns, concat_matching_names(conditions).alias("violations")
    )


def constraint_report(rows: DataFrame, table: Table) -> DataFrame:
    """Count the rows that violate each of ``table``'s constraints."""
    violation_counts = {
        rule: count_if(condition)
        for rule, condition in _row_violation_conditions(table).items()
    }
    duplicate_count = ifnull(F.sum("count"), lit(0))
    duplicate_count_dfs = (
        _aggregate_measures(
            _find_duplicate_values(rows, c), **{f"{c}:duplicate": duplicate_count}
        )
        for c in table.unique
    )
    report_df = reduce(
        DataFrame.union,
        duplicate_count_dfs,
        _aggregate_measures(rows, **violation_counts),
    )
    return report_df.select(lit(table.name), "*").toDF(
        "table_name", "rule", "violations"
    )


def reconcile_users(events: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join per-user aggregates of the event log and the ratings for reconciliation.

    The counts match if both tables were loaded from the same topic.
    """
    event_stats_df = events.groupBy("user_id").agg(
        count("*").alias("events"),
        count_distinct("movie_id").alias("movies"),
        F.max("event_timestamp").alias("last_event"),
    )
    rating_stats_df = ratings.groupBy("user_id").agg(
        count("*").alias("ratings"), F.sum("rating").alias("rating_sum")
    )
    return event_stats_df.join(rating_stats_df, "user_id", "full").fillna(
        0, ["events", "movies", "ratings"]
    )


def orphan_references(
    tables: Mapping[str, DataFrame], users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the user and movie ids in ``tables`` that have no parent record, with row counts.

    A user id is valid if it matches an account's id or identity. Each table is scanned once and
    aggregated to its distinct ids before the join.
    """
    references_df = reduce(
        DataFrame.unionByName,
        (
            df.unpivot(
                [], [c for c in _ID_COLUMNS if c in df.columns], "column_name", "id"
            )
            .filter(col("id").isNotNull())
            .groupBy("column_name", "id")
            .agg(lit(table_name).alias("table_name"), count("*").alias("row_count"))
            for table_name, df in tables.items()
        ),
    )
    valid_user_ids_df = get_account_identities(users).select(
        lit("user_id").alias("column_name"),
        explode(array("account_id", "user_id")).alias("id"),
    )
    valid_ids_df = valid_user_ids_df.distinct().union(
        movies.select(lit("movie_id"), "id")
    )
    return references_df.join(valid_ids_df, ["column_name", "id"], "left_anti").select(
        "table_name", "column_name", col("id").alias("missing_id"), "row_count"
    )


def _aggregate_measures(rows: DataFrame, **aggregations: Column) -> DataFrame:
    """Return one row of ``measure`` and ``amount`` for each named aggregation."""
    aggregated_df = rows.agg(*(expr.alias(name) for name, expr in aggregations.items()))
    return aggregated_df.unpivot([], list(aggregations), "measure", "amount")


def _row_violation_conditions(table: Table) -> dict[str, Column]:
    """Map each row-level constraint to the condition under which a row violates it."""
    null_checks = {f"{c}:missing": col(c).isNull() for c in table.required}
    length_checks = {
        f"{c}:too_long": length(c) > max_length
        for c, max_length in table.max_lengths.items()
    }
    return null_checks | length_checks


def _find_duplicate_values(rows: DataFrame, col_name: str) -> DataFrame:
    """Return a column's duplicated non-null values with their ``count``."""
    return (
        rows.filter(col(col_name).isNotNull())
        .groupBy(col_name)
        .count()
        .filter(col("count") > 1)
    )
