"""Plans that import the source files and audit the resulting tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs.importing import import_delivery, import_report
from matinee.operators import audits, delivery
from matinee.plans.common import (
    read_source_lines,
    create_scratch_warehouse,
    read_tables,
)
from matinee.sources.parquet import read_table
from matinee.tables import (
    AUDIENCE_LINES,
    CATALOGUE_LINES,
    MOVIE_EMBEDDINGS,
    MOVIES,
    RATINGS,
    USER_EMBEDDINGS,
    USER_EVENTS,
    USERS,
)

_MAIN_TABLES = (USERS, MOVIES, RATINGS, USER_EVENTS)


def import_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all source files into a new warehouse and return a per-table import report."""
    warehouse = create_scratch_warehouse(spark)
    import_delivery(warehouse, read_source_lines(spark, data_dir))
    return import_report(warehouse.snapshot())


def import_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the users file and return the accounts created from it."""
    return _import_file(spark, data_dir, delivery.USERS_FILE)


def import_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movies and posters files and return the catalogue, one poster per movie."""
    movies = _import_file(spark, data_dir, delivery.MOVIES_FILE)
    return movies.select("id", "title", "genres", "poster_url")


def import_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings file and return the ratings, numbered in file order."""
    return _import_file(spark, data_dir, delivery.RATINGS_FILE)


def import_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines that an import would reject, and why, without loading anything."""
    lines = read_source_lines(spark, data_dir)
    parsed = (delivery.parse_file(lines, layout) for layout in delivery.LAYOUTS)
    return reduce(
        DataFrame.union, map(delivery.rejected_lines, parsed, delivery.LAYOUTS)
    )


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table row counts, poster coverage, and how many users and movies have ratings."""
    return audits.dataset_counts(*read_tables(spark, data_dir, *_MAIN_TABLES))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate relational constraints, per table and constraint."""
    reports = (
        audits.constraint_report(read_table(spark, data_dir, t), t)
        for t in _MAIN_TABLES
    )
    return reduce(DataFrame.union, reports)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ratings, events and embeddings that reference deleted or unknown movies and users."""
    child_tables = (RATINGS, USER_EVENTS, USER_EMBEDDINGS, MOVIE_EMBEDDINGS)
    child_dfs = {
        table.name: read_table(spark, data_dir, table) for table in child_tables
    }
    return audits.orphan_references(
        child_dfs, *read_tables(spark, data_dir, USERS, MOVIES)
    )


def _import_file(
    spark: SparkSession, data_dir: str, layout: delivery.Layout
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    source_table = CATALOGUE_LINES if layout is delivery.MOVIES_FILE else AUDIENCE_LINES
    import_delivery(warehouse, read_table(spark, data_dir, source_table), [layout])
    return warehouse.read(layout.table)
