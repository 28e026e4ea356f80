"""Defaults, readers and scratch storage helpers shared by the plans."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.execution import create_scratch_dir
from matinee.model.scoring import usable
from matinee.operators.delivery import MOVIES_FILE, POSTERS_FILE
from matinee.sources.parquet import read_table, table_path
from matinee.sources.topics import FolderTopic
from matinee.sources.warehouse import Warehouse
from matinee.tables import (
    AUDIENCE_LINES,
    CATALOGUE_LINES,
    MOVIE_EMBEDDINGS,
    USER_EMBEDDINGS,
    Table,
)

# A fixed default reference time and seed keep the plans reproducible.
AS_OF = datetime(2025, 3, 17, 20, 30, tzinfo=UTC)
SEED = 0


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from ``data_dir``."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_model(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the valid user and movie embeddings from ``data_dir``."""
    return list(
        map(usable, read_tables(spark, data_dir, USER_EMBEDDINGS, MOVIE_EMBEDDINGS))
    )


def read_source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the four source files, each from its designated table."""
    audience, catalogue = read_tables(spark, data_dir, AUDIENCE_LINES, CATALOGUE_LINES)
    is_catalogue_file = col("file_name").isin(MOVIES_FILE.file_name, POSTERS_FILE)
    return audience.filter(~is_catalogue_file).unionByName(
        catalogue.filter(is_catalogue_file)
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the scratch directory."""
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"))


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse seeded with the given tables from ``data_dir``."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.transaction() as txn:
        for table in tables:
            txn.adopt(table, table_path(data_dir, table))
    return warehouse


def create_scratch_topic(spark: SparkSession) -> FolderTopic:
    """Create an empty topic in the scratch directory."""
    return FolderTopic(spark, create_scratch_dir(spark, "topic"))
