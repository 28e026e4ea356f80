"""JDBC access to relational database tables. The SQL targets PostgreSQL and Derby."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from matinee.execution import create_scratch_dir
from matinee.sources.filesystem import HadoopPath
from matinee.tables import Table

_SETTINGS_PREFIX = "spark.matinee.database"
URL_SETTING = f"{_SETTINGS_PREFIX}.url"

_SQL_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "string": "VARCHAR(32000)",
    "timestamp": "TIMESTAMP",
}

_BATCH_COLUMNS = {"batch": "VARCHAR(100) PRIMARY KEY", "rows": "BIGINT NOT NULL"}
_JDBC_BATCH_SIZE = 10_000
# Settings for temporary Derby databases. Row locking makes concurrent writes ten times slower.
_EMBEDDED_SETTINGS = {
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
    "derby.system.durability": "test",
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
}


def quote_identifiers(*names: str) -> str:
    """Return the SQL identifiers double-quoted and comma-separated."""
    return ", ".join('"' + name.replace('"', '""') + '"' for name in names)


@dataclass(frozen=True)
class Database:
    """A JDBC client that opens at most ``connections`` connections per read or write."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Create a client from the ``spark.matinee.database`` URL, user and password settings."""
        if not (url := spark.conf.get(URL_SETTING, None)):
            raise RuntimeError(f"Set {URL_SETTING} to the JDBC address of the database")
        credentials = {
            name: spark.conf.get(f"{_SETTINGS_PREFIX}.{name}", None)
            for name in ("user", "password")
        }
        return cls(
            spark, url, {name: value for name, value in credentials.items() if value}
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create a temporary Derby database. It is process-local, so Spark must run locally."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach"
            )
        for name, value in _EMBEDDED_SETTINGS.items():
            spark._jvm.System.setProperty(name, value)
        scheme, _, path = str(
            HadoopPath(spark, create_scratch_dir(spark, "database"))
        ).partition(":")
        location = path if scheme == "file" else f"memory:{uuid.uuid4().hex}"
        return cls(spark, f"jdbc:derby:{location};create=true")

    def create(self, table: Table, name: str | None = None) -> None:
        """Create ``table`` with its keys, length limits and defaults if it does not exist.

        Also creates ``<name>_batches``, which tracks the batches written by :meth:`append_once`.
        """
        # Derby measures string length in UTF-16 code units, and a character may take two.
        units_per_char = 2 if self.url.startswith("jdbc:derby:") else 1

        def build_column_ddl(column: str) -> str:
            max_length = table.max_lengths.get(column)
            clauses = (
                (
                    f"VARCHAR({max_length * units_per_char})"
                    if max_length
                    else _SQL_TYPES[table.types[column]]
                ),
                table.database_defaults.get(column),
                column in table.required and "NOT NULL",
                column in table.unique
                and ("PRIMARY KEY" if column == "id" else "UNIQUE"),
            )
            return " ".join(filter(None, clauses))

        with self.transaction() as session:
            session.create_table(
                name or table.name, {c: build_column_ddl(c) for c in table.columns}
            )
            session.create_table(f"{name or table.name}_batches", _BATCH_COLUMNS)

    def scan(self, table: str, partition_col: str = "id") -> DataFrame:
        """Read a table in parallel, range-partitioned on the integer column ``partition_col``.

        Projections and filters on the result are pushed down to the database.
        """
        quoted_table = quote_identifiers(table)
        quoted_col = quote_identifiers(partition_col)
        with self.transaction() as session:
            lower, upper = session.first_row(
                f"SELECT MIN({quoted_col}), MAX({quoted_col}) FROM {quoted_table}"
            )
        properties = {"fetchsize": str(_JDBC_BATCH_SIZE), **self.properties}
        return self.spark.read.jdbc(
            self.url,
            quoted_table,
            partition_col,
            lower or 0,
            upper or 0,
            self.connections,
            properties=properties,
        )

    def append(
        self, table: str, df: DataFrame, post_actions: Sequence[str] = ()
    ) -> None:
        """Atomically append ``df`` by column name, creating the table if it does not exist.

        Spark tasks commit independently, and a retried task writes duplicates. Rows are therefore
        written to a staging table first. A single transaction then deduplicates and inserts them,
        and runs the SQL statements in ``post_actions``.
        """
        sql_types = {name: _SQL_TYPES[dtype] for name, dtype in df.dtypes}
        # Spark cannot write null strings to Derby, so stage them as a sentinel value.
        null_sentinel = uuid.uuid4().hex
        staging_df = df.fillna(null_sentinel).withColumn(
            "staged_as", monotonically_increasing_id()
        )
        select_list = ", ".join(
            (
                f"NULLIF({quote_identifiers(name)}, '{null_sentinel}')"
                if dtype == "string"
                else quote_identifiers(name)
            )
            for name, dtype in df.dtypes
        )
        insert_clause = (
            f"INSERT INTO {quote_identifiers(table)} ({quote_identifiers(*sql_types)})"
        )
        row_count = df.count()
        with self._staging_table({**sql_types, "staged_as": "BIGINT"}) as staging:
            self._write(staging, staging_df)
            with self.transaction() as session:
                [staged_count] = session.first_row(f"SELECT COUNT(*) FROM {staging}")
                source = (
                    staging
                    if staged_count == row_count
                    else f"(SELECT DISTINCT * FROM {staging}) once"
                )
                session.create_table(table, sql_types)
                if (
                    inserted_count := session.execute(
                        f"{insert_clause} SELECT {select_list} FROM {source}"
                    )
                ) != row_count:
                    raise RuntimeError(
                        f"Staged {inserted_count} rows for {table} instead of {row_count}"
                    )
                for statement in post_actions:
                    session.execute(statement)

    def append_once(
        self, table: str, df: DataFrame, batch_id: str, post_actions: Sequence[str] = ()
    ) -> int:
        """Append ``df`` unless ``batch_id`` is already committed; return the inserted row count.

        The rows and the batch ID commit in one transaction, so retries are idempotent.
        """
        batches_table = quote_identifiers(f"{table}_batches")
        quoted_id = "'" + batch_id.replace("'", "''") + "'"
        with self.transaction() as session:
            [already_committed] = session.first_row(
                f'SELECT COUNT(*) FROM {batches_table} WHERE "batch" = {quoted_id}'
            )
        if already_committed or not (row_count := df.count()):
            return 0
        self.append(
            table,
            df,
            [
                f"INSERT INTO {batches_table} VALUES ({quoted_id}, {row_count})",
                *post_actions,
            ],
        )
        return row_count

    @contextmanager
    def transaction(self) -> Iterator[DatabaseSession]:
        """Open a transaction that commits on success and rolls back if the block raises."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield DatabaseSession(connection)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    @contextmanager
    def _staging_table(self, columns: Mapping[str, str]) -> Iterator[str]:
        name = f"staging_{uuid.uuid4().hex}"
        with self.transaction() as session:
            session.create_table(name, columns)
        try:
            yield quote_identifiers(name)
        finally:
            with self.transaction() as session:
                session.execute(f"DROP TABLE {quote_identifiers(name)}")

    def _write(self, quoted_table: str, df: DataFrame) -> None:
        writer = df.write.options(
            batchsize=_JDBC_BATCH_SIZE, numPartitions=self.connections
        )
        writer.jdbc(self.url, quoted_table, "append", dict(self.properties))


class DatabaseSession:
    """An open JDBC transaction, for statements that do not fetch bulk data."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, statement: str) -> int:
        """Execute a statement and return the number of affected rows."""
        return self._connection.createStatement().executeLargeUpdate(statement)

    def first_row(self, query: str) -> list:
        """Execute a query and return the values in its first row."""
        result = self._connection.createStatement().executeQuery(query)
        result.next()
        return [
            result.getObject(i + 1)
            for i in range(result.getMetaData().getColumnCount())
        ]

    def has_table(self, table: str) -> bool:
        """Return whether ``table`` exists in the current schema."""
        schema = self._connection.getSchema()
        return (
            self._connection.getMetaData().getTables(None, schema, table, None).next()
        )

    def create_table(self, table: str, columns: Mapping[str, str]) -> None:
        """Create a table from column names and their SQL definitions if it does not exist."""
        if not self.has_table(table):
            definitions = ", ".join(
                f"{quote_identifiers(name)} {sql}" for name, sql in columns.items()
            )
            self.execute(f"CREATE TABLE {quote_identifiers(table)} ({definitions})")
