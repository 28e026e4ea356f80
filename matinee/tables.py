"""Explicit schemas and constraints for the service's tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table definition: name, ordered column types and constraints.

    ``database_defaults`` holds the SQL clauses a relational database uses to fill omitted columns.
    ``stored_by`` is the SQL expression that the warehouse partitions the table by.
    """

    name: str
    types: Mapping[str, str]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    database_defaults: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"
    stored_by: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in order."""
        return list(self.types)

    @property
    def attributes(self) -> list[str]:
        """All column names except ``id``."""
        return [name for name in self.types if name != "id"]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    def extended(self, **types: str) -> Table:
        """Return the same table with extra columns, read as null for rows written without them."""
        return replace(self, types={**self.types, **types})

    def projected(self, name: str, *columns: str) -> Table:
        """Return a new table definition with the selected columns and no constraints."""
        return Table(name, {column: self.types[column] for column in columns})

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to this table's schema by column name, filling missing columns with null."""
        cols = {name: f"`{name}`" for name in df.columns}
        return df.selectExpr(
            *(
                f"CAST({cols.get(c, 'NULL')} AS {dtype}) AS `{c}`"
                for c, dtype in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer can prune from joins and unions."""
        return self.conform(spark.range(0).select()).limit(0)


_SERIAL = "GENERATED BY DEFAULT AS IDENTITY"

USERS = Table(
    "users",
    {
        "id": "bigint",
        "gender": "string",
        "age": "int",
        "occupation": "int",
        "zip": "string",
        "email": "string",
        "username": "string",
        "dataset_user_id": "bigint",
    },
    required=("id",),
    unique=("id", "username"),
    max_lengths={"gender": 10, "zip": 20, "email": 150, "username": 150},
)

MOVIES = Table(
    "movies",
    {
        "id": "bigint",
        "title": "string",
        "genres": "string",
        "poster_url": "string",
        "overview": "string",
        "release_date": "string",
        "rating_avg": "double",
    },
    required=("id",),
    unique=("id",),
    max_lengths={"title": 255, "genres": 255, "poster_url": 500, "release_date": 20},
)

RATINGS = Table(
    "ratings",
    {
        "id": "bigint",
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "timestamp": "bigint",
    },
    required=("id",),
    unique=("id",),
    database_defaults={"id": _SERIAL},
)

USER_EVENTS = Table(
    "user_events",
    {
        "id": "bigint",
        "user_id": "bigint",
        "movie_id": "bigint",
        "event_type": "string",
        "event_timestamp": "timestamp",
        "processed_at": "timestamp",
        "created_at": "timestamp",
    },
    required=(
        "id",
        "user_id",
        "movie_id",
        "event_type",
        "event_timestamp",
        "processed_at",
    ),
    unique=("id",),
    max_lengths={"event_type": 50},
    database_defaults={"id": _SERIAL, "created_at": "DEFAULT CURRENT_TIMESTAMP"},
    # Partition by UTC day so that retention can drop whole partitions.
    stored_by="FLOOR(unix_seconds(event_timestamp) / 86400)",
)

# Rows ingested from the topic also record their source message's partition and offset.
TRACED_EVENTS = USER_EVENTS.extended(topic_partition="bigint", topic_offset="bigint")
TRACED_RATINGS = RATINGS.extended(topic_partition="bigint", topic_offset="bigint")

USER_EMBEDDINGS = Table(
    "user_embeddings", {"user_id": "bigint", "embedding": "array<float>"}
)
MOVIE_EMBEDDINGS = Table(
    "movie_embeddings", {"movie_id": "bigint", "embedding": "array<float>"}
)

EVENT_MESSAGES = Table(
    "event_messages",
    {
        "topic_offset": "bigint",
        "topic_partition": "bigint",
        "arrived_at": "timestamp",
        "value": "binary",
    },
)

GATEWAY_REQUESTS = Table(
    "gateway_requests",
    {"request_id": "bigint", "received_at": "timestamp", "body": "string"},
)

WEB_REQUESTS = Table(
    "web_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "account_id": "bigint",
        "route": "string",
        "movie_id": "bigint",
        "search_text": "string",
        "page": "int",
        "per_page": "int",
    },
)

EDIT_REQUESTS = Table(
    "edit_requests",
    {
        "seq": "bigint",
        "kind": "string",
        "movie_id": "bigint",
        "account_id": "bigint",
        "form": "map<string,string>",
    },
)

_FILE_LINES = {"line_id": "bigint", "file_name": "string", "line": "binary"}
AUDIENCE_LINES = Table("audience_lines", _FILE_LINES)
CATALOGUE_LINES = Table("catalogue_lines", _FILE_LINES)
