"""Helpers for building small test tables and collecting results."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from matinee.tables import Table

NOW = datetime(2025, 3, 17, 20, 30, tzinfo=UTC)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def event(
    id, user_id=1, movie_id=1, event_type="click", at=NOW, processed=None
) -> tuple:
    return id, user_id, movie_id, event_type, at, processed or at, processed


def message(
    offset, user_id=1, movie_id=1, event_type="click", at=NOW, partition=0
) -> tuple:
    payload = {"user_id": user_id, "movie_id": movie_id, "event_type": event_type}
    value = json.dumps({**payload, "timestamp": int(at.timestamp())}).encode()
    return offset, partition, at, value


def make_edit_request(seq, edit_type, target_id=None, **form) -> tuple:
    target_ids = (
        (target_id, None) if edit_type.startswith("movie") else (None, target_id)
    )
    return seq, edit_type, *target_ids, form or None


def vector(*leading_values: float) -> list[float]:
    """Zero-pad the given values to the model's embedding dimension."""
    return [*leading_values, *[0.0] * (32 - len(leading_values))]


def to_arrow(table: Table, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order. Missing columns are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def create_df(spark: SparkSession, table: Table, rows) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows))


def write_parquet(output_dir: Path, table: Table, rows: list) -> str:
    """Write ``rows`` round-robin to three Parquet files in a new directory."""
    output_dir.mkdir()
    for part in range(3):
        pq.write_table(
            to_arrow(table, rows[part::3]), output_dir / f"part-{part}.parquet"
        )
    return str(output_dir)


def write_tables(output_dir: Path, tables) -> str:
    for table, rows in tables:
        write_parquet(output_dir / f"{table.name}.parquet", table, rows)
    return str(output_dir)


def write_files(output_dir: Path, files: dict[str, list[bytes]]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        (output_dir / name).write_bytes(b"".join(line + b"\n" for line in lines))
    return str(output_dir)


def stored(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` (default: all) as sorted tuples, or scalars if one is given. Nulls sort first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(record.values()) for record in records(selected_df)]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
