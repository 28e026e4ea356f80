"""Helpers for comparing Spark and DuckDB results over the same Parquet files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def query(data_dir: str, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: pa.Table, data_dir: str, sql: str) -> None:
    assert_same_table(result, query(data_dir, sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    The floating-point tolerance only allows for differences caused by summation order.
    """
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name].cast(actual[name].type)):
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            for row_index, (actual_value, expected_value) in enumerate(pairs):
                assert _values_match(actual_value, expected_value), (
                    f"{name}: {actual.slice(row_index, 1).to_pylist()} "
                    f"instead of {expected.slice(row_index, 1).to_pylist()}"
                )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-12)
    return actual == expected
