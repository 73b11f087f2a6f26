"""Helpers for comparing Spark results with reference SQL queries and with each other."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgermill.sources.inputs import INPUT_SCHEMAS


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = f"{path}/**/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}', hive_partitioning = false)"
                )
        return pa.table(connection.sql(statement).arrow())


def _rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list | None)
        ]
        return exact_values, [
            f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sorted(zip(*[column.to_pylist() for column in columns]), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and within floating-point tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    schemas = [
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns differ: {schemas}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    mismatches = [
        pair for pair in zip(_rows(actual), _rows(expected)) if not _values_match(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first, then as expected: {mismatches[0]}"


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for several, with nulls first."""
    rows = [tuple(row.values()) for row in collect_records(df.select(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def read_data_files(directory: Path) -> dict[str, bytes]:
    """Return the contents of each non-hidden file under ``directory``, keyed by relative path."""
    paths = [
        path.relative_to(directory) for path in directory.rglob("*") if path.is_file()
    ]
    visible_paths = [
        path
        for path in paths
        if not any(part.startswith((".", "_")) for part in path.parts)
    ]
    return {str(path): (directory / path).read_bytes() for path in visible_paths}
