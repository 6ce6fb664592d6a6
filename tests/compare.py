"""Helpers for comparing query results with each other and with their SQL specs."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from marginbook.queries.specs import spec_sql
from marginbook.sources.schemas import TABLES


def run_spec(spec_name: str, data_dir: str) -> pa.Table:
    """Run the named SQL spec in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(spec_sql(spec_name)).to_arrow_table()


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return _sort_rows(
        zip(*(table[column].to_pylist() for column in columns or table.column_names))
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, allowing for floating-point summation error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual) == len(expected)


def assert_matches_spec(result_df: DataFrame, spec_name: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the output of the named SQL spec."""
    actual = result_df.toArrow()
    expected = run_spec(spec_name, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema} is not {expected.schema}"
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def _values_match(left, right) -> bool:
    if None not in (left, right) and (
        isinstance(left, float) or isinstance(right, float)
    ):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error cannot change the order."""

    def sort_key(row: tuple) -> list:
        exact_key = [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]
        return [
            exact_key,
            [round(value, 4) for value in row if isinstance(value, float)],
        ]

    return sorted(map(tuple, rows), key=sort_key)
