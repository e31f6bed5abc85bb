"""Helpers for comparing query results, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from viewtally.sql import load_sql


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, casting timestamps to epoch microseconds to avoid time zone conversion."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def run_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run one of the library's SQL queries in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(load_sql(query_name)))


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    return collect_rows(pq.read_table(Path(data_dir) / f"{table_name}.parquet"))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"got {got!r:.400}, expected {wanted!r:.400}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the library's SQL query ``query_name``."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query_name)
    assert _layout(actual) == _layout(
        expected
    ), f"got {_layout(actual)}, expected {_layout(expected)}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
