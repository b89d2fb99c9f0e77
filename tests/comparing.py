"""Helpers for comparing results as multisets of rows, ignoring order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stayframe import plain_sql


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(conn.sql(query))


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference query from ``plain_sql`` and return its result."""
    return run_sql(plain_sql.build_query(name), data_dir)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    return sort_rows(zip(*column_values, strict=True))


def sort_rows(rows) -> list[tuple]:
    """Sort tuples in the same order as :func:`collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(
        _find_unmatched_rows(actual, expected),
        _find_unmatched_rows(expected, actual),
        strict=True,
    ):
        assert all(map(_is_close, found, wanted)), f"{found} != {wanted}"


def _find_unmatched_rows(left: pa.Table, right: pa.Table) -> list[tuple]:
    """Return the multiset difference of ``left`` and ``right`` (EXCEPT ALL) as sorted rows."""
    with duckdb.connect() as conn:
        conn.register("these", left)
        conn.register("those", right)
        return collect_sorted_rows(
            pa.table(conn.sql("FROM these EXCEPT ALL FROM those"))
        )


def _get_column_types(table: pa.Table) -> list[str]:
    return [
        "list" if pa.types.is_list(dtype) else str(dtype)
        for dtype in table.schema.types
    ]


def _sort_key(value) -> tuple:
    return (value is not None, round(value, 6) if isinstance(value, float) else value)


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return found == wanted
