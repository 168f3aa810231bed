"""Compare results regardless of row order, with a small floating-point tolerance."""

import inspect
import math
from collections.abc import Callable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def get_sql_path(query: Callable) -> Path:
    """Return the path of a query's DuckDB SQL file, which may not exist."""
    return Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_column(df: DataFrame, column: str, order: str) -> list:
    return [
        value
        for _, value in sorted(
            collect_rows(df.select(order, df[column].alias("_value"))),
            key=lambda row: row[0],
        )
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: pa.Table | Sequence[tuple],
    tolerance: float = 1e-9,
) -> None:
    if isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
        expected = collect_rows(expected)
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{str(actual_row)[:500]} != {str(expected_row)[:500]}"


def _sort_key(row: tuple) -> list:
    return [
        (value is None, "" if value is None else _to_comparable(value))
        for value in row
        if not isinstance(value, list)
    ]


def _to_comparable(value: object) -> object:
    if isinstance(value, float):
        return math.inf if math.isnan(value) else round(value, 6)
    return value


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return False
