"""Assertion helpers for comparing Spark results with independently computed rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ordermill.sources.schemas import RAW_COLUMNS


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each raw table in `data_dir`."""
    connection = duckdb.connect()
    for table in RAW_COLUMNS:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic order."""
    return _sort_rows(df.collect())


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, allowing a small tolerance for doubles only."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, normalized types and rows match DuckDB's result for `sql`."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        assert df.columns == result.columns, f"{df.columns} != {result.columns}"
        spark_types = [_normalize_type(dtype) for _, dtype in df.dtypes]
        assert spark_types == [
            _normalize_type(str(dtype)) for dtype in result.types
        ], f"{spark_types} != {result.types}"
        assert_rows(df, result.fetchall())


def assert_table(df: DataFrame, schema_ddl: str, expected: Iterable[Sequence]) -> None:
    """Assert that column names and types match exactly and that rows match in any order."""
    expected_schema = StructType.fromDDL(schema_ddl)
    assert df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    assert_rows(df, expected)


def _normalize_type(type_name: str) -> str:
    """Normalize a Spark or DuckDB type name, ignoring numeric widths, which differ by engine."""
    name = type_name.lower().partition("(")[0].removesuffix("_ntz")
    return "integer" if "int" in name else name.replace("varchar", "string")


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = [(0,) if v is None or isinstance(v, float) else (1, v) for v in row]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
