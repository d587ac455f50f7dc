"""Run SQL over a data directory and compare results regardless of row order."""

from collections.abc import Iterable
from math import isclose

import duckdb
from pyspark.sql import DataFrame

from haulpay.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir: str):
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def fetch_sql_rows(connection, sql: str) -> list[dict]:
    result = connection.sql(sql)
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
):
    """Assert that rows and column order match, ignoring row order and float rounding error."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual_rows, expected_rows, strict=False):
        assert list(got) == list(wanted), f"columns {list(got)} != {list(wanted)}"
        assert all(
            map(_values_match, got.values(), wanted.values())
        ), f"{got} != {wanted}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows != {len(expected_rows)} rows"


def _sort_key(row: dict) -> tuple:
    non_floats = [value for value in row.values() if not isinstance(value, float)]
    return repr(non_floats), [
        round(value, 3) for value in row.values() if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return got == wanted
