"""Compare tables as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from seriate.sources.tables import SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp.replace(tzinfo=timestamp.tzinfo or UTC) - EPOCH) // timedelta(
        microseconds=1
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def query_duckdb(query: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table().to_pylist()


def assert_same_rows(actual: DataFrame | list[dict], expected: Iterable[dict]) -> None:
    """Assert that rows and column order match, ignoring row order and float rounding errors."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(rows, key=_non_float_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _non_float_sort_key(value) -> str:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return f"[{','.join(map(_non_float_sort_key, value))}]"
    if isinstance(value, datetime):
        value = to_epoch_micros(value)
    return "" if isinstance(value, float) else repr(value)


def _values_match(a, b) -> bool:
    if isinstance(a, datetime) and isinstance(b, datetime):
        return to_epoch_micros(a) == to_epoch_micros(b)
    if type(a) is not type(b):
        return False
    if isinstance(a, dict):
        return list(a) == list(b) and all(_values_match(a[name], b[name]) for name in a)
    if isinstance(a, list):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
