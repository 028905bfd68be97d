"""Helpers for event time as integer epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    unix_millis,
)
from pyspark.sql.types import IntegralType, TimestampNTZType, TimestampType

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def require_duration(name: str, millis: int, least: int = 1) -> None:
    """Raise ValueError unless the duration is an integer of at least `least` milliseconds."""
    if isinstance(millis, bool) or not isinstance(millis, int) or millis < least:
        raise ValueError(
            f"{name} must be a whole number of at least {least} ms, not {millis!r}"
        )


def epoch_ms(df: DataFrame, col_name: str) -> Column:
    """Floor a time column to epoch ms, treating TIMESTAMP_NTZ as UTC and integers as epoch ms."""
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, TimestampType):
        return unix_millis(col_name)
    if isinstance(data_type, TimestampNTZType):
        elapsed = col(col_name) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        return floor(elapsed.cast("decimal(20, 6)") * SECOND_MS).cast("bigint")
    if isinstance(data_type, IntegralType):
        return col(col_name).cast("bigint")
    raise ValueError(
        f"{col_name} must be a timestamp or epoch ms, not {data_type.simpleString()}"
    )


def floor_to(value: Column | str, width: Column | int) -> Column:
    """Round down to a multiple of `width`, including for negative values."""
    return as_column(value) - pmod(value, lit(width))


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Floor-divide using integer arithmetic, which stays exact beyond 2**53."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def utc_date(millis: Column | str) -> Column:
    """Convert epoch ms to a UTC date."""
    return date_from_unix_date(floor_div(millis, DAY_MS).cast("int"))


def day_start_ms(day: date) -> int:
    """Return midnight UTC on `day` as epoch ms."""
    return (day - date(1970, 1, 1)).days * DAY_MS
