"""Checksums for detecting changes to a table's contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, format_string, zeroifnull

from seriate.functions.lists import is_orderable


def checksum(df: DataFrame) -> Column:
    """Aggregate the row count and checksum into a string, independent of order and partitioning."""
    row_hash = F.hash(*hash_input_columns(df))
    return format_string(
        "%d rows with checksum %d", count("*"), zeroifnull(F.sum(row_hash))
    )


def hash_input_columns(df: DataFrame) -> list[Column]:
    """Return the columns to hash, each with a null flag because Spark's hashes skip nulls."""
    columns = (
        (
            df[field.name]
            if is_orderable(field.dataType)
            else df[field.name].cast("string")
        )
        for field in df.schema
    )
    return [expr for column in columns for expr in (column, column.isNull())]
