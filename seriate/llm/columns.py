"""Column expression helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    get,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def doc_text() -> Column:
    """Return the document text, with nulls replaced by empty strings."""
    return text_or_empty("text").alias("text")


def text_or_empty(text: Column | str) -> Column:
    """Cast a column, given directly or by name, to string and replace nulls with empty strings."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit(""))


def text_digest() -> Column:
    """Hash the text. Paired with the id, it distinguishes documents with null or duplicate ids."""
    return xxhash64(doc_text()).alias("digest")


def with_identity(docs: DataFrame) -> DataFrame:
    """Nest all columns in a `row` struct to avoid name collisions, and add an `identity` key."""
    # Match the nullable schema of a stored identity, so joins need no cast and keep partitioning.
    identity = struct(doc_id(), text_digest()).cast(
        "struct<doc_id: long, digest: long>"
    )
    return docs.select(struct("*").alias("row"), identity.alias("identity"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Catalyst would otherwise re-evaluate it for every reference, and per element inside a lambda.
    """
    return transform(array(value), lambda x: body(x))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal that reaches the JVM in one call; `lit` needs one per element."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def count_up_to(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements <= `value` in a sorted array by binary search. Null input returns 0."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    step_sizes = [1 << bit for bit in reversed(range(max_size.bit_length()))]
    return aggregate(nested_literal(step_sizes, "array<int>"), lit(0), advance)


def require_positive(**parameters: float) -> None:
    """Raise `ValueError` for the first parameter that is zero or negative."""
    for name, value in parameters.items():
        if value <= 0:
            raise ValueError(f"{name} must be positive, not {value}")
