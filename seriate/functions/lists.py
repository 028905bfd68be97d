"""Build, validate and sort arrays of events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_sort,
    collect_list,
    concat,
    lit,
    map_entries,
    nullif,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from seriate.functions.times import as_column


def is_orderable(data_type: DataType) -> bool:
    """Return whether Spark can compare values of this type."""
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def collect_sorted(
    item: Column | str, order_by: Sequence[Column | str], orderable: bool = True
) -> Column:
    """Aggregate a group's items into an array sorted by `order_by`, ascending.

    Items that Spark can't compare, such as maps, need `orderable=False`, which uses a
    slower comparator on the sort keys only.
    """
    return sort_ranked(
        collect_list(ranked_struct(item, order_by)), len(order_by), orderable
    )["item"]


def ranked_struct(item: Column | str, order_by: Sequence[Column | str]) -> Column:
    """Build a struct of the sort keys (`rank_0`, `rank_1`, ...) followed by `item`."""
    sort_keys = (
        as_column(column).alias(f"rank_{i}") for i, column in enumerate(order_by)
    )
    return struct(*sort_keys, as_column(item).alias("item"))


def sort_ranked(items: Column, n_sort_keys: int, orderable: bool) -> Column:
    """Sort an array of `ranked_struct` items. Presorted runs only need to be merged."""
    if orderable:
        return sort_array(items)

    def sort_key(entry: Column) -> Column:
        return struct(*(entry[f"rank_{i}"] for i in range(n_sort_keys)))

    return array_sort(items, lambda a, b: _compare(sort_key(a), sort_key(b)))


def sort_by_field(events: Column | str, field: str) -> Column:
    """Sort an array of structs by one non-null field. The sort is stable."""
    return array_sort(events, lambda a, b: _compare(a[field], b[field]))


def with_positions(events: Column | str, fields: Sequence[str]) -> Column:
    """Select `fields` from each struct and prepend a zero-based `seq` index."""
    return transform(
        events,
        lambda event, i: struct(
            i.alias("seq"), *(event[name].alias(name) for name in fields)
        ),
    )


def is_sorted(times: Column | str) -> Column:
    """Check whether an array is in non-decreasing order.

    Returns false if any value is less than its predecessor; otherwise null if any adjacent pair
    contains a null; otherwise true, including for ties and arrays with fewer than two values.
    """
    return ~array_contains(_descent_flags(times), True)


def first_break(times: Column | str) -> Column:
    """Return the zero-based index of the first value less than its predecessor, or null if none."""
    return (nullif(array_position(_descent_flags(times), True), lit(0)) - 1).cast("int")


def sorted_entries(mapping: Column | str) -> Column:
    """Convert a map to an array of (key, value) structs sorted by key, so it can be compared."""
    return sort_array(map_entries(mapping))


def _descent_flags(times: Column | str) -> Column:
    """Flag each value that is less than its predecessor."""
    times = as_column(times)
    shifted = F.slice(concat(F.slice(times, 1, 1), times), 1, size(times))
    # Zip the arrays: referencing them inside the lambda would re-evaluate them for every element.
    flags = zip_with(times, shifted, lambda time, previous: time < previous)
    return transform(flags, lambda is_descent, i: (i > 0) & is_descent)


def _compare(a: Column, b: Column) -> Column:
    return when(a < b, -1).when(a > b, 1).otherwise(0)
