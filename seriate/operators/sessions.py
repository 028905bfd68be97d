"""Sessionize events without sorting all of a key's rows in a single partition.

Rows in a slice no wider than the session gap always belong to the same burst. Sessions can
therefore be computed from one *span* per slice (first and last timestamp, row count and marker
count), and then joined back to the rows by slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    least,
    lit,
    row_number,
    size,
    when,
)

from seriate.functions.lists import (
    collect_sorted,
    is_orderable,
    ranked_struct,
    sort_ranked,
)
from seriate.functions.times import SECOND_MS, floor_div
from seriate.operators.timeline import (
    BEFORE,
    KEY,
    OVERALL,
    SLICE,
    SLICE_MS,
    RunningAggregate,
    Timeline,
)
from seriate.order import TIME, EventOrder, forbid_columns, require_columns
from seriate.rules import SessionRule
from seriate.sources.folders import materialize

SESSION_COLUMNS = (
    "session_no",
    "first_ms",
    "last_ms",
    "n_events",
    "n_bursts",
    "n_markers",
)
"""Columns computed for every session. `session_no` is a 0-based index per key, in time order."""

EXTENT_COLUMNS = ("first_ms", "last_ms", "n_events")
"""The time range and event count columns of a session table."""

Measure = tuple[Callable[[Column], Column], Column]
"""An additional per-session metric: `F.min`, `F.max` or `F.sum`, and the column to aggregate."""


def summarize_sessions(
    rows: DataFrame, order: EventOrder, rule: SessionRule, **measures: Measure
) -> DataFrame:
    """Return one row per session, open or closed, with the keys, `SESSION_COLUMNS` and `measures`.

    Only spans are shuffled, so this is safe for sessions of any size.
    """
    sessions = continue_sessions(rows, order, rule, None, **measures)
    return sessions.select(f"{KEY}.*", "*").drop(KEY)


def continue_sessions(
    rows: DataFrame,
    order: EventOrder,
    rule: SessionRule,
    open_sessions: DataFrame | None,
    **measures: Measure,
) -> DataFrame:
    """Like `summarize_sessions`, but resume from `open_sessions` and keep the keys in a struct.

    `open_sessions` has one row per `KEY`, with `EXTENT_COLUMNS`, `n_markers` and `measures`.
    """
    timeline = _slice_by_gap(rows, order, rule)
    spans = replace(timeline, sliced=_spans(timeline, measures))
    if open_sessions is not None:
        summaries = open_sessions.where("n_events > 0").select(
            KEY, *EXTENT_COLUMNS, "n_markers", *measures
        )
        spans = spans.led_by(
            summaries.toDF(KEY, "_first", "_last", "_rows", "_markers", *measures)
        )
    agg_exprs = (
        agg_func(value).alias(name)
        for name, (agg_func, value) in _session_totals(measures).items()
    )
    return (
        _assign_session_numbers(spans.sliced, rule)
        .groupBy(KEY, "session_no")
        .agg(*agg_exprs)
    )


def collect_sessions(
    rows: DataFrame,
    order: EventOrder,
    rule: SessionRule,
    item: Column,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per closed fixed-gap session: keys, `EXTENT_COLUMNS` and items as `events`.

    The input is scanned once. Each slice is collected and sorted independently, only the slice
    bounds are shuffled by key, and each session concatenates its sorted slices. If `order_by`
    doesn't start with the event time, the concatenated array is sorted again.
    """
    order_by = order_by or order.sort_columns
    marked_df = _with_rule_columns(rows, order, rule)
    require_columns(marked_df, order_by)
    orderable = is_orderable(marked_df.select(item).schema[0].dataType)
    member = ranked_struct(item, order_by).withField("marker", col("_marker"))
    is_time_ordered = order_by[0] == TIME
    if not is_time_ordered:
        member = member.withField(TIME, col(TIME))
    marked_df = marked_df.withColumn("_member", member)
    timeline = Timeline.by_width(marked_df, order.keys, [TIME], rule.gap())
    slices = timeline.summarize(_members=collect_list("_member"))
    members = col("_members")

    # Derive bounds from the collected slices so both sides of the join reuse one scan and shuffle.
    timestamps = members["rank_0" if is_time_ordered else TIME]
    spans = slices.select(
        *timeline.slice_id,
        array_min(timestamps).alias("_first"),
        array_max(timestamps).alias("_last"),
        size(timestamps).alias("_rows"),
        size(array_remove(members["marker"], False)).alias("_markers"),
        rule.gap().alias("_gap"),
    )
    labels = filter_closed_sessions(_span_labels(spans, rule, {}), rule)
    sorted_slices = slices.withColumn(
        "_members", sort_ranked(members, len(order_by), orderable)
    )
    if is_time_ordered:
        events = flatten(collect_sorted(members["item"], [SLICE], orderable))
    else:
        sorted_runs = flatten(collect_sorted(members, [SLICE], orderable))
        events = sort_ranked(sorted_runs, len(order_by), orderable)["item"]
    # The aggregation sorts by the grouping columns, which is fastest with a numeric column first.
    sessions = sorted_slices.join(labels.hint("merge"), timeline.slice_id).groupBy(
        *EXTENT_COLUMNS, KEY
    )
    return timeline.unpack(sessions.agg(events.alias("events")))


def label_sessions(
    rows: DataFrame,
    order: EventOrder,
    rule: SessionRule,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
    **measures: Measure,
) -> DataFrame:
    """Return each timestamped row with its session's `SESSION_COLUMNS` and `measures`.

    Open sessions are included. `enrich` can derive additional columns from the session labels
    before they are joined to the rows.
    """
    timeline = _slice_by_gap(rows, order, rule)
    labels = _span_labels(_spans(timeline, measures), rule, measures).drop(
        "_rows_before"
    )
    return (
        timeline.attach(enrich(labels) if enrich else labels)
        .rows()
        .drop("_marker", "_gap")
    )


def session_timeline(
    rows: DataFrame,
    order: EventOrder,
    rule: SessionRule,
    distinct: bool = False,
    **measures: Measure,
) -> tuple[Timeline, DataFrame]:
    """Return a balanced timeline and the session labels to `attach` to it.

    No slice crosses a session boundary.
    """
    width = least(rule.gap(), lit(SLICE_MS))
    marked_df = _with_rule_columns(rows, order, rule)
    timeline = Timeline.balanced(
        marked_df, order.keys, order.sort_columns, width, distinct
    )
    return timeline, _span_labels(_spans(timeline, measures), rule, measures)


def with_positions_in_session(timeline: Timeline, labels: DataFrame) -> DataFrame:
    """Return a `session_timeline`'s rows with session columns and the in-session position `seq`."""
    slice_window = Window.partitionBy(*timeline.slice_id).orderBy(*timeline.order)
    seq = row_number().over(slice_window) - 1
    labelled_timeline = timeline.spread().with_columns(seq=seq).attach(labels)
    numbered_df = labelled_timeline.rows().withColumn(
        "seq", col("_rows_before") + col("seq")
    )
    return numbered_df.drop("_rows_before", "_marker", "_gap")


def number_sessions(
    rows: DataFrame, order: EventOrder, rule: SessionRule, distinct: bool = False
) -> DataFrame:
    """Like `label_sessions`, but also add `seq`, each row's 0-based position in its session."""
    forbid_columns(rows, ["seq"])
    return with_positions_in_session(*session_timeline(rows, order, rule, distinct))


def filter_closed_sessions(labelled_df: DataFrame, rule: SessionRule) -> DataFrame:
    """Filter out sessions, or their rows, that still need a marker to close."""
    return labelled_df.where(rule.can_close(col("n_markers")))


def list_sessions(
    labelled_df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    item: Column,
    *aggregates: Column,
) -> DataFrame:
    """Return one row per session with `group`, `EXTENT_COLUMNS`, `aggregates` and a sorted array.

    The array column takes its name from `item`. Use this for labelled rows that need additional
    per-session aggregates; otherwise `collect_sessions` is cheaper. Rows are shuffled by session,
    so a hot key's sessions are built in parallel.
    """
    field = labelled_df.select(item).schema[0]
    members = collect_sorted(item, order_by, is_orderable(field.dataType))
    sessions = labelled_df.groupBy(*EXTENT_COLUMNS, *group).agg(
        *aggregates, members.alias(field.name)
    )
    return sessions.select(
        *group, *(name for name in sessions.columns if name not in group)
    )


def page_sessions(
    numbered_df: DataFrame, keys: Sequence[str], item: Column, page_rows: int
) -> DataFrame:
    """Paginate the output of `number_sessions` into sorted arrays of at most `page_rows` items."""
    if page_rows < 1:
        raise ValueError(f"page_rows must be at least 1, not {page_rows}")
    field = numbered_df.select(item).schema[0]
    is_last_page = (col("page_no") + 1) * page_rows >= col("n_events")
    return (
        numbered_df.groupBy(
            *EXTENT_COLUMNS, floor_div("seq", page_rows).alias("page_no"), *keys
        )
        .agg(
            collect_sorted(item, ["seq"], is_orderable(field.dataType)).alias(
                field.name
            )
        )
        .select(
            *keys,
            *EXTENT_COLUMNS,
            "page_no",
            is_last_page.alias("is_last_page"),
            field.name,
        )
    )


def _with_rule_columns(
    rows: DataFrame, order: EventOrder, rule: SessionRule
) -> DataFrame:
    """Evaluate the rule's expressions while all input columns are still available."""
    forbid_columns(rows, SESSION_COLUMNS)
    return order.timed(rows).withColumns(
        {"_marker": rule.is_marker(), "_gap": rule.gap()}
    )


def _slice_by_gap(rows: DataFrame, order: EventOrder, rule: SessionRule) -> Timeline:
    return Timeline.by_width(
        _with_rule_columns(rows, order, rule), order.keys, [TIME], rule.gap()
    )


def _spans(timeline: Timeline, measures: dict[str, Measure]) -> DataFrame:
    return timeline.summarize(
        _first=F.min(TIME),
        _last=F.max(TIME),
        _rows=count("*"),
        _markers=count_if("_marker"),
        _gap=F.max("_gap"),
        **{name: agg_func(value) for name, (agg_func, value) in measures.items()},
    )


def _assign_session_numbers(spans: DataFrame, rule: SessionRule) -> DataFrame:
    """Assign a `session_no` to each span."""
    idle_ms = col("_pause")
    starts_burst = col("_opens_burst")
    split_flag = col("_splits")
    spans = _with_span_windows(spans, [KEY], rule, _pause=BEFORE.max("_last"))
    spans = spans.withColumn("_pause", col("_first") - idle_ms)
    spans = spans.withColumn(
        "_opens_burst", idle_ms.isNull() | (idle_ms >= col("_gap"))
    )

    marker_seen = when(col("_markers") > 0, True).when(starts_burst, False)
    spans = _with_span_windows(spans, [KEY], rule, _latch=BEFORE.nearest(marker_seen))
    is_session_boundary = (idle_ms >= col("_gap")) & rule.splits(idle_ms, col("_latch"))
    spans = spans.withColumn("_splits", when(is_session_boundary, 1).otherwise(0))

    spans = _with_span_windows(spans, [KEY], rule, session_no=BEFORE.sum(split_flag))
    return spans.withColumn("session_no", col("session_no") + split_flag)


def _with_span_windows(
    spans: DataFrame, group: list[str], rule: SessionRule, **columns: RunningAggregate
) -> DataFrame:
    """Add window aggregates over each group's spans.

    A key has at most one span per gap interval. Sub-second gaps can produce too many spans for one
    task, so the spans are themselves sliced, and materialized because they are then read twice.
    """
    if isinstance(rule.gap_ms, str) or rule.gap_ms >= SECOND_MS:
        return spans.withColumns(
            {name: agg.over(group, [SLICE]) for name, agg in columns.items()}
        )
    renamed_df = materialize(spans).withColumnsRenamed({KEY: "_owner", SLICE: "_span"})
    spans_per_slice = SLICE_MS // rule.gap_ms
    timeline = Timeline.by_width(
        renamed_df, ["_owner", *group[1:]], ["_span"], spans_per_slice
    )
    return (
        timeline.running(**columns)
        .rows()
        .withColumnsRenamed({"_owner": KEY, "_span": SLICE})
    )


def _session_totals(measures: dict[str, Measure]) -> dict[str, Measure]:
    return {
        "first_ms": (F.min, col("_first")),
        "last_ms": (F.max, col("_last")),
        "n_events": (F.sum, col("_rows")),
        "n_bursts": (F.sum, col("_opens_burst").cast("int")),
        "n_markers": (F.sum, col("_markers")),
        **{name: (agg_func, col(name)) for name, (agg_func, _) in measures.items()},
    }


def _span_labels(
    spans: DataFrame, rule: SessionRule, measures: dict[str, Measure]
) -> DataFrame:
    """Return one row per slice with its session columns and its row offset within the session."""
    aggregates = {
        name: RunningAggregate(OVERALL, value, agg_func, coalesce)
        for name, (agg_func, value) in _session_totals(measures).items()
    }
    aggregates["_rows_before"] = BEFORE.sum("_rows")
    labelled_df = _with_span_windows(
        _assign_session_numbers(spans, rule), [KEY, "session_no"], rule, **aggregates
    )
    return labelled_df.select(SLICE, KEY, "session_no", *aggregates)
