"""Tests for the batch sessionization strategies using hand-written cases."""

from __future__ import annotations

from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import seriate
from seriate import EventOrder, FlushRule, GapRule, Lists, MarkerRule, Pages, Rows
from seriate.sources.series import shuffle_rows
from tests.support.scenes import ORDER, outline, make_scenario_df

# Each case holds the input in arrival order, then the expected gap, flush and marker sessions.
CASES = {
    "shuffled": ("20* 0 10", [[0, 10, 20]], [[0, 10, 20]], [[0, 10, 20]]),
    "no_marker": ("10 0", [[0, 10]], [], []),
    "marker_only": ("5*", [[5]], [[5]], [[5]]),
    "gap_before_marker": (
        "0 100 110*",
        [[0], [100, 110]],
        [[0, 100, 110]],
        [[0, 100, 110]],
    ),
    "tail_extends": ("0* 20 40", [[0, 20, 40]], [[0, 20, 40]], [[0, 20, 40]]),
    "two_markers_close": ("0* 10*", [[0, 10]], [[0, 10]], [[0, 10]]),
    "two_markers_far": ("0* 100*", [[0], [100]], [[0, 100]], [[0], [100]]),
    "under_gap": ("0* 29.999", [[0, 29.999]], [[0, 29.999]], [[0, 29.999]]),
    "exact_gap": ("0* 30", [[0], [30]], [[0, 30]], [[0]]),
    "bridge": ("0* 50 25", [[0, 25, 50]], [[0, 25, 50]], [[0, 25, 50]]),
    "duplicates": (
        "0 50 50 60*",
        [[0], [50, 50, 60]],
        [[0, 50, 50, 60]],
        [[0, 50, 50, 60]],
    ),
    "all_differ": (
        "0 100* 110 200",
        [[0], [100, 110], [200]],
        [[0, 100, 110, 200]],
        [[0, 100, 110]],
    ),
}

STRATEGIES = {
    "gap": seriate.gap_sessions,
    "flush": lambda df, order: seriate.flush_on_marker(
        df, order, "is_end", form=Lists()
    ),
    "marker": lambda df, order: seriate.marker_sessions(df, order, "is_end"),
    "indexed": partial(
        seriate.marker_sessions, marker="is_end", form=Lists(with_index=True)
    ),
}


@pytest.mark.parametrize(
    "strategy, column", [("gap", 1), ("flush", 2), ("marker", 3), ("indexed", 3)]
)
def test_session_boundaries_per_strategy(spark, strategy, column):
    scenario = " ".join(
        f"{key}:{time}" for key, case in CASES.items() for time in case[0].split()
    )
    expected = {key: case[column] for key, case in CASES.items() if case[column]}
    assert (
        outline(STRATEGIES[strategy](make_scenario_df(spark, scenario), ORDER))
        == expected
    )


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_each_shuffled_series_yields_one_sorted_session(spark, strategy):
    requests_df = spark.createDataFrame(
        [(n, f"{n} messages", n, "2017-02-03T10:37:30Z") for n in (10, 5000)],
        "request_id bigint, msg_key string, num_events int, epoch_text string",
    )
    series_df = shuffle_rows(seriate.generate_series(requests_df)).withColumnRenamed(
        "is_last_msg", "is_end"
    )
    sessions = STRATEGIES[strategy](
        series_df, EventOrder("msg_key", "element_ts")
    ).collect()
    assert sorted(session.n_events for session in sessions) == [10, 5000]
    for session in sessions:
        timestamps = [event.event_timestamp for event in session.events]
        assert timestamps == sorted(timestamps)
        assert sorted(event.value for event in session.events) == list(
            range(session.n_events)
        )


def test_tiebreak_columns_order_events_and_index_resets_per_session(spark):
    rows = [("a", 0, 2), ("a", 0, 1), ("a", 0, 3), ("a", 60_000, 0)]
    df = spark.createDataFrame(rows, "key string, at bigint, id int")
    order = EventOrder("key", "at", "id")
    result_df = seriate.marker_sessions(df, order, "true", form=Lists(with_index=True))
    actual = [
        [(e.seq, e.id) for e in row.events]
        for row in result_df.orderBy("first_ms").collect()
    ]
    assert actual == [[(0, 1), (1, 2), (2, 3)], [(0, 0)]]


def test_lists_support_custom_sort_columns(spark):
    rows = [("a", t, 9 - t) for t in range(3)]
    df = spark.createDataFrame(rows, "key string, at int, clock int")
    order = EventOrder("key", "at")
    assert seriate.gap_sessions(df, order).select("events.clock").first()[0] == [
        9,
        8,
        7,
    ]
    sorted_by_clock_df = seriate.gap_sessions(df, order, form=Lists(order_by=["clock"]))
    assert sorted_by_clock_df.select("events.clock").first()[0] == [7, 8, 9]


def test_null_time_is_dropped_null_key_is_kept_and_null_marker_is_false(spark):
    rows = [
        (None, 1, True),
        (None, 2, None),
        (None, None, True),
        ("a", 1, None),
        ("a", None, True),
    ]
    df = spark.createDataFrame(rows, "key string, t_ms bigint, is_end boolean")
    result_df = seriate.marker_sessions(df, ORDER, "is_end").select(
        "key", "n_events", "end_ms"
    )
    assert [tuple(row) for row in result_df.collect()] == [(None, 2, 30_002)]


def test_gap_has_millisecond_precision(spark):
    df = make_scenario_df(spark, "a:0 a:0 a:0.001 a:10")
    assert outline(seriate.gap_sessions(df, ORDER, 5000)) == {
        "a": [[0, 0, 0.001], [10]]
    }
    assert outline(seriate.gap_sessions(df, ORDER, 1)) == {"a": [[0, 0], [0.001], [10]]}


def test_timestamp_ntz_is_treated_as_utc_and_floored_to_millis(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 10, 2, 30, 0, 1999),
    ]
    df = spark.createDataFrame(
        [(0, ts) for ts in timestamps], "key int, at timestamp_ntz"
    )
    numbered_rows = (
        seriate.reorder(df, EventOrder("key", "at")).orderBy("seq").collect()
    )
    assert [row.t_ms for row in numbered_rows] == [-1, 1_710_037_800_001]


@pytest.mark.parametrize(
    "rule", [GapRule(), FlushRule("id % 300000 < 30"), GapRule(gap_ms=4)]
)
def test_hot_key_without_gaps_yields_one_session_in_every_output_form(spark, rule):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 10) AS key", "id", "id AS t_ms"
    )
    df, hot_ids = df.orderBy(F.hash("id")), list(range(0, 300_000, 3))

    def collect_hot_key_rows(form, *order_by) -> list[dict]:
        return (
            form.of(df, ORDER, rule)
            .where("key = -1")
            .toArrow()
            .sort_by(*order_by)
            .to_pylist()
        )

    [session] = collect_hot_key_rows(Lists(["id"]), "first_ms")
    assert [event["id"] for event in session["events"]] == hot_ids
    pages = collect_hot_key_rows(Pages(30_000, ["id"]), "page_no")
    assert [event["id"] for page in pages for event in page["events"]] == hot_ids
    assert [page["is_last_page"] for page in pages] == [False, False, False, True]
    numbered_rows = collect_hot_key_rows(Rows(["id"]), "seq")
    assert [(row["seq"], row["id"]) for row in numbered_rows] == list(
        enumerate(hot_ids)
    )


@pytest.mark.parametrize(
    "name", ["_key", "_slice", "_count", "_GAP", "_marker", "_far_seq"]
)
@pytest.mark.parametrize("operator", [seriate.reorder, *STRATEGIES.values()])
def test_reserved_column_names_are_rejected(spark, operator, name):
    with pytest.raises(ValueError, match="rename them in the input"):
        operator(make_scenario_df(spark, "a:0*").withColumn(name, lit(1)), ORDER)


def test_unreserved_underscore_columns_are_preserved(spark):
    df = make_scenario_df(spark, "a:0*").withColumn("_id", lit(7))
    assert seriate.reorder(df, ORDER).first()["_id"] == 7
    assert seriate.gap_sessions(df, ORDER).first().events[0]["_id"] == 7


@pytest.mark.parametrize(
    "misuse, complaint",
    [
        (lambda df: seriate.gap_sessions(df, ORDER, gap_ms=-1), "at least 1 ms"),
        (lambda df: seriate.gap_sessions(df, ORDER, gap_ms=0.5), "whole number"),
        (lambda df: seriate.gap_sessions(df, EventOrder("kye")), "unknown columns"),
        (
            lambda df: seriate.gap_sessions(df, ORDER, form=Lists(["x"])),
            "unknown columns",
        ),
        (
            lambda df: seriate.reorder(df.drop("t_ms"), EventOrder("key", "key")),
            "a timestamp",
        ),
        (lambda df: seriate.reorder(df.withColumn("seq", lit(1)), ORDER), "rename"),
        (lambda df: EventOrder([]), "at least one key"),
        (lambda df: MarkerRule("is_end", idle_ms=29_999), "at least 30000 ms"),
    ],
)
def test_invalid_arguments_raise_descriptive_errors(spark, misuse, complaint):
    with pytest.raises(ValueError, match=complaint):
        misuse(make_scenario_df(spark, "a:0"))
