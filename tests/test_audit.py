"""Test that audit checks detect invalid data as well as accept valid data."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql.functions import col, reverse, when

from seriate import AuditError, Lists, first_break, is_sorted, reconcile
from seriate.operators import audit
from seriate.plans import acceptance, session_streams, uploads
from seriate.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_rows


def test_is_sorted_and_first_break(spark):
    cases = [
        ([], True, None),
        ([1], True, None),
        ([None], True, None),
        ([1, 1, 2], True, None),
        ([2, 1], False, 1),
        ([1, None], None, None),
        ([3, None, 1], None, None),
        ([None, 1, 5, 4, 3], False, 3),
        (None, None, None),
    ]
    lists_df = spark.createDataFrame(
        [case[:1] for case in cases], "times array<bigint>"
    )
    actual = lists_df.select(
        "times", is_sorted("times"), first_break("times")
    ).collect()
    assert [tuple(row) for row in actual] == cases


def test_reconcile_counts_duplicates(spark):
    source_df = spark.createDataFrame(product("abc", (1, 1, 2)), "key string, n int")
    values_by_key = {"a": [1, 1, 2], "b": [1, 3, 2], "d": [5]}
    lists_df = spark.createDataFrame(
        [(key, [(n,) for n in values]) for key, values in values_by_key.items()],
        "key string, events array<struct<n: int>>",
    )
    assert sorted(
        map(tuple, reconcile(source_df, lists_df, ["key"], sorted_by="n").collect())
    ) == [
        ("a", 3, 3, 1, 0, 0, 0),
        ("b", 3, 3, 1, 1, 1, 1),
        ("c", 3, 0, 0, 3, 0, 0),
        ("d", 0, 1, 1, 0, 1, 0),
    ]


def test_finds_mismatched_records_in_mostly_equal_tables(spark):
    def build_df(*extra_rows):
        common_df = spark.range(20_000).selectExpr("id AS a", "id % 7 AS b")
        return common_df.union(spark.createDataFrame(extra_rows, "a long, b long"))

    source_df = build_df((-1, 0), (-1, 0), (-2, None), (-3, 1), (None, None))
    target_df = build_df((None, -2), (-3, 2), (None, None), (5, 5))
    assert {
        tuple(row)
        for row in audit.find_mismatched_records(source_df, target_df).collect()
    } == {
        (-1, 0, 2, 0),
        (-2, None, 1, 0),
        (None, -2, 0, 1),
        (-3, 1, 1, 0),
        (-3, 2, 0, 1),
        (5, 5, 1, 2),
    }


def test_equal_tables_skip_row_level_comparison(spark):
    source_df = spark.range(20_000).selectExpr(
        "id % 900 AS a", "nullif(id % 7, 0) AS b"
    )
    mismatched_df = audit.find_mismatched_records(
        source_df, source_df.where("a < 5"), source_df.where("a >= 5")
    )
    assert not mismatched_df.collect()
    plan = mismatched_df._jdf.queryExecution().executedPlan().toString()
    assert "EmptyRelation" in plan and "Exchange" not in plan.split("EmptyRelation")[0]


def test_finds_misnumbered_rows(spark):
    groups = {
        "right": [(0, 5), (1, 5), (2, 6)],
        "hole": [(0, 5), (2, 6)],
        "twice": [(0, 5), (0, 5)],
        "falls": [(0, 6), (1, 5)],
    }
    rows = [(key, *row) for key, group in groups.items() for row in group]
    numbered_df = spark.createDataFrame(rows, "key string, seq bigint, t bigint")
    misnumbered_rows = audit.find_misnumbered_rows(numbered_df, ["key"], "t").collect()
    assert sorted(row.key for row in misnumbered_rows) == ["falls", "hole", "twice"]


def test_repair_lists_is_idempotent(spark, data_dirs):
    repaired_df = uploads.repair_lists(
        read_table(spark, data_dirs["awkward"], "message_lists")
    )
    is_list = col("entries").isNotNull()
    noop_stats = {"n_removed": when(is_list, 0), "was_sorted": when(is_list, True)}
    assert_same_rows(
        uploads.repair_lists(repaired_df),
        collect_rows(repaired_df.withColumns(noop_stats)),
    )


CORRUPTIONS = {
    "unsorted_lists": lambda df: df.withColumn("events", reverse("events")),
    "lost_or_extra_rows": lambda df: df.where("size(events) <> 10"),
}


@pytest.mark.parametrize("finding", CORRUPTIONS)
def test_stream_fails_audit_on_corrupted_sessions(
    spark, data_dirs, monkeypatch, finding
):
    original = Lists.of
    monkeypatch.setattr(
        Lists, "of", lambda *args: CORRUPTIONS[finding](original(*args))
    )
    with pytest.raises(AuditError, match=finding):
        session_streams.marker_sessions_stream(
            spark, data_dirs["awkward"], deliveries=1
        )


@pytest.mark.parametrize("finding", CORRUPTIONS)
def test_acceptance_run_fails_on_corrupted_sessions(
    spark, data_dirs, monkeypatch, finding
):
    original = acceptance.restore_each_way
    monkeypatch.setattr(
        acceptance, "restore_each_way", lambda df: CORRUPTIONS[finding](original(df))
    )
    with pytest.raises(AuditError, match="unrestored_series"):
        acceptance.verify_sort_strategies(spark, data_dirs["awkward"])
