"""Test that daily loads write the expected output and leave unaffected data unchanged."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seriate import CloseSessions, EventOrder, Folder, MarkerRule
from seriate.functions.times import DAY_MS
from seriate.loads.archive import OrderedArchive
from seriate.loads.daily_runs import DailyRuns
from seriate.loads.session_store import SessionStore
from tests.support.scenes import ORDER, SCHEMA


def read_rows_by_file(folder: Path) -> dict[Path, list[tuple]]:
    tables = {
        file: pq.ParquetFile(file).read(["key", "id"])
        for file in folder.rglob("*.parquet")
    }
    return {
        file: list(zip(*table.to_pydict().values())) for file, table in tables.items()
    }


def test_archive_files_are_sorted_and_never_rewritten(spark, tmp_path):
    archive = OrderedArchive(
        Folder(spark, tmp_path), EventOrder("key", "at", "id"), "id"
    )
    first_batch = [
        ("b", 1, 1),
        ("a", 9, 3),
        ("a", 9, 2),
        (None, 20, 4),
        ("a", DAY_MS, 5),
        ("a", None, 6),
    ]
    second_batch = [("a", 9, 2), ("a", 3, 7), ("a", 3, 7)]
    snapshots = []
    for rows in first_batch, second_batch, first_batch:
        archive.load(spark.createDataFrame(rows, "key string, at bigint, id int"))
        snapshots.append(read_rows_by_file(tmp_path / "days"))

    assert {file.parent.name: rows for file, rows in snapshots[0].items()} == {
        "event_day=1970-01-01": [(None, 4), ("a", 2), ("a", 3), ("b", 1)],
        "event_day=1970-01-02": [("a", 5)],
    }
    [new_file] = snapshots[1].keys() - snapshots[0].keys()
    assert new_file.parent.name == "event_day=1970-01-01"
    assert snapshots[2] == snapshots[1] == snapshots[0] | {new_file: [("a", 7)]}
    assert sum(read_rows_by_file(tmp_path / "quarantine").values(), []) == [("a", 6)]


def test_late_row_merges_sessions_across_midnight_without_rewriting_other_days(
    spark, tmp_path
):
    store = SessionStore(Folder(spark, tmp_path), ORDER, gap_ms=30_000, changes=True)
    times = [DAY_MS - 20_000, DAY_MS + 20_000, 5 * DAY_MS]
    events_df = spark.createDataFrame([("a", t, None) for t in times], SCHEMA)
    store.load(date(1970, 1, 6), events_df)
    initial_files = set(store.sessions(events_df).inputFiles())
    for _ in range(2):
        store.load(
            date(1970, 1, 7), spark.createDataFrame([("a", DAY_MS, None)], SCHEMA)
        )

    sessions_df = store.sessions(events_df).orderBy("first_ms").select("times_ms")
    assert [row[0] for row in sessions_df.collect()] == [
        [times[0], DAY_MS, times[1]],
        [times[2]],
    ]
    assert len(initial_files & set(sessions_df.inputFiles())) == 1
    changes_df = store.changes(events_df).where("load_day = '1970-01-07'")
    assert sorted(
        (row.change_type, row.first_ms, row.n_events) for row in changes_df.collect()
    ) == [
        ("add", times[0], 3),
        ("retract", times[0], 1),
        ("retract", times[1], 1),
    ]


def test_reloading_day_with_more_rows_is_rejected(spark, tmp_path):
    events_df = spark.createDataFrame([("a", 1, True), ("a", 2, None)], SCHEMA)

    def create_loaders() -> list:
        store = SessionStore(Folder(spark, tmp_path / "store"), ORDER, gap_ms=30_000)
        consumer = CloseSessions(ORDER, MarkerRule("is_end"))
        return [store.load, DailyRuns(Folder(spark, tmp_path / "runs"), consumer).run]

    for load in create_loaders():
        load(date(1970, 1, 1), events_df.where("t_ms = 1"))
    for load in create_loaders():
        with pytest.raises(ValueError, match="was loaded as 1 rows .* now has 2 rows"):
            load(date(1970, 1, 1), events_df)


def test_session_is_written_on_the_day_its_gap_expires(spark, tmp_path):
    consumer = CloseSessions(ORDER, MarkerRule("is_end"))
    daily_runs = DailyRuns(Folder(spark, tmp_path), consumer)
    rows = [
        ("early", DAY_MS - 30_001, True),
        ("late", DAY_MS - 30_000, True),
        ("open", 0, False),
    ]
    events_df = spark.createDataFrame(rows, SCHEMA)
    for day, batch_df in (1, events_df), (2, events_df.limit(0)), (1, events_df):
        daily_runs.run(date(1970, 1, day), batch_df)

    stored_rows = spark.read.parquet(f"{tmp_path}/sessions").collect()
    assert sorted((row.key, row.day.day) for row in stored_rows) == [
        ("early", 1),
        ("late", 2),
    ]
    assert sorted(row[1:] for row in daily_runs.runs().collect()) == [
        (0, 1, 1, 1),
        (3, 1, 1, 2),
    ]
    with pytest.raises(ValueError, match="can't run"):
        daily_runs.run(date(1969, 12, 31), events_df)
