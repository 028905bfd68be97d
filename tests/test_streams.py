"""When streams emit, what they drop, and how the two kinds of stream agree."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, struct

from seriate import (
    Announced,
    CloseSessions,
    FlushRule,
    Folder,
    GapRule,
    Lists,
    LiveSessions,
    MarkerRule,
    NumberRows,
    OrderedStream,
    Pages,
    Trailing,
)
from seriate.journal import Journal
from seriate.operators.timeline import KEY
from seriate.plans import ingest, session_streams
from seriate.sources.tables import read_table
from seriate.streaming.carried import KeyValueState
from tests.support.compare import collect_rows
from tests.support.expectations import assert_expected_result
from tests.support.made_up import millis_to_datetime, write_tables
from tests.support.scenes import ORDER, SCHEMA, deliver, outline, seconds_since_start
from tests.support.sessions import new_session_with_config

GAP = GapRule()
FLUSH = FlushRule("is_end")
MARKER = MarkerRule("is_end")
ARRIVALS_SCHEMA = "key string, t_ms bigint, arrival_ts timestamp"
WATERMARK_LOG_SCHEMA = "announced_ts timestamp, watermark_ms bigint"

# With a gap of 30 s and no delay: the rule, the batches, and the sessions of key `a` so far.
SCENARIOS = {
    "nothing closes without a later row": (GAP, "a:110 a:100", []),
    "one later row closes a session": (GAP, "a:100 / z:9999", [[100]]),
    "the watermark must reach the end": (GAP, "a:100 / z:129.999", []),
    "and need not pass it": (GAP, "a:100 / z:130", [[100]]),
    "a timeout is not early": (MARKER, "a:100* / z:129.999", []),
    "a timeout is on time": (MARKER, "a:100* / z:130", [[100]]),
    "a pause of one gap splits": (GAP, "a:100 / a:130 z:9999", [[100], [130]]),
    "a shorter pause does not": (GAP, "a:100 / a:129.999 z:9999", [[100, 129.999]]),
    "a flush takes the whole buffer": (FLUSH, "a:100* a:200* / z:9999", [[100, 200]]),
    "a flush resets the key": (FLUSH, "a:100* b:150 c:190 / a:200 z:9999", [[100]]),
    "markers close one session each": (
        MARKER,
        "a:100* a:200* / z:9999",
        [[100], [200]],
    ),
    "silence alone closes nothing": (
        MARKER,
        "a:0 b:500 c:600 / a:700* z:9999",
        [[0, 700]],
    ),
    "later rows push the deadline back": (
        MARKER,
        "a:100* / a:120 b:135 / a:140 z:9999",
        [[100, 120, 140]],
    ),
    "an idle buffer is given up": (
        MarkerRule("is_end", idle_ms=100_000),
        "a:0 b:150 c:190 / a:200 a:300 a:399* z:9999",
        [[300, 399]],
    ),
    "a row far behind is dropped": (
        GAP,
        "a:1000 / a:100 a:1001 z:9999",
        [[1000, 1001]],
    ),
}


def ordered_stream_sessions(folder: Folder, rule, batches: str):
    job = OrderedStream(folder, CloseSessions(ORDER, rule), Trailing(0))
    for _ in deliver(folder / "inbox", batches):
        job.catch_up((folder / "inbox").follow(SCHEMA))
    return job.journal.table("sessions")


def live_sessions(folder: Folder, rule, batches: str):
    live = LiveSessions(
        (folder / "inbox").follow(SCHEMA), folder, ORDER, rule, delay_ms=0
    )
    for _ in deliver(folder / "inbox", batches):
        live.catch_up()
    return live.sessions()


@pytest.mark.parametrize("name", SCENARIOS)
@pytest.mark.parametrize("run", [ordered_stream_sessions, live_sessions])
def test_sessions_closed_so_far(spark, tmp_path, concurrently, run, name):
    def play(run, name):
        return outline(
            run(Folder(spark, tmp_path / run.__name__ / name), *SCENARIOS[name][:2])
        )

    assert concurrently(play).get("a", []) == SCENARIOS[name][2]


def test_rows_are_released_as_the_watermark_reaches_them(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    job = OrderedStream(folder, NumberRows(ORDER), Trailing(10_000))
    stream = (folder / "inbox").follow(SCHEMA)

    def released() -> dict[int, float]:
        return {
            row.seq: seconds_since_start(row.t_ms)
            for row in job.journal.table("rows").collect()
        }

    query, progress = job.start(stream), []
    try:
        for _ in deliver(folder / "inbox", "a:110 a:100 / a:100 a:100.001 a:120"):
            query.processAllAvailable()
            progress.append(released())
    finally:
        query.stop()
    assert progress == [{0: 100}, {0: 100, 1: 100.001, 2: 110}]
    assert job.n_late == 1
    assert [
        seconds_since_start(row.t_ms) for row in job.journal.table("late").collect()
    ] == [100]

    job.catch_up(stream, input_ended=True)
    assert released()[3] == 120
    next(deliver(folder / "inbox", "a:130"))
    with pytest.raises(Exception, match="have ended"):
        job.catch_up(stream)


def test_state_holds_only_what_is_still_open(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    consumer = CloseSessions(ORDER, MARKER)
    job = OrderedStream(folder, consumer, Trailing(0))
    for _ in deliver(folder / "inbox", "a:0* b:1 c:29* / d:30"):
        job.catch_up((folder / "inbox").follow(SCHEMA))
    assert outline(job.journal.table("sessions")) == {"a": [[0]]}
    assert sorted(row.key for row in consumer.open_rows(job.journal).collect()) == [
        "b",
        "c",
        "d",
    ]


def count_rows_per_state_file(folder: Path) -> dict[Path, int]:
    return {
        file: pq.read_metadata(file).num_rows
        for file in folder.glob("state/**/*.parquet")
    }


@pytest.mark.parametrize(
    "consumer", [CloseSessions(ORDER, MARKER), NumberRows(ORDER)], ids=type
)
def test_a_one_row_batch_after_a_restart_rewrites_no_state(spark, tmp_path, consumer):
    folder = Folder(spark, tmp_path)

    def restart_with(rows) -> dict[Path, int]:
        rows.write.mode("append").parquet((folder / "inbox").path)
        OrderedStream(folder, consumer, Trailing(0)).catch_up(
            (folder / "inbox").follow(SCHEMA)
        )
        return count_rows_per_state_file(tmp_path)

    unmarked = spark.range(20_002).selectExpr(
        "string(id % 5000) key", "id t_ms", "false is_end"
    )
    before = restart_with(unmarked.where("t_ms < 20000"))
    assert sum(before.values()) >= 5_000
    for t_ms in 20_000, 20_001:
        after = restart_with(unmarked.where(f"t_ms = {t_ms}"))
        assert (
            before.items() <= after.items()
            and sum(after.values()) - sum(before.values()) <= 2
        )
        before = after


def test_small_parts_are_merged_and_a_large_one_is_left_alone(spark, tmp_path):
    journal = Journal(Folder(spark, tmp_path))
    for number, n_keys in enumerate([1_000, *[2] * 8]):
        with journal.step(f"step={number}") as step:
            values = spark.range(n_keys).select(
                struct("id").alias(KEY), lit(number).alias("n")
            )
            KeyValueState(step, "values").put(values.coalesce(1))
    assert sorted(count_rows_per_state_file(tmp_path).values()) == [2, 1_000]
    assert dict(
        KeyValueState(journal, "values").all().groupBy("n").count().collect()
    ) == {0: 998, 8: 2}


def stream_with_watermark_log(
    folder: Folder, consumer, batches: list[tuple[list, list]]
):
    """Deliver rows (time, arrival) and claims (moment, watermark); yield after each batch."""
    job = OrderedStream(
        folder, consumer, Announced((folder / "log").follow(WATERMARK_LOG_SCHEMA))
    )
    for rows, claims in batches:
        tables = {
            "inbox": (
                [
                    ("a", t_ms, millis_to_datetime(arrival))
                    for t_ms, arrival in rows or []
                ],
                ARRIVALS_SCHEMA,
            ),
            "log": (
                [(millis_to_datetime(moment), claim) for moment, claim in claims],
                WATERMARK_LOG_SCHEMA,
            ),
        }
        for name in ["log"] if rows is None else tables:
            written = folder.spark.createDataFrame(*tables[name]).coalesce(1).write
            written.mode("append").parquet((folder / name).path)
        job.catch_up((folder / "inbox").follow(ARRIVALS_SCHEMA))
        yield job


def test_announced_watermarks_without_broadcast_from_an_empty_batch_to_infinity(
    spark, tmp_path
):
    folder = Folder(
        new_session_with_config(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        tmp_path,
    )
    batches = [
        ([], []),
        ([(5, 19), (5, 20), (6, 20), (None, 21)], [(20, 5)]),
        ([(7, 29), (8, 30)], [(30, 2**63 - 1)]),
    ]
    *_, job = stream_with_watermark_log(folder, NumberRows(ORDER), batches)
    job.catch_up((folder / "inbox").follow(ARRIVALS_SCHEMA), input_ended=True)
    times = {
        table: [row.t_ms for row in job.journal.table(table).orderBy("t_ms").collect()]
        for table in ("rows", "late", "quarantine")
    }
    assert times == {"rows": [5, 6, 7], "late": [5, 8], "quarantine": [None]}


def test_an_announcement_alone_closes_a_session(spark, tmp_path):
    batches = [
        ([(1_000, 1_001)], [(5, 0)]),
        (None, [(40_000, 30_999)]),
        (None, [(50_000, 31_000)]),
    ]
    jobs = stream_with_watermark_log(
        Folder(spark, tmp_path), CloseSessions(ORDER, GAP), batches
    )
    assert [job.journal.table("sessions").count() for job in jobs] == [0, 0, 1]


@pytest.mark.parametrize(
    "job, table, feed",
    [
        (session_streams.marker_sessions_stream, "messages", {"delay_ms": 600_000}),
        (ingest.wire_sessions_stream, "wire_frames", {}),
    ],
)
def test_a_job_follows_the_callers_folder_as_it_grows(
    spark, data_dirs, tmp_path, job, table, feed
):
    rows = read_table(spark, data_dirs["awkward"], table)
    is_early = col("arrival_ts") < lit("2025-03-07T12:00:00Z").cast("timestamp")
    feed = feed | {"source_dir": f"{tmp_path}/in"}
    results = []
    for part, ended in (rows.where(is_early), False), (rows.where(~is_early), True):
        part.write.mode("append").parquet(feed["source_dir"])
        so_far = job(spark, "no tables", f"{tmp_path}/out", input_ended=ended, **feed)
        results.append(collect_rows(so_far))
    assert len(results[0]) < len(results[1])
    assert_expected_result(job, results[1], data_dirs["awkward"])


def test_a_marker_that_is_sent_again_is_flushed_again(spark, tmp_path):
    batches = [[("a", 0, True), ("z", 99_000, False)], [("a", 0, True)]]
    messages = [
        {
            "msg_key": key,
            "element_ts": millis_to_datetime(ms),
            "is_last_msg": ends,
            "arrival_ts": millis_to_datetime(at),
        }
        for at, batch in enumerate(batches)
        for key, ms, ends in batch
    ]
    tables = write_tables(tmp_path, messages=messages)
    flushed = session_streams.flush_on_marker_stream(
        spark, tables, delay_ms=0, deliveries=2
    )
    assert flushed.select("msg_key", "seq", "n_events").collect() == [("a", 0, 1)] * 2


@pytest.mark.parametrize(
    "consumer, watermark",
    [
        (CloseSessions(ORDER, GapRule(gap_ms=5000)), Trailing(0)),
        (CloseSessions(ORDER, GAP, Lists(order_by=["is_end"])), Trailing(0)),
        (CloseSessions(ORDER, GAP, Pages(5)), Trailing(0)),
        (CloseSessions(ORDER, GAP), Trailing(1)),
    ],
)
def test_a_folder_refuses_other_settings(spark, tmp_path, consumer, watermark):
    folder = Folder(spark, tmp_path)
    with OrderedStream(folder, CloseSessions(ORDER, GAP), Trailing(0)).journal.step(
        "batch=0"
    ):
        pass
    with pytest.raises(ValueError, match="was written with .*gap_ms=30000"):
        OrderedStream(folder, consumer, watermark)


@pytest.mark.parametrize("name", ["_count", "_key", "_slice", "_gap", "_marker"])
def test_a_working_name_in_a_stream_is_refused(spark, tmp_path, name):
    folder = Folder(spark, tmp_path)
    stream = (folder / "inbox").follow(f"{SCHEMA}, {name} bigint")
    with pytest.raises(ValueError, match="rename them in the input"):
        OrderedStream(folder, NumberRows(ORDER), Trailing(0)).catch_up(stream)
    with pytest.raises(ValueError, match="rename them in the input"):
        LiveSessions(stream, folder, ORDER, GAP, delay_ms=0)
