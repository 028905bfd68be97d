"""Tests for feed decoding, series generation and shared folders."""

from __future__ import annotations

from collections import Counter
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from seriate import generate_series
from seriate.plans import acceptance, backfills, ingest
from seriate.sources import wire_feed
from seriate.sources.folders import (
    SHARED_DIR_CONFIG_KEY,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from seriate.sources.json_feed import decode_json
from seriate.sources.wire_feed import decode_wire
from tests.support import sequential
from tests.support.compare import assert_same_rows, collect_rows, read_parquet_rows
from tests.support.made_up import EDGE_CASE_FRAMES, EDGE_CASE_LINES, encode_frame
from tests.support.properties import read_valid_requests
from tests.support.sessions import new_session_with_config

_REQUESTS_SCHEMA = (
    "request_id bigint, msg_key string, num_events int, epoch_text string"
)


def generate_mutations(originals: list, fragments: list, count: int) -> list:
    """Generate synthetic corrupted inputs by randomly deleting or inserting fragments."""
    rng, mutated = Random(0), []
    for original in rng.choices([value for value in originals if value], k=count):
        start = rng.randrange(len(original) + 1)
        fragment = rng.choice(fragments)
        end = start + rng.randrange(3)
        mutated.append(original[:start] + fragment + original[end:])
    return mutated


def test_decode_wire_matches_reference_parser_on_corrupted_frames(spark):
    valid_frames = [
        encode_frame("ключ", -5, 2**40, True),
        encode_frame("k" * 200, 300, 1, None),
    ]
    fragments = [b"", *(bytes([byte]) for byte in range(256))]
    bodies = list(
        enumerate(
            generate_mutations(EDGE_CASE_FRAMES + 10 * valid_frames, fragments, 20_000)
        )
    )
    decoded_df = decode_wire(spark.createDataFrame(bodies, "id int, body binary")).drop(
        "body"
    )
    assert_same_rows(
        decoded_df, [{"id": i} | sequential.parse_frame(body) for i, body in bodies]
    )


def test_decode_json_matches_strict_parser_on_corrupted_lines(spark):
    fragments = ["", *'{}[],:" \t\x0c.-+e07', "null", "},{", '],"a":[']
    surrogate_free_lines = [
        line for line in EDGE_CASE_LINES if line and "\\ud" not in line
    ]
    lines = list(enumerate(generate_mutations(surrogate_free_lines, fragments, 20_000)))
    decoded_df = decode_json(spark.createDataFrame(lines, "id int, line string")).drop(
        "line"
    )
    assert_same_rows(
        decoded_df, [{"id": i} | sequential.parse_line(line) for i, line in lines]
    )


def test_json_member_size_does_not_affect_status(spark):
    # Synthetic JSON members that exceed the JVM parser's limits.
    digits = "7" * 5_000
    nested_array = "[" * 20_000 + "]" * 20_000
    status_by_member = {
        f'"other": {digits}': "ok",
        f'"other": -0.{digits}e5': "ok",
        f'"other": {nested_array}': "ok",
        f'"{"n" * 60_000}": 1': "ok",
        f'"value": {digits}': "bad_field",
        f'"is_last_msg": {nested_array}': "bad_field",
        f'"other": 0{digits}': "malformed",
        f'"other": {nested_array[1:]}': "malformed",
        f'"other": {nested_array[:-1]}': "malformed",
        f'"other": {nested_array.replace("[]", "[1,]")}': "malformed",
    }
    key = "a key of some length, ]é"
    prefix = f'{{"msg_key": "{key}", "event_timestamp": "{"0" * 30}12"'
    lines = [(i, f"{prefix}, {member}}}") for i, member in enumerate(status_by_member)]
    decoded_df = decode_json(
        spark.createDataFrame(lines, "id int, line string")
    ).orderBy("id")
    assert decoded_df.select("status", "msg_key", "event_timestamp").collect() == [
        (status, key, 12) if status == "ok" else (status, None, None)
        for status in status_by_member.values()
    ]


@pytest.mark.parametrize(
    "job, table, parse",
    [
        (ingest.ingest_json_lines, "json_lines", sequential.parse_line),
        (ingest.decode_wire_frames, "wire_frames", sequential.parse_frame),
    ],
)
def test_feeds_write_valid_messages_and_quarantine_invalid_rows(
    spark, data_dirs, tmp_path, job, table, parse
):
    job(spark, data_dirs["awkward"], str(tmp_path))
    rows = read_parquet_rows(data_dirs["awkward"], table)
    id_col, _, payload_col = rows[0]
    rows_with_status = [
        row | {"status": parse(row[payload_col])["status"]} for row in rows
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/feed/table=quarantine").select(
        *rows_with_status[0]
    )
    assert_same_rows(
        quarantine_df, [row for row in rows_with_status if row["status"] != "ok"]
    )
    messages_df = spark.read.parquet(f"{tmp_path}/feed/table=messages").select(id_col)
    assert_same_rows(
        messages_df,
        [{id_col: row[id_col]} for row in rows_with_status if row["status"] == "ok"],
    )


def test_wire_stream_decodes_and_quarantines_frames_once(
    spark, data_dirs, tmp_path, monkeypatch
):
    n_decoded = spark.sparkContext.accumulator(0)
    scan_frames = wire_feed._scan_frames

    def scan_frames_spy(bodies: pa.Array) -> pa.Array:
        n_decoded.add(len(bodies))
        return scan_frames(bodies)

    monkeypatch.setattr(wire_feed, "_scan_frames", scan_frames_spy)
    ingest.wire_sessions_stream(
        spark, data_dirs["awkward"], str(tmp_path), deliveries=2
    )
    assert n_decoded.value == len(
        read_parquet_rows(data_dirs["awkward"], "wire_frames")
    )
    invalid_frames = [
        frame
        for frame in read_parquet_rows(data_dirs["awkward"], "wire_frames")
        if not 0
        < (sequential.parse_frame(frame["body"])["event_timestamp"] or 0)
        < 2**62
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select(*invalid_frames[0]),
        invalid_frames,
    )


def test_messages_from_senders_with_invalid_gap_are_quarantined(
    spark, data_dirs, tmp_path
):
    backfills.gap_sessions_own_gap(spark, data_dirs["sf0.01"], str(tmp_path))
    senders = read_parquet_rows(data_dirs["sf0.01"], "senders")
    senders_with_gap = [
        sender for sender in senders if sender["gap_seconds"] is not None
    ]
    invalid_keys = {
        sender["msg_key"] for sender in senders_with_gap if sender["gap_seconds"] < 1
    }
    expected = [
        m
        for m in read_parquet_rows(data_dirs["sf0.01"], "messages")
        if m["msg_key"] in invalid_keys
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/invalid_gap").select(*expected[0]), expected
    )


def test_series_depend_on_seed_but_not_partition_count(spark):
    def collect_series(n_partitions: int, seed: int) -> list[dict]:
        session = new_session_with_config(
            spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
        )
        requests_df = session.createDataFrame(
            [(1, "k", 2500, "2025-03-03T00:00:00Z")], _REQUESTS_SCHEMA
        )
        return collect_rows(generate_series(requests_df, seed).orderBy("value"))

    assert (
        collect_series(1, seed=5)
        == collect_series(7, seed=5)
        != collect_series(7, seed=6)
    )


def test_long_series_is_spread_across_partitions_and_has_uniform_jitter(spark):
    requests_df = spark.createDataFrame(
        [(1, "k", 290_000, "1970-01-01T00:00:00Z")], _REQUESTS_SCHEMA
    )
    jitter = col("event_timestamp") - 1000 * (col("value") + 1)
    samples = (
        generate_series(requests_df).select(spark_partition_id(), jitter).toArrow()
    )
    rows_per_partition, jitter_counts = (
        Counter(column.to_pylist()) for column in samples.columns
    )
    assert max(rows_per_partition.values()) < 290_000 / 4
    assert sorted(jitter_counts) == list(range(100, 2999))
    assert 50 < min(jitter_counts.values()) and max(jitter_counts.values()) < 150


def test_generated_series_can_be_streamed_and_rejects_have_a_reason(
    spark, data_dirs, tmp_path
):
    series_df = acceptance.generate_events(spark, data_dirs["awkward"], str(tmp_path))
    stream_df = spark.readStream.schema(series_df.schema).parquet(f"{tmp_path}/series")
    writer = stream_df.writeStream.format("noop").option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert (
        sum(progress.numInputRows for progress in query.recentProgress)
        == series_df.count()
    )

    request_ids = {
        row["request_id"]
        for row in read_parquet_rows(data_dirs["awkward"], "series_requests")
    }
    rejected_with_reason_df = spark.read.parquet(f"{tmp_path}/rejected").where(
        "reason IS NOT NULL"
    )
    rejected_ids = {row.request_id for row in rejected_with_reason_df.collect()}
    assert (
        rejected_ids == request_ids - read_valid_requests(data_dirs["awkward"]).keys()
    )


def test_scratch_dir_is_created_in_shared_folder_and_deleted_on_scope_exit(spark):
    with scratch_scope():
        *_, dir_name, _ = materialize(spark.range(1)).inputFiles()[0].split("/")
        assert (get_shared_folder(spark) / dir_name).exists()
    assert not (get_shared_folder(spark) / dir_name).exists()


def test_cluster_requires_shared_folder_config():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_folder(cluster_session)
    cluster_session.conf[SHARED_DIR_CONFIG_KEY] = "/shared/checkpoints/"
    assert get_shared_folder(cluster_session).path == "/shared/checkpoints/seriate"
