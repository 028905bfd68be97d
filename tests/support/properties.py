"""Property checks for jobs that return random data, approximations or model predictions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise
from statistics import fmean

from seriate.rules import STRATEGIES
from tests.support import sequential
from tests.support.compare import to_epoch_micros, read_parquet_rows
from tests.support.sequential import group_rows, timed

TRAIN_BEFORE_MS = 1_741_392_000_000


def read_valid_requests(data_dir: str) -> dict[int, dict]:
    iso_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,3})?(Z|[+-]\d\d:[0-5]\d)"
    valid_requests = {}
    for request in read_parquet_rows(data_dir, "series_requests"):
        if (request["num_events"] or 0) < 1 or not re.fullmatch(
            iso_pattern, request["epoch_text"] or ""
        ):
            continue
        try:
            start = datetime.fromisoformat(request["epoch_text"])
        except ValueError:
            continue
        valid_requests[request["request_id"]] = request | {
            "epoch_ms": to_epoch_micros(start) // 1000
        }
    return valid_requests


def series_follow_requests(rows: list[dict], data_dir: str) -> None:
    requests = read_valid_requests(data_dir)
    series = group_rows(rows, "request_id")
    assert series.keys() == requests.keys()
    for request_id, request in requests.items():
        num_events = request["num_events"]
        assert sorted(row["value"] for row in series[request_id]) == list(
            range(num_events)
        )
        for row in series[request_id]:
            jitter = (
                row["event_timestamp"] - request["epoch_ms"] - 1000 * (row["value"] + 1)
            )
            assert 100 <= jitter <= 2998
            assert to_epoch_micros(row["element_ts"]) == 1000 * row["event_timestamp"]
            assert row["is_last_msg"] is (row["value"] == num_events - 1)
            assert row["msg_key"] == request["msg_key"]


def strategies_agree(rows: list[dict], data_dir: str) -> None:
    requests = read_valid_requests(data_dir)
    reports = group_rows(rows, "request_id")
    assert reports.keys() == requests.keys()
    for request_id, request in requests.items():
        assert sorted(row["strategy"] for row in reports[request_id]) == sorted(
            STRATEGIES
        )
        [(first_ms, last_ms)] = group_rows(reports[request_id], "first_ms", "last_ms")
        assert 100 <= first_ms - request["epoch_ms"] - 1000 <= 2998
        assert (
            100 <= last_ms - request["epoch_ms"] - 1000 * request["num_events"] <= 2998
        )
        metric_columns = "n_sessions", "n_events", "is_sorted", "same_events"
        [metrics] = group_rows(reports[request_id], *metric_columns)
        assert metrics == (1, request["num_events"], True, True)


def hot_keys_within_bounds(rows: list[dict], data_dir: str) -> None:
    counts = Counter(row["msg_key"] for row in read_parquet_rows(data_dir, "messages"))
    reported_keys = {row["msg_key"] for row in rows}
    assert len(reported_keys) == len(rows)
    assert reported_keys >= {
        key for key, count in counts.items() if 100 * count >= counts.total()
    }
    for row in rows:
        assert row["n_total"] == counts.total()
        assert counts[row["msg_key"]] >= 0.009 * counts.total()
        assert 0 <= counts[row["msg_key"]] - row["n_events"] <= 0.001 * counts.total()


def quantiles_within_rank_error(rows: list[dict], data_dir: str) -> None:
    messages_by_channel = group_rows(
        timed(data_dir, "messages", "element_ts"), "channel"
    )
    assert (
        len(group_rows(rows, "channel", "permille"))
        == len(rows)
        == 4 * len(messages_by_channel)
    )
    for row in rows:
        delays = [
            to_epoch_micros(m["arrival_ts"]) // 1000 - m["t"]
            for m in messages_by_channel[row["channel"]]
        ]
        assert row["n_events"] == len(delays)
        assert row["delay_ms"] in delays
        assert (
            fmean(delay < row["delay_ms"] for delay in delays)
            <= (row["permille"] + 0.5) / 1000
        )
        assert (
            fmean(delay <= row["delay_ms"] for delay in delays)
            >= (row["permille"] - 0.5) / 1000
        )


def key_counts_within_error(rows: list[dict], data_dir: str) -> None:
    keys_by_period = defaultdict(list, {("all", 0): []})
    for message in timed(data_dir, "messages", "element_ts"):
        t = message["t"]
        for period in (
            ("hour", t - t % 3_600_000),
            ("day", t - t % 86_400_000),
            ("all", 0),
        ):
            keys_by_period[period].append(message["msg_key"])
    assert sorted((row["grain"], row["period_ms"]) for row in rows) == sorted(
        keys_by_period
    )
    for row in rows:
        keys = keys_by_period[row["grain"], row["period_ms"]]
        n_keys = len(set(keys) - {None})
        assert row["n_events"] == len(keys)
        assert abs(row["n_keys"] - n_keys) <= max(0.05 * n_keys, 2)


def lateness_beats_channel_hour_means(rows: list[dict], data_dir: str) -> None:
    examples = {
        m["delivery_id"]: {
            "t": m["t"],
            "group": (m["channel"], m["t"] // 3_600_000 % 24),
            "label": int(to_epoch_micros(m["arrival_ts"]) // 1000 > m["t"] + 30_000),
        }
        for m in timed(data_dir, "messages", "element_ts")
    }
    predictions = [(row["delivery_id"], row["label"], row["risk"]) for row in rows]
    _assert_brier_score(predictions, examples, least_examples=1000)


def resumption_beats_firmware_means(rows: list[dict], data_dir: str) -> None:
    firmware_by_key = sequential.read_firmware_by_key(data_dir)
    examples = {}
    for key, messages in group_rows(
        timed(data_dir, "messages", "element_ts"), "msg_key"
    ).items():
        for session, next_session in pairwise(
            [*sequential.bursts(messages, "delivery_id"), None]
        ):
            if not any(message["is_last_msg"] for message in session):
                t = session[-1]["t"]
                label = int(
                    next_session is not None and next_session[0]["t"] - t < 600_000
                )
                examples[key, t] = {
                    "t": t,
                    "group": firmware_by_key.get(key),
                    "label": label,
                }
    predictions = [
        ((row["msg_key"], row["last_ms"]), row["label"], row["chance"]) for row in rows
    ]
    _assert_brier_score(predictions, examples, least_examples=200)


def successors_beat_commonest(rows: list[dict], data_dir: str) -> None:
    transitions, holdout = defaultdict(Counter), {}
    for session in sequential.iter_device_sessions(data_dir, with_kind_only=True):
        for event, next_event in pairwise(session):
            if next_event["t"] < TRAIN_BEFORE_MS:
                transitions[event["kind"]][next_event["kind"]] += 1
            else:
                holdout[event["event_id"]] = event["kind"], next_event["kind"]
    train_label_counts = sum(transitions.values(), Counter())
    assert sorted(row["event_id"] for row in rows) == sorted(holdout)
    assert all(row["next_kind"] == holdout[row["event_id"]][1] for row in rows)
    assert {row["predicted_kind"] for row in rows} <= (
        train_label_counts.keys() or {None}
    )
    if min(train_label_counts.total(), len(holdout)) >= 1000:
        most_common_next = {
            kind: max(sorted(counts), key=counts.get)
            for kind, counts in transitions.items()
        }
        baseline_accuracy = fmean(
            most_common_next.get(kind) == next_kind
            for kind, next_kind in holdout.values()
        )
        assert (
            fmean(row["predicted_kind"] == row["next_kind"] for row in rows)
            >= baseline_accuracy - 0.005
        )


def _assert_brier_score(
    predictions: list[tuple], examples: dict, least_examples: int
) -> None:
    """Assert the holdout Brier score is at most 3% above a baseline of per-group training means."""
    train = [example for example in examples.values() if example["t"] < TRAIN_BEFORE_MS]
    holdout = {
        example_id: e for example_id, e in examples.items() if e["t"] >= TRAIN_BEFORE_MS
    }
    assert Counter(example_id for example_id, _, _ in predictions) == Counter(
        holdout.keys()
    )
    assert all(
        label == holdout[example_id]["label"] for example_id, label, _ in predictions
    )
    assert all(0 <= probability <= 1 for _, _, probability in predictions)
    if min(len(train), len(holdout)) >= least_examples:
        global_mean = fmean(example["label"] for example in train)
        group_means = {
            key: fmean(e["label"] for e in group)
            for key, group in group_rows(train, "group").items()
        }
        baseline_error = sum(
            (group_means.get(e["group"], global_mean) - e["label"]) ** 2
            for e in holdout.values()
        )
        assert (
            sum((probability - label) ** 2 for _, label, probability in predictions)
            <= 1.03 * baseline_error
        )
