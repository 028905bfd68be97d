"""Brute-force, row-by-row reference implementations of jobs that SQL can't express."""

from __future__ import annotations

import json
import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate, pairwise
from operator import itemgetter
from statistics import geometric_mean

import numpy as np

from tests.support.compare import to_epoch_micros, read_parquet_rows

GAP_MS = 30_000
NULL_MESSAGE = {
    "msg_key": None,
    "value": None,
    "event_timestamp": None,
    "is_last_msg": None,
}
EMPTY_MESSAGE = {"msg_key": "", "value": 0, "event_timestamp": 0, "is_last_msg": None}


def timed(
    data_dir: str, table: str, time_col: str, once_per: str | None = None
) -> list[dict]:
    rows = [
        row for row in read_parquet_rows(data_dir, table) if row[time_col] is not None
    ]
    if once_per:
        rows = {row[once_per]: row for row in rows}.values()
    return [row | {"t": to_epoch_micros(row[time_col]) // 1000} for row in rows]


def group_rows(rows: list[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return groups


def bursts(rows: list[dict], tiebreaker: str) -> list[list[dict]]:
    sessions = []
    for row in sorted(rows, key=itemgetter("t", tiebreaker)):
        if not sessions or row["t"] - sessions[-1][-1]["t"] >= GAP_MS:
            sessions.append([])
        sessions[-1].append(row)
    return sessions


def compute_session_stats(rows: list[dict]) -> dict:
    times = [row["t"] for row in rows]
    return {"first_ms": min(times), "last_ms": max(times), "n_events": len(times)}


def iter_device_sessions(
    data_dir: str, with_kind_only: bool = False
) -> Iterator[list[dict]]:
    events = timed(data_dir, "device_events", "event_ts", once_per="event_id")
    events = [
        event for event in events if event["kind"] is not None or not with_kind_only
    ]
    for device_events in group_rows(events, "site", "device_id").values():
        yield from bursts(device_events, "event_id")


def read_firmware_by_key(data_dir: str) -> dict:
    return {
        sender["msg_key"]: sender["firmware"]
        for sender in read_parquet_rows(data_dir, "senders")
    }


def parse_line(line: str | None) -> dict:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        payload = json.loads(line, parse_constant=reject_constant)
    except (TypeError, ValueError):
        payload = None
    if not isinstance(payload, dict):
        return {"status": "malformed"} | NULL_MESSAGE
    message = EMPTY_MESSAGE | {
        name: payload[name] for name in NULL_MESSAGE if payload.get(name) is not None
    }
    key, value, timestamp, marker = message.values()
    if isinstance(timestamp, str) and re.fullmatch("-?[0-9]+", timestamp):
        timestamp = message["event_timestamp"] = int(timestamp)
    is_valid = (
        isinstance(key, str)
        and (type(value) is int and -(2**31) <= value < 2**31)
        and (type(timestamp) is int and -(2**63) <= timestamp < 2**63)
        and (marker is None or isinstance(marker, bool))
    )
    if not is_valid:
        return {"status": "bad_field"} | NULL_MESSAGE
    return {"status": "ok" if timestamp > 0 else "no_time"} | message


def parse_frame(body: bytes | None) -> dict:
    def read_varint() -> int:
        value = 0
        for shift in range(0, 70, 7):
            byte = buffer.pop(0)
            value |= (byte & 127) << shift
            if byte < 128:
                return value % 2**64
        raise ValueError("varint too long")

    def read_bytes(n_bytes: int) -> bytes:
        return bytes(buffer.pop(0) for _ in range(n_bytes))

    def to_signed(value: int, bits: int) -> int:
        return (value + 2 ** (bits - 1)) % 2**bits - 2 ** (bits - 1)

    def iter_fields(group_number: int | None) -> Iterator[tuple]:
        while buffer or group_number:
            field_number, wire_type = divmod(read_varint(), 8)
            if wire_type == 4 and field_number == group_number:
                return
            if not 0 < field_number < 2**29 or wire_type in (4, 6, 7):
                raise ValueError("bad tag")
            if wire_type == 3:
                list(iter_fields(field_number))
            elif wire_type == 0:
                yield field_number, wire_type, read_varint()
            else:
                yield field_number, wire_type, read_bytes(
                    read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
                )

    decoders = {
        (1, 2): ("msg_key", bytes.decode),
        (2, 0): ("value", lambda raw: to_signed(raw, 32)),
        (3, 0): ("event_timestamp", lambda raw: to_signed(raw, 64)),
        (4, 0): ("is_last_msg", bool),
    }
    message = dict(EMPTY_MESSAGE)
    try:
        buffer = bytearray(body)
        for field_number, wire_type, raw in iter_fields(None):
            if (field_number, wire_type) in decoders:
                name, decode = decoders[field_number, wire_type]
                message[name] = decode(raw)
    except (TypeError, IndexError, ValueError):
        return {"status": "malformed"} | NULL_MESSAGE
    return {"status": "ok" if message["event_timestamp"] > 0 else "no_time"} | message


def parsed_lines(data_dir: str) -> Iterator[dict]:
    for row in read_parquet_rows(data_dir, "json_lines"):
        yield {"line_id": row["line_id"]} | parse_line(row["line"])


def parsed_frames(data_dir: str) -> Iterator[dict]:
    for row in read_parquet_rows(data_dir, "wire_frames"):
        yield {"frame_id": row["frame_id"]} | parse_frame(row["body"])


def frame_sessions(data_dir: str) -> Iterator[dict]:
    valid_frames = [
        frame | {"t": frame["event_timestamp"]}
        for frame in parsed_frames(data_dir)
        if frame["status"] == "ok" and frame["event_timestamp"] < 253_402_300_800_000
    ]
    for key, frames in group_rows(valid_frames, "msg_key").items():
        buffer = []
        for burst in bursts(frames, "frame_id"):
            buffer += burst
            if any(frame["is_last_msg"] for frame in burst):
                fields = ("frame_id", "value", "event_timestamp")
                events = [{name: frame[name] for name in fields} for frame in buffer]
                yield {"msg_key": key} | compute_session_stats(buffer) | {
                    "events": events
                }
                buffer = []


def read_arrivals_by_key(data_dir: str) -> dict:
    """Return each key's messages in arrival order, with the `watermark` as of each arrival."""
    watermark_log = sorted(
        tuple(row.values()) for row in read_parquet_rows(data_dir, "watermarks")
    )
    update_times = [update_time for update_time, _ in watermark_log]
    watermarks = list(
        accumulate(
            (watermark for _, watermark in watermark_log), max, initial=-math.inf
        )
    )
    messages = timed(data_dir, "messages", "element_ts")
    messages.sort(key=itemgetter("arrival_ts", "delivery_id"))
    watermarked = [
        m | {"watermark": watermarks[bisect_right(update_times, m["arrival_ts"])]}
        for m in messages
    ]
    return group_rows(watermarked, "msg_key")


def summarize_with_delivery_ids(rows: list[dict], time_col: str) -> dict:
    ids = [
        row["delivery_id"]
        for row in sorted(rows, key=itemgetter(time_col, "delivery_id"))
    ]
    return compute_session_stats(rows) | {"delivery_ids": ids}


def trailing_sessions(
    data_dir: str, strategy: str = "gap_sessions", deliveries: int = 3
) -> Iterator[dict]:
    """Yield sessions closed by a watermark with a one-minute delay, advanced after each batch."""
    arrival_times = [
        to_epoch_micros(row["arrival_ts"])
        for row in read_parquet_rows(data_dir, "messages")
    ] or [0]
    start_us = min(arrival_times)
    interval_us = (max(arrival_times) - min(arrival_times)) // deliveries + 1
    messages = timed(data_dir, "messages", "element_ts")
    fields = ("delivery_id", "t", "value", "event_timestamp", "is_last_msg")
    watermark, buffers = 0, defaultdict(list)
    for batch_id in range(deliveries):
        batch = [
            m
            for m in messages
            if (to_epoch_micros(m["arrival_ts"]) - start_us) // interval_us == batch_id
        ]
        for message in batch:
            buffers[message["msg_key"]] += [message] * (message["t"] > watermark)
        watermark = max([watermark, *(message["t"] - 60_000 for message in batch)])
        for key, buffer in buffers.items():
            segments, session = bursts(buffer, "delivery_id"), []
            for segment in (
                [sum(segments, [])] * bool(segments)
                if strategy == "flush_on_marker"
                else segments
            ):
                session += segment
                can_close = strategy == "gap_sessions" or any(
                    m["is_last_msg"] for m in segment
                )
                if can_close and (end_ms := session[-1]["t"] + GAP_MS) <= watermark:
                    events = [
                        ({"seq": seq} if strategy.endswith("indexed") else {})
                        | {
                            {"t": "t_ms"}.get(name, name): message[name]
                            for name in fields
                        }
                        for seq, message in enumerate(session)
                    ]
                    yield {"msg_key": key} | compute_session_stats(session) | {
                        "end_ms": end_ms,
                        "events": events,
                    }
                    session = []
            buffers[key] = session


def closed_windows(data_dir: str) -> Iterator[dict]:
    for key, messages in read_arrivals_by_key(data_dir).items():
        closed_sessions, open_sessions = [], []
        for message in messages:
            if message["t"] + GAP_MS <= message["watermark"]:
                continue
            merged_session, unmerged_sessions = [message], []
            for session in open_sessions:
                if (
                    compute_session_stats(session)["last_ms"] + GAP_MS
                    <= message["watermark"]
                ):
                    closed_sessions.append(session)
                elif any(abs(row["t"] - message["t"]) < GAP_MS for row in session):
                    merged_session += session
                else:
                    unmerged_sessions.append(session)
            open_sessions = [*unmerged_sessions, merged_session]
        for session in closed_sessions + open_sessions:
            yield {"msg_key": key} | summarize_with_delivery_ids(
                session, "event_timestamp"
            )


def live_flushes(data_dir: str) -> Iterator[dict]:
    for key, messages in read_arrivals_by_key(data_dir).items():
        buffer, flush_no = [], 0
        for message in [*messages, {"watermark": math.inf}]:
            has_marker = any(row["is_last_msg"] for row in buffer)
            if (
                has_marker
                and compute_session_stats(buffer)["last_ms"] + GAP_MS
                <= message["watermark"]
            ):
                yield {
                    "msg_key": key,
                    "flush_no": flush_no,
                } | summarize_with_delivery_ids(buffer, "t")
                buffer, flush_no = [], flush_no + 1
            buffer.append(message)


def inversions(data_dir: str) -> Iterator[dict]:
    messages = timed(data_dir, "messages", "element_ts", once_per="delivery_id")
    for key, rows in group_rows(messages, "msg_key").items():
        arrivals = np.array([to_epoch_micros(row["arrival_ts"]) for row in rows])
        times, n = np.array([row["t"] for row in rows]), len(rows)
        count = sum(
            int(((arrivals > a) & (times < t)).sum()) for a, t in zip(arrivals, times)
        )
        disorder = count / math.comb(n, 2) if n > 1 else None
        yield {
            "msg_key": key,
            "n_events": n,
            "n_inversions": count,
            "disorder": disorder,
        }


def learned_gaps(data_dir: str) -> Iterator[dict]:
    firmware_by_key = read_firmware_by_key(data_dir)
    intervals_by_firmware = defaultdict(list)
    for key, rows in group_rows(
        timed(data_dir, "messages", "element_ts"), "msg_key"
    ).items():
        for prev_ms, next_ms in pairwise(sorted({row["t"] for row in rows})):
            intervals_by_firmware[firmware_by_key.get(key)].append(next_ms - prev_ms)
    for firmware, intervals in intervals_by_firmware.items():
        gap_ms, prev_n_short = float(GAP_MS), None
        while True:
            short = [ms for ms in intervals if ms < gap_ms]
            long = [ms for ms in intervals if ms >= gap_ms]
            if not short or not long or len(short) == prev_n_short:
                break
            gap_ms = math.sqrt(geometric_mean(short) * geometric_mean(long))
            prev_n_short = len(short)
        yield {
            "firmware": firmware,
            "gap_ms": gap_ms,
            "n_short": len(short),
            "n_long": len(long),
        }


def next_state(state: str, kind: str | None) -> str | None:
    """Return the next state, or None if the transition is illegal."""
    match kind, state:
        case ("start", "idle") | ("resume", "paused"):
            return "running"
        case ("pause", "running"):
            return "paused"
        case ("stop", "running" | "paused") | ("reset", "failed"):
            return "idle"
        case ("fault", _):
            return "failed"
        case ("start" | "pause" | "resume" | "stop" | "reset", _):
            return None
    return state


def machine_runs(data_dir: str) -> Iterator[dict]:
    for session in iter_device_sessions(data_dir):
        state, n_illegal, running_ms = "idle", 0, 0
        for event, next_event in pairwise([*session, session[-1]]):
            n_illegal += next_state(state, event["kind"]) is None
            state = next_state(state, event["kind"]) or state
            running_ms += next_event["t"] - event["t"] if state == "running" else 0
        yield {
            "site": session[0]["site"],
            "device_id": session[0]["device_id"],
            "first_ms": session[0]["t"],
            "final_state": state,
            "n_illegal": n_illegal,
            "running_ms": running_ms,
        }


def get_event_identifiers(event: dict) -> dict:
    return {name: event[name] for name in ("event_id", "site", "device_id")} | {
        "t_ms": event["t"]
    }


def smoothed_readings(data_dir: str) -> Iterator[dict]:
    for session in iter_device_sessions(data_dir):
        last_valid = smoothed = None
        for event in session:
            if event["reading"] is not None and math.isfinite(event["reading"]):
                last_valid = event["reading"]
                smoothed = (
                    last_valid
                    if smoothed is None
                    else 0.8 * smoothed + 0.2 * last_valid
                )
            yield get_event_identifiers(event) | {
                "held": last_valid,
                "smoothed": smoothed,
            }


def tank_levels(data_dir: str) -> Iterator[dict]:
    events = timed(data_dir, "device_events", "event_ts", once_per="event_id")
    levels = Counter()
    for event in sorted(events, key=itemgetter("t", "event_id")):
        device_key = event["site"], event["device_id"]
        unclamped = levels[device_key] + (event["level_change"] or 0)
        level = levels[device_key] = min(max(unclamped, 0), 100)
        yield get_event_identifiers(event) | {
            "tank_level": level,
            "clamped": level != unclamped,
        }


def subsequences(symbols: list, max_length: int) -> set[tuple]:
    patterns = {()}
    for symbol in symbols:
        patterns |= {
            (*prefix, symbol) for prefix in patterns if len(prefix) < max_length
        }
    return patterns


def frequent_patterns(data_dir: str) -> Iterator[dict]:
    sessions = list(iter_device_sessions(data_dir, with_kind_only=True))
    support_counts = Counter()
    for session in sessions:
        support_counts.update(subsequences([event["kind"] for event in session], 5))
    for pattern, count in support_counts.items():
        if len(pattern) >= 2 and 20 * count >= len(sessions):
            yield {
                "pattern": list(pattern),
                "n_sessions": count,
                "support": count / len(sessions),
            }
