"""Generate small edge-case versions of all tables. Every row is synthetic test data.

Timestamps cluster around midnights, the backfill-to-stream cutover and the training cutoff. Gaps
fall on and next to every threshold. Keys differ only in case, whitespace or Unicode normalization.
Rows include ties, duplicates and missing fields.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seriate.sources.tables import SCHEMAS
from tests.support.compare import EPOCH, to_epoch_micros

KEYS = ["relay", "Relay", "relay ", "", None, "café", "café", "～", "\U0001f4e1"]
MIDNIGHTS_MS = [
    to_epoch_micros(datetime(2025, 3, day, tzinfo=UTC)) // 1000 for day in (7, 8)
]
PAUSES_MS = [0, 0, 1, 999, 1000, 2500, 5000, 5000, 10_000, 15_000, 29_999]
LONG_PAUSES_MS = [30_000, 30_000, 30_001, 60_000, 599_999, 600_000]
DELAYS_MS = [
    -1500,
    0,
    0,
    400,
    400,
    5000,
    10_000,
    20_000,
    30_000,
    30_001,
    70_000,
    200_000,
]
KINDS = ["start", "pause", "resume", "stop", "fault", "reset", "sample", *["warn"] * 4]
EDGE_CASE_KINDS = [None, "STOP", "warn ", "warn>stop"]

# Synthetic JSON lines and wire frames, most of them deliberately malformed.
EDGE_CASE_LINES = [
    None,
    "",
    " \t",
    "null",
    "{}",
    '[{"event_timestamp": 1}]',
    '{"event_timestamp": 1} trailing',
    '{"event_timestamp": 1}{"event_timestamp": 2}',
    '{"event_timestamp": 1},{"event_timestamp": 2}',
    '{"event_timestamp": 1},"value": 2',
    '{"event_timestamp": 1}]',
    '{"event_timestamp": 1}}',
    '{"event_timestamp": 1,}',
    "{'event_timestamp': 1}",
    '{"event_timestamp": 1 /* note */}',
    '{"event_timestamp": 01}',
    '{"event_timestamp": 1, "other": NaN}',
    '{"event_timestamp": 1, "msg_key": "raw\ttab"}',
    '\r\n {"event_timestamp": 1, "other": [1e999, 123456789012345678901234567890123456789012]}\n',
    '{"event_timestamp": 1, "other": {"value": "nested"}, "VALUE": "shouted"}',
    '{"event_timestamp": 1, "msg_key": " \\u00e9\\ud83d\\udce1\\n\\"\\u0000 ", "v\\u0061lue": -0}',
    '{"msg_key": null, "value": null, "event_timestamp": null, "is_last_msg": null}',
    *(
        f'{{"event_timestamp": 1, "value": {value}}}'
        for value in (
            2**31 - 1,
            2**31,
            -(2**31),
            -(2**31) - 1,
            "1.0",
            "1e2",
            '"1"',
            "true",
            "[]",
        )
    ),
    *(
        f'{{"event_timestamp": {quote}{time}{quote}}}'
        for time in (
            2**63 - 1,
            2**63,
            -(2**63),
            0,
            -1,
            "1.0",
            "1E3",
            " 1",
            "+1",
            "1\\n",
            "",
        )
        for quote in ("", '"')
    ),
    *(
        f'{{"event_timestamp": 1, "is_last_msg": {flag}}}'
        for flag in ("false", '"true"', 0, "{}")
    ),
    *(
        f'{{"event_timestamp": 1, "msg_key": {key}}}'
        for key in (7, "true", '["a"]', '"null"')
    ),
]

EDGE_CASE_FRAMES = [
    None,
    *map(
        bytes.fromhex,
        [
            "",
            "18",
            "18 80",
            "18 01 00 00",
            "18 01 0e",
            "18 01 0f",
            "18 01 0a 02 61",
            "18 01 0a 00",
            "18 01 0a 01 ff",
            "18 01 0a 03 eda080",
            "18 01 0a 02 c080",
            "18 01 0a 01 ff 0a 01 61",
            "18 01 0a 01 61 0a 02 6263",
            "18 01 0a ffffffffffffffffff01",
            "18 01 08 05 12 01 61 1d 01020304 21 0102030405060708",
            "18 01 2d 010203",
            "18 01 10 ffffffffffffffffff01 20 8002",
            "18 01 10 8180808010 20 00",
            "18 01 10 ffffffffffffffffffff01",
            "18 ffffffffffffffffff01",
            "18 ffffffffffffffff7f 20 01",
            "18 01 2b 10 07 33 18 09 34 2c",
            "18 01 2b 10 07",
            "18 01 2b 34",
            "18 01 2c",
            "98 00 05 f8ffffff0f 01",
        ],
    ),
]


def millis_to_datetime(millis: int, extra_us: int = 0) -> datetime:
    return EPOCH + timedelta(milliseconds=millis, microseconds=extra_us)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write every table in SCHEMAS as Parquet. Omitted tables are empty; missing fields are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def encode_frame(
    key: str | None, value: int, event_ms: int, is_last: bool | None
) -> bytes:
    def encode_varint(number: int) -> bytes:
        high, low = divmod(number % 2**64, 128)
        return bytes([low + 128]) + encode_varint(high) if high else bytes([low])

    key_bytes = (key or "").encode()
    marker_field = b"" if is_last is None else b"\x20" + encode_varint(is_last)
    numeric_fields = b"\x10" + encode_varint(value) + b"\x18" + encode_varint(event_ms)
    return (
        b"\x0a"
        + encode_varint(len(key_bytes))
        + key_bytes
        + numeric_fields
        + marker_field
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    messages = _with_duplicates(rng, _generate_messages(rng))
    payloads = [
        [m["msg_key"], m["value"], m["event_timestamp"], m["is_last_msg"]]
        for m in messages
    ]
    fields = ("msg_key", "value", "event_timestamp", "is_last_msg")
    lines = [
        json.dumps(dict(zip(fields, values))) for values in payloads[:50]
    ] + EDGE_CASE_LINES
    frames = [encode_frame(*values) for values in payloads[len(EDGE_CASE_FRAMES) :]]
    return {
        "messages": messages,
        "watermarks": _with_duplicates(rng, _generate_watermarks(rng, messages)),
        "senders": list(_generate_senders(rng)),
        "message_lists": list(_generate_uploads(rng, messages)),
        "json_lines": [
            {"line_id": i, "arrival_ts": millis_to_datetime(i), "line": line}
            for i, line in enumerate(lines)
        ],
        "wire_frames": [
            {"frame_id": -i, "arrival_ts": message["arrival_ts"], "body": body}
            for i, message, body in zip(count(), messages, EDGE_CASE_FRAMES + frames)
        ],
        "series_requests": list(_generate_requests(rng)),
        "device_events": _with_duplicates(rng, _generate_device_events(rng)),
        "events": _with_duplicates(rng, _generate_user_events(rng)),
    }


def filter_to_first_midnight(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Keep only arrivals around the first midnight, so any batch boundary falls mid-session."""
    cutoff = millis_to_datetime(MIDNIGHTS_MS[0] + 1_800_000)
    return {
        name: [row for row in rows if row.get("arrival_ts", cutoff) <= cutoff]
        for name, rows in tables.items()
    }


def with_key_and_time_skew(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Give a third of the messages and device events one key and timestamp, and duplicate them."""
    hot_ts = millis_to_datetime(MIDNIGHTS_MS[0] + 100_000)
    skew_specs = {
        "messages": ("delivery_id", {"msg_key": "relay", "element_ts": hot_ts}),
        "device_events": (
            "event_id",
            {"site": None, "device_id": 1, "event_ts": hot_ts},
        ),
    }
    skewed_tables = dict(tables)
    for name, (id_column, overrides) in skew_specs.items():
        overrides["arrival_ts"] = hot_ts
        skewed_rows = [
            row | overrides for row in tables[name] if row[id_column] % 3 == 0
        ]
        unchanged_rows = [row for row in tables[name] if row[id_column] % 3]
        skewed_tables[name] = unchanged_rows + 2 * skewed_rows + 90 * skewed_rows[:1]
    return skewed_tables


def _with_duplicates(rng: Random, rows: Iterator[dict]) -> list[dict]:
    result = [row for row in rows for _ in range(rng.choice([1] * 8 + [2, 3]))]
    rng.shuffle(result)
    return result


def _maybe_edge_case(rng: Random, edge_cases: list, default, probability: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_delivery_times(
    rng: Random, events_per_midnight: int
) -> Iterator[tuple[int, datetime, datetime]]:
    """Yield (event time in ms, nullable event timestamp, arrival timestamp) tuples."""
    for midnight_ms in MIDNIGHTS_MS:
        t = midnight_ms - rng.choice([30_000, 30_001, 60_000, 300_000, 900_000])
        for _ in range(events_per_midnight):
            delay_ms = rng.choice(DELAYS_MS)
            event_ts = _maybe_edge_case(
                rng, [None], millis_to_datetime(t, rng.choice([0, 1, 999])), 0.03
            )
            yield t, event_ts, millis_to_datetime(t + delay_ms, rng.choice([0, 0, 500]))
            t += _maybe_edge_case(rng, LONG_PAUSES_MS, rng.choice(PAUSES_MS), 0.2)


def _generate_messages(rng: Random) -> Iterator[dict]:
    ids = iter(rng.sample(range(-5000, 5000), 10_000))
    for key in [*KEYS, "relay", "relay", "never marked", "rare"]:
        clock_offset_ms = rng.choice([0, 0, 1234, -40_000])
        for i, (t, event_ts, arrival_ts) in enumerate(
            _generate_delivery_times(rng, 1 if key == "rare" else 30)
        ):
            default_flag = rng.choice([False, None])
            is_last = _maybe_edge_case(rng, [key != "never marked"], default_flag, 0.15)
            bad_timestamps = [0, -5, t // 1000, t + 3_600_000, t + 3_600_001, t - 7000]
            yield {
                "delivery_id": next(ids),
                "msg_key": key,
                "value": _maybe_edge_case(
                    rng, [-(2**31), 2**31 - 1, -1, 0, 0], i // 2 % 9
                ),
                "event_timestamp": _maybe_edge_case(
                    rng, bad_timestamps, t + clock_offset_ms
                ),
                "is_last_msg": is_last,
                "element_ts": event_ts,
                "arrival_ts": arrival_ts,
                "channel": rng.choice(["wifi", "Wifi", None]),
            }


def _generate_watermarks(rng: Random, messages: list[dict]) -> Iterator[dict]:
    for message in rng.sample(messages, len(messages) // 5):
        arrival_ts = message["arrival_ts"]
        watermark_ms = to_epoch_micros(arrival_ts) // 1000 - rng.choice(
            [5000, 10_000, 20_000, 40_000, 500_000]
        )
        yield {"announced_ts": arrival_ts, "watermark_ms": watermark_ms}
    yield {
        "announced_ts": millis_to_datetime(MIDNIGHTS_MS[0] + 5 * 3_600_000),
        "watermark_ms": 0,
    }


def _generate_senders(rng: Random) -> Iterator[dict]:
    rename_chain = [f"link {i}" for i in rng.sample(range(12), 12)]
    previous_keys = dict(zip(["relay ", *rename_chain], [*rename_chain, "～"]))
    previous_keys |= {
        "Relay": "Relay",
        "": "unregistered",
        "rare": "unregistered",
        "relay": None,
    }
    previous_keys |= {"café": "\U0001f4e1", "\U0001f4e1": "café", "～": None}
    for key, previous_key in previous_keys.items():
        yield {
            "msg_key": key,
            "firmware": (
                "lonely" if key == "rare" else rng.choice(["one", "One", "two", None])
            ),
            "gap_seconds": rng.choice([None, 0, -1, 1, 5, 60, 2**31 - 1]),
            "previous_key": previous_key,
        }


def _generate_uploads(rng: Random, messages: list[dict]) -> Iterator[dict]:
    fields = ("value", "event_timestamp", "is_last_msg")
    for list_id in range(60):
        key = rng.choice([*KEYS[2:], "only uploads"])
        candidates = [m for m in messages if m["msg_key"] == key] or messages
        entries = [
            {
                name: _maybe_edge_case(rng, [None], message[name], 0.04)
                for name in fields
            }
            for message in rng.choices(candidates, k=rng.choice([0, 1, 1, 2, 3, 20]))
        ]
        if list_id % 2:
            entries.sort(key=lambda entry: entry["event_timestamp"] or 0)
        entries = [_maybe_edge_case(rng, [None], entry, 0.06) for entry in entries]
        entries = _maybe_edge_case(rng, [None], entries)
        arrival_ts = millis_to_datetime(list_id)
        yield {
            "list_id": list_id,
            "msg_key": key,
            "arrival_ts": arrival_ts,
            "entries": entries,
        }


def _generate_requests(rng: Random) -> Iterator[dict]:
    valid = [
        "2017-02-03T10:37:30Z",
        "2024-02-29T23:59:59.5+05:30",
        "1969-12-31T23:29:50.012-00:30",
    ]
    invalid = [
        None,
        "tomorrow",
        "2025-02-29T00:00:00Z",
        "2025-03-03T24:00:00Z",
        "2025-03-03T00:00:60Z",
        "2025-03-03T00:00:00",
        "2025-03-03 00:00:00Z",
        "2025-03-03T00:00:00.Z",
        "2025-03-03T00:00:00.1234Z",
        "2025-03-03T00:00:00+24:00",
        "2025-03-03T00:00:00Z\n",
    ]
    cases = [
        (text, num_events)
        for text in valid
        for num_events in (None, -1, 0, 1, 10, 1000, 1001)
    ]
    for i, (text, num_events) in enumerate(cases + [(text, 3) for text in invalid]):
        key = rng.choice(KEYS)
        yield {
            "request_id": i,
            "msg_key": key,
            "num_events": num_events,
            "epoch_text": text,
        }


def _generate_device_events(rng: Random) -> Iterator[dict]:
    ids = iter(rng.sample(range(10_000), 10_000))
    edge_case_readings = [None, None, float("nan"), float("inf"), float("-inf")]
    for site, device_id in [
        ("a", 1),
        ("a", 1),
        ("A", 1),
        ("a", 2**53 + 1),
        (None, 1),
        (None, 2),
    ]:
        for _, event_ts, arrival_ts in _generate_delivery_times(rng, 45):
            yield {
                "event_id": next(ids),
                "site": site,
                "device_id": device_id,
                "event_ts": event_ts,
                "arrival_ts": arrival_ts,
                "kind": _maybe_edge_case(rng, EDGE_CASE_KINDS, rng.choice(KINDS)),
                "reading": _maybe_edge_case(
                    rng, edge_case_readings, rng.uniform(-50, 150), 0.3
                ),
                "level_change": _maybe_edge_case(
                    rng, [None, 2**31 - 1], rng.randint(-6, 6) * 10
                ),
                "uptime_ns": rng.choice([None, 2**63 - 1, 2**53 + 1]),
                "geo": rng.choice(
                    [None, {"x": None, "y": None}, {"x": 1.5, "y": float("nan")}]
                ),
                "tags": rng.choice(
                    [None, [], [("～", None), ("\U0001f4e1", "x"), ("a", "")]]
                ),
                "note": _maybe_edge_case(rng, ["", "é" * 32_000], None),
            }


def _generate_user_events(rng: Random) -> Iterator[dict]:
    for user_id in (None, 0, 1, 1, 2):
        t = rng.choice([-50_000_000, MIDNIGHTS_MS[0]])
        for _ in range(60):
            t += _maybe_edge_case(
                rng, [21_600_000], rng.choice([0, 1, 60_000, 21_599_999]), 0.15
            )
            yield {
                "event_id": rng.randrange(100),
                "ts": _maybe_edge_case(
                    rng, [None], millis_to_datetime(t, rng.choice([0, 999])), 0.03
                ),
                "user_id": user_id,
                "event_type": rng.choice(
                    ["view", "click", "purchase", "Purchase", None]
                ),
            }
