"""DuckDB SQL fragments shared by the jobs' `..._SQL` statements."""

from __future__ import annotations


def floor_div(expr: str, divisor: int) -> str:
    return f"((({expr}) - (({expr}) % {divisor} + {divisor}) % {divisor}) // {divisor})"


def epoch_ms(timestamp: str) -> str:
    """Floor a timestamp to epoch milliseconds; DuckDB's own `epoch_ms` rounds to the nearest."""
    return floor_div(f"epoch_us({timestamp})", 1000)


def hour_ms(millis: str) -> str:
    return f"{floor_div(millis, 3_600_000)} * 3600000"


def utc_date(millis: str) -> str:
    return f"(DATE '1970-01-01' + {floor_div(millis, 86_400_000)}::INT)"


def timed(table: str, timestamp: str) -> str:
    """Build a subquery that drops rows with a null timestamp and adds `t_ms`."""
    return f"(SELECT *, {epoch_ms(timestamp)} AS t_ms FROM {table} WHERE {timestamp} IS NOT NULL)"


def with_burst_no(source: str, keys: str, gap_ms: int | str = 30_000) -> str:
    """Build a subquery that adds `burst_no`, the zero-based burst index within each key."""
    key_window = f"(PARTITION BY {keys} ORDER BY t_ms)"
    return f"""(
        SELECT * EXCLUDE (opens), count(*) FILTER (opens) OVER {key_window} AS burst_no
        FROM (SELECT *, t_ms - lag(t_ms) OVER {key_window} >= {gap_ms} AS opens FROM {source})
    )"""


def with_closed_by(bursts: str, keys: str, marker: str) -> str:
    """Build a subquery that adds `closed_by`: the current or next burst with a marker, or null."""
    return f"""(
        SELECT *, min(burst_no) FILTER ({marker})
                  OVER (PARTITION BY {keys} ORDER BY burst_no DESC) AS closed_by
        FROM {bursts}
    )"""


SESSION_STATS = "min(t_ms) AS first_ms, max(t_ms) AS last_ms, count(*) AS n_events"

MESSAGES = timed("messages", "element_ts")
DISTINCT_MESSAGES = f"(SELECT DISTINCT * FROM {MESSAGES})"
MESSAGE_BURSTS = with_burst_no(MESSAGES, "msg_key")
MESSAGE_SESSIONS = with_closed_by(MESSAGE_BURSTS, "msg_key", "is_last_msg")
CLOSED_MESSAGES = f"(SELECT * FROM {MESSAGE_SESSIONS} WHERE closed_by IS NOT NULL)"
MESSAGE_FIELDS = "delivery_id, t_ms, value, event_timestamp, is_last_msg"
DELIVERY_IDS = "list(delivery_id ORDER BY t_ms, delivery_id) AS delivery_ids"

WATERMARKS = """(
    SELECT announced_ts, max(max(watermark_ms)) OVER (ORDER BY announced_ts) AS watermark_ms
    FROM watermarks GROUP BY announced_ts
)"""

DEVICE_EVENTS = timed("device_events", "event_ts")
DEVICE_KINDS = f"""(
    SELECT DISTINCT site, device_id, t_ms, event_id, kind
    FROM {DEVICE_EVENTS} WHERE kind IS NOT NULL
)"""
DEVICE_KIND_BURSTS = with_burst_no(DEVICE_KINDS, "site, device_id")
