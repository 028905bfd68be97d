"""Decode messages from JSON lines with strict validation.

`from_json` would coerce a number to a string and an array to its first element. Parsing into a
variant preserves each field's JSON type, so that it can be validated. The variant parser also
rejects valid lines that exceed its size limits, such as a number of over 1,000 digits, so rejected
lines fall back to a Python parser. All other lines stay in the JVM.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    parse_json,
    regexp_extract,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from seriate.order import forbid_columns
from seriate.sources.feeds import (
    BAD_FIELD,
    MALFORMED,
    MESSAGE_DEFAULTS,
    with_message_fields,
)

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_JSON_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]|[^]["{}]+', re.DOTALL)
_SIMPLIFIED_LINE_TYPE = pa.struct({"line": pa.string(), "msg_key": pa.string()})

# Every valid integer in a message, quoted or not, is shorter than this, ignoring leading zeros.
_OVERFLOW_DIGITS = 21


def decode_json(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse the JSON text in `line_col` and add `status` and the message fields.

    A line that is not exactly one JSON object is `MALFORMED`. A field of the wrong type is a
    `BAD_FIELD`: integers must be in range with no fraction or exponent, and only `event_timestamp`
    may be quoted. Names are case-sensitive, unknown fields are ignored and null counts as missing.
    """
    variants = {
        f"_{name}": _get_variant_field("_object", f"$.{name}")
        for name in MESSAGE_DEFAULTS
    }
    types = {
        f"_{name}_type": schema_of_variant(f"_{name}") for name in MESSAGE_DEFAULTS
    }
    quoted_time = regexp_extract(
        _member("event_timestamp", "string"), _INTEGER_PATTERN, 0
    )
    values = {
        "_msg_key_value": coalesce("_essence.msg_key", _member("msg_key", "string")),
        "_value_value": _member("value", "bigint").try_cast("int"),
        "_event_timestamp_value": coalesce(
            _member("event_timestamp", "bigint"), quoted_time.try_cast("bigint")
        ),
        "_is_last_msg_value": _member("is_last_msg", "boolean"),
    }
    temp_columns = ["_object", "_essence", *variants, *types, *values]
    forbid_columns(df, temp_columns)
    parsed = df.withColumn("_object", _parse_single_object(col(line_col)))
    needs_fallback = col("_object").isNull() & col(line_col).rlike(r"\}\s*\z")
    simplify_udf = arrow_udf(_simplify_lines, "line string, msg_key string")
    parsed = parsed.withColumn(
        "_essence", simplify_udf(when(needs_fallback, col(line_col)))
    )
    parsed = parsed.withColumn(
        "_object", coalesce("_object", parse_json("_essence.line"))
    )
    parsed = parsed.withColumns(variants).withColumns(types).withColumns(values)

    fields = {name: col(f"_{name}_value") for name in MESSAGE_DEFAULTS}
    error_status = when(col("_object").isNull(), MALFORMED)
    for name, value in fields.items():
        error_status = error_status.when(
            (col(f"_{name}_type") != "VOID") & value.isNull(), BAD_FIELD
        )
    return with_message_fields(parsed, error_status, fields).drop(*temp_columns)


def _parse_single_object(line: Column) -> Column:
    """Parse the line as a variant if it is exactly one JSON object, otherwise return null.

    The parser stops after the first value and ignores what follows, so the line is wrapped in
    square brackets. Trailing text then only parses if it starts with `,` or `]`. The rare line that
    may have such text must also parse inside curly brackets, which rejects both cases.
    """
    in_array = try_parse_json(concat(lit("["), line, lit("]")))
    in_object = try_parse_json(concat(lit('{"line":'), line, lit("}")))
    no_trailing_text = ~line.rlike(r"\}\s*[,\]]") | in_object.isNotNull()
    return when(
        line.rlike(r"\A\s*\{") & no_trailing_text, _get_variant_field(in_array, "$[0]")
    )


def _simplify_lines(lines: pa.Array) -> pa.Array:
    raw_lines = lines.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [line and _essence(line.decode(errors="replace")) for line in raw_lines],
        _SIMPLIFIED_LINE_TYPE,
    )


def _essence(line: str) -> dict | None:
    """Return the full `msg_key` and a shortened, otherwise equivalent `line`, or None if invalid."""
    try:
        parsed = _parse_shallow_json(line)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    message = {name: parsed.get(name) for name in MESSAGE_DEFAULTS}
    key = message["msg_key"]
    for name, value in message.items():
        if isinstance(value, str):
            message[name] = re.sub(r"\A(-?)0+(?=[0-9])", r"\1", value)[
                :_OVERFLOW_DIGITS
            ]
    full_key = key.encode(errors="replace").decode() if isinstance(key, str) else None
    return {"line": json.dumps(message), "msg_key": full_key}


def _parse_shallow_json(text: str) -> object:
    """Parse strict JSON of any size and depth. Nested values are validated and replaced by `[]`."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    parse = json.JSONDecoder(
        parse_int=lambda digits: int(digits[:_OVERFLOW_DIGITS]),
        parse_float=lambda _: 0.5,
        parse_constant=reject_constant,
    ).decode
    stack: list[list[str]] = [[]]
    for token in _JSON_TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 2:
            parse("".join(stack.pop()))
            stack[-1].append("[]")
    if len(stack) > 2:
        raise ValueError("a nested value is not closed")
    return parse("".join(token for level in stack for token in level))


def _get_variant_field(variant: Column | str, path: str) -> Column:
    return try_variant_get(variant, path, "variant")


def _member(name: str, dtype: str) -> Column:
    """Return a JSON field's value if its type is `dtype`, otherwise null."""
    return when(
        col(f"_{name}_type") == dtype.upper(), try_variant_get(f"_{name}", "$", dtype)
    )
