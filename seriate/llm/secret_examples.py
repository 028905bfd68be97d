"""Synthetic training data to bootstrap a secret scanner until reviewed findings are available.

Every value is generated from hashes of a row number. None is or was a real credential.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    elt,
    format_string,
    initcap,
    inline_outer,
    lit,
    pmod,
    printf,
    repeat,
    replace,
    sequence,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from seriate.llm.columns import nested_literal
from seriate.llm.secret_features import DICTIONARY

_HEX = "0123456789abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"
_SYLLABLES = "an ble ch con de eau en er es ing ion ly ment nd ou pf re sch st th tion ver".split()

# Surrounding text and file paths for the generated candidates.
_PROSE_CONTEXTS = [
    "",
    " ",
    "\n",
    "as shown in ",
    "and then the ",
    "of it, ",
    '" ',
    "see: ",
    '["',
    " | ",
]
_SECRET_PREFIXES = [
    'token = "',
    "token: ",
    "password=",
    '"password": "',
    "DB_PASSWORD=",
    "api_key = '",
    "API_KEY=",
    'client_secret="',
    "secret_access_key = ",
    "Authorization: Bearer ",
    "the password is ",
]
_BENIGN_PREFIXES = [
    "commit ",
    "sha256: ",
    'checksum = "',
    "md5=",
    '"integrity": "',
    "request_id=",
    'ETag: "',
    "uuid: ",
    "build ",
]
_SUFFIXES = ["", "\n", '"\n', "'", '", ', " and so on", ". Then it", " # set at start"]
_NEUTRAL_PATHS = ["", "web", "forum", "src/app.py", "lib/client.js", "notes.txt"]
_SECRET_PATHS = [
    *_NEUTRAL_PATHS,
    ".env",
    "config/settings.yml",
    "deploy/run.sh",
    "tests/live.py",
]
_BENIGN_PATHS = [
    *_NEUTRAL_PATHS,
    "yarn.lock",
    "go.sum",
    "docs/setup.md",
    "config/example.yml",
]


def starter_findings(
    spark: SparkSession, rows: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate secrets and false positives: `value`, `before`, `after`, `path` and `is_secret`."""
    draw_counter = count()

    def rand_int(low: int, high: int, *salts: Column) -> Column:
        hashed = xxhash64(lit(f"{seed} {next(draw_counter)}"), "id", *salts)
        return (low + pmod(hashed, high - low + 1)).cast("int")

    def rand_choice(options: Sequence[str], *salts: Column) -> Column:
        return nested_literal(list(options), "array<string>")[
            rand_int(0, len(options) - 1, *salts)
        ]

    def rand_str(
        options: Sequence[str], low: int, high: int, separator: str = ""
    ) -> Column:
        indices = sequence(lit(1), rand_int(low, high))
        return array_join(
            transform(indices, lambda i: rand_choice(options, i)), separator
        )

    def one_of(*values: Column) -> Column:
        return elt(rand_int(1, len(values)), *values)

    def maybe_upper(value: Column) -> Column:
        return one_of(value, value, upper(value))

    mixed_prefixes = _PROSE_CONTEXTS + _SECRET_PREFIXES
    issuer_prefixes = (
        "ghp_ gho_ github_pat_ glpat- xoxb- sk_live_ sk- AIza npm_ hf_".split()
    )
    api_token = concat(
        rand_choice(issuer_prefixes),
        one_of(rand_str(_BASE62, 20, 48), rand_str(_BASE62 + "0123-", 30, 60)),
    )
    access_key = concat(rand_choice(["AKIA", "ASIA"]), rand_str(_BASE32, 16, 16))
    jwt = format_string(
        "eyJ%s.eyJ%s.%s", *(rand_str(_BASE62, 20, 60) for _ in range(3))
    )
    pem_key = format_string(
        "-----BEGIN %1$s-----\n%2$s\n-----END %1$s-----",
        rand_choice(["PRIVATE KEY", "RSA PRIVATE KEY"]),
        rand_str(_BASE64, 60, 400),
    )
    random_token = one_of(
        maybe_upper(rand_str(_HEX, 16, 64)),
        rand_str(_BASE62, 16, 48),
        rand_str(_BASE64, 24, 64),
    )
    password = one_of(
        maybe_upper(rand_str(_HEX, 10, 24)), rand_str(_BASE62 + "!#%&*@", 8, 20)
    )
    uuid = concat_ws("-", *(rand_str(_HEX, size, size) for size in (8, 4, 4, 4, 12)))
    long_word = one_of(
        maybe_upper(rand_str(_SYLLABLES, 6, 11)), initcap(rand_str(_SYLLABLES, 6, 11))
    )
    identifier = one_of(
        maybe_upper(rand_str(DICTIONARY, 2, 5, "_")),
        rand_str(DICTIONARY, 2, 6, "-"),
        rand_str([*DICTIONARY, *map(str, range(2000, 2030))], 3, 6, "/"),
        replace(initcap(rand_str(DICTIONARY, 2, 5, " ")), lit(" ")),
    )
    placeholder = one_of(
        repeat(rand_choice("xX0*-_"), rand_int(8, 40)),
        printf(
            rand_choice(["${%s}", "$%s", "<%s>", "{{%s}}", "%s()", "settings.%s"]),
            identifier,
        ),
        rand_str(DICTIONARY, 1, 2),
    )
    categories = [
        (True, api_token, mixed_prefixes),
        (True, access_key, [*mixed_prefixes, "access_key_id = "]),
        (True, one_of(jwt, pem_key), mixed_prefixes),
        (True, random_token, _SECRET_PREFIXES),
        (True, password, _SECRET_PREFIXES),
        (False, random_token, _BENIGN_PREFIXES),
        (
            False,
            one_of(uuid, maybe_upper(rand_str(_HEX, 32, 64))),
            _PROSE_CONTEXTS + _BENIGN_PREFIXES,
        ),
        (
            False,
            rand_str(string.digits * 3 + "-", 16, 24),
            _PROSE_CONTEXTS + _BENIGN_PREFIXES,
        ),
        (False, long_word, _PROSE_CONTEXTS),
        (False, identifier, mixed_prefixes),
        (False, placeholder, mixed_prefixes),
    ]
    findings = [
        when(
            col("id") % len(categories) == category_id,
            struct(
                value.alias("value"),
                rand_choice(prefixes).alias("before"),
                rand_choice(_SUFFIXES).alias("after"),
                rand_choice(_SECRET_PATHS if is_secret else _BENIGN_PATHS).alias(
                    "path"
                ),
                lit(is_secret).alias("is_secret"),
            ),
        )
        for category_id, (is_secret, value, prefixes) in enumerate(categories)
    ]
    row_ids = spark.range(rows, numPartitions=1)
    return row_ids.select(inline_outer(array(coalesce(*findings))))
