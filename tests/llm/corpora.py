"""Small test corpora. All texts are synthetic, including the deliberately malformed ones."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

Document = tuple[int | None, str | None]

_SYLLABLES = "an ble ci de eau en er ing ka lo mi ñu or pf que re sch th ü vi".split()

# Names that the operators use for their output or intermediate columns.
_CONFLICTING_COLUMN_NAMES = """
    base count digest fingerprint first held_out identity kept last n order part precedence raw
    repeat row run salt segment span ticket word failure_bits findings
""".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate paragraphs of sentences made of random pseudo-words."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1])[0]
        words.append("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + separator)
    return "".join(words).rstrip(" ,.\n") + "."


EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "One"),
    (5, "Two WORDS  here"),
    (6, "İSTANBUL ÉCOLE Straße ΟΔΟΣ é 😀😀 漢字。　   x\x00y \x1c z\x85 ."),
    (7, "a <|endoftext|> b<|startoftext|>\n\n\n  it's 1234567 #1 & $2 | <3>"),
    (8, "same line\nsame line\n \n \nsame line\r\nother\n"),
    (9, "ha " * 500),
    (10, "x" * 5_000),
    (11, generate_prose(1, 30_000)),
    (12, generate_prose(2, 80)),
    (12, generate_prose(2, 80)),
    (12, generate_prose(3, 80)),
    (None, generate_prose(4, 60)),
    (None, generate_prose(5, 60)),
    (None, None),
    (-(2**63), generate_prose(6, 40)),
    (2**63 - 1, generate_prose(6, 40)),
]


def documents(
    spark: SparkSession, rows: Iterable[Document], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{id_column: doc_id, "text": text} for doc_id, text in rows], schema
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns that collide with operator columns, one with a dotted name, and a map column."""
    extra_columns = {name: lit("mine") for name in [*_CONFLICTING_COLUMN_NAMES, "a.b"]}
    return docs_df.withColumns(
        extra_columns | {"source": create_map(lit("k"), lit(None).cast("int"))}
    )


def ascii_lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
