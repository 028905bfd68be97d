"""Path analysis and sequential pattern mining over the symbols (event types) in sessions."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    flatten,
    lit,
    octet_length,
    pandas_udf,
    struct,
    transform,
)

from seriate.functions.lists import collect_sorted
from seriate.functions.times import floor_div
from seriate.operators.ranking import rank_top_n
from seriate.operators.sessions import number_sessions, page_sessions, session_timeline
from seriate.operators.timeline import BEFORE
from seriate.order import TIME, EventOrder
from seriate.rules import GapRule
from seriate.sources.folders import materialize

PATH_SEPARATOR = ">"
SHORT_PATH_BYTES = 100_000
PAGE_ROWS = 1000
_PAGES_PER_MERGE = 32
_SYMBOLS_MINED_PER_TASK = 500_000


def top_paths(
    df: DataFrame,
    order: EventOrder,
    rule: GapRule,
    symbol_col: str,
    limit: int,
    short_path_bytes: int = SHORT_PATH_BYTES,
) -> DataFrame:
    """Return the `limit` most frequent paths as `place`, `path`, `n_sessions` and `n_keys`.

    A session's path is its ordered symbols with consecutive duplicates removed. Paths longer than
    `short_path_bytes` are built only if they could rank in the top `limit`: identical paths have
    the same length, so the number of sessions with that length bounds a path's frequency.
    """
    timeline, labels = session_timeline(df, order, rule, distinct=True)
    lagged = timeline.running(
        _previous=BEFORE.nearest(symbol_col), _previous_ms=BEFORE.max(TIME)
    )
    is_repeat = (col("_previous") == col(symbol_col)) & (
        col("_previous_ms") >= col("first_ms")
    )
    steps = materialize(
        lagged.attach(labels)
        .where(~coalesce(is_repeat, lit(False)))
        .rows()
        .select(
            struct(struct(*order.keys).alias("key"), "first_ms").alias("session"),
            *order.sort_columns,
            symbol_col,
        )
    )

    def rank_paths(path_steps: DataFrame) -> DataFrame:
        path = array_join(
            collect_sorted(symbol_col, order.sort_columns), PATH_SEPARATOR
        )
        paths = path_steps.groupBy("session").agg(path.alias("path"))
        path_counts = paths.groupBy("path").agg(
            count("*").alias("n_sessions"),
            count_distinct("session.key").alias("n_keys"),
        )
        return rank_top_n(path_counts, [desc("n_sessions"), asc("path")], limit)

    path_bytes = F.sum(octet_length(symbol_col) + len(PATH_SEPARATOR))
    path_sizes = steps.groupBy("session").agg(path_bytes.alias("path_bytes"))
    long_paths = path_sizes.where(col("path_bytes") > short_path_bytes)
    if long_paths.isEmpty():
        return rank_paths(steps)
    long_paths = materialize(long_paths)
    top_short_paths = materialize(
        rank_paths(steps.join(long_paths, "session", "left_anti"))
    )
    cutoff_row = top_short_paths.where(col("place") == limit).first()
    min_sessions = cutoff_row.n_sessions if cutoff_row else 0
    candidate_lengths = (
        long_paths.groupBy("path_bytes").count().where(col("count") >= min_sessions)
    )
    candidates = long_paths.join(candidate_lengths, "path_bytes", "left_semi")
    combined_df = top_short_paths.union(
        rank_paths(steps.join(candidates, "session", "left_semi"))
    )
    return rank_top_n(
        combined_df.drop("place"), [desc("n_sessions"), asc("path")], limit
    )


def frequent_patterns(
    df: DataFrame,
    order: EventOrder,
    rule: GapRule,
    symbol_col: str,
    min_support: float,
    max_length: int,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Find the symbol subsequences that occur in at least a `min_support` fraction of sessions.

    Returns `pattern`, `n_sessions` and `support`. Symbols need not be adjacent, and duplicate rows
    count once. Mining uses Spark's PrefixSpan, which needs each session as a single array, so
    multi-page sessions are first compacted to a short sequence with exactly the same patterns.
    """
    numbered_df = number_sessions(df, order, rule, distinct=True)
    symbols = col(symbol_col).alias("symbols")
    pages = materialize(page_sessions(numbered_df, order.keys, symbols, page_rows))
    n_sessions, max_page_no = pages.agg(
        count_if("is_last_page"), F.max("page_no")
    ).first()

    is_long = col("n_events") > page_rows
    sessions = pages.where(~is_long).select("symbols")
    if max_page_no:
        long_session_pages = pages.where(is_long)
        session_keys = [*order.keys, "first_ms"]
        sessions = sessions.union(
            _reduce_pages(long_session_pages, session_keys, max_page_no, max_length)
        )

    # Subtract 0.5 from the count so PrefixSpan's floating-point threshold can't round up past it.
    min_sessions = max(ceil(Fraction(str(min_support)) * n_sessions), 1)
    prefix_span = PrefixSpan(
        minSupport=(min_sessions - 0.5) / max(n_sessions, 1),
        maxPatternLength=max_length,
        maxLocalProjDBSize=_SYMBOLS_MINED_PER_TASK,
    )
    sequences = sessions.select(
        transform("symbols", lambda s: array(s)).alias("sequence")
    )
    return prefix_span.findFrequentSequentialPatterns(sequences).select(
        flatten("sequence").alias("pattern"),
        col("freq").alias("n_sessions"),
        (col("freq") / n_sessions).alias("support"),
    )


def prune_redundant_symbols(symbols: Sequence, max_length: int) -> list:
    """Drop symbols that add no new subsequence of length `max_length` or less.

    The result has the same subsequences up to that length, even when concatenated with other
    sequences. Its length is bounded in terms of the alphabet size rather than the input size.
    """
    min_new_length: dict = {}
    retained_symbols = []
    for symbol in symbols:
        length = min_new_length.get(symbol, 1)
        if length <= max_length:
            retained_symbols.append(symbol)
            min_new_length = {
                other: min(n, length + 1) for other, n in min_new_length.items()
            }
            min_new_length[symbol] = length + 1
    return retained_symbols


def _reduce_pages(
    pages: DataFrame, session_keys: Sequence[str], max_page_no: int, max_length: int
) -> DataFrame:
    """Tree-reduce each session to one short array by pruning and merging adjacent pages."""

    @pandas_udf(pages.schema["symbols"].dataType)
    def prune_pages(symbols: pd.Series) -> pd.Series:
        return symbols.map(lambda page: prune_redundant_symbols(page, max_length))

    while True:
        pages = pages.select(
            *session_keys, "page_no", prune_pages("symbols").alias("symbols")
        )
        if max_page_no == 0:
            return pages.select("symbols")
        grouped = pages.groupBy(
            *session_keys, floor_div("page_no", _PAGES_PER_MERGE).alias("merged")
        )
        pages = grouped.agg(
            flatten(collect_sorted("symbols", ["page_no"])).alias("symbols")
        )
        pages = pages.withColumnRenamed("merged", "page_no")
        max_page_no //= _PAGES_PER_MERGE
