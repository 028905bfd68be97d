"""Find and drop training documents that overlap with a benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from seriate.llm.columns import with_identity
from seriate.llm.phrase_index import PhraseIndex
from seriate.sources.folders import create_scratch_folder, scratch_scope

_DOCUMENT_KEYS = ["segment", "doc_no"]
_MAX_BROADCAST_VERDICTS = 500_000


def contamination_report(
    index: PhraseIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Report each indexed row's overlap with word windows of benchmark items (`item_id`, `text`).

    Returns `doc_id`, `n_words`, `n_hit` (words inside any match), `item_ids` (distinct, sorted as
    strings) and `contaminated`. An item with a null id counts towards `n_hit` but is omitted from
    `item_ids`. If the benchmark is empty, no document is marked as contaminated.
    """
    matches = index.search(benchmark, window, slop).groupBy(*_DOCUMENT_KEYS)
    matches = matches.agg(
        _covered_length(sort_array(collect_set(struct("start", "end")))).alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return index.documents.join(matches, _DOCUMENT_KEYS, "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows that match a word window of any benchmark item, leaving the rest unchanged.

    Rows with null or empty text are kept. Each row is checked on its own text, regardless of id.
    """
    folder = create_scratch_folder(docs.sparkSession)
    with scratch_scope():
        index = PhraseIndex.build(docs)
        matched_df = index.documents.join(
            index.search(benchmark, window, slop), _DOCUMENT_KEYS, "left_semi"
        )
        contaminated_df = folder.store(
            matched_df.select(struct("doc_id", "digest").alias("identity"))
        )
    # Without a broadcast, the join would shuffle and sort all texts just to remove a few rows.
    if contaminated_df.count() <= _MAX_BROADCAST_VERDICTS:
        contaminated_df = broadcast(contaminated_df)
    return (
        with_identity(docs)
        .join(contaminated_df, "identity", "left_anti")
        .select("row.*")
    )


def _covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one of the sorted spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        added_length = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["total"] + added_length).alias("total"), max_end.alias("reach")
        )

    zero = lit(0).cast("long")
    return aggregate(
        spans, struct(zero.alias("total"), zero.alias("reach")), merge_span
    )["total"]
