"""A positional inverted index of a corpus, stored as Parquet, for phrase and proximity search.

The index is partitioned by document into segments of a few megabytes. One row holds all terms of a
segment with their posting lists. A search therefore scans each segment without a shuffle and
decodes only the lists for the query terms. Posting lists don't grow with the size of the corpus.

Words are runs of digits, letters (A-Z lowercased) and non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from seriate.llm.batches import (
    binary_array,
    lengths_to_offsets,
    rebatch_by_bytes,
    flatten_bytes,
    build_inverted_index,
    find_segment_indices,
    concat_ranges,
    split_words,
)
from seriate.llm.columns import doc_id, doc_text, require_positive, text_digest
from seriate.llm.postings import Segment, encode_postings
from seriate.sources.folders import (
    Folder,
    materialize,
    create_scratch_folder,
    scratch_scope,
)

_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())

# A row describes either a segment or one of its documents; unused columns are null. A segment's
# terms and posting lists are each concatenated into one binary, with 32-bit lengths in `*_sizes`.
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "vocabulary": pa.large_binary(),
        "vocabulary_sizes": pa.large_binary(),
        "positions": pa.large_binary(),
        "positions_sizes": pa.large_binary(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_words": pa.list_(pa.int64()),
        "doc_no": pa.int64(),
        "doc_id": pa.int64(),
        "digest": pa.int64(),
        "n_words": pa.int64(),
    }
)
_MATCH_SCHEMA = (
    "segment long, doc_no long, doc_id long, item_id string, start long, end long"
)

# A row holds the windows of a block of items. Its numeric arrays are serialized as raw bytes.
_NUMERIC_FIELDS = ("phrases", "lengths", "item")
_BLOCK_SCHEMA = pa.schema(
    {"terms": pa.list_(pa.binary()), "item_ids": pa.list_(pa.string())}
    | dict.fromkeys(_NUMERIC_FIELDS, pa.binary())
)


class PhraseIndex:
    """A stored index. `documents` has one row per input row, keyed by `segment` and `doc_no`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        index_df = Folder(spark, path).read(from_arrow_schema(_INDEX_SCHEMA))
        is_document = col("doc_no").isNotNull()
        doc_columns = ("doc_no", "doc_id", "digest", "n_words")
        self.documents = index_df.where(is_document).select("segment", *doc_columns)
        self.segments = index_df.where(~is_document).drop(*doc_columns)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, segment_bytes: int = 8 << 20
    ) -> PhraseIndex:
        """Index all words without a shuffle, writing the index to `path` or a scratch folder.

        A null text has no words. Rows with null or duplicate ids are indexed like any others, and
        other columns are ignored.
        """
        require_positive(segment_bytes=segment_bytes)

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment = TaskContext.get().partitionId() << 32
            for segment, batch in enumerate(
                rebatch_by_bytes(batches, segment_bytes), first_segment
            ):
                words = split_words(batch["text"], _SEPARATORS)
                terms, positions, offsets = build_inverted_index(words.values)
                n_words = np.diff(words.bounds)
                yield _build_index_batch(
                    segment,
                    **_pack_binary_column("vocabulary", terms),
                    **_pack_binary_column(
                        "positions", encode_postings(positions, offsets)
                    ),
                    doc_ids=pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                    doc_words=[n_words],
                )
                yield _build_index_batch(
                    segment,
                    doc_no=np.arange(len(batch)),
                    doc_id=batch["doc_id"],
                    digest=batch["digest"],
                    n_words=n_words,
                )

        spark = docs.sparkSession
        folder = Folder(spark, path) if path else create_scratch_folder(spark)
        texts = docs.select(doc_id(), doc_text(), text_digest())
        folder.write(
            texts.mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA))
        )
        return cls(spark, folder.path)

    def search(
        self,
        items: DataFrame,
        window: int = 10,
        slop: int = 0,
        block_bytes: int = 2 << 20,
    ) -> DataFrame:
        """Find document spans that match `window` consecutive words of an item (`item_id`, `text`).

        A shorter item forms a single window, and an item without words has none. Up to `slop` other
        words may appear between a window's words. Returns `segment`, `doc_no`, `doc_id`, `item_id`
        (as a string) and the word positions `start` and `end` (exclusive). Overlapping matches of
        the same item are merged.

        Executors split the items into windows in blocks of `block_bytes`. The index is read once,
        and its segments are cross-joined with the blocks.
        """
        require_positive(window=window, block_bytes=block_bytes)
        if slop < 0:
            raise ValueError(f"slop can't be negative, as {slop} is")

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pair in batch.to_struct_array():
                    windows = _read_block(pair)
                    postings, documents = _read_segment(pair, windows["terms"])
                    if len(postings):
                        yield from _search_segment(
                            postings, documents, windows, slop
                        ).to_batches()

        output_folder = create_scratch_folder(self.spark)
        with scratch_scope():
            blocks = materialize(_build_window_blocks(items, window, block_bytes))
            pairs = self.segments.crossJoin(blocks.hint("shuffle_replicate_nl"))
            return output_folder.store(
                pairs.mapInArrow(search_partition, _MATCH_SCHEMA)
            )


def _build_index_batch(
    segment: int, **columns: pa.Array | np.ndarray | list
) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    defaults = {field.name: pa.nulls(n_rows, field.type) for field in _INDEX_SCHEMA}
    return pa.record_batch(
        defaults | columns | {"segment": np.full(n_rows, segment)}, _INDEX_SCHEMA
    )


def _pack_binary_column(name: str, values: pa.Array) -> dict[str, list[bytes]]:
    data, offsets = flatten_bytes(values)
    return {
        name: [data.tobytes()],
        f"{name}_sizes": [np.diff(offsets).astype("<u4").tobytes()],
    }


def _unpack_binary_column(row: pa.StructScalar, name: str) -> pa.Array:
    sizes = np.frombuffer(row[f"{name}_sizes"].as_py(), "<u4")
    return binary_array(
        np.frombuffer(row[name].as_py(), np.uint8), lengths_to_offsets(sizes)
    )


def _read_segment(
    row: pa.StructScalar, query_terms: pa.Array
) -> tuple[pa.Table, pa.Table]:
    """Return a segment's postings for `query_terms`, and its documents in order."""
    if not row["vocabulary"].is_valid:
        raise ValueError("this index was stored with one row per term; build it again")
    terms = _unpack_binary_column(row, "vocabulary")
    postings = pa.table(
        {"term": terms, "positions": _unpack_binary_column(row, "positions")}
    )
    n_docs = len(row["doc_ids"])
    documents = {
        "segment": np.full(n_docs, row["segment"].as_py()),
        "doc_no": np.arange(n_docs),
        "doc_id": row["doc_ids"].values,
        "n_words": row["doc_words"].values,
    }
    return postings.filter(pc.is_in(terms, query_terms)), pa.table(documents)


def _build_window_blocks(
    items: DataFrame, window_size: int, block_bytes: int
) -> DataFrame:
    """Build the sliding windows of all items, returning one row per block."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, block_bytes):
            windows = _build_windows(block, window_size)
            if len(windows["item"]):
                row = {
                    name: windows[name].astype(np.int32).tobytes()
                    for name in _NUMERIC_FIELDS
                }
                row |= {
                    name: windows[name].to_pylist() for name in ("terms", "item_ids")
                }
                yield pa.RecordBatch.from_pylist([row], _BLOCK_SCHEMA)

    # Each block costs a pass over the index, so use only as many partitions as the data size needs.
    queries = items.select(col("item_id").cast("string"), doc_text())
    observation = Observation()
    materialized = materialize(
        queries.observe(observation, F.sum(octet_length("text")), count("*"))
    )
    n_bytes, n_items = observation.get.values()
    n_partitions = 1 + min((n_bytes or 0) // block_bytes, n_items)
    return materialized.repartition(n_partitions).mapInArrow(
        build_blocks, from_arrow_schema(_BLOCK_SCHEMA)
    )


def _read_block(row: pa.StructScalar) -> dict:
    phrases, lengths, item_indices = (
        np.frombuffer(row[name].as_py(), np.int32) for name in _NUMERIC_FIELDS
    )
    return {
        "terms": row["terms"].values.cast(pa.large_binary()),
        "phrases": phrases.reshape(len(item_indices), -1),
        "lengths": lengths.astype(np.int64),
        "item": item_indices.astype(np.int64),
        "item_ids": row["item_ids"].values,
    }


def _build_windows(items: pa.RecordBatch, window_size: int) -> dict:
    """Encode each window as a row of term ids, padding short windows with their last term."""
    words = split_words(items["text"], _SEPARATORS)
    encoded = words.values.dictionary_encode()
    n_words = np.diff(words.bounds)
    n_windows = np.maximum(n_words - window_size + 1, n_words > 0)
    item_indices = np.repeat(np.arange(len(items)), n_windows)
    lengths = np.minimum(n_words, window_size)[item_indices]
    offsets = np.minimum(np.arange(lengths.max(initial=1)), lengths[:, None] - 1)
    positions = concat_ranges(words.bounds[:-1], n_windows)[:, None] + offsets
    return {
        "terms": encoded.dictionary.cast(pa.binary()),
        "phrases": encoded.indices.to_numpy()[positions],
        "lengths": lengths,
        "item": item_indices,
        "item_ids": items["item_id"],
    }


def _search_segment(
    postings: pa.Table, documents: pa.Table, windows: dict, slop: int
) -> pa.Table:
    doc_offsets = lengths_to_offsets(documents["n_words"].to_numpy())
    segment = Segment(postings["positions"].combine_chunks(), doc_offsets)
    term_ids = pc.index_in(
        windows["terms"], postings["term"].combine_chunks()
    ).fill_null(-1)
    phrases = term_ids.to_numpy()[windows["phrases"]]
    has_all_terms = phrases.min(axis=1) >= 0
    item_bits = windows["item"][has_all_terms] << 32

    # Pack the item index into the high bits so that spans of different items never overlap.
    starts = ends = np.empty(0, np.int64)
    for phrase_indices, start, end in segment.find(
        phrases[has_all_terms], windows["lengths"][has_all_terms], slop
    ):
        starts, ends = _merge_overlaps(
            np.append(starts, item_bits[phrase_indices] | start),
            np.append(ends, item_bits[phrase_indices] | end),
        )
    doc_indices = find_segment_indices(doc_offsets, starts & 0xFFFFFFFF)
    matches = {
        name: documents[name].take(doc_indices)
        for name in ("segment", "doc_no", "doc_id")
    }
    matches["item_id"] = windows["item_ids"].take(starts >> 32)
    matches["start"] = (starts & 0xFFFFFFFF) - doc_offsets[doc_indices]
    matches["end"] = (ends & 0xFFFFFFFF) - doc_offsets[doc_indices]
    return pa.table(matches)


def _merge_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = np.sort(starts), np.sort(ends)
    overlaps = np.flatnonzero(starts[1:] < ends[:-1])
    return np.delete(starts, overlaps + 1), np.delete(ends, overlaps)
