"""Remove repeated passages by content-defined chunking.

Chunk boundaries are placed at the local minima of a rolling gear hash over each text
(Bjørner, Blass and Gurevich, 2010). Boundaries depend only on nearby bytes, so copies of a passage
are chunked the same way regardless of what precedes them. Chunks are deduplicated by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    min_by,
    pmod,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from seriate.llm.batches import rebatch_by_bytes, flatten_bytes, find_segment_indices
from seriate.llm.columns import doc_id, require_positive, text_digest

GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)

# A byte no longer affects the 32-bit hash after this many shifts.
_HASH_BYTES = 32
_NO_CUT = np.uint32(0xFFFFFFFF)
_BATCH_BYTES = 1 << 19


def remove_repeated_passages(
    docs: DataFrame, radius: int = 20, min_span_bytes: int = 80
) -> DataFrame:
    """Remove passages that already appear in an earlier document or earlier in the same one.

    The first occurrence of each chunk, by `doc_id` and position, is kept. A run of duplicate chunks
    is removed only if it is at least `min_span_bytes` long, which preserves common phrases. Chunks
    average `2 * radius` bytes, and about one chunk remains at each end of a repeated passage.

    Returns one row per input row with `doc_id`, the remaining `text`, `removed_bytes`,
    `removed_spans` (`start` and `end` as UTF-8 byte offsets into the original) and `shared_bytes`,
    which also counts the retained first occurrences. Null texts stay null. Null ids sort last, and
    ties on id are broken by text hash. Identical rows are treated as one document and get the same
    result. Other columns are ignored.
    """
    require_positive(radius=radius, min_span_bytes=min_span_bytes)
    texts = docs.select(doc_id(), col("text").cast("string"), _dedup_priority())
    chunks = _extract_chunks(texts.select("precedence", "text"), radius)
    # Partial aggregation limits skew: a chunk shared by all documents shuffles one row per task.
    first_occurrences = chunks.groupBy("digest_high", "digest_low").agg(
        F.min("precedence").alias("precedence"),
        min_by("span", "precedence").alias("span"),
        count("*").alias("n_texts"),
    )
    retained_spans = first_occurrences.repartition("precedence").groupBy("precedence")
    retained_spans = retained_spans.agg(
        sort_array(collect_list("span")).alias("owned"),
        collect_list(when(col("n_texts") > 1, col("span"))).alias("lent"),
    )
    raw = col("raw")
    size = length("raw").cast("long")

    def find_long_gaps(packed_spans: Column) -> Column:
        spans = transform(
            coalesce(packed_spans, array()),
            lambda span: _span(shiftright(span, 32), span.bitwiseAND(0xFFFFFFFF)),
        )
        return F.filter(
            _complement_spans(spans, size),
            lambda span: _span_length(span) >= min_span_bytes,
        )

    retained_segments = transform(
        _complement_spans(col("removed_spans"), size),
        lambda span: substring(raw, span["start"] + 1, _span_length(span)).cast(
            "string"
        ),
    )
    return (
        texts.select("doc_id", "precedence", col("text").cast("binary").alias("raw"))
        .join(retained_spans, "precedence", "left")
        .withColumn("removed_spans", find_long_gaps(col("owned")))
        .select(
            "doc_id",
            when(raw.isNotNull(), array_join(retained_segments, "")).alias("text"),
            _total_span_length(col("removed_spans")).alias("removed_bytes"),
            "removed_spans",
            _total_span_length(find_long_gaps(array_except("owned", "lent"))).alias(
                "shared_bytes"
            ),
        )
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `h = (h << 1) + GEAR_TABLE[byte]` at every byte, in five window-doubling passes."""
    hashes = GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return chunk starts for the UTF-8 texts delimited by `offsets`, followed by the end offset.

    Chunks start at word boundaries, or at any character within long runs without whitespace.

    Text that repeats within `radius` bytes has no unique minimum hash. A tie with the minimum on
    either side therefore also counts as a boundary, so the whole run splits into equal chunks.
    """
    # Pad with spaces so that adjacent texts don't affect each other's boundaries.
    padding = max(_HASH_BYTES, radius)
    padded = np.insert(data, np.repeat(offsets, padding), 0x20)
    non_space = padded > 0x20
    is_candidate = non_space & (padded & 0xC0 != 0x80)
    is_candidate[1:] &= (~non_space | _rolling_min(non_space, _HASH_BYTES))[:-1]

    hashes = np.where(is_candidate, np.roll(gear_hashes(padded), 1), _NO_CUT)
    minima = _rolling_min(hashes, radius)
    candidates = np.flatnonzero(is_candidate)
    current = hashes[candidates]
    left_min = minima[candidates - 1]
    right_min = minima[candidates + radius]
    cut_points = candidates[
        (current < np.minimum(left_min, right_min))
        | (current == left_min)
        | (current == right_min)
    ]
    n_pads_before = 1 + find_segment_indices(
        offsets + padding * np.arange(len(offsets)), cut_points
    )
    boundaries = np.sort(
        np.concatenate([offsets, cut_points - padding * n_pads_before])
    )
    return boundaries[np.diff(boundaries, prepend=-1) > 0]


def _rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum over a trailing window of `window_size` values at each position."""
    minima, covered = values.copy(), 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima[step:] = np.minimum(minima[step:], minima[:-step])
        covered += step
    return minima


def _dedup_priority() -> Column:
    """Pack the id and a text hash into one numeric sort key that a hash aggregate can compare."""
    rank = coalesce(
        doc_id().cast("decimal(20, 0)"), lit(str(1 << 63)).cast("decimal(20, 0)")
    )
    return (rank * (1 << 30) + pmod(text_digest(), 1 << 30)).alias("precedence")


def _extract_chunks(texts: DataFrame, radius: int) -> DataFrame:
    """Return each text's distinct chunks as a 128-bit digest and first `span` (`start << 32 | end`)."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            boundaries = find_chunk_boundaries(data, offsets, radius)
            raw, positions = data.tobytes(), boundaries.tolist()
            digests = [
                xxhash.xxh3_128_digest(raw[a:b])
                for a, b in zip(positions, positions[1:])
            ]
            digest_halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            row_idx = find_segment_indices(offsets, boundaries[:-1])
            _, first_idx = np.unique(
                np.column_stack([row_idx, digest_halves]).view("V24"), return_index=True
            )
            start, end = (
                boundaries[first_idx + side] - offsets[row_idx[first_idx]]
                for side in (0, 1)
            )
            yield pa.record_batch(
                {
                    "precedence": batch["precedence"].take(row_idx[first_idx]),
                    "digest_high": digest_halves[first_idx, 0],
                    "digest_low": digest_halves[first_idx, 1],
                    "span": start << 32 | end,
                }
            )

    precedence_type = texts.schema["precedence"].dataType.simpleString()
    return texts.mapInArrow(
        chunk_batches,
        f"precedence {precedence_type}, digest_high long, digest_low long, span long",
    )


def _complement_spans(spans: Column, size: Column) -> Column:
    """Return the byte ranges in `[0, size)`, possibly empty, not covered by the sorted `spans`."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    return zip_with(starts, array_append(spans["start"], size), _span)


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _span_length(span: Column) -> Column:
    return span["end"] - span["start"]


def _total_span_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda total, span: total + _span_length(span)
    )
