"""Pack documents into training windows without changing their order.

The token stream may be cut between documents at no cost, between sentences for a small penalty, and
inside a long sentence for a larger one. Dynamic programming selects the cuts that minimize padding
plus penalties.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from seriate.llm.batches import (
    binary_array,
    lengths_to_offsets,
    rebatch_by_bytes,
    flatten_bytes,
    find_segment_indices,
    concat_ranges,
)
from seriate.llm.columns import (
    nested_literal,
    count_up_to,
    doc_id,
    doc_text,
    require_positive,
)
from seriate.llm.piece_cache import ID_TYPE
from seriate.llm.tokens import PieceEncoder

_PIECE_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    token_ids binary
"""

# Beyond this many runs, the run size grows instead, which limits the list of run boundaries.
_MAX_RUNS = 1 << 16
_SAMPLES_PER_RUN = 8
_RUN_SHIFT = 32

# Length of the text prefix used for run boundaries among documents that share an id.
_SORT_KEY_CHARS = 64


@dataclass(frozen=True)
class CutPenalties:
    """Penalties for splitting a document, measured in equivalent padding tokens.

    Inside a sentence, there is a candidate cut every `inner_step` tokens.
    """

    between_sentences: int = 32
    inside_sentence: int = 128
    inner_step: int = 64

    def __post_init__(self):
        require_positive(inner_step=self.inner_step)
        if min(self.between_sentences, self.inside_sentence) < 0:
            raise ValueError("a penalty can't be negative")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    penalties: CutPenalties = CutPenalties(),
    run_docs: int = 1024,
    stretch_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack them into windows in `doc_id` order.

    Returns one row per piece of a document: `doc_id`, `start` (token offset in the document),
    `length`, `doc_tokens`, `sequence_id`, `offset` (in the sequence) and `token_ids` (little-endian
    unsigned 32-bit). Sorting by `sequence_id` and `offset` reconstructs the token stream. Sequence
    ids are increasing but not consecutive, and don't depend on how the input is partitioned.

    The text is shuffled once, into runs of about `run_docs` consecutive documents. Skewed ids
    (including null) with more rows than that are split by text prefix. The cuts are optimal within
    each `stretch_bytes` chunk of a run; each chunk ends in one partially filled window.

    A null or empty text produces only `end_id`. Null ids sort first, ties are broken by text, and
    rows are not deduplicated. Other columns are ignored.
    """
    require_positive(window=window, run_docs=run_docs, stretch_bytes=stretch_bytes)
    encoder = PieceEncoder(docs.sparkSession, tokenizer_path, stretch_bytes)
    texts = docs.select(doc_id(), doc_text())

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_id, run_batches in groupby(
            _split_by_run(batches), lambda batch: batch["run"][0].as_py()
        ):
            next_sequence_id = run_id << _RUN_SHIFT
            for chunk in rebatch_by_bytes(run_batches, stretch_bytes):
                token_ids, doc_offsets, sentence_ends = _token_stream(
                    chunk["text"], encoder, end_id
                )
                candidates = _candidate_cuts(
                    doc_offsets, sentence_ends, window, penalties
                )
                cuts = np.array(choose_cuts(candidates, window))
                yield _pieces(
                    chunk["doc_id"], token_ids, doc_offsets, cuts, next_sequence_id
                )
                next_sequence_id += len(cuts) - 1

    return (
        texts.withColumn("run", _run_number(texts, run_docs))
        .repartition("run")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, `doc_ids`, `offsets` and `token_ids`.

    Sequences are padded to `window` unless their length is a power of two, since those can be
    batched with others of the same length.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    token_ids = aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        rpad(token_ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias(
            "token_ids"
        ),
    )


def choose_cuts(candidates: Iterable[tuple[int, int]], window: int) -> list[int]:
    """Return the minimum-cost cuts from 0 to the last of the (position, penalty) candidates.

    Positions must be increasing and at most `window` apart. A window from i to j costs its padding,
    `window - (j - i)`, plus the penalty at j. The best start for j is therefore the reachable i
    that minimizes `cost(i) + i`, a sliding-window minimum tracked with a monotonic queue.
    """
    queue = deque([(0, 0, None)])
    for position, penalty in candidates:
        while queue[0][1] < position - window:
            queue.popleft()
        best = queue[0]
        score = best[0] + window + penalty
        while queue[-1][0] >= score:
            queue.pop()
        queue.append((score, position, best))
    cuts, entry = [], queue[-1]
    while entry:
        _, position, entry = entry
        cuts.append(position)
    return cuts[::-1]


def _run_number(texts: DataFrame, run_docs: int) -> Column:
    """Compute a run number that increases with `doc_id`, and with the text within a skewed id."""
    run_docs = max(run_docs, texts.count() // _MAX_RUNS)
    run_by_id = _count_run_starts(
        texts.select("doc_id").dropna(), col("doc_id"), run_docs
    )
    # Each skewed id fills a run, so there are at most twice `_MAX_RUNS` ids to broadcast.
    skewed_ids = (
        texts.groupBy(col("doc_id").alias("id")).count().where(col("count") > run_docs)
    )
    if skewed_ids.isEmpty():
        return run_by_id
    skewed_docs = texts.join(
        broadcast(skewed_ids), col("id").eqNullSafe(col("doc_id")), "left_semi"
    )
    sort_key = struct("doc_id", substring("text", 1, _SORT_KEY_CHARS).alias("text"))
    return run_by_id + _count_run_starts(skewed_docs, sort_key, run_docs)


def _count_run_starts(df: DataFrame, sort_key: Column, run_docs: int) -> Column:
    """Count the run boundaries, sampled from `df` by hash, at or before each row's `sort_key`."""
    samples_per_run = min(_SAMPLES_PER_RUN, run_docs)
    is_sampled = pmod(xxhash64(*df.columns), run_docs // samples_per_run) == 0
    sampled_keys = df.where(is_sampled).agg(
        sort_array(collect_set(sort_key)).alias("marks")
    )
    boundaries = sampled_keys.toArrow()["marks"][0].as_py()[
        samples_per_run::samples_per_run
    ]
    boundaries_literal = nested_literal(
        boundaries, sampled_keys.schema["marks"].dataType.simpleString()
    )
    return count_up_to(boundaries_literal, sort_key, len(boundaries))


def _split_by_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_offsets = np.flatnonzero(
            np.diff(batch["run"].to_numpy(), prepend=-1, append=-1)
        )
        for start, end in pairwise(run_offsets.tolist()):
            yield batch[start:end]


def _token_stream(
    texts: pa.Array, encoder: PieceEncoder, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flattened token ids, document offsets, and sentence or line ends within documents."""
    id_chunks = [np.empty(0, ID_TYPE)]
    sentence_ends = [np.empty(0, np.int64)]
    doc_lengths = np.zeros(len(texts), np.int64)
    last_row, last_byte = -1, 0
    for row_indices, pieces in encoder.split(texts):
        piece_ids, id_offsets = encoder.ids(pieces)
        data, byte_offsets = flatten_bytes(pieces)
        preceding_bytes = np.append(last_byte, data[byte_offsets[1:-1] - 1])
        is_sentence_start = np.isin(preceding_bytes, list(b".!?"))
        is_sentence_start |= np.isin(data[byte_offsets[:-1]], list(b"\r\n"))
        is_sentence_start &= row_indices == np.append(last_row, row_indices[:-1])
        # Add the row index to account for the `end_id` appended to each preceding document.
        sentence_ends.append(
            (doc_lengths.sum() + id_offsets[:-1] + row_indices)[is_sentence_start]
        )
        id_chunks.append(piece_ids)
        np.add.at(doc_lengths, row_indices, np.diff(id_offsets))
        last_row, last_byte = row_indices[-1], data[-1]
    stream = np.insert(np.concatenate(id_chunks), np.cumsum(doc_lengths), end_id)
    return stream, lengths_to_offsets(doc_lengths + 1), np.concatenate(sentence_ends)


def _candidate_cuts(
    doc_offsets: np.ndarray,
    sentence_ends: np.ndarray,
    window: int,
    penalties: CutPenalties,
) -> Iterable[tuple[int, int]]:
    boundaries = np.sort(np.concatenate([doc_offsets, sentence_ends]))
    step = min(penalties.inner_step, window)
    n_inner_cuts = np.maximum(np.diff(boundaries) - 1, 0) // step
    inner_cuts = np.repeat(boundaries[:-1], n_inner_cuts) + step * concat_ranges(
        1, n_inner_cuts
    )
    cuts_by_type = [doc_offsets[1:], sentence_ends, inner_cuts]
    costs = [0, penalties.between_sentences, penalties.inside_sentence]
    positions, first_indices = np.unique(
        np.concatenate(cuts_by_type), return_index=True
    )
    return zip(
        positions.tolist(),
        np.repeat(costs, list(map(len, cuts_by_type)))[first_indices].tolist(),
    )


def _pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    cuts: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    piece_offsets = np.union1d(doc_offsets, cuts)
    starts = piece_offsets[:-1]
    doc_indices = find_segment_indices(doc_offsets, starts)
    sequence_indices = find_segment_indices(cuts, starts)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "token_ids": binary_array(token_ids, piece_offsets),
        }
    )
