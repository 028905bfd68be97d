"""Build word classes for a class-based language model using exchange clustering.

The objective is the likelihood of the class bigram model of Brown et al. (1992). The most frequent
words are moved between classes, one at a time, until no move improves it (Martin, Liermann and
Ney, 1998). This needs only a fixed-size matrix of their bigram counts over the whole corpus. All
other words are then reassigned in parallel, from the rare class to the class that best fits their
context. `class_refinement` uses these classes as its starting point.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

from seriate.llm.batches import (
    TokenizedTexts,
    binary_array,
    rebatch_by_bytes,
    flatten_bytes,
    build_inverted_index,
    split_words,
)
from seriate.sources.folders import materialize

# Two classes are reserved: text boundaries (start and end), and words too rare to cluster.
BOUNDARY, RARE, FIXED_CLASSES = 0, 1, 2

BATCH_BYTES = 8 << 20
VOCABULARY_SCHEMA = "word binary, n long, word_class int"


def cluster_words(
    texts: DataFrame, n_classes: int, n_core_words: int, min_count: int, sweeps: int
) -> DataFrame:
    """Return each distinct `word` with its count `n` and its `word_class` in [0, n_classes)."""
    core_vocab = _most_frequent_words(texts, n_core_words, min_count)
    lexicon = core_vocab["word"].combine_chunks()
    size = FIXED_CLASSES + len(core_vocab)

    def encode_core_bigrams(batch: pa.RecordBatch) -> np.ndarray:
        words = split_words(batch["text"])
        return ngram_cells(
            _lexicon_indices(words, lexicon), words.bounds, size, order=2
        )

    bigrams = count_cell_frequencies(texts, encode_core_bigrams, size**2).reshape(
        size, size
    )
    classes = exchange(bigrams, n_classes, sweeps)
    core_vocab = core_vocab.append_column(
        "word_class", pa.array(classes[FIXED_CLASSES:], pa.int32())
    )
    neighbours = _neighbour_classes(texts, lexicon, classes)
    pair_counts = class_bigrams(bigrams, classes, n_classes)
    tail_vocab = _exchange_in_parallel(neighbours, pair_counts, min_count)
    return materialize(
        tail_vocab.union(
            texts.sparkSession.createDataFrame(core_vocab, VOCABULARY_SCHEMA)
        )
    )


def exchange(bigrams: np.ndarray, n_classes: int, sweeps: int) -> np.ndarray:
    """Assign a class to each row of the square `bigrams` matrix; the fixed classes come first."""
    classes = np.arange(len(bigrams))
    classes[FIXED_CLASSES:] = FIXED_CLASSES + classes[:-FIXED_CLASSES] % (
        n_classes - FIXED_CLASSES
    )
    pair_counts = class_bigrams(bigrams, classes, n_classes)
    for _ in range(sweeps):
        prev_classes = classes.copy()
        for word in range(FIXED_CLASSES, len(bigrams)):
            old_class = classes[word]
            n_repeats = bigrams[word, word]
            right_counts = np.bincount(classes, bigrams[word], n_classes)
            left_counts = np.bincount(classes, bigrams[:, word], n_classes)
            right_counts[old_class] -= n_repeats
            left_counts[old_class] -= n_repeats
            _add_word(pair_counts, old_class, -left_counts, -right_counts, -n_repeats)
            gains = _log_likelihood_gains(
                pair_counts, left_counts, right_counts, n_repeats
            )
            best_class = FIXED_CLASSES + gains[FIXED_CLASSES:].argmax()
            classes[word] = (
                best_class if gains[best_class] > gains[old_class] + 1e-6 else old_class
            )
            _add_word(pair_counts, classes[word], left_counts, right_counts, n_repeats)
        if np.array_equal(classes, prev_classes):
            break
    return classes


def class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def best_classes(histograms: np.ndarray, pair_counts: np.ndarray) -> np.ndarray:
    """Return each word's best class, to first order, given its left and right class counts."""
    n_classes = len(pair_counts)
    class_totals = pair_counts.sum(axis=1)
    probabilities = (np.vstack([pair_counts, pair_counts.T]) + 0.5) / (
        class_totals + 0.5 * n_classes
    )
    # Integer-valued weights sum exactly, so the result doesn't depend on how rows were batched.
    weights = np.round(1024 * np.log(probabilities))
    is_candidate = (class_totals > 0) & (np.arange(n_classes) >= FIXED_CLASSES)
    if not is_candidate.any():
        return np.full(len(histograms), RARE)
    return np.where(is_candidate, histograms @ weights, -np.inf).argmax(axis=1)


def ngram_cells(
    symbols: np.ndarray, offsets: np.ndarray, base: int, order: int
) -> np.ndarray:
    """Encode the n-gram ending at each symbol and at each end of text as an integer in `base`."""
    stream = np.insert(symbols.astype(np.int64), offsets[1:], BOUNDARY)
    starts = offsets[:-1] + np.arange(len(offsets) - 1)
    cells = stream.copy()
    for lag in range(1, order):
        stream = np.roll(stream, 1)
        stream[starts] = BOUNDARY
        cells += stream * base**lag
    return cells


def count_cell_frequencies(
    df: DataFrame,
    get_cells: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    column: str = "text",
) -> np.ndarray:
    """Count how often `get_cells` returns each cell index in [0, size) across all rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in rebatch_by_bytes(batches, BATCH_BYTES, column):
            np.add.at(counts, get_cells(batch), 1)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_cells.astype(np.int32), "n": counts[nonzero_cells]}
        )

    partial_counts = df.mapInArrow(count_partition, "cell int, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["cell"].to_numpy(), totals["n"].to_numpy(), size).astype(
        np.float64
    )


def _most_frequent_words(texts: DataFrame, limit: int, min_count: int) -> pa.Table:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            counts = pc.value_counts(split_words(batch["text"]).values)
            yield pa.record_batch(counts.flatten(), names=["word", "n"])

    counts = texts.mapInArrow(count_words, "word binary, n long").groupBy("word")
    counts = counts.agg(F.sum("n").alias("n")).where(col("n") >= min_count)
    return counts.orderBy(desc("n"), "word").limit(limit).toArrow()


def _lexicon_indices(words: TokenizedTexts, lexicon: pa.Array) -> np.ndarray:
    """Return each word's row index in the bigram matrix, or `RARE` if it isn't in the lexicon."""
    indices = pc.index_in(words.values, lexicon).fill_null(RARE - FIXED_CLASSES)
    return indices.to_numpy() + FIXED_CLASSES


def _add_word(
    pair_counts: np.ndarray,
    target_class: int,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    n_repeats: float,
) -> None:
    pair_counts[:, target_class] += left_counts
    pair_counts[target_class] += right_counts
    pair_counts[target_class, target_class] += n_repeats


def _log_likelihood_gains(
    pair_counts: np.ndarray,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    n_repeats: float,
) -> np.ndarray:
    """Return the log-likelihood change from adding a word with these context counts to each class."""

    def xlogx_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
        updated = counts + increment
        return updated * np.log(np.maximum(updated, 1)) - counts * np.log(
            np.maximum(counts, 1)
        )

    off_diagonal_delta = xlogx_delta(pair_counts, right_counts) + xlogx_delta(
        pair_counts.T, left_counts
    )
    np.fill_diagonal(off_diagonal_delta, 0)
    diagonal_delta = xlogx_delta(
        pair_counts.diagonal(), left_counts + right_counts + n_repeats
    )
    marginal_delta = xlogx_delta(
        pair_counts.sum(axis=1) + left_counts, right_counts.sum() + n_repeats
    )
    return off_diagonal_delta.sum(axis=1) + diagonal_delta - 2 * marginal_delta


def _neighbour_classes(
    texts: DataFrame, lexicon: pa.Array, classes: np.ndarray
) -> DataFrame:
    """Collect the classes `before` and `after` each out-of-lexicon word per batch, one byte each."""

    def collect_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            words = split_words(batch["text"])
            word_classes = classes.astype(np.uint8)[_lexicon_indices(words, lexicon)]
            # left[i] and right[i] are the classes on either side of the gap before word i.
            left = np.insert(word_classes, 0, BOUNDARY)
            right = np.insert(word_classes, len(word_classes), BOUNDARY)
            left[words.bounds] = right[words.bounds] = BOUNDARY
            rare_indices = np.flatnonzero(word_classes == RARE)
            distinct_words, positions, offsets = build_inverted_index(
                words.values.take(rare_indices)
            )
            yield pa.record_batch(
                {
                    "word": distinct_words,
                    "before": binary_array(left[rare_indices[positions]], offsets),
                    "after": binary_array(right[rare_indices[positions] + 1], offsets),
                }
            )

    return texts.mapInArrow(
        collect_neighbours, "word binary, before binary, after binary"
    )


def _exchange_in_parallel(
    neighbours: DataFrame, pair_counts: np.ndarray, min_count: int
) -> DataFrame:
    """Count each word and assign it a class.

    The gain is a first-order approximation, since the word is rarer than any class. Rows are
    streamed in sorted order, so a task holds one histogram per word.
    """
    n_classes = len(pair_counts)

    def classify_words(words: pa.Array, histograms: np.ndarray) -> pa.RecordBatch:
        counts = histograms[:, :n_classes].sum(axis=1)
        classes = np.full(len(counts), RARE, np.int32)
        meets_min_count = counts >= min_count
        classes[meets_min_count] = best_classes(
            histograms[meets_min_count], pair_counts
        )
        return pa.record_batch({"word": words, "n": counts, "word_class": classes})

    def classify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_word = last_histogram = None
        for batch in rebatch_by_bytes(batches, BATCH_BYTES // 4, "before"):
            words, histograms = _histograms(batch, n_classes)
            if last_word is not None and last_word[0] == words[0]:
                histograms[:1] += last_histogram
            elif last_word is not None:
                yield classify_words(last_word, last_histogram)
            yield classify_words(words[:-1], histograms[:-1])
            last_word = words[-1:]
            last_histogram = histograms[-1:]
        if last_word is not None:
            yield classify_words(last_word, last_histogram)

    by_word = neighbours.repartition("word").sortWithinPartitions(
        xxhash64("word"), "word"
    )
    return by_word.mapInArrow(classify_partition, VOCABULARY_SCHEMA)


def _histograms(batch: pa.RecordBatch, n_classes: int) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words in input order, with the counts of their left and right classes."""
    dict_encoded = batch["word"].dictionary_encode()
    (left, offsets), (right, _) = flatten_bytes(batch["before"]), flatten_bytes(
        batch["after"]
    )
    width = 2 * n_classes
    n_words = len(dict_encoded.dictionary)
    row_starts = width * np.repeat(
        dict_encoded.indices.to_numpy().astype(np.int64), np.diff(offsets)
    )
    counts = np.bincount(
        np.append(row_starts + left, row_starts + n_classes + right),
        None,
        width * n_words,
    )
    return dict_encoded.dictionary, counts.reshape(n_words, width)
