"""Refine word classes by iterative exchange clustering, using each neighbour's current class.

Word ids are assigned by descending frequency, starting after the fixed classes. Bigrams are counted
once into a sparse, distributed table with one row per bucket of words. Each iteration needs only
that table and the current class assignments, which are broadcast as one byte per non-rare word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    get,
    monotonically_increasing_id,
    shiftright,
)

from seriate.llm.batches import (
    binary_array,
    lengths_to_offsets,
    rebatch_by_bytes,
    flatten_bytes,
)
from seriate.llm.columns import nested_literal
from seriate.llm.word_classes import BOUNDARY, FIXED_CLASSES, RARE, best_classes
from seriate.sources.folders import materialize, scratch_scope

# Maps a batch of texts to a flat array of word ids and the offsets of each text in that array.
SequenceExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

# Measured in log likelihood per token, equivalent to a 0.1% change in perplexity.
_CONVERGENCE_TOLERANCE = 1e-3
_BATCH_BYTES = 2 << 20
_MIN_BUCKETS = _BUCKET_WORDS = 1 << 10
_BUCKET_SCHEMA = "bucket long, gaps binary, counts binary"


def assign_word_ids(vocabulary: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return the vocabulary with non-rare words' ids in `word_class`, and the class of each id."""
    is_rare = col("word_class") == RARE
    frequent_df = vocabulary.where(~is_rare).orderBy(desc("n"), "word")
    frequent_df = materialize(
        frequent_df.withColumn("row", monotonically_increasing_id())
    )
    partition_id = shiftright("row", 33).cast("int")
    row_index = col("row") % (1 << 33)
    sizes = dict(frequent_df.groupBy(partition_id).count().collect())
    offsets = FIXED_CLASSES + lengths_to_offsets(
        [sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)]
    )
    word_id = (
        get(nested_literal(offsets.tolist(), "array<long>"), partition_id) + row_index
    ).cast("int")

    assignments = frequent_df.select(
        word_id.alias("number"), col("word_class").cast("short")
    ).toArrow()
    classes = np.full(offsets[-1], RARE, np.uint8)
    classes[BOUNDARY] = BOUNDARY
    classes[assignments["number"].to_numpy()] = assignments["word_class"].to_numpy()
    indexed_df = frequent_df.select("word", "n", word_id.alias("word_class"))
    return indexed_df.union(vocabulary.where(is_rare)), classes


def refine_classes(
    texts: DataFrame,
    extract_word_ids: SequenceExtractor,
    classes: np.ndarray,
    n_classes: int,
) -> np.ndarray:
    """Reassign all words in parallel until the likelihood converges, reverting any decrease."""
    sc = texts.sparkSession.sparkContext
    best_assignment = classes
    best_likelihood = -np.inf
    if len(classes) == FIXED_CLASSES:
        return classes
    with scratch_scope():
        index = _BigramIndex(len(classes), n_classes)
        bigrams_df = materialize(index.count(texts, extract_word_ids))
        while True:
            broadcast_classes = sc.broadcast(classes)
            pair_counts = index.class_pairs(bigrams_df, broadcast_classes)
            likelihood = _log_likelihood(pair_counts)
            if likelihood < best_likelihood + _CONVERGENCE_TOLERANCE:
                broadcast_classes.destroy()
                return classes if likelihood > best_likelihood else best_assignment
            best_assignment, best_likelihood = classes, likelihood
            classes = index.exchange(bigrams_df, broadcast_classes, pair_counts)
            broadcast_classes.destroy()


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice of `values` between `offsets` as varints: 7 bits per byte, lowest first."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    byte_offsets = lengths_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | 0x80
        continuing = np.flatnonzero(values > 0x7F)
        values = values[continuing] >> 7
        positions = positions[continuing] + 1
    data[byte_offsets[1:] - 1] &= 0x7F
    return binary_array(data, byte_offsets[offsets])


def decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_varints` back into its values and offsets."""
    data, byte_offsets = flatten_bytes(encoded)
    ends = np.flatnonzero(data <= 0x7F)
    values = data[ends].astype(np.int64)
    pending = np.flatnonzero(data[ends - 1] > 0x7F)
    positions = ends[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
        continuing = np.flatnonzero(data[positions - 1] > 0x7F)
        pending = pending[continuing]
        positions = positions[continuing] - 1
    return values, np.searchsorted(ends, byte_offsets)


def _log_likelihood(pair_counts: np.ndarray) -> float:
    """Return the class-dependent term of the log likelihood, per token."""
    counts = pair_counts[pair_counts > 0]
    class_totals = pair_counts.sum(axis=1)[pair_counts.any(axis=1)]
    return (
        counts @ np.log(counts) - 2 * class_totals @ np.log(class_totals)
    ) / class_totals.sum()


class _BigramIndex:
    """An index of each bigram under both of its words, keyed by (bucket, word, side, neighbour).

    Words are assigned to buckets round-robin, which spreads out frequent words to limit skew.
    """

    def __init__(self, n_words: int, n_classes: int):
        self.n_words, self.n_classes = n_words, n_classes
        self.n_buckets = max(_MIN_BUCKETS, n_words // _BUCKET_WORDS + 1)
        self.bucket_keys = _BUCKET_WORDS * 2 * n_words

    def count(self, texts: DataFrame, extract_word_ids: SequenceExtractor) -> DataFrame:
        """Count bigrams per `bucket`, as sorted, delta-encoded keys (`gaps`) and their `counts`."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, _BATCH_BYTES, "classes"):
                word_ids, offsets = extract_word_ids(batch)
                word_ids = np.insert(word_ids, offsets[1:], BOUNDARY)
                row, bucket = np.divmod(word_ids, self.n_buckets)
                base = bucket * self.bucket_keys + row * (2 * self.n_words)
                keys = np.append(
                    base + np.roll(word_ids, 1),
                    base + self.n_words + np.roll(word_ids, -1),
                )
                yield self._pack(*np.unique(keys, return_counts=True))

        def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys = counts = np.empty(0, np.int64)
            for batch in rebatch_by_bytes(batches, _BATCH_BYTES, "gaps"):
                keys, counts = map(np.append, (keys, counts), self._unpack(batch))
                order = np.argsort(keys, kind="stable")
                group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
                keys = keys[order[group_starts]]
                counts = np.add.reduceat(counts[order], group_starts)
                # Buffer the last bucket, since it may continue in the next batch.
                n_complete = np.searchsorted(
                    keys, keys[-1] - keys[-1] % self.bucket_keys
                )
                yield self._pack(keys[:n_complete], counts[:n_complete])
                keys = keys[n_complete:]
                counts = counts[n_complete:]
            yield self._pack(keys, counts)

        partial_df = texts.mapInArrow(count_partition, _BUCKET_SCHEMA).repartition(
            "bucket"
        )
        return partial_df.sortWithinPartitions("bucket").mapInArrow(
            merge_counts, _BUCKET_SCHEMA
        )

    def class_pairs(self, bigrams_df: DataFrame, classes: Broadcast) -> np.ndarray:
        """Aggregate the bigram counts into a matrix indexed by the classes of both words."""
        size = self.n_classes

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pair_counts = np.zeros((size, size))
            for word_ids, histograms in self._histograms(batches, classes.value):
                np.add.at(pair_counts, classes.value[word_ids], histograms[:, size:])
            nonzero_cells = np.flatnonzero(pair_counts)
            yield pa.record_batch(
                {"cell": nonzero_cells, "n": pair_counts.ravel()[nonzero_cells]}
            )

        partial_df = bigrams_df.mapInArrow(aggregate_partition, "cell long, n double")
        cells, totals = partial_df.groupBy("cell").agg(F.sum("n")).toArrow().columns
        return np.bincount(cells.to_numpy(), totals.to_numpy(), size**2).reshape(
            size, size
        )

    def exchange(
        self, bigrams_df: DataFrame, classes: Broadcast, pair_counts: np.ndarray
    ) -> np.ndarray:
        """Return new assignments with each word in the class that best fits its neighbours."""

        def reassign_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for word_ids, histograms in self._histograms(batches, classes.value):
                best = best_classes(histograms, pair_counts).astype(np.int16)
                changed = (word_ids >= FIXED_CLASSES) & (
                    best != classes.value[word_ids]
                )
                yield pa.record_batch(
                    {"word": word_ids[changed].astype(np.int32), "to": best[changed]}
                )

        updates = bigrams_df.mapInArrow(reassign_words, "word int, to short").toArrow()
        result = classes.value.copy()
        result[updates["word"].to_numpy()] = updates["to"].to_numpy()
        return result

    def _histograms(
        self, batches: Iterator[pa.RecordBatch], classes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word ids with histograms of the classes that precede and follow each word."""
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES // 8, "gaps"):
            keys, counts = self._unpack(batch)
            # Every word has neighbours on both sides, so its two adjacency lists are consecutive.
            list_ids = keys // self.n_words
            is_start = np.diff(list_ids, prepend=-1) > 0
            cells = (np.cumsum(is_start) - 1) * self.n_classes + classes[
                keys - list_ids * self.n_words
            ]
            bucket, row = np.divmod(list_ids[is_start][::2] // 2, _BUCKET_WORDS)
            histograms = np.bincount(cells, counts, len(row) * 2 * self.n_classes)
            yield row * self.n_buckets + bucket, histograms.reshape(len(row), -1)

    def _pack(self, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        buckets = keys // self.bucket_keys
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        deltas = np.diff(keys, prepend=0)
        offsets = np.append(starts, len(keys))
        deltas[starts] = keys[starts] % self.bucket_keys
        columns = [
            buckets[starts],
            encode_varints(deltas, offsets),
            encode_varints(counts, offsets),
        ]
        return pa.record_batch(columns, names=["bucket", "gaps", "counts"])

    def _unpack(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        deltas, offsets = decode_varints(batch["gaps"])
        prefix_sums = lengths_to_offsets(deltas)
        bases = (
            batch["bucket"].to_numpy() * self.bucket_keys - prefix_sums[offsets[:-1]]
        )
        return (
            prefix_sums[1:] + np.repeat(bases, np.diff(offsets)),
            decode_varints(batch["counts"])[0],
        )
