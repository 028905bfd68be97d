"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are deduplicated before the search. Two fingerprints within d bits agree on at least
one of d + 1 blocks of bits, so each is assigned to d + 1 buckets, and each bucket is searched with
a Gray-order index. Each task emits a spanning forest of its matches rather than every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    struct,
    transform,
    xxhash64,
)

from seriate.llm.batches import (
    rebatch_by_bytes,
    flatten_bytes,
    concat_ranges,
    split_words,
)
from seriate.llm.columns import (
    doc_id,
    doc_text,
    with_identity,
    require_positive,
    text_digest,
)
from seriate.llm.components import connected_components, union_components
from seriate.llm.gray_index import GrayIndex
from seriate.sources.folders import materialize

_SEED = 42
_BATCH_BYTES = 1 << 20
_SALTS = 1024
_BUCKET_KEYS = ["mask", "pattern"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 50_000,
) -> DataFrame:
    """Return each row's `doc_id`, its 64-bit `fingerprint` and the `component_id` of its group.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component is
    identified by its smallest `doc_id`. Buckets above `bucket_size` are split without losing links.

    Words are split on ASCII whitespace with A-Z lowercased. A text with fewer than `shingle_words`
    words is one shingle. Null and blank texts have fingerprint zero and are linked normally.
    `component_id` is null only if every id in the group is null. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    canonical_docs = materialize(
        _find_canonical_documents(fingerprints, max_distance, bucket_size)
    )
    # Salt the join key so that heavily duplicated texts are spread across tasks.
    salted = fingerprints.withColumn("salt", pmod(xxhash64("doc_id"), _SALTS))
    group_lookup = (
        salted.select("fingerprint", "salt")
        .distinct()
        .join(canonical_docs, "fingerprint")
    )
    return salted.join(group_lookup, ["fingerprint", "salt"]).select(
        "doc_id", "fingerprint", col("identity.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 50_000,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the `near_duplicate_groups`.

    Ties between different texts are broken by text hash. Only one copy of a duplicate row is kept.
    """
    canonical_docs = _find_canonical_documents(
        _compute_fingerprints(docs, shingle_words), max_distance, bucket_size
    )
    dedup_window = Window.partitionBy("identity").orderBy(
        xxhash64(col("row").cast("string"))
    )
    return (
        with_identity(docs)
        .withColumn("repeat", row_number().over(dedup_window))
        .where("repeat = 1")
        .join(canonical_docs.select("identity").distinct(), "identity")
        .select("row.*")
    )


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    words = split_words(texts)
    word_bytes, word_bounds = flatten_bytes(words.values)
    joined = np.insert(word_bytes, word_bounds[1:], 0x20).tobytes()
    word_starts = word_bounds + np.arange(len(word_bounds))

    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_starts = concat_ranges(words.bounds[:-1], n_shingles)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(n_words, shingle_words), n_shingles
    )
    spans = zip(
        word_starts[shingle_starts].tolist(), (word_starts[shingle_ends] - 1).tolist()
    )
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(
        b"".join([digest(joined[a:b], _SEED) for a, b in spans]), np.uint8
    )

    # Counting byte values per text takes eight passes, whereas counting bits would take 64.
    bin_offsets = 256 * np.repeat(np.arange(len(texts)), n_shingles)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.int64)
    bit_counts = [
        np.bincount(bin_offsets + hashes[byte::8], minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in range(8)
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority).view(">i8").astype(np.int64)


def link_fingerprints(
    distinct_df: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges from each linked fingerprint (`node`) to a smaller one (`root`).

    The edges form the same connected components as all pairs within `max_distance` would.
    """
    require_positive(bucket_size=bucket_size)
    if not 0 <= max_distance < 64:
        raise ValueError(f"max_distance must be between 0 and 63, not {max_distance}")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fingerprints, buckets in _rebatch_by_bucket(batches):
            nodes, node_indices = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in GrayIndex(fingerprints, buckets).close_pairs(
                max_distance
            ):
                union_components(roots, node_indices[left], node_indices[right])
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
            )

    return (
        _bounded_buckets(distinct_df, max_distance + 1, bucket_size)
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
        .mapInArrow(find_edges, "node long, root long")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    require_positive(shingle_words=shingle_words)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            fingerprints = pa.array(compute_simhashes(batch["text"], shingle_words))
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    texts = docs.select(doc_id(), text_digest(), doc_text())
    return materialize(
        texts.mapInArrow(hash_batches, "doc_id long, digest long, fingerprint long")
    )


def _find_canonical_documents(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Map each distinct `fingerprint` to the `identity` of its group's canonical document."""
    rank = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
    )
    roots = connected_components(
        link_fingerprints(distinct_df, max_distance, bucket_size)
    )
    members = distinct_df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    canonical_docs = members.groupBy("root").agg(
        F.min("rank").dropFields("unnamed").alias("identity")
    )
    return members.join(materialize(canonical_docs), "root").select(
        "fingerprint", "identity"
    )


def _bounded_buckets(
    distinct_df: DataFrame, n_blocks: int, bucket_size: int
) -> DataFrame:
    """Assign each `fingerprint` to buckets keyed by a `mask` and the masked bits (`pattern`).

    Oversized buckets are split again on blocks of the bits that vary among their members.
    """
    bits = np.int64(1) << np.arange(64)
    masks = [
        int(np.bitwise_or.reduce(bits[block::n_blocks])) for block in range(n_blocks)
    ]
    pending = distinct_df.select(
        "fingerprint", lit(masks).cast("array<long>").alias("masks")
    )
    completed = []
    while True:
        bucketed = pending.select("fingerprint", explode("masks").alias("mask"))
        bucketed = bucketed.withColumn(
            "pattern", col("fingerprint").bitwiseAND(col("mask"))
        )
        varying_mask = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        oversized = materialize(
            bucketed.groupBy(*_BUCKET_KEYS)
            .agg(count("*").alias("size"), varying_mask.alias("varying"))
            .where((col("size") > bucket_size) & (bit_count("varying") >= n_blocks))
            .select(
                *_BUCKET_KEYS, _refine_masks(col("varying"), n_blocks).alias("masks")
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, bucketed)
        completed.append(bucketed.join(oversized, _BUCKET_KEYS, "left_anti"))
        pending = materialize(
            bucketed.join(oversized, _BUCKET_KEYS).drop(*_BUCKET_KEYS).distinct()
        )


def _refine_masks(varying_mask: Column, n_blocks: int) -> Column:
    """Build `n_blocks` masks, each covering the constant bits and one block of the varying bits."""
    bits = array(*(shiftleft(lit(1).cast("long"), bit) for bit in range(64)))
    varying_bits = F.filter(bits, lambda bit: varying_mask.bitwiseAND(bit) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(varying_bits, lambda _, i: i % n_blocks == block)
        return aggregate(
            block_bits, bitwise_not(varying_mask), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_blocks - 1)), build_mask)


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (fingerprints, bucket ids) from sorted rows, never splitting a bucket across batches."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = [batch[name].to_numpy() for name in ("fingerprint", *_BUCKET_KEYS)]
        rows = np.hstack([buffered, columns])
        buckets = np.append(0, np.cumsum((rows[1:, 1:] != rows[1:, :-1]).any(axis=0)))
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield rows[0, :last_bucket_start], buckets[:last_bucket_start]
        buffered = rows[:, last_bucket_start:]
    yield buffered[0], np.zeros(buffered.shape[1], np.int64)
