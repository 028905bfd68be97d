"""Score texts with a class-based n-gram model (Brown et al., 1992).

P(word | history) = P(class | previous classes) * P(word | class). Transitions are interpolated with
lower-order models (Witten-Bell), and emissions use additive smoothing with `alpha`, with a single
entry in the rare class for all out-of-vocabulary words. Texts are tokenized by splitting on ASCII
whitespace, lowercasing A-Z and appending an end-of-text token.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from seriate.llm.batches import rebatch_by_bytes, split_words
from seriate.llm.class_refinement import (
    SequenceExtractor,
    assign_word_ids,
    encode_varints,
    refine_classes,
    decode_varints,
)
from seriate.llm.columns import doc_id, doc_text, require_positive
from seriate.llm.word_classes import (
    BATCH_BYTES,
    BOUNDARY,
    FIXED_CLASSES,
    RARE,
    VOCABULARY_SCHEMA,
    cluster_words,
    count_cell_frequencies,
    ngram_cells,
)
from seriate.sources.folders import (
    Folder,
    materialize,
    create_scratch_folder,
    scratch_scope,
)

_MAX_TABLE_CELLS = 1 << 24
_BROADCAST_WORD_BYTES = 32
_MODEL_FILE = "model.json"


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters.

    The top `core_words` words are clustered into `classes` in at most `sweeps` exchange passes.
    Every other word seen at least `min_count` times is then assigned a class, and the exchange
    algorithm runs on all of them until the likelihood converges. `broadcast_words` only affects the
    query plan: up to that many frequent words are broadcast, and the rest are looked up by a join.
    """

    classes: int = 64
    order: int = 2
    alpha: float = 0.1
    core_words: int = 2_000
    min_count: int = 5
    sweeps: int = 10
    broadcast_words: int = 500_000

    def __post_init__(self):
        require_positive(**vars(self))
        if self.all_classes > 256:
            raise ValueError(f"there can be at most {256 - FIXED_CLASSES} classes")
        if max(self.all_classes**self.order, self.core_words**2) > _MAX_TABLE_CELLS:
            raise ValueError(
                "classes ** order or core_words ** 2 is too large for a dense table"
            )

    @property
    def all_classes(self) -> int:
        return self.classes + FIXED_CLASSES


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. Its `vocabulary` (`word`, `n`, `word_class`) stays distributed."""

    settings: ModelSettings
    vocabulary: DataFrame
    n_texts: int
    n_tokens: int
    n_types: int
    class_mass: np.ndarray
    transitions: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents. See `fit_and_score` for the output columns."""
        texts = docs.select(doc_id(), doc_text(), lit(True).alias("held_out"))
        return _score_documents(
            self,
            _look_up_words(texts, self.vocabulary, self.settings),
            _class_sequences,
        )

    def save(self, path: str) -> None:
        """Save the model to a new or empty folder for use in later Spark sessions."""
        folder = Folder(self.vocabulary.sparkSession, path)
        if folder.names():
            raise OSError(f"{path} is not empty")
        (folder / "vocabulary").write(self.vocabulary)
        model_data = {
            "settings": vars(self.settings),
            "counts": {
                name: getattr(self, name) for name in ("n_texts", "n_tokens", "n_types")
            },
            "class_mass": self.class_mass.tolist(),
            "transitions": self.transitions.tolist(),
        }
        folder.write_text(_MODEL_FILE, json.dumps(model_data))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClassModel:
        """Load a saved model from `path`."""
        folder = Folder(spark, path)
        model_data = json.loads(folder.read_text(_MODEL_FILE))
        return cls(
            settings=ModelSettings(**model_data["settings"]),
            vocabulary=(folder / "vocabulary").read(VOCABULARY_SCHEMA),
            class_mass=np.array(model_data["class_mass"]),
            transitions=np.array(model_data["transitions"]),
            **model_data["counts"],
        )


def fit_and_score(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> tuple[ClassModel, DataFrame]:
    """Fit a model on the rows where `held_out` is false or null, and score every row.

    The output columns are `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `score` (the log10 probability of the text), `perplexity` and `base_score` (the log10
    probability under an add-alpha unigram baseline).

    A null or empty text consists of only the end-of-text token. Rows with null or duplicate ids are
    counted and scored like any others. Without training rows, all words are out of vocabulary.
    Other columns are ignored.
    """
    texts = docs.select(
        doc_id(), doc_text(), coalesce(held_out, lit(False)).alias("held_out")
    )
    n_classes = settings.all_classes
    order = settings.order
    vocabulary = cluster_words(
        texts.where("NOT held_out").select("text"),
        n_classes,
        settings.core_words,
        settings.min_count,
        settings.sweeps,
    )
    # Give each clustered word its own id, so one lookup can be reused by every exchange pass.
    indexed_vocabulary, initial_classes = assign_word_ids(vocabulary)
    encoded_docs = _look_up_words(texts, indexed_vocabulary, settings)
    training_docs = encoded_docs.where("NOT held_out").select("classes", "late")
    class_by_word_id = docs.sparkSession.sparkContext.broadcast(
        refine_classes(training_docs, _class_sequences, initial_classes, n_classes)
    )

    def extract_sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        word_ids, offsets = _class_sequences(batch)
        return class_by_word_id.value[word_ids], offsets

    @arrow_udf("int")
    def look_up_classes(word_ids: pa.Array) -> pa.Array:
        return pa.array(class_by_word_id.value[word_ids.to_numpy()], pa.int32())

    vocabulary = materialize(
        indexed_vocabulary.withColumn("word_class", look_up_classes("word_class"))
    )
    ngram_counts = count_cell_frequencies(
        training_docs,
        lambda batch: ngram_cells(*extract_sequences(batch), n_classes, order),
        n_classes**order,
        column="classes",
    ).reshape([n_classes] * order)

    token_counts = ngram_counts.reshape(-1, n_classes).sum(axis=0)
    type_counts = np.zeros(n_classes)
    for word_class, count in vocabulary.groupBy("word_class").count().collect():
        type_counts[word_class] = count
    n_types = int(type_counts.sum()) + bool(token_counts[BOUNDARY])
    type_counts[[BOUNDARY, RARE]] += 1
    class_mass = token_counts + settings.alpha * type_counts
    transitions = _interpolate_probabilities(
        ngram_counts, class_mass / class_mass.sum()
    )
    model = ClassModel(
        settings,
        vocabulary,
        int(token_counts[BOUNDARY]),
        int(token_counts.sum()),
        n_types,
        class_mass,
        transitions,
    )
    return model, _score_documents(model, encoded_docs, extract_sequences)


def _interpolate_probabilities(
    counts: np.ndarray, unigram_probs: np.ndarray
) -> np.ndarray:
    """Compute P(class | previous classes) from n-gram counts with Witten-Bell interpolation."""
    if counts.ndim == 1:
        return unigram_probs
    lower_order = _interpolate_probabilities(counts.sum(axis=0), unigram_probs)
    n_successors = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + n_successors * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + n_successors
    )


def _look_up_words(
    texts: DataFrame, vocabulary: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Encode each text as `classes`, `n_known` and `log_counts` (the sum of log10(n + alpha)).

    Words missing from the broadcast vocabulary get the placeholder `RARE` in `classes`. `late`
    holds the actual classes of those that the join resolves.
    """
    alpha, spark = settings.alpha, texts.sparkSession
    is_common = _is_common(vocabulary, settings.broadcast_words)
    common_words = spark.sparkContext.broadcast(
        vocabulary.where(is_common).toArrow().combine_chunks()
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            yield _look_up_common_words(batch, common_words.value, alpha)

    schema = """
        doc_id long, held_out boolean, classes binary, n_known long, log_counts double,
        missed array<struct<place: int, word: binary>>
    """
    output_folder = create_scratch_folder(spark)
    with scratch_scope():
        partially_encoded = texts.mapInArrow(encode_partition, schema)
        partially_encoded = materialize(
            partially_encoded.withColumn("row", monotonically_increasing_id())
        )
        class_override = when(col("word_class") != RARE, struct("place", "word_class"))
        resolved_misses = (
            partially_encoded.select("row", inline("missed"))
            .join(vocabulary.where(~is_common), "word")
            .drop("word")
            .repartition("row")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_found"),
                F.sum(log10(col("n") / alpha + 1)).alias("gained"),
                collect_list(class_override).alias("late"),
            )
        )
        encoded_docs = output_folder.store(
            partially_encoded.join(resolved_misses, "row", "left").select(
                "doc_id",
                "held_out",
                "classes",
                coalesce("late", array()).alias("late"),
                (col("n_known") + zeroifnull("n_found")).alias("n_known"),
                (col("log_counts") + zeroifnull("gained")).alias("log_counts"),
            )
        )
    common_words.destroy()
    return encoded_docs


def _is_common(vocabulary: DataFrame, max_words: int) -> Column:
    """Build a predicate that selects at most `max_words` of the most frequent short words.

    The frequency histogram is safe to collect: N tokens have fewer than sqrt(2N) distinct counts.
    """
    is_short = length("word") <= _BROADCAST_WORD_BYTES
    histogram = vocabulary.where(is_short).groupBy("n").count().toArrow()
    histogram = histogram.sort_by([("n", "descending")])
    excluded_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > max_words
    ]
    return is_short & (col("n") > int(excluded_counts.max(initial=0)))


def _look_up_common_words(
    batch: pa.RecordBatch, common_words: pa.Table, alpha: float
) -> pa.RecordBatch:
    words = split_words(batch["text"])
    vocab_indices = pc.index_in(words.values, common_words["word"].combine_chunks())
    vocab_indices = vocab_indices.fill_null(len(common_words)).to_numpy()
    classes = np.append(common_words["word_class"].to_numpy(), RARE).astype(np.int32)[
        vocab_indices
    ]
    log_counts = np.log10(np.append(common_words["n"].to_numpy(), 0) + alpha)[
        vocab_indices
    ]
    row_indices = np.repeat(np.arange(len(batch)), np.diff(words.bounds))

    miss_indices = np.flatnonzero(vocab_indices == len(common_words))
    miss_offsets = np.searchsorted(miss_indices, words.bounds)
    positions = (miss_indices - words.bounds[row_indices[miss_indices]]).astype(
        np.int32
    )
    misses = pa.StructArray.from_arrays(
        [positions, words.values.take(miss_indices)], ["place", "word"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "classes": encode_varints(classes, words.bounds),
            "n_known": np.diff(words.bounds - miss_offsets),
            "log_counts": np.bincount(row_indices, log_counts, len(batch)).astype(
                np.float64
            ),
            "missed": pa.ListArray.from_arrays(miss_offsets.astype(np.int32), misses),
        }
    )


def _class_sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word classes, with `late` overrides applied, and the text offsets."""
    classes, offsets = decode_varints(batch["classes"])
    positions, overrides = (
        field.to_numpy() for field in batch["late"].flatten().flatten()
    )
    starts = np.repeat(offsets[:-1], batch["late"].value_lengths().to_numpy())
    classes[starts + positions] = overrides
    return classes, offsets


def _score_documents(
    model: ClassModel, encoded_docs: DataFrame, extract_sequences: SequenceExtractor
) -> DataFrame:
    n_classes = model.settings.all_classes
    order = model.settings.order
    alpha = model.settings.alpha
    # A token's probability is this factor times its smoothed count. No token has an empty class.
    is_used = model.class_mass > 0
    factors = np.where(is_used, model.transitions, 1) / np.where(
        is_used, model.class_mass, 1
    )
    log_factors = encoded_docs.sparkSession.sparkContext.broadcast(
        np.log10(factors).ravel()
    )

    def sum_log_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES // 4, "classes"):
            classes, offsets = extract_sequences(batch)
            token_log_factors = log_factors.value[
                ngram_cells(classes, offsets, n_classes, order)
            ]
            totals = np.add.reduceat(
                token_log_factors, offsets[:-1] + np.arange(len(batch))
            )
            output = batch.select(["doc_id", "held_out", "n_known", "log_counts"])
            output = output.append_column("n_tokens", pa.array(np.diff(offsets) + 1))
            yield output.append_column("log_factors", pa.array(totals))

    schema = """
        doc_id long, held_out boolean, n_known long, log_counts double, n_tokens long,
        log_factors double
    """
    log_counts = col("log_counts") + math.log10(model.n_texts + alpha)
    unigram_mass = model.n_tokens + alpha * (model.n_types + 1)
    score = log_counts + col("log_factors")
    return encoded_docs.mapInArrow(sum_log_factors, schema).select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + int(model.n_texts > 0)).alias("n_known"),
        (log_counts - col("n_tokens") * math.log10(unigram_mass)).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )
