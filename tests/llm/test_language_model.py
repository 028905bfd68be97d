"""Tests for the class-based language model: normalization, word clustering and held-out scores."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from seriate.llm import ModelSettings, fit_and_score, jobs
from seriate.llm.word_classes import (
    BOUNDARY,
    FIXED_CLASSES,
    RARE,
    class_bigrams,
    cluster_words,
    exchange,
)
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    documents,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sessions import new_session_with_config

SMALL_MODEL_SETTINGS = ModelSettings(classes=6, core_words=60, min_count=2)


def generate_grammatical_text(seed: int) -> str:
    """Generate synthetic article-noun-verb sentences with Zipf-distributed word frequencies."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, 41)]
    return " ".join(
        f"{pos_tag}{rng.choices(range(40), weights)[0]}" for pos_tag in "anv" * 10
    )


def test_exchange_converges_to_local_optimum():
    def log_likelihood(classes: np.ndarray) -> float:
        pair_counts = class_bigrams(bigrams, classes, 6)
        pair_counts, class_counts = (
            pair_counts[pair_counts > 0],
            pair_counts.sum(axis=1)[pair_counts.any(axis=1)],
        )
        return pair_counts @ np.log(pair_counts) - 2 * class_counts @ np.log(
            class_counts
        )

    word_ids = np.random.default_rng(0).zipf(1.3, 4_000) % 25
    bigrams = np.zeros((25, 25))
    np.add.at(bigrams, (word_ids, np.roll(word_ids, -1)), 1)
    classes = exchange(bigrams, 6, sweeps=100)
    assert log_likelihood(classes) > log_likelihood(exchange(bigrams, 6, sweeps=0))
    for word in range(FIXED_CLASSES, 25):
        for target_class in range(FIXED_CLASSES, 6):
            reassigned = np.where(np.arange(25) == word, target_class, classes)
            assert log_likelihood(reassigned) <= log_likelihood(classes) + 1e-5


def test_classes_recover_parts_of_speech_including_non_core_words(spark):
    docs = documents(spark, [(i, generate_grammatical_text(i)) for i in range(600)])
    model, _ = fit_and_score(
        docs, lit(False), replace(SMALL_MODEL_SETTINGS, core_words=30)
    )
    words = collect_rows(model.vocabulary)
    class_tags = {(row["word_class"], row["word"][:1]) for row in words}
    assert (
        len(words) == 120
        and len(class_tags) == len(dict(class_tags))
        and RARE not in dict(class_tags)
    )

    unseen_text = generate_grammatical_text(-1_000)
    eval_docs = documents(
        spark, [(1, unseen_text), (2, " ".join(reversed(unseen_text.split())))]
    )
    forward, backward = collect_rows(model.score(eval_docs).orderBy("doc_id"))
    assert forward["base_score"] == pytest.approx(backward["base_score"])
    assert forward["score"] - 10 > forward["base_score"] > backward["score"] + 10


def test_repeated_exchanges_improve_initial_clustering(spark, sample):
    def mean_log_likelihood(vocabulary) -> float:
        classes = {row["word"]: row["word_class"] for row in collect_rows(vocabulary)}
        class_ids = [BOUNDARY]
        for _, text in sample[:300]:
            class_ids += [
                *(classes[word] for word in ascii_lower(text).split()),
                BOUNDARY,
            ]
        pair_counts = Counter(pairwise(class_ids))
        class_counts = Counter(class_ids[1:])
        total = sum(
            n * math.log(n / class_counts[a] / class_counts[b])
            for (a, b), n in pair_counts.items()
        )
        return total / class_counts.total()

    docs = documents(spark, sample[:300])
    initial_vocabulary = cluster_words(
        docs,
        SMALL_MODEL_SETTINGS.all_classes,
        SMALL_MODEL_SETTINGS.core_words,
        SMALL_MODEL_SETTINGS.min_count,
        SMALL_MODEL_SETTINGS.sweeps,
    )
    model, _ = fit_and_score(docs, lit(False), SMALL_MODEL_SETTINGS)
    assert (
        mean_log_likelihood(model.vocabulary)
        > mean_log_likelihood(initial_vocabulary) + 0.01
    )


@pytest.mark.parametrize(
    "order, broadcast_words", [(1, 500_000), (2, 500_000), (3, 20)]
)
def test_edge_case_scores_match_per_word_reference(spark, order, broadcast_words):
    spark = new_session_with_config(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    )
    settings = replace(
        SMALL_MODEL_SETTINGS, order=order, broadcast_words=broadcast_words
    )
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    model, scores = fit_and_score(docs, col("doc_id").isin(2, 6, 12), settings)

    train_texts = [
        text for doc_id, text in EDGE_CASE_DOCUMENTS if doc_id not in (2, 6, 12)
    ]
    entries = {
        row["word"]: (row["n"], row["word_class"])
        for row in collect_rows(model.vocabulary)
    }
    counts = Counter(word for text in train_texts for word in ascii_lower(text).split())
    assert {word: n for word, (n, _) in entries.items()} == counts

    entries |= {"end": (len(train_texts), BOUNDARY), "unknown": (0, RARE)}

    def word_probability(history: tuple, n: int, word_class: int) -> float:
        return (
            model.transitions[*history, word_class]
            * (n + 0.1)
            / model.class_mass[word_class]
        )

    for history in np.ndindex(model.transitions.shape[1:]):
        assert sum(
            word_probability(history, *entry) for entry in entries.values()
        ) == pytest.approx(1)

    expected = plain.compute_unigram_scores(
        EDGE_CASE_DOCUMENTS, lambda doc_id: doc_id in (2, 6, 12)
    )
    for row, (_, text) in zip(expected, EDGE_CASE_DOCUMENTS):
        history, score = (BOUNDARY,) * (order - 1), 0.0
        for word in [*ascii_lower(text).split(), "end"]:
            entry = entries.get(word, entries["unknown"])
            score += math.log10(word_probability(history, *entry))
            history = (*history, entry[1])[1:]
        row.update(score=score, perplexity=10 ** (-score / row["n_tokens"]))
    assert_same_rows(
        scores.orderBy("score"), sorted(expected, key=lambda row: row["score"])
    )


@pytest.mark.parametrize(
    "rows, held_out", [([], False), ([(1, "a b")], True), ([(1, None)], False)]
)
def test_handles_empty_training_data(spark, rows, held_out):
    _, scores = fit_and_score(documents(spark, rows), lit(held_out))
    actual = collect_rows(scores)
    assert all(
        -math.inf < row.pop("score") < 0 < row.pop("perplexity") for row in actual
    )
    assert_same_rows(actual, plain.compute_unigram_scores(rows, lambda _: held_out))


def test_job_outperforms_unigram_baseline_on_held_out_sample(spark, sample_dir, sample):
    actual = collect_rows(
        jobs.language_model_scores(spark, sample_dir).drop("perplexity")
    )
    expected = plain.compute_unigram_scores(
        sample, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    held_out = [row for row in actual if row["held_out"]]
    gain = sum(row["score"] - row["base_score"] for row in held_out)
    assert gain > 0.1 * sum(row["n_tokens"] for row in held_out)
    n_train_tokens = sum(row["n_tokens"] for row in expected if not row["held_out"])
    assert all(
        row.pop("train_tokens") == n_train_tokens and row.pop("score") < 0
        for row in actual
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("wrong", [{"classes": 255}, {"order": 5}, {"alpha": 0}])
def test_rejects_out_of_range_settings(wrong):
    with pytest.raises(ValueError):
        ModelSettings(**wrong)
