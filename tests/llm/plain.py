"""Plain Python reference implementations of the corpus operators, one document at a time."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable

import numpy as np
import xxhash

from tests.llm.corpora import Document, ascii_lower


def compute_quality_metrics(text: str | None) -> dict:
    def split_words(segment: str) -> list[str]:
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    text = text or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = ascii_lower(text).split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(
    fingerprints: Iterable[int], max_distance: int = 3
) -> dict[int, int]:
    """Map each fingerprint to the smallest fingerprint in its connected component."""
    unvisited, roots = set(fingerprints), {}
    while unvisited:
        stack = [root := min(unvisited)]
        while stack:
            current = stack.pop()
            neighbors = {
                other
                for other in unvisited
                if ((current ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            stack += neighbors
            roots |= dict.fromkeys(neighbors, root)
    return roots


def groups(docs: list[Document]) -> list[dict]:
    fingerprints = [simhash(text) for _, text in docs]
    roots = find_connected_components(fingerprints)
    ids_by_root = defaultdict(list)
    for (doc_id, _), fingerprint in zip(docs, fingerprints):
        ids_by_root[roots[fingerprint]] += [doc_id] * (doc_id is not None)
    return [
        {
            "doc_id": doc_id,
            "fingerprint": fingerprint,
            "component_id": min(ids_by_root[roots[fingerprint]], default=None),
        }
        for (doc_id, _), fingerprint in zip(docs, fingerprints)
    ]


def tokenize_for_index(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_overlap_report(
    docs: list[Document], items: list[Document], ngram_size: int = 10, slop: int = 0
) -> list:
    ngrams_by_first_word = defaultdict(list)
    for item_id, text in items:
        words = tokenize_for_index(text)
        for i in range(max(len(words) - ngram_size + 1, bool(words))):
            ngrams_by_first_word[words[i]].append((words[i : i + ngram_size], item_id))

    report = []
    for doc_id, text in docs:
        words = tokenize_for_index(text)
        matched_positions = set()
        matched_item_ids = set()
        for start, word in enumerate(words):
            for ngram, item_id in ngrams_by_first_word.get(word, []):
                candidates = enumerate(words[start : start + len(ngram) + slop], start)
                positions = [
                    next((pos for pos, w in candidates if w == target), None)
                    for target in ngram
                ]
                if None not in positions:
                    matched_positions.update(range(start, positions[-1] + 1))
                    matched_item_ids.add(item_id)
        report.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "n_hit": len(matched_positions),
                "item_ids": sorted(map(str, matched_item_ids - {None})),
                "contaminated": bool(matched_positions),
            }
        )
    return report


def compute_unigram_scores(
    docs: list[Document], is_held_out: Callable[[int | None], bool]
) -> list[dict]:
    tokenized_docs = [[*ascii_lower(text).split(), None] for _, text in docs]
    counts = Counter(
        t
        for (doc_id, _), tokens in zip(docs, tokenized_docs)
        if not is_held_out(doc_id)
        for t in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        {
            "doc_id": doc_id,
            "held_out": is_held_out(doc_id),
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "base_score": sum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        }
        for (doc_id, _), tokens in zip(docs, tokenized_docs)
    ]


def assert_packed(
    segments: list[dict], docs: list[Document], encode: Callable, sequence_length: int
) -> float:
    """Assert that all documents are packed in order without gaps. Return the padding fraction."""
    sorted_docs = sorted(
        docs, key=lambda doc: (doc[0] is not None, doc[0], (doc[1] or "").encode())
    )
    segments = iter(
        sorted(
            segments, key=lambda segment: (segment["sequence_id"], segment["offset"])
        )
    )
    tokens_per_sequence = Counter()
    for doc_id, text in sorted_docs:
        expected, actual = [*encode(text or ""), 1], []
        while len(actual) < len(expected):
            segment = next(segments)
            token_ids = np.frombuffer(segment["token_ids"], "<u4").tolist()
            assert (segment["doc_id"], segment["doc_tokens"]) == (doc_id, len(expected))
            assert (segment["start"], segment["length"]) == (
                len(actual),
                len(token_ids),
            ) and token_ids
            assert segment["offset"] == tokens_per_sequence[segment["sequence_id"]]
            tokens_per_sequence[segment["sequence_id"]] += len(token_ids)
            actual += token_ids
        assert actual == expected
    assert (
        next(segments, None) is None
        and max(tokens_per_sequence.values(), default=0) <= sequence_length
    )
    return 1 - tokens_per_sequence.total() / max(
        sequence_length * len(tokens_per_sequence), 1
    )
