"""Detect and redact credentials.

Broad regexes find candidates, and a random forest filters out false positives. A scan is a single
pass in the JVM with no shuffle.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline_outer,
    left,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from seriate.llm.columns import doc_id, let, require_positive, text_or_empty
from seriate.llm.forest import Forest
from seriate.llm.secret_features import CANDIDATE_PATTERN, features
from seriate.sources.folders import Folder, materialize, scratch_scope

_CONTEXT_CHARS = 80
_MODEL_FILE = "scanner.json"
_FINDING_COLUMNS = ("value", "before", "after", "path")


@dataclass(frozen=True)
class SecretScanner:
    """Classify a candidate as a secret when its fraction of tree votes is at least `threshold`."""

    forest: Forest
    threshold: float = 0.5
    replacement: str = "[SECRET]"

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        max_examples: int = 50_000,
        trees: int = 31,
        depth: int = 10,
        seed: int = 0,
    ) -> SecretScanner:
        """Train on findings: `value`, the text `before` and `after` it, `path` and `is_secret`.

        At most `max_examples` rows are sampled by hash. Unlabelled findings are dropped, and other
        nulls are treated as empty strings. Both classes must be present.
        """
        require_positive(max_examples=max_examples, trees=trees, depth=depth)
        labelled = findings.where(col("is_secret").isNotNull()).select(
            *(text_or_empty(name).alias(name) for name in _FINDING_COLUMNS),
            col("is_secret").cast("boolean").alias("label"),
        )
        sample = labelled.orderBy(xxhash64(lit(seed), *labelled.columns)).limit(
            max_examples
        )
        features_col = _extract_features(*map(col, _FINDING_COLUMNS)).alias("features")
        with scratch_scope():
            examples = materialize(sample.select(features_col, "label")).coalesce(1)
            if examples.select("label").distinct().count() < 2:
                raise ValueError(
                    "the findings must include both secrets and false alarms"
                )
            return cls(Forest.fit(examples, trees, depth, seed))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scanner to a new directory. The model contains no raw training values."""
        Folder(spark, path).write_text(_MODEL_FILE, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SecretScanner:
        """Load the scanner saved at `path`."""
        params = json.loads(Folder(spark, path).read_text(_MODEL_FILE))
        return cls(Forest(**params.pop("forest")), **params)

    def scan(self, docs: DataFrame, path: Column | str | None = None) -> DataFrame:
        """Return `doc_id`, the redacted `text`, `n_secrets` and all `findings` for each row.

        A finding contains a candidate's `start` (0-based code point offset), `length`, `score` and
        `is_secret`, but never its value. `path` is an optional column with each text's file name.

        Null text stays null and has no findings. Rows with null or duplicate ids are scanned
        normally, and other columns are ignored.
        """
        return docs.select(doc_id(), inline_outer(array(self._scanned(path))))

    def redact(self, docs: DataFrame, path: Column | str | None = None) -> DataFrame:
        """Redact the secrets in `text`, preserving all rows and other columns."""
        return docs.withColumn("text", self._scanned(path)["text"])

    def _scanned(self, path: Column | str | None) -> Column:
        text = col("text").cast("string")
        path_col = lit("") if path is None else text_or_empty(path)

        def split_and_classify(values: Column) -> Column:
            gaps = when(size(values) > 0, split(text, CANDIDATE_PATTERN)).otherwise(
                array(text)
            )
            return let(gaps, lambda gaps: classify_candidates(values, gaps))

        def classify_candidates(values: Column, gaps: Column) -> Column:
            def score(value: Column, i: Column) -> Column:
                # A long variable name is both a candidate and context for the next candidate.
                before = concat_ws("", get(values, i - 1), gaps[i])
                return self.forest.votes(
                    _extract_features(value, before, gaps[i + 1], path_col)
                )

            return let(transform(values, score), partial(self._verdict, values, gaps))

        return let(
            regexp_extract_all(text_or_empty(text), lit(CANDIDATE_PATTERN), 0),
            split_and_classify,
        )

    def _verdict(self, values: Column, gaps: Column, scores: Column) -> Column:
        """Build the scan result for a text split into `gaps[0]`, `values[0]`, `gaps[1]`, etc."""

        def build_finding(end: Column, i: Column) -> Column:
            length = F.length(values[i])
            return struct(
                (end - length).alias("start"),
                length.alias("length"),
                scores[i].alias("score"),
                (scores[i] >= self.threshold).alias("is_secret"),
            )

        def redact_segment(gap: Column, i: Column) -> Column:
            replacement = when(get(scores, i) >= self.threshold, self.replacement)
            return concat(gap, coalesce(replacement, get(values, i), lit("")))

        redacted = when(
            gaps[0].isNotNull(), concat_ws("", transform(gaps, redact_segment))
        )
        segment_lengths = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        n_secrets = size(F.filter(scores, lambda score: score >= self.threshold))
        return struct(
            redacted.alias("text"),
            n_secrets.cast("long").alias("n_secrets"),
            transform(let(segment_lengths, _running_sums), build_finding).alias(
                "findings"
            ),
        )


def _extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    width = lit(_CONTEXT_CHARS)
    context = struct(
        right(before, width).alias("before"), left(after, width).alias("after")
    )
    return let(context, lambda ctx: features(value, ctx.before, ctx.after, path))


def _running_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums in blocks to avoid quadratic cost with many candidates."""

    def sum_slice(values: Column, offset: Column, length: Column) -> Column:
        return aggregate(
            F.slice(values, offset + 1, length), lit(0), lambda a, b: a + b
        )

    def prefix_sum(block_sums: Column, i: Column) -> Column:
        n_full_blocks = (i / block_size).cast("int")
        return sum_slice(block_sums, lit(0), n_full_blocks) + sum_slice(
            numbers, n_full_blocks * block_size, i % block_size + 1
        )

    block_size = sqrt(size(numbers)).cast("int") + 1
    sums = transform(
        sequence(lit(0), block_size),
        lambda i: sum_slice(numbers, i * block_size, block_size),
    )
    return let(
        sums,
        lambda block_sums: transform(numbers, lambda _, i: prefix_sum(block_sums, i)),
    )
