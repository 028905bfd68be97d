"""Document quality rules, backed by a ledger of metrics and failure bitmasks.

Each text is read once. Policies and ablations then operate on one bitmask per document, so
evaluating another policy never rescans the text. Everything runs in the JVM.

A word is a run of characters other than ASCII whitespace. Lines without a word are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_count,
    bit_or,
    col,
    concat_ws,
    get,
    inline,
    inline_outer,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from seriate.llm.columns import doc_id, doc_text, let
from seriate.sources.folders import Folder, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A check on the metrics struct. Persisted ledgers rely on each `bit` keeping its meaning."""

    bit: int
    name: str
    fails: Callable[[Column], Column]


TOO_SHORT = Rule(0, "too_short", lambda m: m.n_words < 20)
REPETITIVE = Rule(1, "repetitive", lambda m: 100 * m.n_repeat_words > 30 * m.n_words)
EXCESS_SYMBOLS = Rule(2, "symbols", lambda m: 10 * m.n_symbols > m.n_words)
EXCESS_UPPERCASE = Rule(3, "shouting", lambda m: 2 * m.n_capitals > m.n_letters)
FEW_LETTERS = Rule(4, "few_letters", lambda m: 2 * m.n_letters < m.word_chars)
DUPLICATE_LINES = Rule(
    5, "copied_lines", lambda m: 100 * m.n_dup_lines > 30 * m.n_lines
)
DUPLICATE_LINE_CHARS = Rule(
    6, "copied_text", lambda m: 100 * m.dup_line_chars > 20 * m.line_chars
)
ABNORMAL_WORD_LENGTH = Rule(
    7, "odd_words", lambda m: ~m.word_chars.between(3 * m.n_words, 10 * m.n_words)
)
FEW_WORD_TYPES = Rule(
    8, "few_word_types", lambda m: m.n_word_types < 2 * sqrt(m.n_words)
)
UNPUNCTUATED_LINES = Rule(
    9, "loose_lines", lambda m: 100 * m.n_ended_lines < 12 * m.n_lines
)

RULES = (
    TOO_SHORT,
    REPETITIVE,
    EXCESS_SYMBOLS,
    EXCESS_UPPERCASE,
    FEW_LETTERS,
    DUPLICATE_LINES,
    DUPLICATE_LINE_CHARS,
    ABNORMAL_WORD_LENGTH,
    FEW_WORD_TYPES,
    UNPUNCTUATED_LINES,
)


@dataclass(frozen=True)
class Policy:
    """Keep documents that fail no `fatal` rule and at most `tolerance` of the `suspect` rules."""

    version: int
    fatal: Sequence[Rule]
    suspect: Sequence[Rule] = ()
    tolerance: int = 1

    def keeps(self, failure_bits: Column) -> Column:
        n_suspect_failures = bit_count(
            failure_bits.bitwiseAND(rule_bitmask(self.suspect))
        )
        return (failure_bits.bitwiseAND(rule_bitmask(self.fatal)) == 0) & (
            n_suspect_failures <= self.tolerance
        )


BASE_POLICY = Policy(version=1, fatal=(TOO_SHORT, REPETITIVE))
PROSE_POLICY = Policy(
    version=2,
    fatal=(*BASE_POLICY.fatal, EXCESS_SYMBOLS, EXCESS_UPPERCASE, FEW_LETTERS),
    suspect=(
        DUPLICATE_LINES,
        DUPLICATE_LINE_CHARS,
        ABNORMAL_WORD_LENGTH,
        FEW_WORD_TYPES,
        UNPUNCTUATED_LINES,
    ),
)


def rule_bitmask(rules: Sequence[Rule]) -> int:
    """Return the combined bitmask of the given rules."""
    return sum({1 << rule.bit for rule in rules})


def build_ledger(
    docs: DataFrame, rules: Sequence[Rule] = RULES, path: str | None = None
) -> DataFrame:
    """Persist and return the `doc_id`, quality metrics and `failure_bits` of every row.

    The ledger is written to `path`, or to a scratch directory by default. All metrics are zero for
    null or empty text. Null ids and duplicate rows are included. Other columns are ignored.
    """
    ledger = docs.select(
        doc_id(), inline_outer(array(evaluate_quality(doc_text(), rules)))
    )
    return (
        Folder(docs.sparkSession, path).store(ledger) if path else materialize(ledger)
    )


def apply_policy(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add the `kept` flag and the `policy_version` that produced it."""
    is_kept = policy.keeps(col("failure_bits"))
    return ledger.withColumns({"kept": is_kept, "policy_version": lit(policy.version)})


def ablate(
    ledger: DataFrame, policies: Sequence[Policy], rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Measure each rule's impact under each policy, using counts of distinct failure bitmasks.

    Returns one row per `policy_version` and `rule`. `n_failed` counts documents that fail the rule,
    `n_kept` those the policy keeps, and `n_regained` the additional ones it would keep without the
    rule. `seen_with` is the bitmask of all other rules that fail on any of the same documents.
    An empty ledger returns no rows.
    """
    bits = col("failure_bits")
    count = col("count")

    def build_effect(policy: Policy, rule: Rule) -> Column:
        other_bits = bits.bitwiseAND(~rule_bitmask([rule]))
        return struct(
            lit(policy.version).alias("policy_version"),
            lit(rule.name).alias("rule"),
            (other_bits != bits).alias("failed"),
            policy.keeps(bits).alias("kept"),
            (policy.keeps(other_bits) & ~policy.keeps(bits)).alias("regained"),
            when(other_bits != bits, other_bits).otherwise(0).alias("others"),
        )

    effects = array(
        *(build_effect(policy, rule) for policy in policies for rule in rules)
    )
    totals = [
        F.sum(col(outcome).cast("int") * count).alias(f"n_{outcome}")
        for outcome in ("failed", "kept", "regained")
    ]
    return (
        ledger.groupBy(bits)
        .count()
        .select(count, inline(effects))
        .groupBy("policy_version", "rule")
        .agg(*totals, bit_or("others").alias("seen_with"))
    )


def drop_low_quality(docs: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Requires no shuffle."""
    quality = evaluate_quality(
        doc_text(), list(dict.fromkeys([*policy.fatal, *policy.suspect]))
    )
    return docs.where(let(quality["failure_bits"], policy.keeps))


def evaluate_quality(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Return a struct of the text's quality metrics and its `failure_bits`."""
    if len({rule.bit for rule in rules} & set(range(63))) < len(rules):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")

    def with_failure_bits(metrics: Column) -> Column:
        bits = (when(rule.fails(metrics), 1 << rule.bit).otherwise(0) for rule in rules)
        zero = lit(0).cast("long")
        return metrics.withField(
            "failure_bits", reduce(lambda a, b: a.bitwiseOR(b), bits, zero)
        )

    tokenized = struct(
        text.alias("text"),
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )
    return let(
        let(tokenized, lambda doc: _compute_metrics(doc.text, doc.words, doc.lines)),
        with_failure_bits,
    )


def _compute_metrics(text: Column, words: Column, lines: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def sum_lengths(strings: Column) -> Column:
        return length(concat_ws("", strings))

    distinct_lines = array_distinct(lines)
    punctuated_lines = F.filter(
        lines, lambda line: substring(rtrim(line), -3, 3).rlike("[.!?…。！？]")
    )
    metrics = {
        "n_words": size(words),
        "word_chars": sum_lengths(words),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": size(lines) - size(distinct_lines),
        "n_repeat_words": _words_in_repeated_windows(words),
        "n_word_types": size(array_distinct(words)),
        "n_letters": count_chars(r"\p{L}\p{M}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_lines": size(lines),
        "n_ended_lines": size(punctuated_lines),
        "line_chars": sum_lengths(lines),
        "dup_line_chars": sum_lengths(lines) - sum_lengths(distinct_lines),
    }
    return struct(*(value.cast("long").alias(name) for name, value in metrics.items()))


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by sliding windows (n-grams) that occur more than once.

    A hash check rules out most texts. For the rest, windows are sorted and compared as strings.
    """
    n_windows = size(words) - _REPEAT_WINDOW + 1
    starts = sequence(lit(1), n_windows)

    def get_window(start: Column) -> Column:
        return F.slice(words, start, _REPEAT_WINDOW)

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window.text.isin(
                get(sorted_windows, i - 1).text, get(sorted_windows, i + 1).text
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(dup_starts: Column) -> Column:
        word_counts = transform(
            dup_starts,
            lambda start, i: least(get(dup_starts, i + 1) - start, lit(_REPEAT_WINDOW)),
        )
        return aggregate(word_counts, lit(0), lambda acc, x: acc + x)

    hashes = F.slice(_window_hashes(words, _REPEAT_WINDOW), 1, n_windows)
    windows = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", get_window(start)).alias("text"), start.alias("start")
        ),
    )
    return (
        when(size(words) <= _REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(
            let(let(sort_array(windows), find_duplicate_starts), count_covered_words)
        )
    )


def _window_hashes(words: Column, width: int) -> Column:
    """Hash the window of `width` words starting at each word. Incomplete windows are null.

    Each hash combines the hashes of the window's two halves, so each word is hashed only once.
    """
    if width == 1:
        return transform(words, lambda word: xxhash64(word))
    step = width // 2

    def combine_halves(half_hashes: Column) -> Column:
        right_hashes = F.slice(half_hashes, step + 1, size(half_hashes))
        return zip_with(
            half_hashes, right_hashes, lambda a, b: shiftleft(a, step).bitwiseXOR(b)
        )

    return let(_window_hashes(words, width - step), combine_halves)
