"""Jobs that apply each corpus operator to a whole table with production settings.

Where a job can be expressed in SQL, a constant next to it holds the equivalent DuckDB query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from seriate.llm.chunking import remove_repeated_passages
from seriate.llm.columns import doc_text
from seriate.llm.decontamination import contamination_report
from seriate.llm.language_model import fit_and_score
from seriate.llm.main_text import extract_main_text
from seriate.llm.packing import pack_documents
from seriate.llm.phrase_index import PhraseIndex
from seriate.llm.quality import BASE_POLICY, apply_policy, build_ledger
from seriate.llm.secret_examples import starter_findings
from seriate.llm.secret_scan import SecretScanner
from seriate.llm.sharding import shuffle_into_shards
from seriate.llm.simhash import near_duplicate_groups
from seriate.llm.tables import read_corpus_table, resolve_tokenizer_path
from seriate.llm.tokens import count_tokens

CONTEXT_TOKENS = 2048
END_OF_DOCUMENT = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and report what was removed."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Build a manifest of documents shuffled uniformly into shards with equal row counts."""
    return shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents"), shards
    ).select(
        "doc_id",
        (octet_length(doc_text()).cast("long") + 1).alias("size"),
        crc32(doc_text().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build a manifest of document chunks packed into training sequences, with checksums."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_with_checksums(docs, tokenizer_dir).drop("token_ids")


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return each chunk with its token ids and their CRC-32 checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(docs, tokenizer_path, END_OF_DOCUMENT, CONTEXT_TOKENS).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from every page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    index = PhraseIndex.build(read_corpus_table(spark, data_dir, "documents"))
    return contamination_report(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'doc' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT side, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM split JOIN widths ON side = 'doc' OR width = least(len(words), 10)
), hit AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS place
    FROM windows d JOIN windows i USING (phrase) WHERE d.side = 'doc' AND i.side = 'item'
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE side = 'doc'
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main quality metrics, failure bits and results under both policies."""
    return apply_policy(
        build_ledger(read_corpus_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps(col("failure_bits"))).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        octet_length(doc_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class bigram model trained on 90% of the corpus."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 10 == 0
    model, scores = fit_and_score(
        read_corpus_table(spark, data_dir, "documents"), is_held_out
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact credentials from every document and report how each candidate was classified."""
    scanner = SecretScanner.fit(starter_findings(spark))
    return scanner.scan(read_corpus_table(spark, data_dir, "documents"), path="source")
