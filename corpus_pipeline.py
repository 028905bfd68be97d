"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages but the last preserve their input columns. Null and empty texts fail the quality rules,
exact duplicate rows count as near duplicates, and every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from seriate.llm import (
    SecretScanner,
    drop_contaminated,
    drop_low_quality,
    drop_near_duplicates,
    starter_findings,
)
from seriate.llm.jobs import pack_with_checksums
from seriate.llm.tables import read_corpus_table
from seriate.sources.folders import create_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the prose quality policy."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash distance of at most 3 bits."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`. No documents are dropped."""
    redacted = SecretScanner.fit(starter_findings(spark)).redact(docs, path="source")
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the pieces with their token ids."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed pieces.

    Each stage's output is checkpointed as Parquet under `spark.checkpoint.dir`, so losing an
    executor only recomputes part of one stage. A checkpoint is deleted once the next is complete.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = create_scratch_folder(spark)
        with scratch_scope():
            docs = checkpoint.store(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.remove()
        previous_checkpoint = checkpoint
    return docs
