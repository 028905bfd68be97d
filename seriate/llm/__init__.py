"""Prepare a text corpus for training language models: extract, filter, deduplicate and pack it.

Documents are rows with an integer `doc_id` and a `text`. The rest of the library doesn't depend on
this package.
"""

from seriate.llm.chunking import remove_repeated_passages
from seriate.llm.decontamination import contamination_report, drop_contaminated
from seriate.llm.language_model import ClassModel, ModelSettings, fit_and_score
from seriate.llm.main_text import extract_main_text
from seriate.llm.packing import CutPenalties, assemble_sequences, pack_documents
from seriate.llm.phrase_index import PhraseIndex
from seriate.llm.quality import (
    Policy,
    Rule,
    ablate,
    apply_policy,
    build_ledger,
    drop_low_quality,
)
from seriate.llm.secret_examples import starter_findings
from seriate.llm.secret_scan import SecretScanner
from seriate.llm.sharding import shuffle_into_shards, write_shards
from seriate.llm.simhash import drop_near_duplicates, near_duplicate_groups
from seriate.llm.tokens import count_tokens

__all__ = [
    "ClassModel",
    "CutPenalties",
    "ModelSettings",
    "PhraseIndex",
    "Policy",
    "Rule",
    "SecretScanner",
    "ablate",
    "apply_policy",
    "assemble_sequences",
    "build_ledger",
    "contamination_report",
    "count_tokens",
    "drop_contaminated",
    "drop_low_quality",
    "drop_near_duplicates",
    "extract_main_text",
    "fit_and_score",
    "near_duplicate_groups",
    "pack_documents",
    "remove_repeated_passages",
    "shuffle_into_shards",
    "starter_findings",
    "write_shards",
]
