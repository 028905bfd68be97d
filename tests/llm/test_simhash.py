"""Test SimHash fingerprints, the Gray-order index and duplicate groups against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from seriate.llm import drop_near_duplicates, jobs, near_duplicate_groups
from seriate.llm.components import _contract_edges, connected_components
from seriate.llm.gray_index import GrayIndex, gray_rank
from seriate.llm.simhash import link_fingerprints
from seriate.llm.tables import read_corpus_table
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sessions import SMALL_PARTITIONS_CONFIG, new_session_with_config


def generate_clustered_fingerprints(seed: int, count: int) -> np.ndarray:
    """Generate distinct fingerprints, most within a small Hamming distance of another one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints[:count], np.uint64)).view(np.int64)


def test_gray_rank_inverts_the_gray_code():
    ranks = np.random.default_rng(0).integers(0, 2**64, 1_000, np.uint64)
    assert (gray_rank(ranks ^ ranks >> 1) == ranks).all()


@pytest.mark.parametrize(
    "count, max_distance", [(0, 3), (1, 3), (17, 0), (700, 3), (700, 9)]
)
def test_index_finds_each_close_pair_once(count, max_distance):
    fingerprints = generate_clustered_fingerprints(count, count)
    buckets = np.arange(len(fingerprints)) % 3
    values = fingerprints.view(np.uint64).tolist()
    batches = GrayIndex(fingerprints, buckets).close_pairs(max_distance)
    assert sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch)) == [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if a % 3 == b % 3 and (values[a] ^ values[b]).bit_count() <= max_distance
    ]


def test_index_checks_each_bit_once_from_root_to_leaf():
    index = GrayIndex(np.arange(256), np.zeros(256))
    bits_per_level = [np.bitwise_count(masks) for masks, _ in reversed(index.levels)]
    assert [set(bits.tolist()) for bits in bits_per_level] == [{56}, {2}, {2}, {2}, {2}]


@pytest.mark.parametrize("bucket_size", [50_000, 12])
def test_splitting_buckets_preserves_connected_components(spark, bucket_size):
    spark = new_session_with_config(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    )
    fingerprints = generate_clustered_fingerprints(1, 600).tolist()
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    roots = dict(connected_components(link_fingerprints(df, 3, bucket_size)).collect())
    assert roots == {
        node: root
        for node, root in plain.find_connected_components(fingerprints).items()
        if node != root
    }


def test_long_chain_with_random_ids_forms_one_component(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    roots = connected_components(spark.createDataFrame(edges, "node long, root long"))
    assert sorted(roots.collect()) == [(node, 0) for node in range(1, 300)]


def test_edge_contraction_uses_skew_join_for_hot_root(spark):
    nodes = new_session_with_config(spark, SMALL_PARTITIONS_CONFIG).range(
        1, 300_000, numPartitions=8
    )
    contracted = _contract_edges(
        nodes.selectExpr("id AS node", "if(id % 10 = 0, id - 1, 0) AS root")
    )
    assert not any(contracted.toArrow()["root"].to_pylist())
    assert "skew=true" in get_executed_plan(contracted)


def test_deduplicates_edge_case_documents_and_large_duplicate_group(spark):
    near_duplicates = [
        (100 + i, f"{generate_prose(9, 400)} {i % 20}") for i in range(60)
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *near_duplicates, (None, near_duplicates[0][1])]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = plain.groups(rows)
    actual = collect_rows(near_duplicate_groups(docs))
    assert_same_rows(
        [row | {"fingerprint": row["fingerprint"] % 2**64} for row in actual], expected
    )

    roots = plain.find_connected_components(row["fingerprint"] for row in expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    actual_pairs = [
        (roots[plain.simhash(row["text"])], row["doc_id"])
        for row in collect_rows(deduplicated)
    ]
    expected_pairs = {
        (roots[row["fingerprint"]], row["component_id"]) for row in expected
    }
    assert sorted(actual_pairs) == sorted(expected_pairs)


def test_job_matches_reference_on_sample_data(spark, sample_dir, sample):
    expected = [
        row | {"fingerprint": f"{row['fingerprint']:016x}"}
        for row in plain.groups(sample)
    ]
    assert_same_rows(jobs.near_duplicates(spark, sample_dir), expected)


def test_drop_near_duplicates_shuffles_documents_once(spark, sample_dir):
    spark = new_session_with_config(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    plan = get_executed_plan(
        drop_near_duplicates(read_corpus_table(spark, sample_dir, "documents"))
    )
    assert plan[: plan.index("FileScan parquet [doc_id")].count("Exchange") == 1


def test_empty_table(spark):
    assert not collect_rows(near_duplicate_groups(documents(spark, [])))
