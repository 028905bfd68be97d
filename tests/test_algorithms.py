"""Test the operators' large-input code paths against brute-force results."""

from __future__ import annotations

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from seriate import EventOrder, Folder, GapRule
from seriate.journal import Journal
from seriate.operators import inversions
from seriate.operators.families import find_key_components
from seriate.operators.inversions import count_inversions
from seriate.operators.lookups import with_prefix_max, with_suffix_min
from seriate.operators.recurrences import SaturatingSum
from seriate.operators.sequences import (
    prune_redundant_symbols,
    frequent_patterns,
    top_paths,
)
from seriate.plans.device_patterns import TOP_SESSION_PATHS_SQL
from seriate.plans.inputs import DEVICE_ORDER, read_device_events_with_kind
from seriate.streaming.summaries import HeavyHitters
from tests.support import sequential
from tests.support.compare import assert_same_rows, query_duckdb
from tests.support.sessions import HOT_KEY_CONFIG, new_session_with_config


def test_counts_inversions_with_repeated_grid_coarsening(spark):
    randint = Random(0).randint
    points = [
        (i % 2, randint(-3000, 3000) // 20, randint(-3000, 3000), i) for i in range(400)
    ]
    points_df = spark.createDataFrame(points, "key int, x bigint, y bigint, id int")
    counts_df = count_inversions(points_df, ["key"], x_width=1, y_width=2, max_cells=10)
    expected = [0, 0]
    for (key, x, y, _), (other_key, other_x, other_y, _) in combinations(points, 2):
        expected[key] += key == other_key and (x - other_x) * (y - other_y) < 0
    assert sorted(map(tuple, counts_df.collect())) == [
        (0, 200, expected[0]),
        (1, 200, expected[1]),
    ]


def test_inversions_within_one_cell_are_counted_in_bounded_blocks(spark, monkeypatch):
    session = new_session_with_config(
        spark, HOT_KEY_CONFIG | {"spark.sql.shuffle.partitions": "1"}
    )
    original_count_within = inversions._count_within
    max_block_sizes = []

    def spy_count_within(blocks, keys):
        max_block_sizes.append(
            blocks.groupBy("block", "cut").count().agg({"count": "max"}).first()[0]
        )
        return original_count_within(blocks, keys)

    monkeypatch.setattr(inversions, "_count_within", spy_count_within)
    reversed_df = session.range(1_000).selectExpr(
        "0 AS key", "id AS x", "999 - id AS y", "id"
    )
    counts_df = count_inversions(
        reversed_df, ["key"], x_width=1_000, y_width=1_000, max_cells=100
    )
    assert counts_df.collect() == [(0, 1_000, 1_000 * 999 // 2)]
    assert max_block_sizes[0] <= 100


def test_finds_connected_components_of_chain_star_and_cycle(spark):
    chain = Random(0).sample(range(300), 300)
    edges = [*pairwise(chain), *((1500, leaf) for leaf in range(1000, 1400))]
    edges += [
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (2001, 2000),
        (3000, 3000),
        (4000, None),
    ]
    components_df = find_key_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    expected = [(key, 0) for key in range(1, 300)] + [
        (key, 1000) for key in range(1001, 1400)
    ]
    expected += [(1500, 1000), (2001, 2000), (2002, 2000)]
    assert sorted(map(tuple, components_df.collect())) == expected


def test_lookups_handle_gaps_and_extreme_values(spark):
    entries = [
        (-(2**62), 5),
        (-10, 7),
        (-10, 6),
        (0, 3),
        (9, 8),
        (10, 20),
        (2**62, -(2**63)),
    ]
    probes = [-(2**62) - 1, -11, -10, -1, 0, 8, 9, 10, 11, 5000, 2**62 + 1]
    lookup_df = spark.createDataFrame(entries, "at bigint, value bigint")
    probes_df = spark.createDataFrame([(probe,) for probe in probes], "probe bigint")
    result_df = with_prefix_max(
        probes_df, "greatest", probes_df.probe, lookup_df, width=10
    )
    result_df = with_suffix_min(
        result_df, "least", probes_df.probe, lookup_df, width=10
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (
            probe,
            max((value for at, value in entries if at <= probe), default=None),
            min((value for at, value in entries if at >= probe), default=None),
        )
        for probe in probes
    ]


@given(
    st.lists(st.integers(-150, 150), max_size=8),
    st.lists(st.integers(-150, 150), max_size=8),
)
def test_composed_saturating_sums_match_sequential_result(left_deltas, right_deltas):
    saturating_sum = SaturatingSum(0, 100)
    partials = []
    level = 0
    for deltas in left_deltas, right_deltas:
        transform = np.array([saturating_sum.identity], dtype=float)
        for delta in deltas:
            transform = saturating_sum.compose(
                transform, np.array([[delta, 0, 100]], dtype=float)
            )
            level = min(max(level + delta, 0), 100)
        partials.append(transform)
    assert np.clip(*saturating_sum.compose(*partials)[0]) == level


@given(st.lists(st.text("abcd", max_size=25), max_size=4), st.integers(1, 4))
def test_pruning_pages_preserves_subsequences(pages, max_length):
    pruned_pages = [
        symbol for page in pages for symbol in prune_redundant_symbols(page, max_length)
    ]
    pruned_sequence = prune_redundant_symbols(pruned_pages, max_length)
    expected = sequential.subsequences("".join(pages), max_length)
    assert sequential.subsequences(pruned_sequence, max_length) == expected


def test_pruned_sequence_length_is_bounded():
    assert (
        len(prune_redundant_symbols(Random(0).choices("abcdefghi", k=100_000), 5)) < 200
    )


def test_finds_patterns_in_multi_page_sessions(spark, data_dirs):
    events_df = read_device_events_with_kind(spark, data_dirs["crowded"]).where(
        "length(kind) = 5"
    )
    result_df = frequent_patterns(
        events_df, DEVICE_ORDER, GapRule(), "kind", 0.01, 3, page_rows=1
    )
    events_by_device = sequential.group_rows(
        [row.asDict() | {"t": row.t_ms} for row in events_df.distinct().collect()],
        "site",
        "device_id",
    )
    patterns = [
        pattern
        for device_events in events_by_device.values()
        for session in sequential.bursts(device_events, "event_id")
        for pattern in sequential.subsequences([event["kind"] for event in session], 3)
        - {()}
    ]
    assert {tuple(row.pattern): row.n_sessions for row in result_df.collect()} == {
        pattern: patterns.count(pattern) for pattern in patterns
    }


@pytest.mark.parametrize("limit", [2, 100])
def test_long_path_ranking_matches_reference_sql(spark, data_dirs, limit):
    events_df = read_device_events_with_kind(spark, data_dirs["awkward"])
    ranking_df = top_paths(
        events_df, DEVICE_ORDER, GapRule(), "kind", limit, short_path_bytes=6
    )
    query = f"FROM ({TOP_SESSION_PATHS_SQL}) WHERE place <= {limit}"
    expected = query_duckdb(query, data_dirs["awkward"])
    assert_same_rows(
        ranking_df.toDF("place", "kind_path", "n_sessions", "n_devices"), expected
    )


def test_min_support_threshold_is_inclusive(spark):
    events_df = spark.range(100).selectExpr(
        "id AS key", "0L AS t_ms", "if(id < 7, 'a', 'b') AS s"
    )
    result_df = frequent_patterns(events_df, EventOrder("key"), GapRule(), "s", 0.07, 2)
    assert sorted(row.n_sessions for row in result_df.collect()) == [7, 93]


def test_heavy_hitters_state_is_bounded_with_high_key_cardinality(spark, tmp_path):
    heavy_hitters = HeavyHitters(["key"], counters=20)
    journal = Journal(Folder(spark, tmp_path))
    batch_df = spark.range(5000).selectExpr("if(id % 10 = 0, NULL, id % 400) AS key")
    for batch_id in range(3):
        with journal.step(f"batch={batch_id}") as step:
            heavy_hitters.apply(step, batch_df)
        assert journal.state("counters").count() <= 20
    [(key, n_events, n_total)] = heavy_hitters.report(
        journal, batch_df, share=0.1
    ).collect()
    assert (key, n_total) == (None, 15_000)
    assert 1500 - 15_000 / 21 <= n_events < 1500
