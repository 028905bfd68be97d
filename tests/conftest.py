from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.made_up import (
    generate_edge_case_tables,
    filter_to_first_midnight,
    with_key_and_time_skew,
    write_tables,
)
from tests.support.sessions import start_spark

_CONCURRENT_CASES = 6


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_spark()


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory) -> dict[str, str]:
    """Map dataset names to directories, for both stored samples and synthetic data."""
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    synthetic_dir = tmp_path_factory.mktemp("tables")
    return {
        "sf0.001": str(samples_dir / "sf0.001"),
        "sf0.01": str(samples_dir / "sf0.01"),
        "awkward": write_tables(
            synthetic_dir / "awkward", **generate_edge_case_tables(seed=0)
        ),
        "crowded": write_tables(
            synthetic_dir / "crowded",
            **with_key_and_time_skew(generate_edge_case_tables(seed=1)),
        ),
        "one night": write_tables(
            synthetic_dir / "one night",
            **filter_to_first_midnight(generate_edge_case_tables(seed=2)),
        ),
        "empty": write_tables(synthetic_dir / "empty"),
    }


@pytest.fixture(scope="session")
def _pool() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    pool = ThreadPoolExecutor(_CONCURRENT_CASES)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def concurrently(request, _pool) -> Callable:
    """Call a function with this test's parameters and return its result.

    On small tables, query planning dominates a Spark job's runtime. The first case of a parametrized
    test therefore submits all selected cases to a thread pool, and the rest collect their results.
    """
    pool, futures = _pool

    def run_case(func: Callable):
        for case in request.session.items:
            if case.function is request.function and case.nodeid not in futures:
                futures[case.nodeid] = pool.submit(func, **case.callspec.params)
        return futures[request.node.nodeid].result()

    return run_case
