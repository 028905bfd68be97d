"""Apply one corpus operator to a whole table and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from seriate.llm import jobs

JOBS = (
    jobs.page_texts,
    jobs.quality_verdicts,
    jobs.near_duplicates,
    jobs.deduplicated_passages,
    jobs.benchmark_overlap,
    jobs.secret_findings,
    jobs.language_model_scores,
    jobs.token_counts,
    jobs.packed_pieces,
    jobs.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m seriate.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {job.__doc__}" for name, job in jobs_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    parser.add_argument("--result", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("seriate")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    jobs_by_name[args.job](spark, args.data).write.parquet(args.result)
