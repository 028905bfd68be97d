"""Spark sessions for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from seriate.operators.timeline import SKEW_THRESHOLD_SETTING

# Trigger hot-key handling on small inputs by splitting both slices and their Arrow batches.
HOT_KEY_CONFIG = {
    SKEW_THRESHOLD_SETTING: "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}

# Make AQE treat a join with a few thousand rows on one key as skewed.
SMALL_PARTITIONS_CONFIG = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# With thousands of tiny jobs, compilation and spawning `chmod` dominate the run time.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
    "-Djdk.lang.Process.launchMechanism=vfork"
)


def start_spark() -> SparkSession:
    """Start a local session in an unusual time zone to catch time-zone-dependent results."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def new_session_with_config(
    spark: SparkSession, config: dict[str, str]
) -> SparkSession:
    """Create an isolated session so that `config` doesn't affect concurrent tests."""
    session = spark.newSession()
    for key, value in config.items():
        session.conf.set(key, value)
    return session
