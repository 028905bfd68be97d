"""Find the connected components of keys linked by any number of renames.

This is the large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce
and Beyond" (SoCC 2014). Long chains collapse in a logarithmic number of iterations, the number of
edges never grows, and a component is only ever aggregated with `min`, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from seriate.sources.folders import materialize


def find_key_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each linked `key` to its `family`, the minimum key in its connected component.

    Unlinked keys and the minimum key of each component are omitted.
    """
    edges = links.where(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("key"), least(src_col, dst_col).alias("family")
    )
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _has_converged(edges):
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum key that its target points to, if any."""
    joined_df = _with_min_target(edges, of="family")
    return joined_df.select(
        "key", coalesce("least", "family").alias("family")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each key's edge to its minimum target, and link its other targets to that minimum."""
    joined_df = _with_min_target(edges, of="key")
    source = when(col("family") == col("least"), col("key")).otherwise(col("family"))
    return joined_df.select(
        source.alias("key"), col("least").alias("family")
    ).distinct()


def _with_min_target(edges: DataFrame, of: str) -> DataFrame:
    # Keys are never null here. The null-safe join forces a dedicated shuffle on both sides, which
    # adaptive query execution needs in order to split the partition of a skewed key.
    min_targets = edges.groupBy(col("key").alias("source")).agg(
        F.min("family").alias("least")
    )
    return edges.join(min_targets, col(of).eqNullSafe(col("source")), "left")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every source key appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, key, true, family, false) AS (key, points)")
    degrees = endpoints.groupBy("key").agg(
        bool_or("points").alias("points"), count("*").alias("n")
    )
    return degrees.where(col("points") & (col("n") > 1)).isEmpty()
