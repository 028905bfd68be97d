"""Connected components over a task's in-memory arrays or a distributed edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from seriate.sources.folders import materialize, create_scratch_folder, scratch_scope


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges in place into `roots`, which maps each node to its component's smallest node."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` pairs a `node` with a smaller `root`. Each iteration links a node's other roots to its
    minimum root and applies pointer jumping, following Kiveris et al. (2014), until only star
    graphs remain. The edge count never grows, no task collects a node's neighbours, and each
    iteration is checkpointed to the shared folder.
    """
    folder = create_scratch_folder(edges.sparkSession)
    edges = folder.store(edges.select("node", "root").distinct())
    while True:
        previous_folder = folder
        folder = create_scratch_folder(edges.sparkSession)
        with scratch_scope():
            contracted_df = folder.store(_contract_edges(edges))
        previous_folder.remove()
        edges = contracted_df.drop("moved")
        if not contracted_df.where("moved").count():
            return edges


def _contract_edges(edges: DataFrame) -> DataFrame:
    # AQE can only split the skewed join on a huge component's root if no aggregate feeds the join.
    min_roots_df = materialize(edges.groupBy("node").agg(F.min("root").alias("least")))
    is_extra_root = col("root") != col("least")
    relinked_df = edges.join(min_roots_df, "node").select(
        when(is_extra_root, col("root")).otherwise(col("node")).alias("node"),
        col("least").alias("root"),
        is_extra_root.alias("moved"),
    )
    return (
        relinked_df.join(min_roots_df.toDF("root", "above"), "root", "left")
        .groupBy("node", coalesce("above", "root").alias("root"))
        .agg(bool_or(col("moved") | col("above").isNotNull()).alias("moved"))
    )
