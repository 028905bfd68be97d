"""A random forest trained with Spark ML and evaluated as a column expression.

An expression can score the elements of an array in place, so findings do not have to be
exploded and joined back to their texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, lit, sequence, when

from seriate.llm.columns import nested_literal, let

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
_NODES_TYPE = (
    "array<struct<feature: int, threshold: double, low: int, high: int, vote: double>>"
)


@dataclass(frozen=True)
class Forest:
    """All trees as a flat node list. Leaves self-loop so every traversal can take `depth` steps."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    @classmethod
    def fit(cls, examples: DataFrame, trees: int, depth: int, seed: int) -> Forest:
        """Train a forest to predict the boolean `label` from `features`, an array of doubles."""
        training_df = examples.select(
            array_to_vector(col("features")).alias("features"),
            col("label").cast("double").alias("label"),
        )
        classifier = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed
        )
        nodes: list[dict] = []
        tree_matches = (
            _NODE_PATTERN.finditer(tree.toDebugString)
            for tree in classifier.fit(training_df).trees
        )
        return cls(
            nodes, [_add_subtree(nodes, matches) for matches in tree_matches], depth
        )

    def votes(self, features: Column) -> Column:
        """Return the fraction of trees that predict true for an array of features."""
        nodes = nested_literal(self.nodes, _NODES_TYPE)

        def average_votes(values: Column) -> Column:
            def descend(node_index: Column, _: Column) -> Column:
                node = nodes[node_index]
                return when(values[node.feature] <= node.threshold, node.low).otherwise(
                    node.high
                )

            def add_vote(total: Column, root: Column) -> Column:
                leaf = aggregate(sequence(lit(1), lit(self.depth)), root, descend)
                return total + nodes[leaf].vote

            roots = nested_literal(self.roots, "array<int>")
            return aggregate(roots, lit(0.0), add_vote) / len(self.roots)

        return let(features, average_votes)


def _add_subtree(nodes: list[dict], matches: Iterator[re.Match]) -> int:
    """Parse one subtree from Spark's preorder listing into `nodes` and return its root index."""
    feature, threshold, vote = next(matches).groups()
    index = len(nodes)
    node = {
        "feature": 0,
        "threshold": 0.0,
        "low": index,
        "high": index,
        "vote": float(vote or 0),
    }
    nodes.append(node)
    if vote is None:
        node.update(feature=int(feature), threshold=float(threshold))
        node.update(low=_add_subtree(nodes, matches), high=_add_subtree(nodes, matches))
    return index
