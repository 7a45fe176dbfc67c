"""Groups near duplicates into connected components without materializing every edge of a large component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tenantframe.operators.graph import connected_components
from tenantframe.operators.joins import lookup
from tenantframe.sources.workspace import materialize


class SpanningForest:
    """Union-find that reduces a task's edges among ``size`` nodes to fewer than ``size``, preserving connectivity."""

    def __init__(self, size: int):
        self._root = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        root = self._root
        while (disjoint := root[left] != root[right]).any():
            left = root[left[disjoint]]
            right = root[right[disjoint]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparent := root[root]) != root).any():
                root = grandparent
        self._root = root

    def roots(self) -> np.ndarray:
        """Return each node's root, which is the smallest index in its component."""
        return self._root


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` and ``component_id`` to ``(node, first_id)`` rows, given ``(a, b)`` edges between nodes.

    ``component`` is a representative node, and ``component_id`` is the component's smallest non-null ``first_id``.
    Both DataFrames are scanned several times, so materialize them first.
    """
    connected_df = materialize(
        lookup(
            connected_components(edges),
            nodes.select("node", "first_id"),
            "node",
            "inner",
        )
    )
    min_ids_df = connected_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels_df = lookup(connected_df.drop("first_id"), min_ids_df, "component", "inner")
    label_columns = {
        "component": coalesce("component", "node"),
        "component_id": coalesce("component_id", "first_id"),
    }
    return lookup(nodes, labels_df, "node").withColumns(label_columns)
