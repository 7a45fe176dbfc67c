"""Graph algorithms over linked rows. Each takes a number of iterations logarithmic in the path length.

Every iteration is materialized to shared storage, which truncates the lineage and limits the cost of a lost executor
to one iteration.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, xxhash64

from tenantframe.operators.joins import lookup, union_all
from tenantframe.session import map_batches
from tenantframe.sources.workspace import materialize

_JUMPS_PER_PASS = 3
_BATCHES_PER_LOCAL_GRAPH = 100


def find_nearest_marked_ancestor(nodes_df: DataFrame) -> DataFrame:
    """Find the nearest marked ancestor of each ``(node, parent, marked)`` row by pointer jumping.

    Returns ``(node, target, hops)`` for the nodes that reach one, including marked nodes at 0 hops. A null
    or unknown parent ends the traversal, and a cycle without a marked node produces no rows.
    """
    paths_df = nodes_df.filter("marked OR parent IS NOT NULL").selectExpr(
        "node",
        "if(marked, node, parent) AS target",
        "if(marked, 0L, 1L) AS hops",
        "marked AS arrived",
    )
    resolved_dfs = [paths_df.filter("arrived")]
    hop_limit = 1
    while True:
        jumps_df = union_all([*resolved_dfs[:-1], paths_df]).toDF(
            "via", "beyond", "more", "arrives"
        )
        pending_df = paths_df.filter("NOT arrived")
        for _ in range(_JUMPS_PER_PASS):
            pending_df = lookup(
                pending_df, jumps_df, {"target": "via"}, "inner"
            ).selectExpr(
                "node", "beyond AS target", "hops + more AS hops", "arrives AS arrived"
            )
        paths_df = materialize(pending_df)
        resolved_dfs.append(paths_df.filter("arrived"))
        hop_limit *= _JUMPS_PER_PASS + 1
        # All paths shorter than hop_limit are resolved. If none has hop_limit - 1 hops, no longer path can exist.
        if resolved_dfs[-1].filter(col("hops") == hop_limit - 1).isEmpty():
            return union_all(resolved_dfs).drop("arrived")


def follow_chains(start_nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from the start nodes along ``(node, next)`` edges, including the start nodes.

    Edges must not form cycles, and chains from different start nodes must not overlap.
    """
    visited_dfs = [materialize(start_nodes_df.select("node"))]
    jumps_df = materialize(edges_df.filter("next IS NOT NULL").select("node", "next"))
    while True:
        new_nodes_df = materialize(
            union_all(visited_dfs).join(jumps_df, "node").selectExpr("next AS node")
        )
        if new_nodes_df.isEmpty():
            return union_all(visited_dfs)
        visited_dfs.append(new_nodes_df)
        next_jumps_df = jumps_df.selectExpr("node AS via", "next AS beyond")
        jumps_df = materialize(
            lookup(jumps_df, next_jumps_df, {"next": "via"}, "inner").selectExpr(
                "node", "beyond AS next"
            )
        )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of an ``(a, b)`` edge; ``component`` is a member node's ID.

    Each iteration contracts every node into the node with the lowest random rank that any task finds it connected
    to, and keeps only the edges between different contracted nodes. This shrinks both path and star graphs by
    a constant factor.
    """
    mapping_dfs = []
    for seed in itertools.count():
        ranked_df = edges_df.select(
            "a",
            "b",
            *(
                xxhash64(lit(seed), endpoint).alias(f"{endpoint}_rank")
                for endpoint in "ab"
            ),
        )
        local_labels_df = map_batches(
            ranked_df, _local_components, "node bigint, component bigint, rank bigint"
        )
        mapping_df = materialize(
            local_labels_df.groupBy("node").agg(
                min_by("component", "rank").alias("component")
            )
        )
        mapping_dfs.append(mapping_df)
        for endpoint in "ab":
            edges_df = (
                lookup(edges_df, mapping_df, {endpoint: "node"})
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        edges_df = (
            edges_df.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges_df = materialize(edges_df)
        if edges_df.isEmpty():
            break
    labels_df = mapping_dfs.pop()
    for mapping_df in reversed(mapping_dfs):
        final_labels_df = labels_df.selectExpr("node AS merged", "component AS final")
        labels_df = lookup(mapping_df, final_labels_df, {"component": "merged"})
        labels_df = labels_df.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels_df


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-ranked node connected to it within a bounded chunk of edges."""
    for chunk in itertools.batched(batches, _BATCHES_PER_LOCAL_GRAPH):
        a, b, a_rank, b_rank = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        # The 64-bit hash of a single 64-bit value is one-to-one, so ranks uniquely identify nodes.
        ranks, first_indices, endpoints = np.unique(
            np.r_[a_rank, b_rank], return_index=True, return_inverse=True
        )
        nodes = np.r_[a, b][first_indices].astype(np.int64)
        root = np.arange(len(ranks))
        left, right = np.split(endpoints, 2)
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
            left, right = root[left], root[right]
        yield pa.record_batch(
            [nodes, nodes[root], ranks[root]], names=["node", "component", "rank"]
        )
