"""Compute connected components from an edge list."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.tasks import Columns, map_groups
from patronage.operators.skew import join_skewed_to_summary
from patronage.sources.scratch import delete_materialized, materialize

EDGE_SCHEMA = "node long, other long"


def stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the node ids and the smallest id in each node's component, ignoring self-loops."""
    not_self_loop = left != right
    ids, edges = np.unique(
        np.concatenate([left[not_self_loop], right[not_self_loop]]), return_inverse=True
    )
    edges = edges.reshape(2, -1)
    parent = np.arange(len(ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    return ids, ids[parent]


def connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` in ``links (node, other)`` with the smallest id in its component.

    Nodes with only self-loops are omitted. The algorithm alternates two steps: each task contracts
    its bucket of edges into star graphs, then pointer jumping replaces each edge's smaller endpoint
    with that endpoint's smallest neighbour, halving the remaining path lengths. Contracted edges
    are partitioned by their larger endpoint, so the centre of a large star does not become a hot
    key. Each iteration is materialized to avoid recomputation if an executor is lost.
    """
    links = checkpoint = materialize(links.select("node", "other"), "links")
    bucket_hash = F.xxhash64("node", "other")
    while True:
        num_buckets = max(1, math.ceil(links.count() / links_per_task))
        bucketed = links.withColumn("share", F.pmod(bucket_hash, F.lit(num_buckets)))
        contracted = materialize(
            map_groups(bucketed, ["share"], _contract_edges, EDGE_SCHEMA), "stars"
        )
        delete_materialized(checkpoint)
        if num_buckets == 1:
            return contracted.toDF("node", "component")

        links = contracted.filter(F.col("node") != F.col("other"))
        parents = links.groupBy(F.col("node").alias("other")).agg(
            F.min("other").alias("lowest"), F.max("other").alias("highest")
        )
        checkpoint = materialize(
            join_skewed_to_summary(links, parents, ["other"], "left"), "links"
        )
        multi_parent_nodes = parents.filter(F.col("lowest") != F.col("highest"))
        if (
            checkpoint.filter(F.col("lowest").isNotNull()).isEmpty()
            and multi_parent_nodes.isEmpty()
        ):
            return contracted.distinct().toDF("node", "component")
        delete_materialized(contracted)
        links = checkpoint.select("node", F.coalesce("lowest", "other").alias("other"))
        bucket_hash = F.xxhash64("node")


def _contract_edges(links: pa.Table) -> Columns:
    return stars(links["node"].to_numpy(), links["other"].to_numpy())
