"""Group cards that share receipts into likely households.

Households are the connected components of the card graph. They are computed by alternating the
large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014): the edge count never grows, and long paths halve in length with each iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.receipts import prefilter_shared_receipts
from patronage.operators.scope import RECEIPT_KEYS
from patronage.operators.skew import join_skewed_to_summary
from patronage.operators.snapshots import SNAPSHOT_KEYS, attach_snapshot
from patronage.sources.scratch import delete_materialized, materialize


def build_card_edges(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build an edge from each ``card`` on a shared receipt to its minimum card ID (``anchor``).

    This gives the same components as connecting every pair, with one edge per card on a receipt.
    Only lines with a matching snapshot row are included.
    """
    receipt_cards = (
        prefilter_shared_receipts(lines)
        .select(*RECEIPT_KEYS, *SNAPSHOT_KEYS)
        .distinct()
    )
    matched_cards = attach_snapshot(
        materialize(receipt_cards, "receipt-cards"), snapshots
    )
    matched_cards = materialize(matched_cards, "known-cards")
    anchors = matched_cards.groupBy(RECEIPT_KEYS).agg(F.min("cust_id").alias("anchor"))
    return (
        join_skewed_to_summary(matched_cards, anchors, RECEIPT_KEYS)
        .select(F.col("cust_id").alias("card"), "anchor")
        .filter(F.col("card") != F.col("anchor"))
        .distinct()
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``cust_id``, ``group_id`` (the component's minimum ID) and ``group_size`` per node.

    ``edges`` must be distinct and point from a ``card`` to a smaller ``anchor``. Each iteration is
    materialized to shared storage to truncate lineage, so a lost executor costs one at most.
    """
    edges = materialize(edges, "card-links")
    while not _is_star_forest(edges):
        prev_edges = edges
        edges = materialize(_small_star(_large_star(edges)), "card-links")
        delete_materialized(prev_edges)
    component_sizes = edges.groupBy("anchor").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        join_skewed_to_summary(edges, component_sizes, ["anchor"])
        .unionByName(component_sizes.withColumn("card", F.col("anchor")))
        .select(
            F.col("card").alias("cust_id"),
            F.col("anchor").alias("group_id"),
            "group_size",
        )
    )


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("card").agg(F.min("anchor").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its anchor's minimum anchor, if there is one."""
    anchor_min_neighbors = _min_neighbors(edges).withColumnRenamed("card", "anchor")
    joined = join_skewed_to_summary(edges, anchor_min_neighbors, ["anchor"], "left")
    return joined.select("card", F.coalesce("lowest", "anchor").alias("anchor"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each card's edge to its minimum anchor, and connect its other anchors to that one."""
    source_node = F.when(F.col("anchor") == F.col("lowest"), F.col("card")).otherwise(
        F.col("anchor")
    )
    joined = join_skewed_to_summary(edges, _min_neighbors(edges), ["card"])
    return joined.select(
        source_node.alias("card"), F.col("lowest").alias("anchor")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every card has exactly one anchor and no anchor has an outgoing edge."""
    endpoints = edges.unpivot([], ["card", "anchor"], "role", "node")
    out_degree, in_degree = (
        F.count_if(F.col("role") == role) for role in ("card", "anchor")
    )
    is_unconverged = (out_degree > 1) | ((out_degree > 0) & (in_degree > 0))
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
