"""Near-duplicate detection for embeddings using NN-descent.

1. Random projection trees initialize a neighbour list for every vector.
2. Neighbours of neighbours are compared and the lists are updated until no new edge is found.
   A list whose entries all meet the similarity threshold is saturated, and its capacity doubles.
3. A component is dense if it contains a list that is saturated at maximum capacity, or a vector
   with more edges in one leaf than the per-leaf candidate limit. Edges in dense components are
   counted exactly without being materialized, so list capacity never caps the result. Before
   counting, each dense component is expanded with nearby matching vectors until it stops growing.
4. Recall is measured by brute force on two samples: one of all vectors and one of vectors outside
   dense components. If either recall is too low, more trees are added and the descent continues.

Every edge is based on a cosine similarity computed in double precision, never on an estimate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.arrays import concat_ranges, find_run_boundaries
from patronage.llm.components import EDGE_SCHEMA, connected_components, stars
from patronage.llm.tasks import (
    Columns,
    add_batch_columns,
    deterministic_rand,
    map_batches,
    map_groups,
)
from patronage.operators.skew import join_skewed_to_summary
from patronage.sources.scratch import delete_materialized, materialize

_CANDIDATE_SCHEMA = "node long, other long, cosine double"
_CODE_BITS = 48
_SEEDS_PER_TASK = 50_000
_NEIGHBOURHOOD_ROWS = 256
_TILE_ROWS = 1024
_ANGLE_TOLERANCE = 1e-6


class RecallError(RuntimeError):
    """Raised when the audited recall is still below the minimum after all attempts."""


@dataclass(frozen=True)
class NNDescentConfig:
    """Similarity threshold and search parameters for NN-descent.

    Two vectors share an edge if their cosine similarity is at least ``threshold``. Neighbour lists
    start with ``neighbours`` entries and double up to ``doublings`` times. The ``leaf_size``
    vectors in each leaf are compared pairwise. If ``trees`` is unset, it scales with the table size
    so that the trees alone find 99% of the pairs at the threshold. Recall is measured by brute
    force on ``audit_rows`` vectors, and on as many outside dense components. Both samples must
    reach ``min_recall`` within ``attempts`` attempts.
    """

    threshold: float = 0.95
    neighbours: int = 6
    doublings: int = 2
    leaf_size: int = 256
    trees: int | None = None
    audit_rows: int = 2000
    min_recall: float = 0.95
    attempts: int = 4

    def trees_for(self, num_vectors: int) -> int:
        """Return the initial number of trees for a table of ``num_vectors`` vectors."""
        same_side_prob = 1 - math.acos(self.threshold) / math.pi
        same_leaf_prob = 0.9 * same_side_prob ** math.log2(
            max(1, 4 * num_vectors / self.leaf_size)
        )
        return self.trees or max(
            8, math.ceil(math.log(0.01) / math.log1p(-same_leaf_prob))
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` per row of ``embeddings (vec_id, embedding)``.

    ``n_links`` is the number of other vectors that match directly. ``component_id`` is the smallest
    id in the connected component, and that vector is marked ``kept``. ``audit_recall`` is the mean
    fraction of true edges found per audited vector, or 1 if no audited vector has an edge.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no edges. Rows
    with a null id also have no edges and are kept. Vectors of different dimensions never match.
    Duplicate ids count once, using their smallest valid vector. Other columns are ignored.
    """
    vectors = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid = vectors.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    valid = materialize(
        valid.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors"
    )
    nodes = valid.groupBy("vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    nodes = materialize(nodes, "distinct-vectors")

    node_stats, recall = _search_neighbours(nodes, config)
    stats_by_id = valid.join(nodes, "vector").drop("vector").join(node_stats, "node")
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select("vec_id")
        .join(stats_by_id, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce(F.col("linked_rows") + F.col("copies") - 1, F.lit(0)).alias(
                "n_links"
            ),
            component.alias("component_id"),
            component.eqNullSafe(F.col("vec_id")).alias("kept"),
            F.lit(recall).alias("audit_recall"),
        )
    )


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize the vectors in double precision, zero-padding them to the largest dimension."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _search_neighbours(
    nodes: DataFrame, config: NNDescentConfig
) -> tuple[DataFrame, float]:
    """Return the component and edge counts of each distinct vector, and the audited recall."""
    num_nodes = nodes.count()
    true_degrees = _compute_true_degrees(nodes, nodes, config)
    graph = leaf_edges = None
    tree_ids = range(config.trees_for(num_nodes))
    recall = 0.0
    for _ in range(config.attempts):
        seeds = materialize(
            _seed_candidates(nodes, num_nodes, tree_ids, config), "seeds"
        )
        new_leaf_edges = seeds.filter(F.col("cosine").isNull()).select("node", "other")
        leaf_edges = (
            new_leaf_edges if leaf_edges is None else leaf_edges.union(new_leaf_edges)
        )
        graph = _merge_candidates(
            graph, seeds.filter(F.col("cosine").isNotNull()), config
        )
        graph = _run_nn_descent(graph, nodes, config)
        node_stats = materialize(
            _count_edges(graph, leaf_edges, nodes, config), "vector-links"
        )
        recall = overall_recall = _compute_recall(true_degrees, node_stats)
        # Dense components are counted exactly, so the overall mean could mask low recall elsewhere.
        if not node_stats.filter("dense").isEmpty():
            sparse_nodes = nodes.join(node_stats.filter("dense"), "node", "left_anti")
            if not sparse_nodes.isEmpty():
                recall = min(
                    overall_recall,
                    _compute_recall(
                        _compute_true_degrees(sparse_nodes, nodes, config), node_stats
                    ),
                )
        if recall >= config.min_recall:
            return node_stats, overall_recall
        tree_ids = range(tree_ids.stop, 3 * tree_ids.stop)
    raise RecallError(f"recall is {recall:.3f} after {config.attempts} attempts")


def _seed_candidates(
    nodes: DataFrame, num_nodes: int, tree_ids: range, config: NNDescentConfig
) -> DataFrame:
    """Generate candidates from tree leaves: chunks of vectors sorted by random-hyperplane hash.

    Rows with a null cosine preserve each leaf's full connectivity, which bounded lists cannot.
    Rows where ``other`` is also null flag a saturated vector: one with more edges than candidates.
    """

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            normalized = normalize_vectors(batch["vector"])
            for tree_id in tree_ids:
                planes = np.random.default_rng(tree_id).standard_normal(
                    (normalized.shape[1], _CODE_BITS)
                )
                codes = (normalized @ planes > 0) @ (1 << np.arange(_CODE_BITS))
                yield np.full(len(normalized), tree_id), codes, batch["node"], batch[
                    "vector"
                ]

    def compare_within_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, member_idx, cosines in _iter_group_similarities(
            batches, config.leaf_size
        ):
            ids = rows["node"].to_numpy()[member_idx]
            # Besides the edges, the nearest neighbour from each leaf is enough to fill a list.
            max_cosines = cosines.max(axis=2, keepdims=True)
            cosines[cosines < np.minimum(max_cosines, config.threshold)] = -np.inf
            yield _best(ids, cosines, config.neighbours)
            is_edge = cosines >= config.threshold
            leaf, left, right = np.nonzero(is_edge)
            node, root = stars(ids[leaf, left], ids[leaf, right])
            yield node, root, pa.nulls(len(node))
            saturated = ids[is_edge.sum(axis=2) > config.neighbours]
            yield saturated, pa.nulls(len(saturated)), pa.nulls(len(saturated))

    num_partitions = max(1, math.ceil(num_nodes * len(tree_ids) / _SEEDS_PER_TASK))
    vector_type = nodes.schema["vector"].dataType.simpleString()
    hashed = map_batches(
        nodes, hash_vectors, f"tree long, code long, node long, vector {vector_type}"
    )
    hashed = hashed.withColumn(
        "group", F.shiftleft("tree", 32) + F.size("vector")
    ).drop("tree")
    sort_keys = ("group", "code", "node")
    ordered = hashed.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return map_batches(ordered, compare_within_leaves, _CANDIDATE_SCHEMA)


def _run_nn_descent(
    graph: DataFrame, nodes: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Compare each vector's forward and reverse neighbours pairwise until no new edge is found.

    The first iteration covers all vectors; later ones cover only those that just gained an edge.
    """

    def local_join(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, member_idx, cosines in _iter_group_similarities(
            batches, _NEIGHBOURHOOD_ROWS
        ):
            ids = rows["node"].to_numpy()[member_idx]
            cutoff = rows["floor"].to_numpy()[member_idx]
            is_new = rows["fresh"].to_numpy(zero_copy_only=False)[member_idx]
            skip = ~(is_new[:, :, None] | is_new[:, None, :]) | (
                ids[:, :, None] == ids[:, None, :]
            )
            cosines[skip | (cosines <= cutoff[:, :, None])] = -np.inf
            yield _best(ids, cosines, config.neighbours << config.doublings)

    active_nodes = None
    while True:
        # Skip reverse neighbours for dense lists: they all point to the same few hub vectors,
        # and their edges are counted exactly anyway.
        reverse_neighbours = graph.filter(~F.col("dense")).select(
            "other", "node", "fresh"
        )
        neighbourhoods = graph.select("node", "other", "fresh").union(
            reverse_neighbours
        )
        neighbourhoods = neighbourhoods.toDF("group", "node", "fresh")
        if active_nodes is not None:
            neighbourhoods = neighbourhoods.join(active_nodes, "group", "left_semi")
        cutoffs = graph.filter(F.col("rank") == 1).select("node", "floor")
        vectors = (
            nodes.join(cutoffs, "node", "left")
            .fillna(-math.inf, ["floor"])
            .drop("copies")
        )
        vectors = materialize(vectors, "list-floors")
        partitioned = neighbourhoods.join(vectors, "node").repartition("group")
        candidates = map_batches(
            partitioned.sortWithinPartitions("group", "node"),
            local_join,
            _CANDIDATE_SCHEMA,
        )
        previous_graph = graph
        graph = _merge_candidates(graph, candidates, config)
        delete_materialized(previous_graph, vectors)
        new_edges = graph.filter(F.col("fresh") & (F.col("cosine") >= config.threshold))
        if new_edges.isEmpty():
            return graph
        active_nodes = new_edges.select(
            F.explode(F.array("node", "other")).alias("group")
        ).distinct()


def _iter_group_similarities(
    batches: Iterator[pa.RecordBatch], max_group_size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield the rows, member indices and pairwise cosines for each stack of equal-sized groups.

    Input must be sorted by ``group``. Groups larger than ``max_group_size`` are split into chunks.
    """

    def stack_by_size(rows: pa.RecordBatch, bounds: np.ndarray):
        normalized = normalize_vectors(rows["vector"])
        sizes = np.diff(bounds)
        for size in np.unique(sizes[sizes > 1]):
            member_idx = bounds[:-1][sizes == size, None] + np.arange(size)
            vectors = normalized[member_idx]
            cosines = vectors @ vectors.transpose(0, 2, 1)
            cosines[:, np.arange(size), np.arange(size)] = -np.inf
            yield rows, member_idx, cosines

    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        sizes = np.diff(find_run_boundaries(rows["group"].to_numpy()))
        starts = np.flatnonzero(
            concat_ranges(np.zeros_like(sizes), sizes) % max_group_size == 0
        )
        carryover = [rows[int(starts[-1]) :]]
        yield from stack_by_size(rows, starts)
    for rows in carryover:
        yield from stack_by_size(rows, np.array([0, len(rows)]))


def _best(ids: np.ndarray, cosines: np.ndarray, k: int) -> Columns:
    """Return the top ``k`` neighbours of each group member, skipping pairs masked with ``-inf``."""
    cutoff_idx = max(0, ids.shape[1] - k)
    cutoff = np.partition(cosines, cutoff_idx, axis=2)[:, :, cutoff_idx, None]
    group, left, right = np.nonzero((cosines >= cutoff) & (cosines > -np.inf))
    return ids[group, left], ids[group, right], cosines[group, left, right]


def _merge_candidates(
    graph: DataFrame | None, candidates: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Merge candidates into the neighbour lists, returning one row per list entry.

    ``floor`` is the cosine that a later candidate must exceed to enter the list.
    """
    entries = candidates.withColumn("fresh", F.lit(True))
    if graph is not None:
        entries = entries.union(graph.select("node", "other", "cosine", F.lit(False)))
    entries = entries.repartition("node").groupBy("node", "other")
    entries = entries.agg(
        F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh")
    )

    rank_window = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    node_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    edge_count = F.count_if(F.col("cosine") >= config.threshold).over(node_window)
    capacity = F.lit(config.neighbours)
    for list_size in (
        config.neighbours << doubling for doubling in range(config.doublings)
    ):
        capacity = F.when(F.col("links") >= list_size, 2 * list_size).otherwise(
            capacity
        )
    is_dense = F.col("links") >= config.neighbours << config.doublings
    is_full = F.count("*").over(node_window) == capacity
    cutoff = (
        F.when(is_dense, math.inf)
        .when(is_full, F.min("cosine").over(node_window))
        .otherwise(-math.inf)
    )
    ranked = entries.withColumns(
        {"rank": F.row_number().over(rank_window), "links": edge_count}
    )
    ranked = ranked.filter(F.col("rank") <= capacity).withColumns(
        {"floor": cutoff, "dense": is_dense}
    )
    return materialize(ranked.drop("links"), "neighbour-lists")


def _count_edges(
    graph: DataFrame, leaf_edges: DataFrame, nodes: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Return ``node, degree, linked_rows, component, dense`` for each node.

    ``degree`` counts the distinct adjacent vectors; ``linked_rows`` includes their duplicates.
    """
    edges = graph.filter(F.col("cosine") >= config.threshold).select("node", "other")
    saturated = graph.filter(F.col("dense") & (F.col("rank") == 1)).select("node")
    saturated = saturated.union(
        leaf_edges.filter(F.col("other").isNull()).select("node")
    )
    assigned = _assign_components(
        edges.union(leaf_edges.dropna()), saturated, graph, nodes, config
    )
    components = assigned.select("node", "component", "dense")

    sparse_nodes = assigned.filter(F.col("dense").isNull()).select(
        F.col("node").alias("other"), "copies"
    )
    sparse_edges = (
        edges.union(edges.select("other", "node"))
        .distinct()
        .join(sparse_nodes, "other")
    )
    counts = sparse_edges.select(
        "node", F.lit(1).alias("degree"), F.col("copies").alias("linked_rows")
    )
    if not (dense_nodes := assigned.filter("dense").drop("dense")).isEmpty():
        counts = counts.union(_count_dense_edges(dense_nodes, config.threshold))
    count_cols = ["degree", "linked_rows"]
    counts = counts.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    node_stats = (
        nodes.select("node")
        .join(counts, "node", "left")
        .join(components, "node", "left")
    )
    return node_stats.fillna(0, count_cols).withColumn(
        "component", F.coalesce("component", "node")
    )


def _assign_components(
    edges: DataFrame,
    saturated: DataFrame,
    graph: DataFrame,
    nodes: DataFrame,
    config: NNDescentConfig,
) -> DataFrame:
    """Assign each connected node a ``component``, flagged ``dense`` if any member is saturated.

    A dense component fills its leaves and accepts no candidates, so both the trees and the descent
    are likely to miss a vector that matches only a few of its members. Those edges are found here.
    """
    while True:
        components = connected_components(edges)
        dense_flags = components.join(saturated, "node", "left_semi").withColumn(
            "dense", F.lit(True)
        )
        dense_flags = dense_flags.groupBy("component").agg(
            F.max("dense").alias("dense")
        )
        assigned = join_skewed_to_summary(
            nodes.join(components, "node"), dense_flags, ["component"], "left"
        )
        assigned = materialize(assigned, "linked-vectors")
        if (
            members := assigned.filter("dense").select("component", "node", "vector")
        ).isEmpty():
            return assigned
        if (
            external_edges := _find_external_edges(members, graph, nodes, config)
        ).isEmpty():
            return assigned
        delete_materialized(assigned)
        edges = components.toDF("node", "other").union(external_edges)


def _find_external_edges(
    members: DataFrame, graph: DataFrame, nodes: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Return ``node, other`` edges connecting dense components to matching external vectors.

    Members are bucketed into shells by their angle to the centroid. Two vectors whose angles differ
    by more than the threshold angle cannot match, so an external vector is compared only with the
    shells in range.
    """
    max_angle = math.acos(config.threshold) + _ANGLE_TOLERANCE
    centroids = materialize(_compute_centroids(members), "dense-means")

    def with_angle(df: DataFrame) -> DataFrame:
        df = join_skewed_to_summary(df, centroids, ["component"])
        inputs = [F.col("vector"), F.col("mean")]
        return add_batch_columns(
            df, inputs, lambda: _compute_angles, "angle double"
        ).drop("mean")

    keys = ["component", "shell"]
    membership = members.select("node", "component")
    members = with_angle(members).withColumn(
        "shell", F.floor(2 * F.col("angle") / max_angle)
    )
    members = materialize(members, "dense-shells")
    angle_bounds = (F.min("angle") - max_angle).alias("nearest"), (
        F.max("angle") + max_angle
    ).alias("farthest")
    component_bounds = members.groupBy("component").agg(
        *angle_bounds, F.count("*").alias("size")
    )

    # Components larger than a leaf are compared with every vector in range. Smaller ones can be too
    # numerous for a full table scan, so they are compared only with their neighbours in the graph.
    large_components = component_bounds.filter(F.col("size") > config.leaf_size).join(
        centroids, "component"
    )
    neighbours = graph.select("node", "other").union(graph.select("other", "node"))
    candidates = neighbours.join(membership.toDF("other", "component"), "other").select(
        "node", "component"
    )
    if not large_components.isEmpty():
        candidates = candidates.union(
            _find_candidate_components(nodes, large_components)
        )
    candidates = candidates.distinct().join(
        membership, ["node", "component"], "left_anti"
    )
    candidates = with_angle(candidates.join(nodes.drop("copies"), "node"))
    candidates = join_skewed_to_summary(
        candidates, members.groupBy(*keys).agg(*angle_bounds), ["component"]
    )
    candidates = candidates.filter(
        F.col("angle").between(F.col("nearest"), F.col("farthest"))
    )
    candidates = materialize(candidates.select(members.columns), "outer-vectors")

    external_edges = _compare_all_pairs(
        candidates,
        members,
        keys,
        partial(_find_tile_edges, config.threshold),
        EDGE_SCHEMA,
    )
    delete_materialized(centroids, members, candidates)
    return external_edges


def _find_candidate_components(
    nodes: DataFrame, component_bounds: DataFrame
) -> DataFrame:
    """Pair each ``node`` with each ``component`` whose centroid is within angle ``farthest``."""

    def find_pairs_in_range(tile: pa.Table) -> Columns:
        probes, centroids, cosines = _compute_tile_cosines(tile)
        min_cosines = (
            np.cos(np.minimum(centroids["farthest"].to_numpy(), math.pi))
            - _ANGLE_TOLERANCE
        )
        probe_idx, centroid_idx = np.nonzero(cosines >= min_cosines)
        return (
            probes["node"].to_numpy()[probe_idx],
            centroids["node"].to_numpy()[centroid_idx],
        )

    length = F.size("vector").alias("length")
    centroids = component_bounds.select("component", "mean", "farthest").toDF(
        "node", "vector", "farthest"
    )
    probes = nodes.select("node", "vector", length)
    schema = "node long, component long"
    return _compare_all_pairs(
        probes, centroids.select("*", length), ["length"], find_pairs_in_range, schema
    )


def _compare_all_pairs(
    probes: DataFrame,
    members: DataFrame,
    keys: list[str],
    compare_tile: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Tile the probe-member pairs of each key, apply ``compare_tile`` and materialize the result."""
    probe_blocks, member_blocks = (
        df.groupBy(*keys).agg(F.ceil(F.count("*") / _TILE_ROWS).alias(name))
        for df, name in ((probes, "lots"), (members, "blocks"))
    )
    block_counts = materialize(probe_blocks.join(member_blocks, keys), "tile-counts")
    tiles = _assign_tiles(
        probes.join(block_counts, keys), "lots", "blocks", True
    ).unionByName(
        _assign_tiles(members.join(block_counts, keys), "blocks", "lots", False),
        allowMissingColumns=True,
    )
    result = materialize(
        map_groups(tiles, [*keys, "lots", "blocks"], compare_tile, schema), "tiles"
    )
    delete_materialized(block_counts)
    return result


def _assign_tiles(
    df: DataFrame, block_col: str, other_block_col: str, is_probe: bool
) -> DataFrame:
    """Hash each row into one block on its side and replicate it for every block on the other.

    ``block_col`` and ``other_block_col`` hold block counts on input and block indices on output.
    """
    return df.select(
        *df.drop(block_col, other_block_col).columns,
        F.lit(is_probe).alias("probe"),
        F.pmod(F.xxhash64("node"), F.col(block_col)).alias(block_col),
        F.explode(F.sequence(F.lit(0), F.col(other_block_col) - 1)).alias(
            other_block_col
        ),
    )


def _compute_tile_cosines(tile: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return a tile's probe rows, its other rows and the cosine matrix between them."""
    normalized = normalize_vectors(tile["vector"].combine_chunks())
    is_probe = tile["probe"].to_numpy()
    return (
        tile.filter(is_probe),
        tile.filter(~is_probe),
        normalized[is_probe] @ normalized[~is_probe].T,
    )


def _find_tile_edges(threshold: float, tile: pa.Table) -> Columns:
    """Return the edges between a tile's external vectors and members, contracted to star graphs."""
    probes, members, cosines = _compute_tile_cosines(tile)
    probe_idx, member_idx = np.nonzero(cosines >= threshold)
    return stars(
        probes["node"].to_numpy()[probe_idx], members["node"].to_numpy()[member_idx]
    )


def _compute_angles(left: pa.Array, right: pa.Array) -> Columns:
    return [
        np.arccos(
            np.clip(
                (normalize_vectors(left) * normalize_vectors(right)).sum(axis=1), -1, 1
            )
        )
    ]


def _dot(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute each component's ``mean`` direction, using an arbitrary one if the mean is zero."""
    centroids = (
        members.withColumn("norm", F.sqrt(_dot("vector", "vector")))
        .select("component", "norm", F.posexplode("vector").alias("axis", "value"))
        .groupBy("component", "axis")
        .agg(F.avg(F.try_divide("value", "norm")).alias("value"))
        .groupBy("component")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value"))).value.alias("mean")
        )
    )
    nonzero_mean = F.when(F.exists("mean", lambda x: x != 0), F.col("mean"))
    return centroids.withColumn(
        "mean", nonzero_mean.otherwise(F.array_repeat(F.lit(1.0), F.size("mean")))
    )


def _count_dense_edges(members: DataFrame, threshold: float) -> DataFrame:
    """Return partial counts ``node, degree, linked_rows`` for all edges within dense components.

    The core of a component is the set of vectors within half the threshold angle of its centroid.
    Core vectors all match each other, so only pairs with a non-core vector are compared, in tiles.
    """
    centroids = _compute_centroids(members)
    members = members.withColumn("norm", F.sqrt(_dot("vector", "vector")))
    centroid_cosine = F.try_divide(
        _dot("vector", "mean"), F.col("norm") * F.sqrt(_dot("mean", "mean"))
    )
    within_radius = F.coalesce(
        centroid_cosine.between(math.sqrt((1 + threshold) / 2) + 1e-9, 2), F.lit(False)
    )
    members = join_skewed_to_summary(members, centroids, ["component"]).withColumn(
        "core", within_radius
    )
    members = materialize(members.drop("mean", "norm"), "dense-vectors")

    is_core = F.col("core")
    sizes = members.groupBy("component").agg(
        F.count_if(is_core).alias("core_nodes"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_rows"),
        F.ceil(F.count("*") / _TILE_ROWS).alias("blocks"),
        F.ceil(F.count_if(~is_core) / _TILE_ROWS).alias("lots"),
    )
    members = join_skewed_to_summary(members, sizes, ["component"])
    core_counts = members.filter(is_core).select(
        "node", F.col("core_nodes") - 1, F.col("core_rows") - F.col("copies")
    )

    members = members.drop("core_nodes", "core_rows")
    tiles = _assign_tiles(members.filter(~is_core), "lots", "blocks", True).unionByName(
        _assign_tiles(members.filter(F.col("lots") > 0), "blocks", "lots", False)
    )
    keys = ["component", "lots", "blocks"]
    schema = "node long, degree long, linked_rows long"
    return map_groups(tiles, keys, partial(_count_tile_edges, threshold), schema).union(
        core_counts
    )


def _count_tile_edges(threshold: float, tile: pa.Table) -> Columns:
    """Count a tile's edges from non-core probes to members, and from core members to probes."""
    normalized = normalize_vectors(tile["vector"].combine_chunks())
    ids, copies, is_core, is_probe = (
        tile[c].to_numpy() for c in ("node", "copies", "core", "probe")
    )
    is_edge = (normalized[is_probe] @ normalized[~is_probe].T >= threshold) & (
        ids[is_probe, None] != ids[~is_probe]
    )
    weights = np.column_stack([np.ones_like(copies), copies])
    counts = np.vstack(
        [
            is_edge @ weights[~is_probe],
            is_edge[:, is_core[~is_probe]].T @ weights[is_probe],
        ]
    )
    return np.append(ids[is_probe], ids[is_core]), counts[:, 0], counts[:, 1]


def _compute_recall(true_degrees: DataFrame, node_stats: DataFrame) -> float:
    """Return the mean fraction of true edges found per sampled vector."""
    node_recall = F.least(F.col("degree") / F.col("true_degree"), F.lit(1.0))
    return (
        true_degrees.join(node_stats, "node")
        .agg(F.coalesce(F.avg(node_recall), F.lit(1.0)))
        .first()[0]
    )


def _compute_true_degrees(
    population: DataFrame, nodes: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Count edges from a sample of ``population`` to ``nodes`` by brute force, omitting zeros."""
    oversampled = population.filter(
        deterministic_rand("node") * population.count() <= 1.5 * config.audit_rows + 30
    )
    sample = (
        oversampled.orderBy(deterministic_rand("node"))
        .limit(config.audit_rows)
        .toArrow()
    )
    sample_bc = nodes.sparkSession.sparkContext.broadcast(sample)

    def count_sample_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        ids = sample_bc.value["node"].to_numpy()
        vectors = sample_bc.value["vector"].combine_chunks()
        probes = normalize_vectors(vectors)
        lengths = pc.list_value_length(vectors).to_numpy()
        degrees = np.zeros(len(ids), np.int64)
        for batch in batches:
            for start in range(0, len(batch), _TILE_ROWS):
                rows = batch[start : start + _TILE_ROWS]
                normalized = normalize_vectors(rows["vector"])
                dim = min(normalized.shape[1], probes.shape[1])
                probe_idx, row_idx = np.nonzero(
                    probes[:, :dim] @ normalized[:, :dim].T >= config.threshold
                )
                same_length = (
                    lengths[probe_idx]
                    == pc.list_value_length(rows["vector"]).to_numpy()[row_idx]
                )
                is_edge = same_length & (
                    ids[probe_idx] != rows["node"].to_numpy()[row_idx]
                )
                degrees += np.bincount(probe_idx[is_edge], minlength=len(ids))
        yield ids[degrees > 0], degrees[degrees > 0]

    partial_counts = map_batches(nodes, count_sample_edges, "node long, links long")
    return materialize(
        partial_counts.groupBy("node").agg(F.sum("links").alias("true_degree")), "audit"
    )
