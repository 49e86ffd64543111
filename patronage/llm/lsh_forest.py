"""Near-duplicate text detection using an LSH forest over MinHash signatures.

1. Compute a signature for each text, with one byte per MinHash value, and collapse exact duplicates.
2. Sort the signatures once per tree, rotated by that tree's offset. Candidates are neighbours in
   that order with a long enough common prefix; denser regions require longer prefixes.
3. Connect candidates whose full signatures agree closely enough into candidate groups (``family``).
4. Within each group, determine all edges from the full shingle sets, using
   :mod:`patronage.llm.families`. Longer prefixes in dense regions thus lose no edges within a group.

Two texts of similarity ``s`` collide in no tree with probability ``(1 - s ** root_depth) ** trees``:
6e-5 at 0.8, and 3e-7 at 0.85. A pair exactly at the threshold fails step 3 with probability about
1e-4. Pairs below the threshold never produce an edge.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    find_run_boundaries,
    deduplicate_sorted,
)
from patronage.llm.components import EDGE_SCHEMA, connected_components, stars
from patronage.llm.families import SimilarityConfig, cluster_candidate_groups
from patronage.llm.tasks import (
    Columns,
    add_batch_columns,
    map_batches,
    clean_text,
    make_temp_column_name,
)
from patronage.llm.words import GOLDEN_RATIO_64, Shingles, Words, compute_minhashes
from patronage.sources.scratch import materialize

# A root bucket is processed in a single task unless it holds more texts than this.
_MAX_UNSPLIT_ROOT_SIZE = 1000
_NUM_SALTS = 64


@dataclass(frozen=True)
class LSHForestConfig(SimilarityConfig):
    """Near-duplicate similarity settings and LSH forest parameters.

    A region is the shortest prefix, of ``root_depth`` values or more, that at most ``region_size``
    texts share.
    """

    trees: int = 32
    root_depth: int = 6
    region_size: int = 16

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.trees <= 64):
            raise ValueError(
                "the threshold must lie in (0, 1], and there can be 1 to 64 trees"
            )

    @property
    def width(self) -> int:
        """The number of values in a signature."""
        return self.trees * self.root_depth

    @property
    def least_agreement(self) -> float:
        """The minimum fraction of matching values: four standard deviations below the threshold."""
        return self.threshold - 4 * math.sqrt(
            self.threshold * (1 - self.threshold) / self.width
        )


def find_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``docs (doc_id, text)``.

    Texts are split on whitespace, with A-Z lowercased; a text shorter than a shingle counts as one
    shingle. ``component_id`` is the smallest integer id in the connected component, and that
    document is marked ``kept``. A null, empty or blank text matches nothing. Rows that share an id
    are treated as one document with the edges of all its texts. Rows with a null id match nothing,
    have a null component and are kept. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), clean_text().alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    signature_fn = partial(_compute_signatures, forest)
    signatures = add_batch_columns(
        texts,
        [F.col("text")],
        lambda: signature_fn,
        "n_shingles long, signature binary",
    )
    signatures = materialize(signatures.drop("text"), "signatures")
    valid_signatures = signatures.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    distinct_texts, duplicate_edges = _deduplicate_exact(valid_signatures)

    indexed_texts = _build_forest(distinct_texts, forest)
    candidate_groups = connected_components(
        _find_candidate_edges(indexed_texts, forest)
    ).toDF("node", "family")
    members = indexed_texts.join(candidate_groups, "node").drop(
        "signature", "shared", "huge"
    )
    components = cluster_candidate_groups(
        members, texts.withColumnRenamed("doc_id", "node"), duplicate_edges, forest
    )
    component_id = F.coalesce("component_id", "doc_id")
    return signatures.join(
        components.toDF("doc_id", "component_id"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep one row per component from :func:`find_near_duplicates`, with all columns unchanged.

    If several rows share the kept id, one with the lexicographically greatest text is retained.
    All rows with a null id are retained.
    """
    dropped_id_col = make_temp_column_name(docs, "gone")
    row_number_col = make_temp_column_name(docs, "place")
    dropped_ids = (
        find_near_duplicates(docs, forest)
        .filter("NOT kept")
        .select(F.col("doc_id").alias(dropped_id_col))
    )
    window = Window.partitionBy("doc_id").orderBy(F.col("text").desc())
    return (
        docs.filter(F.col("doc_id").isNotNull())
        .join(dropped_ids, F.col("doc_id") == F.col(dropped_id_col), "left_anti")
        .withColumn(row_number_col, F.row_number().over(window))
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
        .union(docs.filter(F.col("doc_id").isNull()))
    )


def _compute_signatures(forest: LSHForestConfig, texts: pa.Array) -> Columns:
    shingles = Shingles(Words(texts), forest.shingle_words)
    n_shingles = np.bincount(
        deduplicate_sorted(shingles.sorted_pairs()) % len(texts), minlength=len(texts)
    )
    minhashes = compute_minhashes(
        shingles.hashes(), shingles.bounds[:-1][n_shingles > 0], forest.width
    )
    signatures = np.zeros((len(texts), forest.width), np.uint8)
    signatures[n_shingles > 0] = (minhashes * GOLDEN_RATIO_64) >> 56
    return n_shingles, to_binary_array(
        signatures, np.arange(len(texts) + 1) * forest.width
    )


def _deduplicate_exact(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts, keyed by smallest id as ``node``, and edges to their duplicates.

    Duplicates look up that id with a salted join to avoid skew. Each distinct text is replicated
    only for the salts that its duplicates use.
    """
    salted = signatures.withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(_NUM_SALTS)))
    distinct_texts = salted.groupBy("digest", "n_shingles", "signature").agg(
        F.min("doc_id").alias("node"),
        F.when(F.count("*") > 1, F.bit_or(F.expr("shiftleft(1L, salt)"))).alias(
            "salts"
        ),
    )
    distinct_texts = materialize(distinct_texts, "distinct-texts")
    representatives = (
        distinct_texts.filter(F.col("salts").isNotNull())
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))))
        .filter(F.bit_get("salts", "salt") == 1)
    )
    doc_digests = salted.select("digest", "salt", F.col("doc_id").alias("other"))
    edges = doc_digests.join(representatives, ["digest", "salt"]).select(
        "node", "other"
    )
    return distinct_texts.drop("salts"), edges.filter(F.col("node") != F.col("other"))


def _explode_trees(texts: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return one row per text and tree, with its minimum-length prefix hashed to a ``root`` bucket."""
    exploded = texts.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1)))
    )
    prefix = F.substring(
        "signature", F.col("tree") * forest.root_depth + 1, forest.root_depth
    )
    return exploded.withColumn("root", F.xxhash64("tree", prefix))


def _build_forest(distinct_texts: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return the texts that share a root bucket with another. Most share none and skip the sort.

    ``shared`` and ``huge`` are bitmasks with one bit per tree. ``centrality`` is the total size of
    a text's root buckets, and is highest for the text that the rest of its cluster was derived from.
    """
    roots = _explode_trees(distinct_texts, forest).select("node", "tree", "root")
    root_sizes = materialize(
        roots.groupBy("root").count().filter(F.col("count") > 1), "shared-roots"
    )
    tree_bit = F.expr("shiftleft(1L, tree)")
    node_stats = (
        roots.join(root_sizes, "root")
        .groupBy("node")
        .agg(
            F.bit_or(tree_bit).alias("shared"),
            F.bit_or(F.when(F.col("count") > _MAX_UNSPLIT_ROOT_SIZE, tree_bit)).alias(
                "huge"
            ),
            F.sum("count").alias("centrality"),
        )
    )
    return materialize(distinct_texts.join(node_stats, "node"), "planted-texts")


def _find_candidate_edges(
    indexed_texts: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Return candidate edges from all trees. Oversized root buckets are range-partitioned."""
    doubled_signature = F.concat("signature", "signature")
    sort_key = F.substring(
        doubled_signature, F.col("tree") * forest.root_depth + 1, forest.width
    )
    is_oversized = F.bit_get("huge", "tree") == 1
    sorted_rows = (
        _explode_trees(indexed_texts, forest)
        .filter(F.bit_get("shared", "tree") == 1)
        .select(
            "root",
            sort_key.alias("key"),
            "node",
            "centrality",
            is_oversized.alias("huge"),
        )
        .repartitionByRange(
            "root", *(F.when(F.col("huge"), F.col(c)) for c in ("key", "node"))
        )
        .sortWithinPartitions("root", "key", "node")
    )
    return map_batches(sorted_rows, partial(_scan_sorted_batches, forest), EDGE_SCHEMA)


def _scan_sorted_batches(
    forest: LSHForestConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    tail: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*tail, batch])
        tail = [rows[-forest.region_size :]]
        keys = flatten_bytes(rows["key"])[0].reshape(len(rows), forest.width)
        nodes, edges = rows["node"].to_numpy(), []
        roots = rows["root"].to_numpy()
        centrality = rows["centrality"].to_numpy()
        for left, right in find_prefix_neighbours(roots, keys, centrality, forest):
            agreement = (
                np.count_nonzero(keys[left] == keys[right], axis=1) / forest.width
            )
            is_similar = agreement >= forest.least_agreement
            edges.append((nodes[left[is_similar]], nodes[right[is_similar]]))
        yield stars(*map(np.concatenate, zip(*edges)))


def find_prefix_neighbours(
    roots: np.ndarray, keys: np.ndarray, centrality: np.ndarray, forest: LSHForestConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs from a batch of sorted rows, as arrays of row indices.

    Each row is paired with the rows in its region, with adjacent rows in the same root bucket and,
    if that bucket exceeds ``region_size``, with the bucket's most central row.
    """
    is_equal = keys[1:] == keys[:-1]
    adjacent_lengths = np.where(is_equal.all(1), forest.width, is_equal.argmin(1)) * (
        roots[1:] == roots[:-1]
    )
    prefix_lengths = {1: adjacent_lengths}
    for lag in range(2, forest.region_size + 1):
        prefix_lengths[lag] = np.minimum(
            prefix_lengths[lag - 1][:-1], adjacent_lengths[lag - 1 :]
        )

    # A region's prefix is one value longer than any prefix shared by region_size + 1 rows.
    depth = np.full(len(keys), forest.root_depth)
    overflow_lengths = prefix_lengths[forest.region_size]
    for offset in range(forest.region_size + 1):
        depth_view = depth[offset : offset + len(overflow_lengths)]
        np.maximum(depth_view, overflow_lengths + 1, out=depth_view)

    for lag, lengths in prefix_lengths.items():
        left = np.flatnonzero(
            lengths >= (forest.root_depth if lag == 1 else depth[: len(lengths)])
        )
        yield left, left + lag
    bounds = find_run_boundaries(roots)
    central_rows = np.repeat(
        np.lexsort((-centrality, roots))[bounds[:-1]], np.diff(bounds)
    )
    dense_rows = np.flatnonzero(depth > forest.root_depth)
    yield dense_rows, central_rows[dense_rows]
