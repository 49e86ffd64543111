"""Cluster texts by exact Jaccard similarity within candidate groups.

Groups (the ``family`` column) can be heavily skewed: one may hold a third of the corpus. Each group
is partitioned into bounded blocks. A matrix product compares each block with itself and with the
group's centre, emitting one edge per text. This resolves small groups, and groups of true near
duplicates of any size, in linear time.

That leaves *outliers*: members of a large group that are not connected to its centre, such as pages
that share little but a template. A shingle is *rare* if it is absent from the centre and occurs in
few members. The intersection size of two texts is at most their number of shared rare shingles plus
the smaller of their non-rare shingle counts. Only candidates that this upper bound cannot prune are
compared further, so no edge is missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import concat_ranges, find_run_boundaries, deduplicate_sorted
from patronage.llm.components import EDGE_SCHEMA, connected_components, stars
from patronage.llm.tasks import Columns, map_groups
from patronage.llm.words import Shingles, Words
from patronage.operators.skew import join_skewed_to_summary
from patronage.sources.scratch import delete_materialized, materialize

_BLOCK_TEXTS = 250
_BLOCK_COLUMNS = 2048
_RARE_HOLDERS = 32
# Floating-point tolerance, so that rounding in the bounds never prunes a valid candidate.
_LEEWAY = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts by the Jaccard similarity of their shingle sets.

    Shingles are ``shingle_words`` words long, and texts match at a similarity of ``threshold`` or
    more. Each comparison step processes a block of about ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_shingles: int = 400_000


def cluster_candidate_groups(
    members_df: DataFrame,
    texts: DataFrame,
    known_edges_df: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return ``node, component`` for the graph of within-group edges plus ``known_edges_df``.

    ``members_df`` has ``family, node, digest, n_shingles, centrality``; the member with the highest
    centrality is the group's centre. ``texts`` has the ``text`` of each ``node`` and ``digest``.
    """
    centre = F.max(F.struct("centrality", "node", "digest")).alias("centre")
    groups_df = members_df.groupBy("family").agg(
        _block_count(likeness).alias("blocks"), centre
    )
    members_df = (
        texts.join(
            join_skewed_to_summary(members_df, groups_df, ["family"]),
            ["node", "digest"],
        )
        .dropDuplicates(["node", "digest"])
        .select(
            *("family", "blocks", "node", "n_shingles", "text"),
            F.monotonically_increasing_id().alias("member"),
            (F.col("centre.digest") == F.col("digest")).alias("is_centre"),
            F.col("centre.node").alias("centre"),
        )
    )
    members_df = materialize(members_df, "families")
    blocks_df = members_df.withColumn(
        "block", _explode_block_ids("blocks", everywhere=F.col("is_centre"))
    )
    blocks_df = blocks_df.withColumns(
        {"tile": F.xxhash64("family", "block"), "probe": F.lit(True)}
    )
    components_df = connected_components(
        _compare_blocks(blocks_df, likeness).union(known_edges_df)
    )

    is_large = F.col("blocks") > 1
    if members_df.where(is_large).isEmpty():
        return components_df
    component = F.coalesce("component", "node")
    status_df = (
        members_df.where(is_large & ~F.col("is_centre"))
        .join(components_df, "node", "left")
        .join(components_df.toDF("centre", "main"), "centre", "left")
        .withColumns(
            {
                "component": component,
                "outside": component != F.coalesce("main", "centre"),
            }
        )
        .select("family", "member", "n_shingles", "component", "outside")
    )
    status_df = materialize(status_df, "standing")
    if status_df.where("outside").isEmpty():
        return components_df
    assignments_df = open_comparisons(
        status_df, _find_rare_shingles(blocks_df.where(is_large), likeness), likeness
    )
    return connected_components(
        _compare_blocks(assignments_df.join(members_df, "member"), likeness).union(
            components_df
        )
    )


def open_comparisons(
    standing: DataFrame, holdings: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``member, tile, probe`` assignments covering every comparison that cannot be pruned.

    ``standing`` has each member's current component and outlier flag. ``holdings`` counts the rare
    ``shingles`` that occur in exactly the members listed in ``holders``.
    """
    exploded_df = holdings.select("*", F.explode("holders").alias("member"))
    rare_counts_df = exploded_df.groupBy("member").agg(F.sum("shingles").alias("rare"))
    standing = standing.join(rare_counts_df, "member", "left").fillna(0, ["rare"])
    standing = standing.withColumn("usual", F.col("n_shingles") - F.col("rare"))
    standing = materialize(standing, "standing")

    # Compute a Jaccard upper bound for each pair of texts that share rare shingles.
    partners_df = standing.select(
        F.col("member").alias("partner"), F.struct("*").alias("other")
    )
    max_intersection = F.least("usual", "other.usual") + F.col("shared")
    min_union = F.col("n_shingles") + F.col("other.n_shingles") - max_intersection
    pair_assignments_df = (
        exploded_df.withColumn("partner", F.explode("holders"))
        .where(F.col("member") < F.col("partner"))
        .groupBy("member", "partner")
        .agg(F.sum("shingles").alias("shared"))
        .join(standing, "member")
        .join(partners_df, "partner")
        .where(F.col("component") != F.col("other.component"))
        .where(max_intersection + _LEEWAY >= likeness.threshold * min_union)
        .select(
            F.explode(F.array("member", "partner")),
            F.xxhash64("member", "partner"),
            F.lit(True),
        )
    )

    # Any other pair can match only if each text's rare shingle count is within the other's tolerance.
    tolerance = F.col("usual") / likeness.threshold - F.col("n_shingles") + _LEEWAY
    group_bounds_df = standing.groupBy("family").agg(
        F.min("rare").alias("fewest"),
        F.max(F.when(F.col("outside"), tolerance)).alias("tolerated"),
    )
    candidates_df = join_skewed_to_summary(standing, group_bounds_df, ["family"]).where(
        tolerance >= F.col("fewest")
    )
    sides_df = candidates_df.withColumn("probe", F.explode(F.lit([True, False])))
    is_probe = F.col("probe")
    sides_df = sides_df.where(
        F.when(is_probe, F.col("outside")).otherwise(F.expr("rare <= tolerated"))
    )
    sides_df = materialize(
        sides_df.select("family", "member", "n_shingles", "probe"), "open-members"
    )
    block_counts_df = sides_df.groupBy("family").agg(
        _block_count(likeness, is_probe).alias("lots"),
        _block_count(likeness, ~is_probe).alias("blocks"),
    )
    tile_assignments_df = (
        join_skewed_to_summary(
            sides_df, block_counts_df.where(F.least("lots", "blocks") > 0), ["family"]
        )
        .withColumn("block", _explode_block_ids("blocks", everywhere=is_probe))
        .withColumn("lot", _explode_block_ids("lots", everywhere=~is_probe))
        .select("member", F.xxhash64("family", "block", "lot").alias("tile"), "probe")
    )
    return tile_assignments_df.union(pair_assignments_df)


def _block_count(likeness: SimilarityConfig, condition: Column | bool = True) -> Column:
    """Return the number of blocks needed for the texts of a group that satisfy ``condition``."""
    fraction = F.greatest(
        F.col("n_shingles") / likeness.block_shingles, F.lit(1 / _BLOCK_TEXTS)
    )
    fraction = F.when(F.lit(condition), fraction.cast("decimal(20, 6)"))
    return F.least(F.ceil(F.sum(fraction)), F.count(fraction)).cast("int")


def _explode_block_ids(count: str, everywhere: Column) -> Column:
    """Hash a member to one of ``count`` blocks, or replicate it to all if ``everywhere`` is true."""
    hashed_block = F.array(F.pmod(F.xxhash64("member"), F.col(count)).cast("int"))
    return F.explode(
        F.when(everywhere, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(
            hashed_block
        )
    )


def _find_rare_shingles(blocks_df: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    texts_df = blocks_df.select("family", "block", "member", "is_centre", "text")
    find_novel = partial(_find_novel_shingles, likeness)
    novel_df = map_groups(
        texts_df, ["family", "block"], find_novel, "member long, shingle long"
    )
    novel_df = materialize(novel_df, "novel-shingles")
    frequent_df = (
        novel_df.groupBy("shingle").count().where(F.col("count") > _RARE_HOLDERS)
    )
    rare_df = (
        join_skewed_to_summary(novel_df, frequent_df, ["shingle"], "left_anti")
        .groupBy("shingle")
        .agg(F.sort_array(F.collect_list("member")).alias("holders"))
        .groupBy("holders")
        .agg(F.count("*").alias("shingles"))
    )
    rare_df = materialize(rare_df, "rare-shingles")
    delete_materialized(novel_df)
    return rare_df


def _find_novel_shingles(likeness: SimilarityConfig, block: pa.Table) -> Columns:
    """Return each member's shingles absent from the centre. Hash collisions only loosen the bound."""
    shingles = Shingles(Words(block["text"].combine_chunks()), likeness.shingle_words)
    hashes = shingles.hashes().view(np.int64) ^ block["family"][0].as_py()
    pdf = pd.DataFrame(
        {"member": block["member"].to_numpy()[shingles.owners], "shingle": hashes}
    )
    centre_hashes = hashes[block["is_centre"].to_numpy()[shingles.owners]]
    return list(pdf[~pdf.shingle.isin(centre_hashes)].drop_duplicates().to_numpy().T)


def _compare_blocks(assignments_df: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    tiles_df = assignments_df.select("tile", "node", "text", "probe")
    return map_groups(
        tiles_df, ["tile"], partial(_find_exact_edges, likeness), EDGE_SCHEMA
    )


def _find_exact_edges(likeness: SimilarityConfig, tile: pa.Table) -> Columns:
    """Return star edges connecting each probe to the tile's texts that meet the Jaccard threshold."""
    shingles = Shingles(Words(tile["text"].combine_chunks()), likeness.shingle_words)
    shingle_ids, doc_indices = np.divmod(
        deduplicate_sorted(shingles.sorted_pairs()), len(tile)
    )
    sizes = np.bincount(doc_indices, minlength=len(tile))
    probes = np.flatnonzero(tile["probe"].to_numpy())

    bounds = find_run_boundaries(shingle_ids)
    doc_freqs = np.diff(bounds)
    shared_shingles = np.flatnonzero(doc_freqs > 1)
    intersection = np.zeros((len(probes), len(tile)))
    for start in range(0, len(shared_shingles), _BLOCK_COLUMNS):
        block = shared_shingles[start : start + _BLOCK_COLUMNS]
        presence = np.zeros((len(tile), len(block)), np.float32)
        columns = np.repeat(np.arange(len(block)), doc_freqs[block])
        presence[
            doc_indices[concat_ranges(bounds[block], doc_freqs[block])], columns
        ] = 1
        intersection += presence[probes] @ presence.T

    threshold = Fraction(str(likeness.threshold))
    union = sizes[probes, None] + sizes - intersection
    left, right = np.nonzero(
        intersection * threshold.denominator >= union * threshold.numerator
    )
    nodes = tile["node"].to_numpy()
    return stars(nodes[probes[left]], nodes[right])
