"""Recommend items that a customer has not bought yet.

A customer's next new item is modelled in two steps: they pick a category (``field``) by affinity,
then an item by its popularity in that category. Affinity is the customer's category distribution,
shrunk toward the chain-wide distribution by a prior weight estimated from the variation between
customers (an empirical Bayes Dirichlet-multinomial).

Within a category, items rank the same for everyone. A customer's top items are therefore among the
first few unpurchased ones in the popularity ranking (``shelf``) of each category they shop, or in
the overall ranking. Scoring only those gives the same result as scoring every customer-item pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.numbers import zero_if_null
from patronage.sources.scratch import materialize

_ALL_ITEMS = "all"
# Minimum and maximum weight of the chain-wide prior, as a pseudo-count of purchased items.
_PRIOR_WEIGHT_BOUNDS = (0.1, 10_000.0)


def recommend_items(
    purchases: DataFrame,
    items: DataFrame,
    top_k: int,
    prior_weight: float | None = None,
) -> DataFrame:
    """Return each customer's ``top_k`` likeliest new items, breaking ties by lowest item code.

    ``purchases`` pairs ``cust_id`` with listed ``item_cd`` values and may contain duplicates.
    ``score`` is the probability of picking the item. ``prior_weight`` is estimated unless given.
    """
    customer_items = materialize(
        purchases.select("cust_id", "item_cd").distinct(), "owned-items"
    )
    rankings = materialize(_rank_items_by_popularity(customer_items, items), "shelves")
    # The collected lists are bounded by the catalog size, as each item appears at most once.
    purchased_ranks = materialize(
        customer_items.join(
            rankings.select("item_cd", "shelf", "shelf_share", "slot"), "item_cd"
        )
        .groupBy("cust_id", "shelf", "shelf_share")
        .agg(F.collect_list("slot").alias("slots"), F.count("*").alias("owned")),
        "taken-slots",
    )
    weight = prior_weight or _estimate_prior_weight(purchased_ranks, rankings)

    unpurchased_ranks = F.array_except(
        F.sequence(F.lit(1), F.size("slots") + top_k), "slots"
    )
    candidate_ranks = purchased_ranks.select(
        "cust_id", "shelf", "owned", F.slice(unpurchased_ranks, 1, top_k).alias("free")
    )
    item_counts = F.collect_list(F.struct("shelf", "owned")).over(
        Window.partitionBy("cust_id")
    )
    candidates = (
        candidate_ranks.withColumn("mix", F.map_from_entries(item_counts))
        .select("cust_id", "mix", "shelf", F.explode("free").alias("slot"))
        .join(rankings, ["shelf", "slot"])
    )
    items_in_category = zero_if_null(F.try_element_at("mix", "field"))
    affinity = (items_in_category + weight * F.col("field_share")) / (
        F.col("mix")[_ALL_ITEMS] + weight
    )
    # Round away floating-point error so that equal scores tie and the item code breaks the tie.
    score = F.round(affinity * F.col("share_of_field"), 12)
    rank_window = Window.partitionBy("cust_id").orderBy(F.desc("score"), "item_cd")
    return (
        candidates.select("cust_id", "item_cd", score.alias("score"))
        .withColumn("place", F.dense_rank().over(rank_window))
        .filter(F.col("place") <= top_k)
        .select("cust_id", "place", "item_cd", "score")
        .distinct()
    )


def _rank_items_by_popularity(customer_items: DataFrame, items: DataFrame) -> DataFrame:
    """Rank each purchased item by popularity twice: within its category and overall.

    Stores categorize some items differently, so each item is assigned its most common category.
    Each ranking is sorted in one task, but its size is bounded by the catalog, not sales volume.
    """
    modal_category = F.concat_ws(
        ":", F.lit("field"), F.mode("field_cd", deterministic=True)
    )
    item_categories = items.groupBy("item_cd").agg(modal_category.alias("field"))
    ranking_window = Window.partitionBy("shelf")
    buyers = F.col("buyers")
    ranked = (
        customer_items.groupBy("item_cd")
        .agg(F.count("*").alias("buyers"))
        .join(item_categories, "item_cd")
        .withColumn("shelf", F.explode(F.array("field", F.lit(_ALL_ITEMS))))
        .withColumn(
            "slot",
            F.row_number().over(ranking_window.orderBy(buyers.desc(), "item_cd")),
        )
        .withColumn("shelf_buyers", F.sum(buyers).over(ranking_window))
    )
    item_window = Window.partitionBy("item_cd")
    category_total = F.min("shelf_buyers").over(item_window)
    chain_total = F.max("shelf_buyers").over(item_window)
    return ranked.select(
        "shelf",
        "slot",
        "item_cd",
        "field",
        (F.col("shelf_buyers") / chain_total).alias("shelf_share"),
        (category_total / chain_total).alias("field_share"),
        (buyers / category_total).alias("share_of_field"),
    )


def _estimate_prior_weight(purchased_ranks: DataFrame, rankings: DataFrame) -> float:
    """Estimate the chain-wide prior's weight, as an item pseudo-count, by the method of moments.

    With weight ``w`` and ``k`` categories, the expected chi-square statistic of a customer's ``n``
    items against the chain-wide distribution is ``(k - 1) * (1 + (n - 1) / (w + 1))``.
    """
    is_category_ranking = F.col("shelf") != _ALL_ITEMS
    degrees_of_freedom = (
        rankings.filter(is_category_ranking).select("shelf").distinct().count() - 1
    )
    item_count = F.sum("owned")
    chi_square = (
        F.sum(F.pow("owned", 2) / F.col("shelf_share")) / item_count - item_count
    )
    excess_dispersion, extra_trials = (
        purchased_ranks.filter(is_category_ranking)
        .groupBy("cust_id")
        .agg(
            (chi_square - degrees_of_freedom).alias("excess"),
            (item_count - 1).alias("chances"),
        )
        .agg(F.sum("excess"), F.sum("chances"))
        .first()
    )
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    if not extra_trials or excess_dispersion <= 0:
        return max_weight
    return round(
        min(
            max(degrees_of_freedom * extra_trials / excess_dispersion - 1, min_weight),
            max_weight,
        ),
        3,
    )
