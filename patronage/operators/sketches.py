"""Approximate aggregations using mergeable sketches, trading accuracy for speed.

Each task aggregates its rows into fixed-size sketches, so skewed groups add no extra cost.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.cohorts import (
    COHORT_CELL_KEYS,
    explode_cohort_cells,
    purchase_dates,
)
from patronage.operators.rfm import MEASURES

# 2**12 registers give a standard error of 1.6%; counts of a few hundred are nearly exact.
SKETCH_PRECISION = 12
# Pre-merge a store's sketches in groups of this many scan tasks, rather than in a single task.
_TASKS_PER_MERGE = 1000


def estimated_cohort_counts(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Approximate :func:`patronage.operators.cohorts.cohort_counts` using HyperLogLog sketches."""
    customers = F.hll_sketch_estimate(_customer_sketch()).alias("customers")
    return (
        explode_cohort_cells(purchase_dates(days, by=by))
        .groupBy(*by, *COHORT_CELL_KEYS)
        .agg(customers)
    )


def rolling_buyers(days: DataFrame, by: Sequence[str], window_days: int) -> DataFrame:
    """Estimate distinct ``buyers`` over a trailing window for each day with a purchase.

    One sketch is built per day, and each window is the union of its daily sketches.
    """
    daily_sketches = days.groupBy(*by, "sale_date").agg(
        _customer_sketch().alias("sketch")
    )
    trailing_window = (
        Window.partitionBy(*by)
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(1 - window_days, 0)
    )
    buyers = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_window))
    return daily_sketches.select(*by, "sale_date", buyers.alias("buyers"))


def estimated_thresholds(
    features: DataFrame,
    by: Sequence[str],
    percents: Sequence[int],
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles of each RFM measure, within a relative rank error of ``1 / accuracy``."""
    fractions = [percent / 100 for percent in percents]
    percentile_columns = [
        F.percentile_approx(F.col(name).cast("long"), fractions, accuracy).alias(name)
        for name in MEASURES
    ]
    threshold_map = F.map_from_arrays(F.lit(list(percents)), "cuts")
    return (
        features.groupBy(*by)
        .agg(F.count("*").alias("customers"), *percentile_columns)
        .unpivot([*by, "customers"], list(MEASURES), "measure", "cuts")
        .select("*", F.explode(threshold_map).alias("pct", "threshold"))
        .select(*by, "measure", "pct", "customers", "threshold")
    )


def find_heavy_hitter_cards(lines: DataFrame, min_share: float) -> DataFrame:
    """Find cards that account for at least ``min_share`` of their store's lines, in a single pass.

    The frequent-items sketch bounds each count's error to one eighth of that share, so there are
    no false negatives, and no card with less than half of ``min_share`` is reported.
    """
    if not 1e-4 <= min_share <= 1:
        raise ValueError(f"min_share must lie between 0.0001 and 1, not {min_share}")
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(24 / min_share)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("cust_id"), F.lit(max_items_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    top_cards = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(top_k))
    return (
        lines.dropna(subset=["store_cd", "cust_id"])
        .groupBy("store_cd", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE))
        .agg(sketch.alias("sketch"), F.count("*").alias("lines"))
        .groupBy("store_cd")
        .agg(top_cards.alias("top"), F.sum("lines").alias("store_lines"))
        .select("store_cd", F.inline("top").alias("cust_id", "lines"), "store_lines")
        .filter(F.col("lines") >= 0.75 * min_share * F.col("store_lines"))
    )


def _customer_sketch() -> Column:
    # Hash the card number first, because the HLL sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64("cust_id"), SKETCH_PRECISION)
