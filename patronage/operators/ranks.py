"""Exact distributed ranking without a single-partition sort.

Rows are range-bucketed along the sort order. Each bucket is ranked independently, then offset by
the total size of the preceding buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.numbers import zero_if_null, integer_divide

# Buckets are evenly spaced on a log scale, so the full bigint range yields fewer than 23,000.
_BUCKETS_PER_LOG_UNIT = 256
_NULL_BUCKET = 2**31


def with_cumulative_weight(
    df: DataFrame,
    by: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add the cumulative weight of preceding rows (``ahead``) and the ``total`` within each group.

    ``bucket`` must be low-cardinality and non-decreasing along ``order_by``, which must have no
    ties. Neither ``bucket`` nor the ``by`` columns may be null.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*by)
    offset_window = group_window.orderBy("_band").rowsBetween(*preceding_frame)
    bucket_window = (
        Window.partitionBy(*by, "_band")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )

    bucketed = df.withColumn("_band", bucket)
    offsets = (
        bucketed.groupBy(*by, "_band")
        .agg(F.sum(weight).alias("_size"))
        .select(
            *by,
            "_band",
            zero_if_null(F.sum("_size").over(offset_window)).alias("_offset"),
            F.sum("_size").over(group_window).alias("total"),
        )
    )
    preceding_weight = F.col("_offset") + zero_if_null(
        F.sum(weight).over(bucket_window)
    )
    return (
        bucketed.join(offsets, [*by, "_band"])
        .withColumn("ahead", preceding_weight)
        .drop("_band", "_offset")
    )


def rank_distinct_values_desc(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rank the distinct values of ``value_col`` in descending order, nulls last.

    ``ties`` counts rows with the value, ``ahead`` rows before them, and ``total`` rows in the group.
    """
    value = F.col(value_col).cast("double")
    bucket = -F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    value_counts = df.groupBy(*by, value_col).agg(F.count("*").alias("ties"))
    return with_cumulative_weight(
        value_counts,
        by,
        F.coalesce(bucket, F.lit(_NULL_BUCKET)),
        [F.desc(value_col)],
        F.col("ties"),
    )


def ntile_counts_desc(
    df: DataFrame, value_col: str, num_tiles: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows`` per ``tile`` and distinct value of ``value_col``, highest values in tile 1.

    Tiles follow SQL ``ntile`` semantics: sizes differ by at most one, with larger tiles first.
    """
    tile = F.col("tile")
    preceding_rows = F.col("ahead")
    total_rows = F.col("total")

    def count_rows_in_first_tiles(n: Column) -> Column:
        return n * integer_divide(total_rows, F.lit(num_tiles)) + F.least(
            n, total_rows % num_tiles
        )

    overlap_start = F.greatest(preceding_rows, count_rows_in_first_tiles(tile - 1))
    overlap_end = F.least(
        preceding_rows + F.col("ties"), count_rows_in_first_tiles(tile)
    )
    return (
        rank_distinct_values_desc(df, value_col, by)
        .withColumn("tile", F.explode(F.sequence(F.lit(1), F.lit(num_tiles))))
        .filter(overlap_start < overlap_end)
        .select(*by, "tile", value_col, (overlap_end - overlap_start).alias("rows"))
    )
