"""Merge overlapping or nearby intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(
    intervals: DataFrame,
    by: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: Column,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge intervals within each group that overlap or are at most ``max_gap`` apart.

    Merged intervals have the earliest ``start_col``, latest ``end_col`` and sums of ``sum_cols``.
    Merging is associative, so stored results can be merged incrementally with new intervals.
    Each group is sorted in a single task, so pre-aggregate raw events into fixed-size buckets.
    """
    window = Window.partitionBy(*by).orderBy(start_col, end_col)
    merge_cutoff = (
        F.max(end_col).over(window.rowsBetween(Window.unboundedPreceding, -1)) + max_gap
    )
    return (
        intervals.withColumn(
            "_opens", F.when(F.col(start_col) <= merge_cutoff, 0).otherwise(1)
        )
        .withColumn("_span", F.sum("_opens").over(window))
        .groupBy(*by, "_span")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
        .drop("_span")
    )
