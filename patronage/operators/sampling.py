"""Reproducible random splits for campaign experiments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.campaigns import CONTROL, TREATMENT
from patronage.operators.ranks import with_cumulative_weight

_BUCKET_BITS = 12
_START_OFFSET_RESOLUTION = 2**32


def assign_arms(
    audience: DataFrame, stratum_col: str, control_share: float, seed: int
) -> DataFrame:
    """Add ``arm``, assigning ``control_share`` of each stratum to control, to within one customer.

    Uses systematic sampling: customers are sorted by a seeded hash and selected at regular
    intervals from a seeded offset. Every customer has the same selection probability, even in a
    small stratum, and the result depends only on the seed and the audience membership.
    ``audience`` must have one row per customer and no nulls in ``stratum_col``.
    """
    if not 0 <= control_share <= 1:
        raise ValueError(f"control_share must lie between 0 and 1, not {control_share}")
    hashed = audience.withColumn("_lot", F.xxhash64(F.lit(seed), "cust_id"))
    bucket = F.shiftright("_lot", 64 - _BUCKET_BITS)
    ranked = with_cumulative_weight(
        hashed, [stratum_col], bucket, ["_lot", "cust_id"], F.lit(1)
    )
    start_offset = (
        F.pmod(F.xxhash64(F.lit(seed), stratum_col), F.lit(_START_OFFSET_RESOLUTION))
        / _START_OFFSET_RESOLUTION
    )

    def count_controls(num_rows: Column) -> Column:
        return F.floor(start_offset + num_rows * control_share)

    is_control = count_controls(F.col("ahead") + 1) > count_controls(F.col("ahead"))
    arm = F.when(is_control, CONTROL).otherwise(TREATMENT)
    return ranked.select(*audience.columns, arm.alias("arm"))
