"""Join patterns that let Spark split a skewed key across multiple tasks.

Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly
from a shuffle, and it never splits the null-supplying side of an outer join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_skewed_to_summary(
    skewed_df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``skewed_df``, which may have hot keys, to a ``summary_df`` aggregated by ``keys``.

    A plain join would run in the summary's final aggregation stage, where AQE cannot split it.
    Adding a hash of the keys as an extra join key forces a separate shuffle of the summary.
    """
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    join_keys = ["_key_hash", *keys]
    return (
        skewed_df.select("*", key_hash)
        .join(summary_df.select("*", key_hash), join_keys, how)
        .drop("_key_hash")
    )
