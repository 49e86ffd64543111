"""Find the small subset of receipts that have more than one card."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.scope import RECEIPT_KEYS
from patronage.sources.scratch import materialize


def prefilter_shared_receipts(lines: DataFrame) -> DataFrame:
    """Return all lines of receipts with multiple cards, possibly with false positives.

    This is a cheap prefilter to run before exact matching. It groups by a hash of the four receipt
    keys, so a hash collision can include extra lines but never causes false negatives.
    """
    hashed_lines = lines.dropna(subset=RECEIPT_KEYS).withColumn(
        "_receipt", F.xxhash64(*RECEIPT_KEYS)
    )
    is_shared = (F.min("cust_id") != F.max("cust_id")).alias("is_shared")
    shared_hashes = (
        hashed_lines.groupBy("_receipt")
        .agg(is_shared)
        .filter("is_shared")
        .select("_receipt")
    )
    return hashed_lines.join(
        materialize(shared_hashes, "receipts"), "_receipt", "left_semi"
    ).drop("_receipt")
