"""Sessionize customer detections into store visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.campaigns import was_sent
from patronage.operators.spans import merge_intervals

VISITOR_KEYS = ["cust_id", "store_cd"]
VISIT_GAP_MINUTES = 30


def build_partial_visits(
    targets: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES
) -> DataFrame:
    """Aggregate detections by visitor and time bucket into rows with the visit schema.

    A bucket is no longer than the session gap, so all its detections belong to one visit, and even
    the most active card yields only a few dozen rows per day.
    """
    time_bucket = F.floor(
        (F.hour("detected_at") * 60 + F.minute("detected_at")) / gap_minutes
    )
    return (
        targets.dropna(subset=[*VISITOR_KEYS, "detected_at"])
        .groupBy(
            *VISITOR_KEYS,
            F.to_date("detected_at").alias("day"),
            time_bucket.alias("slot"),
        )
        .agg(
            F.min("detected_at").alias("first_at"),
            F.max("detected_at").alias("last_at"),
            F.count("*").alias("detections"),
            F.count_if(was_sent()).alias("messages"),
        )
        .drop("day", "slot")
    )


def merge_visits(
    partial_visits: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES
) -> DataFrame:
    """Merge partial or previously merged visits that are at most ``gap_minutes`` apart."""
    max_gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    return merge_intervals(
        partial_visits,
        VISITOR_KEYS,
        "first_at",
        "last_at",
        max_gap,
        ["detections", "messages"],
    )
