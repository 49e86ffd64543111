"""Approximation jobs: fast chain-wide metrics from sketches, with known error bounds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.periods import DateRange
from patronage.operators import rfm, sketches
from patronage.operators.scope import ANY_LISTED_ITEM, UNFILTERED_SCOPE, IN_STORE, Scope
from patronage.plans.common import REPORT_DATE, load_purchase_days
from patronage.sources.warehouse import Source, Warehouse

_STORE = ["store_cd"]


def approx_cohort_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate customers per buying field, cohort and period across all stores and months."""
    by = ["field_cd"]
    daily_df = load_purchase_days(
        Warehouse(spark, source), Scope(category=ANY_LISTED_ITEM), by
    ).dropna(subset=by)
    return sketches.estimated_cohort_counts(daily_df, by)


def approx_rfm_thresholds(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    months: int = rfm.WINDOW_MONTHS,
    percents: Sequence[int] = (25, 50, 75),
) -> DataFrame:
    """Estimate each store's RFM percentiles (quartiles by default) to refresh score thresholds."""
    scope = Scope(dates=DateRange.trailing(as_of, months), channel=IN_STORE)
    features = rfm.rfm_features(
        _load_store_purchase_days(spark, source, scope), as_of, months, by=_STORE
    )
    return sketches.estimated_thresholds(features.fillna(0, "m"), _STORE, percents)


def approx_rolling_buyers(
    spark: SparkSession, source: Source, *, days: int = 30
) -> DataFrame:
    """Estimate distinct buyers per store and trading day over a trailing window of ``days``."""
    buyers = sketches.rolling_buyers(
        _load_store_purchase_days(spark, source, UNFILTERED_SCOPE), _STORE, days
    )
    return buyers.withColumnRenamed("buyers", f"buyers_{days}d")


def approx_heavy_cards(
    spark: SparkSession, source: Source, *, min_share: float = 0.01
) -> DataFrame:
    """Find shared or misused cards with enough of a store's purchase lines to skew its metrics."""
    return sketches.find_heavy_hitter_cards(
        Warehouse(spark, source).table("purchase_line"), min_share
    )


def _load_store_purchase_days(
    spark: SparkSession, source: Source, scope: Scope
) -> DataFrame:
    return load_purchase_days(
        Warehouse(spark, source), scope, _STORE, where=F.col("store_cd").isNotNull()
    )
