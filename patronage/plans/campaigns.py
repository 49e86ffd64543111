"""Campaign jobs: post-detection purchases in the treatment and control arms."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.periods import DateRange
from patronage.operators import campaigns
from patronage.operators.sampling import assign_arms
from patronage.operators.scope import as_codes
from patronage.operators.scorecard import tier_members
from patronage.operators.snapshots import filter_by_months
from patronage.plans.common import LAST_CLOSED_MONTH
from patronage.sources.warehouse import Source, Warehouse

CAMPAIGN_MONTHS = ("202106", "202107")
CAMPAIGN_PERIOD = DateRange(date(2021, 6, 1), date(2021, 7, 31))


def campaign_attribution(
    spark: SparkSession,
    source: Source,
    *,
    months: Sequence[str] = CAMPAIGN_MONTHS,
    period: DateRange = CAMPAIGN_PERIOD,
) -> DataFrame:
    """Return each detection with its attributed same-day purchases, or nulls if there are none."""
    return campaigns.attribute_purchases(
        *_load_campaign_logs(Warehouse(spark, source), months, period)
    )


def campaign_last_touch(
    spark: SparkSession,
    source: Source,
    *,
    months: Sequence[str] = CAMPAIGN_MONTHS,
    period: DateRange = CAMPAIGN_PERIOD,
) -> DataFrame:
    """Attribute each purchase to its latest detection to avoid double-counting revenue."""
    return campaigns.attribute_last_touch(
        *_load_campaign_logs(Warehouse(spark, source), months, period)
    )


def campaign_daily_metrics(
    spark: SparkSession,
    source: Source,
    *,
    months: Sequence[str] = CAMPAIGN_MONTHS,
    period: DateRange = CAMPAIGN_PERIOD,
) -> DataFrame:
    """Compute daily metrics by code, including stores and campaigns missing from ``code_book``."""
    return campaigns.compute_daily_metrics(
        _load_target_outcomes(Warehouse(spark, source), months, period)
    )


def campaign_response_report(
    spark: SparkSession,
    source: Source,
    *,
    months: Sequence[str] = CAMPAIGN_MONTHS,
    period: DateRange = CAMPAIGN_PERIOD,
) -> DataFrame:
    """Report daily targets, reach, buyers and revenue per arm by store, campaign and group."""
    warehouse = Warehouse(spark, source)
    lookups = [
        warehouse.table("code_book", kind)
        for kind in ("store", "campaign", "campaign_group")
    ]
    metrics = campaigns.compute_daily_metrics(
        _load_target_outcomes(warehouse, months, period)
    )
    return campaigns.build_campaign_report(metrics, *lookups)


def campaign_response_by_tier(
    spark: SparkSession,
    source: Source,
    *,
    months: Sequence[str] = CAMPAIGN_MONTHS,
    period: DateRange = CAMPAIGN_PERIOD,
) -> DataFrame:
    """Aggregate each campaign's responses by tier for the treatment and control arms."""
    warehouse = Warehouse(spark, source)
    snapshots = filter_by_months(warehouse.table("customer_month"), period.months)
    return campaigns.aggregate_response_by_tier(
        _load_target_outcomes(warehouse, months, period), snapshots
    )


def campaign_uplift(
    spark: SparkSession,
    source: Source,
    *,
    months: Sequence[str] = CAMPAIGN_MONTHS,
    period: DateRange = CAMPAIGN_PERIOD,
) -> DataFrame:
    """Compute each campaign's same-day conversion uplift over its control arm."""
    return campaigns.uplift(
        _load_target_outcomes(Warehouse(spark, source), months, period)
    )


def campaign_spend_effect(
    spark: SparkSession,
    source: Source,
    *,
    months: Sequence[str] = CAMPAIGN_MONTHS,
    period: DateRange = CAMPAIGN_PERIOD,
    days: int = 30,
) -> DataFrame:
    """Estimate each campaign's effect on point-of-sale spend using difference-in-differences."""
    load_table = Warehouse(spark, source).table
    window_length = timedelta(days=days)
    targets = campaigns.filter_detections(load_table("campaign_target"), months, period)
    in_comparison_window = DateRange(
        period.start - window_length, period.end + window_length
    ).contains("sale_date")
    return campaigns.estimate_spend_effect(
        targets, load_table("purchase_line").filter(in_comparison_window), days
    )


def campaign_fatigue(
    spark: SparkSession,
    source: Source,
    *,
    months: Sequence[str] = CAMPAIGN_MONTHS,
    period: DateRange = CAMPAIGN_PERIOD,
    lookback_days: int = 14,
) -> DataFrame:
    """Measure message fatigue as conversion rate by contact count in the lookback window."""
    observation_period = DateRange(
        period.start - timedelta(days=lookback_days), period.end
    )
    booking_months = [
        *as_codes(months),
        *(ym for ym in observation_period.months if ym < period.months.first),
    ]
    outcomes = _load_target_outcomes(
        Warehouse(spark, source), booking_months, observation_period
    )
    return campaigns.conversion_by_recent_contacts(outcomes, period, lookback_days)


def campaign_arm_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check each campaign for unknown arms, customers in both arms and messaged controls."""
    return campaigns.audit_arm_assignments(
        Warehouse(spark, source).table("campaign_target")
    )


def control_group_sample(
    spark: SparkSession,
    source: Source,
    *,
    month: str = LAST_CLOSED_MONTH,
    control_share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Split a month's tiered primary cardholders into treatment and control, stratified by tier."""
    audience = tier_members(
        Warehouse(spark, source).table("customer_month"), [month]
    ).drop("ym")
    return assign_arms(audience, "tier", control_share, seed)


def _load_campaign_logs(
    warehouse: Warehouse, months: Sequence[str], period: DateRange
) -> tuple[DataFrame, DataFrame]:
    targets = warehouse.table("campaign_target")
    responses = warehouse.table("campaign_response")
    return campaigns.filter_campaign_period(targets, responses, months, period)


def _load_target_outcomes(
    warehouse: Warehouse, months: Sequence[str], period: DateRange
) -> DataFrame:
    return campaigns.compute_target_outcomes(
        *_load_campaign_logs(warehouse, months, period)
    )
