"""Tier jobs: loyalty tier performance and customer migration between tiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.periods import MonthRange, month_end
from patronage.operators import scorecard, tiers
from patronage.operators.scorecard import PERIOD_MONTHS
from patronage.plans.common import (
    REPORT_DATE,
    TIER_SALES,
    load_purchase_days,
    load_purchase_months,
)
from patronage.sources.warehouse import Source, Warehouse

ROLLING_MONTHS = MonthRange("202106", "202304")


def tier_populations(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the tiered primary cardholders at the end of the current and prior periods."""
    return scorecard.tier_populations(
        Warehouse(spark, source).table("customer_month"), as_of
    )


def customer_period_measures(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute spend, purchase days and cycle per customer for the current and prior 13 months."""
    periods = scorecard.report_periods(as_of)
    scope = replace(TIER_SALES, months=periods["prior"].spanning(periods["cur"]))
    return scorecard.period_measures(
        load_purchase_months(Warehouse(spark, source), scope), as_of
    )


def tier_scorecard(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    prior_uses_current_spend: bool = False,
) -> DataFrame:
    """Compare each tier's members, buyers, spend, cycle and purchase days with the prior period."""
    return scorecard.tier_scorecard(
        tier_populations(spark, source, as_of=as_of),
        customer_period_measures(spark, source, as_of=as_of),
        prior_uses_current_spend,
    )


def tier_rolling_scorecard(
    spark: SparkSession, source: Source, *, months: MonthRange = ROLLING_MONTHS
) -> DataFrame:
    """Compute the main scorecard metrics at each month end over a trailing 13-month window."""
    warehouse = Warehouse(spark, source)
    members = scorecard.tier_members(warehouse.table("customer_month"), list(months))
    purchase_days = _load_tier_sales(
        warehouse, MonthRange.ending(months.first, PERIOD_MONTHS).spanning(months)
    )
    return scorecard.rolling_scorecard(members, purchase_days)


def overdue_tier_customers(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE, cycles: int = 2
) -> DataFrame:
    """Find tiered customers inactive for over ``cycles`` purchase cycles at the last month end."""
    warehouse = Warehouse(spark, source)
    months = scorecard.report_periods(as_of)["cur"]
    members = scorecard.tier_members(warehouse.table("customer_month"), [months.last])
    purchase_days = _load_tier_sales(warehouse, months)
    return scorecard.overdue_customers(
        members, purchase_days, month_end(months.last), cycles
    )


def tier_migration(
    spark: SparkSession, source: Source, *, years: Sequence[int] = (2021, 2022, 2023)
) -> DataFrame:
    """Summarize tier transitions across all customers at each January regrading."""
    snapshots = Warehouse(spark, source).table("customer_month")
    return tiers.tier_migration(tiers.count_tier_transitions(snapshots, years))


def tier_mix_projection(
    spark: SparkSession, source: Source, *, year: int = 2022, steps: int = 10
) -> DataFrame:
    """Project tier sizes for budgeting by repeatedly applying one year's transition matrix."""
    snapshots = Warehouse(spark, source).table("customer_month")
    return tiers.tier_mix_projection(
        tiers.count_tier_transitions(snapshots, [year]), steps
    )


def _load_tier_sales(warehouse: Warehouse, months: MonthRange) -> DataFrame:
    return load_purchase_days(warehouse, replace(TIER_SALES, months=months))
