"""Drill-down jobs: list and profile the customers in a cohort or retention matrix cell."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.periods import date_literal, month_end, shift_month
from patronage.operators import cohorts, profiles
from patronage.operators.scope import Category, Scope
from patronage.plans.common import (
    CROSS_CATEGORY,
    LUXURY,
    REPORT_DATE,
    TIERED_FASHION,
    load_cohort_purchase_days,
    load_purchase_days,
    entry_grouping_and_condition,
)
from patronage.sources.csv_files import export_csv
from patronage.sources.scratch import materialize, create_scratch_dir
from patronage.sources.views import publish_customer_list, publish_view
from patronage.sources.warehouse import Source, Warehouse

FASHION_COHORT = "202201"
REPEAT_PERIOD = 3


def cohort_members(
    spark: SparkSession,
    source: Source,
    *,
    cohort: str = FASHION_COHORT,
    period: int | None = None,
    as_of: date = REPORT_DATE,
    scope: Scope = TIERED_FASHION,
    view: str = "cohort_members",
) -> DataFrame:
    """Publish a cohort's customers, or those active in ``period``, as ``view`` and count them."""
    # Purchases after the period ends for the cohort's last entrant cannot affect the result.
    horizon_days = 0 if period is None else max(period + 1, 0) * cohorts.PERIOD_DAYS
    within_horizon = F.col("sale_date") <= date_literal(
        month_end(cohort) + timedelta(days=horizon_days)
    )
    daily_df, entry_condition = load_cohort_purchase_days(
        Warehouse(spark, source), scope.on(as_of), where=within_horizon
    )
    return publish_customer_list(
        cohorts.cohort_members(daily_df, cohort, period, entry_condition), view
    )


def entry_cohort_drilldown(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    scope: Scope = CROSS_CATEGORY,
    entry: Category | None = None,
    cohort: str | None = None,
    period: int = 0,
) -> DataFrame:
    """Publish a view of purchase days and spend per customer and retention matrix cell.

    ``entry`` overrides the scope's entry category. If ``cohort`` is given, its members active in
    ``period`` are also published as ``entry_cohort_members`` and counted.
    """
    scope = replace(scope, entry=entry or scope.entry).on(as_of)
    by, entry_condition = entry_grouping_and_condition(scope)
    periods = cohorts.member_periods(
        load_purchase_days(Warehouse(spark, source), scope, by), entry_condition
    )
    if cohort is not None:
        periods = materialize(periods, "member-periods")
        cell_members = periods.filter(
            (F.col("cohort") == cohort) & (F.col("period_index") == period)
        )
        publish_customer_list(cell_members.select("cust_id"), "entry_cohort_members")
    return publish_view(periods, "entry_cohort_drilldown")


def repeat_buyer_profile(
    spark: SparkSession,
    source: Source,
    *,
    cohort: str = FASHION_COHORT,
    period: int = REPEAT_PERIOD,
    as_of: date = REPORT_DATE,
    scope: Scope = TIERED_FASHION,
) -> DataFrame:
    """Return one matrix cell's customers with their sex, age band and tier in the cohort month.

    Also publishes the customer list as the ``repeat_buyers`` view.
    """
    members = cohort_members(
        spark,
        source,
        cohort=cohort,
        period=period,
        as_of=as_of,
        scope=scope,
        view="repeat_buyers",
    )
    return profiles.member_profile(members, _load_snapshots(spark, source), cohort)


def repeat_buyer_demographics(
    spark: SparkSession,
    source: Source,
    *,
    cohort: str = FASHION_COHORT,
    period: int = REPEAT_PERIOD,
    as_of: date = REPORT_DATE,
    scope: Scope = TIERED_FASHION,
) -> DataFrame:
    """Count one matrix cell's customers, grouped and sorted by age band, sex and tier."""
    return profiles.demographic_counts(
        repeat_buyer_profile(
            spark, source, cohort=cohort, period=period, as_of=as_of, scope=scope
        )
    )


def demographic_marginals(
    spark: SparkSession,
    source: Source,
    *,
    cohort: str = FASHION_COHORT,
    period: int = REPEAT_PERIOD,
    as_of: date = REPORT_DATE,
    scope: Scope = TIERED_FASHION,
) -> DataFrame:
    """Compute one matrix cell's marginal age, sex and tier distributions for bar charts."""
    counts = repeat_buyer_demographics(
        spark, source, cohort=cohort, period=period, as_of=as_of, scope=scope
    )
    return profiles.demographic_marginals(counts)


def cohort_tier_transition(
    spark: SparkSession,
    source: Source,
    *,
    cohort: str = FASHION_COHORT,
    as_of: date = REPORT_DATE,
    scope: Scope = TIERED_FASHION,
) -> DataFrame:
    """Publish a view of each member's tier in the cohort month and the previous month.

    For a January cohort, these are the tiers after and before the annual tier reassignment.
    """
    members = cohort_members(spark, source, cohort=cohort, as_of=as_of, scope=scope)
    snapshots = _load_snapshots(spark, source)
    transitions = profiles.tier_transition(
        members, snapshots, cohort, shift_month(cohort, -1)
    )
    return publish_view(transitions, "cohort_tier_transition")


def cohort_tier_continuity(
    spark: SparkSession,
    source: Source,
    *,
    cohort: str = FASHION_COHORT,
    as_of: date = REPORT_DATE,
    scope: Scope = TIERED_FASHION,
) -> DataFrame:
    """Publish a view counting the members who held a tier both before and after reassignment."""
    transitions = cohort_tier_transition(
        spark, source, cohort=cohort, as_of=as_of, scope=scope
    )
    return publish_view(profiles.tier_continuity(transitions), "cohort_tier_continuity")


def cohort_continuity_profile(
    spark: SparkSession,
    source: Source,
    *,
    cohort: str = FASHION_COHORT,
    as_of: date = REPORT_DATE,
    scope: Scope = TIERED_FASHION,
) -> DataFrame:
    """Publish a view of each member's tier, prior tier, continuity flag, sex and age band."""
    members = cohort_members(spark, source, cohort=cohort, as_of=as_of, scope=scope)
    snapshots = _load_snapshots(spark, source)
    profile = profiles.continuity_profile(
        members, snapshots, cohort, shift_month(cohort, -1)
    )
    return publish_view(profile, "cohort_continuity_profile")


def cohort_daily_extract(
    spark: SparkSession,
    source: Source,
    *,
    cohort: str = FASHION_COHORT,
    as_of: date = REPORT_DATE,
    scope: Scope = TIERED_FASHION,
    purchases: Scope = LUXURY,
) -> DataFrame:
    """Return a cohort's daily purchases in another scope, keeping members with no purchases."""
    members = cohort_members(spark, source, cohort=cohort, as_of=as_of, scope=scope)
    daily_df = load_purchase_days(
        Warehouse(spark, source),
        purchases.on(as_of),
        profiles.pos_demographic_columns(),
    )
    return profiles.cohort_daily_extract(members, daily_df)


def luxury_cohort_export(
    spark: SparkSession,
    source: Source,
    *,
    cohort: str = "202108",
    as_of: date = REPORT_DATE,
    scope: Scope = LUXURY,
    folder: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export a luxury cohort's daily purchases and demographics as CSV, and read them back."""
    by, entry_condition = entry_grouping_and_condition(scope)
    daily_df = load_purchase_days(
        Warehouse(spark, source),
        scope.on(as_of),
        [*profiles.pos_demographic_columns(), *by],
    )
    cohort_purchases = cohorts.with_cohort(daily_df, entry_condition).filter(
        F.col("cohort") == cohort
    )
    extract = profiles.daily_profile(cohort_purchases)
    return export_csv(
        extract, folder or create_scratch_dir(spark, "cohort-export"), single_file
    )


def _load_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    return Warehouse(spark, source).table("customer_month")
