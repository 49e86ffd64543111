"""Cohort retention jobs: repeat purchases by month of first purchase."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.periods import (
    DateRange,
    MonthRange,
    month_end,
    month_start,
    shift_month,
)
from patronage.operators import cohorts
from patronage.operators.scope import ANY_LISTED_ITEM, IN_STORE, Category, Scope
from patronage.plans.common import (
    CROSS_CATEGORY,
    FLAGSHIP_STORE,
    FOOD,
    HOME_GOODS,
    LUXURY,
    LUXURY_GOODS,
    REPORT_DATE,
    RETENTION_MONTHS,
    SINGLE_STORE,
    TIERED_FASHION,
    load_cohort_purchase_days,
    load_purchase_days,
    entry_grouping_and_condition,
)
from patronage.sources.warehouse import Source, Warehouse


def first_purchase(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    scope: Scope = SINGLE_STORE,
) -> DataFrame:
    """Return each customer's first purchase date in the scope, or in its entry category if set."""
    return cohorts.first_purchase(
        *load_cohort_purchase_days(Warehouse(spark, source), scope.on(as_of))
    )


def cohort_activity(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    scope: Scope = SINGLE_STORE,
) -> DataFrame:
    """Return customer purchase days with first purchase date, cohort and period for drill-down."""
    group_cols, entry_condition = entry_grouping_and_condition(scope)
    return cohorts.cohort_activity(
        load_purchase_days(Warehouse(spark, source), scope.on(as_of), group_cols),
        entry_condition,
    )


def cohort_counts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    scope: Scope = SINGLE_STORE,
) -> DataFrame:
    """Count active customers in the scope per cohort and 30-day period, including all cohorts."""
    return cohorts.cohort_counts(
        *load_cohort_purchase_days(Warehouse(spark, source), scope.on(as_of))
    )


def cohort_sizes(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    scope: Scope = TIERED_FASHION,
) -> DataFrame:
    """Count new customers in the scope per month."""
    return cohorts.cohort_sizes(cohort_counts(spark, source, as_of=as_of, scope=scope))


def cohort_count_matrix(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    scope: Scope = LUXURY,
    periods: Sequence[int] = range(19),
) -> DataFrame:
    """Pivot cohort customer counts to one column per period, for luxury goods by default."""
    return cohorts.cohort_matrix(
        cohort_counts(spark, source, as_of=as_of, scope=scope), periods
    )


def retention_single_store(
    spark: SparkSession,
    source: Source,
    *,
    months: MonthRange = RETENTION_MONTHS,
    store: str = FLAGSHIP_STORE,
    channel: str = IN_STORE,
    skip_cohorts: int = 6,
) -> DataFrame:
    """Return retention rates for one store, sorted by cohort and period."""
    scope = Scope(months=months, stores=[store], channel=channel)
    retention = cohorts.cohort_retention(cohort_counts(spark, source, scope=scope))
    return cohorts.skip_early_cohorts(retention, skip_cohorts).orderBy(
        cohorts.COHORT_CELL_KEYS
    )


def retention_home_goods(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    scope: Scope = HOME_GOODS,
    skip_cohorts: int = 12,
    periods: Sequence[int] = range(1, 12),
) -> DataFrame:
    """Build the retention matrix for furniture and electronics in the three main stores."""
    return _build_retention_matrix(
        cohort_counts(spark, source, as_of=as_of, scope=scope), skip_cohorts, periods
    )


def retention_food(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    scope: Scope = FOOD,
    skip_cohorts: int = 12,
    periods: Sequence[int] = range(1, 12),
) -> DataFrame:
    """Build the retention matrix for food and drink in the three main stores."""
    return _build_retention_matrix(
        cohort_counts(spark, source, as_of=as_of, scope=scope), skip_cohorts, periods
    )


def retention_tiered_fashion(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    scope: Scope = TIERED_FASHION,
    skip_cohorts: int = 12,
    periods: Sequence[int] = range(1, 13),
) -> DataFrame:
    """Build the retention matrix for tiered customers in women's fashion across all stores."""
    return _build_retention_matrix(
        cohort_counts(spark, source, as_of=as_of, scope=scope), skip_cohorts, periods
    )


def cross_category_counts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    entry: Category = LUXURY_GOODS,
    scope: Scope = CROSS_CATEGORY,
) -> DataFrame:
    """Count customers active in any category before and after their first purchase in ``entry``."""
    scope = replace(scope, entry=entry).on(as_of)
    return cohorts.cross_category_retention(
        *load_cohort_purchase_days(Warehouse(spark, source), scope)
    )


def retention_cross_category(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    entry: Category = LUXURY_GOODS,
    scope: Scope = CROSS_CATEGORY,
    skip_cohorts: int = 6,
    periods: Sequence[int] = range(1, 12),
) -> DataFrame:
    """Build the retention matrix for ``entry`` cohorts, counting purchases in any category."""
    counts = cross_category_counts(spark, source, as_of=as_of, entry=entry, scope=scope)
    return _build_retention_matrix(counts, skip_cohorts, periods)


def retention_all_scopes(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE, months: int = 24
) -> DataFrame:
    """Compute in-store retention by store and buying field in a single scan."""
    group_cols = ["store_cd", "field_cd"]
    scope = Scope(window=(1 - months, 0), channel=IN_STORE, category=ANY_LISTED_ITEM)
    purchase_days = load_purchase_days(
        Warehouse(spark, source), scope.on(as_of), group_cols
    ).dropna(subset="field_cd")
    return cohorts.cohort_retention(
        cohorts.cohort_counts(purchase_days, by=group_cols), group_cols
    )


def cohort_cumulative_spend(
    spark: SparkSession, source: Source, *, months: MonthRange = RETENTION_MONTHS
) -> DataFrame:
    """Compute cumulative in-store spend per customer by chain-wide cohort and period."""
    scope = Scope(months=months, channel=IN_STORE)
    return cohorts.cumulative_spend(load_purchase_days(Warehouse(spark, source), scope))


def second_purchase_curve(
    spark: SparkSession,
    source: Source,
    *,
    months: MonthRange = RETENTION_MONTHS,
    skip_months: int = 6,
) -> DataFrame:
    """Compute each store's survival curve of days to second purchase, for timing welcome offers.

    Customers first seen in the initial ``skip_months`` are excluded, as most are not new.
    """
    scope = Scope(months=months, channel=IN_STORE)
    group_cols = ["store_cd"]
    observation_period = DateRange(
        month_start(shift_month(months.first, skip_months)), month_end(months.last)
    )
    purchase_days = load_purchase_days(
        Warehouse(spark, source), scope, group_cols
    ).dropna(subset=group_cols)
    return cohorts.second_purchase_curve(purchase_days, observation_period, group_cols)


def _build_retention_matrix(
    counts: DataFrame, skip_cohorts: int, periods: Sequence[int]
) -> DataFrame:
    return cohorts.retention_report(
        cohorts.cohort_retention(counts), skip_cohorts, periods
    )
