"""Compare loyalty tiers over time.

The *current* period is the 13 booking months before the report date's month, and the *prior*
period the 13 before those. A period's members are the main card holders who had a tier in its
last month. Purchase inputs are daily or monthly aggregates from :mod:`patronage.operators.scope`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.codes import is_tiered, tier_label
from patronage.functions.numbers import (
    divide_half_up,
    zero_if_null,
    rounded_percent,
    rounded_ratio,
    sum_or_zero,
    integer_divide,
)
from patronage.functions.periods import (
    MonthRange,
    count_distinct_dates,
    date_literal,
    month_to_index,
)
from patronage.operators.scope import first_and_last_purchase_dates

PERIOD_MONTHS = 13
MAIN_HOLDER = "1"
# Two purchase days give only one interval, which is not enough to estimate a purchase cycle.
MIN_CYCLE_DAYS = 3

_PERIODS = ("cur", "prior")


def report_periods(as_of: date) -> dict[str, MonthRange]:
    """Return the month ranges of the ``cur`` and ``prior`` periods."""
    return {
        "cur": MonthRange.around(as_of, -PERIOD_MONTHS, -1),
        "prior": MonthRange.around(as_of, -2 * PERIOD_MONTHS, -PERIOD_MONTHS - 1),
    }


def tier_members(snapshots: DataFrame, months: Sequence[str]) -> DataFrame:
    """Return ``cust_id``, ``ym`` and ``tier`` of tiered main card holders in each of ``months``."""
    is_member = (
        F.col("ym").isin(*months)
        & (F.col("holder_cd") == MAIN_HOLDER)
        & is_tiered("grade_cd")
    )
    return snapshots.filter(is_member).select(
        "cust_id", "ym", tier_label("grade_cd").alias("tier")
    )


def tier_populations(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Return the members of each period. A customer can appear in both, with different tiers."""
    periods = report_periods(as_of)
    members = tier_members(snapshots, [months.last for months in periods.values()])
    return members.select("cust_id", _period_of_month(as_of).alias("period"), "tier")


def period_measures(monthly_purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's spend, purchase days and purchase cycle per period, defaulting to 0.

    The cycle is the mean interval between purchase days, rounded to two decimal places.
    """
    first_day, last_day = first_and_last_purchase_dates()
    # Deduplicate purchase days whose lines were booked in two months of the same period.
    period_totals = (
        monthly_purchases.withColumn("period", _period_of_month(as_of))
        .dropna(subset="period")
        .groupBy("cust_id", "period", "sale_month")
        .agg(F.sum("amount").alias("amount"), F.bit_or("days").alias("days"))
        .withColumns(
            {"first": first_day, "last": last_day, "days": F.bit_count("days")}
        )
    )
    metrics = {}
    for period in _PERIODS:
        first_date, last_date, amount, day_count = (
            _value_in_period(period, F.col(name))
            for name in ("first", "last", "amount", "days")
        )
        total_days = sum_or_zero(day_count)
        mean_interval = rounded_ratio(
            F.datediff(F.max(last_date), F.min(first_date)), total_days - 1, places=2
        )
        metrics[period] = {
            "spend": sum_or_zero(amount),
            "days": total_days,
            "cycle": F.when(total_days >= MIN_CYCLE_DAYS, mean_interval).otherwise(0.0),
        }
    return period_totals.groupBy("cust_id").agg(
        *_period_metric_columns(metrics, ["spend", "days", "cycle"])
    )


def period_spend(monthly_purchases: DataFrame, as_of: date) -> DataFrame:
    """Return the spend and purchase day columns of :func:`period_measures`."""
    return period_measures(monthly_purchases, as_of).drop("cur_cycle", "prior_cycle")


def purchase_cycle(monthly_purchases: DataFrame, as_of: date) -> DataFrame:
    """Return the purchase cycle columns of :func:`period_measures`."""
    return period_measures(monthly_purchases, as_of).select(
        "cust_id", "cur_cycle", "prior_cycle"
    )


def tier_scorecard(
    populations: DataFrame,
    customer_metrics: DataFrame,
    prior_uses_current_spend: bool = False,
) -> DataFrame:
    """Compute seven metrics per tier and period over that period's members, sorted by tier.

    Buyers are members with positive spend. Sums and means exclude members with no purchase in
    either period. With ``prior_uses_current_spend``, the prior spend columns show the prior
    members' spend in the *current* period.
    """
    metrics = {}
    for period in _PERIODS:
        spend, days, cycle = (
            _value_in_period(period, F.col(f"{period}_{name}"))
            for name in ("spend", "days", "cycle")
        )
        customers = F.count_if(F.col("period") == period)
        buyers = F.count_if(spend > 0)
        total_spend = F.sum(
            _value_in_period(period, F.col("cur_spend"))
            if prior_uses_current_spend
            else spend
        )
        cycle_hundredths = F.sum(F.round(cycle * 100).cast("long"))
        metrics[period] = {
            "customers": customers,
            "buyers": buyers,
            "buyer_pct": rounded_percent(buyers, customers, places=2),
            "spend": total_spend,
            "per_buyer": integer_divide(
                divide_half_up(total_spend, buyers, scale=100), F.lit(100)
            ),
            "cycle": divide_half_up(cycle_hundredths, F.count(cycle)) / 100,
            "days": rounded_ratio(F.sum(days), F.count(days), places=2),
        }
    membership_columns = [
        metrics[period][name].alias(f"{period}_{name}")
        for period in _PERIODS
        for name in ("customers", "buyers", "buyer_pct")
    ]
    return (
        populations.join(customer_metrics, "cust_id", "left")
        .groupBy("tier")
        .agg(
            *membership_columns,
            *_period_metric_columns(metrics, ["spend", "per_buyer", "cycle", "days"]),
        )
        .orderBy("tier")
    )


def rolling_scorecard(
    members: DataFrame, daily_purchases: DataFrame, window_months: int = PERIOD_MONTHS
) -> DataFrame:
    """Compute members, buyers, spend and purchase days per month and tier over a trailing window.

    ``members`` comes from :func:`tier_members`. Each customer's daily purchases are collected once
    into an array, bounded by the number of calendar days. Each month filters that array to its
    window, which avoids shuffling a purchase once per window.
    """
    day_struct = F.struct(
        month_to_index("ym").alias("month"),
        "sale_date",
        zero_if_null("amount").alias("spend"),
    )
    histories = daily_purchases.groupBy("cust_id").agg(
        F.collect_list(day_struct).alias("history")
    )
    month = F.col("month")
    window_purchases = F.filter(
        "history", lambda day: day["month"].between(month - window_months + 1, month)
    )
    spend = F.aggregate("recent.spend", F.lit(0).cast("long"), lambda acc, x: acc + x)
    day_count = F.array_size(F.array_distinct("recent.sale_date"))
    return (
        members.withColumn("month", month_to_index("ym"))
        .join(histories, "cust_id", "left")
        .select("ym", "tier", window_purchases.alias("recent"))
        .select("ym", "tier", spend.alias("spend"), day_count.alias("dates"))
        .groupBy("ym", "tier")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("spend") > 0).alias("buyers"),
            sum_or_zero("spend").alias("spend"),
            sum_or_zero("dates").alias("purchase_days"),
        )
    )


def overdue_customers(
    members: DataFrame, daily_purchases: DataFrame, today: date, cycles: int = 2
) -> DataFrame:
    """Return members inactive for more than ``cycles`` times their mean purchase interval."""
    purchase_stats = (
        daily_purchases.groupBy("cust_id")
        .agg(
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            count_distinct_dates("sale_date").alias("purchase_days"),
        )
        .filter(F.col("purchase_days") >= MIN_CYCLE_DAYS)
    )
    span_days = F.datediff("last_date", "first_date")
    interval_count = F.col("purchase_days") - 1
    days_inactive = F.datediff(date_literal(today), "last_date")
    return members.join(
        purchase_stats.filter(days_inactive * interval_count > cycles * span_days),
        "cust_id",
    ).select(
        "cust_id",
        "tier",
        "last_date",
        "purchase_days",
        (span_days / interval_count).alias("cycle"),
        days_inactive.alias("days_away"),
    )


def _period_of_month(as_of: date) -> Column:
    periods = report_periods(as_of)
    return F.when(periods["cur"].contains(), "cur").when(
        periods["prior"].contains(), "prior"
    )


def _value_in_period(period: str, value: Column) -> Column:
    return F.when(F.col("period") == period, value)


def _period_metric_columns(
    metrics: dict[str, dict[str, Column]], names: Sequence[str]
) -> list[Column]:
    return [metrics[p][name].alias(f"{p}_{name}") for name in names for p in _PERIODS]
