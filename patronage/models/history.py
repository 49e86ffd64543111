"""Point-in-time shopping history features for each customer, as of month end."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numbers import sum_or_zero
from patronage.functions.periods import MonthRange, date_literal, month_end, shift_month
from patronage.models.linear import Features

HISTORY_MONTHS = 12
HORIZON_MONTHS = 3


def get_required_months(
    cutoffs: Sequence[str], history_months: int = HISTORY_MONTHS
) -> MonthRange:
    """Return the booking months :func:`build_shopping_history` needs, up to the last cutoff."""
    return MonthRange(shift_month(min(cutoffs), 1 - history_months), max(cutoffs))


def build_shopping_history(
    purchase_days: DataFrame,
    cutoffs: Sequence[str],
    history_months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Build one row per ``cutoff`` month and customer who bought in the ``history_months`` window.

    ``next_days`` and ``next_spend`` cover the prediction horizon, truncated at the last cutoff.
    All cutoffs are computed in a single pass over ``purchase_days``.
    """
    cutoff_windows = [
        F.struct(
            F.lit(cutoff).alias("cutoff"),
            F.lit(shift_month(cutoff, 1 - history_months)).alias("history_from"),
            F.lit(shift_month(cutoff, 1 - HORIZON_MONTHS)).alias("recent_from"),
            F.lit(f"{cutoff[:4]}01").alias("year_from"),
            F.lit(shift_month(cutoff, HORIZON_MONTHS)).alias("horizon"),
            date_literal(month_end(cutoff)).alias("today"),
        )
        for cutoff in sorted(set(cutoffs))
    ]
    ym = F.col("ym")
    sale_date = F.col("sale_date")
    amount = F.col("amount")
    is_past = ym <= F.col("cutoff")
    is_future = ym > F.col("cutoff")
    is_recent = is_past & (ym >= F.col("recent_from"))
    is_ytd = is_past & (ym >= F.col("year_from"))
    return (
        purchase_days.filter(get_required_months(cutoffs, history_months).contains(ym))
        .select("*", F.inline(F.array(*cutoff_windows)))
        .filter(ym.between(F.col("history_from"), F.col("horizon")))
        .groupBy("cust_id", "cutoff", "today")
        .agg(
            F.min(F.when(is_past, sale_date)).alias("first_date"),
            F.max(F.when(is_past, sale_date)).alias("last_date"),
            F.count_if(is_past).alias("past_days"),
            F.count_if(is_recent).alias("recent_days"),
            F.count_if(is_future).alias("next_days"),
            sum_or_zero(F.when(is_past, amount)).alias("past_spend"),
            sum_or_zero(F.when(is_recent, amount)).alias("recent_spend"),
            sum_or_zero(F.when(is_ytd, amount)).alias("year_spend"),
            sum_or_zero(F.when(is_future, amount)).alias("next_spend"),
        )
        .filter(F.col("past_days") > 0)
    )


def clamped_log1p(value: Column | str) -> Column:
    """Return ``log(1 + value)``, or 0 for negative and null values."""
    return F.log1p(F.greatest(value, F.lit(0)))


def history_features() -> Features:
    """Return feature expressions over the columns of :func:`build_shopping_history`."""
    recency_days = F.datediff("today", "last_date")
    tenure_days = F.greatest(F.datediff("today", "first_date"), F.lit(0))
    # Expected number of visits since the last one, given the customer's visit frequency.
    missed_visits = recency_days * F.col("past_days") / (tenure_days + 30)
    return {
        "days_away": clamped_log1p(recency_days),
        "days_known": clamped_log1p(tenure_days),
        "missed_visits": clamped_log1p(missed_visits),
        "past_days": clamped_log1p("past_days"),
        "recent_days": clamped_log1p("recent_days"),
        "past_spend": clamped_log1p("past_spend"),
        "has_past_spend": F.col("past_spend") > 0,
        "recent_spend": clamped_log1p("recent_spend"),
        "has_recent_spend": F.col("recent_spend") > 0,
    }
