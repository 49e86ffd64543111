"""Cohort retention analysis of repeat purchases.

A customer's cohort is the calendar month of their first purchase *within the scope*. Periods are
30-day intervals counted from that customer's first purchase date, not calendar months.

``days`` arguments come from :func:`patronage.operators.scope.purchase_days`. ``by`` lists grouping
columns, such as the store or the buying field. Each group is analyzed independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.numbers import sum_or_zero
from patronage.functions.periods import (
    DateRange,
    count_distinct_dates,
    date_literal,
    to_year_month,
)

PERIOD_DAYS = 30
COHORT_CELL_KEYS = ["cohort", "period_index"]


def period_index(
    date_col: Column | str, first_date: Column | str, period_days: int
) -> Column:
    """Return the zero-based period of ``date_col``. The day before ``first_date`` is in period -1."""
    return F.floor(F.datediff(date_col, first_date) / period_days).cast("int")


def first_purchase(
    days: DataFrame, entry: Column | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return each customer's ``first_date``, using only rows that match ``entry`` if given."""
    return purchase_dates(days if entry is None else days.filter(entry), by=by).drop(
        "dates"
    )


def purchase_dates(
    days: DataFrame, entry: Column | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return each customer's ``first_date`` and distinct purchase ``dates``.

    If ``entry`` is given, ``first_date`` is the earliest matching date, or null if no row matches.
    The size of ``dates`` is bounded by the number of calendar days, regardless of purchase volume.
    """
    return days.groupBy("cust_id", *by).agg(
        _first_date(entry).alias("first_date"),
        F.collect_set("sale_date").alias("dates"),
    )


def explode_cohort_cells(
    customers: DataFrame, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Explode each :func:`purchase_dates` row into one row per active (cohort, period) cell."""
    periods = F.transform(
        "dates", lambda day: period_index(day, "first_date", period_days)
    )
    return (
        customers.withColumn("cohort", to_year_month("first_date"))
        .withColumn("period_index", F.explode(F.array_distinct(periods)))
        .drop("first_date", "dates")
    )


def with_cohort(
    days: DataFrame, entry: Column | None = None, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Add ``first_date``, ``cohort`` and ``period_index`` to purchase days, keeping every row."""
    first_date = _first_date(entry).over(Window.partitionBy("cust_id"))
    return _with_cohort_period(days.withColumn("first_date", first_date), period_days)


def cohort_activity(
    days: DataFrame,
    entry: Column | None = None,
    period_days: int = PERIOD_DAYS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per customer and purchase date, with the first date, cohort and period."""
    customer_dates = purchase_dates(days, entry, by).select(
        *by, "cust_id", F.explode("dates").alias("sale_date"), "first_date"
    )
    return _with_cohort_period(customer_dates, period_days)


def cohort_counts(
    days: DataFrame,
    entry: Column | None = None,
    period_days: int = PERIOD_DAYS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count distinct ``customers`` per cohort and period. Empty cells are omitted."""
    cells = explode_cohort_cells(purchase_dates(days, entry, by), period_days)
    return cells.groupBy(*by, *COHORT_CELL_KEYS).agg(F.count("*").alias("customers"))


def cross_category_retention(
    days: DataFrame, entry: Column, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Count customers active in any category, with cohorts defined by the ``entry`` condition.

    Purchases before the entry date fall in negative periods. Customers who never match ``entry``
    are counted in one cell with a null cohort and period.
    """
    return cohort_counts(days, entry, period_days)


def cohort_sizes(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each cohort's size, which is its customer count in period 0."""
    initial_counts = counts.filter(F.col("period_index") == 0)
    return initial_counts.select(*by, "cohort", F.col("customers").alias("cohort_size"))


def cohort_retention(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``cohort_size`` and the unrounded ``retention`` rate, dropping null cohorts."""
    return (
        counts.filter(F.col("cohort").isNotNull())
        .withColumn("cohort_size", _cohort_size(by))
        .withColumn("retention", F.try_divide("customers", "cohort_size"))
    )


def skip_early_cohorts(cells: DataFrame, num_cohorts: int) -> DataFrame:
    """Drop the earliest ``num_cohorts`` cohorts in the data.

    Early cohorts are inflated by existing customers whose true first purchase predates the scope.
    ``cells`` has at most one row per cohort and period, so a single-partition window is cheap.
    """
    ranked = cells.withColumn("_place", F.dense_rank().over(Window.orderBy("cohort")))
    return ranked.filter(F.col("_place") > num_cohorts).drop("_place")


def cohort_matrix(counts: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Pivot to one row per cohort, with the period ``k`` count in ``nk`` (null if empty)."""
    valid_counts = counts.filter(F.col("cohort").isNotNull())
    return _pivot_periods(valid_counts, ["cohort"], "customers", periods, "n")


def retention_report(
    retention: DataFrame, skip_cohorts: int, periods: Sequence[int]
) -> DataFrame:
    """Build a heat map table with each cohort's size and its period ``k`` retention in ``pk``."""
    filtered = skip_early_cohorts(retention, skip_cohorts)
    return _pivot_periods(
        filtered, ["cohort", "cohort_size"], "retention", periods, "p"
    ).orderBy("cohort")


def cohort_members(
    days: DataFrame,
    cohort: str,
    period: int | None = None,
    entry: Column | None = None,
    period_days: int = PERIOD_DAYS,
) -> DataFrame:
    """Return the customer IDs in a cohort, optionally only those active in ``period``."""
    # Every member is active in period 0 and appears at most once per cell.
    in_cell = (F.col("cohort") == cohort) & (F.col("period_index") == (period or 0))
    return (
        explode_cohort_cells(purchase_dates(days, entry), period_days)
        .filter(in_cell)
        .select("cust_id")
    )


def member_periods(
    days: DataFrame, entry: Column | None = None, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Aggregate purchase days, spend and entry spend per cohort member and active period."""
    entry_amount = "amount" if entry is None else F.when(entry, F.col("amount"))
    return (
        with_cohort(days, entry, period_days)
        .dropna(subset="first_date")
        .groupBy("cust_id", F.col("first_date").alias("entry_date"), *COHORT_CELL_KEYS)
        .agg(
            count_distinct_dates("sale_date").alias("purchase_days"),
            sum_or_zero("amount").alias("spend"),
            sum_or_zero(entry_amount).alias("entry_spend"),
        )
    )


def cumulative_spend(days: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Compute per-period and cumulative spend by cohort, filling gaps between active periods."""
    new_customer_id = F.when(
        F.col("sale_date") == F.col("first_date"), F.col("cust_id")
    )
    cells = (
        with_cohort(days, period_days=period_days)
        .groupBy(*COHORT_CELL_KEYS)
        .agg(
            F.count_distinct(new_customer_id).alias("customers"),
            sum_or_zero("amount").alias("spend"),
        )
    )
    cohort_window = Window.partitionBy("cohort").orderBy("period_index")
    fill_end_period = F.coalesce(
        F.lead("period_index").over(cohort_window) - 1, "period_index"
    )
    curve = cells.select(
        "cohort",
        "spend",
        F.col("period_index").alias("active_period"),
        _cohort_size().alias("cohort_size"),
        F.sum("spend").over(cohort_window).alias("cumulative_spend"),
        fill_end_period.alias("lasts_until"),
    ).withColumn("period_index", F.explode(F.sequence("active_period", "lasts_until")))
    is_active = F.col("period_index") == F.col("active_period")
    return curve.select(
        *COHORT_CELL_KEYS,
        "cohort_size",
        F.when(is_active, F.col("spend")).otherwise(0).alias("spend"),
        "cumulative_spend",
        F.try_divide("cumulative_spend", "cohort_size").alias("per_customer"),
    )


def second_purchase_curve(
    days: DataFrame, observation_range: DateRange, by: Sequence[str]
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for time to second purchase.

    Includes customers whose first purchase is within ``observation_range``. ``still_away`` is the
    share with no second purchase ``day`` days later. Customers who have not returned by the end of
    the range are right-censored: they are at risk (``waiting``) only while observed, so recent
    customers do not bias the curve. Days on which no customer ``returned`` are omitted.
    """
    end_date = date_literal(observation_range.end)
    second_date = F.get(F.sort_array("dates"), 1)
    duration_counts = (
        purchase_dates(days.filter(F.col("sale_date") <= end_date), by=by)
        .filter(observation_range.contains("first_date"))
        .groupBy(
            *by,
            F.datediff(F.coalesce(second_date, end_date), "first_date").alias("day"),
        )
        .agg(F.count("*").alias("customers"), F.count(second_date).alias("returned"))
    )
    group_window = Window.partitionBy(*by)
    conditional_survival = 1 - F.col("returned") / F.col("waiting")
    return (
        duration_counts.withColumn(
            "waiting", F.sum("customers").over(group_window.orderBy(F.desc("day")))
        )
        .filter(F.col("returned") > 0)
        .withColumn(
            "still_away",
            F.product(conditional_survival).over(group_window.orderBy("day")),
        )
        .select(*by, "day", "waiting", "returned", "still_away")
    )


def _first_date(entry: Column | None) -> Column:
    return F.min("sale_date" if entry is None else F.when(entry, F.col("sale_date")))


def _with_cohort_period(df: DataFrame, period_days: int) -> DataFrame:
    period = period_index("sale_date", "first_date", period_days)
    return df.withColumns(
        {"cohort": to_year_month("first_date"), "period_index": period}
    )


def _cohort_size(by: Sequence[str] = ()) -> Column:
    initial_count = F.when(F.col("period_index") == 0, F.col("customers"))
    return F.max(initial_count).over(Window.partitionBy(*by, "cohort"))


def _pivot_periods(
    cells: DataFrame,
    keys: Sequence[str],
    value_col: str,
    periods: Sequence[int],
    prefix: str,
) -> DataFrame:
    matrix = cells.groupBy(*keys).pivot("period_index", list(periods)).max(value_col)
    return matrix.toDF(*keys, *[f"{prefix}{period}" for period in periods])
