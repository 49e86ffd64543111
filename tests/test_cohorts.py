from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from patronage.functions.periods import DateRange, MonthRange
from patronage.operators import cohorts
from patronage.operators.scope import first_and_last_purchase_dates, purchase_months
from patronage.plans import cohorts as jobs
from patronage.plans import drilldowns, live
from patronage.plans.common import SCOPES
from tests.support import collect_multiset, make_df, line, rows, sorted_rows, warehouse

ENTRY_DATE = date(2022, 1, 31)
COUNTS_SCHEMA = "cohort string, period_index int, customers bigint"


def make_purchases_from_offsets(spark, *records):
    dated_rows = [
        (cust_id, ENTRY_DATE + timedelta(offset), *rest)
        for cust_id, offset, *rest in records
    ]
    return make_df(
        spark,
        "cust_id string, sale_date date, enters boolean, amount bigint",
        *dated_rows,
    )


def test_period_index_uses_thirty_day_buckets_and_is_negative_before_entry(spark):
    purchases = make_purchases_from_offsets(
        spark, *[("a", n, n == 0, 1) for n in (-1, 0, 29, 29, 30, 90)]
    )
    activity = cohorts.cohort_activity(purchases, F.col("enters"))
    assert sorted_rows(activity, *cohorts.COHORT_CELL_KEYS) == [
        ("202201", k) for k in (-1, 0, 0, 1, 3)
    ]


def test_customers_without_entry_purchase_are_grouped_in_null_cohort(spark):
    purchases = make_purchases_from_offsets(
        spark,
        ("a", 0, True, 1),
        ("b", 0, False, 1),
        ("b", 70, None, 1),
        ("c", 5, False, 1),
    )
    counts = cohorts.cross_category_retention(purchases, F.col("enters"))
    assert sorted_rows(counts) == [(None, None, 2), ("202201", 0, 1)]


def test_cohort_size_uses_period_zero_even_with_negative_periods(spark):
    counts = make_df(
        spark, COUNTS_SCHEMA, ("c", -1, 1), ("c", 0, 4), ("c", 2, 2), (None, None, 9)
    )
    assert rows(cohorts.cohort_sizes(counts)) == [("c", 4)]
    assert rows(cohorts.cohort_matrix(counts, range(3))) == [("c", 4, None, 2)]
    retention = cohorts.cohort_retention(counts)
    assert sorted_rows(retention, "period_index", "retention") == [
        (-1, 0.25),
        (0, 1.0),
        (2, 0.5),
    ]


def test_retention_report_skips_existing_cohorts_not_calendar_months(spark):
    cells = [("202001", 0, 5), ("202106", 0, 5), ("202108", 0, 3)]
    cells += [("202107", 0, 4), ("202107", 2, 1)]
    retention = cohorts.cohort_retention(make_df(spark, COUNTS_SCHEMA, *cells))
    report = cohorts.retention_report(retention, skip_cohorts=2, periods=[1, 2])
    assert rows(report) == [("202107", 4, None, 0.25), ("202108", 3, None, None)]


def test_cumulative_spend_fills_periods_without_purchases(spark):
    purchases = make_purchases_from_offsets(
        spark, ("a", 0, True, 100), ("b", 0, True, None), ("a", 95, True, -40)
    )
    assert sorted_rows(cohorts.cumulative_spend(purchases).drop("cohort")) == [
        (0, 2, 100, 100, 50.0),
        (1, 2, 0, 100, 50.0),
        (2, 2, 0, 100, 50.0),
        (3, 2, -40, 60, 30.0),
    ]


def test_second_purchase_curve_censors_new_customers_at_observation_end(spark):
    visits = {
        "quick": [0, 0, 2, 3],
        "slow": [0, 8],
        "gone": [0, 11],
        "new": [7],
        "old": [-1, 1],
    }
    purchases = make_purchases_from_offsets(
        spark, *[(c, n, True, 1) for c in visits for n in visits[c]]
    )
    observation_window = DateRange(ENTRY_DATE, ENTRY_DATE + timedelta(10))
    curve = cohorts.second_purchase_curve(
        purchases, observation_window, by=["enters"]
    ).drop("enters")
    assert sorted_rows(curve) == [(2, 4, 1, 0.75), (8, 2, 1, 0.375)]


def test_late_booked_purchase_starts_cohort_before_month_range(spark):
    online = {"store_cd": "0007", "channel_cd": "2"}
    sales = [
        line("a", "2020-12-30", ym="202101", **online),
        line("a", "2021-02-01", **online),
        line("a", "2020-11-01", **online),
        line("b", "2021-01-05"),
    ]
    retention = jobs.retention_single_store(
        spark,
        warehouse(spark, purchase_line=sales),
        months=MonthRange("202101", "202102"),
        store="0007",
        channel="2",
        skip_cohorts=0,
    )
    assert rows(retention) == [("202012", 0, 1, 1, 1.0), ("202012", 1, 1, 1, 1.0)]


@pytest.mark.parametrize("name", SCOPES)
def test_cohort_sizes_sum_to_customer_count_in_each_scope(spark, small, name):
    kwargs = {"scope": SCOPES[name], "as_of": date(2023, 1, 31)}
    sizes = rows(jobs.cohort_sizes(spark, small, **kwargs), "cohort_size")
    assert (
        sum(size for (size,) in sizes)
        == jobs.first_purchase(spark, small, **kwargs).count()
    )
    assert sizes


@pytest.mark.parametrize("name", SCOPES)
def test_member_count_matches_cohort_cell_in_each_scope(spark, small, name):
    counts = jobs.cohort_counts(spark, small, scope=SCOPES[name]).filter(
        "period_index != 0"
    )
    cohort, period, customers = counts.orderBy(
        "period_index", F.desc("customers")
    ).first()
    members = drilldowns.cohort_members(
        spark, small, scope=SCOPES[name], cohort=cohort, period=period
    )
    assert (
        members.count()
        == spark.table("cohort_members_count").first().customers
        == customers
    )


def test_cohort_jobs_apply_scope_entry_category(spark, small):
    scope = SCOPES["cross_category"]
    expected = collect_multiset(jobs.cross_category_counts(spark, small))
    assert collect_multiset(jobs.cohort_counts(spark, small, scope=scope)) == expected
    assert (
        collect_multiset(live.stream_cohort_counts(spark, small, scope=scope))
        == expected
    )
    activity = jobs.cohort_activity(spark, small, scope=scope)
    assert (
        collect_multiset(
            activity.groupBy(cohorts.COHORT_CELL_KEYS).agg(F.count_distinct("cust_id"))
        )
        == expected
    )
    first_purchases = [
        jobs.first_purchase(spark, small, scope=s) for s in (scope, SCOPES["luxury"])
    ]
    assert collect_multiset(first_purchases[0]) == collect_multiset(first_purchases[1])


def test_purchase_months_preserves_first_and_last_purchase_dates(spark):
    day_ranges = [(first, last) for first in range(1, 32) for last in (first, 31)]
    sales = [
        line(f"{a}-{b}", date(2022, 1, day))
        for a, b in day_ranges
        for day in range(a, b + 1)
    ]
    months = purchase_months(*warehouse(spark, purchase_line=sales).values())
    actual = rows(
        months, "cust_id", *map(F.dayofmonth, first_and_last_purchase_dates())
    )
    assert set(actual) == {
        (f"{first}-{last}", first, last) for first, last in day_ranges
    }


def test_retention_all_scopes_groups_by_store_and_field(spark):
    items = [("0001", "item", "12", None, None), ("0002", "item", "12", None, None)]
    items.append(("0001", "unfiled", None, None, None))
    sales = [line("a", "2022-01-31"), line("a", "2022-03-02"), line("b", "2022-01-01")]
    sales += [
        line("a", "2022-02-01", store_cd="0002"),
        line("b", "2022-03-01", item_cd="unfiled"),
    ]
    source = warehouse(spark, purchase_line=sales, store_item=items)
    assert sorted_rows(jobs.retention_all_scopes(spark, source)) == [
        ("0001", "12", "202201", 0, 2, 2, 1.0),
        ("0001", "12", "202201", 1, 1, 2, 0.5),
        ("0002", "12", "202202", 0, 1, 1, 1.0),
    ]
