from datetime import date

import pytest

from patronage.functions.periods import MonthRange
from patronage.operators import scorecard
from patronage.operators.scope import purchase_months
from patronage.plans import tiers
from tests.support import line, rows, make_snapshot_row, sorted_rows, warehouse


def make_vip_warehouse(spark, cards, purchases):
    months = MonthRange("202005", "202304")
    snapshots = [
        make_snapshot_row(card, ym, "155201") for card in cards for ym in months
    ]
    return warehouse(spark, purchase_line=purchases, customer_month=snapshots)


def test_purchase_cycle_requires_three_purchase_days(spark):
    visits = {"a": ("01", "11", "11", "26"), "b": ("01", "11")}
    purchases = [
        line(card, f"2022-03-{day}") for card, days in visits.items() for day in days
    ]
    purchases.append(line("a", "2022-03-11", 0, ym="202204"))
    monthly_df = purchase_months(*warehouse(spark, purchase_line=purchases).values())
    as_of = date(2022, 8, 15)
    assert sorted_rows(scorecard.purchase_cycle(monthly_df, as_of)) == [
        ("a", 12.5, 0.0),
        ("b", 0.0, 0.0),
    ]
    assert sorted_rows(scorecard.period_spend(monthly_df, as_of)) == [
        ("a", 400, 0, 3, 0),
        ("b", 200, 0, 2, 0),
    ]


def test_booking_month_determines_period(spark):
    source = make_vip_warehouse(spark, "a", [line("a", "2021-06-30", 70, ym="202107")])
    spend_columns = ("cur_spend", "prior_spend")
    assert rows(tiers.customer_period_measures(spark, source), *spend_columns) == [
        (70, 0)
    ]
    next_month_df = tiers.customer_period_measures(
        spark, source, as_of=date(2022, 9, 1)
    )
    assert rows(next_month_df, *spend_columns) == [(0, 70)]


@pytest.mark.parametrize(("option", "prior_spend"), [(False, 100), (True, 300)])
def test_prior_uses_current_spend_option_selects_spend_period(
    spark, option, prior_spend
):
    source = make_vip_warehouse(
        spark, "a", [line("a", "2022-03-01", 300), line("a", "2021-03-01", 100)]
    )
    report_df = tiers.tier_scorecard(spark, source, prior_uses_current_spend=option)
    assert rows(report_df, "cur_spend", "prior_spend", "prior_per_buyer") == [
        (300, prior_spend, prior_spend)
    ]


def test_averages_include_other_period_buyers_and_exclude_non_buyers(spark):
    purchases = [line("a", f"2022-03-0{day}") for day in range(1, 5)] + [
        line("b", "2021-03-01")
    ]
    report_df = tiers.tier_scorecard(spark, make_vip_warehouse(spark, "abc", purchases))
    assert rows(
        report_df, "cur_customers", "cur_buyer_pct", "cur_days", "cur_cycle"
    ) == [(3, 33.33, 2.0, 0.5)]


@pytest.mark.parametrize(("buyers", "per_buyer"), [(100, 9), (200, 10)])
def test_spend_per_buyer_is_rounded_to_two_decimals_before_truncation(
    spark, buyers, per_buyer
):
    cards = [str(i) for i in range(buyers)]
    purchases = [line(card, "2022-03-01", 9 if card == "0" else 10) for card in cards]
    report_df = tiers.tier_scorecard(spark, make_vip_warehouse(spark, cards, purchases))
    assert rows(report_df, "cur_per_buyer") == [(per_buyer,)]


def test_date_booked_in_two_months_counts_once_while_either_month_is_in_window(spark):
    purchases = [line("a", "2021-06-30", 10), line("a", "2021-06-30", 5, ym="202107")]
    rolling_df = tiers.tier_rolling_scorecard(
        spark, make_vip_warehouse(spark, "a", purchases)
    )
    metrics_by_month = {
        ym: metrics for ym, *metrics in rows(rolling_df, "ym", "spend", "purchase_days")
    }
    actual = [
        metrics_by_month[ym]
        for ym in ("202106", "202107", "202206", "202207", "202208")
    ]
    assert actual == [[10, 1], [15, 1], [15, 1], [5, 1], [0, 0]]


def test_customer_is_not_overdue_at_exactly_twice_purchase_cycle(spark):
    visits = {
        "on_time": ("11", "16", "21"),
        "overdue": ("10", "15", "20"),
        "rare": ("01", "02"),
    }
    purchases = [
        line(card, f"2022-07-{day}") for card, days in visits.items() for day in days
    ]
    overdue_df = tiers.overdue_tier_customers(
        spark, make_vip_warehouse(spark, visits, purchases)
    )
    assert rows(overdue_df) == [("overdue", "VIP", date(2022, 7, 20), 3, 5.0, 11)]


def test_projection_applies_previous_year_transition_probabilities(spark):
    grades = {"a": ("1552", "1552"), "b": ("1552", "1551"), "joined": (None, "1111")}
    snapshots = [
        make_snapshot_row(card, ym, grade)
        for card, grade_pair in grades.items()
        for ym, grade in zip(("202112", "202201"), grade_pair)
        if grade
    ]
    projection_df = tiers.tier_mix_projection(
        spark, warehouse(spark, customer_month=snapshots), steps=2
    )
    assert projection_df.count() == 24
    assert sorted_rows(
        projection_df.filter("step = 2 AND customers > 0"), "tier", "customers"
    ) == [
        ("1.AVE", 1.0),
        ("6.VIP+", 1.75),
        ("7.VIP", 0.25),
    ]


def test_migration_counts_customers_without_a_snapshot_as_untiered(spark):
    december_grades = {
        "stays": "1111",
        "falls": "1119",
        "leaves": "1112",
        "also stays": "1113",
    }
    january_grades = {
        "stays": "1112",
        "falls": "1552",
        "joins": "1221",
        "also stays": "1111",
    }
    snapshots = [
        make_snapshot_row(card, "202112", grade)
        for card, grade in december_grades.items()
    ]
    snapshots += [
        make_snapshot_row(card, "202201", grade)
        for card, grade in january_grades.items()
    ]
    assert sorted_rows(
        tiers.tier_migration(spark, warehouse(spark, customer_month=snapshots))
    ) == [
        (2022, "1.AVE", "1.AVE", 2, 0.5),
        (2022, "1.AVE", "7.VIP", 1, 0.25),
        (2022, "1.AVE", "8.NON_EXCLL", 1, 0.25),
        (2022, "8.NON_EXCLL", "2.MVG_L", 1, 1.0),
    ]
