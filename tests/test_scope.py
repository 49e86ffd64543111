from datetime import date

import pytest

from patronage.functions.periods import MonthRange
from patronage.operators import scope
from patronage.operators.scope import ANY_LISTED_ITEM, Category, Scope
from tests.support import make_df, line, rows, make_snapshot_row, sorted_rows, warehouse


def test_tiered_only_filters_on_purchase_line_grade(spark):
    tables = warehouse(
        spark,
        purchase_line=[
            line("a", "2022-01-05", grade_cd="155101"),
            line("b", "2022-01-05"),
        ],
        customer_month=[
            make_snapshot_row("a", "202201"),
            make_snapshot_row("b", "202201", "155101"),
        ],
    )
    sales_df = scope.scoped_sales(*tables.values(), scope=Scope(tiered_only=True))
    assert rows(sales_df, "cust_id", "grade_cd") == [("a", "155101")]


@pytest.mark.parametrize(
    ("category", "expected"),
    [
        (None, ["13A", "13B", "14A", "blank", "unlisted"]),
        (ANY_LISTED_ITEM, ["13A", "13B", "14A", "blank"]),
        (Category(fields=["16"], teams=["13"]), ["13A", "13B"]),
        (Category(sections=[("13", "B"), ("14", "A")]), ["13B", "14A"]),
    ],
)
def test_select_lines_filters_by_category(spark, category, expected):
    categorized_items = [
        ("0001", code, "16", code[:2], code[2]) for code in ("13A", "13B", "14A")
    ]
    items_df = make_df(
        spark, "store_item", *categorized_items, ("0001", "blank", None, None, None)
    )
    purchases = [
        line("a", "2022-01-05", item_cd=item)
        for item in ("13A", "13B", "14A", "blank", "unlisted")
    ]
    lines_df = make_df(spark, "purchase_line", *purchases)
    filtered_df = scope.select_lines(lines_df, Scope(category=category), items_df)
    assert sorted_rows(filtered_df, "item_cd") == [(item,) for item in expected]


def test_purchase_days_aggregates_by_date_and_booking_month(spark):
    day = "2022-01-31"
    purchases = [
        line("a", day),
        line("a", day),
        line("a", day, None, ym="202202"),
        line(None, day),
    ]
    daily_df = scope.purchase_days(*warehouse(spark, purchase_line=purchases).values())
    assert sorted_rows(daily_df, "ym", "amount", "lines") == [
        ("202201", 200, 2),
        ("202202", None, 1),
    ]


def test_scope_accepts_single_store_as_string(spark):
    lines_df = make_df(spark, "purchase_line", line("a", "2022-01-05"))
    assert scope.select_lines(lines_df, Scope(stores="0001")).count() == 1


def test_relative_scope_requires_report_date(spark):
    relative_scope = Scope(window=(-23, 0))
    assert relative_scope.on(date(2022, 8, 15)).months == MonthRange("202009", "202208")
    with pytest.raises(ValueError, match="report date"):
        relative_scope.admits()
