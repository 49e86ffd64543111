"""Default dates, named scopes, and the purchase loaders shared by most jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.periods import MonthRange
from patronage.operators.scope import (
    ANY_LISTED_ITEM,
    FULL_LINE,
    IN_STORE,
    Category,
    Scope,
    first_and_last_purchase_dates,
    purchase_days,
    purchase_months,
)
from patronage.sources.warehouse import Warehouse

REPORT_DATE = date(2022, 8, 15)
LAST_CLOSED_MONTH = "202207"
FLAGSHIP_STORE = "0001"
MAIN_STORES = ("0001", "0002", "0005")
RETENTION_MONTHS = MonthRange("202007", "202206")

# Scopes for the recurring cohort analyses. Windows are month offsets from the report date.
LUXURY_GOODS = Category(fields=("12",), teams=("52", "53"))
SINGLE_STORE = Scope(
    months=RETENTION_MONTHS, stores=(FLAGSHIP_STORE,), channel=IN_STORE
)
HOME_GOODS = Scope(
    window=(-23, 0),
    stores=MAIN_STORES,
    channel=IN_STORE,
    category=Category(fields=("13", "14"), teams=("41", "45")),
)
FOOD = replace(HOME_GOODS, category=Category(fields=("22",), teams=("34", "39", "40")))
TIERED_FASHION = Scope(
    window=(-24, -1),
    tiered_only=True,
    category=Category(fields=("16",), sections=(("13", "B"), ("14", "A"))),
)
LUXURY = Scope(window=(-17, 0), business_type=FULL_LINE, category=LUXURY_GOODS)
CROSS_CATEGORY = replace(LUXURY, category=ANY_LISTED_ITEM, entry=LUXURY_GOODS)

# Sales used to evaluate tiers.
TIER_SALES = Scope(channel=IN_STORE, business_type=FULL_LINE)

SCOPES = {
    "single_store": SINGLE_STORE,
    "home_goods": HOME_GOODS,
    "food": FOOD,
    "tiered_fashion": TIERED_FASHION,
    "luxury": LUXURY,
    "cross_category": CROSS_CATEGORY,
    "tier_sales": TIER_SALES,
}


def load_purchase_days(
    warehouse: Warehouse,
    scope: Scope,
    by: Sequence[Column | str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Load the purchase days in ``scope``; ``where`` is an extra filter on purchase lines."""
    return purchase_days(*_load_scope_tables(warehouse, scope, where), scope, by)


def load_purchase_months(warehouse: Warehouse, scope: Scope) -> DataFrame:
    """Load the purchase months in ``scope``."""
    return purchase_months(*_load_scope_tables(warehouse, scope), scope)


def entry_grouping_and_condition(scope: Scope) -> tuple[list[Column], Column | None]:
    """Return grouping columns that preserve the cohort entry flag, and a condition on that flag."""
    if scope.entry is None:
        return [], None
    return [scope.enters().alias("enters")], F.col("enters")


def load_cohort_purchase_days(
    warehouse: Warehouse, scope: Scope, where: Column | None = None
) -> tuple[DataFrame, Column | None]:
    """Return the purchase days needed to assign cohorts and periods, and the entry condition.

    A month overlaps at most two 30-day periods, so its first and last purchase dates are enough.
    """
    by, entry_condition = entry_grouping_and_condition(scope)
    monthly_df = purchase_months(
        *_load_scope_tables(warehouse, scope, where), scope, by
    )
    return (
        monthly_df.withColumn(
            "sale_date", F.explode(F.array(*first_and_last_purchase_dates()))
        ),
        entry_condition,
    )


def _load_scope_tables(
    warehouse: Warehouse, scope: Scope, where: Column | None = None
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    lines = warehouse.table("purchase_line")
    items = None if scope.category is None else warehouse.table("store_item")
    return (
        lines if where is None else lines.filter(where),
        warehouse.table("customer_month"),
        items,
    )
