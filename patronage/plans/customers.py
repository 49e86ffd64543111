"""Customer jobs: customer profiles, shopping patterns and market basket analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.codes import HOUSE_CARD
from patronage.functions.periods import MonthRange
from patronage.operators import baskets, customers, households, net_sales
from patronage.operators import scope as scopes
from patronage.operators.scope import ANY_LISTED_ITEM, UNFILTERED_SCOPE, Scope
from patronage.plans.common import (
    CROSS_CATEGORY,
    REPORT_DATE,
    TIERED_FASHION,
    load_purchase_days,
)
from patronage.sources.warehouse import Source, Warehouse

FLOW_MONTHS = MonthRange("202005", "202304")


def customer_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly snapshots with readable tier, sex and age band values for ad-hoc analysis."""
    return customers.customer_attributes(
        Warehouse(spark, source).table("customer_month")
    )


def scoped_sales(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    scope: Scope = TIERED_FASHION,
) -> DataFrame:
    """Return the unmodified purchase lines that a scope's reports are computed from."""
    read_table = Warehouse(spark, source).table
    lines = read_table("purchase_line")
    snapshots = read_table("customer_month")
    sales = scopes.scoped_sales(
        lines, snapshots, read_table("store_item"), scope.on(as_of)
    )
    return sales.select(lines.columns)


def net_sales_by_field(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly sales per store and buying field, net of allocated receipt discounts."""
    table_names = ("purchase_line", "discount_line", "store_item")
    return net_sales.net_sales_by_field(
        *map(Warehouse(spark, source).table, table_names)
    )


def customer_year_summary(
    spark: SparkSession, source: Source, *, year: int = 2021
) -> DataFrame:
    """Summarize each customer's tier, purchases, lounge use and campaign contacts for a year."""
    read_table = Warehouse(spark, source).table
    return customers.year_summary(
        read_table("customer_month"),
        read_table("purchase_line"),
        read_table("benefit_log", "lounge_visit"),
        read_table("campaign_target"),
        year,
    )


def monthly_customer_flow(
    spark: SparkSession, source: Source, *, months: MonthRange = FLOW_MONTHS
) -> DataFrame:
    """Count new, retained, returning and lapsed buyers per store and month."""
    read_table = Warehouse(spark, source).table
    return customers.monthly_customer_lifecycle(
        read_table("purchase_line"), read_table("customer_month"), months
    )


def cross_shopping_matrix(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    scope: Scope = CROSS_CATEGORY,
    within_days: int = 90,
) -> DataFrame:
    """Compute the share of each buying field's customers who go on to buy in each field.

    Only purchases 1 to ``within_days`` days after the first purchase in the entry field count.
    """
    daily_df = load_purchase_days(
        Warehouse(spark, source), scope.on(as_of), by=["field_cd"]
    )
    return customers.cross_shopping(daily_df, within_days)


def spend_concentration(
    spark: SparkSession, source: Source, *, tiles: int = 10
) -> DataFrame:
    """Compute the share of annual sales per customer spend quantile (deciles by default).

    Each quantile's minimum spend is the threshold that a tier of that size would need.
    """
    daily_df = load_purchase_days(
        Warehouse(spark, source), UNFILTERED_SCOPE, where=F.col("cust_id") != HOUSE_CARD
    )
    return customers.spend_concentration(daily_df, tiles)


def frequent_team_sets(
    spark: SparkSession,
    source: Source,
    *,
    min_support: float = 0.001,
    min_baskets: int = 5,
) -> DataFrame:
    """Find frequent itemsets of buying teams in customers' daily baskets, to inform upselling."""
    is_customer_sale = (F.col("cust_id") != HOUSE_CARD) & (F.col("amount") > 0)
    scope = Scope(category=ANY_LISTED_ITEM)
    daily_df = load_purchase_days(
        Warehouse(spark, source), scope, by=[baskets.team()], where=is_customer_sale
    )
    return baskets.find_frequent_itemsets(
        baskets.build_team_baskets(daily_df), min_support, min_baskets
    )


def linked_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Group cards linked by shared receipts, directly or transitively, into likely households."""
    read_table = Warehouse(spark, source).table
    lines = read_table("purchase_line").filter(F.col("cust_id") != HOUSE_CARD)
    return households.find_connected_components(
        households.build_card_edges(lines, read_table("customer_month"))
    )
