"""Prediction jobs. To avoid data leakage, each reads only data available as of its cutoff month.

Customer features are built from purchases in the ``history_months`` up to the cutoff. The campaign
models train on all earlier detections, unless ``training_months`` limits the labelled rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.codes import HOUSE_CARD
from patronage.functions.periods import MonthRange, format_month, shift_month
from patronage.models import outlook, response, upsell
from patronage.models.history import HISTORY_MONTHS, HORIZON_MONTHS
from patronage.operators.scope import ITEM_KEYS, Scope
from patronage.operators.snapshots import (
    SNAPSHOT_KEYS,
    filter_and_partition_by_customer,
)
from patronage.plans.common import LAST_CLOSED_MONTH, load_purchase_days
from patronage.sources.warehouse import Source, Warehouse

CAMPAIGN_MONTH = "202107"


def lapse_model(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: str = LAST_CLOSED_MONTH,
    history_months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Predict each recent buyer's churn probability (no purchase in the next three months)."""
    purchase_days = _load_purchase_days_until(
        Warehouse(spark, source), cutoff, history_months + HORIZON_MONTHS
    )
    return outlook.predict_churn_risk(purchase_days, cutoff, history_months)


def spend_forecast(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: str = LAST_CLOSED_MONTH,
    history_months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Forecast each recent buyer's spend over the next three months."""
    purchase_days = _load_purchase_days_until(
        Warehouse(spark, source), cutoff, history_months + HORIZON_MONTHS
    )
    return outlook.forecast_spend(
        purchase_days.filter(F.col("cust_id") != HOUSE_CARD), cutoff, history_months
    )


def tier_prospect_model(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: str = "202209",
    history_months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Predict each untiered customer's probability of reaching a tier at the next regrading."""
    warehouse = Warehouse(spark, source)
    purchase_days = _load_purchase_days_until(
        warehouse, cutoff, history_months + outlook.REGRADING_MONTHS
    )
    return outlook.score_tier_prospects(
        purchase_days, warehouse.table("customer_month"), cutoff, history_months
    )


def campaign_response_model(
    spark: SparkSession,
    source: Source,
    *,
    month: str = CAMPAIGN_MONTH,
    training_months: int | None = None,
    history_months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Return each messaged customer's same-day purchase probability and actual outcome."""
    inputs = _load_campaign_inputs(Warehouse(spark, source), month)
    return response.predict_response(*inputs, month, training_months, history_months)


def campaign_uplift_model(
    spark: SparkSession,
    source: Source,
    *,
    month: str = CAMPAIGN_MONTH,
    min_uplift: float = 0.05,
    training_months: int | None = None,
    history_months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Estimate a message's uplift for each detected customer and flag whether to send it.

    ``min_uplift`` is the increase in purchase probability at which a message breaks even.
    """
    inputs = _load_campaign_inputs(Warehouse(spark, source), month)
    return response.predict_uplift(
        *inputs, month, min_uplift, training_months, history_months
    )


def upsell_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: str = LAST_CLOSED_MONTH,
    places: int = 5,
) -> DataFrame:
    """Recommend the top ``places`` items each customer is most likely to buy for the first time."""
    table = Warehouse(spark, source).table
    within_cutoff = F.col("ym") <= cutoff
    sales = table("purchase_line").filter(within_cutoff & (F.col("amount") > 0))
    matched_sales = sales.join(table("store_item"), ITEM_KEYS).select(
        *SNAPSHOT_KEYS, "item_cd"
    )
    purchases = filter_and_partition_by_customer(
        matched_sales.distinct(), table("customer_month").filter(within_cutoff)
    )
    return upsell.recommend_items(purchases, table("store_item"), places)


def _load_purchase_days_until(
    warehouse: Warehouse, cutoff: str, months: int
) -> DataFrame:
    return load_purchase_days(
        warehouse, Scope(months=MonthRange.ending(cutoff, months))
    )


def _load_campaign_inputs(warehouse: Warehouse, month: str) -> tuple[DataFrame, ...]:
    return (
        warehouse.table("campaign_target"),
        warehouse.table("campaign_response"),
        load_purchase_days(
            warehouse,
            Scope(months=MonthRange(format_month(date.min), shift_month(month, -1))),
        ),
        warehouse.table("customer_month"),
    )
