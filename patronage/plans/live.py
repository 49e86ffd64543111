"""Streaming jobs: process all available files into a live table and return the table.

When rerun with the same ``folder`` and arguments, a job reads only new files. ``files_per_batch``
sets the micro-batch size and may change between runs. Customer-level tables are stored in
``buckets`` partitions, and each batch rewrites only the affected ones. To update a table
continuously, use :mod:`patronage.streaming`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.allowances import ANNUAL_COUPON
from patronage.operators.scope import IN_STORE, Scope
from patronage.operators.visits import VISIT_GAP_MINUTES
from patronage.plans.common import FLAGSHIP_STORE, REPORT_DATE, SINGLE_STORE, TIER_SALES
from patronage.sources.partitioned import NUM_BUCKETS
from patronage.sources.scratch import resolve_state_dir
from patronage.sources.warehouse import Source, Warehouse
from patronage.streaming import allowances, campaigns, purchases


def stream_campaign_attribution(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Attribute purchases to campaign detections as records arrive on both streams."""
    warehouse = Warehouse(spark, source)
    targets = warehouse.stream("campaign_target", files_per_batch)
    responses = warehouse.stream("campaign_response", files_per_batch)
    folder = resolve_state_dir(spark, folder, "attribution")
    return campaigns.start_attribution_stream(targets, responses, folder).settle()


def stream_campaign_reach(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count deduplicated detections and sent messages per store, campaign and hour."""
    targets = Warehouse(spark, source).stream("campaign_target", files_per_batch)
    return campaigns.start_reach_stream(
        targets, resolve_state_dir(spark, folder, "reach")
    ).settle()


def stream_visit_sessions(
    spark: SparkSession,
    source: Source,
    *,
    gap_minutes: int = VISIT_GAP_MINUTES,
    buckets: int = NUM_BUCKETS,
    folder: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize detections into store visits and count the messages sent per visit."""
    targets = Warehouse(spark, source).stream("campaign_target", files_per_batch)
    folder = resolve_state_dir(
        spark, folder, "visits", gap_minutes=gap_minutes, buckets=buckets
    )
    return campaigns.start_visits_stream(
        targets, folder, gap_minutes=gap_minutes, buckets=buckets
    ).settle()


def stream_allowance_balance(
    spark: SparkSession,
    source: Source,
    *,
    coupon: str = ANNUAL_COUPON,
    buckets: int = NUM_BUCKETS,
    folder: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each customer's allowance balance as redemptions and cancellations arrive."""
    warehouse = Warehouse(spark, source)
    allowance_log = warehouse.stream("allowance_log", files_per_batch)
    folder = resolve_state_dir(
        spark, folder, "balances", coupon=coupon, buckets=buckets
    )
    limits = warehouse.table("allowance")
    return allowances.start_balances_stream(
        allowance_log, limits, coupon, folder, buckets=buckets
    ).settle()


def stream_tier_daily_spend(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update daily spend per store and snapshot tier as purchases arrive."""
    inputs = _load_purchase_inputs(Warehouse(spark, source), files_per_batch)
    folder = resolve_state_dir(spark, folder, "tier-spend")
    return purchases.start_tier_spend_stream(*inputs, TIER_SALES, folder).settle()


def stream_rfm_scores(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    store: str = FLAGSHIP_STORE,
    buckets: int = NUM_BUCKETS,
    folder: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the RFM metrics and codes of one store's customers as purchases arrive."""
    inputs = _load_purchase_inputs(Warehouse(spark, source), files_per_batch)
    scope = Scope(stores=[store], channel=IN_STORE)
    folder = resolve_state_dir(
        spark, folder, "rfm", as_of=as_of, store=store, buckets=buckets
    )
    return purchases.start_rfm_stream(
        *inputs, scope, as_of, folder, buckets=buckets
    ).settle()


def stream_cohort_counts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    scope: Scope = SINGLE_STORE,
    buckets: int = NUM_BUCKETS,
    folder: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update cohort counts, correcting them when late data changes a first purchase date."""
    inputs = _load_purchase_inputs(Warehouse(spark, source), files_per_batch)
    scope = scope.on(as_of)
    folder = resolve_state_dir(spark, folder, "cohorts", scope=scope, buckets=buckets)
    return purchases.start_cohort_counts_stream(
        *inputs, scope, folder, buckets=buckets
    ).settle()


def _load_purchase_inputs(
    warehouse: Warehouse, files_per_batch: int | None
) -> tuple[DataFrame, ...]:
    lines = warehouse.stream("purchase_line", files_per_batch)
    return lines, warehouse.table("customer_month"), warehouse.table("store_item")
