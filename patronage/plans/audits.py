"""Audit jobs: data quality checks to run on the warehouse before relying on a report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.periods import to_year_month
from patronage.operators import audits
from patronage.operators.campaigns import MATCH_KEYS
from patronage.operators.scope import ITEM_KEYS, RECEIPT_KEYS
from patronage.operators.snapshots import SNAPSHOT_KEYS
from patronage.sources.csv_files import read_csv
from patronage.sources.schemas import RFM_EXTRACT_SCHEMA
from patronage.sources.warehouse import Source, Warehouse


def column_profile(
    spark: SparkSession,
    source: Source,
    *,
    table: str = "purchase_line",
    extract: str | None = None,
) -> DataFrame:
    """Return each column's name, type and non-null count for a table or an RFM ``extract``."""
    if extract is not None:
        return audits.column_profile(read_csv(spark, extract, RFM_EXTRACT_SCHEMA))
    return audits.column_profile(Warehouse(spark, source).table(table))


def lookup_loss_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the unmatched rows dropped by each lookup join used in the reports."""
    load_table = Warehouse(spark, source).table
    lines = load_table("purchase_line")
    snapshots = load_table("customer_month")
    # Lounge orders have no customer ID; they are linked to a customer through the visit record.
    benefit_log = load_table("benefit_log").filter(F.col("kind") != "lounge_order")
    benefit_log = benefit_log.withColumn("ym", to_year_month("log_date"))
    discounts = load_table("discount_line").withColumnRenamed("txn_date", "sale_date")
    lookups = [
        (
            {"purchase_snapshot": lines, "benefit_snapshot": benefit_log},
            snapshots,
            SNAPSHOT_KEYS,
        ),
        ({"purchase_item": lines}, load_table("store_item"), ITEM_KEYS),
        ({"discount_receipt": discounts}, lines, RECEIPT_KEYS),
        (
            {"response_target": load_table("campaign_response")},
            load_table("campaign_target"),
            MATCH_KEYS,
        ),
        (
            {"move_limit": load_table("allowance_log")},
            load_table("allowance"),
            ["cust_id", "coupon_no"],
        ),
    ]
    return reduce(
        DataFrame.unionByName,
        [audits.count_unmatched_facts(*lookup) for lookup in lookups],
    )


def shared_receipt_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find receipts with multiple customers, each of whom is credited the full discount."""
    load_table = Warehouse(spark, source).table
    return audits.find_shared_receipts(
        load_table("purchase_line"), load_table("discount_line")
    )


def snapshot_drift_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count tier, sex and age mismatches between purchase lines and the monthly snapshot."""
    load_table = Warehouse(spark, source).table
    return audits.measure_snapshot_drift(
        load_table("purchase_line"), load_table("customer_month")
    )


def late_booking_audit(
    spark: SparkSession, source: Source, *, complete_percent: int = 99
) -> DataFrame:
    """Summarize late-arriving purchase lines by month to show how long to delay reporting."""
    return audits.summarize_late_bookings(
        Warehouse(spark, source).table("purchase_line"), complete_percent
    )
