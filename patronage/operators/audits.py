"""Data quality checks for issues that the reports would otherwise silently ignore."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.codes import age_band, clean_sex, is_card_number, tier_label
from patronage.functions.numbers import zero_if_null, sum_or_zero
from patronage.functions.periods import to_year_month
from patronage.operators.receipts import prefilter_shared_receipts
from patronage.operators.scope import ITEM_KEYS, RECEIPT_KEYS
from patronage.operators.snapshots import SNAPSHOT_KEYS, attach_snapshot

LOADED = "loaded"

# Customer attributes that the POS denormalizes onto each purchase line.
_DENORMALIZED_COLUMNS = ["grade_cd", "sex_cd", "age_cd"]


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column's name, position, type, non-null count and row count in one pass."""
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count(_quoted_col(field.name)).alias("non_null"),
            F.count("*").alias("row_count"),
        )
        for position, field in enumerate(df.schema, 1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def count_unmatched_facts(
    fact_tables: Mapping[str, DataFrame], lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the rows ``checked`` and the rows with no match in ``lookup`` for each fact table.

    ``fact_tables`` maps each ``link`` name to a table that references the lookup. Null keys count
    as ``unmatched``. All tables are counted per key in a single aggregation, so the lookup is read
    once, and hot keys and duplicate lookup keys cause no skew or fan-out.
    """
    fact_keys = [
        df.select(*keys, F.lit(name).alias("link")) for name, df in fact_tables.items()
    ]
    lookup_keys = lookup.select(*keys).dropna().withColumn("link", F.lit(None))
    per_key = (
        reduce(DataFrame.unionByName, fact_keys, lookup_keys)
        .groupBy(*keys)
        .agg(
            F.bool_or(F.col("link").isNull()).alias("listed"),
            *[F.count_if(F.col("link") == name).alias(name) for name in fact_tables],
        )
    )
    match_stats = [
        F.struct(
            F.lit(name).alias("link"),
            sum_or_zero(name).alias("checked"),
            sum_or_zero(F.when(~F.col("listed"), F.col(name))).alias("unmatched"),
        )
        for name in fact_tables
    ]
    return per_key.agg(F.array(*match_stats).alias("losses")).select(F.inline("losses"))


def find_shared_receipts(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Return receipts with multiple customers and the discount amount over-credited on each."""
    shared_receipts = (
        prefilter_shared_receipts(lines)
        .groupBy(RECEIPT_KEYS)
        .agg(
            F.count_distinct("cust_id").alias("customers"), F.count("*").alias("lines")
        )
        .filter(F.col("customers") > 1)
    )
    receipt_discounts = (
        discounts.withColumnRenamed("txn_date", "sale_date")
        .groupBy(RECEIPT_KEYS)
        .agg(F.sum("discount_amt").alias("discount_amt"))
    )
    discount = zero_if_null("discount_amt")
    return shared_receipts.join(receipt_discounts, RECEIPT_KEYS, "left").withColumns(
        {"discount_amt": discount, "excess_amt": discount * (F.col("customers") - 1)}
    )


def measure_snapshot_drift(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count lines per month whose denormalized tier, sex or age band differs from the snapshot."""
    line_counts = lines.groupBy(*SNAPSHOT_KEYS, *_DENORMALIZED_COLUMNS).agg(
        F.count("*").alias("lines")
    )
    snapshot_columns = [
        F.col(name).alias(f"true_{name}") for name in _DENORMALIZED_COLUMNS
    ]
    drift_checks = {
        "tier_differs": (tier_label, "grade_cd"),
        "sex_differs": (clean_sex, "sex_cd"),
        "age_differs": (age_band, "age_cd"),
    }
    mismatch_counts = [
        sum_or_zero(
            F.when(F.col(column).eqNullSafe(F.col(f"true_{column}")), 0)
            .when(to_label(column).eqNullSafe(to_label(f"true_{column}")), 0)
            .otherwise(F.col("lines"))
        ).alias(name)
        for name, (to_label, column) in drift_checks.items()
    ]
    joined = attach_snapshot(line_counts, snapshots, snapshot_columns)
    return joined.groupBy("ym").agg(F.sum("lines").alias("lines"), *mismatch_counts)


def summarize_late_bookings(lines: DataFrame, complete_percent: int) -> DataFrame:
    """Summarize load delays and lines booked in a different month, per sale month.

    ``days_to_complete`` is the minimum delay by which ``complete_percent`` of lines were loaded.
    """
    is_cross_month = F.col("ym") != F.col("sale_ym")
    month_window = Window.partitionBy("sale_ym")
    cumulative_lines = F.sum("lines").over(month_window.orderBy("delay"))
    is_complete = 100 * cumulative_lines >= complete_percent * F.sum("lines").over(
        month_window
    )
    return (
        lines.groupBy("sale_date", "load_date", "ym")
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
        .withColumn("sale_ym", to_year_month("sale_date"))
        .withColumn("delay", F.datediff("load_date", "sale_date"))
        .withColumn("is_complete", is_complete)
        .groupBy("sale_ym")
        .agg(
            F.sum("lines").alias("lines"),
            sum_or_zero(F.when(is_cross_month, F.col("lines"))).alias("moved_lines"),
            sum_or_zero(F.when(is_cross_month, F.col("amount"))).alias("moved_amount"),
            F.min(F.when(F.col("is_complete"), F.col("delay"))).alias(
                "days_to_complete"
            ),
            F.max("delay").alias("longest_delay"),
        )
    )


def with_load_status(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``status``: a purchase line's first rejection reason, or :data:`LOADED` if valid."""
    known_items = items.select(*ITEM_KEYS, F.lit(True).alias("listed"))
    status = (
        F.when(~is_card_number("cust_id"), "bad_customer")
        .when(F.col("amount").isNull(), "no_amount")
        .when(F.col("listed").isNull(), "unknown_item")
        .otherwise(LOADED)
    )
    return lines.join(known_items, ITEM_KEYS, "left").select(
        *lines.columns, status.alias("status")
    )


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
