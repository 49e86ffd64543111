"""Sales net of event discounts, which are logged per receipt and not per item."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.numbers import zero_if_null, sum_or_zero, integer_divide
from patronage.functions.periods import to_year_month
from patronage.operators.scope import ITEM_KEYS, RECEIPT_KEYS


def net_sales_by_field(
    lines: DataFrame, discounts: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute gross sales, discounts and net sales per month, store and buying field.

    Each receipt's lines are grouped by month and field, and weighted by their absolute amounts.
    Discounts are allocated to these groups pro rata and truncated toward zero. The remainder goes
    to the group with the largest weight, so totals reconcile exactly. Discounts with no matching
    receipt are reported as ``unmatched_amt`` under their own month and store, with a null field.

    Only discounted receipts are grouped individually, and their lines are pre-aggregated before
    the window step, so large receipts do not cause skew.
    """
    receipt_discounts = (
        discounts.withColumnRenamed("txn_date", "sale_date")
        .groupBy(*RECEIPT_KEYS, to_year_month("sale_date").alias("ym"))
        .agg(sum_or_zero("discount_amt").alias("granted"))
        .withColumn("is_part", F.lit(False))
    )
    field_sales = (
        _mask_undiscounted_receipt_keys(
            lines.join(items, ITEM_KEYS, "left"), receipt_discounts
        )
        .groupBy(*RECEIPT_KEYS, "ym", "field_cd")
        .agg(
            sum_or_zero("amount").alias("gross"),
            sum_or_zero(F.abs("amount")).alias("weight"),
        )
        .withColumn("is_part", F.lit(True))
    )
    combined = field_sales.unionByName(
        receipt_discounts, allowMissingColumns=True
    ).fillna(0, ["gross", "weight", "granted"])
    rank_window = Window.partitionBy(RECEIPT_KEYS).orderBy(
        F.desc("is_part"), F.desc("weight"), "ym", F.asc_nulls_last("field_cd")
    )
    receipt_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_receipt_keys = F.least(*(F.col(key).isNotNull() for key in RECEIPT_KEYS))
    is_matched = has_receipt_keys & F.max("is_part").over(receipt_window)
    total_discount = F.when(
        is_matched, F.sum("granted").over(receipt_window)
    ).otherwise(0)
    numerator = total_discount.cast("decimal(19, 0)") * F.col("weight")
    allocation = zero_if_null(
        integer_divide(numerator, F.nullifzero(F.sum("weight").over(receipt_window)))
    )
    remainder = F.col("to_share") - F.sum("share").over(receipt_window)
    rounding_adjustment = F.when(
        F.row_number().over(rank_window) == 1, remainder
    ).otherwise(0)
    return (
        combined.withColumns(
            {"matched": is_matched, "to_share": total_discount, "share": allocation}
        )
        .withColumn("share", F.col("share") + rounding_adjustment)
        .filter(F.col("is_part") | ~F.col("matched"))
        .groupBy("ym", "store_cd", "field_cd")
        .agg(
            F.sum("gross").alias("gross_amt"),
            F.sum("share").alias("discount_amt"),
            (F.sum("gross") - F.sum("share")).alias("net_amt"),
            sum_or_zero(F.when(~F.col("matched"), F.col("granted"))).alias(
                "unmatched_amt"
            ),
        )
    )


def _mask_undiscounted_receipt_keys(
    lines: DataFrame, receipt_discounts: DataFrame
) -> DataFrame:
    """Null out the date, POS terminal and number of receipts not in ``receipt_discounts``.

    These lines need no allocation, so they can be aggregated map-side by month, store and field.
    """
    # The build side has one row per receipt, so hot keys cannot inflate a partition's hash table,
    # and a hash join avoids sorting the lines. ``receipt_discounts`` is also grouped by month, so it
    # gets its own shuffle here, which lets Spark split a skewed receipt's lines across tasks.
    discounted_receipts = receipt_discounts.select(
        *RECEIPT_KEYS, F.lit(True).alias("_discounted")
    ).hint("shuffle_hash")
    is_discounted = F.col("_discounted")
    return lines.join(discounted_receipts, RECEIPT_KEYS, "left").withColumns(
        {
            key: F.when(is_discounted, F.col(key))
            for key in RECEIPT_KEYS
            if key != "store_cd"
        }
    )
