"""Customer activity metrics across months, stores and buying fields.

``days`` arguments come from :func:`patronage.operators.scope.purchase_days`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.codes import age_band, clean_sex, is_tiered, tier_label
from patronage.functions.numbers import sum_or_zero
from patronage.functions.periods import (
    DateRange,
    MonthRange,
    count_distinct_dates,
    index_to_month,
    month_to_index,
    to_year_month,
)
from patronage.operators.campaigns import is_treated, was_sent
from patronage.operators.cohorts import purchase_dates
from patronage.operators.ranks import ntile_counts_desc
from patronage.operators.snapshots import (
    SNAPSHOT_KEYS,
    filter_and_partition_by_customer,
    filter_by_months,
)

CUSTOMER_STORE = ["cust_id", "store_cd"]


def customer_attributes(snapshots: DataFrame) -> DataFrame:
    """Map snapshot codes to the labels used in reports."""
    return snapshots.select(
        *SNAPSHOT_KEYS,
        tier_label("grade_cd").alias("tier"),
        tier_label("grade_cd", ranked=True).alias("ranked_tier"),
        is_tiered("grade_cd").eqNullSafe(True).alias("is_tiered"),
        clean_sex("sex_cd").alias("sex_cd"),
        age_band("age_cd").alias("age_band"),
    )


def monthly_customer_lifecycle(
    lines: DataFrame, snapshots: DataFrame, months: MonthRange
) -> DataFrame:
    """Count new, retained, returning and lapsed buyers per store and month.

    Retained buyers purchased at the store in both the current and the previous month. Lapsed
    buyers purchased there in the previous month but not the current one.
    """
    monthly_buyers = (
        filter_by_months(lines, months)
        .select("store_cd", *SNAPSHOT_KEYS)
        .dropna()
        .distinct()
    )
    active_months = filter_and_partition_by_customer(
        monthly_buyers, filter_by_months(snapshots, months)
    ).select(*CUSTOMER_STORE, month_to_index("ym").alias("month"))
    month = F.col("month")
    window = Window.partitionBy(CUSTOMER_STORE).orderBy("month")
    prev_month = F.lag(month).over(window)
    next_month = F.lead(month).over(window)
    with_adjacent_months = active_months.withColumns(
        {"previous": prev_month, "following": next_month}
    )
    active_status = (
        F.when(F.col("previous").isNull(), "new")
        .when(F.col("previous") == month - 1, "retained")
        .otherwise("returning")
    )
    lapsed_status = F.when(~F.col("following").eqNullSafe(month + 1), "lapsed")
    lifecycle_events = with_adjacent_months.select(
        "store_cd",
        "month",
        F.posexplode(F.array(active_status, lapsed_status)).alias("delay", "flow"),
    )
    statuses = ("new", "retained", "returning", "lapsed")
    return (
        lifecycle_events.dropna(subset="flow")
        .groupBy("store_cd", (month + F.col("delay")).alias("ym"))
        .agg(
            *[
                F.count_if(F.col("flow") == status).alias(f"{status}_buyers")
                for status in statuses
            ]
        )
        .withColumn("ym", index_to_month("ym"))
        .filter(months.contains("ym"))
    )


def cross_shopping(days: DataFrame, within_days: int) -> DataFrame:
    """Compute the share of each field's customers who go on to purchase in each field.

    ``days`` must include ``field_cd``. A purchase counts if it is 1 to ``within_days`` days after
    the customer's first purchase in the entry field, so same-day purchases are excluded.

    Purchases are pre-aggregated to one row per customer and field. Each customer contributes at
    most once per matrix cell, so work per customer is bounded by matrix size, not purchase volume.
    """
    customer_fields = purchase_dates(days.dropna(subset="field_cd"), by=["field_cd"])
    entries = F.collect_list(F.struct("field_cd", "first_date")).over(
        Window.partitionBy("cust_id")
    )

    def has_follow_up_purchase(entry: Column) -> Column:
        entry_date = entry["first_date"]
        return F.exists(
            "dates", lambda day: F.datediff(day, entry_date).between(1, within_days)
        )

    # Append a sentinel transition with a null next_field to count each field's entrants.
    transitions = F.array_append(
        F.transform(
            F.filter("entries", has_follow_up_purchase),
            lambda e: _field_transition_struct(e["field_cd"], "field_cd"),
        ),
        _field_transition_struct("field_cd", F.lit(None).cast("string")),
    )
    transition_counts = (
        customer_fields.withColumn("entries", entries)
        .select(F.inline(transitions))
        .groupBy("entry_field", "next_field")
        .agg(F.count("*").alias("customers"))
    )
    entrant_count = F.when(F.col("next_field").isNull(), F.col("customers"))
    return (
        transition_counts.withColumn(
            "entrants", F.max(entrant_count).over(Window.partitionBy("entry_field"))
        )
        .dropna(subset="next_field")
        .withColumn("share", F.col("customers") / F.col("entrants"))
        .select("entry_field", "next_field", "entrants", "customers", "share")
    )


def spend_concentration(days: DataFrame, tiles: int) -> DataFrame:
    """Split each year's customers into ``tiles`` spend quantiles and compute their spend shares."""
    customer_spend = days.groupBy(
        "cust_id", F.year("sale_date").alias("sale_year")
    ).agg(sum_or_zero("amount").alias("spend"))
    yearly_total = F.sum("spend").over(Window.partitionBy("sale_year"))
    return (
        ntile_counts_desc(customer_spend, "spend", tiles, ["sale_year"])
        .groupBy("sale_year", "tile")
        .agg(
            F.sum("rows").alias("customers"),
            F.min("spend").alias("lowest_spend"),
            F.sum(F.col("rows") * F.col("spend")).alias("spend"),
        )
        .withColumn("share", F.try_divide("spend", yearly_total))
    )


def store_history(
    lines: DataFrame, snapshots: DataFrame, by: Sequence[str] = (), summed: bool = False
) -> DataFrame:
    """Return first and last purchase, cohort, line count and spend per customer, store and ``by``.

    Only lines with a store and a matching snapshot row are included. Set ``summed`` if ``lines``
    has already been aggregated by :func:`monthly_store_metrics`.
    """
    monthly_metrics = lines if summed else monthly_store_metrics(lines, by)
    return merge_store_history(
        filter_and_partition_by_customer(monthly_metrics, snapshots), by
    )


def monthly_store_metrics(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the :func:`store_history` metrics per booking month, without the snapshot filter."""
    sale_date = F.col("sale_date")
    line_metrics = lines.dropna(subset="store_cd").withColumns(
        {
            "first_date": sale_date,
            "last_date": sale_date,
            "lines": F.lit(1),
            "spend": F.col("amount"),
        }
    )
    return merge_store_history(line_metrics, by=["ym", *by]).drop("cohort")


def merge_store_history(pieces: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial :func:`store_history` aggregates into one row per customer, store and ``by``."""
    return pieces.groupBy(*CUSTOMER_STORE, *by).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        to_year_month(F.min("first_date")).alias("cohort"),
        F.sum("lines").alias("lines"),
        F.sum("spend").alias("spend"),
    )


def year_summary(
    snapshots: DataFrame,
    lines: DataFrame,
    lounge_visits: DataFrame,
    targets: DataFrame,
    year: int,
) -> DataFrame:
    """Summarize each customer's latest tier, purchases, lounge days and campaigns for ``year``.

    Each input is aggregated to one row per customer before joining.
    """
    period = DateRange.year(year)
    latest_tiers = (
        filter_by_months(snapshots, period.months)
        .groupBy("cust_id")
        .agg(tier_label(F.max_by("grade_cd", "ym")).alias("tier"))
    )
    lounge_days = (
        lounge_visits.filter(period.contains("log_date"))
        .groupBy("cust_id")
        .agg(F.count_distinct("log_date").alias("lounge_days"))
    )
    campaign_counts = (
        targets.filter(is_treated() & was_sent() & period.contains_time("detected_at"))
        .groupBy("cust_id")
        .agg(F.count_distinct("campaign_id").alias("campaigns"))
    )
    return (
        latest_tiers.join(
            _summarize_purchases(lines.filter(period.contains("sale_date"))),
            "cust_id",
            "left",
        )
        .join(lounge_days, "cust_id", "left")
        .join(campaign_counts, "cust_id", "left")
        .fillna(0, ["spend", "purchase_days", "lounge_days", "campaigns"])
    )


def _summarize_purchases(lines: DataFrame) -> DataFrame:
    store_spend = F.sum("spend").over(Window.partitionBy(CUSTOMER_STORE))
    store_sort_key = F.when(
        F.col("store_cd").isNotNull(), F.struct(-F.col("store_spend"), "store_cd")
    )
    return (
        lines.groupBy(*CUSTOMER_STORE, "sale_date")
        .agg(sum_or_zero("amount").alias("spend"))
        .repartition("cust_id")
        .withColumn("store_spend", store_spend)
        .groupBy("cust_id")
        .agg(
            F.sum("spend").alias("spend"),
            count_distinct_dates("sale_date").alias("purchase_days"),
            F.min(store_sort_key)["store_cd"].alias("top_store"),
        )
    )


def _field_transition_struct(
    entry_field: Column | str, next_field: Column | str
) -> Column:
    return F.named_struct(
        F.lit("entry_field"), entry_field, F.lit("next_field"), next_field
    )
