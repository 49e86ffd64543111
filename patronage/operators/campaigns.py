"""Measure campaigns that message a customer when they are detected in a store.

A purchase *matches* a detection if both have the same :data:`MATCH_KEYS`, its amount is
positive, and it is made strictly later on the same calendar day. In the treatment arm the message
must also have been sent. A purchase after two detections matches both.

Only :func:`attribute_purchases` enumerates the matching pairs. The reports derive the same metrics
from a running count per customer and day, which scales linearly with a card's detections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.codes import HEAD_OFFICE, tier_label
from patronage.functions.numbers import zero_if_null, sum_or_zero
from patronage.functions.periods import DateRange, to_year_month
from patronage.operators.scope import as_codes
from patronage.operators.skew import join_skewed_to_summary
from patronage.operators.snapshots import attach_snapshot

MATCH_KEYS = ["cust_id", "store_cd", "campaign_id", "group_id", "arm"]
REPORT_KEYS = ["store_cd", "detect_date", "campaign_id", "group_id"]
REACH_KEYS = ["store_cd", "campaign_id", "hour_start"]
TREATMENT = "T"
CONTROL = "C"

_DAY_KEYS = [*MATCH_KEYS, "detect_date"]


def is_treated() -> Column:
    """Return whether a row is in the treatment arm."""
    return F.col("arm") == TREATMENT


def is_control() -> Column:
    """Return whether a row is in the control arm."""
    return F.col("arm") == CONTROL


def was_sent() -> Column:
    """Return whether a detection's message was sent. Never null."""
    return F.col("sent_yn").eqNullSafe("Y")


def is_attributable() -> Column:
    """Return whether purchases can be attributed to a detection."""
    return is_control() | (is_treated() & was_sent())


def filter_experiment_targets(targets: DataFrame) -> DataFrame:
    """Filter to treatment and control detections in stores, excluding the head office."""
    return targets.filter(
        F.col("arm").isin(TREATMENT, CONTROL) & (F.col("store_cd") != HEAD_OFFICE)
    )


def filter_detections(
    targets: DataFrame, months: Sequence[str], period: DateRange
) -> DataFrame:
    """Filter to experiment detections that were booked in ``months`` and occurred in ``period``."""
    in_scope = F.col("ym").isin(as_codes(months)) & period.contains_time("detected_at")
    return filter_experiment_targets(targets).filter(in_scope)


def filter_campaign_period(
    targets: DataFrame, responses: DataFrame, months: Sequence[str], period: DateRange
) -> tuple[DataFrame, DataFrame]:
    """Return the detections from :func:`filter_detections` and the purchases in ``period``."""
    return filter_detections(targets, months, period), responses.filter(
        period.contains_time("sold_at")
    )


def detections(targets: DataFrame) -> DataFrame:
    """Select the detection columns needed for matching and derive ``detect_date``."""
    detect_date = F.to_date("detected_at").alias("detect_date")
    return targets.select(*MATCH_KEYS, detect_date, "detected_at", "sent_yn")


def get_attributable_purchases(responses: DataFrame) -> DataFrame:
    """Return purchases eligible for matching, with the sale date as join key ``detect_date``."""
    detect_date = F.to_date("sold_at").alias("detect_date")
    valid_purchases = responses.filter(F.col("amount") > 0).dropna(
        subset=[*MATCH_KEYS, "sold_at"]
    )
    return valid_purchases.select(*MATCH_KEYS, detect_date, "sold_at", "amount")


def match_detections_to_purchases(
    targets: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return one row per detection and matching purchase."""
    same_day_pairs = detections(targets.filter(is_attributable())).join(
        get_attributable_purchases(responses), _DAY_KEYS
    )
    return same_day_pairs.filter(F.col("detected_at") < F.col("sold_at")).drop(
        "detect_date"
    )


def attribute_purchases(targets: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the pairs from :func:`match_detections_to_purchases` plus unmatched detections.

    Each unmatched detection gets one row with null purchase columns. This left join is built as a
    union of matched and unmatched rows so that Spark can split a skewed key on either side.
    """
    last_sales = (
        get_attributable_purchases(responses)
        .groupBy(_DAY_KEYS)
        .agg(F.max("sold_at").alias("last_sale"))
    )
    is_matched = is_attributable() & (F.col("detected_at") < F.col("last_sale"))
    unmatched = (
        join_skewed_to_summary(detections(targets), last_sales, _DAY_KEYS, "left")
        .filter(~is_matched.eqNullSafe(True))
        .drop("detect_date", "last_sale")
    )
    return match_detections_to_purchases(targets, responses).unionByName(
        unmatched, allowMissingColumns=True
    )


def compute_target_outcomes(targets: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one outcome row per :data:`MATCH_KEYS` and ``detect_date`` with a detection.

    ``sent`` indicates whether any message was sent and ``bought`` whether any purchase matched.
    ``revenue`` sums the amount over all matching pairs, and is null if there are none.
    """
    buckets, _ = _build_event_timeline(targets, responses)
    revenue = F.sum(_attributed_purchases() + zero_if_null("revenue"))
    return (
        buckets.groupBy(_DAY_KEYS)
        .agg(F.bool_or("sent").alias("sent"), F.nullifzero(revenue).alias("revenue"))
        .filter(F.col("sent").isNotNull())
        .withColumn("bought", F.col("revenue").isNotNull())
    )


def attribute_last_touch(targets: DataFrame, responses: DataFrame) -> DataFrame:
    """Attribute each matching purchase once, to the latest detection before it.

    ``touches`` counts the customer's distinct detection timestamps before the purchase.
    """
    buckets, subsecond_events = _build_event_timeline(
        targets.filter(is_attributable()), responses
    )
    has_purchase = F.col("amount").isNotNull()
    touches_before_bucket = buckets.filter(has_purchase).select(
        *MATCH_KEYS,
        "tick",
        F.col("earlier_touches").alias("carried_touches"),
        F.col("earlier_at").alias("carried_at"),
    )
    touches_within_bucket = subsecond_events.filter(has_purchase).select(
        *MATCH_KEYS,
        F.col("moment").alias("sold_at"),
        "tick",
        "earlier_touches",
        "earlier_at",
    )
    touches = zero_if_null("carried_touches") + zero_if_null("earlier_touches")
    wait_seconds = (
        (F.col("sold_at") - F.col("detected_at")).cast("long").alias("wait_seconds")
    )
    return (
        get_attributable_purchases(responses)
        .join(touches_within_bucket, [*MATCH_KEYS, "sold_at"], "left")
        .withColumn("tick", F.coalesce("tick", "sold_at"))
        .join(touches_before_bucket, [*MATCH_KEYS, "tick"])
        .withColumns(
            {"detected_at": F.coalesce("earlier_at", "carried_at"), "touches": touches}
        )
        .filter(F.col("touches") > 0)
        .select(
            *MATCH_KEYS, "sold_at", "amount", "detected_at", "touches", wait_seconds
        )
    )


def compute_daily_metrics(outcomes: DataFrame) -> DataFrame:
    """Aggregate targets, reached customers, buyers and revenue per arm and :data:`REPORT_KEYS`.

    A buyer is counted once, but their purchase contributes to revenue once for every detection
    that it matches. When no rows qualify, counts are 0 and sums are null.
    """

    def count_customers_if(condition: Column) -> Column:
        return F.count(F.when(condition, F.col("cust_id")))

    def sum_revenue_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("revenue")))

    return outcomes.groupBy(REPORT_KEYS).agg(
        count_customers_if(is_treated()).alias("t_targets"),
        count_customers_if(is_treated() & F.col("sent")).alias("t_reached"),
        count_customers_if(is_treated() & F.col("bought")).alias("t_buyers"),
        sum_revenue_if(is_treated()).alias("t_revenue"),
        count_customers_if(is_control()).alias("c_targets"),
        count_customers_if(is_control() & F.col("bought")).alias("c_buyers"),
        sum_revenue_if(is_control()).alias("c_revenue"),
    )


def build_campaign_report(
    metrics: DataFrame, stores: DataFrame, campaigns: DataFrame, groups: DataFrame
) -> DataFrame:
    """Add store, campaign and group names to the daily metrics and sort by :data:`REPORT_KEYS`.

    Each lookup is one code type from the code table. Rows missing from any lookup are dropped.
    """
    enriched_metrics = (
        metrics.withColumn("group_cd", F.concat("campaign_id", F.lit("/"), "group_id"))
        .join(_select_code_lookup(stores, "store_cd", "store_name"), "store_cd")
        .join(_select_code_lookup(groups, "group_cd", "group_name"), "group_cd")
        .join(
            _select_code_lookup(
                campaigns, "campaign_id", "campaign_name", "start_date", "end_date"
            ),
            "campaign_id",
        )
    )
    return enriched_metrics.orderBy(REPORT_KEYS).select(
        "store_name",
        "start_date",
        "end_date",
        "detect_date",
        "campaign_id",
        "campaign_name",
        "group_id",
        "group_name",
        *metrics.drop(*REPORT_KEYS).columns,
    )


def aggregate_response_by_tier(outcomes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate targets, buyers and revenue by campaign, arm and tier as of the detection month."""
    campaign_outcomes = outcomes.filter(F.col("campaign_id").isNotNull())
    return (
        attach_snapshot(
            campaign_outcomes, snapshots, ["grade_cd"], to_year_month("detect_date")
        )
        .groupBy("campaign_id", tier_label("grade_cd").alias("tier"), "arm", "cust_id")
        .agg(F.sum("revenue").alias("revenue"))
        .groupBy("campaign_id", "tier", "arm")
        .agg(
            F.count("*").alias("targets"),
            F.count("revenue").alias("buyers"),
            F.sum("revenue").alias("revenue"),
        )
    )


def uplift(outcomes: DataFrame) -> DataFrame:
    """Compare each campaign's conversion rate among reached customers with its control arm.

    ``z_score`` is the pooled two-proportion z-test statistic. Division by zero yields null.
    """
    conditions = {
        "t_reached": is_treated() & F.col("sent"),
        "t_buyers": is_treated() & F.col("bought"),
        "c_targets": is_control(),
        "c_buyers": is_control() & F.col("bought"),
    }
    counts = _count_customers(outcomes, conditions)
    t_reached, t_buyers, c_targets, c_buyers = map(F.col, conditions)
    t_rate = F.try_divide(t_buyers, t_reached)
    c_rate = F.try_divide(c_buyers, c_targets)
    pooled_rate = F.try_divide(t_buyers + c_buyers, t_reached + c_targets)
    inverse_size_sum = F.try_divide(F.lit(1), t_reached) + F.try_divide(
        F.lit(1), c_targets
    )
    return counts.withColumns(
        {
            "t_rate": t_rate,
            "c_rate": c_rate,
            "uplift": t_rate - c_rate,
            "z_score": F.try_divide(
                t_rate - c_rate,
                F.sqrt(pooled_rate * (1 - pooled_rate) * inverse_size_sum),
            ),
        }
    )


def estimate_spend_effect(
    targets: DataFrame, lines: DataFrame, window_days: int
) -> DataFrame:
    """Estimate each campaign's ``effect`` on mean spend using difference-in-differences.

    A customer's change is their spend in the ``window_days`` starting on their first detection
    date, minus their spend in the preceding ``window_days``. Customers in both arms of a campaign
    are excluded from that campaign.
    """
    customers = (
        targets.dropna(subset=["cust_id", "campaign_id"])
        .groupBy("campaign_id", "cust_id")
        .agg(
            F.when(F.min("arm") == F.max("arm"), F.min("arm")).alias("arm"),
            F.to_date(F.min("detected_at")).alias("first_day"),
        )
        .dropna(subset="arm")
    )
    daily_spend = lines.groupBy("cust_id", "sale_date").agg(
        F.sum("amount").alias("amount")
    )
    day_offset = F.datediff("sale_date", "first_day")
    amount = F.col("amount")
    signed_amount = F.when(day_offset.between(0, window_days - 1), amount).when(
        day_offset.between(-window_days, -1), -amount
    )
    spend_changes = (
        customers.join(daily_spend, "cust_id", "left")
        .groupBy("campaign_id", "cust_id", "arm")
        .agg(sum_or_zero(signed_amount).alias("change"))
    )
    arm_changes = [
        F.when(in_arm, F.col("change")) for in_arm in (is_treated(), is_control())
    ]
    t_change, c_change = (
        F.try_divide(F.sum(change), F.count(change)) for change in arm_changes
    )
    return spend_changes.groupBy("campaign_id").agg(
        *(
            F.count(change).alias(f"{prefix}_customers")
            for prefix, change in zip("tc", arm_changes)
        ),
        t_change.alias("t_change"),
        c_change.alias("c_change"),
        (t_change - c_change).alias("effect"),
        F.sqrt(
            sum(
                F.try_divide(F.var_samp(change), F.count(change))
                for change in arm_changes
            )
        ).alias("std_error"),
    )


def conversion_by_recent_contacts(
    outcomes: DataFrame, period: DateRange, lookback_days: int
) -> DataFrame:
    """Compute same-day conversion in ``period`` by arm and ``recent_contacts`` before that day.

    A contact is a day on which a customer was messaged or, in control, would have been. Frequent
    visitors buy more regardless, so message fatigue appears as a narrowing gap between the arms.
    ``outcomes`` must begin ``lookback_days`` before the period.
    """
    contacted = outcomes.filter(is_control() | F.col("sent")).dropna(subset="cust_id")
    lookback_window = (
        Window.partitionBy("cust_id", "arm")
        .orderBy(F.unix_date("detect_date"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        contacted.groupBy("cust_id", "arm", "detect_date")
        .agg(F.bool_or("bought").alias("bought"))
        .withColumn("recent_contacts", F.count("*").over(lookback_window))
        .filter(period.contains("detect_date"))
        .groupBy("arm", "recent_contacts")
        .agg(F.count("*").alias("contacts"), F.count_if("bought").alias("conversions"))
        .withColumn("rate", F.col("conversions") / F.col("contacts"))
    )


def audit_arm_assignments(targets: DataFrame) -> DataFrame:
    """Count unknown-arm detections, customers in both arms and messaged controls per campaign."""
    per_customer = (
        targets.filter(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "cust_id")
        .agg(
            F.count("*").alias("detections"),
            F.count_if(is_treated()).alias("treated"),
            F.count_if(is_control()).alias("held_out"),
            F.count_if(is_control() & was_sent()).alias("leaked"),
        )
    )

    def count_detected_customers(detection_count: Column) -> Column:
        return F.count(F.when(detection_count > 0, F.col("cust_id")))

    return per_customer.groupBy("campaign_id").agg(
        F.sum("detections").alias("detections"),
        F.sum(F.col("detections") - F.col("treated") - F.col("held_out")).alias(
            "unknown_arm"
        ),
        count_detected_customers(F.col("treated")).alias("t_customers"),
        count_detected_customers(F.col("held_out")).alias("c_customers"),
        count_detected_customers(F.least("treated", "held_out")).alias("both_arms"),
        count_detected_customers(F.col("leaked")).alias("messaged_controls"),
    )


def hourly_reach(targets: DataFrame) -> DataFrame:
    """Count each arm's detections and the messages sent per store, campaign and clock hour."""
    midnight = F.to_date("detected_at").cast("timestamp_ntz")
    hour_start = midnight + F.make_dt_interval(hours=F.hour("detected_at"))
    return (
        filter_experiment_targets(targets)
        .dropna(subset=["detected_at", "campaign_id"])
        .groupBy("store_cd", "campaign_id", hour_start.alias("hour_start"))
        .agg(
            F.count_if(is_treated()).alias("t_detections"),
            F.count_if(is_control()).alias("c_detections"),
            F.count_if(is_treated() & was_sent()).alias("sent"),
        )
    )


def _build_event_timeline(
    targets: DataFrame, responses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each customer-day's time buckets and sub-second events, with prior-row aggregates.

    A bucket is an exact second or the open interval between two, keyed by its earliest timestamp
    (``tick``). Events are sorted only within their bucket, and a day has at most 172,800 buckets,
    which bounds the daily sort per card regardless of event volume or timestamp precision.
    ``sent`` is null without a detection and ``amount`` is null without a purchase. A bucket's
    ``revenue`` covers only the matching pairs within it.
    """
    detection_events = detections(targets).select(
        *_DAY_KEYS,
        F.col("detected_at").alias("moment"),
        is_attributable().cast("long").alias("detections"),
        was_sent().alias("sent"),
    )
    purchase_events = get_attributable_purchases(responses).withColumnRenamed(
        "sold_at", "moment"
    )
    aggregations = (
        sum_or_zero("detections").alias("detections"),
        F.bool_or("sent").alias("sent"),
        F.sum("amount").alias("amount"),
    )
    has_detection = F.col("detections") > 0
    touch_columns = {
        "touches": has_detection.cast("long"),
        "at": F.when(has_detection, F.col("moment")),
    }
    events = (
        detection_events.unionByName(purchase_events, allowMissingColumns=True)
        .groupBy(*_DAY_KEYS, "moment")
        .agg(*aggregations)
        .withColumns(touch_columns)
    )
    is_subsecond = ~F.equal_null(
        F.extract(F.lit("second"), "moment"), F.second("moment")
    )
    second_of_day = (F.hour("moment") * 60 + F.minute("moment")) * 60 + F.second(
        "moment"
    )
    bucket_keys = [*_DAY_KEYS, "second"]
    subsecond_events = events.filter(is_subsecond).withColumn("second", second_of_day)
    bucket_start = F.min("moment").over(
        Window.partitionBy(bucket_keys).orderBy("moment")
    )
    subsecond_events = _with_prior_aggregates(
        subsecond_events.withColumn("tick", bucket_start), bucket_keys, "moment"
    )
    subsecond_buckets = subsecond_events.groupBy(*bucket_keys, "tick").agg(
        *aggregations,
        F.sum("touches").alias("touches"),
        F.max("at").alias("at"),
        F.sum(_attributed_purchases()).alias("revenue"),
    )
    exact_second_buckets = events.filter(~is_subsecond).withColumn(
        "tick", F.col("moment")
    )
    buckets = exact_second_buckets.unionByName(
        subsecond_buckets, allowMissingColumns=True
    )
    return _with_prior_aggregates(buckets, _DAY_KEYS, "tick"), subsecond_events


def _with_prior_aggregates(
    df: DataFrame, partition_by: Sequence[str], order_by: str
) -> DataFrame:
    prior_window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            "earlier_detections": F.sum("detections").over(prior_window),
            "earlier_touches": F.sum("touches").over(prior_window),
            "earlier_at": F.max("at").over(prior_window),
        }
    )


def _attributed_purchases() -> Column:
    """Return a timeline row's purchase amount multiplied by its number of prior detections."""
    return zero_if_null(F.col("earlier_detections") * F.col("amount"))


def _count_customers(outcomes: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    return (
        outcomes.filter(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "cust_id")
        .agg(
            *[
                F.bool_or(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .groupBy("campaign_id")
        .agg(
            *[
                F.count(F.when(F.col(name), F.col("cust_id"))).alias(name)
                for name in conditions
            ]
        )
    )


def _select_code_lookup(
    codes: DataFrame, code_alias: str, name_alias: str, *extra_columns: str
) -> DataFrame:
    return codes.select(
        F.col("code").alias(code_alias),
        F.col("code_name").alias(name_alias),
        *extra_columns,
    )
