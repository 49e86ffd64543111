"""Compute the loyalty programme benefits each customer received and their cost.

Benefits come from six separate source logs. Each ``*_benefits`` operator normalizes one log to
:data:`BENEFIT_COLUMNS`, followed by lineage columns that trace a row back to its source.
:func:`with_tier` then adds the customer's tier. Keeping that step separate lets the ledger join
the snapshot, by far the largest lookup, once instead of six times.

Logs and catalogues have no primary keys. Unless stated otherwise, duplicate input rows produce
duplicate benefits.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.codes import (
    NO_TIER,
    RANKED_NO_TIER,
    CodeMapping,
    list_codes,
    decode,
    tier_label,
    parse_integer_code,
)
from patronage.functions.numbers import zero_if_null, sum_or_zero
from patronage.functions.periods import DateRange, to_year_month
from patronage.operators.scope import RECEIPT_KEYS
from patronage.operators.skew import join_skewed_to_summary
from patronage.operators.snapshots import SNAPSHOT_KEYS, attach_snapshot

BENEFIT_COLUMNS = ["cust_id", "benefit_date", "ym", "category", "cost", "note"]

# Class codes by ledger category for promotional gifts, tier gifts and point rewards.
GIFT_CATEGORIES: CodeMapping = {
    "merchandise_gift": ("1",),
    "voucher": ("2", "8"),
    "loyalty_points": ("11",),
}
TIER_GIFT_CATEGORIES: CodeMapping = {
    "free_parking": ("10",),
    "anniversary_gift": ("30",),
    "voucher": ("60",),
}
POINT_CATEGORIES: CodeMapping = {
    "premium_service": ("0001", "0002", "0003", "0004", "0005", "0006", "0009"),
    "point_discount": ("0007",),
}
# Tier gift classes whose note is a shared label instead of the catalogue name.
TIER_GIFT_NOTES: CodeMapping = {"mileage_gift": ("60",)}

# The assumed unit cost of a lounge order or desk service, and the tiers served at the bar.
SERVICE_COST = 5000
BAR_TIERS = ("VIP+", "VIP")
LOUNGE_CATEGORY = "lounge_service"
BAR_CATEGORY = "bar_service"

_POINT_KEYS = ["program_cd", "select_year", "select_round", "class_cd", "benefit_cd"]
_TIER_GIFT_KEYS = [*_POINT_KEYS, "grade_cd"]
_VISIT_KEYS = ["log_date", "serial_no"]


@dataclass(frozen=True)
class BenefitRules:
    """Ledger category mappings per source, and unit costs for lounge orders and services.

    Services are mapped by benefit code; unmapped codes default to ``rental_storage``.
    """

    gifts: CodeMapping = field(default_factory=GIFT_CATEGORIES.copy)
    tier_gifts: CodeMapping = field(default_factory=TIER_GIFT_CATEGORIES.copy)
    points: CodeMapping = field(default_factory=POINT_CATEGORIES.copy)
    services: CodeMapping = field(default_factory=dict)
    lounge_cost: int = SERVICE_COST
    service_cost: int = SERVICE_COST


STANDARD_RULES = BenefitRules()


def gift_benefits(
    grants: DataFrame,
    gifts: DataFrame,
    classes: DataFrame,
    events: DataFrame,
    period: DateRange,
    categories: CodeMapping = GIFT_CATEGORIES,
) -> DataFrame:
    """Return promotional gifts with the event name as ``note``, excluding unmapped classes.

    Gifts and classes pad their class codes differently, so the join key is parsed as an integer.
    """
    class_no = parse_integer_code("class_cd").alias("class_no")
    category = decode("class_cd", categories).alias("category")
    gift_lookup = (
        gifts.filter(F.col("class_cd").isin(list_codes(categories)))
        .select("benefit_cd", "unit_cost", category, class_no)
        .join(classes.select("class_cd", class_no), "class_no")
    )
    enriched_grants = (
        _filter_log_by_period(grants, period, "benefit_cd", "event_no", "store_cd")
        .join(gift_lookup, "benefit_cd")
        .join(
            events.select("event_no", "store_cd", "entry_name"),
            ["event_no", "store_cd"],
        )
    )
    columns = _benefit_columns(
        F.col("category"), zero_if_null("unit_cost"), F.col("entry_name")
    )
    return enriched_grants.select(
        *columns, "class_cd", "event_no", "benefit_cd", "store_cd"
    )


def lounge_benefits(
    visits: DataFrame,
    orders: DataFrame,
    menu: DataFrame,
    period: DateRange,
    unit_cost: int = SERVICE_COST,
) -> DataFrame:
    """Return one lounge benefit per customer and day, costed per order, with the ordered
    menu item name that sorts last as ``note``.

    Visits and orders are pre-aggregated and their counts multiplied, so duplicates never fan out.
    """
    order_counts = (
        _filter_log_by_period(orders, period, "serial_no", "benefit_cd")
        .join(menu.select("benefit_cd", "entry_name"), "benefit_cd")
        .groupBy(_VISIT_KEYS)
        .agg(F.count("*").alias("orders"), F.max("entry_name").alias("entry_name"))
    )
    visit_counts = (
        _filter_log_by_period(visits, period, "serial_no")
        .groupBy("cust_id", *_VISIT_KEYS)
        .agg(F.count("*").alias("visits"))
    )
    return (
        join_skewed_to_summary(visit_counts, order_counts, _VISIT_KEYS)
        .groupBy("cust_id", "log_date")
        .agg(
            F.sum(F.col("visits") * F.col("orders")).alias("orders"),
            F.max("entry_name").alias("entry_name"),
        )
        .select(
            _benefit_columns(
                F.lit(LOUNGE_CATEGORY), F.col("orders") * unit_cost, F.col("entry_name")
            )
        )
    )


def tier_gift_benefits(
    grants: DataFrame,
    gifts: DataFrame,
    period: DateRange,
    categories: CodeMapping = TIER_GIFT_CATEGORIES,
) -> DataFrame:
    """Return tier gifts, excluding grants that are withdrawn or have a null ``withdrawn_yn``."""
    active_grants = grants.filter(
        (F.col("withdrawn_yn") != "Y") & F.col("class_cd").isin(list_codes(categories))
    )
    enriched_grants = _filter_log_by_period(
        active_grants, period, *_TIER_GIFT_KEYS, "serial_no"
    ).join(gifts.select(*_TIER_GIFT_KEYS, "entry_name", "unit_cost"), _TIER_GIFT_KEYS)
    note = F.coalesce(decode("class_cd", TIER_GIFT_NOTES), "entry_name")
    columns = _benefit_columns(
        decode("class_cd", categories), zero_if_null("unit_cost"), note
    )
    return enriched_grants.select(*columns, "serial_no")


def point_benefits(
    redemptions: DataFrame,
    rewards: DataFrame,
    period: DateRange,
    categories: CodeMapping = POINT_CATEGORIES,
) -> DataFrame:
    """Return point redemptions costed at the points spent. Unmapped classes get a null category."""
    enriched_redemptions = _filter_log_by_period(
        redemptions, period, *_POINT_KEYS, "points", "serial_no"
    ).join(rewards.select(*_POINT_KEYS, "entry_name"), _POINT_KEYS)
    columns = _benefit_columns(
        decode("class_cd", categories), F.col("points"), F.col("entry_name")
    )
    return enriched_redemptions.select(*columns, "serial_no")


def discount_benefits(
    discounts: DataFrame, lines: DataFrame, period: DateRange
) -> DataFrame:
    """Return receipt discounts, credited to the receipt's customer in its booking month.

    If a receipt has two customers, both are credited in full.
    """
    in_period = period.contains("sale_date")
    headers = lines.filter(in_period).select(*RECEIPT_KEYS, *SNAPSHOT_KEYS)
    period_discounts = discounts.withColumnRenamed("txn_date", "sale_date").filter(
        in_period
    )
    # Most receipts have no discount, so filter them out first to deduplicate fewer rows.
    discounted_receipts = period_discounts.select(RECEIPT_KEYS).distinct()
    headers = join_skewed_to_summary(
        headers, discounted_receipts, RECEIPT_KEYS, "left_semi"
    ).distinct()
    return period_discounts.join(headers, RECEIPT_KEYS).select(
        "cust_id",
        F.col("sale_date").alias("benefit_date"),
        "ym",
        F.lit("discount").alias("category"),
        F.col("discount_amt").alias("cost"),
        F.col("event_name").alias("note"),
        "store_cd",
        "pos_no",
        "receipt_no",
        "line_no",
    )


def service_benefits(
    usage: DataFrame,
    services: DataFrame,
    period: DateRange,
    unit_cost: int = SERVICE_COST,
    categories: CodeMapping | None = None,
) -> DataFrame:
    """Return members' rental and storage service usage at a flat cost, deduplicated.

    A service listed under two names produces two rows.
    """
    member_usage = usage.filter(F.col("member_yn") == "Y")
    enriched_usage = _filter_log_by_period(
        member_usage, period, "benefit_cd", "serial_no", "store_cd"
    ).join(services.select("benefit_cd", "entry_name").distinct(), "benefit_cd")
    category = decode("benefit_cd", categories or {}, default="rental_storage")
    columns = _benefit_columns(category, F.lit(unit_cost), F.col("entry_name"))
    return enriched_usage.select(*columns, "serial_no", "store_cd").distinct()


def with_tier(benefits: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add each customer's ``tier`` for the benefit month, dropping rows without a snapshot.

    The tier-dependent lounge rules are also applied here: visitors with no tier are excluded, and
    visits by :data:`BAR_TIERS` are recategorized as bar service.
    """
    tiered = attach_snapshot(benefits, snapshots, ["grade_cd"]).select(
        "cust_id",
        tier_label("grade_cd").alias("tier"),
        *benefits.drop("cust_id").columns,
    )
    is_lounge = F.col("category").eqNullSafe(LOUNGE_CATEGORY)
    is_bar = is_lounge & F.col("tier").isin(*BAR_TIERS)
    return tiered.filter(~is_lounge | (F.col("tier") != NO_TIER)).withColumn(
        "category", F.when(is_bar, BAR_CATEGORY).otherwise(F.col("category"))
    )


def benefit_ledger(
    gifts: DataFrame,
    lounge: DataFrame,
    tier_gifts: DataFrame,
    points: DataFrame,
    discounts: DataFrame,
    services: DataFrame,
    snapshots: DataFrame,
) -> DataFrame:
    """Union all six benefit sources and add the customer's tier.

    One tier gift can be logged under two serial numbers, so tier gifts are deduplicated.
    Duplicates in the other sources are preserved.
    """
    sources = [
        df.select(BENEFIT_COLUMNS)
        for df in (gifts, lounge, points, discounts, services)
    ]
    sources.append(tier_gifts.select(BENEFIT_COLUMNS).distinct())
    return with_tier(reduce(DataFrame.unionByName, sources), snapshots)


def roll_up_costs(ledger: DataFrame) -> DataFrame:
    """Aggregate entries, customers and cost by tier and category, with subtotals and a grand total.

    The ledger is pre-aggregated by customer, so the cube expands only that smaller table.
    """
    per_customer = ledger.groupBy("tier", _category_or_unmapped(), "cust_id").agg(
        F.count("*").alias("entries"), F.sum("cost").alias("cost")
    )
    levels = F.lit(["cell", "tier", "category", "total"])
    return (
        per_customer.cube("tier", "category")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("entries").alias("entries"),
            F.count_distinct("cust_id").alias("customers"),
            F.sum("cost").alias("cost"),
        )
        .select("level", "tier", "category", "entries", "customers", "cost")
    )


def compare_ledger_costs(standard: DataFrame, revised: DataFrame) -> DataFrame:
    """Compare two ledgers' entry counts and costs for each tier and category present in either."""
    combined = standard.withColumn("side", F.lit("standard")).unionByName(
        revised.withColumn("side", F.lit("revised"))
    )
    filters = {side: F.col("side") == side for side in ("standard", "revised")}
    totals = combined.groupBy("tier", _category_or_unmapped()).agg(
        *(
            F.count_if(condition).alias(f"{side}_entries")
            for side, condition in filters.items()
        ),
        *(
            sum_or_zero(F.when(condition, combined.cost)).alias(f"{side}_cost")
            for side, condition in filters.items()
        ),
    )
    return totals.withColumn(
        "cost_change", F.col("revised_cost") - F.col("standard_cost")
    )


def compare_cost_to_spend(ledger: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare benefit count and cost with spend for each customer present in either input."""
    benefit_costs = ledger.select("cust_id", F.lit(1).alias("benefit"), "cost")
    combined = benefit_costs.unionByName(
        sales.select("cust_id", "amount"), allowMissingColumns=True
    )
    totals = combined.groupBy("cust_id").agg(
        F.count("benefit").alias("benefits"),
        sum_or_zero("cost").alias("cost"),
        sum_or_zero("amount").alias("spend"),
    )
    ratio = F.when(F.col("spend") > 0, F.col("cost") / F.col("spend"))
    return totals.withColumn("cost_ratio", ratio)


def get_top_recipients(ledger: DataFrame, places: int) -> DataFrame:
    """Return each tier's top customers by benefit cost, breaking ties by lowest card number.

    Spark keeps only each tier's top ``places`` rows per task before shuffling by tier.
    """
    rank_window = Window.partitionBy("tier").orderBy(F.desc("cost"), "cust_id")
    return (
        ledger.groupBy("tier", "cust_id")
        .agg(sum_or_zero("cost").alias("cost"), F.count("*").alias("entries"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select("tier", "place", "cust_id", "cost", "entries")
    )


def compute_tier_retention(ledger: DataFrame, transitions: DataFrame) -> DataFrame:
    """Count recipients and non-recipients who retain any tier, per December tier and category.

    ``transitions`` is one year of :func:`patronage.operators.tiers.customer_tier_transitions`.
    """
    customer_categories = ledger.groupBy("cust_id").agg(
        F.collect_set(_category_or_unmapped()).alias("categories")
    )
    # Also count every member under a null category to get the tier totals.
    categories_with_total = F.array_append(
        F.coalesce("categories", F.array()), F.lit(None).cast("string")
    )
    retention_counts = (
        transitions.filter(F.col("from_tier") != RANKED_NO_TIER)
        .join(customer_categories, "cust_id", "left")
        .withColumn("category", F.explode(categories_with_total))
        .groupBy(F.col("from_tier").alias("tier"), "category")
        .agg(
            F.count("*").alias("recipients"),
            F.count_if(F.col("to_tier") != RANKED_NO_TIER).alias("recipients_kept"),
        )
    )

    def subtract_from_tier_total(column: str) -> Column:
        return F.max(column).over(Window.partitionBy("tier")) - F.col(column)

    retention_gap = F.try_divide("recipients_kept", "recipients") - F.try_divide(
        "others_kept", "others"
    )
    return (
        retention_counts.withColumn("others", subtract_from_tier_total("recipients"))
        .withColumn("others_kept", subtract_from_tier_total("recipients_kept"))
        .dropna(subset="category")
        .withColumn("kept_gap", retention_gap)
    )


def _category_or_unmapped() -> Column:
    return F.coalesce("category", F.lit("unmapped")).alias("category")


def _filter_log_by_period(
    log: DataFrame, period: DateRange, *columns: str
) -> DataFrame:
    return log.filter(period.contains("log_date")).select(
        "cust_id", "log_date", *columns
    )


def _benefit_columns(category: Column, cost: Column, note: Column) -> list[Column]:
    return [
        F.col("cust_id"),
        F.col("log_date").alias("benefit_date"),
        to_year_month("log_date").alias("ym"),
        category.alias("category"),
        cost.cast("long").alias("cost"),
        note.alias("note"),
    ]
