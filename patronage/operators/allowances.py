"""Yearly discount allowance limits and usage per customer.

``limits`` are rows of the limit master table. ``ledger`` holds signed use and cancellation
transactions from :func:`build_allowance_ledger`.

Head office's annual report and the store report compute similar metrics under different rules
(duplicates, reason codes, null limits, grades, precision), so they share only the ledger.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.codes import (
    HEAD_OFFICE,
    NO_ALLOWANCE_GRADE,
    allowance_tier_label,
    pad_code,
)
from patronage.functions.numbers import zero_if_null, rounded_percent, sum_or_zero
from patronage.functions.periods import DateRange, date_literal
from patronage.operators.scope import as_codes
from patronage.operators.skew import join_skewed_to_summary

# The coupon number of the annual allowance, the reason code of an ordinary sale, and the
# middle-level grade codes that the annual report covers.
ANNUAL_COUPON = "999999990010"
ORDINARY_SALE = "00"
REPORTED_GRADES = (
    "1119",
    "1221",
    "122A",
    "1222",
    "122B",
    "1223",
    "1224",
    "155A",
    "1551",
)

AMOUNT_COLUMNS = ["limit_amt", "gross_amt", "eligible_amt", "discount_amt", "net_amt"]
LIMIT_COLUMNS = [
    "home_store_cd",
    "grade",
    "max_rate",
    "total_amt",
    "base_amt",
    "extra_amt",
]
CUSTOMER_YEAR_KEYS = ["cust_id", "limit_year"]

_RECEIPT_CODE_COLUMNS = ["store_cd", "pos_no", "receipt_no"]


def build_allowance_ledger(
    usage_log: DataFrame,
    coupon: str,
    period: DateRange | None = None,
    reason: str | None = None,
    dedupe: bool = False,
) -> DataFrame:
    """Return one coupon's uses and cancellations, with ``limit_amt`` negated for cancellations.

    The other amounts are already signed. With ``dedupe``, null amounts are filled with 0 and
    the rows are then deduplicated.
    """
    ledger = usage_log.filter(
        F.col("kind").isin("use", "cancel") & (F.col("coupon_no") == coupon)
    )
    if period is not None:
        ledger = ledger.filter(period.contains("txn_date"))
    if reason is not None:
        ledger = ledger.filter(F.col("reason_cd") == reason)
    sign = F.when(F.col("kind") == "cancel", -1).otherwise(1)
    ledger = ledger.withColumn("limit_amt", sign * F.col("limit_amt")).select(
        "cust_id", "txn_date", *_RECEIPT_CODE_COLUMNS, "coupon_no", *AMOUNT_COLUMNS
    )
    return ledger.fillna(0, AMOUNT_COLUMNS).distinct() if dedupe else ledger


def aggregate_net_usage(ledger: DataFrame) -> DataFrame:
    """Sum each amount column per customer, across all stores."""
    return ledger.groupBy("cust_id").agg(
        *[F.sum(name).alias(name) for name in AMOUNT_COLUMNS]
    )


def compute_entitlement(
    limits: DataFrame,
    year_grades: DataFrame,
    grade_details: DataFrame,
    grade_middles: DataFrame,
    coupon: str,
    as_of: date,
    grades: Sequence[str] = REPORTED_GRADES,
) -> DataFrame:
    """Return each graded customer's limit and the master's booked amounts for the ``as_of`` year.

    Grades are taken as of the previous day, so 1 January uses last year's. The store is the one
    that manages the grade. The total is null if all base or all extra amounts are null.
    """
    detail_lookup = grade_details.filter(
        F.col("middle_cd").isin(as_codes(grades))
    ).select(F.col("code").alias("detail_cd"), "store_cd", "middle_cd")
    middle_lookup = grade_middles.select(
        F.col("code").alias("middle_cd"),
        F.coalesce("code_name", F.lit(NO_ALLOWANCE_GRADE)).alias("middle_name"),
    )
    graded_customers = (
        year_grades.filter(
            F.col("select_year") == str((as_of - timedelta(days=1)).year)
        )
        .join(detail_lookup, "detail_cd")
        .join(middle_lookup, "middle_cd")
        .select("cust_id", "store_cd", "middle_cd", "middle_name")
    )
    customer_limits = (
        _filter_by_coupon(limits, coupon)
        .filter(DateRange.year(as_of.year).contains("start_date"))
        .groupBy("cust_id")
        .agg(
            F.max("max_rate").alias("max_rate"),
            (F.sum("base_amt") + F.sum("extra_amt")).alias("total_amt"),
            F.sum("base_amt").alias("base_amt"),
            F.sum("extra_amt").alias("extra_amt"),
            (F.sum("used_amt") - F.sum("cancelled_amt")).alias("booked_used"),
            F.sum("remaining_amt").alias("booked_remaining"),
        )
    )
    return graded_customers.join(customer_limits, "cust_id")


def compute_utilization(
    entitlement: DataFrame, usage: DataFrame, stores: DataFrame
) -> DataFrame:
    """Build the annual report of limit, logged usage, balance and percentage used, unclamped."""
    store_names = stores.select(
        F.col("code").alias("store_cd"), F.col("code_name").alias("store_name")
    )
    used_amt = zero_if_null("limit_amt")
    return (
        entitlement.join(usage.select("cust_id", "limit_amt"), "cust_id", "left")
        .join(store_names, "store_cd")
        .select(
            "cust_id",
            "store_cd",
            "store_name",
            "middle_cd",
            "middle_name",
            "max_rate",
            "total_amt",
            "base_amt",
            "extra_amt",
            used_amt.alias("used_amt"),
            (F.col("total_amt") - used_amt).alias("remaining_amt"),
            _percent_used(used_amt, places=2).alias("used_pct"),
        )
    )


def get_home_store_limits(
    limits: DataFrame,
    coupon: str,
    year: int,
    home_stores: str | Sequence[str] | None = None,
) -> DataFrame:
    """Return the limits starting in ``year`` or later for ``home_stores`` (all stores if None).

    Limits are not aggregated. The total is 0 if the base or the extra amount is null.
    """
    filtered = _filter_by_coupon(limits, coupon).filter(
        F.col("start_date") >= date_literal(date(year, 1, 1))
    )
    if home_stores is not None:
        filtered = filtered.filter(F.col("home_store_cd").isin(as_codes(home_stores)))
    return filtered.withColumns(
        {
            "grade": allowance_tier_label("grade_cd"),
            "total_amt": zero_if_null(F.col("base_amt") + F.col("extra_amt")),
            "base_amt": zero_if_null("base_amt"),
            "extra_amt": zero_if_null("extra_amt"),
        }
    ).select("cust_id", *LIMIT_COLUMNS)


def join_allowance_transactions(home_limits: DataFrame, ledger: DataFrame) -> DataFrame:
    """Left join each limit to its customer's transactions, with nulls if there are none.

    This unions an inner join and an anti join so that Spark can split a skewed customer's rows.
    """
    padded_ledger = ledger.withColumns(
        {name: pad_code(name) for name in _RECEIPT_CODE_COLUMNS}
    )
    unmatched_limits = join_skewed_to_summary(
        home_limits, ledger.select("cust_id").distinct(), ["cust_id"], "left_anti"
    )
    return home_limits.join(padded_ledger, "cust_id").unionByName(
        unmatched_limits, allowMissingColumns=True
    )


def compute_home_store_utilization(
    home_limits: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Build the store report of each customer's total and home store usage.

    A customer's transactions are grouped by distinct limit and location (home store or other).
    The report shows their only group or, if there are exactly two, the home store ones. It assumes
    one limit per customer: two identical limits double the usage, and two different ones drop
    the customer unless all usage was at the home store. Head office is never a home store.

    Limits and transactions are aggregated before the join to avoid a transaction-level join.
    """
    customer_window = Window.partitionBy("cust_id")
    # A third distinct limit already excludes the customer, so any further ones can be dropped.
    distinct_limits = (
        _filter_valid_limits(home_limits)
        .groupBy("cust_id", *LIMIT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .withColumn("nth", F.row_number().over(customer_window.orderBy(LIMIT_COLUMNS)))
        .filter(F.col("nth") <= 3)
    )
    is_home_store = (
        F.col("store_cd").eqNullSafe(F.col("home_store_cd")).alias("at_home")
    )
    usage_groups = (
        distinct_limits.join(_aggregate_usage_by_store(ledger), "cust_id", "left")
        .groupBy("cust_id", *LIMIT_COLUMNS, is_home_store)
        .agg(sum_or_zero(F.col("copies") * F.col("used_amt")).alias("group_amt"))
        .withColumns(
            {
                "groups": F.count("*").over(customer_window),
                "used_amt": F.sum("group_amt").over(customer_window),
                "home_used_amt": F.when(F.col("at_home"), F.col("group_amt")).otherwise(
                    0
                ),
            }
        )
    )
    is_reported = (F.col("groups") == 1) | ((F.col("groups") == 2) & F.col("at_home"))
    return usage_groups.filter(is_reported).select(
        "cust_id",
        *LIMIT_COLUMNS,
        "used_amt",
        _percent_used("used_amt", places=1).alias("used_pct"),
        "home_used_amt",
        _percent_used("home_used_amt", places=1).alias("home_used_pct"),
    )


def compute_store_flows(home_limits: DataFrame, ledger: DataFrame) -> DataFrame:
    """Aggregate usage by home store and transaction store, with its share of the home total."""
    home_stores = (
        _filter_valid_limits(home_limits).select("cust_id", "home_store_cd").distinct()
    )
    flows = (
        home_stores.join(_aggregate_usage_by_store(ledger), "cust_id")
        .groupBy("home_store_cd", "store_cd")
        .agg(
            F.count("*").alias("customers"),
            F.sum("moves").alias("moves"),
            F.sum("used_amt").alias("used_amt"),
        )
    )
    home_total = F.sum("used_amt").over(Window.partitionBy("home_store_cd"))
    return flows.withColumn("share", F.try_divide("used_amt", home_total))


def aggregate_yearly_limits(limits: DataFrame, coupon: str) -> DataFrame:
    """Sum ``total_amt`` and the master's ``booked_amt`` per customer and year, with nulls as 0."""
    return (
        _filter_by_coupon(limits, coupon)
        .dropna(subset=["cust_id", "start_date"])
        .groupBy("cust_id", F.year("start_date").alias("limit_year"))
        .agg(
            F.sum(zero_if_null("base_amt") + zero_if_null("extra_amt")).alias(
                "total_amt"
            ),
            F.sum(zero_if_null("used_amt") - zero_if_null("cancelled_amt")).alias(
                "booked_amt"
            ),
        )
    )


def aggregate_yearly_usage(ledger: DataFrame) -> DataFrame:
    """Return transaction count (``moves``), ``last_date`` and ``used_amt`` per customer-year."""
    partial_usage = ledger.dropna(subset=["cust_id", "txn_date"]).select(
        "cust_id",
        F.year("txn_date").alias("limit_year"),
        F.lit(1).alias("moves"),
        F.col("txn_date").alias("last_date"),
        zero_if_null("limit_amt").alias("used_amt"),
    )
    return merge_yearly_usage(partial_usage)


def merge_yearly_usage(partial_usage: DataFrame) -> DataFrame:
    """Merge partial :func:`aggregate_yearly_usage` results into one row per customer and year."""
    return partial_usage.groupBy(CUSTOMER_YEAR_KEYS).agg(
        F.sum("moves").alias("moves"),
        F.max("last_date").alias("last_date"),
        F.sum("used_amt").alias("used_amt"),
    )


def balances(yearly_usage: DataFrame, yearly_limits: DataFrame) -> DataFrame:
    """Add the limit and balance to :func:`aggregate_yearly_usage` rows; null without a limit."""
    joined = yearly_usage.join(
        yearly_limits.select(*CUSTOMER_YEAR_KEYS, "total_amt"),
        CUSTOMER_YEAR_KEYS,
        "left",
    )
    return joined.withColumn("remaining_amt", F.col("total_amt") - F.col("used_amt"))


def compute_running_balance(yearly_limits: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute the balance after each transaction day; ``ran_out`` flags the first at or below 0.

    ``yearly_limits`` comes from :func:`aggregate_yearly_limits`. A year's full limit applies from
    1 January.
    """
    daily_usage = (
        ledger.groupBy("cust_id", "txn_date")
        .agg(sum_or_zero("limit_amt").alias("day_amt"))
        .withColumn("limit_year", F.year("txn_date"))
    )
    ytd_window = Window.partitionBy(CUSTOMER_YEAR_KEYS).orderBy("txn_date")
    is_exhausted = F.col("remaining_amt") <= 0
    return (
        daily_usage.join(yearly_limits, CUSTOMER_YEAR_KEYS)
        .withColumn("used_amt", F.sum("day_amt").over(ytd_window))
        .withColumn("remaining_amt", F.col("total_amt") - F.col("used_amt"))
        .withColumn(
            "ran_out", is_exhausted & (F.count_if(is_exhausted).over(ytd_window) == 1)
        )
        .select(
            "cust_id",
            "txn_date",
            "total_amt",
            "day_amt",
            "used_amt",
            "remaining_amt",
            "ran_out",
        )
    )


def reconcile_usage(yearly_limits: DataFrame, yearly_usage: DataFrame) -> DataFrame:
    """Return the customer-years where the master's booked usage differs from the logged usage."""
    booked = yearly_limits.select(*CUSTOMER_YEAR_KEYS, "booked_amt")
    logged = yearly_usage.select(
        *CUSTOMER_YEAR_KEYS, F.col("used_amt").alias("logged_amt")
    )
    status = (
        F.when(F.col("booked_amt").isNull(), "no_limit")
        .when(F.col("logged_amt").isNull(), "no_log")
        .otherwise("differs")
    )
    return (
        booked.join(logged, CUSTOMER_YEAR_KEYS, "full")
        .withColumn(
            "difference", zero_if_null("booked_amt") - zero_if_null("logged_amt")
        )
        .withColumn("status", status)
        .filter(F.col("difference") != 0)
    )


def _filter_by_coupon(limits: DataFrame, coupon: str) -> DataFrame:
    return limits.filter(F.col("coupon_no") == coupon)


def _filter_valid_limits(home_limits: DataFrame) -> DataFrame:
    return home_limits.filter(
        F.col("cust_id").isNotNull() & (F.col("home_store_cd") != HEAD_OFFICE)
    )


def _aggregate_usage_by_store(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("cust_id", pad_code("store_cd").alias("store_cd")).agg(
        F.count("*").alias("moves"), F.sum("limit_amt").alias("used_amt")
    )


def _percent_used(used_amt: Column | str, places: int) -> Column:
    return zero_if_null(rounded_percent(used_amt, "total_amt", places))
