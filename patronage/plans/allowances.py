"""Allowance jobs: how much of the yearly discount limit is used, and where."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.periods import DateRange
from patronage.operators import allowances
from patronage.operators.allowances import ANNUAL_COUPON, ORDINARY_SALE
from patronage.plans.common import FLAGSHIP_STORE
from patronage.sources.views import publish_view
from patronage.sources.warehouse import Source, Warehouse

ALLOWANCE_DATE = date(2023, 4, 27)
STATEMENT_PERIOD = DateRange(date(2023, 3, 1), date(2023, 4, 26))


def allowance_entitlement(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = ALLOWANCE_DATE,
    coupon: str = ANNUAL_COUPON,
) -> DataFrame:
    """Return each graded customer's yearly limit, with usage and balance from the master table."""
    read_table = Warehouse(spark, source).table
    return allowances.compute_entitlement(
        read_table("allowance"),
        read_table("customer_year_grade"),
        read_table("code_book", "grade_detail"),
        read_table("code_book", "grade_middle"),
        coupon,
        as_of,
    )


def allowance_ledger(
    spark: SparkSession,
    source: Source,
    *,
    year: int = ALLOWANCE_DATE.year,
    coupon: str = ANNUAL_COUPON,
) -> DataFrame:
    """Return a year's ordinary-sale uses and cancellations, signed so that they sum to net usage."""
    log = Warehouse(spark, source).table("allowance_log")
    return allowances.build_allowance_ledger(
        log, coupon, DateRange.year(year), ORDINARY_SALE
    )


def allowance_net_usage(
    spark: SparkSession,
    source: Source,
    *,
    year: int = ALLOWANCE_DATE.year,
    coupon: str = ANNUAL_COUPON,
) -> DataFrame:
    """Return each customer's yearly usage and associated sales, net of cancellations."""
    return allowances.aggregate_net_usage(
        allowance_ledger(spark, source, year=year, coupon=coupon)
    )


def allowance_annual_report(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = ALLOWANCE_DATE,
    coupon: str = ANNUAL_COUPON,
) -> DataFrame:
    """Publish each graded customer's used and remaining allowance for the year as a view."""
    report = allowances.compute_utilization(
        allowance_entitlement(spark, source, as_of=as_of, coupon=coupon),
        allowance_net_usage(spark, source, year=as_of.year, coupon=coupon),
        Warehouse(spark, source).table("code_book", "store"),
    )
    return publish_view(report, "allowance_annual_report")


def allowance_transactions(
    spark: SparkSession,
    source: Source,
    *,
    period: DateRange = STATEMENT_PERIOD,
    home_stores: Sequence[str] | None = (FLAGSHIP_STORE,),
    coupon: str = ANNUAL_COUPON,
) -> DataFrame:
    """Return receipt-level transactions against each limit for the given home stores."""
    inputs = _load_limits_and_ledger(
        Warehouse(spark, source), coupon, period, home_stores
    )
    return allowances.join_allowance_transactions(*inputs)


def allowance_home_store_report(
    spark: SparkSession,
    source: Source,
    *,
    period: DateRange = STATEMENT_PERIOD,
    home_stores: Sequence[str] | None = (FLAGSHIP_STORE,),
    coupon: str = ANNUAL_COUPON,
) -> DataFrame:
    """Publish each customer's total and home-store usage for a period as a view.

    ``home_stores`` filters customers to one or more home stores; None includes all stores.
    """
    inputs = _load_limits_and_ledger(
        Warehouse(spark, source), coupon, period, home_stores
    )
    report = allowances.compute_home_store_utilization(*inputs)
    return publish_view(report, "allowance_home_store_report")


def allowance_store_flows(
    spark: SparkSession,
    source: Source,
    *,
    period: DateRange = STATEMENT_PERIOD,
    coupon: str = ANNUAL_COUPON,
) -> DataFrame:
    """Aggregate allowance usage by home store and transaction store."""
    inputs = _load_limits_and_ledger(
        Warehouse(spark, source), coupon, period, home_stores=None
    )
    return allowances.compute_store_flows(*inputs)


def allowance_running_balance(
    spark: SparkSession,
    source: Source,
    *,
    year: int = ALLOWANCE_DATE.year,
    coupon: str = ANNUAL_COUPON,
) -> DataFrame:
    """Return each customer's daily running balance, flagging the first day it was exhausted."""
    limits = allowances.aggregate_yearly_limits(
        Warehouse(spark, source).table("allowance"), coupon
    )
    ledger = allowance_ledger(spark, source, year=year, coupon=coupon)
    return allowances.compute_running_balance(limits, ledger)


def allowance_reconciliation(
    spark: SparkSession, source: Source, *, coupon: str = ANNUAL_COUPON
) -> DataFrame:
    """Return the customers and years whose usage in the master table differs from the log."""
    read_table = Warehouse(spark, source).table
    limits = allowances.aggregate_yearly_limits(read_table("allowance"), coupon)
    usage = allowances.aggregate_yearly_usage(
        allowances.build_allowance_ledger(read_table("allowance_log"), coupon)
    )
    return allowances.reconcile_usage(limits, usage)


def _load_limits_and_ledger(
    warehouse: Warehouse,
    coupon: str,
    period: DateRange,
    home_stores: Sequence[str] | None,
) -> tuple[DataFrame, DataFrame]:
    limits = warehouse.table("allowance")
    log = warehouse.table("allowance_log")
    return (
        allowances.get_home_store_limits(
            limits, coupon, period.start.year, home_stores
        ),
        allowances.build_allowance_ledger(log, coupon, period, dedupe=True),
    )
