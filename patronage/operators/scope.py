"""Choose the purchase lines that an analysis looks at.

A line counts only if its customer has a snapshot row for the month that it was booked in.
:func:`scoped_sales` keeps such lines as they are. Most analyses need no more than one row per
customer and day, and start from :func:`purchase_days` or the still smaller :func:`purchase_months`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.codes import is_tiered
from patronage.functions.periods import DateRange, MonthRange
from patronage.operators.snapshots import (
    SNAPSHOT_KEYS,
    attach_snapshot,
    filter_and_partition_by_customer,
    filter_by_months,
    materialize_and_prune_snapshots,
)

ITEM_KEYS = ["store_cd", "item_cd"]
RECEIPT_KEYS = ["sale_date", "store_cd", "pos_no", "receipt_no"]

# The channel code for sales made in a store, and the business type of full-line stores.
IN_STORE = "1"
FULL_LINE = "01"


@dataclass(frozen=True)
class Category:
    """A kind of merchandise. Every criterion that is given must hold.

    ``sections`` are pairs of buying team and section. ``Category()`` is any listed item.
    """

    fields: Sequence[str] = ()
    teams: Sequence[str] = ()
    sections: Sequence[tuple[str, str]] = ()

    def matches(self) -> Column:
        """The test on ``field_cd``, ``team_cd`` and ``pc_cd``."""
        tests = [F.lit(True)]
        if self.fields:
            tests.append(F.col("field_cd").isin(*self.fields))
        if self.teams:
            tests.append(F.col("team_cd").isin(*self.teams))
        if self.sections:
            pairs = [
                (F.col("team_cd") == t) & (F.col("pc_cd") == pc)
                for t, pc in self.sections
            ]
            tests.append(reduce(or_, pairs))
        return reduce(and_, tests)


ANY_LISTED_ITEM = Category()


@dataclass(frozen=True)
class Scope:
    """Restrictions on purchase lines; those left out do not apply.

    ``window`` gives the booking months as offsets from a report date, which :meth:`on` fills in.
    ``tiered_only`` tests the grade that the till copied onto the line, not the snapshot's.
    With a ``category``, lines whose item the store does not list are left out. With an ``entry``,
    only a purchase of that kind puts a customer into a cohort, while all count as activity.
    """

    months: MonthRange | None = None
    window: tuple[int, int] | None = None
    dates: DateRange | None = None
    stores: Sequence[str] | None = None
    channel: str | None = None
    business_type: str | None = None
    tiered_only: bool = False
    category: Category | None = None
    entry: Category | None = None

    def __post_init__(self) -> None:
        if self.entry is not None and self.category is None:
            object.__setattr__(self, "category", ANY_LISTED_ITEM)

    def enters(self) -> Column:
        """Whether one of the :func:`select_lines` can be a customer's first."""
        return (self.entry or ANY_LISTED_ITEM).matches()

    def on(self, as_of: date) -> Scope:
        """The scope for one report date."""
        if self.window is None:
            return self
        return replace(self, months=MonthRange.around(as_of, *self.window), window=None)

    def admits(self) -> Column:
        """The test on a line's own columns."""
        if self.window is not None:
            raise ValueError(
                "this scope is relative to a report date; call on(as_of) first"
            )
        tests = [F.lit(True)]
        if self.months is not None:
            tests.append(self.months.contains("ym"))
        if self.dates is not None:
            tests.append(self.dates.contains("sale_date"))
        if self.stores is not None:
            tests.append(F.col("store_cd").isin(as_codes(self.stores)))
        if self.channel is not None:
            tests.append(F.col("channel_cd") == self.channel)
        if self.business_type is not None:
            tests.append(F.col("biz_type_cd") == self.business_type)
        if self.tiered_only:
            tests.append(is_tiered("grade_cd"))
        return reduce(and_, tests)


UNFILTERED_SCOPE = Scope()


def as_codes(codes: str | Sequence[str]) -> list[str]:
    """Accept one code or several."""
    return [codes] if isinstance(codes, str) else list(codes)


def select_lines(
    lines: DataFrame, scope: Scope, items: DataFrame | None = None
) -> DataFrame:
    """The lines in scope, before the snapshot test. A category adds the item's filing codes."""
    lines = lines.filter(scope.admits())
    if scope.category is None:
        return lines
    if items is None:
        raise ValueError("a scope with a category needs the store items")
    return lines.join(items.filter(scope.category.matches()), ITEM_KEYS)


def scoped_sales(
    lines: DataFrame,
    snapshots: DataFrame,
    items: DataFrame | None = None,
    scope: Scope = UNFILTERED_SCOPE,
) -> DataFrame:
    """The lines in scope that have a snapshot row, unchanged."""
    return attach_snapshot(
        select_lines(lines, scope, items), filter_by_months(snapshots, scope.months)
    )


def purchase_days(
    lines: DataFrame,
    snapshots: DataFrame,
    items: DataFrame | None = None,
    scope: Scope = UNFILTERED_SCOPE,
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """:func:`scoped_sales` summed per ``cust_id``, ``ym``, ``sale_date`` and ``by``.

    Each row has the ``amount`` and the number of ``lines``. A date appears twice if some of its
    lines were booked late.

    Lines are summed before they are shuffled. However many lines one card holds, it leaves about a
    row per day and value of ``by``. Those rows come back in one partition, ready for any work on
    one customer at a time. A scope of dates without months stores its sums, which runs a job.
    """
    days = (
        select_lines(lines, scope, items)
        .groupBy(*SNAPSHOT_KEYS, "sale_date", *by)
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("lines"))
    )
    return _known(days, snapshots, scope)


def purchase_months(
    lines: DataFrame,
    snapshots: DataFrame,
    items: DataFrame | None = None,
    scope: Scope = UNFILTERED_SCOPE,
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """Like :func:`purchase_days`, but with one row for all days of a ``sale_month``.

    That column holds the month's first day, and bit ``n`` of ``days`` is set if the customer bought
    ``n`` days later. Each row has the ``amount`` too.
    """
    day = F.call_function("shiftleft", F.lit(1), F.dayofmonth("sale_date") - 1)
    months = (
        select_lines(lines, scope, items)
        .groupBy(*SNAPSHOT_KEYS, F.trunc("sale_date", "month").alias("sale_month"), *by)
        .agg(F.sum("amount").alias("amount"), F.bit_or(day).alias("days"))
    )
    return _known(months, snapshots, scope)


def first_and_last_purchase_dates() -> tuple[Column, Column]:
    """The first and the last purchase day of a row of :func:`purchase_months`."""

    def day_of_top_bit(bits: Column) -> Column:
        # The half keeps the logarithm of a power of two clear of rounding.
        return F.date_add("sale_month", F.log2(bits + 0.5).cast("int"))

    days = F.col("days")
    return day_of_top_bit(days.bitwiseAND(-days)), day_of_top_bit(days)


def _known(sums: DataFrame, snapshots: DataFrame, scope: Scope) -> DataFrame:
    if scope.dates is not None and scope.months is None:
        return filter_and_partition_by_customer(
            *materialize_and_prune_snapshots(sums, snapshots)
        )
    return filter_and_partition_by_customer(
        sums, filter_by_months(snapshots, scope.months)
    )
