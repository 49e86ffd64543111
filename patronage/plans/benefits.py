"""Benefit jobs: programme benefits received by each customer and their costs.

``rules`` maps each source's codes to ledger categories and sets order and service unit costs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.periods import DateRange
from patronage.operators import benefits
from patronage.operators.benefits import STANDARD_RULES, BenefitRules
from patronage.operators.scope import Scope
from patronage.operators.snapshots import (
    filter_by_months,
    materialize_and_prune_snapshots,
)
from patronage.operators.tiers import customer_tier_transitions
from patronage.plans.common import load_purchase_days
from patronage.sources.views import publish_view
from patronage.sources.warehouse import Source, Warehouse

BENEFIT_YEAR = DateRange.year(2021)

# Adds tier gift and reward categories, splits services by type and revises the unit costs.
REVISED_RULES = BenefitRules(
    tier_gifts={
        **benefits.TIER_GIFT_CATEGORIES,
        "selection_gift": ("20",),
        "new_year_gift": ("40",),
        "harvest_gift": ("50",),
        "airport_lounge": ("70",),
        "other_gift": ("99",),
    },
    points={**benefits.POINT_CATEGORIES, "free_parking": ("0008",)},
    services={"rental": ("DS01", "DS02", "DS03"), "storage": ("DS04", "DS05")},
    lounge_cost=7000,
    service_cost=3000,
)


def gift_benefits(
    spark: SparkSession,
    source: Source,
    *,
    period: DateRange = BENEFIT_YEAR,
    rules: BenefitRules = STANDARD_RULES,
) -> DataFrame:
    """Return promotional gifts, vouchers and points with the customer tier, cost and event."""
    sources = _BenefitSources(spark, source, period, rules)
    return benefits.with_tier(sources.gifts(), sources.snapshots())


def lounge_benefits(
    spark: SparkSession,
    source: Source,
    *,
    period: DateRange = BENEFIT_YEAR,
    rules: BenefitRules = STANDARD_RULES,
) -> DataFrame:
    """Return lounge and bar service costs per tiered customer and day."""
    sources = _BenefitSources(spark, source, period, rules)
    return benefits.with_tier(sources.lounge(), sources.snapshots())


def tier_gift_benefits(
    spark: SparkSession,
    source: Source,
    *,
    period: DateRange = BENEFIT_YEAR,
    rules: BenefitRules = STANDARD_RULES,
) -> DataFrame:
    """Return graded customers' parking, anniversary and mileage gifts, excluding withdrawals."""
    sources = _BenefitSources(spark, source, period, rules)
    return benefits.with_tier(sources.tier_gifts(), sources.snapshots())


def point_benefits(
    spark: SparkSession,
    source: Source,
    *,
    period: DateRange = BENEFIT_YEAR,
    rules: BenefitRules = STANDARD_RULES,
) -> DataFrame:
    """Return services and discounts redeemed with programme points."""
    sources = _BenefitSources(spark, source, period, rules)
    return benefits.with_tier(sources.points(), sources.snapshots())


def discount_benefits(
    spark: SparkSession,
    source: Source,
    *,
    period: DateRange = BENEFIT_YEAR,
    rules: BenefitRules = STANDARD_RULES,
) -> DataFrame:
    """Return receipt discounts, each attributed to the customer who made the purchase."""
    sources = _BenefitSources(spark, source, period, rules)
    return benefits.with_tier(*sources.discounts_and_snapshots())


def service_benefits(
    spark: SparkSession,
    source: Source,
    *,
    period: DateRange = BENEFIT_YEAR,
    rules: BenefitRules = STANDARD_RULES,
) -> DataFrame:
    """Return rental and storage services used by members, at a flat unit cost."""
    sources = _BenefitSources(spark, source, period, rules)
    return benefits.with_tier(sources.services(), sources.snapshots())


def benefit_ledger(
    spark: SparkSession,
    source: Source,
    *,
    period: DateRange = BENEFIT_YEAR,
    rules: BenefitRules = STANDARD_RULES,
    publish: bool = True,
) -> DataFrame:
    """Union the period's benefits from all six sources into one ledger.

    If ``publish`` is set, register the ledger and each source as views named after their jobs.
    """
    sources = _BenefitSources(spark, source, period, rules)
    discounts, snapshots = sources.discounts_and_snapshots()
    benefit_dfs = sources.all_six(discounts)
    ledger = benefits.benefit_ledger(*benefit_dfs.values(), snapshots)
    if publish:
        for view_name, benefit_df in benefit_dfs.items():
            publish_view(benefits.with_tier(benefit_df, snapshots), view_name)
        publish_view(ledger, "benefit_ledger")
    return ledger


def benefit_cost_rollup(
    spark: SparkSession,
    source: Source,
    *,
    period: DateRange = BENEFIT_YEAR,
    rules: BenefitRules = STANDARD_RULES,
) -> DataFrame:
    """Aggregate programme costs by tier and category, with subtotals and a grand total."""
    ledger = benefit_ledger(spark, source, period=period, rules=rules, publish=False)
    return benefits.roll_up_costs(ledger)


def benefit_cost_restatement(
    spark: SparkSession,
    source: Source,
    *,
    period: DateRange = BENEFIT_YEAR,
    rules: BenefitRules = REVISED_RULES,
) -> DataFrame:
    """Compare costs by tier and category under the standard rules and the revised ``rules``.

    The ledger built with ``rules`` is published as the view ``revised_benefit_ledger``.
    """
    scenarios = [
        _BenefitSources(spark, source, period, rule_set)
        for rule_set in (STANDARD_RULES, rules)
    ]
    discounts, snapshots = scenarios[0].discounts_and_snapshots()
    standard, revised = (
        benefits.benefit_ledger(*sources.all_six(discounts).values(), snapshots)
        for sources in scenarios
    )
    return benefits.compare_ledger_costs(
        standard, publish_view(revised, "revised_benefit_ledger")
    )


def benefit_cost_to_spend(
    spark: SparkSession,
    source: Source,
    *,
    period: DateRange = BENEFIT_YEAR,
    rules: BenefitRules = STANDARD_RULES,
) -> DataFrame:
    """Compare each customer's benefit cost with their spend in the same period."""
    ledger = benefit_ledger(spark, source, period=period, rules=rules, publish=False)
    return benefits.compare_cost_to_spend(
        ledger, load_purchase_days(Warehouse(spark, source), Scope(dates=period))
    )


def top_benefit_recipients(
    spark: SparkSession,
    source: Source,
    *,
    period: DateRange = BENEFIT_YEAR,
    rules: BenefitRules = STANDARD_RULES,
    places: int = 100,
) -> DataFrame:
    """Return the top ``places`` customers in each tier by total benefit cost."""
    ledger = benefit_ledger(spark, source, period=period, rules=rules, publish=False)
    return benefits.get_top_recipients(ledger, places)


def benefit_tier_retention(
    spark: SparkSession,
    source: Source,
    *,
    period: DateRange = BENEFIT_YEAR,
    rules: BenefitRules = STANDARD_RULES,
) -> DataFrame:
    """Compare tier retention at the next regrading for each category's users and non-users.

    Members self-select their benefits, so a difference can motivate an experiment but does not
    establish causation.
    """
    ledger = benefit_ledger(spark, source, period=period, rules=rules, publish=False)
    snapshots = Warehouse(spark, source).table("customer_month")
    return benefits.compute_tier_retention(
        ledger, customer_tier_transitions(snapshots, [period.end.year + 1])
    )


class _BenefitSources:
    """Supplies each benefit operator with the shared log and catalogue, filtered by ``kind``."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        period: DateRange,
        rules: BenefitRules,
    ) -> None:
        self._table = Warehouse(spark, source).table
        self._period, self._rules = period, rules

    def snapshots(self) -> DataFrame:
        """Return the monthly customer snapshots for the period."""
        return filter_by_months(self._table("customer_month"), self._period.months)

    def all_six(self, discounts: DataFrame) -> dict[str, DataFrame]:
        """Return the six benefit DataFrames keyed by job name, in the order the ledger expects."""
        return {
            "gift_benefits": self.gifts(),
            "lounge_benefits": self.lounge(),
            "tier_gift_benefits": self.tier_gifts(),
            "point_benefits": self.points(),
            "discount_benefits": discounts,
            "service_benefits": self.services(),
        }

    def gifts(self) -> DataFrame:
        lookups = map(self._catalog, ("gift", "gift_class", "gift_event"))
        return benefits.gift_benefits(
            self._log("gift"), *lookups, self._period, self._rules.gifts
        )

    def lounge(self) -> DataFrame:
        inputs = (
            self._log("lounge_visit"),
            self._log("lounge_order"),
            self._catalog("lounge_menu"),
        )
        return benefits.lounge_benefits(*inputs, self._period, self._rules.lounge_cost)

    def tier_gifts(self) -> DataFrame:
        grants, gifts = self._log_and_catalog("tier_gift")
        return benefits.tier_gift_benefits(
            grants, gifts, self._period, self._rules.tier_gifts
        )

    def points(self) -> DataFrame:
        redemptions, rewards = self._log_and_catalog("point")
        return benefits.point_benefits(
            redemptions, rewards, self._period, self._rules.points
        )

    def discounts_and_snapshots(self) -> tuple[DataFrame, DataFrame]:
        """Return materialized discounts and snapshots for their booking months plus the period."""
        discount_lines = self._table("discount_line")
        purchase_lines = self._table("purchase_line")
        discounts = benefits.discount_benefits(
            discount_lines, purchase_lines, self._period
        )
        return materialize_and_prune_snapshots(
            discounts, self._table("customer_month"), self._period.months
        )

    def services(self) -> DataFrame:
        usage_log, services = self._log_and_catalog("service")
        cost = self._rules.service_cost
        categories = self._rules.services
        return benefits.service_benefits(
            usage_log, services, self._period, cost, categories
        )

    def _log(self, kind: str) -> DataFrame:
        return self._table("benefit_log", kind)

    def _catalog(self, kind: str) -> DataFrame:
        return self._table("benefit_catalog", kind)

    def _log_and_catalog(self, kind: str) -> tuple[DataFrame, DataFrame]:
        return self._log(kind), self._catalog(kind)
