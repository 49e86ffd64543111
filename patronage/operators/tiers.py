"""Analyze customer transitions between tiers. Grades are reset each January."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.codes import RANKED_NO_TIER, RANKED_TIERS, tier_label
from patronage.functions.periods import index_to_month, month_to_index
from patronage.operators.snapshots import SNAPSHOT_KEYS, attach_snapshot
from patronage.operators.spans import merge_intervals

STORE_DAY_TIER = ["sale_date", "store_cd", "tier"]

_TRANSITION_KEYS = ["from_tier", "to_tier"]


def customer_tier_transitions(snapshots: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return each customer's ranked tiers in January of ``grade_year`` and the prior December.

    A tier is null for customers who have no snapshot in that month.
    """

    def select_tiers(tier_col: str, month: str, year_offset: int) -> DataFrame:
        months = [f"{year - year_offset:04d}{month}" for year in years]
        return snapshots.filter(F.col("ym").isin(months)).select(
            "cust_id",
            (F.substring("ym", 1, 4).try_cast("int") + year_offset).alias("grade_year"),
            tier_label("grade_cd", ranked=True).alias(tier_col),
        )

    december = select_tiers("from_tier", "12", 1)
    january = select_tiers("to_tier", "01", 0)
    return december.join(january, ["cust_id", "grade_year"], "full")


def count_tier_transitions(snapshots: DataFrame, years: Sequence[int]) -> DataFrame:
    """Count :func:`customer_tier_transitions` by year and tier pair."""
    transitions = customer_tier_transitions(snapshots, years)
    return transitions.groupBy("grade_year", *_TRANSITION_KEYS).agg(
        F.count("*").alias("customers")
    )


def tier_migration(transition_counts: DataFrame) -> DataFrame:
    """Add each transition's ``share`` of its December tier to :func:`count_tier_transitions`.

    Customers without a snapshot are treated as having no tier.
    """
    filled_counts = (
        transition_counts.fillna(RANKED_NO_TIER, _TRANSITION_KEYS)
        .groupBy("grade_year", *_TRANSITION_KEYS)
        .agg(F.sum("customers").alias("customers"))
    )
    from_tier_total = F.sum("customers").over(
        Window.partitionBy("grade_year", "from_tier")
    )
    return filled_counts.withColumn("share", F.col("customers") / from_tier_total)


def tier_mix_projection(transition_counts: DataFrame, steps: int) -> DataFrame:
    """Project expected customers per tier by applying one year's transitions ``steps`` times.

    ``transition_counts`` comes from :func:`count_tier_transitions`. Step 0 is that January's tier
    distribution. Transition probabilities are estimated from customers present in both months;
    a tier with no such customers is treated as an absorbing state.
    """
    tiers = F.lit(list(RANKED_TIERS))

    def append_next_distribution(acc: Column, _step: Column) -> Column:
        distribution = F.element_at(acc, -1)

        def project_tier_count(_tier: Column, tier_index: Column) -> Column:
            return _array_sum(
                F.zip_with(
                    distribution, "chances", lambda count, row: count * row[tier_index]
                )
            )

        return F.array_append(acc, F.transform(tiers, project_tier_count))

    distributions = F.aggregate(
        F.array_repeat(F.lit(0), steps), F.array("start"), append_next_distribution
    )
    return (
        _markov_chain(transition_counts, tiers)
        .select(F.posexplode(distributions).alias("step", "mix"))
        .select(
            "step",
            F.explode(F.map_from_arrays(tiers, "mix")).alias("tier", "customers"),
        )
    )


def monthly_tiers(snapshots: DataFrame) -> DataFrame:
    """Convert each snapshot row to a one-month tier run, dropping rows without a valid month."""
    month_index = month_to_index("ym")
    return snapshots.filter(month_index.isNotNull()).select(
        "cust_id",
        tier_label("grade_cd").alias("tier"),
        month_index.alias("first_month"),
        month_index.alias("last_month"),
    )


def merge_tier_runs(runs: DataFrame) -> DataFrame:
    """Merge overlapping or consecutive runs for each customer and tier."""
    return merge_intervals(
        runs, ["cust_id", "tier"], "first_month", "last_month", F.lit(1)
    )


def describe_tier_runs(runs: DataFrame, latest_month: int | None) -> DataFrame:
    """Return runs with their months as strings, length, and whether they end in ``latest_month``."""
    return runs.select(
        "cust_id",
        index_to_month("first_month").alias("from_ym"),
        index_to_month("last_month").alias("to_ym"),
        "tier",
        (F.col("last_month") - F.col("first_month") + 1).alias("months"),
        (F.col("last_month") == latest_month).alias("is_current"),
    )


def daily_tier_spend(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate ``lines`` and ``spend`` by day, store and snapshot tier."""
    daily_totals = lines.groupBy(*SNAPSHOT_KEYS, "sale_date", "store_cd").agg(
        F.count("*").alias("lines"), F.sum("amount").alias("spend")
    )
    totals_with_tier = attach_snapshot(
        daily_totals, snapshots, [tier_label("grade_cd").alias("tier")]
    )
    return totals_with_tier.groupBy(STORE_DAY_TIER).agg(
        F.sum("lines").alias("lines"), F.sum("spend").alias("spend")
    )


def _markov_chain(transition_counts: DataFrame, tiers: Column) -> DataFrame:
    """Build one row with January's state vector ``start`` and the transition matrix ``chances``.

    ``transition_counts`` has at most one row per tier pair, regardless of the number of customers.
    """

    def count_transitions(to_tier: Column, from_tier: Column | None = None) -> Column:
        def matches_transition(cell: Column) -> Column:
            matches_to_tier = cell["to_tier"] == to_tier
            return (
                matches_to_tier
                if from_tier is None
                else matches_to_tier & (cell["from_tier"] == from_tier)
            )

        return _array_sum(F.filter("cells", matches_transition)["customers"])

    def build_matrix_row(from_tier: Column) -> Column:
        counts = F.transform(
            tiers, lambda to_tier: count_transitions(to_tier, from_tier)
        )

        def to_probability(count: Column, to_tier: Column) -> Column:
            return F.coalesce(
                F.try_divide(count, _array_sum(counts)),
                (to_tier == from_tier).cast("double"),
            )

        return F.zip_with(counts, tiers, to_probability)

    return transition_counts.agg(
        F.collect_list(F.struct(*_TRANSITION_KEYS, "customers")).alias("cells")
    ).select(
        F.transform(tiers, lambda to_tier: count_transitions(to_tier)).alias("start"),
        F.transform(tiers, build_matrix_row).alias("chances"),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
