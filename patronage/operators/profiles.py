"""Demographic and tier profiles of the customers in a cohort cell.

``members`` is a DataFrame of distinct ``cust_id`` values; ``snapshots`` has one row per customer and
month. Conflicting labels resolve to the maximum by code point, so ``99s`` takes precedence over
known ages, and ``NON_EXCLL`` over ``AVE``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.codes import (
    FEMALE,
    MALE,
    RANKED_NO_TIER,
    UNKNOWN_AGE,
    age_band,
    clean_sex,
    tier_label,
)

DEMOGRAPHICS = ["age_band", "sex_cd", "tier"]


def member_profile(members: DataFrame, snapshots: DataFrame, month: str) -> DataFrame:
    """Return raw sex code, age band and ranked tier for members with a snapshot in ``month``."""
    return _filter_to_members(snapshots.filter(F.col("ym") == month), members).select(
        "cust_id",
        "sex_cd",
        age_band("age_cd").alias("age_band"),
        tier_label("grade_cd", ranked=True).alias("tier"),
    )


def demographic_counts(profile: DataFrame) -> DataFrame:
    """Count members of known sex, grouped and sorted by age band, sex and tier."""
    with_known_sex = profile.filter(F.col("sex_cd").isin(MALE, FEMALE))
    return (
        with_known_sex.groupBy(DEMOGRAPHICS)
        .agg(F.count("*").alias("customers"))
        .orderBy(DEMOGRAPHICS)
    )


def demographic_marginals(counts: DataFrame) -> DataFrame:
    """Return the mean and total customer count of non-empty cells per dimension and label."""
    return (
        counts.unpivot("customers", DEMOGRAPHICS, "dimension", "label")
        .groupBy("dimension", "label")
        .agg(
            F.avg("customers").alias("mean_cell"), F.sum("customers").alias("customers")
        )
    )


def tier_transition(
    members: DataFrame, snapshots: DataFrame, month: str, prior_month: str
) -> DataFrame:
    """Return each member's ranked ``tier`` and ``prior_tier``. A missing snapshot means no tier."""
    filtered_snapshots = snapshots.filter(F.col("ym").isin(month, prior_month))
    profile = continuity_profile(members, filtered_snapshots, month, prior_month)
    return profile.select("cust_id", "tier", "prior_tier")


def tier_continuity(transitions: DataFrame) -> DataFrame:
    """Count members tiered in both months and all others (new, lapsed, never tiered) in one row."""
    return transitions.agg(
        F.sum(_tier_retained_flag()).alias("both_years"),
        F.sum(1 - _tier_retained_flag()).alias("other_members"),
    )


def continuity_profile(
    members: DataFrame, snapshots: DataFrame, month: str, prior_month: str
) -> DataFrame:
    """Return both tiers, a ``both_years`` flag, and the all-time max raw sex code and age band."""
    tier = tier_label("grade_cd", ranked=True)
    recorded_age = F.when(F.col("ym").isNotNull(), age_band("age_cd"))

    def get_tier_for_month(ym: str) -> Column:
        return F.coalesce(F.min(F.when(F.col("ym") == ym, tier)), F.lit(RANKED_NO_TIER))

    # Union a null-padded row per member to avoid an outer join, which cannot broadcast the members.
    history = _filter_to_members(snapshots, members).unionByName(
        members.select("cust_id"), allowMissingColumns=True
    )
    profile = history.groupBy("cust_id").agg(
        get_tier_for_month(month).alias("tier"),
        get_tier_for_month(prior_month).alias("prior_tier"),
        F.max("sex_cd").alias("sex_cd"),
        F.coalesce(F.max(recorded_age), F.lit(UNKNOWN_AGE)).alias("age_band"),
    )
    tier_retained = _tier_retained_flag().alias("both_years")
    return profile.select(
        "cust_id", "tier", "prior_tier", tier_retained, "sex_cd", "age_band"
    )


def pos_demographic_columns() -> list[Column]:
    """Return sex, age band and tier columns from the codes recorded at the point of sale."""
    return [
        clean_sex("sex_cd").alias("sex_cd"),
        age_band("age_cd").alias("age_band"),
        tier_label("grade_cd").alias("tier"),
    ]


def daily_profile(sales: DataFrame) -> DataFrame:
    """Return spend and the max of each of :func:`pos_demographic_columns` per customer and day."""
    return sales.groupBy("cust_id", "sale_date").agg(
        *[F.max(name).alias(name) for name in ("sex_cd", "age_band", "tier")],
        F.sum("amount").alias("spend"),
        F.lit(1).cast("long").alias("purchase_days"),
    )


def cohort_daily_extract(members: DataFrame, sales: DataFrame) -> DataFrame:
    """Return :func:`daily_profile` for ``members``. Members without sales get one row of nulls."""
    return members.join(
        daily_profile(_filter_to_members(sales, members)), "cust_id", "left"
    )


def _filter_to_members(df: DataFrame, members: DataFrame) -> DataFrame:
    return df.join(members, "cust_id", "left_semi")


def _tier_retained_flag() -> Column:
    return (
        (F.col("tier") != RANKED_NO_TIER) & (F.col("prior_tier") != RANKED_NO_TIER)
    ).cast("int")
