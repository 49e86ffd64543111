"""Predict customer churn, spend and tier promotion.

Each model is trained on an earlier cutoff whose labels are already known at ``cutoff``, and then
scores customers as of ``cutoff``. Rows after ``cutoff`` are never used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.codes import is_tiered
from patronage.functions.numbers import zero_if_null
from patronage.functions.periods import shift_month
from patronage.models.history import (
    HISTORY_MONTHS,
    HORIZON_MONTHS,
    history_features,
    clamped_log1p,
    build_shopping_history,
)
from patronage.models.linear import fit_linear_regression, fit_logistic_regression
from patronage.sources.scratch import materialize

REGRADING_MONTHS = 12


def predict_churn_risk(
    purchase_days: DataFrame, cutoff: str, history_months: int = HISTORY_MONTHS
) -> DataFrame:
    """Predict ``p_lapse``, the probability that a recent buyer makes no purchase next quarter."""
    train_cutoff = shift_month(cutoff, -HORIZON_MONTHS)
    train_df, scoring_df = _split(
        build_shopping_history(purchase_days, [train_cutoff, cutoff], history_months),
        cutoff,
    )
    features = history_features()
    model = fit_logistic_regression(train_df, features, F.col("next_days") == 0)
    return scoring_df.select(
        "cust_id", "last_date", model.probability(features).alias("p_lapse")
    )


def forecast_spend(
    purchase_days: DataFrame, cutoff: str, history_months: int = HISTORY_MONTHS
) -> DataFrame:
    """Predict ``forecast``, a recent buyer's expected spend in the next quarter.

    The forecast is linear in spend and visits, so it extrapolates sensibly to a card that spends
    a thousand times more than any in the training data.
    """
    train_cutoff = shift_month(cutoff, -HORIZON_MONTHS)
    train_df, scoring_df = _split(
        build_shopping_history(purchase_days, [train_cutoff, cutoff], history_months),
        cutoff,
    )
    past_spend, next_spend = (
        F.greatest(name, F.lit(0)) for name in ("past_spend", "next_spend")
    )
    features = {
        "past_spend": past_spend,
        "past_spend_if_active": F.when(F.col("recent_days") > 0, past_spend),
        "recent_spend": F.greatest("recent_spend", F.lit(0)),
        "recent_days": F.col("recent_days"),
    }
    mean_spend = train_df.agg(F.avg(next_spend)).scalar()
    model = fit_linear_regression(
        train_df, features, next_spend, variance=1 + mean_spend + past_spend
    )
    return scoring_df.select(
        "cust_id", "past_spend", model.amount(features).alias("forecast")
    )


def score_tier_prospects(
    purchase_days: DataFrame,
    snapshots: DataFrame,
    cutoff: str,
    history_months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Predict ``score``, the probability that an untiered customer has a tier next January.

    The model is trained on customers who were untiered a year earlier. ``spend`` is year to date.
    """
    train_cutoff = shift_month(cutoff, -REGRADING_MONTHS)
    last_regrading = f"{cutoff[:4]}01"
    has_tier = is_tiered("grade_cd").eqNullSafe(True)
    candidates = snapshots.filter(F.col("ym").isin(train_cutoff, cutoff) & ~has_tier)
    promoted = snapshots.filter((F.col("ym") == last_regrading) & is_tiered("grade_cd"))
    history = build_shopping_history(
        purchase_days, [train_cutoff, cutoff], history_months
    )
    examples = (
        candidates.select("cust_id", F.col("ym").alias("cutoff"))
        .join(history, ["cust_id", "cutoff"], "left")
        .join(
            promoted.select("cust_id", F.lit(True).alias("promoted")), "cust_id", "left"
        )
    )
    train_df, scoring_df = _split(examples, cutoff)
    features = {
        **history_features(),
        "year_spend": clamped_log1p("year_spend"),
        "has_year_spend": F.col("year_spend") > 0,
    }
    model = fit_logistic_regression(train_df, features, F.col("promoted"))
    return scoring_df.select(
        "cust_id",
        zero_if_null("year_spend").alias("spend"),
        model.probability(features).alias("score"),
    )


def _split(examples: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Materialize ``examples`` once and split them into training and scoring sets."""
    materialized = materialize(examples, "examples")
    return materialized.filter(F.col("cutoff") < cutoff), materialized.filter(
        F.col("cutoff") == cutoff
    )
