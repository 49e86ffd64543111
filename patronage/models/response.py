"""Response and uplift models for same-day purchases after a campaign message.

Both models are trained on all months before ``month`` and score that month's detections. Features
are computed as of the end of the month before each detection: the customer's profile and shopping
history, and the outcomes of earlier contacts for that customer and that campaign.

``training_months`` restricts the labelled training rows to the most recent months. The contact
history of customers and campaigns always covers every earlier contact.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.codes import FEMALE, is_tiered, parse_age
from patronage.functions.periods import (
    DateRange,
    date_literal,
    month_end,
    to_year_month,
    month_start,
    shift_month,
)
from patronage.models.history import (
    HISTORY_MONTHS,
    history_features,
    build_shopping_history,
)
from patronage.models.linear import Features, fit_logistic_regression
from patronage.operators.campaigns import (
    is_attributable,
    is_treated,
    compute_target_outcomes,
    was_sent,
)
from patronage.sources.scratch import materialize

CONTACT_KEYS = ["cust_id", "campaign_id", "detect_date"]

# Pseudo-count of contacts used to smooth historical rates toward the base rate.
_PRIOR_CONTACTS = 10
# The entities that contact history is aggregated for, and their grouping keys.
_CONTACT_HISTORY_KEYS = {"customer": "cust_id", "campaign": "campaign_id"}

_SHOPPING_FEATURES = ("past_days", "days_away", "days_known")
# Age is encoded as one indicator per threshold, so its effect can be non-linear.
_AGE_THRESHOLDS = (30, 40, 50, 60)


def predict_response(
    targets: DataFrame,
    responses: DataFrame,
    purchase_days: DataFrame,
    snapshots: DataFrame,
    month: str,
    training_months: int | None = None,
    history_months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Return ``bought`` and its ``p_buy`` per messaged customer, campaign and day of ``month``."""
    messaged = targets.filter(is_treated() & was_sent())
    contacts = _build_contacts(
        messaged, responses, purchase_days, snapshots, month, history_months
    )
    train_df, scoring_df = _split(contacts, month, training_months)
    features = {**_customer_features(), **_contact_history_features("seen", "bought")}
    model = fit_logistic_regression(train_df, features, F.col("bought"))
    return scoring_df.select(
        *CONTACT_KEYS, "bought", model.probability(features).alias("p_buy")
    )


def predict_uplift(
    targets: DataFrame,
    responses: DataFrame,
    purchase_days: DataFrame,
    snapshots: DataFrame,
    month: str,
    min_uplift: float,
    training_months: int | None = None,
    history_months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Predict a message's uplift in purchase probability per customer, campaign, arm and day.

    A single logistic model (an S-learner) is fitted to messaged customers and unmessaged controls,
    with a treatment indicator and interaction terms. Each row is scored with and without treatment
    and is ``worth_messaging`` if the difference is at least ``min_uplift``. ``arm`` and ``bought``
    are kept so that the scores can be evaluated against actual outcomes.
    """
    eligible = targets.filter(is_attributable() & (is_treated() == was_sent()))
    contacts = _build_contacts(
        eligible, responses, purchase_days, snapshots, month, history_months
    )
    train_df, scoring_df = _split(contacts, month, training_months)
    covariates = _customer_features()
    model = fit_logistic_regression(
        train_df, _with_treatment_features(covariates, is_treated()), F.col("bought")
    )
    predictions = scoring_df.select(
        *CONTACT_KEYS,
        "arm",
        "bought",
        model.probability(_with_treatment_features(covariates, F.lit(True))).alias(
            "p_messaged"
        ),
        model.probability(_with_treatment_features(covariates, F.lit(False))).alias(
            "p_unmessaged"
        ),
    ).withColumn("uplift", F.col("p_messaged") - F.col("p_unmessaged"))
    return predictions.withColumn("worth_messaging", F.col("uplift") >= min_uplift)


def _build_contacts(
    targets: DataFrame,
    responses: DataFrame,
    purchase_days: DataFrame,
    snapshots: DataFrame,
    month: str,
    history_months: int,
) -> DataFrame:
    """Return all contacts up to the end of ``month`` with their features and outcome."""
    period = DateRange(date.min, month_end(month))
    valid_targets = targets.dropna(subset=["cust_id", "campaign_id"])
    detections = valid_targets.filter(period.contains_time("detected_at"))
    outcomes = compute_target_outcomes(
        detections, responses.filter(period.contains_time("sold_at"))
    )
    active_months = [
        ym
        for (ym,) in detections.select(to_year_month("detected_at"))
        .distinct()
        .collect()
    ]
    cutoffs = [shift_month(ym, -1) for ym in [*active_months, month]]
    past_purchases = purchase_days.filter(
        F.col("sale_date") < date_literal(month_start(month))
    )
    history = build_shopping_history(past_purchases, cutoffs, history_months)
    profiles = snapshots.filter(F.col("ym").isin(cutoffs)).select(
        "cust_id",
        F.col("ym").alias("cutoff"),
        is_tiered("grade_cd").alias("tiered"),
        (F.col("sex_cd") == FEMALE).alias("female"),
        parse_age("age_cd").alias("age"),
    )
    enriched_contacts = (
        outcomes.groupBy(*CONTACT_KEYS, "arm")
        .agg(F.bool_or("bought").alias("bought"))
        .withColumn("cutoff", to_year_month(F.add_months("detect_date", -1)))
        .join(profiles, ["cust_id", "cutoff"], "left")
        .join(history, ["cust_id", "cutoff"], "left")
    )
    return _with_contact_history(materialize(enriched_contacts, "contacts"))


def _split(
    contacts: DataFrame, month: str, training_months: int | None
) -> tuple[DataFrame, DataFrame]:
    """Split contacts into a training set before ``month`` and a scoring set for ``month``."""
    detect_date = F.col("detect_date")
    scoring_start = date_literal(month_start(month))
    train_df = contacts.filter(detect_date < scoring_start)
    if training_months is not None:
        train_df = train_df.filter(
            detect_date >= F.add_months(scoring_start, -training_months)
        )
    return train_df, contacts.filter(detect_date >= scoring_start)


def _with_contact_history(contacts: DataFrame) -> DataFrame:
    """Join customer-level and campaign-level contact history to each contact."""
    joined = contacts
    for entity, key in _CONTACT_HISTORY_KEYS.items():
        joined = joined.join(
            _aggregate_contact_history(contacts, key, entity), [key, "cutoff"]
        )
    return joined


def _aggregate_contact_history(contacts: DataFrame, key: str, entity: str) -> DataFrame:
    """Compute smoothed message and purchase rates of earlier contacts per ``key`` and cutoff.

    ``seen`` is the weight of the observed contacts relative to the prior. Including it as a
    feature lets the model learn the base rate.
    """
    conditions = {
        "seen": F.lit(True),
        "messaged": is_treated(),
        "bought": F.col("bought"),
    }
    monthly_counts = contacts.groupBy(key, "cutoff").agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    history_window = (
        Window.partitionBy(key)
        .orderBy("cutoff")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    smoothed_count = F.sum("seen").over(history_window) + _PRIOR_CONTACTS
    rates = [
        (F.sum(name).over(history_window) / smoothed_count).alias(f"{entity}_{name}")
        for name in conditions
    ]
    return monthly_counts.select(key, "cutoff", *rates)


def _contact_history_features(*names: str) -> Features:
    columns = [f"{entity}_{name}" for entity in _CONTACT_HISTORY_KEYS for name in names]
    return {column: F.col(column) for column in columns}


def _customer_features() -> Features:
    shopping_features = history_features()
    return {
        **{name: shopping_features[name] for name in _SHOPPING_FEATURES},
        **{
            f"age_from_{threshold}": F.col("age") >= threshold
            for threshold in _AGE_THRESHOLDS
        },
        "age_unknown": F.col("age").isNull(),
        "female": F.col("female"),
        "tiered": F.col("tiered"),
    }


def _with_treatment_features(covariates: Features, treatment: Column) -> Features:
    interactions = {
        f"message_by_{name}": F.when(treatment, value)
        for name, value in covariates.items()
    }
    # Control for earlier messages, which can inflate the historical purchase rate.
    contact_history = _contact_history_features("seen", "bought", "messaged")
    return {**covariates, **contact_history, "message": treatment, **interactions}
