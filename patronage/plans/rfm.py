"""RFM jobs: score customers on recency, frequency and monetary value over a trailing window.

Jobs that accept ``extract`` can read ``cust_id, r, f, m`` from that CSV file instead of computing
them from purchases. The file must have a header and one row per customer.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.periods import DateRange
from patronage.models.segments import cluster_customers
from patronage.operators import rfm
from patronage.operators.audits import column_profile
from patronage.operators.rfm import (
    MEASURES,
    SCORES,
    STANDARD_THRESHOLDS,
    WINDOW_MONTHS,
    Thresholds,
)
from patronage.operators.scope import IN_STORE, Scope
from patronage.plans.common import FLAGSHIP_STORE, REPORT_DATE, load_purchase_days
from patronage.sources.csv_files import export_csv, read_csv
from patronage.sources.schemas import RFM_EXTRACT_SCHEMA
from patronage.sources.scratch import materialize, create_scratch_dir
from patronage.sources.views import publish_customer_list, publish_view
from patronage.sources.warehouse import Source, Warehouse


def rfm_features(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    store: str | None = FLAGSHIP_STORE,
    months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Compute RFM features for each in-store customer of ``store``, or of all stores if None."""
    purchase_days = _load_store_purchase_days(
        spark, source, store, DateRange.trailing(as_of, months)
    )
    return rfm.rfm_features(purchase_days, as_of, months)


def rfm_rank_cutpoints(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    store: str | None = FLAGSHIP_STORE,
    extract: str | None = None,
) -> DataFrame:
    """Compute quartiles of the distinct recency and frequency values, for setting thresholds."""
    return rfm.rank_cutpoints(_load_features(spark, source, as_of, store, extract))


def rfm_fixed_scale_cutpoints(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    store: str | None = FLAGSHIP_STORE,
    recency_scale: int = rfm.RECENCY_SCALE,
    frequency_scale: int = rfm.FREQUENCY_SCALE,
    extract: str | None = None,
) -> DataFrame:
    """Compute recency and frequency cutpoints at fixed ranks, for comparability across runs."""
    features = _load_features(spark, source, as_of, store, extract)
    return rfm.fixed_scale_cutpoints(
        features, {"r": recency_scale, "f": frequency_scale}
    )


def rfm_monetary_quartiles(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    store: str | None = FLAGSHIP_STORE,
    tiles: int = 4,
    extract: str | None = None,
) -> DataFrame:
    """Return the maximum spend in each exact customer quartile, for setting thresholds."""
    return rfm.monetary_quartiles(
        _load_features(spark, source, as_of, store, extract), tiles
    )


def rfm_csv_scoring(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    store: str | None = FLAGSHIP_STORE,
    thresholds: Thresholds = STANDARD_THRESHOLDS,
    weights: Sequence[float] = (1, 1, 1),
    folder: str | None = None,
    extract: str | None = None,
) -> DataFrame:
    """Score a CSV extract of the features, and publish the scores as the view ``rfm_scores``.

    The features are first exported to ``folder``, unless ``extract`` points to an existing extract.
    """
    features = _read_or_create_extract(spark, source, as_of, store, extract, folder)
    scores = rfm.rfm_scores(features, thresholds, weights)
    return publish_view(scores.drop(*MEASURES), "rfm_scores")


def rfm_extract_study(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    store: str | None = FLAGSHIP_STORE,
    thresholds: Thresholds | None = None,
    code: str = "424",
    folder: str | None = None,
    extract: str | None = None,
) -> DataFrame:
    """Score and segment a CSV extract, deriving ``thresholds`` from the data if not provided.

    Each step is published as a view: ``rfm_profile``, ``rfm_recency_cutpoints``,
    ``rfm_frequency_cutpoints``, ``rfm_spend_cutpoints``, ``rfm_study``, ``rfm_distribution``, and
    ``rfm_code_members`` (customers matching ``code``, published along with their count).
    If ``extract`` is None, a new extract is exported first.
    """
    features = _read_or_create_extract(spark, source, as_of, store, extract, folder)
    publish_view(column_profile(features), "rfm_profile")
    cutpoints = (
        publish_view(rfm.recency_cutpoints(features), "rfm_recency_cutpoints"),
        publish_view(rfm.frequency_cutpoints(features), "rfm_frequency_cutpoints"),
        publish_view(rfm.monetary_quartiles(features), "rfm_spend_cutpoints"),
    )
    scores = rfm.rfm_scores(features, thresholds or rfm.cutpoint_thresholds(*cutpoints))
    publish_view(rfm.rfm_distribution(scores), "rfm_distribution")
    publish_customer_list(rfm.rfm_members(scores, code), "rfm_code_members")
    return publish_view(rfm.rfm_study(scores), "rfm_study")


def rfm_distribution(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    store: str | None = FLAGSHIP_STORE,
    thresholds: Thresholds = STANDARD_THRESHOLDS,
    extract: str | None = None,
) -> DataFrame:
    """Count customers per RFM code, sorted by code in descending order."""
    features = _load_features(spark, source, as_of, store, extract)
    return rfm.rfm_distribution(rfm.rfm_scores(features, thresholds))


def rfm_segments(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    store: str | None = FLAGSHIP_STORE,
    thresholds: Thresholds = STANDARD_THRESHOLDS,
    extract: str | None = None,
) -> DataFrame:
    """Assign each customer a marketing segment: best, new, at risk or regular."""
    features = _load_features(spark, source, as_of, store, extract)
    return rfm.rfm_segments(rfm.rfm_scores(features, thresholds))


def rfm_code_members(
    spark: SparkSession,
    source: Source,
    *,
    code: str = "424",
    as_of: date = REPORT_DATE,
    store: str | None = FLAGSHIP_STORE,
    thresholds: Thresholds = STANDARD_THRESHOLDS,
    extract: str | None = None,
) -> DataFrame:
    """Publish the target list of customers with the given RFM code as a view, with its count."""
    features = _load_features(spark, source, as_of, store, extract)
    members = rfm.rfm_members(rfm.rfm_scores(features, thresholds), code)
    return publish_customer_list(members, "rfm_code_members")


def rfm_segment_migration(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    store: str | None = FLAGSHIP_STORE,
    thresholds: Thresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Count customer segment transitions from the prior quarter to the latest one."""
    current_period = DateRange.trailing(as_of, WINDOW_MONTHS)
    prior_period = DateRange.trailing(current_period.start, WINDOW_MONTHS)
    purchase_days = _load_store_purchase_days(
        spark, source, store, DateRange(prior_period.start, current_period.end)
    )
    return rfm.segment_migration(
        purchase_days, prior_period, current_period, thresholds
    )


def rfm_quartile_scores(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score customers across all stores, using exact quartiles of their features as thresholds."""
    features = materialize(_load_chain_features(spark, source, as_of), "rfm-features")
    scores = rfm.rfm_scores(features, rfm.quartile_thresholds(features))
    return scores.select("cust_id", *MEASURES, *SCORES, "rfm_code")


def rfm_clusters(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    clusters: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Segment customers across all stores by clustering instead of fixed thresholds."""
    return cluster_customers(_load_chain_features(spark, source, as_of), clusters, seed)


def _load_store_purchase_days(
    spark: SparkSession, source: Source, store: str | None, dates: DateRange
) -> DataFrame:
    scope = Scope(
        dates=dates, stores=None if store is None else [store], channel=IN_STORE
    )
    return load_purchase_days(Warehouse(spark, source), scope)


def _load_features(
    spark: SparkSession,
    source: Source,
    as_of: date,
    store: str | None,
    extract: str | None,
) -> DataFrame:
    if extract is None:
        return rfm_features(spark, source, as_of=as_of, store=store)
    return read_csv(spark, extract, RFM_EXTRACT_SCHEMA)


def _read_or_create_extract(
    spark: SparkSession,
    source: Source,
    as_of: date,
    store: str | None,
    extract: str | None,
    folder: str | None,
) -> DataFrame:
    """Read features from ``extract`` if given, or export them to ``folder`` and read them back."""
    features = _load_features(spark, source, as_of, store, extract)
    if extract is not None:
        return features
    folder = folder or create_scratch_dir(spark, "rfm-extract")
    return export_csv(features.select("cust_id", *MEASURES), folder)


def _load_chain_features(spark: SparkSession, source: Source, as_of: date) -> DataFrame:
    features = rfm_features(spark, source, as_of=as_of, store=None)
    return features.select("cust_id", *MEASURES).fillna(0, "m")
