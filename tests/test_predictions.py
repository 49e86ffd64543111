"""Evaluate models on outcomes after their cutoff and check for data leakage."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronage.functions.periods import MonthRange, month_start
from patronage.models import linear, upsell
from patronage.models.segments import cluster_customers
from patronage.plans import campaigns_sql, predictions, rfm
from patronage.plans import common_sql as sql
from patronage.sources.schemas import SCHEMAS
from patronage.sources.warehouse import Warehouse
from tests.support import (
    connect_duckdb,
    detection,
    make_df,
    line,
    response,
    rows,
    make_snapshot_row,
    sorted_rows,
    warehouse,
)

NEXT_QUARTER_FILTER = "ym BETWEEN '202208' AND '202210'"
LAST_YEAR_FILTER = "ym BETWEEN '202108' AND '202207'"


def auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def join_ground_truth(result_df, folder: str, truth_sql: str) -> pd.DataFrame:
    """Join the result to the ground truth on shared columns, asserting a full one-to-one match."""
    result_pdf = result_df.toArrow().to_pandas()
    truth_pdf = connect_duckdb(folder).sql(truth_sql).to_arrow_table().to_pandas()
    joined_pdf = result_pdf.merge(truth_pdf, validate="one_to_one")
    assert len(joined_pdf) == len(result_pdf) == len(truth_pdf)
    return joined_pdf


@pytest.fixture(params=["medium", "large"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_lapse_model_beats_recency_baseline_and_is_calibrated(spark, folder):
    truth_sql = f"""
        SELECT cust_id, max(sale_date) FILTER ({LAST_YEAR_FILTER}) AS last_date,
               DATE '2022-07-31' - last_date AS days_away, NOT bool_or({NEXT_QUARTER_FILTER}) AS lapsed
        FROM {sql.HAS_SNAPSHOT} GROUP BY cust_id HAVING last_date IS NOT NULL"""
    scored = join_ground_truth(
        predictions.lapse_model(spark, folder), folder, truth_sql
    )
    assert scored.p_lapse.between(0, 1).all()
    assert auc(scored.p_lapse, scored.lapsed) > auc(scored.days_away, scored.lapsed)
    assert scored.p_lapse.mean() == pytest.approx(scored.lapsed.mean(), abs=0.1)


def test_spend_forecast_beats_mean_baseline_and_approximates_total(spark, folder):
    truth_sql = f"""
        SELECT cust_id, coalesce(sum(amount) FILTER ({LAST_YEAR_FILTER}), 0)::BIGINT AS past_spend,
               greatest(sum(amount) FILTER ({NEXT_QUARTER_FILTER}), 0)::BIGINT AS spent
        FROM {sql.HAS_SNAPSHOT} WHERE cust_id <> '9999999999999'
        GROUP BY cust_id HAVING bool_or({LAST_YEAR_FILTER})"""
    scored = join_ground_truth(
        predictions.spend_forecast(spark, folder), folder, truth_sql
    )
    assert np.isfinite(scored.forecast).all() and scored.forecast.min() >= 0
    baseline_mae = (scored.spent - scored.spent.mean()).abs().mean()
    assert (scored.spent - scored.forecast).abs().mean() <= 0.9 * baseline_mae
    assert scored.forecast.sum() == pytest.approx(scored.spent.sum(), rel=0.3)


def test_tier_prospect_auc_is_comparable_to_spend_baseline(spark, folder):
    truth_sql = f"""
        SELECT cust_id, coalesce(spend, 0)::BIGINT AS spend,
               cust_id IN (SELECT cust_id FROM customer_month
                           WHERE ym = '202301' AND {sql.tiered("grade_cd")}) AS promoted
        FROM customer_month
        LEFT JOIN (SELECT cust_id, sum(amount) AS spend FROM {sql.HAS_SNAPSHOT}
                   WHERE ym BETWEEN '202201' AND '202209' GROUP BY cust_id) USING (cust_id)
        WHERE ym = '202209' AND NOT {sql.tiered("grade_cd")}"""
    scored = join_ground_truth(
        predictions.tier_prospect_model(spark, folder), folder, truth_sql
    )
    assert scored.score.between(0, 1).all()
    assert (
        auc(scored.score, scored.promoted) >= auc(scored.spend, scored.promoted) - 0.03
    )


@pytest.fixture(scope="module")
def shoppers(spark):
    """Build source tables with monthly buyers, one-time buyers and some dirty purchase lines."""
    months = list(MonthRange("202010", "202209"))
    month_starts = [month_start(ym) for ym in months]
    lines = [
        line(f"regular-{n}", day, 100 * (n + 1))
        for n in range(10)
        for day in month_starts
    ]
    lines += [
        line(f"passer-{n}", month_starts[n % 24], (-50, None, 80)[n % 3])
        for n in range(72)
    ]
    lines += [
        lines[-1],
        line(None, "2022-07-01"),
        line("passer-1", "2022-03-31", ym="202205"),
    ]
    cust_ids = {row["cust_id"] for row in lines} - {None}
    promoted = {(f"regular-{n}", "202201") for n in range(10)}
    snapshots = [
        make_snapshot_row(*key, "1552" if key in promoted else None)
        for key in product(cust_ids, months)
    ]
    return warehouse(spark, purchase_line=lines, customer_month=snapshots)


@pytest.mark.parametrize(
    ("job", "score", "likely"),
    [
        (predictions.lapse_model, "p_lapse", "passer"),
        (predictions.tier_prospect_model, "score", "regular"),
    ],
)
def test_models_separate_regular_from_one_time_buyers(
    spark, shoppers, job, score, likely
):
    customer_type = F.substring_index("cust_id", "-", 1)
    predicted_labels = set(
        rows(job(spark, shoppers), customer_type, F.col(score) > 0.5)
    )
    assert predicted_labels == {
        (name, name == likely) for name in ("regular", "passer")
    }


def test_spend_forecast_extrapolates_constant_spend(spark, shoppers):
    forecasts = dict(
        rows(predictions.spend_forecast(spark, shoppers), "cust_id", "forecast")
    )
    quarterly_spend = {f"regular-{n}": 300 * (n + 1) for n in range(10)}
    assert forecasts == pytest.approx(
        dict.fromkeys(forecasts, 0) | quarterly_spend, abs=5
    )


def test_response_model_uses_customer_response_history(spark):
    targets, sales = [], []
    for n, month, day in product(range(20), ("05", "06", "07"), ("03", "17")):
        cust_id = f"{'keen' if n % 2 else 'cold'}-{n}"
        targets += [detection(f"2021-{month}-{day} 10:00", cust_id=cust_id)] * 2
        sales.append(
            response(
                f"2021-{month}-{day} 11:00", 50 if n % 2 else None, cust_id=cust_id
            )
        )
    targets.append(detection("2021-07-20 10:00", cust_id=None))
    targets.append(
        detection("2021-07-20 10:00", cust_id="new", campaign_id="unheard-of")
    )
    source = warehouse(
        spark, campaign_target=targets, campaign_response=sales, purchase_line=[]
    )
    scored_df = predictions.campaign_response_model(spark, source)
    probabilities = set(
        rows(scored_df, F.substring_index("cust_id", "-", 1), F.round("p_buy", 1))
    )
    assert probabilities == {("keen", 1.0), ("cold", 0.0), ("new", 0.5)}


def test_response_model_trains_on_all_prior_months_by_default(spark):
    cust_ids = [f"{n:03d}" for n in range(40)]
    targets = [detection("2021-01-05 10:00", cust_id=cust_id) for cust_id in cust_ids]
    targets += [
        detection("0001-01-01 10:00"),
        detection("2021-07-05 10:00", cust_id="new"),
    ]
    sales = [response("2021-01-05 11:00", cust_id=cust_id) for cust_id in cust_ids[:36]]
    source = warehouse(
        spark, campaign_target=targets, campaign_response=sales, purchase_line=[]
    )
    [(full_history_p_buy,)] = rows(
        predictions.campaign_response_model(spark, source), "p_buy"
    )
    limited_history_df = predictions.campaign_response_model(
        spark, source, training_months=2, history_months=6
    )
    assert full_history_p_buy > 0.8 > limited_history_df.first().p_buy


def test_response_model_beats_visit_count_baseline_and_is_calibrated(spark, folder):
    truth_sql = f"""
        SELECT t.cust_id, t.campaign_id, detected_at::DATE AS detect_date,
               count(r.amount) > 0 AS bought,
               (SELECT count(DISTINCT sale_date) FROM purchase_line
                WHERE cust_id = t.cust_id AND sale_date < '2021-05-01') AS visits
        FROM campaign_target t LEFT JOIN campaign_response r ON {campaigns_sql.ATTRIBUTION_JOIN_CONDITION}
        WHERE t.arm = 'T' AND sent_yn = 'Y' AND t.cust_id || t.campaign_id IS NOT NULL
          AND strftime(detected_at, '%Y%m') = '202107'
        GROUP BY t.cust_id, t.campaign_id, detect_date"""
    scored = join_ground_truth(
        predictions.campaign_response_model(spark, folder), folder, truth_sql
    )
    assert scored.p_buy.between(0, 1).all()
    assert auc(scored.p_buy, scored.bought) > auc(scored.visits, scored.bought)
    assert scored.p_buy.mean() == pytest.approx(scored.bought.mean(), abs=0.1)


def test_holdout_uplift_matches_prediction_and_is_concentrated_in_flagged_contacts(
    spark, large
):
    def compute_observed_uplift(contacts: pd.DataFrame) -> float:
        conversion_rates = contacts.groupby("arm").bought.mean()
        return conversion_rates["T"] - conversion_rates["C"]

    scored = predictions.campaign_uplift_model(spark, large).toArrow().to_pandas()
    assert scored.uplift.mean() == pytest.approx(
        compute_observed_uplift(scored), abs=0.03
    )
    assert 0.3 < scored.worth_messaging.mean() < 0.7
    assert compute_observed_uplift(scored[scored.worth_messaging]) > 0.12
    assert compute_observed_uplift(scored[~scored.worth_messaging]) < 0.05


def test_uplift_model_separates_persuadables_from_organic_buyers(spark):
    rng = random.Random(5)
    targets = []
    sales = []
    snapshots = []
    for n in range(2000):
        is_persuadable, arm = n % 2 == 0, rng.choice("TC")
        cust_id = f"{'persuadable' if is_persuadable else 'sure'}-{n}"
        grade, sent_yn = None if is_persuadable else "1111", "Y" if arm == "T" else "N"
        snapshots += [
            make_snapshot_row(cust_id, ym, grade) for ym in ("202105", "202106")
        ]
        for day in ("2021-06-08", "2021-07-06"):
            targets.append(
                detection(f"{day} 10:00", cust_id=cust_id, arm=arm, sent_yn=sent_yn)
            )
        if rng.random() < ((0.5 if arm == "T" else 0.1) if is_persuadable else 0.8):
            sales.append(response("2021-06-08 11:00", cust_id=cust_id, arm=arm))
    source = warehouse(
        spark,
        campaign_target=targets,
        campaign_response=sales,
        customer_month=snapshots,
        purchase_line=[],
    )
    scored_df = predictions.campaign_uplift_model(spark, source, min_uplift=0.2)
    label_counts = Counter(
        rows(scored_df, F.substring_index("cust_id", "-", 1), "worth_messaging")
    )
    assert label_counts == {("persuadable", True): 1000, ("sure", False): 1000}


def test_recommendations_exclude_purchased_items_and_beat_popularity_baseline(
    spark, folder
):
    purchases_sql = f"SELECT DISTINCT cust_id, item_cd FROM {sql.HAS_SNAPSHOT_AND_ITEM} WHERE amount > 0"
    history, holdout = (
        set(
            connect_duckdb(folder).sql(f"{purchases_sql} AND {month_filter}").fetchall()
        )
        for month_filter in ("ym <= '202207'", NEXT_QUARTER_FILTER)
    )
    buyer_counts = Counter(item for _, item in history)
    by_popularity = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline = {
        (cust_id, item)
        for cust_id in {cust_id for cust_id, _ in history}
        for item in [item for item in by_popularity if (cust_id, item) not in history][
            :5
        ]
    }
    recommended = rows(
        predictions.upsell_recommendations(spark, folder), "cust_id", "item_cd"
    )
    assert len(recommended) == len(set(recommended)) and history.isdisjoint(recommended)
    assert Counter(cust_id for cust_id, _ in recommended) == Counter(
        cust_id for cust_id, _ in baseline
    )
    assert len(holdout.intersection(recommended)) >= 1.05 * len(holdout & baseline)


def test_recommendations_match_brute_force_scoring(spark):
    rng, prior_weight = random.Random(3), 2
    field_by_item = {f"i{n:02d}": ["x", "y", "all", None][n % 4] for n in range(40)}
    purchased = {
        f"c{n}": set(rng.sample(list(field_by_item), rng.randint(1, 12)))
        for n in range(60)
    }
    purchased |= {
        "has-all": set(field_by_item),
        "lacks-two": set(list(field_by_item)[2:]),
    }
    buyer_counts = Counter(item for items in purchased.values() for item in items)
    field_counts = Counter(field_by_item[item] for item in buyer_counts.elements())

    def score_item(cust_id: str, item: str) -> Fraction:
        same_field_count = sum(
            field_by_item[other] == field_by_item[item] for other in purchased[cust_id]
        )
        lift = Fraction(same_field_count, field_counts[field_by_item[item]]) + Fraction(
            prior_weight, buyer_counts.total()
        )
        return buyer_counts[item] * lift / (len(purchased[cust_id]) + prior_weight)

    expected = []
    for cust_id in sorted(purchased):
        top_items = sorted(
            set(field_by_item) - purchased[cust_id],
            key=lambda item: (-score_item(cust_id, item), item),
        )[:5]
        for rank, item in enumerate(top_items, 1):
            expected.append(
                (cust_id, rank, item, pytest.approx(float(score_item(cust_id, item))))
            )

    pairs = [(cust_id, item) for cust_id, items in purchased.items() for item in items]
    purchases_df = make_df(spark, "cust_id string, item_cd string", *pairs, *pairs[:50])
    items_df = make_df(spark, "item_cd string, field_cd string", *field_by_item.items())
    assert (
        sorted_rows(upsell.recommend_items(purchases_df, items_df, 5, prior_weight))
        == expected
    )


def test_clusters_have_lower_inertia_than_spend_quartiles(spark, folder):
    clustered = (
        rfm.rfm_clusters(spark, folder).orderBy("m", "cust_id").toArrow().to_pandas()
    )
    features = pd.DataFrame(
        {
            "r": clustered.r,
            "f": np.log(clustered.f),
            "m": np.log1p(clustered.m.clip(lower=0)),
        }
    )
    points = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(clustered.cluster_id).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == clustered.cluster_id).mean() >= 0.95
    assert compute_inertia(clustered.cluster_id) <= 0.8 * compute_inertia(
        4 * np.arange(len(clustered)) // len(clustered)
    )


@pytest.mark.parametrize("distinct_points", [1, 2])
def test_identical_points_share_cluster_with_fewer_than_k_distinct_points(
    spark, distinct_points
):
    records = [(str(n), n % distinct_points, 3, -5) for n in range(9)]
    features_df = make_df(spark, "cust_id string, r int, f bigint, m bigint", *records)
    assignments = set(
        rows(cluster_customers(features_df, clusters=4, seed=0), "r", "cluster_id")
    )
    assert (
        len(assignments)
        == len({cluster for _, cluster in assignments})
        == distinct_points
    )


@pytest.mark.parametrize(
    ("job", "cutoff", "opens"),
    [
        (predictions.lapse_model, "202207", "2022-08-01"),
        (predictions.spend_forecast, "202207", "2022-08-01"),
        (predictions.upsell_recommendations, "202207", "2022-08-01"),
        (predictions.tier_prospect_model, "202209", "2022-10-01"),
        (predictions.campaign_response_model, "202106", "2021-07-01"),
        (predictions.campaign_uplift_model, "202106", "2021-07-01"),
    ],
)
def test_post_cutoff_data_does_not_leak_into_scores(spark, medium, job, cutoff, opens):
    pre_cutoff = {name: Warehouse(spark, medium).table(name) for name in SCHEMAS}
    for name in ("purchase_line", "customer_month"):
        pre_cutoff[name] = pre_cutoff[name].where(F.col("ym") <= cutoff).repartition(5)
    pre_cutoff["campaign_response"] = pre_cutoff["campaign_response"].where(
        F.col("sold_at") < opens
    )
    with ThreadPoolExecutor(2) as pool:
        full_df, pre_cutoff_df = pool.map(
            lambda source: job(spark, source), (medium, pre_cutoff)
        )
    assert sorted_rows(full_df.drop("bought")) == sorted_rows(
        pre_cutoff_df.drop("bought")
    )


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        pytest.param([], [0.5, 0.5], id="no examples"),
        pytest.param([(0, True), (1, True)], [0.75, 0.75], id="one outcome"),
        pytest.param([(0, False), (1, True)] * 5, [0.0, 1.0], id="separable"),
        pytest.param(
            [(None, False), (None, None), (None, True)], [1 / 3, 1 / 3], id="no signal"
        ),
    ],
)
def test_logistic_regression_handles_degenerate_training_data(
    spark, examples, expected
):
    features = {"x": F.col("x"), "same_again": F.col("x"), "constant": F.lit(1)}
    train_df = make_df(spark, "x int, hit boolean", *examples)
    model = linear.fit_logistic_regression(train_df, features, F.col("hit"))
    probabilities = rows(
        make_df(spark, "x int", (0,), (1,)), model.probability(features)
    )
    assert [probability for (probability,) in probabilities] == pytest.approx(
        expected, abs=0.02
    )


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        pytest.param([(0, 0), (1, 0)], [0, 0], id="no spend"),
        pytest.param([(1, 700)], [700, 700], id="one example"),
        pytest.param([(0, 0), (1, 10**9)] * 5, [0, 10**9], id="separable"),
        pytest.param([(0, 0), (0, 200), (1, 900)], [100, 900], id="two groups"),
    ],
)
def test_linear_regression_handles_degenerate_training_data(spark, examples, expected):
    features = {"x": F.col("x"), "same_again": F.col("x"), "constant": F.lit(1)}
    train_df = make_df(spark, "x int, spent bigint", *examples)
    model = linear.fit_linear_regression(train_df, features, F.col("spent"))
    amounts = rows(make_df(spark, "x int", (0,), (1,)), model.amount(features))
    tolerance = 0.01 * max(*expected, 1)
    assert [amount for (amount,) in amounts] == pytest.approx(expected, abs=tolerance)
