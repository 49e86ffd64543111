import logging
import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from patronage.operators import rfm
from patronage.operators.rfm import Thresholds
from patronage.plans import audits
from patronage.plans import rfm as jobs
from tests.support import collect_multiset, make_df, line, rows, sorted_rows, warehouse


def features(spark, *rfm_values):
    records = [(f"{index:04d}", *row) for index, row in enumerate(rfm_values)]
    return make_df(spark, "cust_id string, r int, f bigint, m bigint", *records)


def generate_edge_case_amounts(count: int) -> list[int]:
    """Generate amounts of varying magnitude and sign, with about a third sharing one value."""
    rng = random.Random(count)
    candidates = [
        rng.randrange(-(10**digits), 10**digits)
        for digits in range(1, 19)
        for _ in "abc"
    ]
    return rng.choices([*candidates, 2**63 - 1, 2**63 - 2, 0, *[5000] * 28], k=count)


def test_features_include_window_boundaries_and_days_with_null_amounts(spark):
    lines = [
        line("a", f"2022-{day}", None) for day in ("04-29", "04-30", "05-31", "06-01")
    ]
    source = warehouse(
        spark, purchase_line=[*lines, line("b", "2022-05-01", 5, ym="202301")]
    )
    features_df = jobs.rfm_features(spark, source, as_of=date(2022, 5, 31), months=1)
    assert sorted_rows(features_df.drop("last_date")) == [
        ("a", 0, 2, None),
        ("b", 30, 1, 5),
    ]


def test_scores_at_threshold_boundaries(spark):
    scores_df = rfm.rfm_scores(
        features(spark, (24, 19, 475240), (25, 56, 38199), (-1, None, 38200))
    )
    assert rows(scores_df, "rfm_code", "rfm_score") == [
        ("424", 10),
        ("341", 8),
        ("112", 4),
    ]
    assert rows(rfm.rfm_segments(scores_df), "segment") == [
        ("new",),
        ("best",),
        ("regular",),
    ]
    assert rows(rfm.rfm_members(scores_df, 424)) == [("0000",)]
    assert rows(rfm.rfm_distribution(scores_df)) == [("424", 1), ("341", 1), ("112", 1)]


def test_csv_scoring_uses_custom_thresholds_and_weights(spark, tmp_path):
    scores_df = jobs.rfm_csv_scoring(
        spark,
        warehouse(spark, purchase_line=[line("007", "2022-08-10", None)]),
        thresholds=Thresholds(r=(1, 5, 9), f=(3, 2, 1)),
        weights=(0.7, 0.1, 0.2),
        folder=str(tmp_path),
    )
    assert (
        rows(scores_df)
        == rows(spark.table("rfm_scores"))
        == [("007", 3, 2, 1, "321", 3)]
    )
    assert [part.read_text() for part in tmp_path.glob("*.csv")] == [
        "cust_id,r,f,m\n007,5,1,\n"
    ]


def test_csv_scoring_reads_external_extract_without_warehouse(spark, tmp_path):
    (tmp_path / "extract.csv").write_text("cust_id,r,f,m\n007,24,19,475240\n")
    scores_df = jobs.rfm_csv_scoring(spark, {}, extract=str(tmp_path / "extract.csv"))
    assert rows(scores_df) == [("007", 4, 2, 4, "424", 10)]


def test_thresholds_must_be_in_order():
    with pytest.raises(ValueError, match="strictest first"):
        Thresholds(f=(19, 37, 56))


def test_code_members_logs_customer_count(spark, small, caplog):
    with caplog.at_level(logging.INFO, "patronage"):
        members_df = jobs.rfm_code_members(spark, small, code="414")
    expected_count = dict(rows(jobs.rfm_distribution(spark, small)))["414"]
    assert members_df.count() == expected_count
    assert f"rfm_code_members: {expected_count} customers" in caplog.messages


@pytest.mark.parametrize("fixed_scale", [False, True])
def test_cutpoints_rank_distinct_values(spark, fixed_scale):
    customers_df = features(spark, *[(n % 87, 1 + n % 73, 0) for n in range(300)])
    recency_df = rfm.recency_cutpoints(customers_df, 87 if fixed_scale else None)
    frequency_df = rfm.frequency_cutpoints(customers_df, 73 if fixed_scale else None)
    columns = ("value_rank", "cut_value")
    assert sorted_rows(recency_df, *columns) == [
        (n, n - 1) for n in (1, 22, 44, 65, 87)
    ]
    assert sorted_rows(frequency_df, *columns) == [
        (n, 74 - n) for n in (1, 18, 37, 55, 73)
    ]


def test_fixed_scale_cutpoint_can_match_multiple_ranks_or_none(spark):
    customers_df = features(spark, *[(n, n, 0) for n in range(9)])
    cutpoints_df = rfm.fixed_scale_cutpoints(customers_df, {"r": 300, "f": 300})
    assert sorted_rows(cutpoints_df, "measure", "mark", "value_rank") == [
        *[("f", 0, rank) for rank in (1, 2, 3, 4)],
        *[("r", 0, rank) for rank in (2, 3, 4)],
    ]


def test_quartile_bounds_of_one_to_ten(spark):
    quartiles_df = rfm.monetary_quartiles(
        features(spark, *[(0, 1, m) for m in range(1, 11)])
    )
    assert sorted_rows(quartiles_df) == [(1, 10), (2, 7), (3, 4), (4, 2)]


@pytest.mark.parametrize(
    ("amounts", "nulls", "tiles"),
    [(1, 0, 4), (0, 2, 4), (3, 4, 4), (101, 9, 4), (500, 0, 97)],
)
def test_quartiles_match_global_ntile(spark, amounts, nulls, tiles):
    customers_df = features(
        spark,
        *[(0, 1, m) for m in generate_edge_case_amounts(amounts) + [None] * nulls],
    )
    tile = F.ntile(tiles).over(Window.orderBy(F.desc("m")))
    expected_df = customers_df.withColumn("tile", tile).groupBy("tile").agg(F.max("m"))
    assert collect_multiset(
        rfm.monetary_quartiles(customers_df, tiles)
    ) == collect_multiset(expected_df)


@pytest.mark.parametrize("count", [1, 2, 7, 200])
def test_quartile_scores_use_count_of_strictly_higher_ranked_customers(spark, count):
    rfm_values = [(m % 9, 1 + m % 3, m) for m in generate_edge_case_amounts(count)]
    customers_df = features(spark, *rfm_values)
    rank_keys = [(-r, f, m) for r, f, m in rfm_values]
    expected = [
        tuple(
            4 - 4 * sum(other[k] > current[k] for other in rank_keys) // count
            for k in range(3)
        )
        for current in rank_keys
    ]
    scores_df = rfm.rfm_scores(customers_df, rfm.quartile_thresholds(customers_df))
    assert rows(scores_df.orderBy("cust_id"), *rfm.SCORES) == expected


def test_pipeline_runs_end_to_end_from_extract_only(spark, tmp_path):
    (tmp_path / "rfm.csv").write_text(
        "cust_id,r,f,m\n007,1,20,500000\n008,90,1,\n009,2,19,475240\n"
    )
    job_kwargs = {"source": {}, "extract": str(tmp_path)}
    assert len(rows(audits.column_profile(spark, **job_kwargs))) == 4
    assert rows(jobs.rfm_distribution(spark, **job_kwargs)) == [("424", 2), ("111", 1)]
    assert sorted_rows(jobs.rfm_code_members(spark, **job_kwargs), "cust_id") == [
        ("007",),
        ("009",),
    ]
    assert collect_multiset(jobs.rfm_segments(spark, **job_kwargs), "segment") == {
        ("new",): 2,
        ("regular",): 1,
    }
    features_df = features(spark, (1, 20, 500000), (90, 1, None), (2, 19, 475240))
    assert collect_multiset(
        jobs.rfm_rank_cutpoints(spark, **job_kwargs)
    ) == collect_multiset(rfm.rank_cutpoints(features_df))
    assert collect_multiset(
        jobs.rfm_monetary_quartiles(spark, **job_kwargs)
    ) == collect_multiset(rfm.monetary_quartiles(features_df, 4))


def test_migration_counts_boundary_day_in_both_quarters_and_marks_absent_as_inactive(
    spark,
):
    purchase_days = {
        "border": ["05-15"],
        "joins": ["08-01"],
        "leaves": ["04-01"],
        "too early": ["02-14"],
    }
    purchase_days |= dict.fromkeys(["cools", "also cools"], ["05-01", "07-01"])
    lines = [
        line(cust_id, f"2022-{day}", None)
        for cust_id, days in purchase_days.items()
        for day in days
    ]
    assert sorted_rows(
        jobs.rfm_segment_migration(spark, warehouse(spark, purchase_line=lines))
    ) == [
        ("at_risk", "inactive", 1),
        ("inactive", "new", 1),
        ("new", "at_risk", 2),
        ("new", "regular", 1),
    ]


def test_extract_study_derives_non_null_thresholds_by_default(spark, tmp_path):
    (tmp_path / "rfm.csv").write_text("cust_id,r,f,m\n01,1,9,70\n02,5,9,-3\n03,9,2,\n")
    assert sorted_rows(
        jobs.rfm_extract_study(spark, {}, extract=str(tmp_path), code="344")
    ) == [
        ("01", 1, 9, 70, "444", "best", 1),
        ("02", 5, 9, -3, "344", "best", 1),
        ("03", 9, 2, None, "121", "regular", 1),
    ]
    assert rows(spark.table("rfm_code_members")) == [("02",)]
    assert rows(spark.table("rfm_profile"), "non_null") == [(3,), (3,), (3,), (2,)]
    explicit_thresholds_df = jobs.rfm_extract_study(
        spark, {}, extract=str(tmp_path), thresholds=Thresholds()
    )
    assert collect_multiset(explicit_thresholds_df, "rfm_code", "code_customers") == {
        ("411", 3): 3
    }
