import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from patronage.functions.periods import DateRange
from patronage.operators.sampling import assign_arms
from patronage.operators.visits import merge_visits, build_partial_visits
from patronage.plans import campaigns
from tests.support import (
    collect_multiset,
    detection,
    make_df,
    line,
    get_physical_plan,
    response,
    rows,
    make_snapshot_row,
    sorted_rows,
    warehouse,
)


def make_campaign_warehouse(spark, targets, responses, **extra_tables):
    return warehouse(
        spark, campaign_target=targets, campaign_response=responses, **extra_tables
    )


def at(time: str) -> datetime:
    return datetime.fromisoformat(f"2021-06-01 {time}")


def test_attribution_matches_only_later_positive_purchases_on_same_day(spark):
    sales = [response(time) for time in ("09:59", "10:00", "10:01", "2021-06-02 00:00")]
    sales += [response("11:00", amount) for amount in (0, -5, None)]
    source = make_campaign_warehouse(spark, [detection("10:00")], sales)
    assert rows(campaigns.campaign_attribution(spark, source), "sold_at") == [
        (at("10:01"),)
    ]
    metrics = campaigns.campaign_daily_metrics(spark, source)
    assert rows(metrics, "t_buyers", "t_revenue") == [(1, 50)]


def test_daily_metrics_count_revenue_per_detection_but_last_touch_counts_it_once(spark):
    targets = [detection("09:00"), detection("10:00"), detection("12:00")]
    source = make_campaign_warehouse(spark, targets, [response("11:00:00.9")])
    metrics = campaigns.campaign_daily_metrics(spark, source)
    assert rows(metrics, "t_targets", "t_buyers", "t_revenue") == [(1, 1, 100)]
    last_touch = campaigns.campaign_last_touch(spark, source)
    assert rows(last_touch, "detected_at", "touches", "wait_seconds") == [
        (at("10:00"), 2, 3600)
    ]


def test_attribution_keeps_unsent_messages_and_null_keys_as_unmatched_rows(spark):
    targets = [detection("10:00", sent_yn=None), detection("10:00", cust_id=None)]
    source = make_campaign_warehouse(
        spark, targets, [response("11:00"), response("11:00", cust_id=None)]
    )
    assert rows(campaigns.campaign_attribution(spark, source), "amount") == [
        (None,),
        (None,),
    ]
    metrics = campaigns.campaign_daily_metrics(spark, source)
    assert rows(metrics, "t_targets", "t_reached", "t_buyers", "t_revenue") == [
        (1, 0, 0, None)
    ]


def test_response_report_filters_by_month_and_date_and_includes_empty_control_arm(
    spark,
):
    codes = {"store": "0001", "campaign": "c1", "campaign_group": "c1/g1"}
    code_book = [
        {"kind": kind, "code": code, "code_name": kind} for kind, code in codes.items()
    ]
    targets = [
        detection("2021-08-02 10:00", ym="202108"),
        detection("2021-08-03 10:00", ym="202108"),
        detection("2021-08-02 10:00", ym="202109", cust_id="late"),
        detection("2021-08-02 10:00", ym="202108", group_id="unlisted"),
    ]
    day = date(2021, 8, 2)
    report = campaigns.campaign_response_report(
        spark,
        make_campaign_warehouse(spark, targets, [], code_book=code_book),
        months=["202108"],
        period=DateRange(day, day),
    )
    labels = ("store", None, None, day, "c1", "campaign", "g1", "campaign_group")
    assert rows(report) == [(*labels, 1, 1, 0, None, 0, 0, None)]


def test_revenue_is_aggregated_without_materializing_ten_billion_pairs(spark):
    source = make_campaign_warehouse(
        spark, [detection("10:00")], [response("11:00", amount=3)]
    )
    for name in ("campaign_target", "campaign_response"):
        replicated = source[name].withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
        )
        source[name] = replicated.drop("copy")
    assert rows(campaigns.campaign_daily_metrics(spark, source), "t_revenue") == [
        (3 * 10**10,)
    ]
    assert campaigns.campaign_last_touch(spark, source).count() == 100_000


def test_uplift_uses_pooled_two_proportion_z_test(spark):
    arms = {"T": "abcd", "C": "efgh"}
    targets = [
        detection("10:00", cust_id=c, arm=arm)
        for arm, cards in arms.items()
        for c in cards
    ]
    sales = [response("11:00", cust_id=c) for c in "abc"]
    sales.append(response("11:00", cust_id="e", arm="C"))
    source = make_campaign_warehouse(
        spark, [*targets, detection("10:00", campaign_id="c2")], sales
    )
    assert sorted_rows(campaigns.campaign_uplift(spark, source)) == [
        ("c1", 4, 3, 4, 1, 0.75, 0.25, 0.5, pytest.approx(2**0.5)),
        ("c2", 1, 0, 0, 0, 0.0, None, None, None),
    ]


def test_spend_effect_compares_equal_windows_around_first_detection(spark):
    arms = {"T": "abx", "C": "cdx"}
    targets = [
        detection("10:00", cust_id=c, arm=arm)
        for arm, cards in arms.items()
        for c in cards
    ]
    targets += [detection("2021-06-20 10:00"), detection("10:00", campaign_id="c2")]
    daily_spend = {"05-29": 999, "05-30": 10, "06-01": 30, "06-02": 40, "06-03": 999}
    sales = [line("a", f"2021-{day}", amount) for day, amount in daily_spend.items()]
    source = make_campaign_warehouse(
        spark, targets, [], purchase_line=[*sales, line("c", "2021-05-31", 80)]
    )
    assert sorted_rows(campaigns.campaign_spend_effect(spark, source, days=2)) == [
        ("c1", 2, 2, 30.0, -40.0, 70.0, 50.0),
        ("c2", 1, 0, 60.0, None, None, None),
    ]


def test_fatigue_counts_contact_days_in_previous_two_weeks(spark):
    targets = [
        detection(f"2021-06-{day} 10:00") for day in ("01", "01", "15", "16", "17")
    ]
    targets.append(detection("2021-06-14 10:00", sent_yn="N"))
    report = campaigns.campaign_fatigue(
        spark, make_campaign_warehouse(spark, targets, [response("2021-06-16 11:00")])
    )
    assert sorted_rows(report.drop("arm")) == [
        (0, 1, 0, 0.0),
        (1, 2, 1, 0.5),
        (2, 1, 0, 0.0),
    ]


def test_fatigue_lookback_extends_before_period_start(spark):
    targets = [
        detection(f"2021-05-{day} 10:00", ym="202105") for day in ("17", "18", "25")
    ]
    report = campaigns.campaign_fatigue(
        spark, make_campaign_warehouse(spark, [*targets, detection("10:00")], [])
    )
    assert rows(report, "recent_contacts", "contacts") == [(2, 1)]


def test_subsecond_ordering_is_exact_and_windows_are_partitioned_by_second(spark):
    rng = random.Random(1)
    times = [
        f"10:00:0{second}.{micros:06d}"
        for second in range(3)
        for micros in (0, 1, 500_000, 999_999)
    ]
    detection_times = rng.choices(times, k=9)
    sale_times = times * 2
    source = make_campaign_warehouse(
        spark,
        map(detection, detection_times),
        [response(time, 1) for time in sale_times],
    )
    metrics = campaigns.campaign_daily_metrics(spark, source)
    assert rows(metrics, "t_revenue") == [
        (sum(d < s for d in detection_times for s in sale_times),)
    ]
    prior_touches = [
        (s, {d for d in detection_times if d < s}) for s in sorted(sale_times)
    ]
    last_touch = campaigns.campaign_last_touch(spark, source)
    assert sorted_rows(last_touch, "sold_at", "detected_at", "touches") == [
        (at(time), at(max(touches)), len(touches))
        for time, touches in prior_touches
        if touches
    ]
    window_specs = re.findall(
        r"windowspecdefinition\([^()]*moment#", get_physical_plan(metrics)
    )
    assert window_specs and all("second#" in window for window in window_specs)


def test_response_by_tier_uses_tier_from_detection_month(spark):
    targets = [
        detection("09:00"),
        detection("10:00"),
        detection("10:00", cust_id="unknown"),
    ]
    targets.append(detection("2021-07-01 10:00", sent_yn="N"))
    snapshots = [
        make_snapshot_row("a", "202106", "1111"),
        make_snapshot_row("a", "202107"),
    ]
    source = make_campaign_warehouse(
        spark, targets, [response("11:00")], customer_month=snapshots
    )
    assert sorted_rows(campaigns.campaign_response_by_tier(spark, source)) == [
        ("c1", "AVE", "T", 1, 1, 100),
        ("c1", "NON_EXCLL", "T", 1, 0, None),
    ]


def test_arm_audit_counts_invalid_arm_rows_and_customers_in_both_arms(spark):
    arms = [
        ("a", "T"),
        ("a", "T"),
        ("a", "C"),
        ("b", "T"),
        (None, "C"),
        ("c", "t"),
        ("c", None),
    ]
    targets = [detection("10:00", cust_id=card, arm=arm) for card, arm in arms]
    targets += [detection("10:00", cust_id="d", arm="C", sent_yn="y")]
    targets += [detection("10:00", campaign_id=None)]
    audit = campaigns.campaign_arm_audit(
        spark, make_campaign_warehouse(spark, targets, [])
    )
    assert rows(audit) == [("c1", 8, 2, 2, 2, 1, 1)]


def test_visit_is_not_split_by_exact_thirty_minute_gap_or_midnight(spark):
    timestamps = [
        "23:15",
        "23:15",
        "23:45",
        "2021-06-02 00:15",
        "2021-06-02 00:45:00.000001",
    ]
    visits = merge_visits(
        build_partial_visits(
            make_df(spark, "campaign_target", *map(detection, timestamps))
        )
    )
    assert [count for _, count in sorted_rows(visits, "first_at", "detections")] == [
        4,
        1,
    ]


@pytest.fixture(scope="module")
def audience(spark):
    sizes = {"large": 5000, "middling": 95, "tiny": 3}
    members = [
        (f"{tier}-{n}", tier) for tier, size in sizes.items() for n in range(size)
    ]
    return make_df(spark, "cust_id string, tier string", *members)


def test_control_group_is_ten_percent_of_each_tier_within_one_customer(audience):
    split = assign_arms(audience, "tier", 0.1, seed=3)
    controls = collect_multiset(split.filter("arm = 'C'"), "tier")
    assert collect_multiset(split, "cust_id", "tier") == collect_multiset(audience)
    assert (
        controls["large",] == 500
        and controls["middling",] in (9, 10)
        and controls["tiny",] <= 1
    )


def test_arm_assignment_depends_on_seed_not_row_order_or_partitioning(audience):
    split = collect_multiset(assign_arms(audience, "tier", 0.1, seed=3))
    shuffled = audience.orderBy(F.rand(1)).repartition(7)
    assert split == collect_multiset(assign_arms(shuffled, "tier", 0.1, seed=3))
    assert split != collect_multiset(assign_arms(audience, "tier", 0.1, seed=4))


def test_arm_assignment_is_unbiased_for_small_strata(spark):
    members = [(str(n), str(n // 3)) for n in range(6000)]
    members_df = make_df(spark, "cust_id string, tier string", *members)
    controls = assign_arms(members_df, "tier", 0.1, seed=3).filter("arm = 'C'").count()
    assert controls == pytest.approx(600, abs=70)


def test_control_group_is_sampled_from_tiered_primary_cardholders(spark, medium):
    members = spark.read.parquet(f"{medium}/customer_month.parquet").filter(
        "ym = '202207' AND holder_cd = '1' AND grade_cd RLIKE '^(111[1239]|122[1-4]|155[12])'"
    )
    sample = campaigns.control_group_sample(spark, medium, control_share=0.25, seed=9)
    assert collect_multiset(sample, "cust_id") == collect_multiset(members, "cust_id")
    assert sample.filter("arm = 'C'").count() == pytest.approx(
        members.count() / 4, abs=7
    )
