import logging
from datetime import date

from patronage.operators import profiles
from patronage.operators.scope import Category, Scope
from patronage.plans import cohorts, drilldowns
from patronage.plans.common import TIERED_FASHION
from tests.support import (
    collect_multiset,
    make_df,
    line,
    rows,
    make_snapshot_row,
    sorted_rows,
)


def make_customers_df(spark, cust_ids):
    return make_df(spark, "cust_id string", *[(cust_id,) for cust_id in cust_ids])


def test_continuity_counts_new_lapsed_and_unknown_members_as_others(spark):
    snapshots = make_df(
        spark,
        "customer_month",
        make_snapshot_row("both", "202112", "1552"),
        make_snapshot_row("both", "202201", "1111"),
        make_snapshot_row("new", "202201", "1551"),
        make_snapshot_row("lapsed", "202112", "1221"),
        make_snapshot_row("lapsed", "202201", "9999"),
        make_snapshot_row("stranger", "202201", "1111"),
    )
    cohort = make_customers_df(spark, ["both", "new", "lapsed", "unknown"])
    transitions = profiles.tier_transition(cohort, snapshots, "202201", "202112")
    assert sorted_rows(transitions) == [
        ("both", "1.AVE", "7.VIP"),
        ("lapsed", "8.NON_EXCLL", "2.MVG_L"),
        ("new", "6.VIP+", "8.NON_EXCLL"),
        ("unknown", "8.NON_EXCLL", "8.NON_EXCLL"),
    ]
    assert rows(profiles.tier_continuity(transitions)) == [(1, 3)]


def test_continuity_profile_uses_max_labels_across_all_months(spark):
    snapshots = make_df(
        spark,
        "customer_month",
        make_snapshot_row("a", "202201", sex_cd="2", age_cd="39"),
        make_snapshot_row("a", "202304", sex_cd=None, age_cd="40"),
        make_snapshot_row("b", "202201", sex_cd="2", age_cd="39"),
        make_snapshot_row("b", "202005", sex_cd="~", age_cd=None),
    )
    profile = profiles.continuity_profile(
        make_customers_df(spark, "abc"), snapshots, "202201", "202112"
    )
    assert sorted_rows(profile, "cust_id", "sex_cd", "age_band") == [
        ("a", "2", "40s"),
        ("b", "~", "99s"),
        ("c", None, "99s"),
    ]


def test_demographic_counts_require_snapshot_and_known_sex(spark):
    snapshots = make_df(
        spark,
        "customer_month",
        make_snapshot_row("a", "202201", "1221", sex_cd="1", age_cd="25"),
        make_snapshot_row("b", "202201", "1221", sex_cd="#", age_cd="25"),
        make_snapshot_row("c", "202202", "1221", sex_cd="1", age_cd="25"),
    )
    profile = profiles.member_profile(
        make_customers_df(spark, "abc"), snapshots, "202201"
    )
    assert sorted_rows(profile, "cust_id", "sex_cd") == [("a", "1"), ("b", "#")]
    assert rows(profiles.demographic_counts(profile)) == [("20s", "1", "2.MVG_L", 1)]


def test_demographic_marginals_return_mean_and_total_counts(spark):
    schema = "age_band string, sex_cd string, tier string, customers bigint"
    counts = make_df(spark, schema, ("20s", "1", "7.VIP", 2), ("30s", "1", "7.VIP", 6))
    assert sorted_rows(profiles.demographic_marginals(counts)) == [
        ("age_band", "20s", 2.0, 2),
        ("age_band", "30s", 6.0, 6),
        ("sex_cd", "1", 4.0, 8),
        ("tier", "7.VIP", 4.0, 8),
    ]


def test_daily_extract_uses_pos_demographics_and_keeps_members_without_purchases(spark):
    sales = make_df(
        spark,
        "purchase_line",
        line("a", "2021-08-01", 70, grade_cd="1111", sex_cd="2", age_cd="31"),
        line("a", "2021-08-01", -20, grade_cd=None, sex_cd="#", age_cd="29"),
        line("stranger", "2021-08-01"),
    ).select("cust_id", "sale_date", "amount", *profiles.pos_demographic_columns())
    assert sorted_rows(
        profiles.cohort_daily_extract(make_customers_df(spark, "ab"), sales)
    ) == [
        ("a", date(2021, 8, 1), "99", "30s", "NON_EXCLL", 50, 1),
        ("b", None, None, None, None, None, None),
    ]


def test_drilldown_publishes_member_view_and_logs_count(spark, medium, caplog):
    counts = cohorts.cohort_counts(spark, medium, scope=TIERED_FASHION)
    [(expected_count,)] = rows(
        counts.filter("cohort = '202103' AND period_index = 5"), "customers"
    )
    with caplog.at_level(logging.INFO, "patronage"):
        drilldowns.repeat_buyer_demographics(spark, medium, cohort="202103", period=5)
    assert spark.table("repeat_buyers").count() == expected_count
    assert f"repeat_buyers: {expected_count} customers" in caplog.messages


def test_continuity_results_are_published_as_views(spark, small):
    for job in (
        drilldowns.cohort_tier_continuity,
        drilldowns.cohort_continuity_profile,
    ):
        assert collect_multiset(job(spark, small)) == collect_multiset(
            spark.table(job.__name__)
        )
    assert (
        spark.table("cohort_tier_transition").count()
        == spark.table("cohort_members").count()
    )


def test_single_file_export_replaces_previous_export(spark, medium, tmp_path):
    drilldowns.luxury_cohort_export(
        spark, medium, cohort="202107", folder=str(tmp_path)
    )
    second_export = drilldowns.luxury_cohort_export(
        spark, medium, folder=str(tmp_path), single_file=True
    )
    assert collect_multiset(second_export) == collect_multiset(
        drilldowns.luxury_cohort_export(spark, medium)
    )
    assert len(list(tmp_path.glob("*.csv"))) == 1


def test_entry_cohort_drilldown_has_one_row_per_customer_and_period(spark, small):
    kwargs = {"scope": Scope(stores=["0001", "0002"]), "entry": Category(fields=["22"])}
    periods = drilldowns.entry_cohort_drilldown(
        spark, small, cohort="202006", period=1, **kwargs
    )
    counts = {
        row[:2]: row[2]
        for row in rows(cohorts.cross_category_counts(spark, small, **kwargs))
    }
    counts.pop((None, None))
    assert (
        collect_multiset(
            spark.table("entry_cohort_drilldown"), "cohort", "period_index"
        )
        == counts
    )
    assert rows(spark.table("entry_cohort_members_count")) == [(counts["202006", 1],)]
    assert set(rows(periods.filter("period_index < 0"), "entry_spend")) == {(0,)}
