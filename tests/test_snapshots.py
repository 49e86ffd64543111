import random

from pyspark.sql import functions as F

from patronage.functions.periods import MonthRange, to_year_month
from patronage.operators.snapshots import (
    attach_snapshot,
    filter_and_partition_by_customer,
    listed_months,
    materialize_and_prune_snapshots,
)
from tests.support import (
    collect_multiset,
    make_df,
    rows,
    make_snapshot_row,
    sorted_rows,
)


def test_attach_snapshot_requires_exact_month_match(spark):
    snapshot_rows = [
        make_snapshot_row("a", "202202"),
        make_snapshot_row("a", "202204", "x"),
    ]
    snapshots_df = make_df(spark, "customer_month", *snapshot_rows)
    facts_df = make_df(
        spark, "cust_id string, day date", ("a", "2022-03-15"), ("a", "2022-04-01")
    )
    joined_df = attach_snapshot(
        facts_df, snapshots_df, ["grade_cd"], to_year_month("day")
    )
    assert rows(joined_df, "ym", "grade_cd") == [("202204", "x")]


def test_filter_and_partition_matches_inner_join_for_any_month_string(spark):
    rng = random.Random(6)
    invalid_months = [
        "",
        "404",
        "?",
        "202113",
        "202100",
        "+20201",
        " 202101",
        "2021.1",
        "0202101",
    ]
    months = [*MonthRange("201410", "202602"), "000001", "999912", *invalid_months]
    keys = [(card, ym) for card in ("", *"abcdefgh") for ym in months]
    snapshot_keys = rng.sample(keys, len(keys) // 2)
    facts_df = make_df(
        spark, "cust_id string, ym string", *keys, *keys, (None, "202101"), ("a", None)
    )
    snapshots_df = make_df(spark, "cust_id string, ym string", *snapshot_keys)
    assert sorted_rows(
        filter_and_partition_by_customer(facts_df, snapshots_df)
    ) == sorted(snapshot_keys * 2)


def test_listed_months_deduplicates_without_dropping_invalid_or_null_keys(spark):
    months = [
        *MonthRange("201912", "202502"),
        "000001",
        "999912",
        "",
        "404",
        "?",
        "202113",
    ]
    snapshot_keys = [(card, ym) for card in "ab" for ym in months]
    snapshots_df = make_df(
        spark,
        "cust_id string, ym string",
        *snapshot_keys,
        (None, "201001"),
        ("a", None)
    )
    with listed_months(snapshots_df) as months_df:
        assert collect_multiset(months_df) == {
            (ym,): 1 for ym in [*months, "201001", None]
        }


def test_snapshots_are_pruned_to_fact_months(spark):
    def make_months_df(*months):
        return make_df(spark, "ym string", *[(ym,) for ym in months])

    facts_df = make_months_df("202203", None, "202111")
    snapshots_df = make_months_df("202111", "202201", "202203")
    materialized_df, pruned_df = materialize_and_prune_snapshots(facts_df, snapshots_df)
    assert (collect_multiset(materialized_df), collect_multiset(pruned_df)) == (
        collect_multiset(facts_df),
        {("202111",): 1, ("202203",): 1},
    )
    assert materialize_and_prune_snapshots(facts_df.filter(F.lit(False)), snapshots_df)[
        1
    ].isEmpty()
