"""Check that estimates are within their error bounds of the exact results."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from patronage.operators import sketches
from patronage.plans import estimates
from patronage.plans import common_sql as sql
from tests.support import connect_duckdb, make_df, line, rows, sorted_rows, warehouse


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    estimated_counts, exact_counts = (
        {row[:-1]: row[-1] for row in table} for table in (estimated, exact)
    )
    assert (
        len(estimated) == len(exact_counts)
        and estimated_counts.keys() == exact_counts.keys()
    )
    errors = [
        (abs(estimated_counts[key] - count), count)
        for key, count in exact_counts.items()
    ]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )
    assert min(estimated_counts.values()) >= 1


def test_cohort_counts(spark, large):
    lines_sql = f"FROM {sql.HAS_SNAPSHOT_AND_ITEM} WHERE field_cd IS NOT NULL"
    exact = connect_duckdb(large).sql(
        f"""
        SELECT field_cd, cohort, period_index, count(DISTINCT cust_id)
        FROM {sql.with_cohort_columns(lines_sql, by="field_cd, cust_id")} GROUP BY ALL"""
    )
    assert_close_counts(
        rows(estimates.approx_cohort_counts(spark, large)), exact.fetchall()
    )


def test_small_counts_and_thresholds_are_exact_for_edge_case_rows(spark):
    sales = [
        *[line("a", "2022-06-01", 30)] * 2,
        line("a", "2022-08-15", -100, ym="202209"),
        line("", "2022-06-30", None),
        line("b", "2022-08-05", 5, item_cd="unfiled"),
        line("b", "2022-08-06", store_cd=None),
        line(None, "2022-06-01"),
    ]
    items = [("0001", "item", "22", None, None), ("0001", "unfiled", None, None, None)]
    source = warehouse(spark, purchase_line=sales, store_item=items)
    counts = estimates.approx_cohort_counts(spark, source)
    assert sorted_rows(counts) == [("22", "202206", 0, 2), ("22", "202206", 2, 1)]
    medians = estimates.approx_rfm_thresholds(spark, source, percents=[50]).drop(
        "store_cd", "pct"
    )
    assert sorted_rows(medians) == [("f", 3, 1), ("m", 3, 0), ("r", 3, 10)]


def test_rolling_buyers(spark, large):
    exact = connect_duckdb(large).sql(f"""
        WITH days AS (SELECT DISTINCT store_cd, sale_date, cust_id FROM {sql.HAS_SNAPSHOT})
        SELECT store_cd, sale_date, count(DISTINCT cust_id)
        FROM (SELECT * REPLACE (sale_date + unnest(range(30))::INTEGER AS sale_date) FROM days)
        SEMI JOIN days USING (store_cd, sale_date) GROUP BY ALL""")
    assert_close_counts(
        rows(estimates.approx_rolling_buyers(spark, large)), exact.fetchall()
    )


def test_rolling_buyers_uses_thirty_calendar_day_window_and_counts_empty_cust_id(spark):
    records = [
        ("", "2022-01-01"),
        ("b", "2022-01-30"),
        ("b", "2022-01-30"),
        ("b", "2022-01-31"),
    ]
    purchases = make_df(spark, "cust_id string, sale_date date", *records).withColumn(
        "store", F.lit("s")
    )
    buyers = sorted_rows(sketches.rolling_buyers(purchases, ["store"], 30))
    assert [count for *_, count in buyers] == [1, 2, 1]


def test_rfm_thresholds(spark, large):
    exact_values = defaultdict(list)
    exact = connect_duckdb(large).sql(f"""
        SELECT store_cd, DATE '2022-08-15' - max(sale_date), count(DISTINCT sale_date),
               coalesce(sum(amount), 0)
        FROM {sql.HAS_SNAPSHOT}
        WHERE store_cd IS NOT NULL AND channel_cd = '1'
          AND sale_date BETWEEN '2022-05-15' AND '2022-08-15'
        GROUP BY store_cd, cust_id""")
    for store, *rfm_values in exact.fetchall():
        for measure, value in zip("rfm", rfm_values):
            exact_values[store, measure].append(value)

    estimated_cutoffs = defaultdict(list)
    thresholds = estimates.approx_rfm_thresholds(spark, large)
    for store, measure, pct, customers, cutoff in sorted_rows(thresholds):
        values = exact_values[store, measure]
        assert customers == len(values) and cutoff in values
        assert (
            sum(value < cutoff for value in values) <= (pct + 1) / 100 * customers + 1
        )
        assert (
            sum(value <= cutoff for value in values) >= (pct - 1) / 100 * customers - 1
        )
        estimated_cutoffs[store, measure].append(cutoff)
    assert estimated_cutoffs.keys() == exact_values.keys()
    assert all(
        len(cutoffs) == 3 and cutoffs == sorted(cutoffs)
        for cutoffs in estimated_cutoffs.values()
    )


def assert_heavy_hitters_found(estimated: list[tuple], exact: list[tuple]) -> None:
    exact_counts = {
        (store, card): (lines, total) for store, card, lines, total in exact
    }
    for store, card, lines, store_lines in estimated:
        exact_lines, total = exact_counts[store, card]
        assert store_lines == total and exact_lines >= 0.005 * total
        assert lines == pytest.approx(exact_lines, abs=0.00125 * total)
    heavy_hitters = {
        key for key, (lines, total) in exact_counts.items() if 100 * lines >= total
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in estimated}


def test_heavy_hitter_cards(spark, large):
    exact = connect_duckdb(large).sql(
        """
        SELECT store_cd, cust_id, count(*), sum(count(*)) OVER (PARTITION BY store_cd)
        FROM purchase_line WHERE store_cd || cust_id IS NOT NULL GROUP BY store_cd, cust_id"""
    )
    assert_heavy_hitters_found(
        rows(estimates.approx_heavy_cards(spark, large)), exact.fetchall()
    )


def test_finds_heavy_hitters_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 4)
    bucket = F.col("id") % 1000
    card = F.when(bucket < 10, "").when(bucket < 20, " ").when(bucket < 24, "light")
    lines = spark.range(0, 500_000, numPartitions=16).select(
        F.lit("s").alias("store_cd"),
        card.otherwise(F.col("id").cast("string")).alias("cust_id"),
    )
    exact = [
        ("s", "", 5000, 500_000),
        ("s", " ", 5000, 500_000),
        ("s", "light", 2000, 500_000),
    ]
    assert_heavy_hitters_found(
        rows(sketches.find_heavy_hitter_cards(lines, 0.01)), exact
    )
