"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from patronage.operators import allowances, campaigns
from patronage.operators.skew import join_skewed_to_summary
from patronage.plans import benefits, cohorts, customers, rfm, tiers
from patronage.sources.warehouse import Warehouse
from patronage.sources.scratch import materialize
from tests.support import (
    assert_matches_sql,
    detection,
    make_df,
    get_physical_plan,
    response,
    settings,
    get_reference_sql,
)

# These settings make Spark plan a few thousand rows as it would a few billion.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture(autouse=True)
def large_cluster(spark):
    with settings(spark, LARGE_CLUSTER_CONF):
        yield


def find_file_scans(table: str, df) -> list[str]:
    return re.findall(rf"FileScan .*/{table}.*", get_physical_plan(df))


def get_final_plan(df) -> str:
    df.toArrow()
    return get_physical_plan(df)


def count_rows_per_shuffle(df) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle."""
    df.toArrow()
    row_counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return row_counts


def make_card_amounts_df(spark, hot: bool):
    """Build 30,000 rows with pseudorandom amounts; if ``hot``, a third share one ``cust_id``."""
    cust_id = F.when(F.lit(hot) & (F.col("id") % 3 == 0), 0).otherwise(F.col("id"))
    return spark.range(0, 30_000, numPartitions=8).select(
        cust_id.cast("string").alias("cust_id"), F.abs(F.xxhash64("id")).alias("amount")
    )


@pytest.mark.parametrize(
    "job",
    [
        cohorts.retention_cross_category,
        cohorts.retention_all_scopes,
        cohorts.cohort_cumulative_spend,
        tiers.tier_scorecard,
        tiers.tier_rolling_scorecard,
        rfm.rfm_features,
        rfm.rfm_segment_migration,
        benefits.benefit_ledger,
    ],
)
def test_purchases_are_scanned_once_and_aggregated_before_customer_joins(
    spark, small, monkeypatch, job
):
    plan_lines, df_class = [], type(spark.range(0))

    def capture_plans(cls, action: str, get_df=lambda df: df) -> None:
        original_method = getattr(cls, action)

        def wrapper(instance, *args, **kwargs):
            plan_lines.extend(get_physical_plan(get_df(instance)).splitlines())
            return original_method(instance, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    for action in ("collect", "count", "isEmpty"):
        capture_plans(df_class, action)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        job(spark, small).collect()
    [scan_index] = [
        i
        for i, node in enumerate(plan_lines)
        if "FileScan" in node and "/purchase_line" in node
    ]
    downstream_nodes = reversed(plan_lines[:scan_index])
    first_keyed_node = next(
        node for node in downstream_nodes if re.search(r"keys=|Join \[cust", node)
    )
    assert "HashAggregate" in first_keyed_node


@pytest.mark.parametrize(
    "job", [cohorts.cohort_activity, tiers.customer_period_measures, rfm.rfm_features]
)
def test_per_customer_jobs_do_not_shuffle_after_snapshot_join(spark, small, job):
    post_join_plan, join, _ = get_physical_plan(job(spark, small)).partition(
        "Join [cust_id"
    )
    assert join and "Exchange" not in post_join_plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small):
    report_df = cohorts.retention_tiered_fashion(spark, small)
    [purchase_scan], [snapshot_scan] = find_file_scans(
        "purchase_line", report_df
    ), find_file_scans("customer_month", report_df)
    assert (
        "StringStartsWith(grade_cd,1111)" in purchase_scan
        and "amount" not in purchase_scan
    )
    assert (
        "GreaterThanOrEqual(ym,202008)" in purchase_scan
        and "GreaterThanOrEqual(ym,202008)" in snapshot_scan
    )
    assert "ReadSchema: struct<cust_id:string,ym:string>" in snapshot_scan


def test_date_range_report_prunes_snapshot_partitions(spark, small, tmp_path):
    snapshots_df = Warehouse(spark, small).table("customer_month")
    snapshots_df.write.partitionBy("ym").parquet(f"{tmp_path}/customer_month")
    source = {
        "customer_month": f"{tmp_path}/customer_month",
        "purchase_line": f"{small}/purchase_line.parquet",
    }
    [scan] = find_file_scans("customer_month", rfm.rfm_features(spark, source))
    assert re.search(
        r"PartitionFilters: .*ym#\d+ IN \(202205,[0-9,]*2022(08|09|10)\)", scan
    )


def test_snapshot_bucketed_by_customer_is_not_shuffled(spark, small):
    snapshots_df = Warehouse(spark, small).table("customer_month")
    snapshots_df.write.bucketBy(40, "cust_id").saveAsTable("bucketed_snapshot")
    source = {
        "customer_month": "bucketed_snapshot",
        "purchase_line": f"{small}/purchase_line.parquet",
    }
    plan = get_physical_plan(cohorts.cohort_counts(spark, source))
    snapshot_side = plan.split("/purchase_line")[-1]
    assert "bucketed_snapshot" in snapshot_side and "Exchange" not in snapshot_side


def test_benefit_ledger_scans_snapshot_once(spark, small):
    assert (
        len(find_file_scans("customer_month", benefits.benefit_ledger(spark, small)))
        == 1
    )


def test_top_recipients_per_tier_are_limited_before_shuffle(spark, small):
    plan = get_physical_plan(benefits.top_benefit_recipients(spark, small))
    assert re.search(r"WindowGroupLimit .*100, Partial", plan)


def test_exact_quartiles_avoid_single_partition_shuffle(spark, small):
    plan = get_final_plan(rfm.rfm_monetary_quartiles(spark, small))
    assert "SinglePartition" not in plan
    assert len(re.findall(r"FileScan .*/(purchase_line|patronage-facts)", plan)) == 1


def test_summary_join_splits_skewed_partitions(spark):
    skewed_df = make_card_amounts_df(spark, hot=True)
    summary_df = skewed_df.groupBy("cust_id").count()
    assert "skew=true" not in get_final_plan(skewed_df.join(summary_df, "cust_id"))
    assert "skew=true" in get_final_plan(
        join_skewed_to_summary(skewed_df, summary_df, ["cust_id"])
    )


def test_allowance_statement_uses_skew_join_for_hot_key(spark):
    receipt_keys = dict.fromkeys(["store_cd", "pos_no", "receipt_no"], F.lit("1"))
    transactions_df = make_card_amounts_df(spark, hot=True).withColumns(receipt_keys)
    statement_df = allowances.join_allowance_transactions(
        make_card_amounts_df(spark, hot=False).drop("amount"), transactions_df
    )
    assert "skew=true" in get_final_plan(statement_df)


def test_attribution_uses_skew_join_for_hot_key(spark):
    def add_template_columns(cards_df, table: str, row: dict):
        template_df = make_df(spark, table, row).drop("cust_id", "amount")
        return cards_df.select(
            "*", F.inline(template_df.select(F.array(F.struct("*"))).scalar())
        )

    targets_df = add_template_columns(
        make_card_amounts_df(spark, hot=False), "campaign_target", detection("10:00")
    )
    responses_df = add_template_columns(
        make_card_amounts_df(spark, hot=True), "campaign_response", response("11:00")
    )
    assert "skew=true" in get_final_plan(
        campaigns.attribute_purchases(targets_df, responses_df)
    )


def receipts(spark, hot: bool) -> dict:
    """Build a warehouse with one receipt per card and a discount on every tenth receipt."""
    sale_date = F.lit("2022-01-05").cast("date")
    code_columns = dict.fromkeys(["store_cd", "pos_no", "item_cd"], F.lit("1"))
    purchases_df = make_card_amounts_df(spark, hot).withColumns(
        {
            **code_columns,
            "sale_date": sale_date,
            "ym": F.lit("202201"),
            "receipt_no": F.col("cust_id"),
            "amount": F.col("amount") % 10**9,
        }
    )
    discounts_df = purchases_df.filter(F.col("receipt_no").endswith("0")).withColumns(
        {"txn_date": sale_date, "discount_amt": F.lit(1)}
    )
    return {
        "purchase_line": materialize(
            purchases_df.to(make_df(spark, "purchase_line").schema), "sold"
        ),
        "discount_line": materialize(
            discounts_df.to(make_df(spark, "discount_line").schema), "granted"
        ),
        "store_item": F.broadcast(
            make_df(spark, "store_item", ("1", "1", "12", None, None))
        ),
    }


def test_undiscounted_lines_are_shuffled_once(spark):
    net_sales_df = customers.net_sales_by_field(spark, receipts(spark, hot=False))
    *other_counts, largest_count = sorted(count_rows_per_shuffle(net_sales_df))
    # The second-largest shuffle holds the discounted receipts' rows, their discounts, and one
    # aggregate row for all undiscounted lines.
    assert largest_count == 30_000 and max(other_counts) == 3_000 + 3_000 + 1


def test_net_sales_uses_skew_join_for_large_receipt(spark):
    net_sales_df = customers.net_sales_by_field(spark, receipts(spark, hot=True))
    assert re.search(r"skew=true\) \[sale_date", get_final_plan(net_sales_df))


@pytest.mark.parametrize(
    "job",
    [customers.linked_cards, customers.frequent_team_sets, rfm.rfm_quartile_scores],
)
def test_multi_step_job_recovers_from_executor_loss(
    spark, small, losing_executors, job
):
    assert_matches_sql(job(spark, small).toArrow(), get_reference_sql(job), small)
