"""Live tables converge to the same result regardless of row order, batching and restarts."""

import os
import random
from collections import Counter
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from patronage.operators.scope import Scope
from patronage.plans import live
from patronage.sources.partitioned import PartitionedTable
from patronage.sources.schemas import SCHEMAS
from patronage.sources.warehouse import Warehouse
from patronage.streaming.allowances import start_balances_stream
from patronage.streaming.campaigns import start_reach_stream
from tests.messy import write_dirty_copy
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    collect_multiset,
    append_to_tables,
    detection,
    make_df,
    append_file,
    line,
    get_physical_plan,
    response,
    rows,
    settings,
    make_snapshot_row,
    sorted_rows,
    get_reference_sql,
)

STREAMED_TABLES = {
    live.stream_campaign_attribution: ["campaign_target", "campaign_response"],
    live.stream_campaign_reach: ["campaign_target"],
    live.stream_visit_sessions: ["campaign_target"],
    live.stream_allowance_balance: ["allowance_log"],
    live.stream_tier_daily_spend: ["purchase_line"],
    live.stream_rfm_scores: ["purchase_line"],
    live.stream_cohort_counts: ["purchase_line"],
}
# Jobs that write several tables are crashed after each commit. Completed writes are skipped on
# retry, except for the cohort counts of the affected buckets.
WRITES_BEFORE_EACH_CRASH = {
    live.stream_campaign_attribution: [1, 1],
    live.stream_cohort_counts: [1, 1, 2],
}


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(scope="module")
def messy(small, tmp_path_factory) -> str:
    return write_dirty_copy(small, tmp_path_factory.mktemp("messy"), seed=2)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_matches_reference_sql_with_out_of_order_rows_and_crash_after_each_commit(
    spark, messy, tmp_path, monkeypatch, job
):
    input_dir = tmp_path / "inbox"
    streamed = STREAMED_TABLES[job]
    source = {
        name: f"{input_dir if name in streamed else messy}/{name}.parquet"
        for name in SCHEMAS
    }

    def append_chunk(chunk_index: int) -> None:
        for name in streamed:
            table = pq.read_table(f"{messy}/{name}.parquet")
            shuffled_indices = random.Random(name).sample(
                range(table.num_rows), table.num_rows
            )
            append_file(input_dir, name, table.take(shuffled_indices[chunk_index::3]))

    def run_job():
        return job(spark, source, folder=str(tmp_path / "live"), files_per_batch=1)

    original_commit = PartitionedTable.commit
    commits = []

    def commit_then_crash(table, *args):
        original_commit(table, *args)
        commits.append(table)
        if len(commits) == commits_before_crash:
            raise RuntimeError("stopped before the checkpoint")

    append_chunk(0)
    run_job()
    append_chunk(1)
    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "commit", commit_then_crash)
        for commits_before_crash in WRITES_BEFORE_EACH_CRASH.get(job, [1]):
            commits.clear()
            with pytest.raises(
                StreamingQueryException, match="stopped before the checkpoint"
            ):
                run_job()
    # Disable caching from here on to simulate executor loss after every step.
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)
    append_chunk(2)
    assert_matches_sql(run_job().toArrow(), get_reference_sql(job), messy)
    assert_matches_sql(run_job().toArrow(), get_reference_sql(job), messy)


def append_detections(input_dir, *targets) -> None:
    append_to_tables(input_dir, campaign_target=targets)


@pytest.mark.parametrize(
    ("job", "without_may", "with_may"),
    [
        (
            live.stream_tier_daily_spend,
            [(date(2022, 8, 1), "0001", "VIP", 2, None)],
            [
                (date(2022, 5, 20), "0001", "AVE", 2, 139_000),
                (date(2022, 8, 1), "0001", "VIP", 2, None),
            ],
        ),
        (
            live.stream_rfm_scores,
            [("a", 14, 1, None, "411")],
            [("a", 14, 2, 139_000, "413")],
        ),
        (
            partial(live.stream_cohort_counts, scope=Scope()),
            [("202208", 0, 1)],
            [("202205", 0, 1), ("202205", 2, 1)],
        ),
    ],
)
def test_lines_are_deferred_until_snapshot_arrives(
    spark, tmp_path, job, without_may, with_may
):
    def append_and_run(**new_rows):
        append_to_tables(tmp_path, **new_rows)
        result_df = job(spark, tmp_path, folder=str(tmp_path / "live"))
        assert "Exchange" not in get_physical_plan(result_df)
        return sorted_rows(result_df)

    lines = [
        line("a", "2022-08-01", None),
        line("a", "2022-05-20", 69_500),
        line("who", "2022-08-01"),
    ]
    append_and_run(
        purchase_line=lines,
        customer_month=[make_snapshot_row("a", "202208", "1552")],
        store_item=[],
    )
    assert append_and_run(purchase_line=lines) == without_may
    assert (
        append_and_run(customer_month=[make_snapshot_row("a", "202205", "1111")])
        == append_and_run()
        == with_may
    )


def test_late_detection_merges_two_sessions(spark, tmp_path):
    def count_sessions_by_size() -> Counter:
        sessions_df = live.stream_visit_sessions(
            spark, tmp_path, folder=str(tmp_path / "live")
        )
        return Counter(rows(sessions_df, "detections"))

    append_detections(
        tmp_path, detection("10:00"), detection("11:00"), detection("15:00")
    )
    assert count_sessions_by_size() == {(1,): 3}
    append_detections(tmp_path, detection("10:30"))
    assert count_sessions_by_size() == {(3,): 1, (1,): 1}


def test_purchases_join_late_detections_on_edge_case_dates(spark, tmp_path):
    def get_attributed_amounts() -> list[tuple]:
        result_df = live.stream_campaign_attribution(
            spark, tmp_path, folder=str(tmp_path / "live")
        )
        return rows(result_df, "amount")

    days = ("0001-01-01", "1582-10-10", "9999-12-31")
    sales = [response(f"{day} 11:00") for day in days]
    append_file(
        tmp_path,
        "campaign_response",
        make_arrow_table(SCHEMAS["campaign_response"], sales),
    )
    append_detections(tmp_path)
    assert get_attributed_amounts() == []
    append_detections(tmp_path, *[detection(f"{day} 10:00") for day in days])
    assert get_attributed_amounts() == [(50,)] * 3


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    def get_detection_counts() -> list[tuple]:
        sessions_df = live.stream_visit_sessions(
            spark, tmp_path, folder=str(tmp_path / "live")
        )
        return rows(sessions_df, "detections")

    append_detections(tmp_path, detection("10:00"))
    assert get_detection_counts() == [(1,)]
    append_detections(tmp_path, detection("10:05"))
    os.utime(tmp_path / "campaign_target.parquet" / "0001.parquet", (10**9, 10**9))
    assert get_detection_counts() == [(2,)]


def test_resume_rejects_different_settings_or_job(spark, small, tmp_path):
    folder = str(tmp_path / "live")
    scores = collect_multiset(live.stream_rfm_scores(spark, small, folder=folder))
    with pytest.raises(
        ValueError, match="filled by .*2022-08-15.* resumed by .*2022-08-16"
    ):
        live.stream_rfm_scores(spark, small, folder=folder, as_of=date(2022, 8, 16))
    with pytest.raises(ValueError, match="resumed by .*cohorts"):
        live.stream_cohort_counts(spark, small, folder=folder)
    assert (
        collect_multiset(
            live.stream_rfm_scores(spark, small, folder=folder, files_per_batch=2)
        )
        == scores
    )


def test_streams_from_partitioned_catalog_table(spark, tmp_path):
    source = {"campaign_target": "landed_targets"}
    folder = str(tmp_path)
    for ym, expected in (("202106", 1), ("202107", 2)):
        batch_df = make_df(spark, "campaign_target", detection("10:00", ym=ym))
        batch_df.write.partitionBy("ym").saveAsTable("landed_targets", mode="append")
        reach_df = live.stream_campaign_reach(spark, source, folder=folder)
        assert rows(reach_df, "t_detections") == [(expected,)]


def test_table_is_readable_while_stream_is_running(spark, tmp_path):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    original_provider = spark.conf.get(provider_key)
    append_detections(tmp_path, detection("10:00"))
    targets_df = Warehouse(spark, tmp_path).stream("campaign_target")
    reach = start_reach_stream(
        targets_df, str(tmp_path / "live"), every="100 milliseconds"
    )
    try:
        reach.query.processAllAvailable()
        assert rows(reach.read(), "t_detections") == [(1,)]
        append_detections(tmp_path, detection("10:00"), detection("10:59:59.999999"))
        assert rows(reach.settle(), "t_detections") == [(2,)]
    finally:
        reach.query.stop()
    assert spark.conf.get(provider_key) == original_provider


@pytest.mark.parametrize("asked", [False, True])
def test_state_row_count_is_tracked_only_when_enabled(spark, tmp_path, asked):
    use_event = {
        "kind": "use",
        "cust_id": "a",
        "txn_date": "2023-03-10",
        "reason_cd": "00",
    }
    append_to_tables(tmp_path, allowance_log=[{**use_event, "coupon_no": "1"}] * 2)
    log_df = Warehouse(spark, tmp_path).stream("allowance_log")
    limits_df = make_df(spark, "allowance")
    tracking_conf = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
    }
    with settings(spark, tracking_conf if asked else {}):
        balances = start_balances_stream(log_df, limits_df, "1", str(tmp_path / "live"))
    assert rows(balances.settle(), "moves") == [(1,)]
    assert balances.query.lastProgress.stateOperators[0].numRowsTotal == int(asked)
