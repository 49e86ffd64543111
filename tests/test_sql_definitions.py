"""Check every job against its reference SQL on clean, dirty and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from patronage.plans.directory import all_jobs
from patronage.sources.schemas import SCHEMAS
from tests.messy import write_dirty_copy
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    append_file,
    get_physical_plan,
    settings,
    get_reference_sql,
)

JOBS = all_jobs()
SORTED_REPORTS = {
    "campaign_response_report",
    "repeat_buyer_demographics",
    "retention_cross_category",
    "retention_food",
    "retention_home_goods",
    "retention_single_store",
    "retention_tiered_fashion",
    "rfm_distribution",
    "tier_scorecard",
}
# Process the dirty tables as a large cluster would, in a time zone where DST skips midnight.
ALTERNATE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/Santiago",
}


class JobResult(NamedTuple):
    rows: pa.Table
    plan: str


def run_jobs(request, spark, data_dir: str) -> dict:
    """Concurrently run the jobs needed by the selected tests that use the calling fixture."""

    def run_job(name: str) -> JobResult:
        result_df = JOBS[name](spark, data_dir)
        return JobResult(result_df.toArrow(), get_physical_plan(result_df))

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="module")
def messy(medium, tmp_path_factory) -> str:
    return write_dirty_copy(medium, tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        append_file(data_dir, name, make_arrow_table(schema, []))
    return str(data_dir)


@pytest.fixture(scope="module")
def on_clean(request, spark, medium):
    return run_jobs(request, spark, medium)


@pytest.fixture(scope="module")
def on_messy(request, spark, messy):
    with settings(spark, ALTERNATE_SPARK_CONF):
        return run_jobs(request, spark, messy)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty):
    return run_jobs(request, spark, empty)


def assert_job_matches_sql(name: str, job_futures: dict, data_dir: str) -> pa.Table:
    result = job_futures[name].result().rows
    if sql := get_reference_sql(JOBS[name]):
        assert_matches_sql(result, sql, data_dir, ordered=name in SORTED_REPORTS)
    return result


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_clean_tables(name, on_clean, medium):
    assert assert_job_matches_sql(name, on_clean, medium).num_rows > 0


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_dirty_skewed_tables(name, on_messy, messy):
    assert assert_job_matches_sql(name, on_messy, messy).num_rows > 0


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_empty_tables(name, on_empty, empty):
    result = assert_job_matches_sql(name, on_empty, empty)
    assert get_reference_sql(JOBS[name]) or result.num_rows == 0


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(name, on_messy):
    plan = on_messy[name].result().plan
    for node in (
        "EvalPython",
        "InPandas",
        "CartesianProduct",
        "NestedLoop",
        "BroadcastExchange",
    ):
        assert node not in plan
