from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from patronage.sources.files import HadoopPath
from patronage.sources.partitioned import PartitionedTable, hash_bucket
from patronage.sources.scratch import delete_materialized, materialize
from patronage.streaming.live_table import make_sum_combiner
from tests.support import (
    collect_multiset,
    make_df,
    get_physical_plan,
    rows,
    sorted_rows,
)

COUNTS_SCHEMA = "name string, n bigint"
SUM_BY_NAME = make_sum_combiner(["name"])


@pytest.fixture
def counts(spark):
    return lambda *records: make_df(spark, COUNTS_SCHEMA, *records)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: PartitionedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, {"bucket": hash_bucket("name", 4)}
    )


def test_accumulate_sums_by_key_including_null_key(open_table, counts):
    table = open_table()
    assert rows(table.read()) == []
    table.accumulate(counts(("a", 1), (None, 2), ("", None)), 0, SUM_BY_NAME)
    table.accumulate(counts(("b", 10), (None, 20), ("", None)), 1, SUM_BY_NAME)
    assert sorted_rows(table.read()) == [(None, 22), ("", None), ("a", 1), ("b", 10)]
    assert "Exchange" not in get_physical_plan(table.read())


def test_batch_replay_is_idempotent_across_restarts(open_table, counts):
    for batch_id in (9, 10, 10, 9, 3):
        open_table().accumulate(counts(("a", 1)), batch_id, SUM_BY_NAME)
    assert rows(open_table().read()) == [("a", 3)]


def test_failed_write_preserves_previous_state(open_table, counts):
    table = open_table()
    table.accumulate(counts(("a", 1)), "first", SUM_BY_NAME)
    failing_df = counts(("a", 5)).withColumn(
        "n", F.raise_error("executor lost").cast("long")
    )
    with pytest.raises(Exception, match="executor lost"):
        table.replace(failing_df, "second")
    assert rows(open_table().read()) == [("a", 1)]
    open_table().accumulate(counts(("a", 5)), "second", SUM_BY_NAME)
    assert rows(table.read()) == [("a", 6)]


def test_single_key_batch_reads_and_writes_only_its_partition(
    spark, open_table, counts, tmp_path
):
    table, files_read = open_table(), []
    table.accumulate(counts(*[(str(n), 1) for n in range(40)]), 0, SUM_BY_NAME)
    files_before = set(table.read().inputFiles())

    def record_files_and_sum(df):
        files_read.extend(df.inputFiles())
        return SUM_BY_NAME(df)

    table.accumulate(counts(("7", 1)), 1, record_files_and_sum)
    assert len({Path(file).parent for file in files_before}) == 4
    assert len({Path(file).parent for file in files_read}) == 1
    assert files_before - set(table.read().inputFiles()) == set(files_read)
    assert collect_multiset(spark.read.parquet(str(tmp_path)), "n") == {
        (1,): 39,
        (2,): 1,
    }


def test_replace_is_atomic_when_interrupted_at_any_rename(
    spark, tmp_path, counts, monkeypatch
):
    old = [("a", 1), ("b", 1), ("c", 1), ("d", 1)]
    new = [("a", 2), ("c", 2), ("d", 1), ("e", 2)]
    original_rename, outcomes = HadoopPath.rename, []
    for fail_at in range(9):
        path, partition_by, call_counter = (
            str(tmp_path / str(fail_at)),
            {"name": F.col("name")},
            count(),
        )
        PartitionedTable(spark, path, COUNTS_SCHEMA, partition_by).replace(counts(*old))

        def rename_or_interrupt(
            source, target, fail_at=fail_at, call_counter=call_counter
        ):
            if next(call_counter) == fail_at:
                raise KeyboardInterrupt
            original_rename(source, target)

        with monkeypatch.context() as patch:
            patch.setattr(HadoopPath, "rename", rename_or_interrupt)
            try:
                updates_df = counts(*new).filter("n = 2")
                PartitionedTable(spark, path, COUNTS_SCHEMA, partition_by).replace(
                    updates_df, clearing=[("b",)]
                )
            except KeyboardInterrupt:
                assert len(list(Path(path).glob("name=[acd]"))) >= 2
        outcomes.append(
            sorted_rows(
                PartitionedTable(spark, path, COUNTS_SCHEMA, partition_by).read()
            )
        )
    assert outcomes == [old] + [new] * 8


def test_malformed_month_partition_values_round_trip(spark, tmp_path):
    months = ["", "*", "0202101", "2021/01", "202101", "a=b%20"]
    df = make_df(spark, "ym string, n int", *[(ym, 1) for ym in months])
    table = PartitionedTable(spark, str(tmp_path), df.schema, {"ym": F.col("ym")})
    table.replace(df)
    assert (
        collect_multiset(table.read())
        == collect_multiset(table.read(table.partitions_of(df)))
        == collect_multiset(df)
    )
    assert sorted(ym for (ym,) in table.partitions()) == months


def test_cleanup_deletes_only_scratch_tables_from_current_run(spark, tmp_path, counts):
    materialized_df = materialize(counts(("a", 1)), "spent")
    file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
    assert file.exists()
    delete_materialized(materialized_df)
    HadoopPath(spark, tmp_path).drop_temporary()
    assert tmp_path.exists() and not file.exists()
