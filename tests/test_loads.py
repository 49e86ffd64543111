"""The card numbers in this module are synthetic."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from patronage.functions.periods import MonthRange
from patronage.plans import benefits, loads, rfm
from patronage.sources.partitioned import PartitionedTable
from patronage.sources.warehouse import SchemaError
from tests.support import (
    collect_multiset,
    append_to_tables,
    make_df,
    line,
    rows,
    make_snapshot_row,
    sorted_rows,
    warehouse,
)

CARD = "0000000000001"
ITEMS = [("0001", "item", None, None, None)]


def load(spark, folder, lines, **options):
    source = warehouse(spark, purchase_line=lines, store_item=ITEMS)
    options = {"table": folder.name, "folder": str(folder), **options}
    return loads.purchase_month_load(spark, source, **options)


def test_load_assigns_first_matching_status_and_stores_lines_unchanged(spark, tmp_path):
    valid_lines = [line(CARD, "2022-08-05", 7)] * 2
    invalid_lines = [
        line(" " + CARD, "2022-08-05", None, item_cd="?"),
        line(CARD, "2022-08-05", None, item_cd="?"),
        line(CARD, "2022-08-05", 3, item_cd=None),
    ]
    assert sorted_rows(load(spark, tmp_path, valid_lines + invalid_lines)) == [
        ("202208", "bad_customer", 1, None),
        ("202208", "loaded", 2, 14),
        ("202208", "no_amount", 1, None),
        ("202208", "unknown_item", 1, 3),
    ]
    tables = warehouse(spark, purchase_line=valid_lines)
    expected_df = tables["purchase_line"]
    assert collect_multiset(
        spark.table(tmp_path.name), *expected_df.columns
    ) == collect_multiset(expected_df)
    assert rows(spark.sql(f"SHOW PARTITIONS {tmp_path.name}")) == [("ym=202208",)]
    assert rows(
        rfm.rfm_features(spark, {**tables, "purchase_line": tmp_path.name}), "m"
    ) == [(14,)]


def test_reload_overwrites_month_in_table_and_quarantine(spark, tmp_path):
    initial = [
        line(CARD, "2022-01-05", 1),
        line(CARD, "2022-02-05", 2),
        line(None, "2022-02-05", 4),
    ]
    load(spark, tmp_path, initial)
    corrected = [line(CARD, "2022-01-05", 999), line(CARD, "2022-02-05", 6)]
    for _ in range(2):
        summary_df = load(
            spark, tmp_path, corrected, months=MonthRange("202202", "202202")
        )
        assert sorted_rows(summary_df) == [
            ("202201", "loaded", 1, 1),
            ("202202", "loaded", 1, 6),
        ]
    assert sorted_rows(load(spark, tmp_path, [line(None, "2022-01-05", 8)])) == [
        ("202201", "bad_customer", 1, 8),
        ("202202", "loaded", 1, 6),
    ]


def test_missing_column_raises_schema_error_and_writes_nothing(spark, tmp_path):
    raw_path = str(tmp_path / "raw")
    make_df(spark, "purchase_line", line(CARD, "2022-01-05")).drop(
        "amount"
    ).write.parquet(raw_path)
    with pytest.raises(SchemaError, match="amount is missing"):
        loads.purchase_month_load(
            spark, {"purchase_line": raw_path}, folder=str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_load_rejects_existing_table_at_different_location(spark, tmp_path):
    load(spark, tmp_path / "one", [line(CARD, "2022-01-05")], table="contested")
    with pytest.raises(ValueError, match="stored elsewhere"):
        load(spark, tmp_path / "two", [line(CARD, "2022-02-05")], table="contested")
    assert rows(spark.table("contested"), "ym") == [("202201",)]


def test_upsert_backdates_first_purchase_for_late_line_and_is_idempotent(
    spark, tmp_path
):
    on_time = [line("a", "2022-01-05", None), line("a", "2022-01-20", 10)]
    late = line("a", "2021-12-30", 5, ym="202202", load_date="2022-02-10")
    for lines in (on_time, [*on_time, late], [*on_time, late]):
        source = warehouse(spark, purchase_line=lines)
        history_df = loads.first_purchase_upsert(spark, source, folder=str(tmp_path))
    assert rows(history_df) == [
        ("a", "0001", date(2021, 12, 30), date(2022, 1, 20), "202112", 3, 15)
    ]


def test_tier_intervals_span_batches_and_close_on_gap_or_tier_change(spark, tmp_path):
    grades = {"202111": "1111", "202112": "1119", "202113": "1552", "202201": "1112"}
    grades |= {"202202": "1112", "202204": "1112", "202205": None}
    snapshots = [make_snapshot_row("a", ym, grade) for ym, grade in grades.items()]
    for num_months in (1, 4, 7, 7):
        source = warehouse(spark, customer_month=snapshots[:num_months])
        history_df = loads.tier_history_merge(spark, source, folder=str(tmp_path))
    assert sorted_rows(history_df.drop("cust_id")) == [
        ("202111", "202202", "AVE", 4, False),
        ("202204", "202204", "AVE", 1, False),
        ("202205", "202205", "NON_EXCLL", 1, True),
    ]


def test_backfill_skips_completed_months_and_produces_full_ledger(
    spark, small, tmp_path
):
    def run_backfill(**options) -> dict:
        loads.benefit_ledger_backfill(spark, small, folder=str(tmp_path), **options)
        return {
            month.name: set(month.glob("*.parquet")) for month in tmp_path.glob("ym=*")
        }

    partial_files = run_backfill(stop_after="202106")
    assert sorted(partial_files) == [
        f"ym={ym}" for ym in MonthRange("202101", "202106")
    ]

    # Simulate an orphaned file in a partition that no run has completed.
    (tmp_path / "ym=202107").mkdir()
    (tmp_path / "ym=202107" / "part-0.parquet").write_text("half a file")
    final_files = run_backfill(rewrite=["202103"])
    assert [
        month for month in partial_files if partial_files[month] != final_files[month]
    ] == ["ym=202103"]
    assert run_backfill() == final_files

    ledger_df = benefits.benefit_ledger(spark, small)
    stored_df = spark.read.schema(ledger_df.schema).parquet(str(tmp_path))
    assert collect_multiset(stored_df, *ledger_df.columns) == collect_multiset(
        ledger_df
    )
    no_source_df = loads.benefit_ledger_backfill(spark, {}, folder=str(tmp_path))
    assert (
        sum(entries for (entries,) in rows(no_source_df, "entries"))
        == ledger_df.count()
    )


def test_reload_clears_month_with_no_source_lines(spark, tmp_path):
    january_lines = [line(CARD, "2022-01-05", 1)]
    load(
        spark,
        tmp_path,
        [*january_lines, line(CARD, "2022-02-05"), line(None, "2022-02-05")],
    )
    summary_df = load(
        spark, tmp_path, january_lines, months=MonthRange("202202", "202202")
    )
    assert rows(summary_df) == [("202201", "loaded", 1, 1)]


def test_upsert_loses_no_lines_with_repeated_or_future_load_dates(spark, tmp_path):
    append_to_tables(tmp_path, customer_month=[make_snapshot_row("a", "202201")])
    for num_lines, load_date in enumerate(
        ["2022-01-20", "2022-01-20", "2099-01-01", "2022-01-21"], 1
    ):
        append_to_tables(
            tmp_path,
            purchase_line=[
                line("a", f"2022-01-{20 - num_lines}", 1, load_date=load_date)
            ],
        )
        history_df = loads.first_purchase_upsert(
            spark, tmp_path, folder=str(tmp_path / "history")
        )
        assert rows(history_df, "first_date", "lines") == [
            (date(2022, 1, 20 - num_lines), num_lines)
        ]


def test_multi_year_backlog_reads_each_snapshot_row_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_read(_):
        read_count.add(1)
        return True

    late_lines = [
        line("a", "2020-12-30", load_date=f"{year}-12-31")
        for year in (2020, 2021, 2022)
    ]
    append_to_tables(tmp_path, purchase_line=late_lines)
    snapshots_df = make_df(
        spark,
        "customer_month",
        make_snapshot_row("a", "202012"),
        make_snapshot_row("a", "201901"),
    )
    source = {
        "purchase_line": f"{tmp_path}/purchase_line.parquet",
        "customer_month": snapshots_df.filter(count_read("ym")),
    }
    assert rows(loads.first_purchase_upsert(spark, source), "lines") == [(3,)]
    assert read_count.value == 1


def test_upsert_merges_years_in_order_across_crash_with_dirty_and_deferred_lines(
    spark, tmp_path, monkeypatch
):
    def append_and_upsert(**new_rows):
        append_to_tables(tmp_path, **new_rows)
        history_df = loads.first_purchase_upsert(
            spark, tmp_path, folder=str(tmp_path / "history")
        )
        return sorted_rows(history_df, "cust_id", "cohort", "lines", "spend")

    original_commit = PartitionedTable.commit
    committed_batches = []

    def commit_and_crash_after_2020(table, staged, batch, clearing):
        original_commit(table, staged, batch, clearing)
        committed_batches.append(batch)
        if batch == "1-2020":
            raise RuntimeError("stopped between two years")

    monkeypatch.setattr(PartitionedTable, "commit", commit_and_crash_after_2020)
    snapshot_keys = [
        ("a", "202012"),
        ("a", "202101"),
        ("b", "202101"),
        ("", "no month"),
    ]
    assert (
        append_and_upsert(
            purchase_line=[],
            customer_month=[make_snapshot_row(*key) for key in snapshot_keys],
        )
        == []
    )

    accepted = [
        line("a", "2021-01-05", 1),
        line("a", "2021-01-05", 1),
        line("a", "2020-12-05", 10),
    ]
    accepted.append(line("b", "2021-01-05", None, load_date=None))
    accepted.append(line("", "2021-01-05", ym="no month"))
    dropped = [line(cust_id, "2021-01-05") for cust_id in (None, "unlisted")]
    dropped += [
        line("a", "2021-01-05", store_cd=None),
        line("a", "2021-01-05", ym=None),
    ]
    deferred = [line("a", "2020-11-05", 100, load_date="2021-01-05")] * 2
    with pytest.raises(StreamingQueryException, match="stopped between two years"):
        append_and_upsert(purchase_line=accepted + dropped + deferred)
    assert append_and_upsert(customer_month=[make_snapshot_row("a", "202011")]) == [
        ("", "202101", 1, 100),
        ("a", "202011", 5, 212),
        ("b", "202101", 1, None),
    ]
    assert [name for name in committed_batches if name.startswith("1-")] == [
        "1-None",
        "1-2020",
        "1-2021",
    ]


def test_late_snapshot_rows_merge_tier_intervals_even_after_future_month(
    spark, tmp_path
):
    batches = [[("a", "202111"), ("b", "202112")], [("b", "209901"), ("a", "202201")]]
    for batch in [*batches, [("a", "202112"), ("a", "202111")]]:
        append_to_tables(
            tmp_path, customer_month=[make_snapshot_row(*key) for key in batch]
        )
        history_df = loads.tier_history_merge(
            spark, tmp_path, folder=str(tmp_path / "history")
        )
    assert sorted_rows(history_df.drop("tier")) == [
        ("a", "202111", "202201", 3, False),
        ("b", "202112", "202112", 1, False),
        ("b", "209901", "209901", 1, True),
    ]
