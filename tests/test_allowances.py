from datetime import date

import pytest

from patronage.operators.allowances import ANNUAL_COUPON
from patronage.plans import allowances, live
from tests.support import (
    collect_multiset,
    append_to_tables,
    rows,
    sorted_rows,
    warehouse,
)

USE = ("used_amt", "used_pct", "home_used_amt", "home_used_pct")
CODE_BOOK = [
    {"kind": "store", "code": "0002", "code_name": "Harbour"},
    {"kind": "grade_middle", "code": "1221"},
    {"kind": "grade_detail", "code": "122102", "middle_cd": "1221", "store_cd": "0002"},
]


def limit(base=1000, extra=0, **overrides):
    defaults = {"cust_id": "a", "coupon_no": ANNUAL_COUPON, "home_store_cd": "0001"}
    return {
        **defaults,
        "start_date": "2023-01-01",
        "base_amt": base,
        "extra_amt": extra,
        **overrides,
    }


def move(amount, store="0001", kind="use", day="2023-03-10", **overrides):
    defaults = {"cust_id": "a", "coupon_no": ANNUAL_COUPON, "reason_cd": "00"}
    row = {
        **defaults,
        "kind": kind,
        "txn_date": day,
        "store_cd": store,
        "limit_amt": amount,
    }
    return row | overrides


def make_allowance_warehouse(spark, limits, txns):
    return warehouse(
        spark,
        allowance=limits,
        allowance_log=txns,
        code_book=CODE_BOOK,
        customer_year_grade=[("a", "2023", "122102")],
    )


def test_annual_report_counts_duplicates_and_store_report_drops_them(spark):
    source = make_allowance_warehouse(
        spark, [limit()], [move(100), move(100), move(30, kind="cancel")]
    )
    annual_report = allowances.allowance_annual_report(spark, source)
    assert rows(
        annual_report,
        "store_name",
        "middle_name",
        "used_amt",
        "remaining_amt",
        "used_pct",
    ) == [("Harbour", "Customer", 170, 830, 17.0)]
    store_report = allowances.allowance_home_store_report(spark, source)
    assert rows(store_report, *USE) == [(70, 7.0, 70, 7.0)]
    assert collect_multiset(spark.table("allowance_annual_report")) == collect_multiset(
        annual_report
    )
    assert collect_multiset(
        spark.table("allowance_home_store_report")
    ) == collect_multiset(store_report)


def test_null_extra_amount_gives_null_annual_total_and_zero_store_total(spark):
    source = make_allowance_warehouse(spark, [limit(extra=None)], [move(100)])
    annual_report = allowances.allowance_annual_report(spark, source)
    assert rows(annual_report, "total_amt", "remaining_amt", "used_pct") == [
        (None, None, 0.0)
    ]
    store_report = allowances.allowance_home_store_report(spark, source)
    assert rows(store_report, "total_amt", "base_amt", "used_pct") == [(0, 1000, 0.0)]


@pytest.mark.parametrize(("day", "customers"), [(1, 0), (2, 1)])
def test_entitlement_on_january_first_requires_prior_year_grade(spark, day, customers):
    source = make_allowance_warehouse(spark, [limit()], [])
    as_of = date(2023, 1, day)
    assert (
        allowances.allowance_entitlement(spark, source, as_of=as_of).count()
        == customers
    )


@pytest.mark.parametrize(
    ("limits", "moves", "expected"),
    [
        pytest.param([limit()], [], [(0, 0.0, 0, 0.0)], id="no use"),
        pytest.param([limit()], [move(200, None)], [(200, 20.0, 0, 0.0)], id="away"),
        pytest.param(
            [limit()],
            [move(100, "1"), move(200, "2")],
            [(300, 30.0, 100, 10.0)],
            id="home and away",
        ),
        pytest.param(
            [limit()] * 2, [move(100)], [(200, 20.0, 200, 20.0)], id="equal limits"
        ),
        pytest.param(
            [limit(), limit(500)], [move(100, "2")], [], id="two limits, away"
        ),
        pytest.param(
            [limit(), limit(500)],
            [move(100)],
            [(200, 20.0, 100, 10.0), (200, 40.0, 100, 20.0)],
            id="two limits, home",
        ),
        pytest.param(
            [limit(base) for base in range(5)], [move(100)], [], id="five limits"
        ),
        pytest.param(
            [limit(cust_id=None)], [move(100, cust_id=None)], [], id="null customer"
        ),
    ],
)
def test_store_report_returns_expected_groups(spark, limits, moves, expected):
    report = allowances.allowance_home_store_report(
        spark, make_allowance_warehouse(spark, limits, moves)
    )
    assert sorted_rows(report, *USE) == expected


@pytest.mark.parametrize(
    ("homes", "expected"),
    [
        ("0002", ["0002"]),
        (["0000", "0001", "0003"], ["0001", "0003"]),
        (None, ["0001", "0002", "0003"]),
    ],
)
def test_store_report_filters_by_home_store_and_excludes_head_office(
    spark, homes, expected
):
    limits = [limit(cust_id=f"c{n}", home_store_cd=f"000{n}") for n in range(4)]
    source = make_allowance_warehouse(spark, limits, [])
    report = allowances.allowance_home_store_report(spark, source, home_stores=homes)
    assert sorted_rows(report, "home_store_cd") == [(store,) for store in expected]


def test_transactions_are_deduplicated_before_padding_codes(spark):
    txns = [move(5, store, receipt_no="98765") for store in ("1", "1", "0001")]
    source = make_allowance_warehouse(spark, [limit(), limit(cust_id="idle")], txns)
    statement = allowances.allowance_transactions(spark, source)
    assert sorted_rows(statement, "cust_id", "store_cd", "receipt_no", "gross_amt") == [
        ("a", "0001", "9876", 0),
        ("a", "0001", "9876", 0),
        ("idle", None, None, None),
    ]


def test_running_balance_flags_only_first_exhaustion(spark):
    txns = [
        move(400, day="2023-01-05"),
        move(600, day="2023-01-06"),
        move(300, day="2023-01-07", kind="cancel"),
        move(500, day="2023-01-08"),
    ]
    balance = allowances.allowance_running_balance(
        spark, make_allowance_warehouse(spark, [limit()], txns)
    )
    assert rows(balance.orderBy("txn_date"), "remaining_amt", "ran_out") == [
        (600, False),
        (0, True),
        (300, False),
        (-200, False),
    ]


def test_store_flows_attribute_transactions_to_each_customer_home_store(spark):
    limits = [
        limit(),
        limit(),
        limit(home_store_cd="0002"),
        limit(home_store_cd="0000"),
    ]
    limits.append(limit(cust_id="b", home_store_cd="0002"))
    txns = [
        move(30, "1"),
        move(30, "1"),
        move(10, None),
        move(40, kind="cancel", cust_id="b"),
    ]
    assert sorted_rows(
        allowances.allowance_store_flows(
            spark, make_allowance_warehouse(spark, limits, txns)
        )
    ) == [
        ("0001", None, 1, 1, 10, 0.25),
        ("0001", "0001", 1, 1, 30, 0.75),
        ("0002", None, 1, 1, 10, None),
        ("0002", "0001", 2, 2, -10, None),
    ]


def test_reconciliation_reports_only_mismatches_and_identifies_missing_side(spark):
    booked_amounts = {
        "agrees": (50, 20),
        "differs": (9, None),
        "unlogged": (4, 0),
        "unused": (None, None),
    }
    limits = [
        limit(cust_id=cust_id, used_amt=used, cancelled_amt=cancelled)
        for cust_id, (used, cancelled) in booked_amounts.items()
    ]
    txns = [
        move(15, cust_id=cust_id, reason_cd="07")
        for cust_id in ("agrees", "agrees", "differs")
    ]
    txns.append(move(6, kind="cancel", day="2022-05-01", cust_id="agrees"))
    assert sorted_rows(
        allowances.allowance_reconciliation(
            spark, make_allowance_warehouse(spark, limits, txns)
        )
    ) == [
        ("agrees", 2022, None, -6, 6, "no_limit"),
        ("differs", 2023, 9, 15, -6, "differs"),
        ("unlogged", 2023, 4, None, 4, "no_log"),
    ]


def test_streaming_balance_deduplicates_and_applies_top_up_without_new_transactions(
    spark, tmp_path
):
    def ingest_and_collect(**new_rows):
        append_to_tables(tmp_path, **new_rows)
        balance_df = live.stream_allowance_balance(
            spark, tmp_path, folder=str(tmp_path / "live")
        )
        return sorted_rows(balance_df.drop("cust_id", "last_date"))

    txns = [move(100), move(100), move(30, kind="cancel"), move(None, day="2022-01-01")]
    missing_limit_row = (2022, 1, 0, None, None)
    initial_balances = ingest_and_collect(allowance=[limit()], allowance_log=txns)
    assert initial_balances == [missing_limit_row, (2023, 2, 70, 1000, 930)]
    assert ingest_and_collect(allowance=[limit(None, 500)]) == [
        missing_limit_row,
        (2023, 2, 70, 1500, 1430),
    ]


def test_streaming_balance_skips_null_keys_and_deduplicates_on_all_columns(
    spark, tmp_path
):
    def run_and_collect():
        folder = str(tmp_path / "live")
        balance_df = live.stream_allowance_balance(
            spark, tmp_path, folder=folder, files_per_batch=1
        )
        return sorted_rows(balance_df, "cust_id", "moves", "used_amt", "remaining_amt")

    append_to_tables(
        tmp_path, allowance=[limit(), limit(), limit(cust_id=None)], allowance_log=[]
    )
    assert run_and_collect() == []
    valid_txns = [
        move(1),
        move(1, net_amt=0),
        move(1, store=None),
        move(None, cust_id=""),
    ]
    invalid_txns = [
        move(9, cust_id=None),
        move(9, day=None),
        move(9, kind="?"),
        move(9, reason_cd=None),
    ]
    for batch in (valid_txns * 2, invalid_txns, [*valid_txns, move(1, kind="cancel")]):
        append_to_tables(tmp_path, allowance_log=batch)
    assert run_and_collect() == [("", 1, 0, None), ("a", 4, 2, 1998)]


def test_streaming_balance_writes_one_file_per_small_partition(spark, tmp_path):
    txns = [move(1, cust_id=str(n)) for n in range(100)]
    append_to_tables(tmp_path, allowance=[limit()], allowance_log=txns)
    balance_df = live.stream_allowance_balance(spark, tmp_path, buckets=2)
    assert (balance_df.count(), len(balance_df.inputFiles())) == (100, 2)


def test_streaming_balance_caches_only_aggregation_columns(
    spark, tmp_path, monkeypatch
):
    cached_columns = []
    monkeypatch.setattr(
        type(spark.range(0)), "persist", lambda df: cached_columns.append(df.columns)
    )
    append_to_tables(
        tmp_path, allowance=[limit()], allowance_log=[move(1), move(1, receipt_no="2")]
    )
    assert rows(live.stream_allowance_balance(spark, tmp_path), "used_amt") == [(2,)]
    assert cached_columns == [["cust_id", "txn_date", "limit_amt"]]
