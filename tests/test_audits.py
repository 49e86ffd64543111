from patronage.operators import audits
from tests.support import make_df, line, rows, make_snapshot_row, warehouse


def test_column_profile_handles_special_characters_in_column_names(spark):
    df = make_df(spark, "a string, b int", ("", None), (None, None), ("~", 1)).toDF(
        "a.b", "c`d"
    )
    profile = audits.column_profile(df)
    assert rows(profile) == [("a.b", 1, "string", 2, 3), ("c`d", 2, "int", 1, 3)]


def test_unmatched_count_includes_null_keys_and_ignores_duplicate_lookup_keys(spark):
    facts = make_df(spark, "key string", ("a",), ("a",), ("b",), (None,))
    lookup = make_df(spark, "key string", ("a",), ("a",), ("c",), (None,))
    unmatched_counts = audits.count_unmatched_facts(
        {"facts": facts, "itself": lookup}, lookup, ["key"]
    )
    assert rows(unmatched_counts) == [("facts", 4, 2), ("itself", 4, 1)]


def test_shared_receipts_require_distinct_customers_and_non_null_keys(spark):
    day = "2022-01-05"
    receipts = {"1": ["a", "a", "A", "", None], "2": ["a", "a", None], None: ["a", "b"]}
    purchases = [
        line(cust_id, day, receipt_no=receipt_no)
        for receipt_no, cust_ids in receipts.items()
        for cust_id in cust_ids
    ]
    discounts = make_df(
        spark, "discount_line", *[(day, "0001", "1", "1", 1, 30, None)] * 2
    )
    shared_receipts = audits.find_shared_receipts(
        make_df(spark, "purchase_line", *purchases), discounts
    )
    assert rows(shared_receipts.drop("sale_date", "store_cd", "pos_no")) == [
        ("1", 3, 5, 60, 120)
    ]


def test_drift_compares_labels_rather_than_codes(spark):
    snapshot = make_snapshot_row("a", "202201", "111101", sex_cd="#", age_cd="41")
    purchases = [
        line("a", "2022-01-05", grade_cd="111902", sex_cd="~", age_cd="049"),
        line("a", "2022-01-05", grade_cd=None, sex_cd=None, age_cd="41"),
    ]
    tables = warehouse(spark, purchase_line=purchases, customer_month=[snapshot])
    assert rows(audits.measure_snapshot_drift(*tables.values())) == [
        ("202201", 2, 1, 1, 0)
    ]


def test_month_is_complete_when_loaded_lines_reach_threshold(spark):
    day = "2022-01-30"
    purchases = [line("a", day)] * 2 + [line("a", day, load_date="2022-01-31")]
    purchases.append(line("a", day, 7, ym="202202", load_date="2022-02-09"))
    report = audits.summarize_late_bookings(
        make_df(spark, "purchase_line", *purchases), complete_percent=75
    )
    assert rows(report) == [("202201", 4, 1, 7, 1, 10)]
