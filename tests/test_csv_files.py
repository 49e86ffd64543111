"""The strings in this module are synthetic test data for CSV edge cases."""

import csv

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.sources.csv_files import export_csv, read_csv, write_csv
from tests.support import collect_multiset, make_df, rows
from tests.support import settings as session_settings

TEXTS_SCHEMA = "first string, number bigint, last string"
EDGE_CASE_STRINGS = [
    *[
        None,
        "",
        " ",
        " padded ",
        "007",
        "null",
        "\\N",
        "#hash",
        ",",
        '"',
        '""',
        '"a"',
        'a"b',
    ],
    *["\\", '\\"', "ends\\", "\t", "\n", "\r", "a\r\nb", "\n\n", "\x00", "\ufeffmark"],
    *['"\x00', "한글 😀 e\u0301", "x" * 50_000],
]


def test_round_trip_preserves_edge_case_strings(spark, tmp_path):
    df = make_df(
        spark,
        TEXTS_SCHEMA,
        *[(text, 1, text) for text in EDGE_CASE_STRINGS],
        (None, None, None),
    )
    assert collect_multiset(export_csv(df, str(tmp_path))) == collect_multiset(df)


def test_file_without_multiline_values_is_read_in_multiple_partitions(spark, tmp_path):
    single_line_texts = [
        text for text in EDGE_CASE_STRINGS if not {"\r", "\n"}.intersection(text or "")
    ]
    df = make_df(
        spark,
        TEXTS_SCHEMA,
        *[(text, 1, text) for text in single_line_texts] * 5,
        (None, None, None),
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        exported = export_csv(df, str(tmp_path), single_file=True)
        assert len(collect_multiset(exported, F.spark_partition_id())) > 3
        assert collect_multiset(exported) == collect_multiset(df)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.text('ab,"\\\r\n\t #\x00é') | st.text(), min_size=40, max_size=80
    )
)
def test_round_trip_preserves_arbitrary_strings(spark, tmp_path_factory, texts):
    df = make_df(spark, TEXTS_SCHEMA, *[(text, None, text) for text in texts])
    assert collect_multiset(
        export_csv(df, str(tmp_path_factory.mktemp("csv")))
    ) == collect_multiset(df)


def test_round_trip_preserves_dates_and_microsecond_timestamps(spark, tmp_path):
    records = [
        ("2021-06-01", "2021-06-01 23:59:59.999999"),
        ("0001-01-01", "2021-06-01 00:00"),
    ]
    df = make_df(spark, "day date, moment timestamp_ntz", *records)
    assert collect_multiset(export_csv(df, str(tmp_path))) == collect_multiset(df)


def test_export_is_readable_by_standard_csv_parser(spark, tmp_path):
    texts = ['say "hi", twice', "two\nlines", "C:\\", " 한글 "]
    write_csv(
        make_df(spark, TEXTS_SCHEMA, *[(text, 1, "z") for text in texts]),
        str(tmp_path),
        True,
    )
    [part_file] = tmp_path.glob("*.csv")
    with part_file.open(encoding="utf-8", newline="") as csv_file:
        assert sorted(row["first"] for row in csv.DictReader(csv_file)) == sorted(texts)


def test_external_csv_is_read_as_strings_unless_schema_is_given(spark, tmp_path):
    (tmp_path / "extract.csv").write_bytes(b'cust_id,m\r\n007,5\r\n"",\r\n')
    assert rows(read_csv(spark, str(tmp_path))) == [("007", "5"), ("", None)]
    assert rows(read_csv(spark, str(tmp_path), "cust_id string, m int")) == [
        ("007", 5),
        ("", None),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [("m,cust_id\n5,7\n", "header"), ("cust_id,m\n7,x\n", "MALFORMED")],
)
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, content, complaint):
    (tmp_path / "extract.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), "cust_id string, m int").collect()


def test_new_export_replaces_and_archives_previous_export(spark, tmp_path):
    write_csv(make_df(spark, TEXTS_SCHEMA, ("old", 1, "old")), str(tmp_path))
    assert rows(export_csv(make_df(spark, TEXTS_SCHEMA), str(tmp_path))) == []
    assert any(
        "old" in part_file.read_text()
        for part_file in tmp_path.glob("_replaced/*/*.csv")
    )


def test_failed_export_preserves_previous_export(spark, tmp_path):
    previous_df = export_csv(
        make_df(spark, TEXTS_SCHEMA, ("old", 1, "old")), str(tmp_path)
    )
    failing_df = previous_df.withColumn(
        "last", F.raise_error("executor lost").cast("string")
    )
    with pytest.raises(Exception, match="executor lost"):
        write_csv(failing_df, str(tmp_path))
    assert rows(read_csv(spark, str(tmp_path), TEXTS_SCHEMA)) == [("old", 1, "old")]


def test_write_csv_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "budget.xlsx").write_text("keep")
    with pytest.raises(FileExistsError, match="budget.xlsx"):
        write_csv(make_df(spark, TEXTS_SCHEMA), str(tmp_path))
    assert [entry.name for entry in tmp_path.iterdir()] == ["budget.xlsx"]
