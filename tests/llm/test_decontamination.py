"""Test suffix automaton matching against a brute-force sliding window search."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.llm import queries, queries_sql
from patronage.llm.decontamination import (
    BenchmarkIndex,
    ContaminationConfig,
    SuffixAutomaton,
    decontaminate,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    plain_words,
    get_executed_plan,
    generate_text,
    query_by_id,
)

ITEMS_SCHEMA = "item_id long, text string"
PHRASES = st.lists(
    st.lists(st.sampled_from("aabcd"), max_size=12).map(" ".join),
    min_size=1,
    max_size=5,
)
QUESTION = " ".join(f"q{i}" for i in range(20))


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=10), max_size=4), st.text("abcd", max_size=25))
def test_automaton_tracks_longest_match(items, text):
    lengths = [length for _, length in SuffixAutomaton(items).walk(text)]
    for end, length in enumerate(lengths, 1):
        match_lengths = (
            n
            for n in range(end + 1)
            if any(text[end - n : end] in item for item in items)
        )
        assert length == max(match_lengths, default=0)


@settings(deadline=None, max_examples=300)
@given(PHRASES, PHRASES, st.integers(1, 5))
def test_hits_match_brute_force(items, texts, window):
    index = BenchmarkIndex([(str(i), item) for i, item in enumerate(items)], window)
    counts, hits, _ = index.scan(pa.array(texts), pa.nulls(len(texts)))
    for words, count, (spans, item_ids, _) in zip(
        map(plain_words, texts), counts, hits
    ):
        expected_positions = set()
        expected_item_ids = set()
        for item_id, item in enumerate(map(plain_words, items)):
            size = min(window, len(item))
            windows = [item[i : i + size] for i in range(len(item) - size + 1) if size]
            for start in (
                i for i in range(len(words)) if words[i : i + size] in windows
            ):
                expected_positions.update(range(start, start + size))
                expected_item_ids.add(str(item_id))
        assert [span_start + i for span_start, n in spans for i in range(n)] == sorted(
            expected_positions
        )
        assert (count, item_ids) == (len(words), sorted(expected_item_ids))


@pytest.mark.parametrize("shard_bytes", [2**20, 90])
def test_edge_case_results_are_independent_of_shard_count(spark, shard_bytes):
    items = [
        (10, QUESTION),
        (10, QUESTION),
        (9, "Élan, VITAL"),
        (None, "lone"),
        (3, None),
        (4, "?"),
    ]
    texts = [
        f"é ({QUESTION.upper()}) Élan vital!",
        "élan vital",
        "a lone word",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts).withColumns(
        {c: F.lit("x") for c in ("hits", "digest", "n_hit")}
    )
    config = ContaminationConfig(shard_bytes=shard_bytes)
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    rows = find_contamination(docs_df.union(docs_df), benchmark_df, config).collect()
    rows.sort(key=lambda row: row.doc_id)
    assert rows[::2] == rows[1::2]
    first, second, third, *edge_case_rows = rows[::2]
    assert (first.n_words, first.n_hit, first.longest_match) == (23, 22, 20)
    assert (first.item_ids, first.clean_text, first.contaminated) == (
        ["10", "9"],
        "é (!",
        True,
    )
    assert first.hits == first.digest == "x"
    assert (second.n_hit, third.item_ids, third.clean_text) == (0, [""], "a  word")
    assert [(r.n_words, r.clean_text, r.contaminated) for r in edge_case_rows] == [
        (len(plain_words(text)), text, False) for text in EDGE_CASE_TEXTS
    ]


def test_drops_document_at_five_percent_overlap_and_removes_span_below(spark):
    long_text = generate_text(2, 300_000)
    texts = [
        f"{generate_text(1, 380)} {QUESTION}",
        f"{generate_text(1, 381)} {QUESTION}",
        f"{long_text} {QUESTION}.",
        None,
    ]
    docs_df = documents(spark, texts).withColumn("n_chars", F.lit(-1).cast("long"))
    clean_df = decontaminate(
        docs_df, spark.createDataFrame([(1, QUESTION)], ITEMS_SCHEMA)
    )
    assert clean_df.dtypes == docs_df.dtypes and "Exchange" not in get_executed_plan(
        clean_df
    )
    clean_text = generate_text(1, 381) + " "
    expected = [
        (1, clean_text, len(clean_text)),
        (2, f"{long_text} .", len(long_text) + 2),
        (3, None, -1),
    ]
    assert sorted(map(tuple, clean_df.collect())) == expected


def test_empty_inputs(spark):
    empty_benchmark_df = spark.createDataFrame([], ITEMS_SCHEMA)
    assert (
        find_contamination(documents(spark, ["a b"]), empty_benchmark_df).first().n_hit
        == 0
    )
    assert decontaminate(documents(spark, []), empty_benchmark_df).collect() == []


def test_report_matches_reference_sql(spark, medium):
    actual = collect_by_id(queries.benchmark_contamination(spark, medium))
    assert actual == query_by_id(queries_sql.BENCHMARK_CONTAMINATION, medium)
    assert any(row["contaminated"] for row in actual.values())
