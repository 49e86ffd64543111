"""Test each pipeline stage on a corpus with synthetic duplicates and benchmark contamination."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from patronage.llm.queries import BYTE_BPE_FILE, get_tokenizer_path
from tests.llm.support import collect_by_id


@pytest.fixture
def corpus(small, tmp_path):
    """Copy the sample benchmark and return a document writer that adds colliding column names."""
    pq.write_table(
        pq.read_table(f"{small}/benchmark.parquet"), tmp_path / "benchmark.parquet"
    )

    def write_documents(rows):
        table = pa.Table.from_pylist(rows, pq.read_schema(f"{small}/documents.parquet"))
        for name in ("score", "kept", "hits", "found"):
            table = table.append_column(
                name, pa.array(["mine"] * len(rows), pa.string())
            )
        pq.write_table(table, tmp_path / "documents.parquet")
        return str(tmp_path)

    return write_documents


def test_drops_injected_bad_documents_and_keeps_clean_ones(
    spark, small, corpus, losing_executors
):
    rows = pq.read_table(f"{small}/documents.parquet").to_pylist()
    benchmark_text = pq.read_table(f"{small}/benchmark.parquet")["text"][0].as_py()
    words = " ".join(row["text"] for row in rows if row["lang"] == "en").split()[::-1]
    clean_text = " ".join(words[:300])
    long_text = " ".join(words[1000:4000])
    injected_docs = {
        1000: clean_text,
        1001: clean_text,
        1002: f"{clean_text} and a few more words",
        1003: f"{' '.join(words[500:600])} {benchmark_text}",
        1004: f"{long_text} {benchmark_text}",
        1005: None,
        1006: "",
        1007: "12 34",
        None: " ".join(words[5000:5100]),
    }
    rows += [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*injected_docs.items(), (1000, clean_text)]
    ]
    actual = collect_by_id(corpus_pipeline.run(spark, corpus(rows)))

    assert actual.keys() & injected_docs.keys() == {1000, 1004, None} and len(
        actual
    ) > 0.8 * len(rows)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    assert actual[1000]["token_ids"] == tokenizer.encode(clean_text).ids
    assert tokenizer.decode(actual[1004]["token_ids"]) == f"{long_text} ."
    assert all(
        row["round_trip"] and row["score"] == row["hits"] == "mine"
        for row in actual.values()
    )


def test_stages_preserve_schema_for_empty_corpus(spark, corpus):
    corpus_dir = corpus([])
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *filtered_dfs, encoded_df = (
        stage(spark, docs_df, corpus_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs_df.dtypes and df.isEmpty() for df in filtered_dfs)
    assert encoded_df.isEmpty()
