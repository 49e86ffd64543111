"""Turn raw documents into training tokens: language ID, near-deduplication, decontamination, BPE.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
corpus tables. All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.llm import chunked_bpe, decontamination, language_id, lsh_forest
from patronage.llm.queries import BYTE_BPE_FILE, read_corpus_table, get_tokenizer_path
from patronage.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the labelled languages.

    The classifier is trained on rows with a ``lang`` label and applied to all rows. If no row is
    labelled, there are no known languages and the result is empty.
    """
    return language_id.filter_identified_languages(
        docs, language_id.fit_language_model(docs)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping a single row with the smallest id in each cluster.

    Documents are linked at 80% similarity of their five-word shingles. Texts without words and rows
    without an id are not clustered and are always kept.
    """
    return lsh_forest.drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that reach 5% benchmark contamination; strip the passages from the rest.

    Uncontaminated documents, including null and empty ones, are unchanged.
    """
    return decontamination.decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. A null text produces no tokens.

    ``round_trip`` indicates whether the ids decode back to the original text.
    """
    encoded = chunked_bpe.encode_documents(
        docs, get_tokenizer_path(BYTE_BPE_FILE), read_back=True
    )
    return encoded.withColumn("round_trip", chunked_bpe.round_trip_matches()).drop(
        "text", "decoded_text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
