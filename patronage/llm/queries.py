"""Queries that run each operator on a full corpus table and return a compact report.

A corpus is a directory of Parquet tables: ``documents (doc_id, text, lang, ...)``,
``benchmark (item_id, text)``, ``pages (page_id, url, html)``, ``embeddings (vec_id, embedding)``
and ``conversations (conv_id, turn, role, text)``. Long outputs are reported as SHA-256 digests, so
runs are easy to compare.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import (
    chunked_bpe,
    decontamination,
    language_id,
    license_scan,
    lsh_forest,
    nn_descent,
    reply_trees,
    subword_lm,
    url_filter,
    warc,
)
from patronage.sources.scratch import create_scratch_dir

BYTE_BPE_FILE = "byte_bpe_50k.json"
SUBWORD_VOCABULARY_FILE = "piece_bpe_32k.model"

# Default URL rules, mapping a host and path prefix to the verdict for matching URLs.
URL_RULES = {
    "com/": url_filter.ALLOW,
    "example.com/en/": url_filter.BLOCK,
    "www.example.com/en/": url_filter.ALLOW,
    "net/es/": url_filter.BLOCK,
    "net/fr/": url_filter.BLOCK,
}


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``corpus_dir``."""
    return spark.read.parquet(f"{os.fspath(corpus_dir).rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def document_likelihoods(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability over all subword segmentations, holding out 20%."""
    vocabulary_path = get_tokenizer_path(SUBWORD_VOCABULARY_FILE, tokenizer_dir)
    model = subword_lm.SubwordModel.from_sentencepiece(vocabulary_path)
    return subword_lm.score_documents(
        read_corpus_table(spark, corpus_dir, "documents"), model, _in_fold(1, 5)
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents to measure accuracy."""
    docs = read_corpus_table(spark, corpus_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = language_id.fit_language_model(docs.filter(~F.col("held_out")))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words in each document that match benchmark passages, and the items matched."""
    docs, benchmark = (
        read_corpus_table(spark, corpus_dir, name)
        for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    config = lsh_forest.LSHForestConfig(shingle_words=3, threshold=0.85)
    return lsh_forest.find_near_duplicates(
        read_corpus_table(spark, corpus_dir, "documents"), config
    )


def archived_pages(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives in a new ``output_dir``, then read them back as an index.

    Duplicate payloads are stored only once.
    """
    output_dir = output_dir or create_scratch_dir(spark, "archives")
    warc.write_archives(
        warc.build_page_records(read_corpus_table(spark, corpus_dir, "pages")),
        output_dir,
    )
    return warc.build_page_index(warc.read_archives(spark, output_dir))


def document_tokens(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    tokenizer_path = get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return chunked_bpe.encode_documents(docs, tokenizer_path, read_back=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's edge count and connected component at cosine similarity >= 0.95."""
    return nn_descent.find_near_duplicate_vectors(
        read_corpus_table(spark, corpus_dir, "embeddings")
    )


def url_verdicts(
    spark: SparkSession, corpus_dir: str, rules: Mapping[str, str] = URL_RULES
) -> DataFrame:
    """Allow or block each page. URLs that match a rule train the classifier used for the rest."""
    pages = read_corpus_table(spark, corpus_dir, "pages").select("page_id", "url")
    model = url_filter.fit_url_model(url_filter.apply_rules(pages, rules))
    classified = url_filter.classify_urls(pages, rules, model)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def transcript_report(turns: DataFrame) -> DataFrame:
    """Format conversations, then summarize the turns and loss-masked text parsed back from them."""
    paths = reply_trees.select_best_paths(reply_trees.to_reply_trees(turns))
    parsed = reply_trees.format_paths(paths).select(
        F.col("tree_id").alias("conv_id"),
        reply_trees.parse_turns(F.col("formatted")).alias("turns"),
        reply_trees.extract_masked_text(F.col("formatted"), F.col("loss_mask")).alias(
            "trained"
        ),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the licenses quoted or named in each document, with their match positions."""
    scanned = license_scan.scan_licenses(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    match_count = F.size("license_matches").cast("long").alias("n_matches")
    return scanned.select("doc_id", match_count, "licenses", "license_matches")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``num_folds``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
