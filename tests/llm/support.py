"""Synthetic texts and shared helpers for the corpus tests."""

import random
import re
import string

import duckdb

EDGE_CASE_TEXTS = [None, "", " \t\n", "7", "!!!"]
EDGE_CASE_TEXTS += ["É\u00a0É İ ß", "한국어 😀 e\u0301", "\0a\0", "A\x0bb\x0cC\rd"]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def documents(spark, texts):
    """Create a ``doc_id, text`` DataFrame with IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def collect_by_id(df, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def find_connected_components(ids, edges) -> dict:
    """Map each ID to its component by propagating the minimum label until convergence."""
    labels = {i: i for i in ids}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def query_by_id(sql: str, data_dir: str) -> dict:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.sql(sql)
        return {row[0]: dict(zip(result.columns, row)) for row in result.fetchall()}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
