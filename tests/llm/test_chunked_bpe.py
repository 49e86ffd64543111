"""Test cached chunk encoding against full-text encoding with the tokenizers library."""

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patronage.llm import queries
from patronage.llm.arrays import to_binary_array, compute_fingerprints, flatten_bytes
from patronage.llm.chunked_bpe import (
    ByteBPE,
    ChunkEncoder,
    find_chunk_boundaries,
    decode_documents,
    encode_documents,
)
from patronage.sources.scratch import get_checkpoint_root
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "\0",
    "\x7f",
]
FRAGMENTS += [
    "the",
    "ing",
    "'s",
    "'",
    "ll",
    "é",
    "😀",
    "漢字",
    "123",
    "...",
    "<",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), min_size=30, max_size=150).map("".join),
    max_size=4,
)


@pytest.fixture(scope="module")
def path():
    return queries.get_tokenizer_path(queries.BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def bpe(path):
    return ByteBPE(Path(path).read_text())


def split_into_chunks(texts, chunk_bytes):
    data, offsets = flatten_bytes(pa.array(texts))
    return to_binary_array(data, find_chunk_boundaries(data, offsets, chunk_bytes))


def stored(chunks, tokens):
    return pa.table(
        {"fingerprint": compute_fingerprints(chunks).view(np.int64), "tokens": tokens}
    )


@settings(deadline=None, max_examples=250)
@given(texts=TEXTS, every=st.integers(1, 3))
def test_boundary_repair_matches_reference_tokenizer(bpe, library, texts, every):
    texts = ["", *texts, "x "]
    chunks = split_into_chunks(texts, 24).unique()[::every]
    encoder = ChunkEncoder(bpe, stored(chunks, bpe.encode(chunks)), 24)
    ids, _, decoded = encoder.columns(pa.array(texts), read_back=True)
    assert ids.to_pylist() == [library.encode(text).ids for text in texts]
    assert decoded.to_pylist() == [text.encode() for text in texts]


def test_cached_chunks_are_reused_and_require_boundary_repair(bpe, library):
    texts = pa.array([generate_text(1, 3000).replace("w", "understanding")])
    chunks = split_into_chunks(texts, 64).unique()
    encoder = ChunkEncoder(bpe, stored(chunks, bpe.encode(chunks)), 64)
    draft_ids, boundaries = encoder.draft(*flatten_bytes(texts))
    assert len(boundaries) >= len(chunks) - 1 > 100
    expected = library.encode(texts[0].as_py()).ids
    assert draft_ids.tolist() != expected == encoder.columns(texts)[0][0].as_py()


def test_cached_tokens_are_ignored_on_fingerprint_collision(bpe, library):
    colliding_cache = stored(
        split_into_chunks(["hello"], 64), bpe.encode(pa.array(["other"]))
    )
    ids, _ = ChunkEncoder(bpe, colliding_cache, 64).columns(pa.array(["hello"]))
    assert ids.to_pylist() == [library.encode("hello").ids]


def test_chunking_is_stable_when_text_is_shifted():
    original_chunks = set(split_into_chunks([generate_text(1, 2000)], 128).to_pylist())
    shifted_chunks = set(
        split_into_chunks(
            ["other", f"a new start {generate_text(1, 2000)} and end"], 128
        ).to_pylist()
    )
    assert len(original_chunks) > 40 and len(original_chunks - shifted_chunks) <= 3


def test_handles_edge_cases_shared_text_and_column_name_collisions(
    spark, path, library
):
    shared_text = generate_text(2, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{generate_text(i, i)} {shared_text}" for i in range(30)),
        "ab" * 50_000,
        " " * 9000,
    ]
    texts += [generate_text(3, 200_000)] * 2
    docs_df = documents(spark, texts).withColumns(
        {"n_tokens": F.lit("x"), "part": F.lit("x")}
    )
    existing_dirs = set(Path(get_checkpoint_root(spark)).glob("*chunk-tokens*"))
    encoded_df = encode_documents(docs_df, path)
    [cache_dir] = (
        set(Path(get_checkpoint_root(spark)).glob("*chunk-tokens*")) - existing_dirs
    )
    assert spark.read.parquet(str(cache_dir / "rows")).count() > 3000
    assert "Exchange" not in get_executed_plan(encoded_df)
    for doc_id, row in collect_by_id(decode_documents(encoded_df, path)).items():
        ids = library.encode(texts[doc_id] or "").ids
        assert (row["token_ids"], row["n_tokens"], row["part"]) == (ids, len(ids), "x")
        assert row["decoded_text"] == (texts[doc_id] or "")


def test_decodes_truncated_sequences_and_unknown_ids(spark, path, library):
    sequences = [
        library.encode("é😀").ids[:-1],
        [50256, 999_999, 64],
        [],
        list(range(300)),
    ]
    rows = [*enumerate(sequences), (8, None), (9, [None, -5, 64])]
    actual = collect_by_id(
        decode_documents(
            spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), path
        )
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences] + [
        "",
        "a",
    ]
    assert [actual[doc_id]["decoded_text"] for doc_id, _ in rows] == expected


def test_empty_input_and_unsupported_tokenizer(spark, path):
    assert encode_documents(documents(spark, []), path).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(
            documents(spark, []), queries.get_tokenizer_path("word_bpe_49k.json")
        )


def test_report_matches_reference_tokenizer(spark, small, library):
    actual = collect_by_id(queries.document_tokens(spark, small))
    for doc in queries.read_corpus_table(spark, small, "documents").collect():
        ids = library.encode(doc.text).ids
        digests = [
            hashlib.sha256(s.encode()).hexdigest()
            for s in (",".join(map(str, ids)), doc.text)
        ]
        assert list(actual.pop(doc.doc_id).values()) == [doc.doc_id, len(ids), *digests]
    assert not actual
