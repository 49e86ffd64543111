"""Test the lattice against exhaustive segmentation and the counts against a Python reference."""

import math
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronage.llm import queries
from patronage.llm.subword_lm import Lattice, SubwordModel, score_documents
from tests.llm.support import EDGE_CASE_TEXTS, documents, spaced_words

MODEL = SubwordModel(
    {b" a": 5, b"ab": 4, b"a": 3, b"b": 2, b" ab": 1, b"bab": 1, b"a b": 9}
)
WORDS = [b"a", b"ab", b"abab", b"bababa", "é😀".encode(), b"\0"]


def enumerate_segmentations(model, data):
    """Yield every segmentation of the bytes into subword pieces, with its probability."""
    if not data:
        yield [], 1.0
    for piece_id, piece in enumerate(model.pieces):
        if data.startswith(piece):
            for suffix_ids, probability in enumerate_segmentations(
                model, data[len(piece) :]
            ):
                yield [piece_id, *suffix_ids], probability * math.exp(
                    model.log_probs[piece_id]
                )


def test_model_is_normalized_and_excludes_cross_word_pieces():
    assert np.exp(MODEL.log_probs).sum() == pytest.approx(1)
    assert b"a b" not in MODEL.pieces


def test_unigram_vocabulary_scores_are_log_probabilities(tmp_path):
    def serialize_piece(piece, score, piece_type=1):
        piece_bytes = piece.encode()
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(piece_bytes),
            piece_bytes,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    # Build a synthetic SentencePiece file: the unknown token, then each piece with its score.
    piece_probs = {"▁": 0.1, "▁a": 0.2, "▁ab": 0.05, "a": 0.3, "b": 0.2, "ab": 0.15}
    entries = [
        serialize_piece(piece, math.log(probability))
        for piece, probability in piece_probs.items()
    ]
    (path := tmp_path / "unigram.model").write_bytes(
        b"".join([serialize_piece("<unk>", 0, 2), *entries])
    )
    model = SubwordModel.from_sentencepiece(path)
    actual = [
        model.log_probs[model.pieces.index(p.replace("▁", " ").encode())]
        for p in piece_probs
    ]
    assert np.exp(actual) / np.exp(actual).sum() == pytest.approx(
        list(piece_probs.values()), rel=1e-5
    )


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [
        math.log(sum(p for _, p in enumerate_segmentations(MODEL, b" " + word)))
        for word in WORDS
    ]
    assert Lattice(MODEL, pa.array(WORDS)).log_likelihoods() == pytest.approx(expected)


def test_expected_counts_weight_segmentations_by_posterior():
    counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(MODEL.pieces))
    for word, count in zip(WORDS, counts):
        segmentations = list(enumerate_segmentations(MODEL, b" " + word))
        for piece_ids, probability in segmentations:
            np.add.at(
                expected,
                piece_ids,
                count * probability / sum(p for _, p in segmentations),
            )
    assert Lattice(MODEL, pa.array(WORDS)).expected_counts(counts) == pytest.approx(
        expected
    )


def test_long_word_does_not_underflow():
    score = Lattice(MODEL, pa.array([b"z" * 70_000])).log_likelihoods()[0]
    assert score == pytest.approx(70_001 * MODEL.log_probs[MODEL.pieces.index(b"z")])


@pytest.mark.parametrize("common_words", [0, 2, 1000])
def test_scores_match_python_reference_for_any_broadcast_size(spark, common_words):
    texts = ["ab AB a", "only held", "ab bab\nab", "a " * 3000, *EDGE_CASE_TEXTS]
    rows = [*enumerate(texts), (0, "ab AB a"), (0, "b"), (None, "a b")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    docs_df = docs_df.withColumns(
        {name: F.lit("x") for name in ("score", "held_out", "word", "row")}
    )
    actual = score_documents(
        docs_df, MODEL, F.col("doc_id") == 1, 0, common_words
    ).collect()

    eos_token = object()
    train_counts = Counter(
        t
        for doc_id, text in rows
        if doc_id != 1
        for t in [*spaced_words(text), eos_token]
    )
    smoothed_total = train_counts.total() + 0.5 * (len(train_counts) + 1)
    token_probs = {
        w: sum(p for _, p in enumerate_segmentations(MODEL, f" {w}".encode()))
        for _, text in rows
        for w in set(spaced_words(text))
    } | {eos_token: math.exp(MODEL.log_probs[-1])}
    expected = []
    for doc_id, text in rows:
        tokens = [*spaced_words(text), eos_token]
        base_score = sum(
            math.log10((train_counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        score = sum(math.log10(token_probs[token]) for token in tokens)
        n_known = sum(token in train_counts for token in tokens)
        expected.append(
            (
                doc_id,
                doc_id == 1,
                len(tokens),
                n_known,
                train_counts.total(),
                base_score,
                score,
            )
        )

    def count_rounded_rows(results):
        return Counter(
            (*row[:5], round(row[5], 6), round(row[6], 6)) for row in results
        )

    assert count_rounded_rows(actual) == count_rounded_rows(expected)


def test_empty_input_and_empty_training_set(spark):
    assert score_documents(documents(spark, []), MODEL).collect() == []
    [row] = score_documents(documents(spark, ["a b"]), MODEL, F.lit(True)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert -math.inf < row.score < 0


def test_em_adaptation_improves_held_out_likelihood(spark, small):
    adapted = queries.document_likelihoods(spark, small).toPandas().set_index("doc_id")
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 1)
        for doc_id, held_out in adapted.held_out.items()
    )
    model = SubwordModel.from_sentencepiece(
        queries.get_tokenizer_path(queries.SUBWORD_VOCABULARY_FILE)
    )
    baseline = score_documents(
        queries.read_corpus_table(spark, small, "documents"), model, em_steps=0
    )
    baseline = baseline.toPandas().set_index("doc_id").loc[adapted.index]
    assert (
        0
        > adapted.score[adapted.held_out].sum()
        > 0.7 * baseline.score[adapted.held_out].sum()
    )
