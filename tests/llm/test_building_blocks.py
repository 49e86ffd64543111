"""Tests for tokenization, shingling, slicing and connected components."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm.arrays import deduplicate_sorted
from patronage.llm.components import EDGE_SCHEMA, connected_components, stars
from patronage.llm.tasks import resolve_filesystem, iter_slices
from patronage.llm.words import (
    NON_ALPHANUMERIC,
    WHITESPACE,
    Shingles,
    Words,
    compute_minhashes,
)
from tests.llm.support import plain_words, find_connected_components, spaced_words

TEXTS = st.lists(st.text("aAbÉé😀 \n.\0", max_size=25), min_size=2, max_size=8)


def components_from_edges(edges):
    edges = [(src, dst) for src, dst in edges if src != dst]
    return find_connected_components({i for edge in edges for i in edge}, edges)


@pytest.mark.parametrize(
    "separators, split",
    [(WHITESPACE, spaced_words), (NON_ALPHANUMERIC, plain_words)],
    ids="wp",
)
@settings(deadline=None)
@given(texts=TEXTS)
def test_tokenization_matches_regex(separators, split, texts):
    words = Words(pa.array(texts)[1:], separators)
    tokens = [word.decode() for word in words.vocabulary.take(words.ids).to_pylist()]
    assert [tokens[start:end] for start, end in pairwise(words.bounds)] == list(
        map(split, texts[1:])
    )


@settings(deadline=None)
@given(texts=TEXTS, size=st.sampled_from([1, 2, 3, 5, 70]))
def test_shingle_ids_are_exact_and_hashes_depend_only_on_content(texts, size):
    shingles = Shingles(Words(pa.array(texts)), size)
    doc_indices = deduplicate_sorted(shingles.sorted_pairs()) % len(texts)
    for doc_index, words in enumerate(map(spaced_words, texts)):
        starts = range(max(len(words) - size + 1, bool(words)))
        assert (doc_indices == doc_index).sum() == len(
            {tuple(words[i : i + size]) for i in starts}
        )
        single_doc_hashes = Shingles(Words(pa.array([texts[doc_index]])), size).hashes()
        assert np.array_equal(
            single_doc_hashes, shingles.hashes()[shingles.owners == doc_index]
        )


def test_minhash_jaccard_estimate_has_expected_mean_and_std():
    rng, estimates = np.random.default_rng(0), []
    for _ in range(400):
        hashes = rng.integers(0, 2**64, 100, np.uint64)
        signature_a, signature_b = compute_minhashes(
            np.append(hashes[:90], hashes[10:]), np.array([0, 90]), 192
        )
        estimates.append((signature_a == signature_b).mean())
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.006)
    assert np.std(estimates) == pytest.approx((0.8 * 0.2 / 192) ** 0.5, rel=0.15)


def test_slices_respect_size_and_row_limits_without_splitting_texts():
    texts = pa.array(["aa", "bb", "c" * 9, "", "", "", "d"])
    assert [(s.start, s.stop) for s in iter_slices(texts, 4, 3)] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_resolve_filesystem_handles_special_characters(tmp_path):
    path = tmp_path / "a b%20#é"
    assert (
        resolve_filesystem(f"file:{path}")[1]
        == resolve_filesystem(f"file://{path}")[1]
        == str(path)
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20)), max_size=40))
def test_star_root_is_minimum_id_in_component(edges):
    ids, roots = stars(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(ids, roots)) == components_from_edges(edges)


def test_components_match_reference_when_edges_span_multiple_tasks(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *pairwise(path),
        *((999, i) for i in range(100, 160)),
        (500, 500),
        (-3, 700),
        (700, -3),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task=25
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(components_from_edges(edges).items())
