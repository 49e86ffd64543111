"""Tokenization, shingling and MinHash signatures for a batch of texts, using NumPy arrays."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from patronage.llm.arrays import (
    to_binary_array,
    compute_fingerprints,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

WHITESPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOWERCASE_TABLE = bytes(range(256)).lower()
# 2^64 divided by the golden ratio: an odd multiplier that mixes the low bits into all 64 bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """Dictionary-encoded words, split on ASCII ``separators`` with A-Z lowercased.

    ``ids`` holds the words of all texts as indexes into ``vocabulary``, and ``starts`` and ``ends``
    hold their byte offsets in ``data``. The words of text ``i`` run from ``bounds[i]`` to
    ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE) -> None:
        data, self.offsets = flatten_bytes(texts)
        self.data = data.tobytes()
        word_byte_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(
            b"\0" + self.data.translate(word_byte_table) + b"\0", bool
        )
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.offsets] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

        word_bytes = self.data.translate(_LOWERCASE_TABLE, separators)
        encoded = to_binary_array(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.ids: np.ndarray = encoded.indices.to_numpy()

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class Shingles:
    """Word n-grams of length ``size``, in order. A shorter text with any words is one shingle."""

    def __init__(self, words: Words, size: int) -> None:
        self._words, self._size = words, size
        self.counts = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
        self.bounds = lengths_to_offsets(self.counts)
        self.owners = np.repeat(np.arange(len(self.counts)), self.counts)
        self.first_words = concat_ranges(words.bounds[:-1], self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that depends only on its words."""
        word_hashes = np.append(
            compute_fingerprints(self._words.vocabulary), np.uint64(0)
        )
        hashes = np.zeros(len(self.owners), np.uint64)
        for word_ids in self._columns():
            hashes += word_hashes[word_ids]
            hashes *= GOLDEN_RATIO_64
        return hashes

    def sorted_pairs(self) -> np.ndarray:
        """Return sorted ``shingle_id * num_texts + text_index`` values. IDs are collision-free."""
        digits = [
            (word_ids, len(self._words.vocabulary) + 1) for word_ids in self._columns()
        ]
        codes = np.zeros(len(self.owners), np.int64)
        cardinality = 1
        for digit, base in [*digits, (self.owners, len(self.counts))]:
            if cardinality * base >= 2**63:
                codes, uniques = pd.factorize(codes)
                cardinality = len(uniques)
            codes = codes * base + digit
            cardinality = cardinality * base
        codes.sort()
        return codes

    def _columns(self) -> Iterator[np.ndarray]:
        """Yield the word IDs of all shingles one position at a time, padding short shingles."""
        words = self._words
        for position in range(self._size):
            word_ids = words.ids.take(self.first_words + position, mode="clip")
            needs_padding = (words.counts > 0) & (words.counts <= position)
            word_ids[self.bounds[:-1][needs_padding]] = len(words.vocabulary)
            yield word_ids


def compute_minhashes(
    hashes: np.ndarray, starts: np.ndarray, num_perm: int
) -> np.ndarray:
    """Return ``num_perm`` 32-bit MinHash values per non-empty ``hashes`` segment at ``starts``."""
    values = (hashes >> 32).astype(np.uint32) | 1
    multipliers = np.random.PCG64(0).random_raw(num_perm).astype(np.uint32)[:, None] | 1
    signatures = np.empty((num_perm, len(starts)), np.uint32)
    chunk_size = max(1, 2**17 // max(1, len(values)))
    for offset in range(0, num_perm, chunk_size):
        permuted = multipliers[offset : offset + chunk_size] * values
        signatures[offset : offset + chunk_size] = np.minimum.reduceat(
            permuted, starts, axis=1
        )
    return signatures.T
