"""Language identification by kernel ridge regression on a blended-spectrum presence kernel.

The kernel counts the byte n-grams of every length up to ``max_n`` that two texts share, and is
normalised to one for identical texts. The Nystroem approximation restricts the classifier to the
span of a few landmark passages ``L``, with one column of coefficients ``A`` per language:

    (K(X, L)' K(X, L) + ridge * K(L, L)) A = K(X, L)' Y

With ``P`` the normalised presence matrix, a batch scores ``K(X, L) A = P(X) (P(L)' A)``. The second
factor is precomputed, so scoring takes one matrix product regardless of the number of landmarks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.arrays import flatten_bytes, deduplicate_sorted
from patronage.llm.tasks import (
    Columns,
    add_batch_columns,
    deterministic_rand,
    map_batches,
    iter_slices,
    clean_text,
    make_temp_column_name,
)
from patronage.sources.scratch import materialize

UNDETERMINED = "und"

_ASCII_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)
_BATCH_BYTES = 2**18
_BATCH_ROWS = 128
_BLOCK_GRAMS = 8192
_LANDMARK_CHARS = 1000
_TRAINING_ROWS_PER_TASK = 1000


class NgramProfile:
    """The distinct byte n-grams of each text, ignoring case, digits and ASCII punctuation."""

    def __init__(self, texts: pa.Array, max_n: int) -> None:
        lowercased = pc.utf8_lower(texts).cast(pa.string())
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(" ", lowercased, " " * max_n, "")
        )
        letters = data.tobytes().translate(_ASCII_LETTERS_ONLY) + b" " * max_n
        keys = np.repeat(np.arange(len(texts)), np.diff(offsets))
        for position in range(max_n):
            keys <<= 8
            keys |= np.frombuffer(letters, np.uint8, len(keys), position)
        # Replace n-grams that would cross into the next text with the trailing padding n-gram.
        for position in range(1, max_n):
            keys[offsets[1:] - position] = keys[offsets[1:] - max_n]

        # Sort once for all lengths, since shorter n-grams are prefixes of the longest.
        keys.sort()
        rows, ngrams = [], []
        for length in range(max_n, 0, -1):
            keys = deduplicate_sorted(keys)
            rows.append(keys >> 8 * length)
            ngrams.append(keys & (256**length - 1))
            keys >>= 8
        self.rows = np.concatenate(rows)
        self.grams = np.concatenate(ngrams)
        self.norms = np.sqrt(np.bincount(self.rows, minlength=len(texts)))

    def times(
        self, vocabulary: pd.Index, get_rows: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Multiply the normalised presence matrix by a matrix with a row per ``vocabulary`` entry."""
        indices = vocabulary.get_indexer(self.grams)
        in_vocab = np.flatnonzero(indices >= 0)
        indices = indices[in_vocab]
        is_present = np.bincount(indices, minlength=len(vocabulary)) > 0
        active = np.flatnonzero(is_present)
        presence = np.zeros((len(self.norms), len(active)), np.float32)
        presence[self.rows[in_vocab], (np.cumsum(is_present) - 1)[indices]] = 1
        product = sum(
            presence[:, block] @ get_rows(active[block])
            for block in _block_slices(len(active))
        )
        return product / self.norms[:, None]


class Landmarks:
    """The classifier's basis passages, stored as a bit-packed n-gram presence matrix."""

    def __init__(self, passages: pa.Array, max_n: int) -> None:
        profile = NgramProfile(passages, max_n)
        indices, ngrams = pd.factorize(profile.grams)
        self.longest = max_n
        self.grams = pd.Index(ngrams)
        self._norms = profile.norms
        self._bits = np.zeros((len(ngrams), math.ceil(len(passages) / 8)), np.uint8)
        byte, bit = np.divmod(profile.rows, 8)
        np.bitwise_or.at(self._bits, (indices, byte), (128 >> bit).astype(np.uint8))

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``texts`` and the landmarks."""
        return self.multiply(texts, self._presence) / self._norms

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to n-gram weights."""
        scaled = (coefficients / self._norms[:, None]).astype(np.float32)
        return np.vstack(
            [self._presence(block) @ scaled for block in _block_slices(len(self.grams))]
        )

    def multiply(
        self, texts: pa.Array, get_rows: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Apply :meth:`NgramProfile.times` over the landmark n-grams, in cache-sized batches."""
        batches = (
            texts[batch_slice]
            for batch_slice in iter_slices(texts, _BATCH_BYTES, _BATCH_ROWS)
        )
        return np.vstack(
            [NgramProfile(b, self.longest).times(self.grams, get_rows) for b in batches]
        )

    def _presence(self, indices: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(
            self._bits[indices], axis=1, count=len(self._norms)
        ).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Predicts ``und`` for every text if ``languages`` is empty."""

    languages: tuple[str, ...] = ()
    landmarks: Landmarks | None = None
    weights: np.ndarray | None = None
    sharpness: float = 8.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return one-vs-rest scores: near 1 for a text's language and near 0 for the others."""
        return self.landmarks.multiply(texts, partial(self.weights.take, axis=0))

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's predicted language and its softmax score over the margins."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        margins = self.margins(texts)
        score = 1 / np.exp(
            self.sharpness * (margins - margins.max(1, keepdims=True))
        ).sum(1)
        language = np.array(self.languages, object)[margins.argmax(1)]
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return np.where(has_letters, language, UNDETERMINED), np.where(
            has_letters, score, 0.0
        )


def fit_language_model(
    labelled_df: DataFrame,
    rows_per_language: int = 2000,
    n_landmarks: int = 512,
    max_n: int = 4,
    ridge: float = 0.05,
) -> LanguageModel:
    """Fit a language classifier on ``labelled_df (text, lang)``.

    Training uses a hash-based sample of at most ``rows_per_language`` distinct full texts per
    language, so neither class imbalance nor duplicate texts dominate the fit. Rows with a null
    language or no letters are ignored.
    """
    if not 1 <= max_n <= 6:
        raise ValueError("n-grams can be 1 to 6 bytes long")
    sample_df = _sample_per_language(labelled_df, rows_per_language, n_landmarks)
    counts = dict(sample_df.groupBy("lang").count().collect())
    if not counts:
        return LanguageModel()
    languages = tuple(sorted(counts))

    chunk_idx = F.pmod(
        F.xxhash64("text"), F.ceil(F.length("text") / _LANDMARK_CHARS)
    ).cast("int")
    passage = F.substring(
        "text", chunk_idx * _LANDMARK_CHARS + 1, _LANDMARK_CHARS
    ).alias("passage")
    landmarks_df = (
        sample_df.select("rank", "lang", passage)
        .orderBy("rank", "lang")
        .limit(n_landmarks)
    )
    passages = pa.array([row.passage for row in landmarks_df.collect()])
    basis = Landmarks(passages, max_n)

    n_partitions = math.ceil(sum(counts.values()) / _TRAINING_ROWS_PER_TASK)
    partial_sums_df = map_batches(
        sample_df.repartition(n_partitions),
        partial(_compute_normal_equations, basis, languages),
        "sums binary",
    )
    sums = sum(
        np.frombuffer(row.sums)
        for row in materialize(partial_sums_df, "gram").toLocalIterator()
    )
    gram_matrix, targets = np.hsplit(sums.reshape(len(passages), -1), [len(passages)])
    # Diagonal jitter keeps the system non-singular when two landmarks have the same n-grams.
    penalty = ridge * (basis.kernel(passages) + 1e-4 * np.eye(len(passages)))
    coefficients = np.linalg.solve(gram_matrix + penalty, targets)
    return LanguageModel(languages, basis, basis.gram_weights(coefficients))


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to every row, based only on its full ``text``.

    Null texts and texts with no letters get ``und`` and 0. Ties are broken alphabetically. Existing
    columns with these two names are replaced; all other columns and all rows are preserved.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    return add_batch_columns(
        docs_df,
        [clean_text()],
        lambda: broadcast_model.value.predict,
        "lang_pred string, score double",
    )


def filter_identified_languages(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the unmodified rows whose language is identified with a score of at least ``min_score``.

    The default threshold keeps texts that are an even mix of two known languages.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def is_identified(texts: pa.Array) -> Columns:
        language, score = broadcast_model.value.predict(texts)
        return [(language != UNDETERMINED) & (score >= min_score)]

    flag_col = make_temp_column_name(docs_df, "accepted")
    return (
        add_batch_columns(
            docs_df, [clean_text()], lambda: is_identified, f"{flag_col} boolean"
        )
        .where(flag_col)
        .drop(flag_col)
    )


def _block_slices(size: int) -> list[slice]:
    return [
        slice(start, start + _BLOCK_GRAMS) for start in range(0, size, _BLOCK_GRAMS)
    ]


def _sample_per_language(
    labelled_df: DataFrame, rows_per_language: int, max_languages: int
) -> DataFrame:
    """Sample up to ``rows_per_language`` distinct texts per language, with their sampling ``rank``."""
    df = labelled_df.select(F.col("lang").cast("string"), clean_text().alias("text"))
    df = df.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    df = df.withColumn("draw", deterministic_rand("lang", "text"))
    counts = (
        df.groupBy("lang").agg(F.approx_count_distinct("draw")).head(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(
            f"{max_languages} landmarks cannot span more languages than that"
        )

    # Downsample first, so only a small multiple of the sample size is shuffled and ranked.
    rates = [
        F.lit(x)
        for lang, count in counts
        for x in (lang, (1.5 * rows_per_language + 30) / count)
    ]
    downsampled_df = (
        df.where(F.col("draw") <= F.create_map(*rates)[F.col("lang")]) if counts else df
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    ranked_df = (
        downsampled_df.distinct()
        .withColumn("rank", rank)
        .where(F.col("rank") <= rows_per_language)
    )
    return materialize(ranked_df.drop("draw"), "language-sample")


def _compute_normal_equations(
    basis: Landmarks, languages: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        kernel = basis.kernel(batch["text"])
        labels = batch["lang"].to_numpy(zero_copy_only=False)
        targets = labels[:, None] == np.array(languages, object)
        yield [[(kernel.T @ np.hstack([kernel, targets])).tobytes()]]
