"""Compute text likelihood under a unigram subword model, marginalized over all segmentations.

Text is tokenized into lowercase words, each prefixed with a space, followed by an end-of-sequence
(EOS) token. Pieces never cross word boundaries, so a text's lattice is a chain of word lattices and
their probabilities multiply. The forward algorithm therefore runs once per distinct corpus word.
"""

from __future__ import annotations

import copy
import math
import os
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from patronage.llm.arrays import flatten_bytes, lengths_to_offsets, find_run_boundaries
from patronage.llm.tasks import (
    Columns,
    add_batch_columns,
    map_batches,
    iter_slices,
    clean_text,
)
from patronage.llm.words import WHITESPACE, Words
from patronage.sources.scratch import materialize

_TEXT_SLICE_BYTES = 2**22
_LATTICE_SLICE_BYTES = 2**18
_MAX_COMMON_WORD_LENGTH = 32


class SubwordModel:
    """A unigram model over a fixed vocabulary of byte strings plus an EOS token.

    ``weights`` need not be normalized. Single bytes missing from the vocabulary are added with the
    minimum weight (byte fallback), so every text has a nonzero probability.
    """

    def __init__(
        self, weights: Mapping[bytes, float], end_probability: float = 0.001
    ) -> None:
        byte_fallback = {bytes([byte]): min(weights.values()) for byte in range(256)}
        valid_weights = {
            p: w for p, w in {**byte_fallback, **weights}.items() if _is_valid_piece(p)
        }
        self.pieces = list(valid_weights)
        probs = np.array(list(valid_weights.values())) / sum(valid_weights.values())
        self.log_probs = np.log(
            np.append(probs * (1 - end_probability), end_probability)
        )

        # Build a trie. Edges are keyed by ``state * 256 + byte``, and edge i leads to state i + 1.
        edges: dict[int, int] = {}
        terminal_states = []
        for piece in self.pieces:
            state = 0
            for byte in piece:
                state = edges.setdefault(state * 256 + byte, len(edges) + 1)
            terminal_states.append(state)
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._piece_at = np.full(len(edges) + 1, -1, np.int32)
        self._piece_at[terminal_states] = np.arange(len(self.pieces))

    @classmethod
    def from_sentencepiece(cls, path: str | os.PathLike) -> SubwordModel:
        """Load pieces and scores from a SentencePiece model file.

        Unigram models store log probabilities as scores. BPE models store negated ranks instead,
        which are converted to probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=os.fspath(path))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            i
            for i in range(len(processor))
            if not any(is_special(i) for is_special in special_checks)
        ]
        scores = np.array([processor.get_score(i) for i in ids])
        are_ranks = np.array_equal(scores, scores.round())
        weights = (
            1 / (1 - scores).clip(max=len(processor)) if are_ranks else np.exp(scores)
        )
        pieces = (processor.id_to_piece(i).replace("▁", " ").encode() for i in ids)
        return cls(dict(zip(pieces, weights)))

    def reweighted(self, counts: np.ndarray) -> SubwordModel:
        """Return a copy with probabilities proportional to ``counts``, whose last entry is EOS."""
        model = copy.copy(self)
        model.log_probs = np.log(counts / counts.sum())
        return model

    def occurrences(self, data: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and ID of each piece in ``data``, which must end with a newline."""
        matches = []
        start = end = np.arange(len(data))
        state = np.zeros(len(data), np.int64)
        while len(start):
            state = self._edges.get_indexer(state * 256 + data[end]) + 1
            active = np.flatnonzero(state)
            start = start[active]
            end = end[active] + 1
            state = state[active]
            piece_ids = self._piece_at[state]
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append((start[matched], end[matched], piece_ids[matched]))
        return [np.concatenate(column) for column in zip(*matches)]


class Lattice:
    """A segmentation lattice for a batch of words, with byte offsets as nodes and pieces as arcs.

    Arcs are grouped by start offset within the word, so each step is vectorized across all words.
    """

    def __init__(self, model: SubwordModel, words: pa.Array) -> None:
        delimited_words = pc.binary_join_element_wise(
            b" ", words.cast(pa.binary()), b"\n", b""
        )
        data, offsets = flatten_bytes(delimited_words)
        self._model = model
        self._first = offsets[:-1]
        self._last = offsets[1:] - 1
        self._word_at = np.repeat(np.arange(len(words)), np.diff(offsets))
        start, end, piece_ids = model.occurrences(data)
        depth = start - self._first[self._word_at[start]]
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        self._start = start[order]
        self._end = end[order]
        self._piece = piece_ids[order]
        self._weight = model.log_probs[self._piece]
        self._levels = find_run_boundaries(depth[order])

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's total probability over all segmentations."""
        return self._forward()[self._last]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return expected piece counts over all segmentations, weighted by ``word_counts``."""
        forward = self._forward()
        word_ids = self._word_at[self._start]
        log_joint = forward[self._start] + self._weight + self._backward()[self._end]
        posterior = np.exp(log_joint - forward[self._last][word_ids])
        return np.bincount(
            self._piece, posterior * word_counts[word_ids], len(self._model.pieces)
        )

    def _forward(self) -> np.ndarray:
        levels = (slice(low, high) for low, high in pairwise(self._levels))
        return self._sweep(self._first, self._start, self._end, levels)

    def _backward(self) -> np.ndarray:
        levels = (slice(low, high) for high, low in pairwise(self._levels[::-1]))
        return self._sweep(self._last, self._end, self._start, levels)

    def _sweep(
        self,
        initial_nodes: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        levels: Iterator[slice],
    ) -> np.ndarray:
        log_probs = np.full(len(self._word_at), -np.inf)
        log_probs[initial_nodes] = 0.0
        for arcs in levels:
            np.logaddexp.at(
                log_probs, target[arcs], log_probs[source[arcs]] + self._weight[arcs]
            )
        return log_probs


def score_documents(
    docs_df: DataFrame,
    model: SubwordModel,
    held_out: Column | None = None,
    em_steps: int = 2,
    max_broadcast_words: int = 500_000,
) -> DataFrame:
    """Score the full text of each row in ``docs_df (doc_id, text)``, returning one row for each.

    The model is first fitted for ``em_steps`` EM iterations on all documents where ``held_out`` is
    false or null. With zero steps, its probabilities are used unchanged. Output columns:

    - ``doc_id``, ``held_out``, and ``score``: the text's log10 probability;
    - ``n_tokens``: the word count plus EOS, of which ``n_known`` occur in the training data;
    - ``base_score``: the log10 probability under a word-frequency baseline with add-0.5 smoothing;
    - ``train_tokens``: the training token count, and per-token ``perplexity``.

    Null or empty text is scored as a single EOS token. Rows with null or duplicate IDs are scored
    normally, and extra columns are ignored. With no training data, ``n_known`` and ``base_score``
    are 0.

    At most ``max_broadcast_words`` words of up to 32 bytes are broadcast to cover the hot join
    keys. All other words are looked up with a join, so the limit does not affect results.
    """
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    texts_df = docs_df.select(
        "doc_id", held_out.alias("held_out"), clean_text().alias("text")
    )
    counts_df = materialize(word_counts(texts_df), "word-counts")
    num_train_docs = texts_df.where(~F.col("held_out")).count()
    num_train_words, vocab_size = counts_df.agg(
        F.sum("trained"), F.count_if(F.col("trained") > 0)
    ).first()
    train_tokens = (num_train_words or 0) + num_train_docs
    log_normalizer = math.log10(
        train_tokens + 0.5 * (vocab_size + (num_train_docs > 0) + 1)
    )

    model = adapt(model, counts_df, num_train_docs, em_steps)
    lexicon_df = _build_lexicon(counts_df, model, log_normalizer)
    sums_df = _sum_over_words(texts_df, lexicon_df, max_broadcast_words)
    n_tokens = F.col("n_words") + 1
    score = F.col("score") + float(model.log_probs[-1] / math.log(10))
    return sums_df.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("known").cast("long") + int(num_train_docs > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + (math.log10(num_train_docs + 0.5) - log_normalizer)).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def word_counts(texts: DataFrame) -> DataFrame:
    """Count words in ``texts (text, held_out)``, overall (``seen``) and in training (``trained``)."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
            for row_slice in iter_slices(batch["text"], _TEXT_SLICE_BYTES):
                words = Words(batch["text"][row_slice])
                count_ids = partial(np.bincount, minlength=len(words.vocabulary))
                train_ids = words.ids[np.repeat(is_train[row_slice], words.counts)]
                yield words.vocabulary, count_ids(words.ids), count_ids(train_ids)

    partial_df = map_batches(
        texts.select("text", "held_out"),
        count_words,
        "word binary, seen long, trained long",
    )
    return partial_df.groupBy("word").agg(
        F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
    )


def adapt(
    model: SubwordModel,
    counts_df: DataFrame,
    num_docs: int,
    steps: int,
    prior_strength: float = 1000.0,
) -> SubwordModel:
    """Fit piece probabilities to the output of :func:`word_counts` by expectation-maximization.

    The vocabulary is fixed. The initial model acts as a prior of ``prior_strength`` pseudocounts.
    """
    prior = prior_strength * np.exp(model.log_probs)
    train_df = counts_df.where(F.col("trained") > 0).select("word", "trained")
    for _ in range(steps):
        partial_df = map_batches(
            train_df,
            partial(_compute_expected_counts, model),
            "piece long, uses double",
        )
        expected_counts = (
            partial_df.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        totals = prior.copy()
        totals[expected_counts["piece"].to_numpy()] += expected_counts[
            "uses"
        ].to_numpy()
        totals[-1] += num_docs
        model = model.reweighted(totals)
    return model


def _is_valid_piece(piece: bytes) -> bool:
    return bool(piece) and not any(
        byte in WHITESPACE for byte in piece.removeprefix(b" ")
    )


def _compute_expected_counts(
    model: SubwordModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    piece_counts = np.zeros(len(model.pieces))
    for batch in batches:
        for row_slice in iter_slices(batch["word"], _LATTICE_SLICE_BYTES):
            lattice = Lattice(model, batch["word"][row_slice])
            piece_counts += lattice.expected_counts(
                batch["trained"][row_slice].to_numpy()
            )
    piece_ids = np.flatnonzero(piece_counts)
    yield piece_ids, piece_counts[piece_ids]


_METRICS = ("known", "base", "score")


def _build_lexicon(
    counts_df: DataFrame, model: SubwordModel, log_normalizer: float
) -> DataFrame:
    """Build a lookup table of each word's contribution to the three document metrics."""

    def score_words(words: pa.Array) -> Columns:
        return [Lattice(model, words).log_likelihoods() / math.log(10)]

    scored_df = add_batch_columns(
        counts_df,
        [F.col("word")],
        lambda: score_words,
        "score double",
        _LATTICE_SLICE_BYTES,
    )
    is_known = (F.col("trained") > 0).cast("double").alias("known")
    base_score = (F.log10(F.col("trained") + 0.5) - log_normalizer).alias("base")
    return materialize(
        scored_df.select("word", "seen", is_known, base_score, "score"), "lexicon"
    )


def _get_most_common_words(lexicon_df: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent words, using a count histogram for the cutoff."""
    short_words_df = lexicon_df.where(F.length("word") <= _MAX_COMMON_WORD_LENGTH)
    histogram = (
        short_words_df.groupBy("seen")
        .count()
        .toArrow()
        .sort_by([("seen", "descending")])
    )
    excluded_freqs = histogram["seen"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > limit
    ]
    return (
        short_words_df.where(F.col("seen") > int(excluded_freqs.max(initial=0)))
        .drop("seen")
        .toArrow()
    )


def _sum_common_words(common: pa.Table, texts: pa.Array) -> Columns:
    words = Words(texts)
    lookup_indices = pc.index_in(
        words.vocabulary, common["word"].cast(pa.large_binary())
    )
    doc_indices = words.owners()
    metric_values = (
        common[name].take(lookup_indices).fill_null(0).to_numpy() for name in _METRICS
    )
    sums = [
        np.bincount(doc_indices, values[words.ids], len(texts))
        for values in metric_values
    ]
    rare_indices = np.flatnonzero(
        lookup_indices.is_null().to_numpy(zero_copy_only=False)[words.ids]
    )
    offsets = lengths_to_offsets(
        np.bincount(doc_indices[rare_indices], minlength=len(texts))
    )
    rare_words = pa.LargeListArray.from_arrays(
        offsets, words.vocabulary.take(words.ids[rare_indices])
    )
    return [words.counts, *sums, rare_words]


def _sum_over_words(
    texts: DataFrame, lexicon_df: DataFrame, max_broadcast_words: int
) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    common_broadcast = sc.broadcast(
        _get_most_common_words(lexicon_df, max_broadcast_words).combine_chunks()
    )
    common_sums_df = add_batch_columns(
        texts,
        [F.col("text")],
        lambda: partial(_sum_common_words, common_broadcast.value),
        "n_words long, known double, base double, score double, rare array<binary>",
        _TEXT_SLICE_BYTES,
    )
    # Materialize to keep the generated row IDs stable; they distinguish duplicate documents.
    common_sums_df = common_sums_df.drop("text").withColumn(
        "row", F.monotonically_increasing_id()
    )
    common_sums_df = materialize(common_sums_df, "sums")
    rare_sums_df = (
        common_sums_df.select("row", F.explode("rare").alias("word"))
        .join(lexicon_df, "word")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _METRICS))
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0)) for name in _METRICS
    }
    return (
        common_sums_df.drop("rare")
        .join(rare_sums_df, "row", "left")
        .withColumns(totals)
    )
