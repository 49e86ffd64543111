"""Detect licence texts and notices in documents.

Templates are bucketed by length, and each bucket scans a document with overlapping sliding windows
of its own size. The MinHash bands of a window retrieve candidate templates. A candidate matches if
the window contains enough of its shingles, which is verified on the words rather than their hashes.

A passage as long as a template always lies within one window, and its similarity to that window has
a known lower bound. Each bucket derives its number of bands from that bound, so that the false
negative probability does not exceed ``miss_probability``.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import lengths_to_offsets, concat_ranges, find_run_boundaries
from patronage.llm.license_texts import TEMPLATES
from patronage.llm.tasks import Columns, add_batch_columns, clean_text
from patronage.llm.words import (
    GOLDEN_RATIO_64,
    NON_ALPHANUMERIC,
    Shingles,
    Words,
    compute_minhashes,
)

MAX_TEMPLATE_BYTES = 2**23

_BAND_ROWS = 2
_STRIDES_PER_WINDOW = 3
_WINDOWS_PER_BATCH = 1024
_MATCHES_SCHEMA = "array<struct<license: string, containment: double, first_word: long, n_words: long>>"


class LicenseMatch(NamedTuple):
    """A matched licence, the fraction of its template's shingles found, and their word span."""

    license: str
    containment: float
    first_word: int
    n_words: int


class BandIndex:
    """LSH band index for templates of at most ``2 * stride`` shingles.

    ``hash_sets`` maps each template id to its shingle hashes, and ``min_hits`` gives the number
    required for a match. Shingles that occur in none of these templates are dropped before a window
    is hashed. This can only raise its similarity to them, and skips nearly all windows of ordinary
    prose.
    """

    def __init__(
        self,
        stride: int,
        hash_sets: dict[int, np.ndarray],
        min_hits: Sequence[int],
        miss_probability: float,
    ) -> None:
        self.stride = stride
        self.width = _STRIDES_PER_WINDOW * stride
        hashes = np.concatenate(list(hash_sets.values()))
        self._known = pd.Index(np.unique(hashes))
        self._least = min(min_hits[template_id] for template_id in hash_sets)
        min_similarity = min(
            min_hits[i] / (self.width + len(s) - min_hits[i])
            for i, s in hash_sets.items()
        )
        self.bands = math.ceil(
            math.log(miss_probability) / math.log1p(-(min_similarity**_BAND_ROWS))
        )
        keys = self._band_keys(
            hashes, lengths_to_offsets([len(s) for s in hash_sets.values()])[:-1]
        )
        order = np.argsort(keys)
        self._keys, self._templates = (
            keys[order],
            np.array(list(hash_sets))[order // self.bands],
        )

    def retrieve(
        self, hashes: np.ndarray, positions: np.ndarray, text_starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(window_start, template_id)`` for each window and template that share a band.

        For each shingle in ``hashes``, ``positions`` holds its position in the batch and
        ``text_starts`` the start offset of its text.
        """
        known_idx = np.flatnonzero(self._known.get_indexer(hashes) >= 0)
        last_step = (positions[known_idx] - text_starts[known_idx]) // self.stride
        steps = last_step - np.arange(_STRIDES_PER_WINDOW)[:, None]
        window_starts = (text_starts[known_idx] + steps * self.stride)[steps >= 0]
        order = np.argsort(window_starts)
        window_starts = window_starts[order]
        hashes = hashes[known_idx][np.nonzero(steps >= 0)[1][order]]
        bounds = find_run_boundaries(window_starts)
        sizes = np.diff(bounds)
        candidate_windows = np.flatnonzero(sizes >= self._least)
        for batch_start in range(0, len(candidate_windows), _WINDOWS_PER_BATCH):
            batch = candidate_windows[batch_start : batch_start + _WINDOWS_PER_BATCH]
            batch_hashes = hashes[concat_ranges(bounds[batch], sizes[batch])]
            keys = self._band_keys(batch_hashes, lengths_to_offsets(sizes[batch])[:-1])
            hit_starts = np.searchsorted(self._keys, keys)
            hit_counts = np.searchsorted(self._keys, keys, "right") - hit_starts
            window_idx = np.repeat(np.arange(len(keys)) // self.bands, hit_counts)
            pairs = np.unique(
                self._templates[concat_ranges(hit_starts, hit_counts)] * len(batch)
                + window_idx
            )
            template_ids, window_idx = np.divmod(pairs, len(batch))
            yield from zip(
                window_starts[bounds[batch[window_idx]]].tolist(), template_ids.tolist()
            )

    def _band_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        minhashes = compute_minhashes(hashes, starts, self.bands * _BAND_ROWS)
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(_BAND_ROWS):
            keys = keys * GOLDEN_RATIO_64 + minhashes[:, row::_BAND_ROWS]
        return keys.ravel()


class TemplateIndex:
    """Search index over ``(license, text)`` templates."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        min_containment: float = 0.8,
        shingle_words: int = 3,
        miss_probability: float = 1e-6,
    ) -> None:
        texts = pa.array([text or "" for _, text in templates], pa.string())
        words = Words(texts, NON_ALPHANUMERIC)
        if len(words.data) > MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"templates of over {MAX_TEMPLATE_BYTES} bytes need several scans"
            )
        if (words.counts < shingle_words).any():
            raise ValueError(f"a template needs at least {shingle_words} words")
        self._licenses = [name for name, _ in templates]
        self._size = shingle_words
        shingles = Shingles(words, shingle_words)
        spans = list(zip(shingles.bounds[:-1], shingles.bounds[1:]))
        self._spelt = [self._spell(words, shingles, start, end) for start, end in spans]
        self._sets = [set(ngrams) for ngrams in self._spelt]
        self._needed = [
            max(1, math.ceil(min_containment * len(s) - 1e-9)) for s in self._sets
        ]

        hashes = shingles.hashes()
        by_stride = defaultdict(dict)
        for template_id, (start, end) in enumerate(spans):
            stride = 2 ** max(0, math.ceil(math.log2(end - start)) - 1)
            by_stride[stride][template_id] = np.unique(hashes[start:end])
        self._known = pd.Index(np.unique(hashes))
        self.scales = [
            BandIndex(stride, hash_sets, self._needed, miss_probability)
            for stride, hash_sets in by_stride.items()
        ]

    def matches(self, texts: pa.Array) -> list[list[LicenseMatch]]:
        """Return the licence matches for each text, ordered by position."""
        words = Words(texts, NON_ALPHANUMERIC)
        shingles = Shingles(words, self._size)
        hashes = shingles.hashes()
        positions = np.flatnonzero(self._known.get_indexer(hashes) >= 0)
        text_starts = shingles.bounds[shingles.owners[positions]]
        verified = defaultdict(set)
        for band_index in self.scales:
            for start, template_id in band_index.retrieve(
                hashes[positions], positions, text_starts
            ):
                text_idx, template_shingles = (
                    shingles.owners[start],
                    self._sets[template_id],
                )
                text_start, text_end = shingles.bounds[text_idx : text_idx + 2].tolist()
                window = self._spell(
                    words, shingles, start, min(start + band_index.width, text_end)
                )
                if (
                    n_hits := len(template_shingles.intersection(window))
                ) >= self._needed[template_id]:
                    hit_positions = (
                        start - text_start + i
                        for i in self._passage(template_id, window)
                    )
                    verified[text_idx].add((template_id, n_hits, tuple(hit_positions)))
        return [self._best(verified[text_idx]) for text_idx in range(len(texts))]

    def _spell(
        self, words: Words, shingles: Shingles, start: int, end: int
    ) -> list[tuple]:
        """Decode the shingles in ``[start, end)``, all from one text, into tuples of words."""
        word_ids = words.ids[
            shingles.first_words[start] : shingles.first_words[end - 1] + self._size
        ]
        tokens = words.vocabulary.take(word_ids).to_pylist()
        return list(zip(*(tokens[offset:] for offset in range(self._size))))

    def _passage(self, template_id: int, window: list[tuple]) -> list[int]:
        """Return the positions of a template's shingles in a window.

        Repeats outside the best alignment are dropped, because a long template's window can also
        contain other licences that share many of its phrases.
        """
        ngrams = self._spelt[template_id]
        positions = defaultdict(list)
        for pos, ngram in enumerate(window):
            if ngram in self._sets[template_id]:
                positions[ngram].append(pos)
        offset_counts = Counter(
            pos - i
            for i, ngram in enumerate(ngrams)
            for pos in positions.get(ngram, ())
        )
        best_offset = min(
            offset_counts, key=lambda offset: (-offset_counts[offset], offset)
        )
        aligned_span = range(best_offset, best_offset + len(ngrams))
        filtered_hits = (
            [pos for pos in hits if pos in aligned_span] or hits
            for hits in positions.values()
        )
        return sorted(pos for hits in filtered_hits for pos in hits)

    def _best(
        self, verified: set[tuple[int, int, tuple[int, ...]]]
    ) -> list[LicenseMatch]:
        """Resolve overlapping matches, ranking templates by matched minus missing shingles."""

        def sort_key(match: tuple[int, int, tuple[int, ...]]) -> tuple:
            template_id, n_hits, positions = match
            return (
                len(self._sets[template_id]) - 2 * n_hits,
                self._licenses[template_id],
                template_id,
                positions,
            )

        best_matches, covered = [], set()
        for template_id, n_hits, positions in sorted(verified, key=sort_key):
            if 2 * len(covered.intersection(positions)) < len(positions):
                covered.update(positions)
                containment = n_hits / len(self._sets[template_id])
                n_words = positions[-1] - positions[0] + self._size
                best_matches.append(
                    LicenseMatch(
                        self._licenses[template_id], containment, positions[0], n_words
                    )
                )
        return sorted(best_matches, key=lambda match: match.first_word)


def scan_licenses(docs: DataFrame, index: TemplateIndex | None = None) -> DataFrame:
    """Scan ``text`` and add ``license_matches`` and the sorted, distinct ``licenses`` to each row.

    Matching ignores case, punctuation and line breaks. When templates overlap, such as two versions
    of one licence, the better match is reported, with ties broken by name. A null or empty text has
    no matches. Existing columns with these two names are replaced; all other columns and all rows
    are preserved. Does not shuffle.
    """
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index or TemplateIndex())

    def scan_batch(texts: pa.Array) -> Columns:
        return [broadcast_index.value.matches(texts)]

    scanned = add_batch_columns(
        docs, [clean_text()], lambda: scan_batch, f"license_matches {_MATCHES_SCHEMA}"
    )
    return scanned.withColumn(
        "licenses", F.sort_array(F.array_distinct("license_matches.license"))
    )
