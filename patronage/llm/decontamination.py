"""Detect and remove benchmark contamination in training documents.

Text is tokenised on ASCII punctuation and whitespace, with A-Z lowercased. A *window* is ``window``
consecutive words of a benchmark item, or all words of a shorter item. Each document is streamed
once through a generalised suffix automaton of the items, which gives the longest match against any
item ending at each word.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import find_run_boundaries
from patronage.llm.tasks import (
    Columns,
    add_batch_columns,
    clean_text,
    make_temp_column_name,
)
from patronage.llm.words import NON_ALPHANUMERIC, Words
from patronage.sources.scratch import materialize

_SPANS_SCHEMA = "array<struct<first_word: long, n_words: long>>"
_HITS_SCHEMA = (
    f"struct<spans: {_SPANS_SCHEMA}, item_ids: array<string>, longest_match: long>"
)


class SuffixAutomaton:
    """Generalised suffix automaton that matches any substring of its inputs in linear space.

    Each state represents substrings with the same end positions. The longest has ``length[state]``
    symbols, and the suffix link ``link[state]`` points to the state of the next shorter suffixes.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            reduce(self._extend, sequence, 0)

    def walk(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol."""
        transitions = self.moves
        link = self.link
        length = self.length
        state = match_length = 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state].get(symbol, 0)
            match_length = match_length + 1 if state else 0
            yield state, match_length

    def windows(self, sequence: Sequence[int], size: int) -> Iterator[int]:
        """Yield the state of each window of ``size`` symbols in an already indexed sequence."""
        state = 0
        for position, symbol in enumerate(sequence, 1):
            state = self.moves[state][symbol]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if position >= size:
                yield state

    def _extend(self, last_state: int, symbol: int) -> int:
        if symbol in self.moves[last_state]:
            return self._split(last_state, symbol)
        new_state = self._add_state({}, 0, self.length[last_state] + 1)
        state = last_state
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._split(state, symbol)
        return new_state

    def _split(self, state: int, symbol: int) -> int:
        """Get or create the state whose longest substring is that of ``state`` plus ``symbol``."""
        target = self.moves[state][symbol]
        length = self.length[state] + 1
        if self.length[target] == length:
            return target
        clone = self._add_state(dict(self.moves[target]), self.link[target], length)
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.moves) - 1


@dataclass
class _Hits:
    """Benchmark matches for one document. Spans are disjoint ranges of word positions."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    item_ids: set[str] = field(default_factory=set)
    longest_match: int = 0

    def cover(self, start: int, end: int) -> None:
        """Add a span, merging overlapping or adjacent ones. Spans must arrive sorted by ``end``."""
        while self.spans and self.spans[-1][1] >= start:
            start = min(start, self.spans.pop()[0])
        self.spans.append((start, end))

    def absorb(self, other: dict) -> None:
        """Merge in the hits from another benchmark shard."""
        other_spans = [
            (s["first_word"], s["first_word"] + s["n_words"]) for s in other["spans"]
        ]
        spans, self.spans = self.spans + other_spans, []
        for start, end in sorted(spans, key=lambda span: span[1]):
            self.cover(start, end)
        self.item_ids.update(other["item_ids"])
        self.longest_match = max(self.longest_match, other["longest_match"])

    def row(self) -> tuple:
        spans = [(start, end - start) for start, end in self.spans]
        return spans, sorted(self.item_ids), self.longest_match


class BenchmarkIndex:
    """Suffix automaton over ``(item_id, text)`` pairs, with the windows ending in each state."""

    def __init__(self, items: Sequence[tuple[str, str]], window: int) -> None:
        words = Words(
            pa.array([text for _, text in items], pa.string()), NON_ALPHANUMERIC
        )
        sequences = [
            words.ids[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        self._vocabulary = words.vocabulary
        self._automaton = automaton = SuffixAutomaton(sequences)
        self._shortest = int(words.counts[words.counts > 0].min(initial=window))

        items_by_state: dict[int, dict[int, set[str]]] = defaultdict(
            lambda: defaultdict(set)
        )
        for (item_id, _), sequence in zip(items, sequences):
            size = min(window, len(sequence))
            for state in automaton.windows(sequence, size):
                items_by_state[state][size].add(item_id)
        # Inherit windows along suffix links, since a window can be a suffix of a longer match.
        self._ending: list[tuple] = [()] * len(automaton.moves)
        for state in sorted(
            range(1, len(automaton.moves)), key=automaton.length.__getitem__
        ):
            state_windows = (
                tuple(items_by_state[state].items()) if state in items_by_state else ()
            )
            self._ending[state] = self._ending[automaton.link[state]] + state_windows

    def scan(self, texts: pa.Array, prior_hits: pa.Array) -> Columns:
        """Return word counts, hits merged with ``prior_hits``, and cleaned text (null if no hits)."""
        words = Words(texts, NON_ALPHANUMERIC)
        hits_by_doc = self._find(words)
        for doc_idx, doc_prior_hits in enumerate(prior_hits.to_pylist()):
            for shard_hits in doc_prior_hits or ():
                hits_by_doc[doc_idx].absorb(shard_hits)
        hit_rows = [_Hits().row()] * len(texts)
        cleaned = [None] * len(texts)
        for doc_idx, hits in hits_by_doc.items():
            hit_rows[doc_idx], cleaned[doc_idx] = hits.row(), _remove_spans(
                words, doc_idx, hits.spans
            )
        return words.counts, hit_rows, cleaned

    def _find(self, words: Words) -> dict[int, _Hits]:
        vocab_indices = pc.index_in(words.vocabulary, self._vocabulary)
        symbols = vocab_indices.fill_null(-1).to_numpy()[words.ids]
        # Out-of-vocabulary words reset the automaton, so skip runs shorter than the shortest window.
        doc_indices = np.where(symbols >= 0, words.owners(), -1)
        runs = find_run_boundaries(doc_indices)
        is_candidate = (np.diff(runs) >= self._shortest) & (doc_indices[runs[:-1]] >= 0)
        hits_by_doc: dict[int, _Hits] = defaultdict(_Hits)
        for start, end in zip(
            runs[:-1][is_candidate].tolist(), runs[1:][is_candidate].tolist()
        ):
            doc_idx = int(doc_indices[start])
            steps = self._automaton.walk(symbols[start:end].tolist())
            for pos, (state, match_length) in enumerate(
                steps, start - int(words.bounds[doc_idx]) + 1
            ):
                for size, item_ids in self._ending[state]:
                    if size <= match_length:
                        hits = hits_by_doc[doc_idx]
                        hits.cover(pos - size, pos)
                        hits.item_ids |= item_ids
                        hits.longest_match = max(hits.longest_match, match_length)
        return hits_by_doc


@dataclass(frozen=True)
class ContaminationConfig:
    """Contamination thresholds and the benchmark shard size a task may hold in memory.

    A hit is a match of ``window`` consecutive words. A document is contaminated when hits cover at
    least ``coverage`` of its words. The automaton uses about 200 times ``shard_bytes`` of memory.
    Larger benchmarks are sharded, with one scan per shard; this does not affect the result.
    """

    window: int = 13
    coverage: float = 0.05
    shard_bytes: int = 2**20


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add columns describing the overlap of each ``text`` with ``benchmark_df (item_id, text)``.

    - ``n_words``: the total word count;
    - ``n_hit``: the number of words inside any matched window;
    - ``spans``: the contiguous ranges of matched words;
    - ``clean_text``: the text with those spans removed;
    - ``item_ids``: the IDs of items with a matched window, as sorted strings;
    - ``longest_match``: the length of the longest match against one item that ends in a hit;
    - ``contaminated``: whether there are hits and they reach the coverage threshold.

    Null and empty texts have no words in either input, and a null text stays null. Items that share
    an ID count as one; a null ID is treated as empty. Existing columns with these names are replaced.
    """
    scanned_df, result_cols, temp_cols = _scan_documents(docs_df, benchmark_df, config)
    return scanned_df.withColumns(result_cols).drop(*temp_cols)


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the ``text`` of the rest.

    ``n_chars``, if present, is updated to the new text length. Rows without hits are unchanged.
    Only the original text is matched: words that become adjacent after a removal are not rescanned.
    """
    scanned_df, result_cols, temp_cols = _scan_documents(docs_df, benchmark_df, config)
    updates = {"text": result_cols["clean_text"]}
    if "n_chars" in docs_df.columns:
        length = F.length(result_cols["clean_text"]).cast(
            docs_df.schema["n_chars"].dataType
        )
        updates["n_chars"] = F.when(result_cols["n_hit"] > 0, length).otherwise(
            F.col("n_chars")
        )
    return (
        scanned_df.filter(~result_cols["contaminated"])
        .withColumns(updates)
        .drop(*temp_cols)
    )


def _scan_documents(
    docs_df: DataFrame, benchmark_df: DataFrame, config: ContaminationConfig
) -> tuple[DataFrame, dict[str, Column], list[str]]:
    """Return the scanned documents, result column expressions and temporary column names."""
    names = ("word_count", "hits", "remains", "digest", "earlier")
    count_col, hits_col, cleaned_col, digest_col, prior_col = temp_cols = [
        make_temp_column_name(docs_df, name) for name in names
    ]
    null_hits = F.lit(None).cast(f"array<{_HITS_SCHEMA}>")

    def scan_shard(
        df: DataFrame, items: list[tuple[str, str]], prior_hits: Column
    ) -> DataFrame:
        index = docs_df.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(items, config.window)
        )
        schema = f"{count_col} long, {hits_col} {_HITS_SCHEMA}, {cleaned_col} string"
        return add_batch_columns(
            df, [clean_text(), prior_hits], lambda: index.value.scan, schema
        )

    # Materialise only the hits for all but the last shard, then merge them in the final scan.
    keyed_df = docs_df.withColumn(digest_col, F.sha2(clean_text(), 256))
    shards = _shard_benchmark(benchmark_df, config.shard_bytes)
    hit_dfs = []
    shard = next(shards)
    for next_shard in shards:
        matched_df = scan_shard(keyed_df, shard, null_hits).filter(
            F.size(F.col(hits_col).spans) > 0
        )
        hit_dfs.append(
            materialize(
                matched_df.select(digest_col, hits_col).distinct(), "benchmark-hits"
            )
        )
        shard = next_shard
    if hit_dfs:
        hits_by_digest = reduce(DataFrame.union, hit_dfs).groupBy(digest_col)
        hits_by_digest = materialize(
            hits_by_digest.agg(F.collect_list(hits_col).alias(prior_col)),
            "benchmark-hits",
        )
        scanned_df = scan_shard(
            keyed_df.join(hits_by_digest, digest_col, "left"), shard, F.col(prior_col)
        )
    else:
        scanned_df = scan_shard(docs_df, shard, null_hits)

    n_hit = F.aggregate(
        F.col(hits_col).spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.n_words,
    )
    min_coverage = Fraction(str(config.coverage))
    meets_coverage = (
        n_hit * min_coverage.denominator >= F.col(count_col) * min_coverage.numerator
    )
    result_cols = {
        "n_words": F.col(count_col),
        "n_hit": n_hit,
        **{
            name: F.col(hits_col)[name]
            for name in ("spans", "item_ids", "longest_match")
        },
        "clean_text": F.coalesce(cleaned_col, "text"),
        "contaminated": (n_hit > 0) & meets_coverage,
    }
    return scanned_df, result_cols, temp_cols


def _shard_benchmark(
    benchmark_df: DataFrame, shard_bytes: int
) -> Iterator[list[tuple[str, str]]]:
    """Yield one or more shards of at most ``shard_bytes``. An oversized item gets its own shard."""
    size = F.octet_length(clean_text()) + F.octet_length(clean_text("item_id"))
    items_df = benchmark_df.select(
        clean_text("item_id"), clean_text(), size.alias("size")
    )
    n_partitions = math.ceil(
        (items_df.agg(F.sum("size")).first()[0] or 1) / shard_bytes
    )
    shard, current_bytes = [], 0
    for item_id, text, size in items_df.repartition(n_partitions).toLocalIterator():
        if shard and current_bytes + size > shard_bytes:
            yield shard
            shard, current_bytes = [], 0
        shard.append((item_id, text))
        current_bytes += size
    yield shard


def _remove_spans(words: Words, doc_idx: int, spans: list[tuple[int, int]]) -> str:
    """Return a document's text with the given word spans removed and everything else preserved."""
    span_starts, span_ends = np.array(spans).T + words.bounds[doc_idx]
    starts = [words.offsets[doc_idx], *words.ends[span_ends - 1]]
    ends = [*words.starts[span_starts], words.offsets[doc_idx + 1]]
    return b"".join(
        words.data[start:stop] for start, stop in zip(starts, ends)
    ).decode()
