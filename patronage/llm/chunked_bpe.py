"""Byte-level BPE that encodes a repeated passage once and reuses its tokens across documents.

Content-defined chunking with a rolling hash splits a shared passage into the same chunks regardless
of its position. The texts are scanned three times and never shuffled:

1. Count chunk fingerprints across the corpus and assign each repeated chunk to a single
   partition.
2. Encode each partition's assigned chunks, then join the tokens to every partition that needs them.
3. Assemble each text from cached and newly encoded tokens. A chunk boundary may split a word, so a
   window around each splice point is re-encoded and expanded until its tokens match on both sides.

The output is identical to encoding the whole text with the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from patronage.llm.arrays import (
    to_binary_array,
    compute_fingerprints,
    flatten_bytes,
    lengths_to_offsets,
)
from patronage.llm.tasks import (
    Columns,
    add_batch_columns,
    map_batches,
    resolve_filesystem,
    iter_slices,
    clean_text,
)
from patronage.sources.files import HadoopPath
from patronage.sources.scratch import materialize, create_scratch_dir

# Token ids of this dtype are packed into binary values, which are cheap to cache, slice and concat.
_TOKEN_ID_DTYPE = np.dtype("<i4")
_HASH_WINDOW = 32
_CACHED_WORDS, _LONGEST_CACHED_WORD = 500_000, 32
_WORDS_PER_CALL = 500
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class ByteBPE:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON ``definition``."""

    def __init__(self, definition: str) -> None:
        added_tokens = _validate_definition(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}

        # Visible Latin-1 characters map to their own byte; other bytes use code points from U+0100.
        remapped_bytes = [
            b for b in range(256) if not chr(b).isprintable() or b == ord(" ")
        ]
        to_latin = {256 + index: byte for index, byte in enumerate(remapped_bytes)}
        vocab = self._tokenizer.get_vocab(with_added_tokens=False).items()
        id_to_bytes = {
            i: t.translate(to_latin).encode("latin-1")
            for t, i in vocab
            if i not in added_tokens
        }
        id_to_bytes |= added_tokens
        self._bytes = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)], pa.binary()
        )
        self.lengths = pc.binary_length(self._bytes).to_numpy()

        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            _WHITESPACE_LEAD_BYTES + [token[0] for token in added_tokens.values()]
        ] = False

    def word_breaks(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the byte positions where texts can be split and encoded independently.

        The pre-tokenizer regex always starts a word at the last whitespace before non-whitespace.
        """
        breaks = np.zeros(len(data) + 2, bool)
        is_whitespace = (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        breaks[: len(is_whitespace)] = is_whitespace & self._opens_word.take(data[1:])
        breaks[offsets - 1] = False
        breaks[offsets] = True
        return breaks[:-1]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids, calling the tokenizer only for uncached words."""
        data, offsets = flatten_bytes(texts)
        word_offsets = np.flatnonzero(self.word_breaks(data, offsets))
        words = to_binary_array(data, word_offsets).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        tokens = np.fromiter(
            map(self._known.get, unique_words), object, len(unique_words)
        )
        cache_misses = np.flatnonzero(pd.isna(tokens))
        if len(self._known) + len(cache_misses) > _CACHED_WORDS:
            self._known.clear()
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            tokens[batch_indices] = self._encode_words(unique_words[batch_indices])
        cacheable = cache_misses[
            pc.binary_length(words.dictionary).to_numpy()[cache_misses]
            <= _LONGEST_CACHED_WORD
        ]
        self._known.update(zip(unique_words[cacheable], tokens[cacheable]))
        packed, packed_offsets = flatten_bytes(
            pa.array(tokens, pa.large_binary()).take(words.indices)
        )
        return to_binary_array(
            packed, packed_offsets[np.searchsorted(word_offsets, offsets)]
        )

    def decode(self, ids: np.ndarray, id_offsets: np.ndarray) -> pa.Array:
        """Decode the ``ids`` between consecutive ``id_offsets`` to bytes, skipping unknown ids."""
        unknown_id = len(self._bytes) - 1
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, byte_offsets = flatten_bytes(self._bytes.take(ids))
        return to_binary_array(data, byte_offsets[id_offsets])

    def _encode_words(self, words: np.ndarray) -> np.ndarray:
        encoding = self._tokenizer.encode(
            [word.decode() for word in words],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, _TOKEN_ID_DTYPE)
        id_offsets = np.searchsorted(
            lengths_to_offsets(self.lengths[ids]),
            lengths_to_offsets(list(map(len, words))),
        )
        return to_binary_array(ids, id_offsets * _TOKEN_ID_DTYPE.itemsize).to_numpy(
            zero_copy_only=False
        )


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    chunk_bytes: int = 256,
    read_back: bool = False,
) -> DataFrame:
    """Tokenize the full ``text`` of each row, adding ``token_ids`` and ``n_tokens``.

    ``tokenizer_path`` points to a byte-level BPE definition. Special tokens are recognized in the
    text but never added. ``chunk_bytes`` is the approximate chunk size and does not affect the
    result. With ``read_back``, the ids are also decoded into ``decoded_text`` in the same pass.

    Null and empty texts produce no tokens. Existing columns with the output names are overwritten.
    All other columns and all rows, including duplicates, are preserved.
    """
    definition = _broadcast_definition(docs, tokenizer_path)
    chunk_cache = _encode_shared_chunks(
        docs.select(clean_text().alias("text")), definition, chunk_bytes
    )

    def make_batch_encoder():
        encoder = ChunkEncoder(
            _load_tokenizer(definition.value), chunk_cache.own_rows(), chunk_bytes
        )
        return partial(encoder.columns, read_back=read_back)

    schema = "token_ids array<int>, n_tokens long" + ", decoded_text string" * read_back
    return add_batch_columns(docs, [clean_text()], make_batch_encoder, schema)


def round_trip_matches() -> Column:
    """Return whether a row's ``decoded_text`` equals its cleaned ``text``."""
    return F.col("decoded_text") == clean_text()


def decode_documents(df: DataFrame, tokenizer_path: str | os.PathLike) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, into ``decoded_text``.

    A null list is treated as empty, and null or unknown ids are skipped. Invalid UTF-8, such as at
    the end of a truncated list, is replaced with U+FFFD.
    """
    definition = _broadcast_definition(df, tokenizer_path)

    def decode_batch(ids: pa.Array) -> Columns:
        id_offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        return [
            _load_tokenizer(definition.value).decode(
                ids.flatten().fill_null(-1).to_numpy(), id_offsets
            )
        ]

    decoded = add_batch_columns(
        df, [F.col("token_ids")], lambda: decode_batch, "decoded_text binary"
    )
    return decoded.withColumn("decoded_text", clean_text("decoded_text"))


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return chunk start offsets and the final end offset, never splitting a UTF-8 character.

    A chunk starts where the gear hash of the last 32 bytes is at or below a threshold, unless
    another candidate boundary or the start of a text falls within those bytes.
    """
    hashes = np.random.PCG64(0).random_raw(256).astype(np.uint32).take(data)
    for shift in 2 ** np.arange(5, dtype=np.uint32):
        hashes[shift:] += hashes[: -int(shift)] << shift
    candidates = np.flatnonzero(hashes <= (2**32 - 1) // chunk_bytes)
    candidates = np.union1d(candidates[data[candidates] & 0xC0 != 0x80], offsets)
    return candidates[
        (np.diff(candidates, prepend=0) >= _HASH_WINDOW) | np.isin(candidates, offsets)
    ]


class ChunkEncoder:
    """Encodes texts, reusing precomputed tokens from ``cached_chunks (fingerprint, tokens)``."""

    def __init__(self, bpe: ByteBPE, cached_chunks: pa.Table, chunk_bytes: int) -> None:
        self._bpe, self._chunk_bytes = bpe, chunk_bytes
        self._fingerprints = pd.Index(cached_chunks["fingerprint"].to_numpy())
        self._tokens = cached_chunks["tokens"].cast(pa.large_binary()).combine_chunks()

    def columns(self, texts: pa.Array, read_back: bool = False) -> Columns:
        """Return each text's token ids, token count and, with ``read_back``, decoded text."""
        data, offsets = flatten_bytes(texts)
        draft_ids, splice_offsets = self.draft(data, offsets)
        ids = (
            self._repair(draft_ids, splice_offsets, data, offsets)
            if len(splice_offsets)
            else draft_ids
        )
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._bpe.lengths.take(ids)), offsets
        )
        columns = [pa.LargeListArray.from_arrays(id_offsets, ids), np.diff(id_offsets)]
        return [*columns, self._bpe.decode(ids, id_offsets)] if read_back else columns

    def draft(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Splice cached and newly encoded tokens; return the draft ids and splice byte offsets."""
        chunk_offsets = find_chunk_boundaries(data, offsets, self._chunk_bytes)
        chunks = to_binary_array(data, chunk_offsets)
        cache_indices = self._fingerprints.get_indexer(
            compute_fingerprints(chunks).view(np.int64)
        )
        tokens = self._tokens.take(pa.array(cache_indices, mask=cache_indices < 0))
        # Reuse cached tokens only if they decode to the chunk, so hash collisions are harmless.
        matches_chunk = pc.equal(self._bpe.decode(*_unpack_tokens(tokens)), chunks)
        is_cached = matches_chunk.to_numpy(zero_copy_only=False)

        is_interior = ~np.isin(chunk_offsets, offsets)
        keep_boundary = (
            ~is_interior | np.append(is_cached, False) | np.append(False, is_cached)
        )
        needs_encoding = pa.array(~is_cached[keep_boundary[:-1]])
        encoded = self._bpe.encode(
            to_binary_array(data, chunk_offsets[keep_boundary]).filter(needs_encoding)
        )
        segments = pc.replace_with_mask(
            tokens.filter(keep_boundary[:-1]), needs_encoding, encoded
        )
        return _unpack_tokens(segments)[0], chunk_offsets[keep_boundary & is_interior]

    def _repair(
        self,
        draft_ids: np.ndarray,
        splice_offsets: np.ndarray,
        data: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Re-encode a widening window around each splice until both edge tokens match the draft."""
        token_starts = lengths_to_offsets(self._bpe.lengths.take(draft_ids))
        first_token_indices = np.flatnonzero(
            self._bpe.word_breaks(data, offsets).take(token_starts)
        )
        word_offsets = token_starts[first_token_indices]
        low = np.searchsorted(word_offsets, splice_offsets) - 1
        high = np.searchsorted(word_offsets, splice_offsets, "right")
        while True:
            group_starts = np.flatnonzero(np.append(True, low[1:] >= high[:-1]))
            low = low[group_starts]
            high = np.maximum.reduceat(high, group_starts)
            edges = np.concatenate(
                [[0], np.column_stack([low, high]).ravel(), [len(word_offsets) - 1]]
            )
            is_window = pa.array(np.arange(len(edges) - 1) % 2 == 1)
            reencoded = self._bpe.encode(
                to_binary_array(data, word_offsets[edges]).filter(is_window)
            )
            ids, id_offsets = _unpack_tokens(reencoded)
            widen_left = ids[id_offsets[:-1]] != draft_ids[first_token_indices[low]]
            widen_right = (
                ids[id_offsets[1:] - 1] != draft_ids[first_token_indices[high] - 1]
            )
            widen_left &= ~np.isin(word_offsets[low], offsets)
            widen_right &= ~np.isin(word_offsets[high], offsets)
            if not (widen_left.any() or widen_right.any()):
                segments = to_binary_array(
                    draft_ids, first_token_indices[edges] * _TOKEN_ID_DTYPE.itemsize
                )
                return _unpack_tokens(
                    pc.replace_with_mask(segments, is_window, reencoded)
                )[0]
            low, high = low - widen_left, high + widen_right


class _PartitionTable:
    """A scratch table partitioned by document partition id (``part``); each task reads its own."""

    def __init__(self, df: DataFrame, label: str) -> None:
        spark = df.sparkSession
        self._uri = (HadoopPath(spark, create_scratch_dir(spark, label)) / "rows").uri()
        self._schema = to_arrow_schema(df.drop("part").schema)
        df.repartition("part").write.partitionBy("part").parquet(self._uri)

    def own_rows(self) -> pa.Table:
        fs, path = resolve_filesystem(self._uri)
        selector = FileSelector(
            f"{path}/part={TaskContext.get().partitionId()}", allow_not_found=True
        )
        files = [
            file.path
            for file in fs.get_file_info(selector)
            if file.extension == "parquet"
        ]
        tables = [
            pq.ParquetFile(file, filesystem=fs).read(use_threads=False)
            for file in files
        ]
        return pa.concat_tables(tables) if tables else self._schema.empty_table()


def _encode_shared_chunks(
    texts: DataFrame, definition: Broadcast, chunk_bytes: int
) -> _PartitionTable:
    """Encode each repeated chunk once and store its tokens for every partition that contains it.

    If the partitioning changes between scans, there are fewer cache hits and more chunks are
    encoded locally. The final output is unaffected.
    """

    def iter_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                data, offsets = flatten_bytes(batch["text"][row_slice])
                chunks = to_binary_array(
                    data, find_chunk_boundaries(data, offsets, chunk_bytes)
                )
                yield chunks, compute_fingerprints(chunks).view(np.int64)

    def count_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fingerprint_arrays = [
            np.empty(0, np.int64),
            *(fingerprints for _, fingerprints in iter_chunks(batches)),
        ]
        unique_fingerprints, counts = np.unique(
            np.concatenate(fingerprint_arrays), return_counts=True
        )
        yield unique_fingerprints, np.full(
            len(unique_fingerprints), TaskContext.get().partitionId()
        ), counts

    # Counts are pre-aggregated, so even a frequent chunk has at most one row per input partition.
    fingerprint_window = Window.partitionBy("fingerprint")
    owner = F.min_by("part", F.xxhash64("part", "fingerprint")).over(fingerprint_window)
    shared_chunks = (
        map_batches(texts, count_fingerprints, "fingerprint long, part int, uses long")
        .withColumns({"uses": F.sum("uses").over(fingerprint_window), "owner": owner})
        .where(F.col("uses") > 1)
    )
    shared_chunks = materialize(shared_chunks, "shared-chunks")
    chunk_owners = shared_chunks.where(F.col("part") == F.col("owner")).select(
        "fingerprint", "part"
    )
    assignments = _PartitionTable(chunk_owners, "assigned-chunks")

    def encode_assigned_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        assigned_fingerprints = pd.Index(
            assignments.own_rows()["fingerprint"].to_numpy()
        )
        is_pending = np.append(np.ones(len(assigned_fingerprints), bool), False)
        for chunks, fingerprints in iter_chunks(batches):
            entries, first_indices = np.unique(
                assigned_fingerprints.get_indexer(fingerprints), return_index=True
            )
            to_encode = first_indices[is_pending[entries]]
            is_pending[entries] = False
            yield fingerprints[to_encode], _load_tokenizer(definition.value).encode(
                chunks.take(to_encode)
            )

    encoded = map_batches(
        texts, encode_assigned_chunks, "fingerprint long, tokens binary"
    )
    partition_tokens = shared_chunks.select("fingerprint", "part").join(
        encoded, "fingerprint"
    )
    return _PartitionTable(partition_tokens, "chunk-tokens")


def _unpack_tokens(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(tokens)
    return data.view(_TOKEN_ID_DTYPE), offsets // _TOKEN_ID_DTYPE.itemsize


def _broadcast_definition(df: DataFrame, path: str | os.PathLike) -> Broadcast:
    definition = Path(path).read_text(encoding="utf-8")
    _validate_definition(json.loads(definition))
    return df.sparkSession.sparkContext.broadcast(definition)


def _validate_definition(spec: dict) -> dict[int, bytes]:
    """Check that the tokenizer supports splitting at word breaks and return its added tokens."""
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens") or []
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or spec["normalizer"]
            or spec["model"].get("dropout")
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
    )
    if not is_supported:
        raise ValueError(
            "only byte-level BPE with its standard split and plain added tokens fits"
        )
    return {token["id"]: token["content"].encode() for token in added_tokens}


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> ByteBPE:
    return ByteBPE(definition)
