"""Read and write web archives (WARC 1.1) as DataFrames of payload chunks.

Each record has one row per payload chunk, or a single row if the payload is empty:

``record_id, chunk_no``  the record ID and zero-based chunk index
``header``               the record's raw WARC header fields; see :func:`field`
``http_head``            the HTTP status line and headers preceding the payload, if any
``data``                 the chunk's bytes

The reader adds ``bytes_so_far`` and ``digest_so_far`` (the cumulative length and base32 SHA-1 of
the payload through the current chunk) and ``is_last``. The reader and writer buffer at most one
batch of chunks, so a record may be larger than a task's memory.
"""

from __future__ import annotations

import base64
import hashlib
import io
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.tasks import Columns, map_batches, resolve_filesystem, clean_text
from patronage.operators.skew import join_skewed_to_summary
from patronage.sources.files import HadoopPath
from patronage.sources.scratch import materialize

# Small enough that a stored chunk table can be read back in batches of thousands of rows.
CHUNK_BYTES = 2**16

_READ_SCHEMA = (
    "record_id string, chunk_no long, header string, http_head binary, data binary, "
    "bytes_so_far long, digest_so_far string, is_last boolean"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_HEADER_FIELD_PATTERN = re.compile(r"^([^:\s]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_MAX_HEADER_BYTES = 2**20
_BATCH_BYTES = 2**22


class WarcError(ValueError):
    """Raised when an archive is corrupt or a record's chunks are missing or inconsistent."""


def field(name: str) -> Column:
    """Extract the named field from the ``header`` column, returning null if it is missing."""
    pattern = rf"(?i)(?:^|\n){re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.get(F.regexp_extract_all("header", F.lit(pattern)), 0)


def build_page_records(
    pages_df: DataFrame,
    captured_at: datetime = datetime(1970, 1, 1),
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunk table with one WARC record per row of ``pages_df (page_id, url, html)``.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the row with the lowest page ID (nulls last, ties
    broken by URL) becomes a ``response``, and the rest, including duplicates of that row, become
    ``revisit`` records that reference it.

    The page ID is stored in the ``Page-ID`` header field. Missing URLs are written as
    ``about:blank``, and line breaks in URLs are percent-encoded. ``captured_at`` is in UTC. Extra
    columns are ignored.
    """
    url = F.coalesce(F.nullif(clean_text("url"), F.lit("")), F.lit("about:blank"))
    url = F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    df = pages_df.select("page_id", url.alias("url"), payload.alias("payload"))
    df = df.withColumns(
        {"size": F.length("payload"), "checksum": F.xxhash64("payload")}
    )
    capture_key = F.concat_ws(" ", clean_text("page_id"), "size", "checksum", "url")
    df = df.withColumn("record_id", _make_record_id(capture_key))

    chunk_starts = F.sequence(
        F.lit(1), F.greatest("size", F.lit(1)), F.lit(chunk_bytes)
    )
    payload_chunks = F.transform(
        chunk_starts, lambda start: F.substring("payload", start, chunk_bytes)
    )
    chunks_df = df.select(
        "record_id", F.posexplode_outer(payload_chunks).alias("chunk_no", "data")
    )
    # Only responses keep their original record ID, so revisits get no payload from the left join.
    records_df = _assign_record_types(df, min_revisit_bytes).join(
        chunks_df, "record_id", "left"
    )

    is_revisit = F.col("refers_to").isNotNull()
    http_head = F.concat(
        F.lit(_HTTP_HEAD), F.col("size").cast("string"), F.lit("\r\n\r\n")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.col("digest"),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_head)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return records_df.select(
        "record_id",
        F.coalesce("chunk_no", F.lit(0)).cast("long").alias("chunk_no"),
        F.concat_ws("\r\n", *header_lines).alias("header"),
        http_head.cast("binary").alias("http_head"),
        F.coalesce("data", F.lit(b"")).alias("data"),
    )


def sort_record_chunks(chunks_df: DataFrame) -> DataFrame:
    """Repartition by record ID and sort so that each record's chunks are contiguous and in order.

    Null ``header``, ``http_head`` and ``data`` values become empty, and a null ``chunk_no`` becomes
    0. A null ``record_id`` is replaced with a hash of the header.
    """
    filled_df = chunks_df.select(
        F.coalesce("record_id", F.sha2("header", 256)).alias("record_id"),
        F.coalesce("chunk_no", F.lit(0)).alias("chunk_no"),
        clean_text("header").alias("header"),
        *(F.coalesce(name, F.lit(b"")).alias(name) for name in ("http_head", "data")),
    )
    return filled_df.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )


def write_archives(
    chunks_df: DataFrame, folder: str | os.PathLike, level: int = 3
) -> list[str]:
    """Append a chunk table to ``folder`` as ``.warc.gz`` files and return the new file names.

    Each record is a separate gzip member, compressed at ``level``. Rows may be unordered or
    duplicated; a missing chunk raises :class:`WarcError`. Tasks write to a staging directory and
    only files from successful attempts are committed, so executor loss leaves no partial or
    duplicate records. Nulls are handled as in :func:`sort_record_chunks`. A record without a header
    has no Content-Length and also raises :class:`WarcError`.
    """
    target_dir = HadoopPath(chunks_df.sparkSession, folder)
    staging_dir = target_dir.staging()
    staging_dir.make()
    sorted_df = sort_record_chunks(chunks_df)
    files_df = map_batches(
        sorted_df, partial(_write_archive, staging_dir.uri(), level), "name string"
    )
    file_names = sorted(row.name for row in files_df.collect())
    for file_name in file_names:
        staging_dir.move(file_name, target_dir)
    return file_names


def read_archives(
    spark: SparkSession, path: str | os.PathLike, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files at ``path`` into a chunk table.

    The result is empty if no files match. Each file is streamed by a single task. A corrupt or
    truncated file fails the job.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    paths_df = reader.load(os.fspath(path)).select("path")
    return map_batches(paths_df, partial(_read_archives, chunk_bytes), _READ_SCHEMA)


def build_page_index(chunks_df: DataFrame) -> DataFrame:
    """Build an index of archived pages from the output of :func:`read_archives`.

    ``payload_bytes`` and ``payload_digest`` are computed from the stored payload. A revisit takes
    them from the response it references, whose page ID is ``refers_to``. ``intact`` is true if the
    declared digest matches the computed one. These columns are null for a revisit whose response
    is missing. The result has one row per stored record; duplicate responses do not fan out the
    join.
    """
    records_df = chunks_df.filter("is_last").select(
        "record_id",
        field("Page-ID").try_cast("long").alias("page_id"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Payload-Digest").alias("declared"),
        field("WARC-Refers-To").alias("holder"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        (F.col("chunk_no") + 1).alias("n_chunks"),
    )
    records_df = materialize(
        records_df.filter(F.col("record_type").isin("response", "revisit")), "records"
    )
    payload_cols = ("payload_bytes", "payload_digest", "n_chunks")
    is_response = F.col("record_type") == "response"
    responses_df = records_df.filter(is_response)
    revisits_df = records_df.filter(~is_response).drop(*payload_cols)
    response_metadata = F.min(
        F.struct(F.col("page_id").alias("refers_to"), *payload_cols)
    ).alias("held")
    lookup_df = responses_df.groupBy(F.col("record_id").alias("holder")).agg(
        response_metadata
    )
    revisits_df = join_skewed_to_summary(
        revisits_df, lookup_df.select("holder", "held.*"), ["holder"], "left"
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_chunks",
        (F.col("declared") == F.concat(F.lit("sha1:"), "payload_digest")).alias(
            "intact"
        ),
    )


def read_chunks(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Parse an uncompressed WARC stream incrementally, yielding one row per chunk."""
    while version := stream.readline(_MAX_HEADER_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise WarcError(f"a record starts with {version[:40]!r}")
        header = (
            _read_header(stream, _MAX_HEADER_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        )
        fields = {
            name.lower(): value.strip()
            for name, value in _HEADER_FIELD_PATTERN.findall(header)
        }
        record_id = fields.get("warc-record-id")
        content_length = fields.get("content-length", "")
        if not content_length.isdecimal():
            raise WarcError(f"record {record_id} has no length")
        is_http = fields.get("content-type", "").startswith("application/http")
        http_head = (
            _read_header(stream, min(int(content_length), _MAX_HEADER_BYTES))
            if is_http
            else b""
        )

        payload_size = int(content_length) - len(http_head)
        bytes_read = 0
        hasher = hashlib.sha1()
        for chunk_no in count():
            read_size = min(chunk_bytes, payload_size - bytes_read)
            if len(data := stream.read(read_size)) < read_size:
                raise WarcError(f"record {record_id} is cut off")
            hasher.update(data)
            bytes_read += read_size
            digest = base64.b32encode(hasher.digest()).decode()
            yield record_id, chunk_no, header, http_head, data, bytes_read, digest, bytes_read == payload_size
            if bytes_read == payload_size:
                break


def _make_record_id(name: Column) -> Column:
    """Build a record ID as a name-based UUID so that it is stable across task retries."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _hex_to_base32(sha1_col: str) -> Column:
    """Convert a column of 40-digit hex digests to base32, five bytes at a time."""
    parts = (
        F.lpad(F.conv(F.substring(sha1_col, pos, 10), 16, 32), 8, "0")
        for pos in (1, 11, 21, 31)
    )
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return F.translate(F.concat(*parts), digits, alphabet)


def _assign_record_types(df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per record, without payloads. Revisits get ``refers_to`` and a new ID."""
    # SHA-1 is vulnerable to collision attacks, so the deduplication key includes a second hash.
    dedup_keys = ["sha1", "size", "checksum"]
    captures_df = df.withColumn("sha1", F.sha1("payload"))
    captures_df = captures_df.groupBy(
        "record_id", "page_id", "url", *dedup_keys
    ).count()
    captures_df = materialize(captures_df, "captures")
    canonical_id = F.min(
        F.struct(F.col("page_id").isNull(), "page_id", "url", "record_id")
    ).record_id
    canonical_df = captures_df.groupBy(*dedup_keys).agg(canonical_id.alias("first"))

    records_df = join_skewed_to_summary(captures_df, canonical_df, dedup_keys)
    records_df = records_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("count")))
    )
    should_dedup = (F.col("size") >= min_revisit_bytes) & (
        F.col("record_id") != F.col("first")
    )
    refers_to = F.when(should_dedup, F.col("first")).when(
        F.col("copy") > 1, F.col("record_id")
    )
    revisit_id = _make_record_id(F.concat_ws(" ", "record_id", "copy"))
    record_id = F.when(refers_to.isNull(), F.col("record_id")).otherwise(revisit_id)
    # A non-nullable record ID lets Spark reuse the payload join's shuffle in the writer.
    return records_df.select(
        F.coalesce(record_id, F.lit("")).alias("record_id"),
        refers_to.alias("refers_to"),
        F.concat(F.lit("sha1:"), _hex_to_base32("sha1")).alias("digest"),
        "page_id",
        "url",
        "size",
    )


def _write_archive(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows = chain.from_iterable(
        zip(*(column.to_numpy(zero_copy_only=False) for column in batch.columns))
        for batch in batches
    )
    if (first_row := next(rows, None)) is None:
        return
    fs, path = resolve_filesystem(folder)
    file_name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
    with fs.open_output_stream(f"{path}/{file_name}", None, _BATCH_BYTES) as archive:
        for _, record_rows in groupby(chain([first_row], rows), itemgetter(0)):
            compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
            for part in _serialize_record(record_rows):
                archive.write(compressor.compress(part))
            archive.write(compressor.flush())
    yield [[file_name]]


def _serialize_record(rows: Iterator[tuple]) -> Iterator[bytes]:
    """Yield the serialized bytes of one record. ``rows`` must be sorted by chunk number."""
    next_chunk_no = payload_size = 0
    for record_id, chunk_no, header, http_head, data in rows:
        if chunk_no > next_chunk_no:
            raise WarcError(f"record {record_id} lacks chunk {next_chunk_no}")
        if chunk_no == next_chunk_no:
            if next_chunk_no == 0:
                yield f"WARC/1.1\r\n{header}\r\n\r\n".encode() + http_head
            yield data
            next_chunk_no = next_chunk_no + 1
            payload_size = payload_size + len(data)
    if not re.search(
        rf"(?im)^content-length:\s*0*{len(http_head) + payload_size}\s*$", header
    ):
        raise WarcError(f"the chunks of record {record_id} do not add up to its length")
    yield b"\r\n\r\n"


def _read_archives(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        fs, path = resolve_filesystem(uri)
        with io.BufferedReader(fs.open_input_stream(path), 2**18) as archive:
            for row in read_chunks(archive, chunk_bytes):
                rows.append(row)
                buffered_bytes += sum(map(len, row[2:5]))
                if buffered_bytes >= _BATCH_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)
