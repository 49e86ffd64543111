"""Tests for lossless WARC round trips and chunked reads. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import io
import re
import tracemalloc
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from patronage.llm import queries, warc
from tests.llm.support import get_executed_plan

PAGES_SCHEMA = "page_id long, url string, html string"
BODY_WITH_WARC_HEADERS = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 9
ROWS = [
    (4, "http://a.example/", BODY_WITH_WARC_HEADERS),
    (2, "http://b.example/\r\nWARC-Type: revisit", BODY_WITH_WARC_HEADERS),
    (None, "http://c.example/", BODY_WITH_WARC_HEADERS),
    (7, None, None),
    (8, "", ""),
    (9, "http://d.example/é", "x" * 128),
    (9, "http://d.example/é", "x" * 128),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "odd %20name"
    pages = spark.createDataFrame(ROWS, PAGES_SCHEMA)
    pages = pages.withColumns(
        {name: F.lit("x") for name in ("record_id", "size", "payload")}
    )
    warc.write_archives(warc.build_page_records(pages, chunk_bytes=64), archive_dir)
    return archive_dir


def test_duplicate_payloads_become_revisits_of_smallest_page_id(spark, archives):
    actual = (
        warc.build_page_index(warc.read_archives(spark, archives))
        .drop("n_chunks")
        .collect()
    )
    expected = []
    for (page_id, _, html), refers_to in zip(ROWS, [2, None, 2, None, 7, None, 9]):
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        expected.append(
            (page_id, len(payload), digest(payload), record_type, refers_to, True)
        )
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_output_files_are_valid_warc(archives):
    content = b"".join(gzip.decompress(f.read_bytes()) for f in archives.glob("*.gz"))
    ids = set()
    assert content.count(BODY_WITH_WARC_HEADERS.encode()) == 1
    while content:
        header, _, rest = content.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert (
            rest.startswith(b"HTTP/1.1 200")
            and rest[length : length + 4] == b"\r\n\r\n"
        )
        assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
        ids.add(fields["WARC-Record-ID"])
        content = rest[length + 4 :]
    assert len(ids) == len(ROWS)


def test_each_chunk_has_running_digest(spark, archives):
    chunks = warc.read_archives(spark, archives, chunk_bytes=50).filter(
        warc.field("page-id") == "2"
    )
    rows = chunks.orderBy("chunk_no").collect()
    payload = BODY_WITH_WARC_HEADERS.encode()
    assert (
        b"".join(row.data for row in rows) == payload
        and max(len(r.data) for r in rows) == 50
    )
    assert all(row.digest_so_far == digest(payload[: row.bytes_so_far]) for row in rows)
    assert [row.is_last for row in rows] == [False] * (len(rows) - 1) + [True]


def test_chunk_table_round_trips(spark, archives, tmp_path):
    chunks = warc.read_archives(spark, archives, chunk_bytes=7)
    warc.write_archives(chunks.orderBy(F.desc("chunk_no")), tmp_path)
    reloaded = warc.read_archives(spark, tmp_path, chunk_bytes=7)
    assert sorted(reloaded.collect()) == sorted(chunks.collect())


@pytest.mark.parametrize("lost", ["chunk_no = 1", "chunk_no > 1"])
def test_failed_write_commits_no_output(spark, archives, tmp_path, lost):
    chunks = warc.read_archives(spark, archives, chunk_bytes=7).filter(f"NOT {lost}")
    with pytest.raises(PythonException, match="WarcError"):
        warc.write_archives(chunks, tmp_path)
    assert warc.read_archives(spark, tmp_path).collect() == []


def test_reads_large_record_with_bounded_memory(tmp_path):
    size = 64 * 2**20
    with open(tmp_path / "big.warc", "w+b") as archive:
        archive.write(
            b"WARC/1.0\r\nWARC-Record-ID: <a>\r\nContent-Length: %d\r\n\r\n" % size
        )
        archive.truncate(archive.tell() + size)
        archive.seek(0)
        tracemalloc.start()
        cumulative_sizes = [row[5] for row in warc.read_chunks(archive)]
        peak_memory = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert cumulative_sizes[-1] == size and peak_memory < 4 * warc.CHUNK_BYTES


@pytest.mark.parametrize(
    "damaged",
    [
        b"<html>",
        b"WARC/1.1\r\nA: b\r\n\r\n",
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc",
    ],
)
def test_corrupt_archive_raises_warc_error(damaged):
    with pytest.raises(warc.WarcError):
        list(warc.read_chunks(io.BytesIO(damaged)))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark):
    records = warc.build_page_records(
        spark.createDataFrame(ROWS[:5], PAGES_SCHEMA), min_revisit_bytes=1
    )
    record_types = dict(
        records.select(warc.field("Page-ID"), warc.field("WARC-Type")).collect()
    )
    assert {
        page_id
        for page_id, record_type in record_types.items()
        if record_type == "response"
    } == {"2", "7", "8"}


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        warc.write_archives(
            warc.build_page_records(spark.createDataFrame([], PAGES_SCHEMA)), tmp_path
        )
        == []
    )
    assert warc.build_page_index(warc.read_archives(spark, tmp_path)).collect() == []


def test_archived_pages_includes_every_page(spark, small):
    pages = queries.read_corpus_table(spark, small, "pages").collect()
    actual = {
        row.page_id: row.payload_digest
        for row in queries.archived_pages(spark, small).collect()
    }
    assert actual == {page.page_id: digest(page.html.encode()) for page in pages}


def test_pages_archived_twice_are_indexed_once_per_record(spark, tmp_path):
    rows = [(1, "http://a.example/", "same"), (2, "http://b.example/", "same")]
    chunks = warc.build_page_records(spark.createDataFrame(rows, PAGES_SCHEMA))
    for _ in range(2):
        warc.write_archives(chunks, tmp_path)
    index = warc.build_page_index(warc.read_archives(spark, tmp_path))
    actual = sorted(
        index.select("page_id", "record_type", "refers_to", "payload_bytes").collect()
    )
    assert actual == [(1, "response", None, 4)] * 2 + [(2, "revisit", 1, 4)] * 2


def test_nulls_in_chunk_table_do_not_drop_records(spark, tmp_path):
    schema = (
        "record_id string, chunk_no long, header string, http_head binary, data binary"
    )
    rows = [
        (None, 0, "WARC-Target-URI: a\r\nContent-Length: 3", b"", b"one"),
        (None, 0, "WARC-Target-URI: b\r\nContent-Length: 3", b"", b"two"),
        ("c", None, "WARC-Target-URI: c\r\nContent-Length: 0", None, None),
    ]
    warc.write_archives(spark.createDataFrame(rows, schema), tmp_path)
    actual = warc.read_archives(spark, tmp_path).select(
        warc.field("WARC-Target-URI"), "data"
    )
    assert sorted(actual.collect()) == [("a", b"one"), ("b", b"two"), ("c", b"")]
    with pytest.raises(PythonException, match="WarcError"):
        warc.write_archives(
            spark.createDataFrame([("d", 0, None, b"", b"")], schema), tmp_path
        )


def test_writer_reuses_payload_join_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_executed_plan(
        warc.sort_record_chunks(
            warc.build_page_records(session.createDataFrame(ROWS, PAGES_SCHEMA))
        )
    )
    assert "Join" in plan and "Exchange" not in plan.partition("Join")[0]
