"""Tests for WARC files: round trips, third-party archives and predicate pushdown on headers."""

import gzip
import io
import re
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from tests.llm.support import EDGE_CASE_TEXTS, query_duckdb, write_tables
from tests.support import assert_matches, collect_sorted_rows
from wardscore.llm.definitions import ARCHIVED_PAGES
from wardscore.llm.queries import archived_pages
from wardscore.llm.warc import archive_pages, read_warc
from wardscore.llm.warc_records import (
    CorruptArchiveError,
    Record,
    encode_record,
    read_records,
)
from wardscore.llm.warc_source import WarcReader, WarcWriter
from wardscore.operators.frames import from_rows


def make_external_record(record_type, block, *headers):
    """Build a synthetic WARC record as a third-party tool would write it."""
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *headers,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


HTTP = "Content-Type: application/http; msgtype=response"
GZIPPED_BODY = gzip.compress(b"hello")
CHUNKED_RESPONSE = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n%x\r\n%b\r\n0\r\n\r\n"
CRAWL_RECORDS = [
    make_external_record("warcinfo", b"software: none", "Note: folded", "\tline"),
    make_external_record(
        "response",
        CHUNKED_RESPONSE % (len(GZIPPED_BODY), GZIPPED_BODY),
        HTTP,
        "WARC-Target-URI: http://a.example/",
    ),
    make_external_record(
        "response",
        b"HTTP/1.1 404 No\r\n\r\nWARC/1.0\r\n",
        HTTP,
        "WARC-Target-URI: http://b.example/",
    ),
]


def test_edge_case_pages_match_sql_definition(spark, tmp_path):
    embedded_record = make_external_record("response", b"x" * 100).decode()
    texts = [
        *EDGE_CASE_TEXTS,
        "y" * 99,
        "é" * 50,
        embedded_record,
        "z" * 3_000_000,
    ] * 2 + ["hot " * 50] * 30
    pages = [
        (100 - i, None if i % 3 else "http://a.example/\r\nWARC-Type: x", html)
        for i, html in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, pages=pages)
    assert_matches(
        archived_pages(spark, data_dir), query_duckdb(data_dir, ARCHIVED_PAGES)
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert archived_pages(spark, write_tables(tmp_path)).collect() == []


def test_revisit_record_references_original_response_and_has_no_payload(
    spark, tmp_path
):
    rows = [
        (1, "u:1", "same", 0),
        (1, "u:1", "same", 0),
        (2, "u:2", "same", 0),
        (None, "u:3", "same", 0),
    ]
    pages_df = from_rows(
        spark, rows, "page_id long, url string, html string, digest int"
    )
    archive_pages(
        pages_df, str(tmp_path / "a b"), datetime(2024, 9, 1), min_revisit_bytes=4
    )
    columns = ("target_uri", "record_type", "payload", "record_id", "refers_to")
    original, duplicate, revisit, null_id_row = collect_sorted_rows(
        read_warc(spark, str(tmp_path / "a b")), *columns
    )
    assert original == duplicate
    assert (original[1:3], null_id_row[1:3]) == (("response", b"same"),) * 2
    assert (revisit[1], revisit[2], revisit[4]) == ("revisit", b"", original[3])


def test_header_predicates_are_pushed_down(spark, tmp_path, plan_of):
    (tmp_path / "crawl.warc").write_bytes(b"".join(CRAWL_RECORDS))
    filtered_df = read_warc(
        spark,
        str(tmp_path),
        where="record_type = 'response' AND target_uri NOT LIKE 'http://b.%'",
    )
    assert not re.search(r"Filter .*(record_type|target_uri)", plan_of(filtered_df))
    assert collect_sorted_rows(filtered_df, "payload") == [(b"hello",)]


def test_filters_on_same_dataframe_are_independent(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(b"".join(CRAWL_RECORDS))
    crawl_df = read_warc(spark, str(tmp_path), ["http_status"])
    assert collect_sorted_rows(
        crawl_df.filter("http_status = 200").union(crawl_df.filter("http_status > 300"))
    ) == [(200,), (404,)]
    assert collect_sorted_rows(crawl_df) == [(200,), (404,), (None,)]


@pytest.mark.parametrize(
    "parts",
    [
        CRAWL_RECORDS,
        [gzip.compress(b"".join(CRAWL_RECORDS))],
        list(map(gzip.compress, CRAWL_RECORDS)),
    ],
)
def test_reads_third_party_archives(parts):
    file = io.BytesIO(b"".join(parts))
    actual = [
        (record.headers.get("note"), record.http_status, record.payload())
        for record in read_records(file)
    ]
    assert actual == [
        ("folded line", None, b"software: none"),
        (None, 200, b"hello"),
        (None, 404, b"WARC/1.0\r\n"),
    ]


def test_reader_packs_files_into_partitions_and_skips_unneeded_payloads(
    spark, tmp_path, monkeypatch
):
    for name in ("a.warc", "b.warc", "c.warc", "d.warc.open"):
        (tmp_path / name).write_bytes(b"".join(CRAWL_RECORDS))
    decoded_statuses = []
    monkeypatch.setattr(
        Record,
        "payload",
        lambda record: decoded_statuses.append(record.http_status) or b"",
    )
    for schema, expected in [("http_status int", []), ("payload binary", [404] * 3)]:
        options = {
            "path": str(tmp_path),
            "partition_bytes": 2 * len(b"".join(CRAWL_RECORDS)),
        }
        reader = WarcReader(options, StructType.fromDDL(schema))
        payload_filter = ds.IsNotNull(("payload",))
        assert reader.pushFilters(
            [ds.Not(ds.EqualTo(("http_status",), 200)), payload_filter]
        ) == [payload_filter]
        assert [
            sum(map(len, reader.read(partition))) for partition in reader.partitions()
        ] == [2, 1]
        assert decoded_statuses == expected


# These archives are intentionally corrupted.
@pytest.mark.parametrize(
    "content",
    [
        CRAWL_RECORDS[0][:-9],
        b"junk\n",
        b"WARC/1.0\r\n\r\n",
        encode_record({}, b"x", 1)[:-1],
    ],
)
def test_corrupt_archive_raises(content):
    with pytest.raises(CorruptArchiveError):
        list(read_records(io.BytesIO(content)))


def test_only_committed_task_attempt_is_visible(tmp_path):
    writer = WarcWriter({"path": str(tmp_path), "file_bytes": 1})
    batch = pa.record_batch({"record_type": ["resource"] * 2, "payload": [b"a", b"b"]})
    _ = writer.write(iter([batch]))
    second_attempt = writer.write(iter([batch]))
    assert not list(tmp_path.glob("*.warc.gz"))
    writer.commit([second_attempt])
    contents = sorted(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert contents == [
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 1\r\n\r\n%c\r\n\r\n" % c
        for c in b"ab"
    ]
