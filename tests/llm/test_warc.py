"""Tests for reading and writing WARC files. All archives, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import random

import pytest

from patronage.llm.queries import archived_pages
from patronage.llm.queries_sql import ARCHIVED_PAYLOADS
from patronage.llm.warc_captures import assemble_captures
from patronage.llm.warc_records import read_records, write_archives
from tests.llm.support import (
    assert_matches_corpus_sql,
    run_corpus_sql,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(record_type, record_id, *concurrent_to, block=b"", extra=""):
    link_headers = "".join(
        f"WARC-Concurrent-To: {linked_id}\r\n" for linked_id in concurrent_to
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:\r\n {record_id}\r\n{link_headers}{extra}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_round_trip_matches_sql_and_python_reference(spark, corpus_dir):
    archived_df = archived_pages(spark, corpus_dir)
    assert_matches_corpus_sql(archived_df, ARCHIVED_PAYLOADS, corpus_dir)
    pages = run_corpus_sql(
        "SELECT page_id, html FROM pages ORDER BY page_id", corpus_dir
    ).fetchall()
    payloads = {page_id: (html or "").encode() for page_id, html in pages}
    expected = []
    last_id_by_payload = {payload: page_id for page_id, payload in payloads.items()}
    for page_id, payload in payloads.items():
        canonical_id = last_id_by_payload[payload] if len(payload) >= 1000 else page_id
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert_rows_equal(archived_df, expected)


def test_archives_are_well_formed_and_preserve_payloads(spark, tmp_path):
    html = "<p>é</p>\r\n\r\n" * 100
    rows = [
        (1, "x://a b", html),
        (2, None, html),
        (2, None, html),
        (3, "x://c", None),
        (None, "x://d", html),
    ]
    write_archives(
        add_conflicting_columns(
            create_df(spark, PAGES_SCHEMA, rows), "digest", "payload", "uri"
        ),
        str(tmp_path / "out"),
    )

    remaining = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.gz")
    )
    record_types = []
    assert remaining.count(html.encode()) == 1
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert (version, remaining[length : length + 4]) == ("WARC/1.1", b"\r\n\r\n")
        record_types.append(fields["WARC-Type"])
        remaining = remaining[length + 4 :]
    assert sorted(record_types) == ["metadata"] * 3 + ["request"] * 3 + [
        "response",
        "response",
        "revisit",
    ]

    captures_df = assemble_captures(read_records(spark, str(tmp_path / "out")))
    select_exprs = (
        "metadata.fields[0].value",
        "request.http_head",
        "response.record_type",
        "response.payload",
    )
    expected = [
        ("1", "GET x://a%20b HTTP/1.0", "revisit", html.encode()),
        ("2", "GET about:blank HTTP/1.0", "response", html.encode()),
        ("3", "GET x://c HTTP/1.0", "response", b""),
    ]
    assert_rows_equal(captures_df.selectExpr(*select_exprs), expected)


def test_assembles_captures_regardless_of_link_direction(spark, tmp_path):
    binary_payload = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n\r\n\r"
    first_archive = [
        record("warcinfo", "info"),
        record("request", "q1"),
        record("metadata", "m1", "r1"),
        record("response", "r2", block=binary_payload),
        record("revisit", "r3", "q3", extra="WARC-Refers-To: r2\r\n"),
        record("metadata", "late", "r2", extra="WARC-Date: 2021\r\n"),
    ]
    second_archive = [
        record("response", "r1", "q1", "gone", block=b"one"),
        b"stray bytes\r\n\r\n",
        record("request", "q2", "r2"),
        record("request", "q2", "r2"),
        record("metadata", "m2", "r2", extra="WARC-Date: 2020\r\n"),
        record("request", "q3"),
        record("metadata", "m3", "q3"),
        record("revisit", "r4", extra="WARC-Refers-To: gone\r\n"),
        record("request", "alone", "gone"),
    ]
    (tmp_path / "first.warc.gz").write_bytes(
        b"".join(map(gzip.compress, first_archive))
    )
    (tmp_path / "second.warc").write_bytes(b"".join(second_archive))
    captures_df = assemble_captures(
        add_conflicting_columns(
            read_records(spark, str(tmp_path)), "capture_id", "other", "request"
        )
    )
    actual_df = captures_df.select(
        "capture_id", "request.record_id", "metadata.record_id", "response.payload"
    )
    complete_captures = [
        ("r1", "q1", "m1", b"one"),
        ("r2", "q2", "m2", binary_payload),
        ("r3", "q3", "m3", binary_payload),
    ]
    assert_rows_equal(
        actual_df,
        [
            *complete_captures,
            ("r4", None, None, None),
            ("alone", "alone", None, None),
            ("late", None, "late", None),
        ],
    )


def test_truncated_record_is_marked_incomplete(spark, tmp_path):
    content = (
        record("resource", "whole", block=b"abc")
        + record("resource", "cut", block=b"abcdef")[:-6]
    )
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(content))
    actual_df = read_records(spark, str(tmp_path / "cut.warc.gz")).select(
        "record_id", "payload_digest", "complete"
    )
    complete_digest, truncated_digest = (
        hashlib.sha1(payload).hexdigest() for payload in (b"abc", b"abcd")
    )
    assert_rows_equal(
        actual_df, [("whole", complete_digest, True), ("cut", truncated_digest, False)]
    )


def test_uncompressed_archive_is_not_loaded_whole_or_split_mid_record(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.sources.binaryFile.maxLength": "1000",
            "spark.sql.files.maxPartitionBytes": "5000",
        }
    )
    nested_records = record("resource", "inner", block=b"\r\n") * 30
    blocks = {
        str(n): nested_records + random.Random(n).randbytes(2000) + b"\r\n" * (n % 4)
        for n in range(40)
    }
    records = (
        record("resource", record_id, block=block)
        for record_id, block in blocks.items()
    )
    (tmp_path / "large.warc").write_bytes(b"".join(records))
    (tmp_path / "unnamed").write_bytes(record("resource", "small", block=b"abc"))
    assert_rows_equal(
        read_records(spark, str(tmp_path)).select("record_id", "payload"),
        [*blocks.items(), ("small", b"abc")],
    )


def test_recovers_records_from_truncated_gzip_unless_strict(spark, tmp_path):
    records = [
        record("resource", record_id, block=random.Random(record_id).randbytes(50_000))
        for record_id in ("one", "two", "cut")
    ]
    (tmp_path / "as-a-whole.warc.gz").write_bytes(
        gzip.compress(b"".join(records))[:-20_000]
    )
    (tmp_path / "by-record.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))[:-20_000]
    )
    actual_df = read_records(spark, str(tmp_path)).select("record_id", "complete")
    assert_rows_equal(actual_df, 2 * [("one", True), ("two", True), ("cut", False)])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_records(spark, str(tmp_path), strict=True).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "out"))
    assert assemble_captures(read_records(spark, str(tmp_path / "out"))).collect() == []
