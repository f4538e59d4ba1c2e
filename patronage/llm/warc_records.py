"""Write pages as WARC 1.1 archives and read records from WARC archives.

All I/O uses Spark's built-in data sources, so archives can be stored on any file system Spark supports.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.llm.batches import map_batches, slice_text_batches
from patronage.llm.tables import deduplicate_by_key
from patronage.plans.joins import lookup_join
from patronage.plans.lineage import materialize

RECORD_SCHEMA = """
    record_id string, record_type string, target_uri string, date string, concurrent_to array<string>,
    refers_to string, http_head string, fields array<struct<name: string, value: string>>,
    payload binary, payload_bytes bigint, payload_digest string, complete boolean, file string"""

# The metadata field that holds a capture's page id.
PAGE_ID_FIELD = "page-id"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = "\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_BATCH_BYTES = 4 << 20

# Spark does not split files that have a codec, so a passthrough codec keeps records from spanning partitions.
# The shaded Hadoop client bundled with Spark reads the codec's setting from the longer, shaded key.
_UNSPLITTABLE_READ_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".warc",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".warc",
}


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> None:
    """Write a request, a response and a metadata record for each ``page_id, url, html`` row, as gzip files.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are deduplicated: only
    the copy with the largest ``page_id`` is stored, and the others get a revisit record that refers to it.
    The metadata record holds the page id. ``path`` must not exist, and ``date`` defaults to the current time.

    Null HTML becomes an empty payload, and HTML is never truncated. A null URL is written as
    ``about:blank``, and line breaks and spaces in a URL are percent-encoded. Empty input produces an
    empty archive. Rows without a ``page_id`` are dropped, the rest are deduplicated by it (see
    :func:`deduplicate_by_key`), and other columns are ignored.
    """
    pages = deduplicate_by_key(
        pages.select("page_id", "html", "url"), "page_id"
    ).selectExpr(
        "page_id",
        r"replace(replace(replace(nvl(url, 'about:blank'), '\r', '%0D'), '\n', '%0A'), ' ', '%20') AS uri",
        "nvl(html, '') AS payload",
        "sha1(nvl(html, '')) AS digest",
    )
    by_digest = pages.where(f"octet_length(payload) >= {min_revisit_bytes}").groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.expr("max(page_id) AS stored_id"), F.expr("count(*) AS n")
    ).where("n > 1")
    with_stored_id = lookup_join(
        pages, materialize(duplicates.drop("n")), "digest", "left"
    )
    captures = with_stored_id.selectExpr(
        _capture_sql((date or datetime.now(UTC)).astimezone(UTC))
    )
    options = {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "lineSep": _BLANK_LINE,
    }
    captures.write.options(**options).text(path)


def read_records(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read the archive file or directory at ``path`` into one :data:`RECORD_SCHEMA` row per record.

    HTTP messages are split into ``http_head`` and ``payload``. The payload's size and hex SHA-1 are
    computed, not taken from the header. A block of WARC fields is also parsed into ``fields``. Bytes
    between records are skipped, truncated records have ``complete`` set to false, and a record without
    an id gets one derived from its file path and position.

    Files named ``*.warc`` or ``*.gz`` are streamed, the latter whether they are compressed per record
    or as a whole. Any other file is loaded in full, so it must fit in a task's memory.

    A truncated gzip file, such as an interrupted download, yields the records before the truncation and
    the partial record if its header is intact. Spark cannot distinguish this from some file system
    failures, so pass ``strict`` for archives that must be complete: any corruption then fails the read.
    """
    compressed = _read_parts(
        spark.read.option("ignoreCorruptFiles", not strict), path, "*.gz"
    )
    uncompressed = _read_parts(
        spark.read.options(**_UNSPLITTABLE_READ_OPTIONS), path, "*.warc"
    )
    other_files = (
        spark.read.format("binaryFile")
        .load(path)
        .where("_metadata.file_name NOT RLIKE '[.](gz|warc)$'")
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, rows in groupby(_rows(batches), itemgetter(0)):
            for records in _parse_file(file_path, map(itemgetter(1), rows)):
                yield pa.record_batch(list(zip(*records)), schema=arrow_schema)

    return map_batches(
        other_files.select("path", "content").union(compressed).union(uncompressed),
        parse_batches,
        RECORD_SCHEMA,
    )


def _read_parts(reader: DataFrameReader, path: str, pattern: str) -> DataFrame:
    """Return the file path and bytes of each chunk delimited by a blank line, in file order."""
    lines = reader.text(path, lineSep=_BLANK_LINE, pathGlobFilter=pattern)
    return lines.select(
        "_metadata.file_path", F.concat("value", F.lit(_BLANK_LINE)).cast("binary")
    )


def _capture_sql(date: datetime) -> str:
    """Build SQL that serializes a page's three records. The writer appends the final blank line."""

    def build_record(
        kind: str, record_type: str, fields: Mapping[str, str], *block: str
    ) -> str:
        header = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id_sql(kind, "page_id"),
            "WARC-Date": f"'{date:%Y-%m-%dT%H:%M:%SZ}'",
            "WARC-Target-URI": "uri",
            **fields,
            "Content-Length": " + ".join(f"octet_length({part})" for part in block),
        }
        header_lines = ", ".join(
            f"concat('{name}: ', {value})" for name, value in header.items()
        )
        return rf"concat_ws('\r\n', 'WARC/1.1', {header_lines}), '\r\n\r\n', {', '.join(block)}"

    def build_attachment(kind: str, content_type: str, block: str) -> str:
        fields = {
            "WARC-Concurrent-To": _record_id_sql("response", "page_id"),
            "Content-Type": f"'{content_type}'",
        }
        return build_record(kind, f"'{kind}'", fields, block)

    request = build_attachment(
        "request",
        "application/http;msgtype=request",
        r"concat('GET ', uri, ' HTTP/1.0\r\n\r\n')",
    )
    metadata = build_attachment(
        "metadata",
        "application/warc-fields",
        rf"concat('{PAGE_ID_FIELD}: ', page_id, '\r\n')",
    )
    is_revisit = "page_id <> stored_id"
    response = build_record(
        "response",
        f"IF({is_revisit}, 'revisit', 'response')",
        {
            "WARC-Payload-Digest": "concat('sha1:', digest)",
            "WARC-Profile": f"IF({is_revisit}, '{REVISIT_PROFILE}', NULL)",
            "WARC-Refers-To": f"IF({is_revisit}, {_record_id_sql('response', 'stored_id')}, NULL)",
            "Content-Type": "'application/http;msgtype=response'",
        },
        r"'HTTP/1.0 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n'",
        r"concat('Content-Length: ', octet_length(payload), '\r\n\r\n')",
        f"IF({is_revisit}, '', payload)",
    )
    return (
        rf"concat({request}, '\r\n\r\n', {metadata}, '\r\n\r\n', {response}) AS records"
    )


def _record_id_sql(kind: str, page_id: str) -> str:
    """Build SQL for a deterministic, name-based UUID, so that a retried task writes the same ids."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return f"regexp_replace(md5(concat('{kind} ', {page_id})), '{uuid_pattern}', '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in slice_text_batches(batches, "content"):
        yield from zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        )


def _parse_file(file_path: str, chunks: Iterable[bytes]) -> Iterator[list[tuple]]:
    """Parse one file and yield its rows in batches of bounded size."""
    rows, batch_bytes = [], 0
    for index, (header, block, is_complete) in enumerate(_split_records(chunks)):
        rows.append(
            (
                *_build_record_row(header, block, f"{file_path}#{index}"),
                is_complete,
                file_path,
            )
        )
        batch_bytes += len(block) + 100 * len(header)
        if batch_bytes >= _BATCH_BYTES:
            yield rows
            rows, batch_bytes = [], 0
    if rows:
        yield rows


def _split_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[list[tuple[str, str]], bytes, bool]]:
    """Yield each record's header fields, its block, and whether the block has its declared length.

    Chunks end at a blank line or at the end of the file, so a header never spans two chunks.
    """
    buffer = bytearray()
    header = None
    content_length = 0
    for chunk in chunks:
        buffer += chunk
        while True:
            if header is None:
                version_match = _VERSION_LINE.search(buffer)
                if (
                    not version_match
                    or (header_end := buffer.find(b"\r\n\r\n", version_match.start()))
                    < 0
                ):
                    buffer.clear()
                    break
                header = _parse_fields(buffer[version_match.end() : header_end])
                raw_length = dict(header).get("content-length", "")
                content_length = int(raw_length) if raw_length.isdecimal() else 0
                del buffer[: header_end + 4]
            if len(buffer) < content_length + 4:
                break
            yield header, bytes(buffer[:content_length]), True
            del buffer[:content_length]
            header = None
    if header is not None:
        block = bytes(buffer).removesuffix(b"\r\n\r\n")[:content_length]
        yield header, block, len(block) == content_length


def _build_record_row(
    header: list[tuple[str, str]], block: bytes, fallback_id: str
) -> tuple:
    header_map = dict(header)
    content_type = header_map.get("content-type", "").lower()
    http_head = None
    payload = block
    if content_type.startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http_head = head.decode(errors="replace")
    return (
        header_map.get("warc-record-id") or fallback_id,
        header_map.get("warc-type", "").lower(),
        header_map.get("warc-target-uri"),
        header_map.get("warc-date"),
        [value for name, value in header if name == "warc-concurrent-to"],
        header_map.get("warc-refers-to"),
        http_head,
        (
            _parse_fields(block)
            if content_type.startswith("application/warc-fields")
            else None
        ),
        payload,
        len(payload),
        hashlib.sha1(payload, usedforsecurity=False).hexdigest(),
    )


def _parse_fields(block: bytes) -> list[tuple[str, str]]:
    """Parse the ``name: value`` lines of a block, lowercasing names and joining folded lines."""
    lines = (
        line.partition(":")
        for line in _LINE_FOLD_PATTERN.sub(" ", block.decode(errors="replace")).split(
            "\r\n"
        )
    )
    return [(name.lower(), value.strip(" \t")) for name, colon, value in lines if colon]
