"""Write web pages to WARC 1.1 archives with payload deduplication, and list the archived records."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.llm.batches import prepare_workers, slice_text_batches
from tallywave.llm.columns import sanitize_utf8
from tallywave.llm.tables import load_corpus_table
from tallywave.llm.warc_chunks import read_warc_chunks
from tallywave.plans.joins import lookup_join
from tallywave.sources.files import Files
from tallywave.sources.workspace import Workspace

# Standard WARC profile for a revisit record whose payload digest matches an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
# A gzip member ends with its uncompressed size in little-endian order, so the last byte is zero below 16 MiB.
_MEMBER_BYTES = 2**23
_GZIP_FORMAT = 31


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compression_level: int = 1,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory, one archive per task.

    The payload is the UTF-8 encoded html, or empty if it is null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id gets a response record and its duplicates get revisit records. Rows tied
    for that id and rows with a null id are written as responses. A null url becomes ``about:blank``; spaces and control
    characters in a url are percent-encoded. Other columns are ignored, and empty input produces an empty archive.

    Each record is compressed as one gzip member, or several if it is very large. Members are written with Spark's text
    writer, using their trailing zero byte as the line separator, so its commit protocol discards failed task output.
    """
    prepare_workers(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long"), sanitize_utf8("url"), payload.alias("text")
    )
    # WARC headers use SHA-1, but it has known collisions, so deduplicate on SHA-256.
    rows = rows.withColumn(
        "content_key",
        F.when(F.length("text") >= min_revisit_bytes, F.unhex(F.sha2("text", 256))),
    )
    groups = rows.where("content_key IS NOT NULL").groupBy("content_key")
    originals = groups.agg(
        F.nullif(F.max("page_id"), F.min("page_id")).alias("original")
    ).dropna()
    rows = lookup_join(rows, originals, ["content_key"], "left")
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            records = (
                _build_record(date, *row)
                for row in zip(*(values.to_pylist() for values in batch.columns))
            )
            members = [
                member
                for head, body in records
                for member in _iter_gzip_members(head, body, compression_level)
            ]
            yield pa.record_batch(
                {"member": pa.array([member[:-1] for member in members], pa.binary())}
            )

    records = rows.selectExpr(
        "page_id", "url", "text", "if(page_id < original, original, NULL) AS original"
    )
    records.mapInArrow(compress_batches, "member binary").selectExpr(
        "string(member)"
    ).write.text(output_dir, "none", lineSep="\0")
    files = Files(pages.sparkSession)
    part_files = files.matches(f"{output_dir}/part-*.txt")
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                files.rename,
                part_files,
                [f"{path.removesuffix('.txt')}.warc.gz" for path in part_files],
            )
        )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
) -> tuple[bytes, bytes]:
    """Return a record's encoded WARC and HTTP headers, and its body (empty for a revisit)."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = payload if original_id is None else b""
    warc_headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + len(body),
    }
    if original_id is not None:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_id, digest),
        }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in warc_headers.items()
    )
    return f"WARC/1.1\r\n{header_lines}\r\n{http_headers}".encode(), body


def _iter_gzip_members(head: bytes, body: bytes, level: int) -> Iterator[bytes]:
    """Compress a record into gzip members without copying a large body."""
    parts = [head, memoryview(body), b"\r\n\r\n"]
    for part in [b"".join(parts)] if sum(map(len, parts)) <= _MEMBER_BYTES else parts:
        for offset in range(0, len(part), _MEMBER_BYTES):
            yield zlib.compress(
                part[offset : offset + _MEMBER_BYTES], level, _GZIP_FORMAT
            )


def extract_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per record written by :func:`write_warc`, using only its last chunk to avoid a shuffle.

    ``payload_bytes`` and ``payload_digest`` are computed from the payload for a response. For a revisit they come from
    the headers and describe the original payload. ``refers_to`` is the id of the page that a revisit references.
    """

    def parse_page_id(column: str) -> str:
        return (
            f"try_cast(regexp_extract({column}, '^<urn:page:(-?[0-9]+):', 1) AS long)"
        )

    return chunks.where(
        "is_last AND record_type IN ('response', 'revisit')"
    ).selectExpr(
        f"{parse_page_id('record_id')} AS page_id",
        "if(record_type = 'revisit', stated_bytes, bytes_so_far) AS payload_bytes",
        "if(record_type = 'revisit', stated_digest, digest_so_far) AS payload_digest",
        "record_type",
        f"{parse_page_id('refers_to')} AS refers_to",
    )


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, writing duplicate payloads as revisits, then read back and list the records."""
    archive_dir = Workspace(spark, "page-archive").path("archives")
    write_warc(load_corpus_table(spark, data_dir, "pages"), archive_dir)
    return extract_archived_pages(
        read_warc_chunks(spark, archive_dir, chunk_bytes=2**16)
    )


PAGE_ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
