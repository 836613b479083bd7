"""Test WARC round trips and bounded-memory reads. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import tracemalloc
import zlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException

from tallywave.llm.warc import (
    PAGE_ARCHIVE_ROUND_TRIP_SQL,
    extract_archived_pages,
    page_archive_round_trip,
    write_warc,
)
from tallywave.llm.warc_chunks import read_warc_chunks, iter_record_chunks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import LARGE_DATA_CONF, assert_rows, configured, list_data_files

PAGE_SCHEMA = "page_id long, url string, html string"


def sha1(payload: bytes) -> str:
    return hashlib.sha1(payload).hexdigest()


def build_resource_record(
    record_id: str, block: bytes, extra_headers: str = ""
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:{record_id}>\r\n{extra_headers}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "salted"])
def test_edge_case_pages_and_skewed_payloads_match_sql(spark, tmp_path, settings):
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    payloads = (
        [*EDGE_CASE_TEXTS, warc_like_payload, "é" * 500, "x" * 999] * 2
        + ["hot " * 300] * 600
        + ["z" * 17_000_000]
    )
    urls = [None, "", "http://example.com/é a\r\nWARC-Type: revisit"]
    pages = [(n - 5, urls[n % 3], html) for n, html in enumerate(payloads)]
    data_dir = write_corpus(spark, tmp_path, pages=pages)
    with configured(spark, settings):
        assert_matches_corpus_sql(
            page_archive_round_trip(spark, data_dir),
            data_dir,
            PAGE_ARCHIVE_ROUND_TRIP_SQL,
        )


def test_each_record_is_a_gzip_member_with_standard_headers(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "http://a.example/", "body"), (2, "http://b.example/", "body")],
        PAGE_SCHEMA,
    )
    write_warc(
        pages_df.coalesce(1),
        f"{tmp_path}/out",
        4,
        captured_at=datetime(2025, 3, 1, tzinfo=timezone.utc),
    )
    (archive,) = list_data_files(tmp_path)
    decompressor = zlib.decompressobj(31)
    revisit = decompressor.decompress(archive.read_bytes()).decode()
    response = gzip.decompress(decompressor.unused_data).decode()

    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    assert response == (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:2:{digest}>\r\n"
        "WARC-Date: 2025-03-01T00:00:00Z\r\nWARC-Target-URI: http://b.example/\r\n"
        f"WARC-Payload-Digest: sha1:{digest}\r\n"
        "Content-Type: application/http; msgtype=response\r\nContent-Length: 82\r\n\r\n"
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    )
    assert f"WARC-Refers-To: <urn:page:2:{digest}>" in revisit and "body" not in revisit
    assert archive.name.endswith(".warc.gz")


def test_chunks_cover_payload_and_include_running_digest(spark, rng, tmp_path):
    payload = ("é" + generate_text(rng, 1000)).encode()[:4000]
    write_warc(
        spark.createDataFrame([(1, None, payload.decode())], PAGE_SCHEMA),
        f"{tmp_path}/a b%20",
    )
    chunks_df = read_warc_chunks(spark, f"{tmp_path}/a b%20", chunk_bytes=1000)
    end_offsets = range(1000, 4001, 1000)
    assert_rows(
        chunks_df.select(
            "chunk_no", "chunk", "bytes_so_far", "digest_so_far", "is_last"
        ),
        [
            (
                end // 1000 - 1,
                payload[end - 1000 : end],
                end,
                sha1(payload[:end]),
                end == 4000,
            )
            for end in end_offsets
        ],
    )
    assert_rows(
        chunks_df.select("stated_digest", "stated_bytes").distinct(),
        [(sha1(payload), 4000)],
    )


def test_large_record_is_streamed_in_bounded_memory(tmp_path):
    (tmp_path / "huge.warc.gz").write_bytes(
        gzip.compress(build_resource_record("huge", bytes(50_000_000)), compresslevel=1)
    )
    tracemalloc.start()
    with gzip.open(tmp_path / "huge.warc.gz") as stream:
        total_bytes = sum(
            len(row["chunk"]) for row in iter_record_chunks(stream, 2**16)
        )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert total_bytes == 50_000_000 and peak_memory < 2_000_000


def test_handles_third_party_truncated_and_corrupt_archives(spark, tmp_path):
    complete_record = build_resource_record(
        "a", b"abc", f"WARC-Payload-Digest: SHA1:{sha1(b'abc')}\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(
        complete_record
        + build_resource_record("b", b"")
        + build_resource_record("c", b"123456")[:-7]
    )
    assert_rows(
        read_warc_chunks(spark, str(tmp_path)).select(
            "record_id", "chunk", "stated_digest", "truncated"
        ),
        [
            ("<urn:a>", b"abc", sha1(b"abc"), False),
            ("<urn:b>", b"", None, False),
            ("<urn:c>", b"123", None, True),
        ],
    )
    (tmp_path / "damaged.warc").write_bytes(b"no archive")
    with pytest.raises(PythonException, match="damaged.warc"):
        read_warc_chunks(spark, str(tmp_path)).count()


def test_tied_and_null_page_ids_are_written_as_response_records(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(page_id, None, "same") for page_id in (1, 2, 2, None)], PAGE_SCHEMA
    )
    write_warc(
        with_conflicting_columns(pages_df, "text", "original", "content_key"),
        f"{tmp_path}/out",
        min_revisit_bytes=1,
    )
    archived_df = extract_archived_pages(
        read_warc_chunks(spark, f"{tmp_path}/out")
    ).select("page_id", "record_type", "refers_to")
    assert_rows(
        archived_df,
        [
            (1, "revisit", 2),
            (2, "response", None),
            (2, "response", None),
            (None, "response", None),
        ],
    )


def test_sample_pages_match_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        page_archive_round_trip(spark, sample_dir),
        sample_dir,
        PAGE_ARCHIVE_ROUND_TRIP_SQL,
    )
