"""Read WARC archives (ISO 28500) as a DataFrame of chunks, without loading whole records into memory.

Each task streams its files through a small buffer and splits every payload into rows of bounded size, keyed by
record id and chunk number. Each row includes the payload's cumulative length and running SHA-1, so a record's last
row describes the whole payload, and consumers can verify any prefix without reassembling it.
"""

import base64
import hashlib
import io
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywave.shipping import ship_package

CHUNK_SCHEMA = """
    archive string, record_id string, record_type string, target_uri string, refers_to string,
    stated_digest string, stated_bytes long,
    chunk_no long, chunk binary, bytes_so_far long, digest_so_far string, is_last boolean, truncated boolean"""

_GZIP_MAGIC = b"\x1f\x8b"
_MAX_HEADER_BYTES = 2**22
_BATCH_BYTES = 2**22


def read_warc_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = 2**20
) -> DataFrame:
    """Read the uncompressed or gzipped archives under ``path`` into a DataFrame of chunks with CHUNK_SCHEMA.

    The payload is the record's content block without any HTTP headers. An empty payload yields one empty chunk.
    ``stated_digest`` (hex, if it is a SHA-1) and ``stated_bytes`` come from the headers and are the only payload
    information in a revisit. If an uncompressed archive ends mid-payload, the last chunk is marked ``truncated``; other
    corruption raises an error naming the file. Any filesystem that both Spark and PyArrow can read is supported.
    """
    ship_package(spark)
    schema = StructType.fromDDL(CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (
            archive for batch in batches for archive in batch["archive"].to_pylist()
        ):
            for row in _iter_archive_rows(archive, chunk_bytes):
                rows.append(row)
                buffered_bytes += len(row["chunk"]) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Select only the path, so Spark lists the files and assigns them to partitions by size without reading them.
    archives = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS archive")
    )
    return archives.mapInArrow(read_archives, schema)


def _iter_archive_rows(archive_uri: str, chunk_bytes: int) -> Iterator[dict]:
    fs, path = FileSystem.from_uri(archive_uri)
    with fs.open_input_stream(path, compression=None) as raw_stream:
        compression = (
            "gzip" if raw_stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC else None
        )
    try:
        with io.BufferedReader(
            fs.open_input_stream(path, compression), 2**16
        ) as stream:
            for row in iter_record_chunks(stream, chunk_bytes):
                yield {"archive": archive_uri, **row}
    except (OSError, ValueError) as error:
        raise ValueError(f"cannot read {archive_uri}: {error}") from error


def iter_record_chunks(stream: io.BufferedIOBase, chunk_bytes: int) -> Iterator[dict]:
    """Parse an uncompressed WARC stream and yield one row per payload chunk."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        warc_headers, _ = _read_fields(stream, _MAX_HEADER_BYTES)
        if (
            not line.startswith(b"WARC/")
            or (content_length := _parse_int(warc_headers.get("content-length")))
            is None
        ):
            raise ValueError(
                f"expected a WARC record with a length, found {line[:40]!r}"
            )
        http_headers, http_header_bytes = {}, 0
        if warc_headers.get("content-type", "").lower().startswith("application/http"):
            http_headers, http_header_bytes = _read_fields(
                stream, min(content_length, _MAX_HEADER_BYTES)
            )
        metadata = {
            "record_id": warc_headers.get("warc-record-id"),
            "record_type": warc_headers.get("warc-type"),
            "target_uri": warc_headers.get("warc-target-uri"),
            "refers_to": warc_headers.get("warc-refers-to"),
            "stated_digest": _sha1_hex(warc_headers.get("warc-payload-digest", "")),
            "stated_bytes": _parse_int(http_headers.get("content-length")),
        }
        for chunk in _iter_payload_chunks(
            stream, content_length - http_header_bytes, chunk_bytes
        ):
            yield metadata | chunk


def _iter_payload_chunks(
    stream: io.BufferedIOBase, length: int, chunk_bytes: int
) -> Iterator[dict]:
    digest, bytes_read = hashlib.sha1(), 0
    for chunk_no in itertools.count():
        read_size = min(chunk_bytes, length - bytes_read)
        chunk = stream.read(read_size)
        digest.update(chunk)
        bytes_read += len(chunk)
        truncated = len(chunk) < read_size
        is_last = truncated or bytes_read == length
        yield {
            "chunk_no": chunk_no,
            "chunk": chunk,
            "bytes_so_far": bytes_read,
            "digest_so_far": digest.hexdigest(),
            "is_last": is_last,
            "truncated": truncated,
        }
        if is_last:
            return


def _read_fields(
    stream: io.BufferedIOBase, max_bytes: int
) -> tuple[dict[str, str], int]:
    """Read headers up to the next blank line; return them keyed by lowercase name, with the number of bytes read."""
    fields, name, bytes_read = {}, "", 0
    while bytes_read < max_bytes:
        line = stream.readline(max_bytes - bytes_read)
        bytes_read += len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".lstrip()
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields, bytes_read


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.isdecimal() and len(text) <= 18 else None


def _sha1_hex(digest_header: str) -> str | None:
    algorithm, _, value = digest_header.upper().partition(":")
    try:
        digest = base64.b32decode(value) if len(value) == 32 else bytes.fromhex(value)
    except ValueError:
        return None
    return digest.hex() if algorithm == "SHA1" else None
