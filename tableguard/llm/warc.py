"""Read and write WARC 1.1 archives (ISO 28500).

Each record is a separate gzip member, so an index can reference it by file offset. Tasks stream
files through PyArrow filesystems and keep only a few records in memory at a time.
"""

import base64
import hashlib
import itertools
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sha1,
    struct,
    unhex,
    unix_micros,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tableguard.llm.columns import or_empty
from tableguard.operators.joins import lookup_join
from tableguard.sources.manifest import qualify_path
from tableguard.sources.parquet import write_table
from tableguard.sources.scratch import materialize

ARCHIVE_SCHEMA = pa.schema(
    {"path": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_CRLF_SEPARATOR = b"\r\n\r\n"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES, _BATCH_BYTES = 2**14, 2**22


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 2**28,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per row of ``pages`` to a new ``folder`` and return the archive manifest.

    Pages with identical ``html`` of at least ``min_revisit_bytes`` are deduplicated: the one with
    the largest ``page_id`` is written as a response, and the rest as revisits that reference it.
    ``captured_at`` is a timestamp column and defaults to the Unix epoch.

    Each task attempt writes its own files, and the manifest is committed as ``archives.parquet``
    once all tasks succeed. Files from failed attempts are never listed, so read the manifest
    instead of listing the folder.

    Null html becomes an empty payload and a null URL becomes ``about:blank``; spaces and control
    characters in URLs are percent-encoded. Null ids rank lowest. Rows tied for the largest id, such
    as duplicate rows, are all written as responses. A very long page is still a single record, held
    fully in memory during compression. Empty input produces no archives. Other columns are ignored.
    """
    folder = qualify_path(pages.sparkSession, folder)
    micros = (
        lit(0) if captured_at is None else unix_micros(captured_at.cast("timestamp"))
    )
    captures = pages.select(
        col("page_id").cast("bigint"),
        coalesce(col("url").cast("string"), lit("about:blank"))
        .cast("binary")
        .alias("url"),
        coalesce(micros, lit(0)).cast("bigint").alias("micros"),
        or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", unhex(sha1("payload")))

    by_digest = captures.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(
        F.max(struct("page_id", "url", "micros")).alias("original"),
        count("*").alias("n_pages"),
    )
    originals = materialize(originals.where("n_pages > 1").drop("n_pages"))
    is_revisit = "original IS NOT NULL AND NOT page_id <=> original.page_id"
    records = lookup_join(captures, originals, "digest").selectExpr(
        "struct(page_id, url, micros) AS capture",
        f"if({is_revisit}, original, NULL) AS original",
        f"if({is_revisit}, X'', payload) AS payload",
        "length(payload) AS payload_bytes",
        "digest",
    )
    write_partition = partial(
        _write_files, folder=folder, max_bytes=max_file_bytes, level=compression_level
    )
    archives = records.mapInArrow(write_partition, from_arrow_schema(ARCHIVE_SCHEMA))
    return write_table(archives, f"{folder}/archives.parquet")


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``.warc.gz`` files matching a path pattern, for externally produced archives."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(pattern)
    )
    return files.select("path", col("length").alias("n_bytes"))


def read_warc(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the files in the ``path`` column into one ``RECORD_SCHEMA`` row per record.

    ``offset`` and ``length`` locate the compressed record. The payload is the content after the
    HTTP headers; its size and digest (base32 SHA-1) are computed from the bytes read. Revisits have
    only their declared digest; see ``resolve_revisits``. A corrupt file raises an error.
    """
    paths = archives.select("path").where("path IS NOT NULL")
    read_partition = partial(_read_files, with_payload=with_payload)
    n_files, n_bytes = archives.agg(count("path"), F.sum("n_bytes")).first()
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(n_files, max(parallelism, (n_bytes or 0) >> 26)), 1)
    return paths.repartitionByRange(n_tasks, "path").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Enrich each revisit with its response's ``payload_bytes`` and ``page_id`` (as ``refers_to``).

    Both are null if the referenced response is not in ``records``.
    """
    responses = records.where("record_type = 'response'").groupBy("record_id")
    originals = responses.agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("original_bytes"),
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    resolved = lookup_join(
        records.where(is_revisit), originals, {"refers_to_record": "record_id"}
    )
    resolved = resolved.withColumn("payload_bytes", col("original_bytes")).drop(
        "original_bytes"
    )
    return resolved.unionByName(records.where(~is_revisit), allowMissingColumns=True)


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, max_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for first_row in rows:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        filesystem, fs_path = _resolve_filesystem(folder)
        filesystem.create_dir(fs_path)
        n_records = n_bytes = 0
        with filesystem.open_output_stream(
            f"{fs_path}/{filename}", None, _BATCH_BYTES
        ) as archive:
            for row in itertools.chain([first_row], rows):
                compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
                n_bytes += archive.write(
                    compressor.compress(_serialize_record(**row)) + compressor.flush()
                )
                n_records += 1
                if n_bytes >= max_bytes:
                    break
        yield pa.record_batch(
            [[f"{folder}/{filename}"], [n_records], [n_bytes]], ARCHIVE_SCHEMA
        )


def _serialize_record(
    capture: dict,
    original: dict | None,
    payload: bytes,
    payload_bytes: int,
    digest: bytes,
) -> bytes:
    block = _HTTP_HEADER_TEMPLATE % payload_bytes + _CRLF_SEPARATOR + payload
    record_id, url, date = _build_record_identity(digest, **capture)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "WARC-Page-ID": capture["page_id"],
    }
    if original:
        reference_headers = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        headers.update(
            zip(reference_headers, _build_record_identity(digest, **original))
        )
        headers["WARC-Profile"] = _REVISIT_PROFILE
    headers |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode()
        + _CRLF_SEPARATOR
        + block
        + _CRLF_SEPARATOR
    )


def _build_record_identity(
    digest: bytes, page_id: int | None, url: bytes, micros: int
) -> tuple[str, str, str]:
    """Return a capture's record id, URL and date. Ids are deterministic, so any task can derive them."""
    target_uri = quote(url, _URL_SAFE_CHARS)
    seconds, microseconds = divmod(micros, 10**6)
    timestamp = datetime.fromtimestamp(seconds, timezone.utc).replace(
        microsecond=microseconds
    )
    date = timestamp.isoformat().replace("+00:00", "Z")
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{target_uri} {date} {page_id} {digest.hex()}"
    )
    return f"<{record_id.urn}>", target_uri, date


def _read_files(
    batches: Iterator[pa.RecordBatch], with_payload: bool
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for path in (path.as_py() for batch in batches for path in batch["path"]):
        filesystem, fs_path = _resolve_filesystem(path)
        with filesystem.open_input_stream(fs_path, None, _BATCH_BYTES) as archive:
            for offset, length, record in _iter_gzip_members(archive, path):
                row = {
                    "path": path,
                    "offset": offset,
                    "length": length,
                    **_parse_record(record, path),
                }
                rows.append(row if with_payload else row | {"payload": None})
                n_bytes += len(record)
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _iter_gzip_members(
    archive: BinaryIO, path: str
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or archive.read(_READ_BYTES)):
                raise ValueError(f"{path} ends inside the record at offset {offset}")
            parts.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(parts)
        offset += length


def _parse_record(record: bytes, path: str) -> dict:
    raw_headers, _, body = record.partition(_CRLF_SEPARATOR)
    version, *lines = raw_headers.decode(errors="replace").split("\r\n")
    headers = _parse_headers(lines)
    content_length = int(headers.get("content-length", -1))
    if (
        not version.startswith("WARC/")
        or not 0 <= content_length <= len(body)
        or body[content_length:].strip()
    ):
        raise ValueError(f"{path} has a gzip member that is not one whole WARC record")

    page_id = headers.get("warc-page-id", "")
    date = headers.get("warc-date")
    row = {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "page_id": int(page_id) if page_id.lstrip("-").isdecimal() else None,
        "url": headers.get("warc-target-uri"),
        "captured_at": date and datetime.fromisoformat(date.replace("Z", "+00:00")),
    }
    if row["record_type"] == "revisit":
        return row | {
            "payload_digest": headers.get("warc-payload-digest", "").rpartition(":")[2]
        }
    payload = body[:content_length]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_CRLF_SEPARATOR)[2]
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _parse_headers(lines: Iterable[str]) -> dict[str, str]:
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a Spark-style path to a PyArrow filesystem and path."""
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), ":/@"))
