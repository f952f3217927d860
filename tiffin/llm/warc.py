"""WARC source and sink. Each task streams its own files, on any filesystem that PyArrow supports."""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tiffin.llm.rows import utf8_bytes
from tiffin.llm.runtime import checkpoint, with_join_hint, prepare, workspace
from tiffin.llm.warc_format import (
    BLANK_LINE,
    CorruptArchiveError,
    Record,
    encode_record,
    format_digest,
    read_records,
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 4 << 20
_RECORD_OVERHEAD_BYTES = 1024
_BYTES_PER_READER = 32 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row, and return each archive's `path` and `length`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is written as a
    response record and the rest as revisit records that refer to it. Null ids sort last, and rows tied on the lowest id
    are all responses. A null html becomes an empty payload, and a null url becomes `about:blank`. A page is never split
    across records, even if it exceeds `archive_bytes`. Other columns are ignored. Empty input produces no archives.

    Each file is written under a temporary name and renamed to its content digest once complete. Failed task attempts
    may leave orphan files; the result lists exactly the files from successful attempts.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        F.col("page_id").cast("long"), "url", utf8_bytes("html").alias("payload")
    )
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    groups = payloads.where(F.length("payload") >= min_revisit_bytes).groupBy("content")
    originals = groups.agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    ).where("pages > 1")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            dict(zip(batch.schema.names, row))
            for batch in batches
            for row in zip(*batch.columns)
        )
        members = (
            _encode_page(date, **{name: value.as_py() for name, value in row.items()})
            for row in rows
        )
        for first in members:
            yield pa.RecordBatch.from_pylist(
                [_write_archive(output_dir, chain([first], members), archive_bytes)]
            )

    with workspace(prepare(pages.sparkSession)) as save:
        resolved = payloads.join(
            with_join_hint(save(originals.drop("pages")), row_bytes=96),
            "content",
            "left",
        )
        return checkpoint(
            resolved.drop("content").mapInArrow(
                write_partition, "path string, length long"
            )
        ).rows


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the `path` and `length` of every `.warc.gz` file in `directory`, without reading its content."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(directory).select("path", "length")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the archives listed by `path` and `length` into one row per record, verifying digests.

    Revisit records have a null `payload`; their `payload_digest` and `payload_bytes` describe the original payload.
    `page_id` and `refers_to` are null for archives written by other tools. An empty file yields no records. A corrupt
    file fails the job with an error that includes its path and the record's offset.
    """
    spark = prepare(archives.sparkSession)
    num_files, total_bytes = archives.agg(F.count("*"), F.sum("length")).first()
    num_tasks = min(
        num_files,
        max(
            (total_bytes or 0) // _BYTES_PER_READER,
            spark.sparkContext.defaultParallelism,
        ),
    )
    return (
        archives.select("path")
        .repartition(max(num_tasks, 1))
        .mapInArrow(_read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow filesystem and path. It may have a scheme, but is not percent-encoded."""
    return fs.FileSystem.from_uri(
        quote(path, safe="/:@") if re.match(r"\w+:", path) else path
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}').urn}>"


def _encode_page(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = format_digest(hashlib.sha1(payload).digest())
    is_revisit = original not in (None, page_id)
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = _record_id(original, digest)
        headers["Refers-To-Page-ID"] = original
    return encode_record(
        headers, http_head.encode() + BLANK_LINE + (b"" if is_revisit else payload)
    )


def _write_archive(
    output_dir: str, members: Iterable[bytes], archive_bytes: int
) -> dict:
    """Write gzip members to a new archive until it reaches `archive_bytes` or the input is exhausted."""
    filesystem, fs_path = _resolve_path(output_dir)
    filesystem.create_dir(fs_path)
    temp_path = f"{fs_path}/_draft-{uuid.uuid4().hex}"
    digest = hashlib.sha1()
    length = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for member in members:
            stream.write(member)
            digest.update(member)
            length += len(member)
            if length >= archive_bytes:
                break
    name = f"{digest.hexdigest()}.warc.gz"
    filesystem.move(temp_path, f"{fs_path}/{name}")
    return {"path": f"{output_dir.rstrip('/')}/{name}", "length": length}


def _read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for record in _read_archive(path):
            rows.append(_record_to_row(path, record))
            buffered_bytes += len(record.payload) + _RECORD_OVERHEAD_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_archive(path: str) -> Iterator[Record]:
    filesystem, fs_path = _resolve_path(path)
    with filesystem.open_input_stream(
        fs_path, compression=None, buffer_size=1 << 20
    ) as stream:
        try:
            yield from read_records(stream)
        except CorruptArchiveError as exc:
            raise CorruptArchiveError(f"{path}: {exc}") from exc


def _record_to_row(path: str, record: Record) -> dict:
    get_header = record.headers.get
    is_revisit = record.headers.get("warc-type") == "revisit"
    return {
        "path": path,
        "offset": record.offset,
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "date": get_header("warc-date"),
        "url": get_header("warc-target-uri"),
        "page_id": _parse_int(get_header("page-id")),
        "refers_to": _parse_int(get_header("refers-to-page-id")),
        "payload_digest": get_header("warc-payload-digest"),
        "payload_bytes": (
            _parse_int(record.http_headers.get("content-length"))
            if is_revisit
            else len(record.payload)
        ),
        "payload": None if is_revisit else record.payload,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]+", text) else None
