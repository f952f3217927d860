"""Encoder and streaming reader for WARC 1.1 (ISO 28500) records, stored as one gzip member per record."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 24
_INFLATE_CHUNK_BYTES = 1 << 18
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, has invalid framing, or fails digest verification."""


@dataclass(frozen=True)
class Record:
    """A parsed WARC record. `offset` is the byte offset of its gzip member. Header names are lowercased."""

    offset: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, adding the block digest and length and omitting headers set to None."""
    framing = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in {**headers, **framing}.items()
            if value is not None
        ),
    ]
    return gzip.compress(
        b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE]),
        4,
        mtime=0,
    )


def read_records(stream: BinaryIO, chunk_bytes: int = 1 << 14) -> Iterator[Record]:
    """Read and verify records sequentially, keeping only one record and one input chunk in memory."""
    reader = _GzipMemberReader(stream, chunk_bytes)
    while (offset := reader.begin()) is not None:
        try:
            yield _read_record(reader, offset)
        except (ValueError, zlib.error) as exc:
            raise CorruptArchiveError(f"record at byte {offset}: {exc}") from exc


class _GzipMemberReader:
    """Lazily decompresses the gzip members of a stream, one at a time."""

    def __init__(self, stream: BinaryIO, chunk_bytes: int):
        self._stream = stream
        self._chunk_bytes = chunk_bytes
        self._compressed, self._consumed = b"", 0

    def begin(self) -> int | None:
        """Advance to the next member and return its offset, or None at the end of the stream."""
        self._inflater, self._inflated = (
            zlib.decompressobj(zlib.MAX_WBITS | 16),
            bytearray(),
        )
        self._refill()
        return self._consumed - len(self._compressed) if self._compressed else None

    def read_head(self) -> bytes:
        while (end := self._inflated.find(BLANK_LINE)) < 0:
            if len(self._inflated) > _MAX_HEADER_BYTES or not self._inflate():
                raise ValueError("the header does not end")
        return self.read(end + len(BLANK_LINE))[:end]

    def read(self, size: int) -> bytes:
        """Read the next `size` decompressed bytes, or fewer if the member ends first."""
        while len(self._inflated) < size and self._inflate():
            pass
        data = bytes(self._inflated[:size])
        del self._inflated[:size]
        return data

    def _refill(self) -> None:
        if not self._compressed:
            self._compressed = self._stream.read(self._chunk_bytes)
            self._consumed += len(self._compressed)

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        self._refill()
        decompressed = self._inflater.decompress(self._compressed, _INFLATE_CHUNK_BYTES)
        if not (decompressed or self._compressed or self._inflater.eof):
            raise ValueError("the gzip member is cut short")
        self._inflated += decompressed
        self._compressed = (
            self._inflater.unused_data
            if self._inflater.eof
            else self._inflater.unconsumed_tail
        )
        return True


def _read_record(reader: _GzipMemberReader, offset: int) -> Record:
    version, headers = _parse_head(reader.read_head())
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdigit()
    ):
        raise ValueError("the WARC version or the Content-Length is missing")
    block = reader.read(int(headers["content-length"]))
    if reader.read(len(BLANK_LINE) + 1) != BLANK_LINE:
        raise ValueError("the gzip member does not end where Content-Length says")
    _verify_digest(headers, "warc-block-digest", block)

    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(BLANK_LINE)
        _, http_headers = _parse_head(head)
    # Revisit, truncated and segmented records do not contain the full payload, so its digest cannot be verified.
    if headers.get("warc-type") != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _verify_digest(headers, "warc-payload-digest", payload)
    return Record(offset, headers, http_headers, payload)


def _parse_head(head: bytes) -> tuple[str, dict[str, str]]:
    start_line, *lines = _HEADER_CONTINUATION.sub(
        " ", head.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    return start_line, {
        name.strip().lower(): value.strip(" \t") for name, _, value in fields
    }


def _verify_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    """Verify `content` against the base32 or hex digest in header `name`, if present."""
    if name in headers:
        algorithm, _, expected = headers[name].partition(":")
        digest = hashlib.new(algorithm.lower().replace("-", ""), content).digest()
        if expected.upper().rstrip("=") not in (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        ):
            raise ValueError(f"{name} does not match")
