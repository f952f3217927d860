import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tiffin.llm import queries
from tiffin.llm.warc import list_archives, read_archives, write_archives
from tiffin.llm.warc_format import CorruptArchiveError, encode_record, read_records


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "page_id long, url string, html string").repartition(2)
    )


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_round_trip_preserves_sample_pages(spark, sample_dir):
    first_ids, expected = {}, []
    for page_id, html in sorted(
        read_sample_rows(sample_dir, "pages", "page_id", "html")
    ):
        type_and_ref = (
            ("response", None)
            if first_ids.setdefault(html, page_id) == page_id
            else ("revisit", first_ids[html])
        )
        expected.append(
            (page_id, len(html.encode()), digest(html.encode()), *type_and_ref)
        )
    assert collect_sorted_rows(queries.warc_round_trip(spark, sample_dir)) == expected


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(
    cramped_spark, tmp_path
):
    # Synthetic payload that mimics the boundary between two WARC records.
    fake_boundary = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0é"
    large_payload = random.Random(0).randbytes(600_000).hex()
    rows = [
        (2, "http://x.example/\r\nPage-ID: 9", fake_boundary),
        (7, "u", fake_boundary),
        (None, "u", fake_boundary),
        (2, "u", fake_boundary),
    ]
    rows += [
        (4, None, None),
        (3, "u", ""),
        (5, "u", large_payload),
        (None, "u", "alone"),
    ]
    archive_dir = tmp_path / "web archives"
    archives_df = write_archives(
        pages(cramped_spark, rows), f"file:{archive_dir}", archive_bytes=1000
    )
    records_df = read_archives(list_archives(cramped_spark, str(archive_dir)))
    assert collect_sorted_rows(
        records_df,
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "string(payload)",
    ) == [
        (None, "response", None, 5, "alone"),
        (None, "revisit", 2, len(fake_boundary) + 1, None),
        *[(2, "response", None, len(fake_boundary) + 1, fake_boundary)] * 2,
        (3, "response", None, 0, ""),
        (4, "revisit", 3, 0, None),
        (5, "response", None, len(large_payload), large_payload),
        (7, "revisit", 2, len(fake_boundary) + 1, None),
    ]
    assert archives_df.count() == len(list(archive_dir.iterdir())) > 2
    for path, offset, record_id in collect_sorted_rows(
        records_df, "path", "offset", "record_id"
    ):
        stream = io.BytesIO(Path(path.removeprefix("file:")).read_bytes()[offset:])
        assert next(read_records(stream)).headers["warc-record-id"] == record_id


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "tiny"), (2, "u", "tiny"), (3, "u", "large"), (4, "u", "large")]
    records_df = read_archives(
        write_archives(pages(spark, rows), str(tmp_path), min_revisit_bytes=5)
    )
    assert collect_sorted_rows(records_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 14])
def test_reads_records_regardless_of_chunk_size(chunk_bytes):
    blocks = [b"", b"\r\n\r\n", bytes(3_000_000), random.Random(1).randbytes(5000)]
    archive = b"".join(
        encode_record({"WARC-Type": "resource"}, block) for block in blocks
    )
    assert [
        record.payload for record in read_records(io.BytesIO(archive), chunk_bytes)
    ] == blocks


def test_reads_folded_headers_and_hex_digests_from_other_writers():
    hex_digest = hashlib.sha256(b"hi").hexdigest()
    header = f"WARC/1.0\r\ncontent-length: 2\r\nNote: a\r\n b\r\nWARC-Block-Digest: SHA256:{hex_digest}"
    [record] = read_records(
        io.BytesIO(gzip.compress(f"{header}\r\n\r\nhi\r\n\r\n".encode()))
    )
    assert (record.headers["note"], record.payload) == ("a b", b"hi")


# A valid record and synthetic corrupt records, keyed by expected error message.
VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"hello")
CORRUPT_RECORDS = {
    "cut short": VALID_RECORD[:-3],
    "warc-block-digest": gzip.compress(
        gzip.decompress(VALID_RECORD).replace(b"hello", b"jello")
    ),
    "warc-payload-digest": encode_record(
        {"WARC-Payload-Digest": f"sha1:{digest(b'other')}"}, b"hello"
    ),
    "does not end where": gzip.compress(
        gzip.decompress(VALID_RECORD).replace(b"Length: 5", b"Length: 4")
    ),
    "is missing": gzip.compress(b"GET / HTTP/1.1\r\n\r\n"),
    "incorrect header": b"not gzip at all",
}


@pytest.mark.parametrize("complaint", CORRUPT_RECORDS)
def test_corrupt_record_error_includes_byte_offset(complaint):
    with pytest.raises(
        CorruptArchiveError, match=f"byte {len(VALID_RECORD)}: .*{complaint}"
    ):
        list(read_records(io.BytesIO(VALID_RECORD + CORRUPT_RECORDS[complaint])))
