import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    prose,
    read_sample_rows,
)
from tests.support import collect_sorted_rows
from tiffin.llm import queries
from tiffin.llm.repeats import mark_repeats, remove_repeats
from tiffin.llm.suffix_arrays import build_lcp_array, build_suffix_array


def expected_spans(texts: list[str | None], length: int) -> list[tuple]:
    contents = [(text or "").encode() for text in texts]

    def hash_windows(content: bytes):
        return (
            hash(content[offset : offset + length])
            for offset in range(len(content) - length + 1)
        )

    hash_counts = Counter(
        window_hash for content in contents for window_hash in hash_windows(content)
    )
    spans = []
    for content in contents:
        doc_spans = []
        for offset, window_hash in enumerate(hash_windows(content)):
            if hash_counts[window_hash] > 1:
                doc_spans.append(
                    (
                        (
                            doc_spans.pop()[0]
                            if doc_spans and doc_spans[-1][1] >= offset
                            else offset
                        ),
                        offset + length,
                    )
                )
        spans.append(tuple(doc_spans))
    return spans


def assert_equals_brute_force(spark, rows: list[tuple], length: int, **limits) -> None:
    marked_rows = mark_repeats(documents(spark, rows), length, **limits).collect()
    expected = expected_spans([text for _, text in rows], length)
    assert any(expected)
    actual = Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.spans))) for row in marked_rows
    )
    assert actual == Counter((*row, spans) for row, spans in zip(rows, expected))


@pytest.mark.parametrize(
    "alphabet", [b"\0", b"\0\1", b"ab\xff", bytes(range(256))], ids=len
)
def test_suffix_and_lcp_arrays_match_naive_sort(alphabet):
    rng = random.Random(len(alphabet))
    for size in [*range(12), 63, 64, 300]:
        text = bytes(rng.choices(alphabet, k=size)) * rng.choice([1, 3])
        suffix_array = build_suffix_array(np.frombuffer(text, np.uint8))
        suffixes = sorted(text[offset:] for offset in range(len(text)))
        assert [text[offset:] for offset in suffix_array] == suffixes
        expected_lcp = [
            len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
        ]
        assert (
            build_lcp_array(np.frombuffer(text, np.uint8), suffix_array).tolist()
            == expected_lcp
        )


def test_sample_dedup_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), spans in zip(
        rows, expected_spans([text for _, text in rows], 200)
    ):
        deduplicated = bytearray(text.encode())
        for start, end in reversed(spans):
            del deduplicated[start:end]
        size = len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert collect_sorted_rows(queries.suffix_array_dedup(spark, sample_dir)) == sorted(
        expected
    )


def test_edge_cases_and_threshold_length_passages_match_brute_force(cramped_spark):
    long_enough = prose(1, 60)[:200]
    too_short = prose(2, 60)[:199]
    intra_doc_repeat = prose(3, 60)
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (3, "short"),
        (4, "x" * 200),
        (5, "y" * 201),
        (6, "ab" * 3000),
    ]
    rows += [(7, prose(4, 80))] * 2 + [
        (None, prose(5, 80)),
        (None, prose(6, 80)),
        (7, prose(7, 80)),
    ]
    rows += [(8, f"{intra_doc_repeat}|{prose(8, 3000)}#{intra_doc_repeat}")]
    rows += [(9, prose(9, 30)[:100]), (10, prose(9, 60)[100:]), (11, prose(9, 60))]
    rows += [
        (20 + n, f"{prose(20 + n, 9 * n)}{n}{long_enough}{n}é{n}{too_short}{n}")
        for n in range(10)
    ]
    assert_equals_brute_force(cramped_spark, rows, 200, shard_bytes=500)


@pytest.mark.parametrize(
    "length, shard_bytes, max_runs", [(1, 5, 512), (12, 40, 2), (40, 90, 3)]
)
def test_splitting_skewed_anchors_preserves_all_matches(
    cramped_spark, length, shard_bytes, max_runs
):
    rng, passage = random.Random(length), prose(0, 12)

    def generate_noise() -> str:
        return "".join(rng.choices("abé", k=rng.randint(0, 25)))

    parts = (passage[rng.randint(0, 20) : rng.randint(30, 60)] for _ in range(90))
    rows = [
        (n, generate_noise() + part + generate_noise() + chr(300 + n))
        for n, part in enumerate(parts)
    ]
    assert_equals_brute_force(
        cramped_spark, rows, length, shard_bytes=shard_bytes, max_runs=max_runs
    )


def test_remove_repeats_preserves_utf8_boundaries_and_unique_rows(spark):
    passage, unique_text = prose(1, 60), prose(2, 60)
    # The accented letters differ only in their second byte, so the repeat ends inside a character.
    rows = [
        (1, f"one:{passage}é!"),
        (2, f"two;{passage}è?"),
        (3, passage),
        (4, unique_text),
        (5, None),
        (6, ""),
    ]
    result_df = remove_repeats(documents(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (1, "one:!"),
        (2, "two;?"),
        (4, unique_text),
        (5, None),
        (6, ""),
    ]
    assert result_df.columns == documents(
        spark, []
    ).columns and preserves_conflicting_columns(result_df)
