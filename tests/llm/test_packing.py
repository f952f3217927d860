import bisect
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tiffin.llm import queries
from tiffin.llm.packing import assemble_sequences, pack_pieces
from tiffin.llm.packing_plan import plan_sequences
from tiffin.llm.tokens import tokenize_and_split


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows: list[tuple], path: str, capacity: int) -> list[tuple]:
    tokenizer, pieces = Tokenizer.from_file(path), []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = [
            (start, token_ids[start : start + capacity])
            for start in range(0, len(token_ids), capacity)
        ]
        pieces += [
            (doc_id, index, start, len(chunk), chunk.tobytes())
            for index, (start, chunk) in enumerate(chunks)
        ]
    return pieces


def count_sequences(placements: list[tuple], capacity: int) -> int:
    """Count sequences, asserting that the (sequence, offset, length) placements have no gaps, overlaps or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_planned_sequences(histogram: dict[int, int], capacity: int) -> int:
    plan = plan_sequences(histogram, capacity)
    packed_counts = Counter()
    for lengths, num_sequences in plan:
        assert num_sequences > 0 and sum(lengths.elements()) <= capacity
        packed_counts.update(
            {length: count * num_sequences for length, count in lengths.items()}
        )
    assert packed_counts == histogram
    return sum(pattern.sequences for pattern in plan)


def test_sample_splits_match_reference_and_packing_is_no_worse_than_best_fit(
    spark, sample_dir
):
    packed_rows = queries.best_fit_packing(spark, sample_dir).collect()
    expected = expected_pieces(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"),
        tokenizer_path(),
        2048,
    )
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    num_sequences = count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 2048
    )
    assert num_sequences <= best_fit_decreasing(
        [row.length for row in packed_rows], 2048
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_packed_sequences(cramped_spark, name):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a " * 15),
        (5, "a " * 16),
        (6, prose(1, 3000)),
        (None, "no id"),
    ]
    rows += [(7, "It's ΟΔΟΣ\xa0é ́x <|endoftext|>y 'll\x1c12")] * 2
    pieces_df = tokenize_and_split(
        documents(cramped_spark, rows), tokenizer_path(name), 16
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 16)
    pieces = packed_df.collect()
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in pieces], 16
    ) == len(sequences)
    unpacked = (
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in pieces
    )
    assert Counter(unpacked) == Counter(expected_pieces(rows, tokenizer_path(name), 16))
    assert preserves_conflicting_columns(packed_df)


@pytest.mark.parametrize("length", [None, 0, 17])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="between 1 and the capacity"):
        pack_pieces(create_df(spark, [(3,), (length,)], "length int"), 16)


def test_exact_complements_beat_best_fit_on_known_worst_case():
    histogram = {51: 60, 27: 60, 26: 60, 23: 120}
    assert (
        count_planned_sequences(histogram, 100),
        best_fit_decreasing(list(Counter(histogram).elements()), 100),
    ) == (90, 110)


def test_complements_respect_piece_counts():
    assert (
        count_planned_sequences({4: 1, 3: 1}, 10)
        == count_planned_sequences({4: 1, 3: 2}, 10)
        == count_planned_sequences({4: 1, 2: 3}, 10)
        == 1
    )
    assert count_planned_sequences({7: 10**12, 3: 10**12 + 1}, 10) == 10**12 + 1


def test_plans_for_random_histograms_are_complete_and_no_worse_than_best_fit():
    rng = random.Random(3)
    for _ in range(300):
        capacity = rng.randint(1, 60)
        max_length = rng.randint(1, capacity)
        lengths = [rng.randint(1, max_length) for _ in range(rng.randint(0, 120))]
        assert count_planned_sequences(
            Counter(lengths), capacity
        ) <= best_fit_decreasing(lengths, capacity)
