"""Per-shard suffix array construction and binary-search merging of suffixes across shards."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tiffin.llm.arrays import find_runs, sizes_to_offsets, concat_ranges

# A sort key packs two ranks and a position into 63 bits.
MAX_SHARD_BYTES = (1 << 21) - 1
_WORDS_PER_STEP = 1 << 13


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes in sorted order, using Larsson-Sadakane prefix doubling.

    Suffixes are first grouped by as many leading symbols as fit in a machine word. Each pass then sorts only the groups
    that still have multiple members, by the group ID of the suffix `depth` bytes ahead, which doubles the depth.
    """
    size = len(text)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    index_bits = size.bit_length()
    keys, depth = _pack_leading_symbols(text, 63 - index_bits)
    suffix_array = np.empty(size, np.int64)
    group_by_suffix = np.zeros(size + 1, np.int32)
    ranks = suffixes = np.arange(size)
    while len(ranks):
        keys <<= index_bits
        keys |= suffixes
        keys.sort()
        suffix_array[ranks] = suffixes = keys & ((1 << index_bits) - 1)
        keys >>= index_bits
        is_boundary = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
        group_ids = np.maximum.accumulate(ranks * is_boundary[:-1]) + 1
        group_by_suffix[suffixes] = group_ids
        unsorted = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        ranks = ranks[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_ids[unsorted] << index_bits | group_by_suffix.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    return suffix_array


def _pack_leading_symbols(text: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Return each suffix's leading symbols packed into an integer, and the number packed. Zero marks end of text."""
    codes = np.cumsum(np.bincount(text, minlength=256) > 0)
    symbol_bits = max(int(codes[-1]).bit_length(), 1)
    depth = key_bits // symbol_bits
    symbols = np.concatenate([codes.take(text), np.zeros(depth, np.int64)])
    keys = symbols[: len(text)].copy()
    for offset in range(1, depth):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + len(text)]
    return keys, depth


def build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor (Kasai's algorithm).

    Advancing one byte in the text shortens a match by at most one byte, so its end offset never decreases. If a suffix
    and its predecessor are preceded by the same byte, the previous match is reused; only other suffixes are compared.
    """
    size = len(text)
    if size < 2:
        return np.zeros(size, np.int64)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array[1:]], predecessors[suffix_array[0]] = (
        suffix_array[:-1],
        size,
    )
    preceding_bytes = np.concatenate([[-1], text[:-1], [-2]], dtype=np.int16)
    irreducible = np.flatnonzero(preceding_bytes[:-1] != preceding_bytes[predecessors])
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _match_lengths(
        text, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def _match_lengths(
    text: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return each suffix pair's LCP length, comparing eight bytes at a time, or in longer strides when few remain."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray(len(text) + 1, "<u8", padded, strides=1).copy()
    max_lengths = len(text) - np.maximum(left_starts, right_starts)
    lengths = _count_trailing_zero_bytes(
        words[left_starts] ^ words[right_starts]
    ).astype(np.int64)
    active = np.flatnonzero(lengths == 8)
    while len(active):
        stride = max(1, _WORDS_PER_STEP // len(active))
        offsets = lengths[active, None] + 8 * np.arange(stride)
        diff_bits = words.take(left_starts[active, None] + offsets, mode="clip")
        diff_bits ^= words.take(right_starts[active, None] + offsets, mode="clip")
        stop_mask = diff_bits != 0
        stop_mask[:, -1] = True
        stop_idx = stop_mask.argmax(axis=1)
        matched_bytes = 8 * stop_idx + _count_trailing_zero_bytes(
            diff_bits[np.arange(len(active)), stop_idx]
        )
        lengths[active] += matched_bytes
        active = active[
            (matched_bytes == 8 * stride) & (lengths[active] < max_lengths[active])
        ]
    return np.minimum(lengths, max_lengths)


def _count_trailing_zero_bytes(words: np.ndarray) -> np.ndarray:
    """Count the trailing (least significant) zero bytes of each unsigned word."""
    return np.bitwise_count(~words & (words - np.uint64(1))) >> 3


def merge_runs(
    text: np.ndarray,
    counts: np.ndarray,
    keys: np.ndarray,
    run_offsets: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return a mask of the suffixes whose first `length` bytes match those of a suffix in another run.

    Runs are concatenated in `text`. Run `i` has `counts[i]` consecutive suffixes, with relative offsets starting at
    `run_offsets[i]`. Equal prefixes must have the same key and offset, and runs with the same key must be adjacent.
    Each run is thus sorted by (offset, bytes). The runs of a key are merged pairwise until one remains: binary search
    finds the insertion point in the left run for each suffix of the right run, along with its match, if any.
    """
    prefixes = sliding_window_view(text, length)
    starts = concat_ranges(sizes_to_offsets(counts + length - 1)[:-1], counts)
    offsets = concat_ranges(run_offsets, counts)
    key_starts, key_sizes = find_runs(keys)
    run_ids = np.repeat(np.arange(len(keys)), counts)
    first_run = np.repeat(key_starts, key_sizes)[run_ids]
    runs_per_key = np.repeat(key_sizes, key_sizes)[run_ids]
    index_in_key = run_ids - first_run

    def build_sort_keys(suffixes: np.ndarray, level: int) -> np.ndarray:
        pair_ids = first_run[suffixes] + (index_in_key[suffixes] >> level + 1)
        headers = (
            (pair_ids << 32 | offsets[suffixes])
            .astype(">i8")
            .view(np.uint8)
            .reshape(-1, 8)
        )
        return (
            np.hstack([headers, prefixes[starts[suffixes]]])
            .view(f"S{8 + length}")
            .ravel()
        )

    is_matched, merged, level = np.zeros(len(run_ids), bool), np.arange(len(run_ids)), 0
    while len(merged := merged[runs_per_key[merged] > 1 << level]):
        is_right = (index_in_key[merged] >> level & 1).astype(bool)
        left, right = merged[~is_right], merged[is_right]
        left_keys = build_sort_keys(left, level)
        right_keys = build_sort_keys(right, level)
        insert_idx = np.searchsorted(left_keys, right_keys)
        is_equal = left_keys.take(insert_idx, mode="clip") == right_keys
        is_matched[left[insert_idx[is_equal]]] = is_matched[right[is_equal]] = True
        merged, level = (
            np.insert(left, insert_idx[~is_equal], right[~is_equal]),
            level + 1,
        )
    return is_matched
