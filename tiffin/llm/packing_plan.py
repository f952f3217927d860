"""Bin packing on a length histogram: exact fits first, then best-fit decreasing for the remainder.

A plan is a list of *patterns*, each a multiset of lengths with the number of sequences that use it. Every step exhausts
a length or a pattern, so running time and plan size depend on the capacity rather than the number of pieces.
"""

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_EXACT_FIT_PIECES = 3


class Pattern(NamedTuple):
    lengths: Counter
    sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that cover exactly the pieces in `histogram`, a mapping from length to piece count.

    Exact fits occasionally consume short pieces needed to pack the remainder well, so this falls back to best-fit
    decreasing on all pieces when that uses fewer sequences.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and the capacity, {capacity}")
    inventory = _PieceInventory(histogram, capacity)
    exact_patterns = []
    residuals = {}
    for longest in sorted(histogram, reverse=True):
        while inventory.counts[longest] and (lengths := inventory.exact_fill(longest)):
            n_sequences = min(
                inventory.counts[length] // per_sequence
                for length, per_sequence in lengths.items()
            )
            for length, per_sequence in lengths.items():
                inventory.change(length, -per_sequence * n_sequences)
            exact_patterns.append(Pattern(lengths, n_sequences))
        residuals[longest] = inventory.counts[longest]
        inventory.change(longest, -residuals[longest])
    plans = exact_patterns + _pack_best_fit(residuals, capacity), _pack_best_fit(
        histogram, capacity
    )
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))


class _PieceInventory:
    """Counts of the available pieces, with a subset-sum index over combinations of up to three of them.

    `_ways[k][total]` counts the ways to pick `k` pieces whose lengths sum to `total`. The tables are updated as pieces
    are added and removed, so checking whether a gap can be filled exactly takes a single lookup.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self._capacity = capacity
        self._ways = np.zeros((_MAX_EXACT_FIT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        self.counts = Counter()
        for length, count in histogram.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Adjust the count for `length` by `delta`. Sums use at most three pieces, so only three per length are indexed."""
        index_delta = min(self.counts[length] + delta, _MAX_EXACT_FIT_PIECES) - min(
            self.counts[length], _MAX_EXACT_FIT_PIECES
        )
        self.counts[length] += delta
        for _ in range(index_delta):
            for n_pieces in range(_MAX_EXACT_FIT_PIECES, 0, -1):
                self._ways[n_pieces, length:] += self._ways[n_pieces - 1, :-length]
        for _ in range(-index_delta):
            for n_pieces in range(1, _MAX_EXACT_FIT_PIECES + 1):
                self._ways[n_pieces, length:] -= self._ways[n_pieces - 1, :-length]

    def exact_fill(self, longest: int) -> Counter | None:
        """Return an exact fit using the fewest pieces of length `longest` and then the fewest others, or None."""
        max_pieces = self._capacity // longest
        for n_longest in range(
            max(1, max_pieces - _MAX_EXACT_FIT_PIECES),
            min(max_pieces, self.counts[longest]) + 1,
        ):
            gap = self._capacity - n_longest * longest
            self.change(longest, -n_longest)
            subset_sizes = np.flatnonzero(self._ways[:, gap])
            complement = (
                self._complement(gap, int(subset_sizes[0]))
                if len(subset_sizes)
                else None
            )
            self.change(longest, n_longest)
            if complement is not None:
                return Counter({longest: n_longest}) + Counter(complement)
        return None

    def _complement(self, gap: int, n_pieces: int) -> list[int] | None:
        """Find `n_pieces` available lengths that sum to `gap`, preferring similar lengths to save short pieces for later."""
        if n_pieces < 2:
            return [gap] * n_pieces if self._ways[n_pieces, gap] else None
        candidates = np.arange(gap // n_pieces, 0, -1)
        for length in candidates[
            (self._ways[1, candidates] > 0)
            & (self._ways[n_pieces - 1, gap - candidates] > 0)
        ].tolist():
            self.change(length, -1)
            other_lengths = self._complement(gap - length, n_pieces - 1)
            self.change(length, 1)
            if other_lengths is not None:
                return [length, *other_lengths]
        return None


def _pack_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack with best-fit decreasing: place pieces, longest first, in the smallest gap that fits or in a new sequence."""
    patterns_by_gap: dict[int, list[Pattern]] = {}

    def add_pattern(gap: int, lengths: Counter, n_sequences: int) -> None:
        if n_sequences and lengths:
            patterns_by_gap.setdefault(gap, []).append(Pattern(lengths, n_sequences))

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            gap = min(
                (
                    gap
                    for gap, patterns in patterns_by_gap.items()
                    if patterns and gap >= length
                ),
                default=capacity,
            )
            lengths, n_sequences = (
                patterns_by_gap[gap].pop()
                if gap < capacity
                else Pattern(Counter(), remaining)
            )
            per_sequence = min(gap // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            add_pattern(gap, lengths, n_sequences - n_filled)
            add_pattern(
                gap - per_sequence * length,
                lengths + Counter({length: per_sequence}),
                n_filled,
            )
            remaining -= per_sequence * n_filled
    return [pattern for patterns in patterns_by_gap.values() for pattern in patterns]
