"""NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive parts starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """`range(start, start + size)` for each pair, concatenated."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first index and the size of each run of equal neighbours."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    firsts = np.flatnonzero(opens)
    return firsts, np.diff(firsts, append=len(values))


def slice_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into non-empty slices that hold less than `size` bytes of `column`, plus one more value."""
    for batch in batches:
        starts = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        firsts, _ = find_runs(starts // size)
        for first, end in pairwise([*firsts, len(batch)]):
            yield batch.slice(first, end - first)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more lists of the same length as the rows of a matrix, in double precision."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space of all texts, in order, and how many each text has."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    counts = np.diff(sizes_to_offsets(filled)[parts.offsets.to_numpy()])
    return (words if filled.all() else words.filter(filled)), counts
