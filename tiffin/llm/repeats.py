"""Exact substring deduplication with per-shard suffix arrays.

A *window* is the first `length` bytes of a document suffix. A byte is removed if a window that covers it also occurs
anywhere else in the corpus.

1. Split the input into shards. Each shard's suffix array and LCP array identify its duplicate windows, leaving one
   representative of each distinct window to compare with the other shards.
2. Compute each window's *anchor* (minimizer), the substring with the smallest hash. Equal windows have equal anchors.
   Adjacent windows usually share one, so they are shuffled together as a *run*, and only if the anchor occurs again.
3. Merge the runs of each anchor across shards, using binary search on their bytes.

Hashes are used only for partitioning. Matches always compare the actual bytes, so the result is exact. To limit skew,
identical runs are aggregated before the shuffle, and anchors with too many distinct runs are split on additional bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.arrays import (
    find_runs,
    sizes_to_offsets,
    concat_ranges,
    slice_batches_by_size,
)
from tiffin.llm.rows import ROW_KEY, nest_row, let, row_key, unnest_row, utf8_bytes
from tiffin.llm.runtime import (
    Materializer,
    checkpoint,
    with_join_hint,
    prepare,
    workspace,
)
from tiffin.llm.suffix_arrays import (
    MAX_SHARD_BYTES,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from tiffin.operators.dedup import find_duplicate_keys
from tiffin.operators.lookup import lookup

# An evidence row assigns a weight to a range of windows. A window is a duplicate if its total weight is positive.
# Shuffled runs count as duplicates until the merge clears them, so it emits nothing for copies of a common passage.
_REPEATS_IN_SHARD, _SENT, _CLEARED = 2, 1, -1
_EVIDENCE_SCHEMA = "row_id long, row_check long, start int, windows int, weight int"
_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_RUN_SPLIT_WIDTHS = (16, 4, 1)
_RUNS_PER_MERGE = 128
_HASH_BASE = 0x9E3779B97F4A7C15


def mark_repeats(
    docs: DataFrame, length: int = 200, shard_bytes: int = 1 << 17, max_runs: int = 512
) -> DataFrame:
    """Add `spans`: the maximal UTF-8 byte ranges (`start`, `end`) covered by duplicate windows, in text order.

    Windows never cross document boundaries, but duplicates may occur within a document and may overlap. Every
    occurrence is marked, including the first. Texts that are null, empty or shorter than `length` have no spans. A
    duplicate row counts as another occurrence of its text. IDs may be null or non-unique. Texts longer than
    `shard_bytes` are split across shards. Other columns are preserved regardless of name. Empty input returns no rows.

    `shard_bytes` and `max_runs` (the maximum runs merged per key) limit memory use and do not affect the result.
    """
    if length < 1 or shard_bytes < 1 or 2 * shard_bytes + length > MAX_SHARD_BYTES:
        raise ValueError(
            f"length and shard_bytes must be positive, with two shards under {MAX_SHARD_BYTES} bytes"
        )
    texts = docs.select(*row_key(), utf8_bytes("text").alias("bytes")).where(
        F.length("bytes") >= length
    )
    with workspace(prepare(docs.sparkSession)) as save:
        index_fn = partial(_index_shards, length=length, shard_bytes=shard_bytes)
        indexed = save(
            _split_texts(texts, length, shard_bytes).mapInArrow(
                index_fn, f"{_EVIDENCE_SCHEMA}, key long, place int"
            )
        ).rows
        candidates = indexed.where(F.col("weight") == _SENT)
        shared_key_runs = save(
            lookup(
                candidates, find_duplicate_keys(candidates, ["key"]), "key", "left_semi"
            )
        ).rows
        runs = _split_hot_keys(
            _attach_run_bytes(shared_key_runs, texts, length), length, max_runs, save
        )
        runs_by_key = runs.repartition("key").sortWithinPartitions("key")
        cleared = runs_by_key.mapInArrow(
            partial(_merge_partition, length=length), _EVIDENCE_SCHEMA
        )
        sources = (
            indexed.where(F.col("weight") == _REPEATS_IN_SHARD),
            shared_key_runs,
            cleared,
        )
        evidence = reduce(
            DataFrame.union, (source.select(cleared.columns) for source in sources)
        )
        entries = F.collect_set(F.array("start", "windows", "weight"))
        evidence_by_doc = evidence.groupBy(ROW_KEY).agg(entries.alias("evidence"))
        spans = checkpoint(
            evidence_by_doc.select(
                *ROW_KEY, _build_spans(F.col("evidence"), length).alias("spans")
            )
        ).rows
    marked = nest_row(docs, *row_key()).join(spans, ROW_KEY, "left")
    return unnest_row(marked, spans=F.coalesce("spans", F.array()))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove the spans found by `mark_repeats` from `text`, and drop documents that become empty.

    A character is removed entirely if any of its bytes is. Documents without repeats, including nulls, are unchanged.
    """
    marked = mark_repeats(nest_row(docs, "doc_id", "text"), length)
    has_repeats = F.size("spans") > 0
    remaining_text = bytes_outside(
        F.when(has_repeats, utf8_bytes("text")), F.col("spans"), whole_characters=True
    ).cast("string")
    deduplicated = marked.withColumn(
        "text", F.when(has_repeats, remaining_text).otherwise(F.col("text"))
    )
    return unnest_row(
        deduplicated.where(~has_repeats | (F.col("text") != "")), text=F.col("text")
    )


def bytes_outside(
    data: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Concatenate the bytes of `data` that fall outside `spans`, treating null data as empty."""

    def remove_spans(text: bytes, doc_spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(offset for span in doc_spans for offset in (span["start"], span["end"])),
            len(text),
        ]
        parts = (
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            (
                remove_spans(text.as_py() or b"", doc_spans.as_py())
                for text, doc_spans in zip(texts, span_lists)
            ),
            pa.binary(),
        )

    # Marked nondeterministic only to prevent a filter on the result from evaluating the UDF twice.
    return remove_spans_udf.asNondeterministic()(data, spans)


def _split_texts(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Split texts into overlapping chunks so that each window is contained in exactly one chunk."""
    starts = F.sequence(F.lit(0), F.length("bytes") - length, F.lit(shard_bytes))

    def extract_chunk(text: Column, start: Column) -> Column:
        return F.struct(
            start.alias("start"),
            F.substring(text, start + 1, shard_bytes + length - 1).alias("bytes"),
        )

    return texts.select(*ROW_KEY, _explode_excerpts(starts, extract_chunk))


def _explode_excerpts(
    locations: Column, extract: Callable[[Column, Column], Column]
) -> Column:
    """Emit one row per location in `bytes`. Each reference to a binary column copies it, so it is read only once."""
    return F.inline(
        let(
            F.col("bytes"),
            lambda text: F.transform(
                locations, lambda location: extract(text, location)
            ),
        )
    )


class _Windows:
    """Sequentially numbered windows over a batch of text chunks."""

    def __init__(self, chunks: pa.RecordBatch, length: int):
        sizes = pc.binary_length(chunks["bytes"]).to_numpy()
        self.pieces = chunks
        self.text = np.frombuffer(b"".join(chunks["bytes"].to_pylist()), np.uint8)
        self.counts = sizes - length + 1
        self.firsts = sizes_to_offsets(self.counts)
        self.positions = concat_ranges(sizes_to_offsets(sizes)[:-1], self.counts)

    def evidence(self, starts: np.ndarray, counts: np.ndarray, weight: int) -> dict:
        """Build evidence rows with document-relative offsets. Each window range must lie within one chunk."""
        chunk_idx = np.searchsorted(self.firsts, starts, "right") - 1
        return {
            **{name: self.pieces[name].take(chunk_idx) for name in ROW_KEY},
            "start": (
                self.pieces["start"].to_numpy()[chunk_idx]
                + starts
                - self.firsts[chunk_idx]
            ).astype(np.int32),
            "windows": counts.astype(np.int32),
            "weight": np.full(len(starts), weight, np.int32),
        }

    def evidence_where(self, mask: np.ndarray, weight: int) -> dict:
        windows = np.flatnonzero(mask)
        starts, counts = find_runs(
            windows
            + np.searchsorted(self.firsts, windows, "right")
            - np.arange(len(windows))
        )
        return self.evidence(windows[starts], counts, weight)


def _index_shards(
    batches: Iterable[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if shards := [
            _index_shard(shard, length)
            for shard in slice_batches_by_size([batch], "bytes", shard_bytes)
        ]:
            yield pa.concat_batches(shards)


def _index_shard(chunks: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the window ranges duplicated within a shard and the candidate runs for cross-shard matching."""
    windows = _Windows(chunks, length)
    is_duplicate, is_redundant = _find_repeats_in_shard(
        windows.text, windows.positions, length
    )
    local = windows.evidence_where(is_duplicate, _REPEATS_IN_SHARD)
    local |= {
        "key": pa.nulls(len(local["start"]), pa.int64()),
        "place": pa.nulls(len(local["start"]), pa.int32()),
    }

    anchor_bytes = max(1, length // 4)
    hashes = _substring_hashes(windows.text, anchor_bytes)
    anchors = _leftmost_minima(hashes, length - anchor_bytes + 1)[windows.positions]
    starts, counts = find_runs(anchors)
    is_candidate = ~np.logical_and.reduceat(is_redundant, starts)
    starts = starts[is_candidate]
    counts = counts[is_candidate]
    relative_offsets = (windows.positions[starts] - anchors[starts] + length).astype(
        np.int32
    )
    candidates = windows.evidence(starts, counts, _SENT) | {
        "key": hashes[anchors[starts]],
        "place": relative_offsets,
    }
    return pa.concat_batches([pa.record_batch(local), pa.record_batch(candidates)])


def _find_repeats_in_shard(
    text: np.ndarray, positions: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over the windows at `positions`: all duplicates, and all but one of each duplicate group."""
    suffix_array = build_suffix_array(text)
    matches_previous = np.append(build_lcp_array(text, suffix_array) >= length, False)
    ranks = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
    is_window, is_duplicate, is_redundant = np.zeros((3, len(text)), bool)
    is_window[positions] = True
    is_valid = is_window[suffix_array[ranks]]
    members = suffix_array[ranks][is_valid]
    group_ids = np.cumsum(~matches_previous[ranks])[is_valid]
    same_group = group_ids[1:] == group_ids[:-1]
    is_duplicate[members[:-1][same_group]] = is_duplicate[members[1:][same_group]] = (
        is_redundant[members[1:][same_group]]
    ) = True
    return is_duplicate[positions], is_redundant[positions]


@cache
def _hash_powers(bits: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(1 << bits, pow(_HASH_BASE, sign, 1 << 64), np.uint64))
        for sign in (1, -1)
    )


def _substring_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial rolling hash of every substring of `size` bytes."""
    powers, inverse_powers = _hash_powers(len(text).bit_length())
    prefix_sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(inverse_powers[: len(text)] * text, out=prefix_sums[1:])
    return (
        (prefix_sums[size:] - prefix_sums[:-size]) * powers[size : len(text) + 1]
    ).view(np.int64)


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `width` hashes, comparing high bits only."""
    minima = hashes & ~MAX_SHARD_BYTES | np.arange(len(hashes))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & MAX_SHARD_BYTES


def _attach_run_bytes(runs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Join each run to its bytes. Duplicate rows each emit the run, so it is correctly counted as a duplicate."""
    runs_by_doc = runs.groupBy(ROW_KEY).agg(
        F.collect_set(F.struct("key", "place", "start", "windows")).alias("runs")
    )

    def with_bytes(text: Column, run: Column) -> Column:
        content = F.substring(text, run["start"] + 1, run["windows"] + length - 1)
        return run.withField("bytes", content).dropFields("windows")

    runs_with_bytes = texts.join(runs_by_doc, ROW_KEY).select(
        *ROW_KEY, _explode_excerpts(F.col("runs"), with_bytes)
    )
    return runs_with_bytes.withColumn("copies", F.lit(1))


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Aggregate identical runs into one row. Its source location is used only when there is a single copy."""
    source_columns = (F.min(name).alias(name) for name in (*ROW_KEY, "start"))
    return runs.groupBy("key", "place", "bytes").agg(
        F.sum("copies").alias("copies"), *source_columns
    )


def _split_hot_keys(
    runs: DataFrame, length: int, max_runs: int, save: Materializer
) -> DataFrame:
    """Deduplicate runs and split hot keys so that each key has at most `max_runs` runs."""
    runs = save(_deduplicate_runs(runs)).rows
    completed = []
    for width in _RUN_SPLIT_WIDTHS:
        hot_keys = save(runs.groupBy("key").count().where(F.col("count") > max_runs))
        if not hot_keys.count:
            break
        keys = with_join_hint(hot_keys, row_bytes=32)
        completed.append(runs.join(keys, "key", "left_anti"))
        runs = save(
            _deduplicate_runs(
                _split_runs(
                    runs.join(keys, "key", "left_semi"), length, min(width, length)
                )
            )
        ).rows
    return reduce(DataFrame.unionByName, completed, runs)


def _split_runs(runs: DataFrame, length: int, width: int) -> DataFrame:
    """Split runs into buckets of `width` offsets, and rekey each part by the bytes all windows in its bucket cover."""
    offset = F.col("place")
    bucket_start = F.col("cell")
    last_offset = offset + F.length("bytes") - length
    skipped = F.greatest(bucket_start - offset, F.lit(0))
    size = F.least(last_offset, bucket_start + width - 1) - offset - skipped + length
    shared_bytes = F.substring(
        "bytes", bucket_start + width - offset, length - width + 1
    )
    return runs.withColumn(
        "cell",
        F.explode(F.sequence(offset - offset % width, last_offset, F.lit(width))),
    ).select(
        F.xxhash64("key", bucket_start, shared_bytes).alias("key"),
        (offset + skipped).alias("place"),
        F.substring("bytes", skipped + 1, size).alias("bytes"),
        "copies",
        *ROW_KEY,
        (F.col("start") + skipped).alias("start"),
    )


def _merge_partition(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Emit `_CLEARED` evidence for windows that occur once in their own run and in no other run."""
    for batch in _align_batches_to_keys(batches):
        keys = batch["key"].to_numpy()
        batch = batch.filter(np.isin(keys, keys[batch["copies"].to_numpy() == 1]))
        key_starts, _ = find_runs(batch["key"].to_numpy())
        boundaries = key_starts[find_runs(key_starts // _RUNS_PER_MERGE)[0]]
        if cleared := [
            _clear_unique_windows(batch[start:end], length)
            for start, end in pairwise([*boundaries, len(batch)])
        ]:
            yield pa.concat_batches(cleared)


def _clear_unique_windows(runs: pa.RecordBatch, length: int) -> pa.RecordBatch:
    windows = _Windows(runs, length)
    is_matched = merge_runs(
        windows.text,
        windows.counts,
        runs["key"].to_numpy(),
        runs["place"].to_numpy(),
        length,
    )
    is_single_copy = np.repeat(runs["copies"].to_numpy() == 1, windows.counts)
    return pa.record_batch(
        windows.evidence_where(is_single_copy & ~is_matched, _CLEARED)
    )


def _align_batches_to_keys(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted input so that no key spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        keys = batch["key"].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        yield batch[:last_key_start]
        pending = [batch[last_key_start:]]
    yield from pending


def _build_spans(evidence: Column, length: int) -> Column:
    """Sum a document's evidence weights and merge its duplicate windows into byte spans."""

    def merge_intervals(entries: list[list[int]]) -> list[tuple[int, int]]:
        events = [(start, weight) for start, _, weight in entries]
        events += [
            (start + num_windows, -weight) for start, num_windows, weight in entries
        ]
        spans, total_weight = [], 0
        for (start, delta), (end, _) in pairwise(sorted(events)):
            total_weight += delta
            if total_weight > 0 and end > start:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, end + length - 1))
        return spans

    @F.arrow_udf("array<struct<start: int, end: int>>")
    def build_spans_udf(doc_evidence: pa.Array) -> pa.Array:
        entries = doc_evidence.flatten().flatten().to_numpy().reshape(-1, 3)
        doc_ranges = pairwise(sizes_to_offsets(doc_evidence.value_lengths().to_numpy()))
        return pa.array(
            [merge_intervals(entries[start:end].tolist()) for start, end in doc_ranges],
            pa.list_(_SPAN_TYPE),
        )

    return build_spans_udf(evidence)
