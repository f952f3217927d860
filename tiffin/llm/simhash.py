"""Near-duplicate detection with SimHash and a byte-position inverted index.

Two fingerprints within Hamming distance `d` match in at least `8 - d` of their eight byte positions. The index maps
each (position, byte) to a posting list of fingerprints. A pair's score is the number of lists it shares, and the
exact distance is computed only for pairs that reach the guaranteed minimum score.

A global index would have posting lists of n / 256 entries. Spark therefore first partitions it into blocks by the
first few positions a pair shares, and each task counts matches in the later positions of one block. Tasks return a
spanning forest of their edges instead of all pairs.

A block skewed by many near-duplicates is hash-partitioned into buckets (*strips*) of bounded size. Matching within
each strip already connects most of such a cluster. Members of this largest component, the block's *core*, need no
further comparison with each other, so only the remaining *outliers* are then compared with every strip.
"""

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.arrays import sizes_to_offsets, concat_ranges
from tiffin.llm.components import find_connected_components
from tiffin.llm.rows import ROW_KEY, nest_row, row_key, unnest_row, utf8_bytes
from tiffin.llm.runtime import (
    Materializer,
    checkpoint,
    with_join_hint,
    prepare,
    workspace,
)
from tiffin.operators.lookup import lookup
from tiffin.operators.scratch import Materialized

_SEED = 42
_POSITIONS = 8
_BLOCK_KEY = ["mask", "block"]
_TEXT_CHUNK_BYTES = 1 << 18
_WHITE_SPACE = re.compile(rb"\s")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return each input row's `doc_id`, 64-bit `fingerprint` and `component_id`, the minimum ID in its component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null and empty texts have
    fingerprint zero and are matched like any other. Duplicate rows are preserved. Rows with null IDs are matched too,
    but `component_id` is null only if every ID in the group is null. Tied fingerprint bits are zero, and long texts are
    not truncated. Other columns are ignored. Empty input returns no rows. `tile_rows` limits per-task memory use and
    does not affect the result.
    """
    members, representatives = _cluster_documents(
        docs, shingle_words, max_distance, tile_rows
    )
    grouped = members.join(representatives, "fingerprint")
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one row with the minimum ID from each of the `near_duplicate_groups`, preserving all columns."""
    _, representatives = _cluster_documents(
        docs, shingle_words, max_distance, tile_rows
    )
    keys_to_keep = representatives.where("fingerprint = root").select("leader.*")
    return unnest_row(
        nest_row(docs, *row_key())
        .dropDuplicates(ROW_KEY)
        .join(keys_to_keep, ROW_KEY, "left_semi")
    )


def simhash(column: str, shingle_words: int = 4) -> Column:
    """Compute SimHash as a signed long: the bits set in more than half of the XXH64 hashes of a text's word shingles.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than `shingle_words` words forms a single
    shingle. Long texts are tokenized in chunks to limit memory use.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash_udf(utf8_bytes(column))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + _TEXT_CHUNK_BYTES)
        end = separator.end() if separator else len(text)
        words = (
            words[max(0, len(words) - shingle_words + 1) :]
            + text[start:end].lower().split()
        )
        has_full_shingle |= len(words) >= shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        start = end
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each distinct fingerprint's component `root` and representative (`leader`)."""
    if shingle_words < 1 or not 0 <= max_distance < _POSITIONS:
        raise ValueError(
            "a shingle needs a word, and only distances from 0 to 7 guarantee a shared byte"
        )
    spark = prepare(docs.sparkSession)
    members = checkpoint(
        docs.select(
            "doc_id", *row_key(), simhash("text", shingle_words).alias("fingerprint")
        )
    ).rows
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)
    with workspace(spark) as save:
        fingerprints = save(
            members.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        roots = find_connected_components(
            link_fingerprints(fingerprints, max_distance, tile_rows, save), save
        )
        clustered = save(_with_root(fingerprints.rows, roots)).rows
        representatives = clustered.groupBy("root").agg(F.min("first").alias("leader"))
        return (
            members,
            checkpoint(
                lookup(clustered.select("fingerprint", "root"), representatives, "root")
            ).rows,
        )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _block_masks(num_fingerprints: int, max_distance: int, tile_rows: int) -> list[int]:
    """Return a bitmask for each possible set of first matching byte positions in a near-duplicate pair.

    Masks use enough positions for a block of uniformly distributed fingerprints to fit in a tile, while leaving at
    least one matching position for the inverted index to find.
    """
    width = 0
    while (
        num_fingerprints > tile_rows * 256**width
        and width < _POSITIONS - max_distance - 1
    ):
        width += 1
    return [
        int.from_bytes(
            bytes(0xFF * (position in selected) for position in range(_POSITIONS)),
            "little",
            signed=True,
        )
        for selected in combinations(range(max_distance + width), width)
    ]


def link_fingerprints(
    fingerprints: Materialized, max_distance: int, tile_rows: int, save: Materializer
) -> DataFrame:
    """Return edges (`high`, `low`) between distinct fingerprints, with the same connectivity as all matching pairs."""
    masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in _block_masks(fingerprints.count, max_distance, tile_rows)
        )
    )
    blocked = fingerprints.rows.select("fingerprint", F.explode(masks).alias("mask"))
    blocked = blocked.withColumn(
        "block", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    strip_counts = blocked.groupBy(_BLOCK_KEY).agg(
        F.round(F.count("*") / tile_rows).cast("int").alias("strips")
    )
    skewed_blocks = save(strip_counts.where("strips > 1"))
    blocked = blocked.join(
        with_join_hint(skewed_blocks, row_bytes=64), _BLOCK_KEY, "left"
    )
    strip = _hash_strip(F.coalesce("strips", F.lit(1)))
    edges = _link_tiles(
        blocked.withColumns({"strip": strip, "partner": strip}), max_distance
    )
    if not skewed_blocks.count:
        return edges
    roots = find_connected_components(edges, save)
    members = save(_with_root(blocked.where("strips > 1").drop("strips"), roots)).rows
    return roots.toDF("high", "low").union(
        _link_tiles(_build_outlier_tiles(members, tile_rows, save), max_distance)
    )


def _hash_strip(num_strips: Column) -> Column:
    """Assign a strip by hash. Salting with the mask groups a fingerprint with different candidates in each block."""
    return F.pmod(F.hash("fingerprint", "mask"), num_strips)


def _build_outlier_tiles(
    members: DataFrame, tile_rows: int, save: Materializer
) -> DataFrame:
    """Assign each block member a `strip` and replicate it for each `partner` strip, skipping core-to-core pairs."""
    core = F.max(F.struct("count", "root"))
    layouts = (
        members.groupBy(*_BLOCK_KEY, "root")
        .count()
        .groupBy(_BLOCK_KEY)
        .agg(
            core["root"].alias("core"),
            F.ceil(core["count"] / tile_rows).alias("core_strips"),
            F.ceil((F.sum("count") - core["count"]) / tile_rows).alias("stray_strips"),
        )
    )
    unresolved = members.join(
        with_join_hint(save(layouts.where("stray_strips > 0")), row_bytes=96),
        _BLOCK_KEY,
    )
    in_core = F.col("root") == F.col("core")
    core_strips = F.col("core_strips")
    outlier_strips = F.col("stray_strips")
    strip = F.when(in_core, outlier_strips + _hash_strip(core_strips)).otherwise(
        _hash_strip(outlier_strips)
    )
    num_partners = F.when(in_core, outlier_strips).otherwise(
        outlier_strips + core_strips
    )
    return unresolved.withColumns(
        {"strip": strip, "partner": F.explode(F.sequence(F.lit(0), num_partners - 1))}
    )


def _link_tiles(assignments: DataFrame, max_distance: int) -> DataFrame:
    """Build a spanning forest of the near-duplicate pairs between each `strip` of a block and its `partner`."""

    def link_tile(key: tuple, tile: pa.Table) -> pa.Table:
        mask, _, left_strip, right_strip = (part.as_py() for part in key)
        tile = tile.sort_by("fingerprint")
        fingerprints = tile["fingerprint"].to_numpy()
        strip_ids = tile["strip"].to_numpy()
        left_idx = np.flatnonzero(strip_ids == left_strip)
        right_idx = np.flatnonzero(strip_ids == right_strip)
        left_matches, right_matches = _find_close_pairs(
            fingerprints[left_idx], fingerprints[right_idx], mask, max_distance
        )
        roots = _find_component_roots(
            len(fingerprints), left_idx[left_matches], right_idx[right_matches]
        )
        is_non_root = roots != np.arange(len(fingerprints))
        return pa.table(
            {"high": fingerprints[is_non_root], "low": fingerprints[roots[is_non_root]]}
        )

    strip_pair = F.least("strip", "partner").alias("left"), F.greatest(
        "strip", "partner"
    ).alias("right")
    tiles = assignments.select(
        *_BLOCK_KEY, *strip_pair, "strip", "fingerprint"
    ).groupBy(*_BLOCK_KEY, "left", "right")
    return tiles.applyInArrow(link_tile, "high long, low long")


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, mask: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Index `right` on the byte positions after `mask`, probe with `left`, and filter candidates by Hamming distance."""
    shared_positions = [
        position for position in range(_POSITIONS) if mask >> 8 * position & 1
    ]
    match_counts = np.full(len(left) * len(right), len(shared_positions), np.uint8)
    for position in range(max(shared_positions, default=-1) + 1, _POSITIONS):
        left_bytes = left >> 8 * position & 0xFF
        right_bytes = right >> 8 * position & 0xFF
        postings = np.argsort(right_bytes)
        sizes = np.bincount(right_bytes, minlength=256)
        matches = postings[
            concat_ranges(sizes_to_offsets(sizes)[left_bytes], sizes[left_bytes])
        ]
        match_counts[
            np.repeat(np.arange(len(left)) * len(right), sizes[left_bytes]) + matches
        ] += 1
    left_idx, right_idx = np.divmod(
        np.flatnonzero(match_counts >= _POSITIONS - max_distance), max(len(right), 1)
    )
    is_close = (
        np.bitwise_count((left[left_idx] ^ right[right_idx]).view(np.uint64))
        <= max_distance
    )
    return left_idx[is_close], right_idx[is_close]


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given the edges (`src`, `dst`)."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
