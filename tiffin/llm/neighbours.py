"""Approximate nearest neighbour search by inner product, using random-projection forests.

A shared routing tree partitions the space into regions and routes each query to the most promising ones. Within a
region, vectors are hash-partitioned into segments of bounded size, and queries into blocks. Each task builds a forest
for one segment, searches it for one block, and emits only each query's top results, which Spark merges across segments.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.arrays import as_matrix, sizes_to_offsets, concat_ranges
from tiffin.llm.projection_forest import ProjectionForest
from tiffin.llm.regions import route_to_regions
from tiffin.llm.runtime import (
    Materializer,
    checkpoint,
    with_join_hint,
    prepare,
    workspace,
)
from tiffin.operators.dedup import find_duplicate_keys

_CALIBRATION_QUERIES = 48
_REGION_KEY = ["dimensions", "region"]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    recall: float = 0.97,
    region_recall: float = 0.99,
    trees: int = 16,
    leaf_size: int = 64,
    segment_values: int = 1 << 20,
    sample_values: int = 1 << 22,
    block_queries: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top `count` neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have the columns `vec_id` and `embedding`, and `score` is the exact inner product. The routing tree is
    built from a sample of at most `sample_values` scalar values, and every vector is indexed. A brute-force search on a
    few queries calibrates how many regions to probe for `region_recall`, and how many leaves each task probes for
    `recall`; overall recall is roughly their product. This keeps the search fast on clustered data and accurate on
    unclustered data. A segment holds about `segment_values` scalar values and a block about `block_queries` queries.

    A query never matches its own id and is compared only with vectors of the same dimensionality. Ties go to the
    smaller id. Rows are dropped if their id is null or their vector is null, empty, zero or has a null or non-finite
    component. Results are deduplicated by id, keeping the best score. Other columns are ignored, and empty input
    returns no rows.
    """
    if min(count, trees, leaf_size) < 1 or not (
        0 < recall <= 1 and 0 < region_recall <= 1
    ):
        raise ValueError(
            "count, trees and leaf_size must be positive, and both recalls shares"
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(
            tile.sort_by("vec_id"), count, recall, trees, leaf_size, seed
        )

    with workspace(prepare(vectors.sparkSession)) as materialize:
        vectors, queries = (
            _cap_duplicate_vectors(_filter_valid_vectors(vectors), count, materialize),
            materialize(_filter_valid_vectors(queries).distinct()).rows,
        )
        vectors, routed_queries = route_to_regions(
            vectors,
            queries,
            count,
            region_recall,
            segment_values,
            sample_values,
            seed,
            materialize,
        )
        tiles = _build_tiles(
            vectors,
            materialize(routed_queries).rows,
            segment_values,
            block_queries,
            materialize,
        )
        tile_results = tiles.groupBy(*_REGION_KEY, "segment", "block").applyInArrow(
            search_tile, "query_id long, vec_id array<long>, score array<double>"
        )
        pairs = checkpoint(tile_results).rows.select(
            "query_id", F.inline(F.arrays_zip("vec_id", "score"))
        )
    best_scores = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= count
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    # Spark sorts NaN above infinity, so checking the min and max catches any non-finite component.
    max_abs = F.greatest(F.abs(F.array_min(vector)), F.abs(F.array_max(vector)))
    is_valid = (
        F.col("vec_id").isNotNull()
        & ~F.exists(vector, F.isnull)
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return df.where(is_valid).select(
        F.col("vec_id").cast("long"), vector, F.size(vector).alias("dimensions")
    )


def _cap_duplicate_vectors(
    vectors: DataFrame, count: int, materialize: Materializer
) -> DataFrame:
    """Keep only the `count + 1` smallest ids in each group of identical vectors.

    Identical vectors always tie, so even an exact search returns only their smallest ids, excluding the query's own.
    Only vectors with a duplicate hash are shuffled to find those ids.
    """
    hashed = vectors.withColumn("content", F.xxhash64("embedding"))
    duplicate_hashes = materialize(
        find_duplicate_keys(hashed, ["content"]).select("content")
    )
    if not duplicate_hashes.count:
        return vectors
    hash_lookup = with_join_hint(duplicate_hashes, row_bytes=32)
    id_rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    duplicates = (
        hashed.join(hash_lookup, "content", "left_semi")
        .distinct()
        .withColumn("place", id_rank)
    )
    capped_duplicates = materialize(
        duplicates.where(F.col("place") <= count + 1).drop("place")
    ).rows
    return (
        hashed.join(hash_lookup, "content", "left_anti")
        .unionByName(capped_duplicates)
        .drop("content")
    )


def _build_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    segment_values: int,
    block_queries: int,
    materialize: Materializer,
) -> DataFrame:
    """Pair every vector `segment` with every query `block` in the same region. The `asks` column flags query rows."""
    segment_counts = vectors.groupBy(_REGION_KEY).agg(
        F.ceil(F.sum("dimensions") / segment_values).alias("segments")
    )
    block_counts = queries.groupBy(_REGION_KEY).agg(
        F.ceil(F.count("*") / block_queries).alias("blocks")
    )
    bucket_counts = with_join_hint(
        materialize(segment_counts.join(block_counts, _REGION_KEY)), row_bytes=64
    )
    vector_cols = {
        "asks": F.lit(False),
        "segment": _hash_bucket("segments"),
        "block": _explode_buckets("blocks"),
    }
    query_cols = {
        "asks": F.lit(True),
        "segment": _explode_buckets("segments"),
        "block": _hash_bucket("blocks"),
    }
    vectors = vectors.join(bucket_counts, _REGION_KEY).withColumns(vector_cols)
    queries = queries.join(bucket_counts, _REGION_KEY).withColumns(query_cols)
    return vectors.unionByName(queries).drop("segments", "blocks")


def _hash_bucket(bucket_count_col: str) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.col(bucket_count_col))


def _explode_buckets(bucket_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(bucket_count_col) - 1))


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), as_matrix(table["embedding"])


def _search_tile(
    tile: pa.Table, count: int, recall: float, trees: int, leaf_size: int, seed: int
) -> pa.Table:
    """Find each query's neighbours in one tile. Identical vectors share a forest entry that maps to their sorted ids."""
    schema = pa.schema(
        [
            ("query_id", pa.int64()),
            ("vec_id", pa.list_(pa.int64())),
            ("score", pa.list_(pa.float64())),
        ]
    )
    is_query = tile["asks"].to_numpy()
    if is_query.all() or not is_query.any():
        return schema.empty_table()
    (query_ids, queries), (ids, vectors) = _to_ids_and_matrix(
        tile.filter(is_query)
    ), _to_ids_and_matrix(tile.filter(~is_query))
    vector_bytes = vectors.view(f"S{vectors.strides[0]}").ravel()
    _, first_indices, entry_indices, entry_counts = np.unique(
        vector_bytes, return_index=True, return_inverse=True, return_counts=True
    )
    ids_by_entry = ids[np.argsort(entry_indices, kind="stable")]
    entry_offsets = sizes_to_offsets(entry_counts)
    vectors = vectors[first_indices]
    forest = ProjectionForest(vectors, trees, leaf_size, seed)
    # Over-fetch so that `count` ids remain after removing duplicate ids and the query's own.
    fetch_count = int(
        np.sort(np.unique(ids, return_counts=True)[1])[-count - 1 :].sum()
    )
    n_probes = forest.probes_for(
        queries[:: len(queries) // _CALIBRATION_QUERIES + 1], fetch_count, recall
    )

    # Always rerank heavily duplicated entries, since missing one could lose most of a query's results.
    results = []
    always_rerank = entry_counts > max(count // 2, 1)
    for query_id, query in zip(query_ids, queries):
        entries = forest.search(query, fetch_count, n_probes, always_rerank)
        capped_counts = np.minimum(entry_counts[entries], count + 1)
        candidate_ids = ids_by_entry[
            concat_ranges(entry_offsets[entries], capped_counts)
        ]
        scores = np.repeat((vectors[entries] * query).sum(axis=1), capped_counts)
        order = np.lexsort((candidate_ids, -scores))
        order = order[np.sort(np.unique(candidate_ids[order], return_index=True)[1])]
        order = order[candidate_ids[order] != query_id][:count]
        results.append(
            {
                "query_id": query_id,
                "vec_id": candidate_ids[order],
                "score": scores[order],
            }
        )
    return pa.Table.from_pylist(results, schema)
