"""Partition vectors into regions and route nearest neighbour queries to them with a shared routing tree.

The routing tree is a single random-projection tree built from a bounded sample. Every vector is assigned to one of its
leaves, called a *region*, and queries probe regions in best-first order. The probe count is calibrated by a brute-force
search over all vectors for a few queries: clustered data needs only a few regions, while unclustered data needs most.
"""

import math
from collections.abc import Iterable, Iterator, Set

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.arrays import as_matrix
from tiffin.llm.projection_forest import ProjectionForest
from tiffin.llm.runtime import Materializer

_CALIBRATION_QUERIES = 256
_FEWEST_SAMPLES_IN_A_REGION = 16
_MOST_SAMPLES_IN_A_REGION = 256


def route_to_regions(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    recall: float,
    region_values: int,
    sample_values: int,
    seed: int,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the vectors with their assigned `region`, and the queries with one row per `region` to probe.

    Both inputs have the columns `vec_id`, `embedding` and `dimensions`. The probed regions contain roughly a `recall`
    fraction of the queries' top `count` neighbours. A region holds about `region_values` scalar values, or more if a
    sample of `sample_values` is too small to define that many regions. The routing tree covers only the most common
    query dimensionality; every other dimensionality gets a single region.
    """
    most_common = (
        queries.groupBy("dimensions")
        .count()
        .orderBy(F.desc("count"), "dimensions")
        .first()
    )
    dimensions, n_queries = most_common or (1, 0)
    is_routable = F.col("dimensions") == dimensions
    n_vectors = vectors.where(is_routable).count()
    vectors, queries = (df.withColumn("region", F.lit(0)) for df in (vectors, queries))
    if not n_queries or n_vectors * dimensions <= region_values:
        return vectors, queries

    n_regions = math.ceil(n_vectors * dimensions / region_values)
    sample_rows = min(
        _MOST_SAMPLES_IN_A_REGION * n_regions, math.ceil(sample_values / dimensions)
    )
    sample = as_matrix(
        _sample_by_hash(vectors.where(is_routable), n_vectors, sample_rows)["embedding"]
    )
    leaf_size = max(math.ceil(len(sample) / n_regions), _FEWEST_SAMPLES_IN_A_REGION)
    routing_tree = vectors.sparkSession.sparkContext.broadcast(
        ProjectionForest(sample, 1, leaf_size, seed)
    )
    assigned_vectors = materialize(
        _assign_regions(vectors.where(is_routable), routing_tree)
    ).rows
    query_sample = _sample_by_hash(
        queries.where(is_routable), n_queries, _CALIBRATION_QUERIES
    )
    n_probes = _estimate_probe_count(
        assigned_vectors, query_sample, routing_tree.value, count, recall
    )
    region_sizes = assigned_vectors.groupBy("region").agg(F.count_distinct("vec_id"))
    large_regions = {region for region, size in region_sizes.collect() if size > count}
    routed_queries = _route_queries(
        queries.where(is_routable), routing_tree, n_probes, large_regions
    )
    return assigned_vectors.unionByName(
        vectors.where(~is_routable)
    ), routed_queries.unionByName(queries.where(~is_routable))


def _sample_by_hash(df: DataFrame, total_rows: int, sample_rows: int) -> pa.Table:
    """Return the `sample_rows` rows with the smallest hashes, pre-filtering so that only likely candidates are sorted."""
    normalized_hash = F.xxhash64("embedding", "vec_id") / 2.0**64 + 0.5
    return (
        df.where(normalized_hash <= (2 * sample_rows + 50) / total_rows)
        .orderBy(normalized_hash)
        .limit(sample_rows)
        .toArrow()
    )


def _assign_regions(vectors: DataFrame, routing_tree: Broadcast) -> DataFrame:
    @F.arrow_udf("int")
    def find_region(embeddings: pa.Array) -> pa.Array:
        return pa.array(routing_tree.value.leaf_of(as_matrix(embeddings)), pa.int32())

    return vectors.withColumn("region", find_region("embedding"))


def _route_queries(
    queries: DataFrame, routing_tree: Broadcast, n_probes: int, large_regions: Set[int]
) -> DataFrame:
    """Route each query to `n_probes` regions, adding more until one of them is in `large_regions`.

    A large region has enough distinct ids to fill a query's result on its own.
    """

    def select_regions(query: np.ndarray) -> list[int]:
        regions, has_large_region = [], False
        for region in routing_tree.value.leaves_by_promise(query):
            regions.append(region)
            has_large_region |= region in large_regions
            if has_large_region and len(regions) >= n_probes:
                break
        return regions

    @F.arrow_udf("array<int>")
    def select_regions_batch(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            map(select_regions, as_matrix(embeddings)), pa.list_(pa.int32())
        )

    return queries.withColumn(
        "region", F.explode_outer(select_regions_batch("embedding"))
    )


def _estimate_probe_count(
    vectors: DataFrame,
    query_sample: pa.Table,
    routing_tree: ProjectionForest,
    count: int,
    recall: float,
) -> int:
    """Return the number of regions to probe to reach `recall` on `query_sample`, measured against brute-force search."""
    queries = as_matrix(query_sample["embedding"])
    probe_ranks = [
        1 + np.argsort(list(routing_tree.leaves_by_promise(query))) for query in queries
    ]
    exact_neighbours = _find_exact_neighbours(
        vectors, query_sample["vec_id"].to_numpy(), queries, count
    ).collect()
    return int(
        np.quantile(
            [probe_ranks[row.trial][row.region] for row in exact_neighbours] or [1],
            recall,
            method="higher",
        )
    )


def _find_exact_neighbours(
    vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, count: int
) -> DataFrame:
    """Return the `region` of each query's exact top `count` neighbours. `trial` is the row index into `queries`."""

    def find_top_k_per_batch(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            scores = queries @ as_matrix(batch["embedding"]).T
            k = min(count + 1, len(batch))
            row_indices = np.argpartition(scores, -k)[:, -k:].ravel()
            query_indices = np.repeat(np.arange(len(queries)), k)
            top_k = {
                "trial": query_indices,
                "score": scores[query_indices, row_indices],
                "region": batch["region"].take(row_indices),
            }
            yield pa.record_batch(top_k).filter(
                batch["vec_id"].to_numpy()[row_indices] != query_ids[query_indices]
            )

    candidates = vectors.mapInArrow(
        find_top_k_per_batch, "trial long, score double, region int"
    )
    rank = F.row_number().over(
        Window.partitionBy("trial").orderBy(F.desc("score"), "region")
    )
    return candidates.withColumn("rank", rank).where(F.col("rank") <= count)
