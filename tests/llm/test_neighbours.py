import math

import numpy as np
import pytest

from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tiffin.llm import queries
from tiffin.llm.neighbours import nearest_neighbours
from tiffin.llm.projection_forest import ProjectionForest
from tiffin.llm.regions import route_to_regions
from tiffin.llm.runtime import prepare, workspace


def table(spark, rows):
    return with_conflicting_columns(
        create_df(spark, list(rows), "vec_id long, embedding array<double>")
    )


def compute_recall(
    neighbours: list[tuple], vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Return recall@k after validating ranks, ordering and scores. A vector's ID is its index in `vectors`."""
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    assert neighbours == sorted(neighbours, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in neighbours] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in neighbours], abs=1e-11
    )
    exact_top_k = {
        query_id: [
            n for n in np.argsort(-vectors @ vectors[query_id]) if n != query_id
        ][:k]
        for query_id in query_ids
    }
    return np.mean(
        [vec_id in exact_top_k[query_id] for query_id, _, vec_id, _ in neighbours]
    )


def test_recall_on_sample(spark, sample_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    neighbours = collect_sorted_rows(
        queries.projection_forest_search(spark, sample_dir)
    )
    assert compute_recall(neighbours, vectors, range(0, len(vectors), 20), 20) >= 0.9


def test_recall_over_many_segments_with_unequal_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 16)) * rng.lognormal(0, 0.5, (4000, 1))
    vectors_df = table(spark, enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 20 = 0"),
        10,
        segment_values=20_000,
        block_queries=150,
    )
    assert (
        compute_recall(
            collect_sorted_rows(neighbours_df), vectors, range(0, 4000, 20), 10
        )
        >= 0.9
    )


def test_clustered_vectors_need_few_leaf_probes():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(100, 32)), 50, axis=0) + 0.2 * rng.normal(
        size=(5000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        ProjectionForest(vectors, trees=8, leaf_size=64, seed=0).probes_for(
            vectors[::200], 10, 0.97
        )
        * 64
        < 1000
    )


def test_clustered_queries_probe_few_regions_and_maintain_recall(spark):
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(160, 32)), 50, axis=0) + 0.2 * rng.normal(
        size=(8000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = table(spark, enumerate(vectors.tolist())).selectExpr(
        "vec_id", "embedding", "32 AS dimensions"
    )
    queries_df = vectors_df.where("vec_id % 10 = 0")
    size_params = {"segment_values": 250 * 32, "sample_values": 2048 * 32}
    with workspace(prepare(spark)) as materialize:
        assignments_df, probes_df = route_to_regions(
            vectors_df, queries_df, 10, 0.99, *size_params.values(), 0, materialize
        )
        assert collect_sorted_rows(assignments_df, "vec_id") == collect_sorted_rows(
            vectors_df, "vec_id"
        )
        assert assignments_df.select("region").distinct().count() == 32
        assert probes_df.count() <= 800 * 32 / 4
    assert (
        compute_recall(
            collect_sorted_rows(
                nearest_neighbours(vectors_df, queries_df, 10, **size_params)
            ),
            vectors,
            range(0, 8000, 10),
            10,
        )
        >= 0.9
    )


def test_returns_complete_results_with_small_regions_and_mixed_dimensions(
    cramped_spark,
):
    vectors = np.random.default_rng(5).normal(size=(100, 3))
    vectors_df = table(
        cramped_spark, [*enumerate(vectors.tolist()), (100, [1.0]), (101, [2.0])]
    )
    neighbours = collect_sorted_rows(
        nearest_neighbours(
            vectors_df,
            vectors_df.where("vec_id % 20 = 0"),
            30,
            region_recall=0.1,
            segment_values=48,
        )
    )
    assert neighbours.pop() == (100, 1, 101, 2.0)
    assert compute_recall(neighbours, vectors, range(0, 100, 20), 30) == 1


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(cramped_spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (None, [9.0, 9.0]),
        (1, [9.0, 9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    rows += [
        (5, [2.0, 1.0]),
        (4, [2.0, -1.0]),
        (4, [2.0, -1.0]),
        (3, [-1.0, 0.0]),
        (3, [0.5, 0.0]),
    ]
    vectors_df = table(cramped_spark, rows)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id <= 1 OR vec_id >= 10")
    )
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 4, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 3, 0.5),
    ]


def test_returns_lowest_ids_among_duplicate_vectors(spark):
    random_vectors = np.random.default_rng(3).uniform(-1, 1, (600, 4)).tolist()
    vectors_df = table(
        spark, [(n, [2.0] * 4 if n % 3 == 0 else random_vectors[n]) for n in range(600)]
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 6"), 5, segment_values=1000
    )
    assert collect_sorted_rows(neighbours_df, "rank", "vec_id") == list(
        enumerate([0, 3, 9, 12, 15], 1)
    )
