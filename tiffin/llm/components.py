"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.runtime import Materializer
from tiffin.operators.lookup import lookup


def find_connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return (`node`, `root`) for each non-root node, where `root` is the smallest node in its component.

    `edges` has columns (`high`, `low`) with high > low. The number of iterations grows logarithmically with component
    size. Each uses min aggregations and joins, so a high-degree node's neighbours are never collected in one place.
    """
    edges = materialize(edges.distinct()).rows
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges))).rows
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.where("is_high AND degree > 1").count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup(edges, _min_neighbours(edges), "high")
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()
