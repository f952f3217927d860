"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `dimension` table that has one row per join key.

    No broadcast hint is used, because dimension tables grow over time. Adaptive query execution (AQE) broadcasts the
    dimension if its runtime size allows, and otherwise splits skewed partitions across multiple tasks.

    AQE's skew join optimization only applies when both sides are read directly from their own shuffles. A dimension
    that was just aggregated by the join key would skip its shuffle, forcing each key into a single task. Wrapping the
    key in a no-op expression that the optimizer cannot simplify forces the shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    reshuffled = dimension.withColumn(keys[0], F.greatest(keys[0], keys[0]))
    return df.join(reshuffled, keys, how)


def flag_found(
    df: DataFrame, dimension: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Left join using `lookup`, adding a boolean column `flag_col` that indicates whether the key matched."""
    joined = lookup(df, dimension.withColumn(flag_col, F.lit(True)), on, "left")
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())
