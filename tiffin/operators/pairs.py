"""Skewed many-to-many joins, where a single key can produce most of the output.

Adaptive query execution (AQE) detects skew by input size, so it misses small groups with a large join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.lookup import lookup
from tiffin.operators.scratch import materialize
from tiffin.operators.timeline import hot_key_rows


def join_all_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on `keys`, salting hot keys to spread their output across tasks.

    Rows are counted per key on both sides. If the product of the counts is large, each side is hashed into salt
    buckets and replicated across the other side's buckets, so each pair is produced exactly once. Both sides are
    read twice.
    """
    keys, max_pairs = list(keys), hot_key_rows(left.sparkSession)
    counts_df = left.groupBy(keys).agg(F.count("*").alias("_left"))
    counts_df = counts_df.join(
        right.groupBy(keys).agg(F.count("*").alias("_right")), keys
    )
    salt_counts = (
        F.ceil(F.col(side) / max_pairs**0.5).alias(f"{side}_parts")
        for side in ("_left", "_right")
    )
    hot_keys = materialize(
        counts_df.where(F.col("_left") > max_pairs / F.col("_right")).select(
            *keys, *salt_counts
        )
    )
    if not hot_keys.count:
        return left.join(right, keys)

    join_keys = [*keys, "_left", "_right"]
    # An explicit partition count prevents AQE from coalescing the small salted partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, side: str, other: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*df.columns), F.coalesce(f"{side}_parts", F.lit(1)))
        other_salt = F.explode(
            F.sequence(F.lit(0), F.coalesce(f"{other}_parts", F.lit(1)) - 1)
        )
        salted = lookup(df, hot_keys.rows, keys, "left").select(
            *df.columns, salt.alias(side), other_salt.alias(other)
        )
        return salted.repartition(num_partitions, *join_keys)

    return (
        add_salt(left, "_left", "_right")
        .join(add_salt(right, "_right", "_left"), join_keys)
        .drop("_left", "_right")
    )
