"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each record is assigned to the best-scoring shard, based on a hash of the record key and shard ID. Scores are
independent of other shards, so adding a shard only moves records into it, and removing one only moves its own records.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.rows import nest_row, unnest_row
from tiffin.llm.runtime import prepare, workspace
from tiffin.operators.numbering import number_rows

_UNIFORM_BITS = 52


def equal_weights(num_shards: int) -> dict[int, float]:
    return dict.fromkeys(range(num_shards), 1.0)


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard ID for `key`. `weights` maps each shard ID to its relative share of the records.

    Keys are hashed as strings, so widening the key type does not change assignments. Null is treated like any other
    key. Ties are broken by the lowest shard ID.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "it takes at least one shard, and weights that are positive and finite"
        )
    shard_ids = F.lit(sorted(weights))

    def score_shard(shard: Column, weight: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(key.cast("string"), shard), 64 - _UNIFORM_BITS
        )
        return -F.log((hash_bits + 0.5) / 2.0**_UNIFORM_BITS) / weight

    scores = F.zip_with(
        shard_ids,
        F.lit([float(weights[shard]) for shard in sorted(weights)]),
        score_shard,
    )
    return F.array_min(F.arrays_zip(scores.alias("time"), shard_ids.alias("shard")))[
        "shard"
    ]


def assign_shards(df: DataFrame, key: str, weights: Mapping[int, float]) -> DataFrame:
    """Add `shard` and `slot`, a consecutive zero-based index within the shard, ordered by key hash.

    Rows with equal or null keys share a shard but get distinct slots, even if they are exact duplicates. Slots are
    numbered over sorted ranges, so neither a shard nor a hot key has to be processed by a single task. Other columns
    are preserved regardless of name or size. Empty input returns no rows.
    """
    shard = rendezvous_shard(F.col(key), weights)
    key_hash = F.xxhash64(F.col(key).cast("string"))
    with workspace(prepare(df.sparkSession)) as save:
        tiebreaker = F.monotonically_increasing_id()
        sharded = save(
            nest_row(
                df,
                shard.alias("shard"),
                key_hash.alias("draw"),
                tiebreaker.alias("tie"),
            )
        )
        numbered = number_rows(sharded.rows, ["shard", "draw", "tie"], "number")
    # Safe to broadcast: one row per shard, so no larger than `weights`.
    offsets = F.broadcast(numbered.groupBy("shard").agg(F.min("number").alias("first")))
    return unnest_row(
        numbered.join(offsets, "shard"),
        shard=F.col("shard"),
        slot=F.col("number") - F.col("first"),
    )


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
