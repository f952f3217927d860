"""Filter out most rows that cannot match a set of join keys at scan time, before the join shuffles them."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

RowFilter = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_BYTES = 128 << 20
_ROW_OVERHEAD_BYTES = 48
_MAX_RANGES = 32


def keep_all(rows: DataFrame) -> DataFrame:
    return rows


def prefilter(
    keys: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> RowFilter:
    """Build a filter that keeps every row matching `keys` on the key columns. False positives are possible.

    Range predicates on the first key column are pushed down to Parquet. For keys that increase over time, such as
    IDs, this skips files outside those ranges. If the measured size of `keys` allows a broadcast, a semi join then
    removes the remaining unmatched rows; otherwise they are left for the caller's shuffle join.
    """
    first_key = keys.schema[0]
    size_bytes = F.sum(
        F.octet_length(F.concat_ws("", *keys.columns)) + _ROW_OVERHEAD_BYTES
    )
    aggregates = (
        F.min(first_key.name).cast("string"),
        F.max(first_key.name).cast("string"),
        size_bytes,
    )
    bucket_stats = (
        keys.groupBy(_key_bucket(first_key)).agg(*aggregates).take(_MAX_RANGES + 1)
    )
    if len(bucket_stats) > _MAX_RANGES:
        bucket_stats = keys.agg(*aggregates).collect()
    range_predicates = (
        F.col(first_key.name).between(
            F.lit(min_key).cast(first_key.dataType),
            F.lit(max_key).cast(first_key.dataType),
        )
        for *_, min_key, max_key, _ in bucket_stats
    )
    in_range = reduce(or_, range_predicates, F.lit(False))
    if sum(stats[-1] for stats in bucket_stats) > max_broadcast_bytes:
        return lambda rows: rows.where(in_range)
    return (
        lambda rows: rows.where(in_range)
        .join(F.broadcast(keys), keys.columns, "left_semi")
        .select(rows.columns)
    )


def _key_bucket(key: StructField) -> Column:
    """Map a key to a coarse, order-preserving bucket. A four-digit ObjectId prefix spans most of a day."""
    if isinstance(key.dataType, StringType):
        return F.substring(key.name, 1, 4)
    return (
        F.shiftright(key.name, 26)
        if isinstance(key.dataType, IntegralType)
        else F.col(key.name).cast("date")
    )
