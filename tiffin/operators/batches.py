"""Split rows into bounded batches by a cursor column, keeping rows with the same cursor value together.

Cursor comparisons are strict, so a row that ties with the last row of a batch would be lost if it were left out.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tiffin.functions.times import epoch_seconds
from tiffin.operators.lookup import flag_found, lookup
from tiffin.operators.scratch import materialize
from tiffin.operators.timeline import SkewAwareWindow

# A task tracing batch boundaries processes at most this many batches' worth of distinct cursor values.
_BLOCK_BATCHES = 16
_BUCKETS = 4096
_MAX_SORTED_VALUES = 200_000


def next_batch(rows: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the first `limit` rows ordered by `column` (an integer or timestamp), including ties with the last row.

    The cutoff is found by histogram refinement: each pass buckets the remaining range, counts the rows per bucket and
    keeps the bucket containing the cutoff. Scans run at full parallelism, and only one small bucket is ever sorted.
    """
    is_timestamp = isinstance(rows.schema[column].dataType, TimestampNTZType)
    numeric_cursor = (
        epoch_seconds(F.col(column)) if is_timestamp else F.col(column)
    ).cast("decimal(28,6)")
    value = F.col("value")
    values = rows.select(numeric_cursor.alias("value")).where(value.isNotNull())
    range_aggs = (F.min(value), F.max(value), F.count("*"))
    lower_bound, upper_bound, count = values.agg(*range_aggs).first()
    while count > limit and lower_bound < upper_bound:
        values = values.where(value.between(lower_bound, upper_bound))
        if count <= _MAX_SORTED_VALUES:
            upper_bound = (
                values.orderBy(value).limit(limit).agg(F.max(value)).first()[0]
            )
            break
        bucket = F.floor(
            (value - lower_bound).cast("double")
            / float(upper_bound - lower_bound)
            * _BUCKETS
        )
        for _, lower_bound, upper_bound, count in sorted(
            values.groupBy(bucket).agg(*range_aggs).collect()
        ):
            if count >= limit:
                break
            limit -= count
    return rows.where(numeric_cursor <= F.lit(upper_bound))


def assign_batches(
    rows: DataFrame, keys: Sequence[str], column: str, limit: int
) -> DataFrame:
    """Compute, for each key, the batches that repeated `next_batch` calls would produce, without running that loop.

    Returns one row per key and distinct non-null value of `column`, with its row count (`rows`) and its `batch_no`.
    """
    counts = (
        rows.where(F.col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(F.count("*").alias("rows"))
    )
    materialized = materialize(counts, total=F.sum("rows"))
    window = SkewAwareWindow.of(materialized.rows, keys, [column]).running_total(
        "end", F.col("rows")
    )
    end = F.col("end")
    links = window.rows.select(
        *keys,
        (end - F.col("rows")).alias("start"),
        "end",
        (end + limit).alias("target"),
    )
    boundaries = _trace_batch_boundaries(
        links, keys, limit, limit * _BLOCK_BATCHES, materialized.metrics["total"] or 0
    )
    is_batch_end = F.col("closes").cast("int")
    flagged = window.transform(
        lambda df: flag_found(df, boundaries, ["end", *keys], "closes")
    )
    numbered = flagged.running_total("closed", is_batch_end).rows
    return numbered.select(
        *keys,
        column,
        "rows",
        (F.col("closed") - is_batch_end + 1).cast("int").alias("batch_no"),
    )


def _trace_batch_boundaries(
    links: DataFrame, keys: Sequence[str], limit: int, width: int, total: int
) -> DataFrame:
    """Return the batch boundaries: the `end` of each link in the chain that starts at row number `limit`.

    A link covers the row numbers in (start, end] and points to row number `target`. Each boundary depends on the
    previous one, but the chain can only enter a block of `width` rows within its first `limit` rows, so all blocks can
    compute the exit for each candidate entry point in parallel. This gives a chain of the same form, `_BLOCK_BATCHES`
    times smaller, which is solved recursively to find each block's actual entry point.
    """

    def compute_block_exits(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("end")
        ends = block["end"].to_numpy()
        targets = block["target"].to_numpy()
        candidates = block[block["start"] < block["start"].iloc[0] + limit]
        positions = candidates["target"].to_numpy().copy()
        while (in_block := positions <= ends[-1]).any():
            positions[in_block] = targets[np.searchsorted(ends, positions[in_block])]
        return candidates.assign(target=positions).drop(columns="block")

    def trace_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("end")
        ends = block["end"].to_numpy()
        targets = block["target"].to_numpy()
        path, position = [], block["entrance"].iloc[0]
        while position <= ends[-1]:
            path.append(np.searchsorted(ends, position))
            position = targets[path[-1]]
        return block.iloc[path][[*keys, "end"]]

    block_id = F.expr(f"end div {width}").alias("block")
    blocks = links.select("*", block_id)
    if total < width:
        with_entry = blocks.withColumn("entrance", F.lit(limit))
    else:
        block_links = materialize(
            blocks.groupBy("block", *keys).applyInPandas(
                compute_block_exits, links.schema
            )
        ).rows
        entries = _trace_batch_boundaries(
            block_links, keys, limit, width * _BLOCK_BATCHES, total
        )
        with_entry = lookup(
            blocks,
            entries.select(*keys, block_id, F.col("end").alias("entrance")),
            ["block", *keys],
        )
    schema = links.select(*keys, "end").schema
    return materialize(
        with_entry.groupBy("block", *keys).applyInPandas(trace_block, schema)
    ).rows
