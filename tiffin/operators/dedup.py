"""Skew-tolerant deduplication by key."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRETCH_BYTES = 32 << 20


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order`, with `aggregates` computed over all rows for that key."""
    return _deduplicate(rows, keys, order, aggregates, last=True)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by `order`, with `aggregates` computed over all rows for that key."""
    return _deduplicate(rows, keys, order, aggregates, last=False)


def deduplicate_locally(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], least: str
) -> DataFrame:
    """Apply a partial, map-side `keep_last`: drop rows superseded by a nearby row in the same partition.

    In each retained row, the column named by `least` is set to the minimum over that row and the rows it superseded.
    Duplicate keys may remain. Each chunk of `STRETCH_BYTES` is compared only with the rows retained from the previous
    chunk, because sorting a whole partition of wide rows would spill. The `order` columns must not contain NaN, which
    Arrow and Spark sort differently.
    """
    chunk_bytes = STRETCH_BYTES
    sort_keys = [(name, "ascending") for name in (*keys, *order)]

    def iter_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.RecordBatch]]:
        chunk, buffered_bytes = [], 0
        for batch in batches:
            chunk.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= chunk_bytes:
                yield chunk
                chunk, buffered_bytes = [], 0
        if chunk:
            yield chunk

    def keep_last_per_key(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        sort_order = pc.sort_indices(
            table, sort_keys, null_placement="at_start"
        ).to_numpy()
        ranked = (
            table.select([*keys, least])
            .take(sort_order)
            .append_column("_rank", pa.array(np.arange(len(table))))
        )
        per_key = ranked.group_by(list(keys), use_threads=False).aggregate(
            [("_rank", "max"), (least, "min")]
        )
        per_key = per_key.sort_by("_rank_max")
        indices = sort_order[per_key["_rank_max"].to_numpy()]
        col_idx = table.schema.get_field_index(least)
        return (
            table.take(indices).set_column(
                col_idx, table.schema.field(col_idx), per_key[f"{least}_min"]
            ),
            indices,
        )

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in iter_chunks(batches):
            deduplicated, indices = keep_last_per_key(
                pa.Table.from_batches(pending + chunk)
            )
            from_previous_chunk = indices < sum(map(len, pending))
            yield from deduplicated.filter(from_previous_chunk).to_batches()
            pending = deduplicated.filter(~from_previous_chunk).to_batches()
        yield from pending

    return rows.mapInArrow(deduplicate_partition, rows.schema)


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in `occurrences`."""
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("occurrences"))
        .where("occurrences > 1")
    )


def _deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
    last: bool,
) -> DataFrame:
    """Keep the first or last row per key, using a window or, if `aggregates` are given, an aggregation.

    Both plans reduce each key to one row per input partition before the shuffle, so no task receives all rows of a hot
    key. The window uses a partial `WindowGroupLimit` and lets Catalyst prune unused columns. The partial aggregation
    carries every input column.
    """
    if not aggregates:
        ordering = ", ".join(f"{name} {'DESC' if last else 'ASC'}" for name in order)
        ranked = rows.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {ordering}) AS _rank",
        )
        return ranked.where("_rank = 1").drop("_rank")
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    selected_row = F.expr(
        f"{'max' if last else 'min'}(struct({', '.join([*order, *value_cols])})) AS _kept"
    )
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        rows.groupBy(*keys)
        .agg(selected_row, *agg_exprs)
        .selectExpr(*keys, "_kept.*", *aggregates)
    )
