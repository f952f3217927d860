"""Consecutive row numbering and pagination without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.operators.scratch import materialize

# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID in the upper bits.
INDEX_BITS = 33
# Spark evaluates limit/offset by gathering `offset + limit` rows in a single task, so cap that row count.
_MAX_GATHERED_ROWS = 10_000


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive bigint row numbers from `start` as `output_col`. `order_by` must define a total order.

    Rows are range-partitioned, sorted and numbered within each partition; only the partition counts are collected.
    The partitions are materialized first because recomputing them after executor loss could change their boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    ).rows
    partition_id = F.shiftright(output_col, INDEX_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    offset_array = F.expr(
        "array(" + ", ".join(f"{offset}L" for offset in offsets) + ")"
    )
    return indexed_df.withColumn(
        output_col, offset_array[partition_id] + F.col(output_col) % (1 << INDEX_BITS)
    )


def _listing_order(sort_field: str, direction: str, id_field: str) -> list[Column]:
    if direction not in ("asc", "desc"):
        raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")
    return [
        F.asc(sort_field) if direction == "asc" else F.desc(sort_field),
        F.asc(id_field),
    ]


def get_page(
    df: DataFrame,
    id_field: str,
    sort_field: str,
    direction: str,
    limit: int,
    offset: int = 0,
) -> DataFrame:
    """Return one page of sorted rows. Ties are broken by the unique `id_field`, so pages never overlap."""
    order_by = _listing_order(sort_field, direction, id_field)
    if offset + limit <= _MAX_GATHERED_ROWS:
        return df.orderBy(*order_by).offset(offset).limit(limit)
    numbered_df = number_rows(df, order_by, "_index", start=0)
    return (
        numbered_df.where(F.col("_index").between(offset, offset + limit - 1))
        .orderBy("_index")
        .drop("_index")
    )


def paginate(
    df: DataFrame,
    id_field: str,
    sort_field: str,
    direction: str,
    limit: int,
    offset: int = 0,
) -> DataFrame:
    """Return all rows from `offset` onward, each with its `page_offset` and 1-based `page_position`."""
    if limit < 1:
        raise ValueError("a page holds at least one row")
    numbered_df = number_rows(
        df, _listing_order(sort_field, direction, id_field), "_index", start=0
    )
    index = F.col("_index")
    index_in_page = (index - offset) % limit
    page_columns = {
        "page_offset": index - index_in_page,
        "page_position": (index_in_page + 1).cast("int"),
    }
    return numbered_df.where(index >= offset).withColumns(page_columns).drop("_index")
