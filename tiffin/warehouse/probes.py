"""Look up a batch's keys in stored tables without shuffling those tables.

A load joins about 15 minutes of data to tables that hold years. A naive join would shuffle the entire stored table
every time, so scans of large tables are first pruned to the batch's day partitions and keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.operators.dedup import find_duplicate_keys
from tiffin.operators.lookup import lookup
from tiffin.operators.prefilter import RowFilter, keep_all, prefilter
from tiffin.warehouse.catalog import PAYEE_DIMENSIONS
from tiffin.warehouse.store import MAX_BROADCAST_IDS, Snapshot, Transaction
from tiffin.warehouse.table import METADATA_COLUMNS, Table

LARGE_TABLE_ROWS_SETTING = "spark.tiffin.largeTableRows"
_DEFAULT_LARGE_TABLE_ROWS = 10_000_000
MAX_BROADCAST_PAYEES = 1_000_000


def materialize_if_large(tx: Transaction, rows: DataFrame, *tables: Table) -> DataFrame:
    """Materialize `rows` if any of `tables` is large, because pruning that table's scan reads `rows` again."""
    return (
        tx.materialize(rows).rows
        if any(_is_large(tx, table) for table in tables)
        else rows
    )


def read_matching(
    snapshot: Snapshot, table: Table, rows: DataFrame, join_keys: Sequence[str] = ()
) -> DataFrame:
    """Return a superset of the stored rows that match `rows` on `join_keys` (default: the table's key)."""
    partition_columns = (
        [table.partitioned_by] if table.key_fixes_day and not join_keys else []
    )
    return snapshot.read(
        table,
        _build_pruning_filter(
            snapshot, table, rows, [*(join_keys or table.key), *partition_columns]
        ),
    )


def build_key_filter(
    snapshot: Snapshot, table: Table, keys_df: DataFrame, few: bool = False
) -> RowFilter:
    """Build a filter for `Snapshot.read` that keeps exactly the rows matching `keys_df` on all of its columns.

    `keys_df` may contain a few duplicates, but no hot keys. With `few`, the scan is pruned even for a small table.
    """
    prune = _build_pruning_filter(snapshot, table, keys_df, keys_df.columns, few)
    return lambda rows: lookup(prune(rows), keys_df, keys_df.columns, "left_semi")


def build_duplicate_key_filters(
    tx: Transaction, keys_df: DataFrame
) -> tuple[RowFilter, RowFilter]:
    """Build two complementary filters: one for keys known to be unique in `keys_df`, one for possible duplicates.

    Only an 8-byte hash of each key is shuffled, so hash collisions count as possible duplicates. If there are too many
    duplicate hashes to broadcast, a bounded-size bitmap is used instead, and bit collisions add more false positives.
    """
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in keys_df.schema)
    )
    duplicate_hashes = tx.materialize(
        find_duplicate_keys(keys_df.select(key_hash.alias("_hash")), ["_hash"]).select(
            "_hash"
        )
    )
    if not duplicate_hashes.count:
        return keep_all, _drop_all_rows
    if duplicate_hashes.count <= MAX_BROADCAST_IDS:
        lookup_df, condition = F.broadcast(duplicate_hashes.rows), key_hash == F.col(
            "_hash"
        )
    else:
        word_idx, mask = _get_bitmap_position(F.col("_hash"))
        bitmap = tx.materialize(
            duplicate_hashes.rows.groupBy(word_idx.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )
        word_idx, mask = _get_bitmap_position(key_hash)
        lookup_df, condition = F.broadcast(bitmap.rows), (
            word_idx == F.col("_word")
        ) & (mask.bitwiseAND(F.col("_bits")) != 0)
    return lambda rows: rows.join(
        lookup_df, condition, "left_anti"
    ), lambda rows: rows.join(lookup_df, condition, "left_semi")


def build_new_key_filters(
    tx: Transaction, table: Table, rows: DataFrame, stored_df: DataFrame
) -> tuple[RowFilter, RowFilter]:
    """Apply `build_duplicate_key_filters` to the union of the keys in `rows` and `stored_df`."""
    keys_df = table.conform(rows).select(*table.key)
    return build_duplicate_key_filters(tx, keys_df.union(stored_df.select(*table.key)))


def should_broadcast(snapshot: Snapshot, dimension: Table) -> bool:
    """Return True for the restaurant and courier dimensions, small relative to orders, while within the row limit."""
    return (
        dimension in PAYEE_DIMENSIONS
        and snapshot.state(dimension).written_rows <= MAX_BROADCAST_PAYEES
    )


def broadcast_if_small(
    snapshot: Snapshot, dimension: Table, rows: DataFrame
) -> DataFrame:
    """Add a broadcast hint to `rows` if `dimension` passes `should_broadcast`. AQE would shuffle both sides first."""
    return F.broadcast(rows) if should_broadcast(snapshot, dimension) else rows


def _get_bitmap_position(key_hash: Column) -> tuple[Column, Column]:
    """Return a hash's word index and bit mask in a bitmap of `MAX_BROADCAST_IDS` 64-bit words."""
    word_idx = F.pmod(F.shiftright(key_hash, 6), F.lit(max(MAX_BROADCAST_IDS, 1)))
    return word_idx, F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )


def _drop_all_rows(rows: DataFrame) -> DataFrame:
    return rows.where("false")


def _build_pruning_filter(
    snapshot: Snapshot,
    table: Table,
    rows: DataFrame,
    join_keys: Sequence[str],
    few: bool = False,
) -> RowFilter:
    if not (_is_large(snapshot, table) or few and snapshot.state(table).parts):
        return keep_all
    column_types = {**METADATA_COLUMNS, **table.columns}
    key_prefilter = prefilter(
        rows.selectExpr(
            *(f"CAST({name} AS {column_types[name]}) AS {name}" for name in join_keys)
        )
    )
    if table.partitioned_by not in join_keys:
        return key_prefilter
    # Safe to collect: there is at most one row per calendar day.
    date_literals = [
        f"DATE '{day}'"
        for (day,) in rows.selectExpr(f"string({table.partitioned_by})")
        .distinct()
        .collect()
    ]
    return lambda stored_df: key_prefilter(
        stored_df.where(
            f"{table.partitioned_by} IN ({', '.join(date_literals) or 'NULL'})"
        )
    )


def _is_large(snapshot: Snapshot, table: Table) -> bool:
    threshold = int(
        snapshot.spark.conf.get(
            LARGE_TABLE_ROWS_SETTING, str(_DEFAULT_LARGE_TABLE_ROWS)
        )
    )
    return snapshot.state(table).written_rows >= threshold
