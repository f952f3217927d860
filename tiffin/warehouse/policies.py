"""Write policies for merging incoming rows into stored tables. Each returns the number of changes written.

`mostly_new` is a performance hint that never affects results. Use it when the input is cheap to rescan and its keys are
rarely duplicated or already stored: only rows with such keys are shuffled for comparison, and the rest are inserted
directly. `by_day` is the same hint for input read directly from day partitions, and also lets new rows be written by
the task that reads them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.operators.dedup import keep_first, keep_last
from tiffin.operators.numbering import number_rows
from tiffin.warehouse.probes import (
    read_matching,
    materialize_if_large,
    build_new_key_filters,
)
from tiffin.warehouse.store import DELETE, INSERT, UPDATE, Transaction
from tiffin.warehouse.table import Table

_IS_NEW = "_stored_id IS NULL"
_INSERT_OR_UPDATE = f"IF({_IS_NEW}, '{INSERT}', '{UPDATE}')"


def append(
    tx: Transaction, table: Table, rows: DataFrame, id_order: Sequence[str] = ()
) -> int:
    """Append all rows. With `id_order`, assign consecutive ids in that order, starting after the maximum stored id."""
    if id_order:
        rows = number_rows(rows, id_order, "id", start=tx.state(table).last_id + 1)
    return tx.write(table, _build_inserts(table, rows, "id" if id_order else "NULL"))


def insert_new(
    tx: Transaction,
    table: Table,
    rows: DataFrame,
    first_by: Sequence[str] = (),
    id_order: Sequence[str] = (),
    mostly_new: bool = False,
) -> int:
    """Insert rows whose keys are not in the table, leaving stored rows unchanged.

    Keys must be unique in `rows` unless `first_by` is set, which keeps the first row per key in that order.
    """
    new_df, rows, stored_df = (
        _split_new_rows(tx, table, rows) if mostly_new else (None, rows, None)
    )
    if first_by:
        rows = keep_first(rows, table.key, first_by)
    if stored_df is None:
        rows = materialize_if_large(tx, rows, table)
        stored_df = read_matching(tx, table, rows)
    unmatched_df = rows.join(stored_df.select(*table.key), list(table.key), "left_anti")
    return append(
        tx,
        table,
        unmatched_df if new_df is None else new_df.unionByName(unmatched_df),
        id_order,
    )


def upsert(
    tx: Transaction,
    table: Table,
    rows: DataFrame,
    *,
    last_by: Sequence[str] = (),
    newer_by: Sequence[str] = (),
    older_by: Sequence[str] = (),
    keep: Sequence[str] = (),
    least: Sequence[str] = (),
    touch: bool = False,
    mostly_new: bool = False,
    by_day: bool = False,
) -> int:
    """Insert new keys and update existing ones, preserving their ids and the columns in `keep`.

    Keys must be unique in `rows` unless `last_by` is set, which keeps the last row per key in that order. With
    `newer_by`, a stored row is updated only if the incoming row is greater in those columns, and with `older_by` only
    if it is smaller, so batch order does not matter. Unchanged rows are skipped unless `touch` is set to record that
    this run saw them. On update, columns in `least` take the minimum of both values, unless they are also in `keep`.
    """
    new_df, rows, stored_df = (
        _split_new_rows(tx, table, rows) if mostly_new or by_day else (None, rows, None)
    )
    if last_by:
        min_aggs = {f"_least_{name}": F.min(name) for name in least}
        rows = keep_last(rows, table.key, last_by, **min_aggs).withColumns(
            dict(zip(least, map(F.col, min_aggs)))
        )
    rows = table.conform(rows)
    if stored_df is None:
        rows = materialize_if_large(tx, rows, table)
        stored_df = read_matching(tx, table, rows)
    joined_df = rows.join(
        _prefix_stored_columns(table, stored_df), list(table.key), "left"
    )
    if newer_by:
        joined_df = joined_df.where(
            f"{_IS_NEW} OR {_row(newer_by)} > {_row(newer_by, '_stored_')}"
        )
    elif older_by:
        joined_df = joined_df.where(
            f"{_IS_NEW} OR {_row(older_by)} < {_row(older_by, '_stored_')}"
        )
    elif not touch:
        joined_df = joined_df.where(
            f"{_IS_NEW} OR {_build_change_condition([name for name in table.values if name not in keep])}"
        )
    if mostly_new and not by_day:
        joined_df = joined_df.unionByName(
            table.conform(new_df), allowMissingColumns=True
        )
    overrides = {name: F.least(name, f"_stored_{name}") for name in least}
    overrides |= {
        name: F.expr(f"IF({_IS_NEW}, `{name}`, `_stored_{name}`)") for name in keep
    }
    direct_inserts_df = _build_inserts(table, new_df) if by_day else None
    return _write_joined_changes(
        tx,
        table,
        joined_df.withColumns(overrides),
        _INSERT_OR_UPDATE,
        direct_inserts_df,
    )


def synchronize(
    tx: Transaction,
    table: Table,
    rows: DataFrame,
    scope: DataFrame | None = None,
    by_day: bool = False,
) -> int:
    """Make the stored rows in `scope` (default: the whole table) match `rows`, writing only the differences."""
    stored_df = tx.read(table) if scope is None else scope
    direct_inserts_df = None
    if by_day:
        filter_new, filter_remaining = build_new_key_filters(tx, table, rows, stored_df)
        direct_inserts_df = _build_inserts(table, filter_new(rows))
        rows = filter_remaining(rows)
    joined_df = table.conform(rows, "true AS _wanted").join(
        _prefix_stored_columns(table, stored_df), list(table.key), "full"
    )
    changed_df = joined_df.where(
        f"{_IS_NEW} OR _wanted IS NULL OR {_build_change_condition(table.values)}"
    )
    return _write_joined_changes(
        tx,
        table,
        changed_df,
        f"IF(_wanted, {_INSERT_OR_UPDATE}, '{DELETE}')",
        direct_inserts_df,
    )


def replace_where(
    tx: Transaction, table: Table, condition: Column, rows: DataFrame
) -> int:
    """Delete the stored rows that match `condition` and insert the incoming rows that match it."""
    deletes_df = table.conform(
        tx.read(table).where(condition), "id", "first_run", f"'{DELETE}' AS change"
    )
    return tx.write(
        table, deletes_df.unionByName(_build_inserts(table, rows.where(condition)))
    )


def reload(
    tx: Transaction, table: Table, rows: DataFrame, id_order: Sequence[str] = ()
) -> int:
    """Truncate the table and load `rows`. Ids are not reused."""
    tx.truncate(table)
    return append(tx, table, rows, id_order)


def add_to_totals(
    tx: Transaction,
    table: Table,
    retracted_df: DataFrame,
    added_df: DataFrame,
    count_column: str,
    derive_columns: Callable[[DataFrame], DataFrame],
) -> int:
    """Incrementally update stored totals by `added_df` minus `retracted_df`, without rescanning the source rows.

    Both inputs contain the table's key and the same additive measures. `derive_columns` computes the remaining columns
    from the new totals. A row whose `count_column` drops to zero is deleted.
    """
    measures = [name for name in added_df.columns if name not in table.key]
    negated_df = retracted_df.selectExpr(
        *table.key, *(f"-{name} AS {name}" for name in measures)
    )
    net_df = (
        added_df.unionByName(negated_df)
        .groupBy(*table.key)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    deltas_df = materialize_if_large(
        tx, net_df.where(" OR ".join(f"{name} != 0" for name in measures)), table
    )
    joined_df = deltas_df.join(
        _prefix_stored_columns(table, read_matching(tx, table, deltas_df)),
        list(table.key),
        "left",
    )
    totals_df = joined_df.withColumns(
        {name: F.expr(f"{name} + zeroifnull(_stored_{name})") for name in measures}
    )
    return _write_joined_changes(
        tx,
        table,
        derive_columns(totals_df),
        f"IF({count_column} = 0, '{DELETE}', {_INSERT_OR_UPDATE})",
    )


def _split_new_rows(
    tx: Transaction, table: Table, rows: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the rows known to have a new, unique key, the remaining rows, and the stored rows those may match."""
    stored_df = read_matching(tx, table, rows)
    filter_new, filter_remaining = build_new_key_filters(tx, table, rows, stored_df)
    return filter_new(rows), filter_remaining(rows), filter_remaining(stored_df)


def _build_inserts(table: Table, rows: DataFrame, id_expr: str = "NULL") -> DataFrame:
    return table.conform(
        rows,
        f"bigint({id_expr}) AS id",
        "int(NULL) AS first_run",
        f"'{INSERT}' AS change",
    )


def _prefix_stored_columns(table: Table, stored_df: DataFrame) -> DataFrame:
    alias_exprs = (
        f"`{name}` AS `_stored_{name}`" for name in ["id", "first_run", *table.values]
    )
    return stored_df.selectExpr(*table.key, *alias_exprs)


def _write_joined_changes(
    tx: Transaction,
    table: Table,
    joined_df: DataFrame,
    change_expr: str,
    by_day: DataFrame | None = None,
) -> int:
    if partition_column := table.partitioned_by:
        # A row that is deleted or moves to another partition gets a tombstone in its old partition.
        affected_days = F.expr(
            f"explode(array_distinct(array_compact(array({partition_column}, _stored_{partition_column}))))"
        )
        joined_df = joined_df.withColumn(
            "_wanted_day", F.col(partition_column)
        ).withColumn(partition_column, affected_days)
        change_expr = f"IF({partition_column} = _wanted_day, {change_expr}, '{DELETE}')"
    metadata_exprs = [
        "_stored_id AS id",
        "_stored_first_run AS first_run",
        f"{change_expr} AS change",
    ]
    return tx.write(table, table.conform(joined_df, *metadata_exprs), by_day)


def _row(columns: Sequence[str], prefix: str = "") -> str:
    return (
        "struct(" + ", ".join(f"`{prefix}{name}` AS `{name}`" for name in columns) + ")"
    )


def _build_change_condition(columns: Sequence[str]) -> str:
    return (
        " OR ".join(f"`{name}` IS DISTINCT FROM `_stored_{name}`" for name in columns)
        or "false"
    )
