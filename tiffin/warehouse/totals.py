"""Incrementally refresh aggregate tables, matching a full recomputation while reading only changed data."""

import json
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.warehouse.cursors import get_workflow_settings
from tiffin.warehouse.policies import add_to_totals, synchronize
from tiffin.warehouse.probes import build_key_filter
from tiffin.warehouse.store import INSERT, Transaction
from tiffin.warehouse.table import Table

TableReader = Callable[[Table], DataFrame]


def refresh_totals(
    tx: Transaction,
    mart: Table,
    inputs: Mapping[Table, str],
    totals: Callable[[TableReader], DataFrame],
    derive: Callable[[DataFrame], DataFrame],
    count: str = "orders_count",
    fingerprint: str = "",
) -> int:
    """Refresh `mart` to match `derive(totals(read))`, where `totals` returns the mart's key and additive measures.

    `inputs` maps each table that `totals` reads to the key column of the entity tracked for changes, such as an order.
    Each changed entity's previous contribution is subtracted and its current one is added, so the cost scales with the
    number of changes rather than the size of the affected groups. If the inputs are partitioned, an entity must have
    the same partition date in all of them, and only partitions containing changed entities are read.

    A full recomputation runs on the first refresh, after another job writes to the mart, after an input is rewritten,
    or when `fingerprint` changes. The fingerprint represents any other data that `totals` and `derive` depend on.
    """

    def get_refresh_state() -> dict:
        revisions = {table.name: tx.state(table).revision for table in (mart, *inputs)}
        return revisions | {"fingerprint": fingerprint}

    previous = get_workflow_settings(tx, mart.name)
    current = get_refresh_state()
    if previous == current:
        return 0
    is_compatible = previous.keys() == current.keys() and all(
        previous[name] == current[name] for name in (mart.name, "fingerprint")
    )
    cursors = {table: previous.get(table.name, 0) for table in inputs}
    if (
        is_compatible
        and any(cursors.values())
        and all(tx.state(table).rewritten_at <= cursors[table] for table in inputs)
    ):
        read_previous, read_current = _build_change_readers(tx, inputs, cursors)
        rows_written = add_to_totals(
            tx, mart, totals(read_previous), totals(read_current), count, derive
        )
    else:
        rows_written = synchronize(tx, mart, derive(totals(tx.read)))
    tx.save_settings(mart.name, json.dumps(get_refresh_state()))
    return rows_written


def _build_change_readers(
    tx: Transaction, inputs: Mapping[Table, str], cursors: Mapping[Table, int]
) -> tuple[TableReader, TableReader]:
    """Build readers for the previous and current state of entities that changed after the revisions in `cursors`.

    Every row written after a cursor belongs to a changed entity, so only older rows need a key lookup. An entity keyed
    by a newly assigned `id` has no older rows, and can be skipped because new ids are greater than all earlier ones.
    """
    all_partitioned = all(table.partitioned_by for table in inputs)
    key_columns = {
        table: [column, table.partitioned_by] if all_partitioned else [column]
        for table, column in inputs.items()
    }
    keys_per_table = (
        tx.changes(table, cursors[table]).select(columns)
        for table, columns in key_columns.items()
    )
    changed_keys_df = reduce(DataFrame.union, keys_per_table)
    for table in (table for table, column in inputs.items() if column == "id"):
        (min_new_id,) = (
            tx.changes(table, cursors[table])
            .where(F.col("change") == INSERT)
            .agg(F.min("id"))
            .first()
        )
        if min_new_id is not None:
            changed_keys_df = changed_keys_df.where(
                F.col(changed_keys_df.columns[0]) < min_new_id
            )
    changed_keys_df = tx.materialize(changed_keys_df.distinct()).rows
    key_filters = {
        table: build_key_filter(tx, table, changed_keys_df.toDF(*columns))
        for table, columns in key_columns.items()
    }

    def read_current(table: Table) -> DataFrame:
        unchanged_df = tx.read(table, key_filters[table]).where(
            F.col("revision") <= cursors[table]
        )
        return unchanged_df.unionByName(tx.read(table, after_revision=cursors[table]))

    return (
        lambda table: tx.read(table, key_filters[table], at_revision=cursors[table]),
        read_current,
    )
