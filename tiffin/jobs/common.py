"""Shared load steps: building incremental batches and quarantining invalid rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.entities.current import CurrentState
from tiffin.entities.faults import faulty, filter_valid
from tiffin.functions.canonical import to_lossless_json
from tiffin.operators.scratch import Materialized
from tiffin.session import run_concurrently
from tiffin.warehouse.catalog import QUARANTINE_TABLES
from tiffin.warehouse.cursors import Backlog, Cursor
from tiffin.warehouse.policies import insert_new
from tiffin.warehouse.store import Transaction


class InvalidBatchError(ValueError):
    """Raised when a load finds an invalid row in strict mode. No part of the batch is committed."""


def get_changes_since_cursor(
    tx: Transaction, current: CurrentState, workflow: str
) -> tuple[Cursor, CurrentState]:
    """Return the workflow's cursor and the objects that changed since it was saved."""
    cursor = current.change_cursor(workflow)
    return cursor, current.changed_after(cursor.read(tx))


def materialize_batch(
    tx: Transaction, df: DataFrame, cursor_column: str = "changed", **metrics: Column
) -> Materialized:
    """Materialize typed rows, recording the invalid row count (`faulty`) and maximum cursor value (`position`)."""
    return tx.materialize(
        df,
        faulty=F.count("fault"),
        position=F.max(cursor_column).cast("string"),
        **metrics,
    )


def take_until_unresolved(
    tx: Transaction, df: DataFrame, cursor_column: str
) -> tuple[Materialized, Backlog]:
    """Return the materialized batch and the valid rows preceding the first valid row that is not `resolved`.

    No sort is needed: the cutoff is a minimum observed while the batch is written, then applied as a filter.
    """
    valid_position = F.when(F.col("fault").isNull(), F.col(cursor_column))
    batch = materialize_batch(
        tx,
        df,
        cursor_column,
        gap=F.min(F.when(~F.col("resolved"), valid_position)).cast("string"),
        last_sound=F.max(valid_position).cast("string"),
    )
    ready_df = filter_valid(batch.rows)
    if batch.metrics["gap"] is None:
        return batch, Backlog(
            ready_df, batch.count - batch.metrics["faulty"], batch.metrics["last_sound"]
        )
    ready_df = ready_df.where(
        F.col(cursor_column)
        < F.lit(batch.metrics["gap"]).cast(ready_df.schema[cursor_column].dataType)
    )
    return batch, Backlog(
        ready_df, *ready_df.agg(F.count("*"), F.max(cursor_column)).first()
    )


def quarantine(
    tx: Transaction, load_name: str, df: DataFrame, row_id: str = "seq"
) -> int:
    """Insert new invalid rows into the quarantine table, or raise `InvalidBatchError` in strict mode.

    If `df` has no `content` column, each row's columns are stored as JSON instead.
    """
    invalid_df = faulty(df)
    if tx.warehouse.strict:
        first_row = invalid_df.select(row_id, "fault").orderBy(row_id).first()
        if first_row:
            raise InvalidBatchError(
                f"{load_name}: the row with {row_id} {first_row[row_id]} has the fault {first_row.fault}"
            )
        return 0
    if "content" not in df.columns:
        invalid_df = invalid_df.withColumn(
            "content", to_lossless_json(*df.drop("fault").columns)
        )
    table = QUARANTINE_TABLES[load_name]
    return insert_new(
        tx, table, table.conform(invalid_df.withColumnRenamed(row_id, "row_id"))
    )


def write_batch(
    tx: Transaction,
    load_name: str,
    batch: Materialized,
    *writes: Callable[[], int],
    row_id: str = "seq",
) -> int:
    """Run `writes` and quarantine the batch's invalid rows concurrently. Return the first write's row count."""
    if not batch.count:
        return 0
    if batch.metrics["faulty"]:
        writes += (lambda: quarantine(tx, load_name, batch.rows, row_id),)
    return run_concurrently(tx.spark, *writes)[0]
