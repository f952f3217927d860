"""Defer rows that reference late-arriving dimension keys to a separate table, and retry them later.

Each deferred row records its missing key in `waits_for`. Some keys never arrive, so these tables keep growing; a run
therefore retries only the rows whose key has arrived, which loads the same rows as a full retry. Other metadata on a
deferred row, such as its number of unknown lines, reflects its last attempt.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.entities.faults import filter_valid
from tiffin.jobs.common import materialize_batch, write_batch
from tiffin.operators.unions import union_all
from tiffin.warehouse.cursors import Cursor
from tiffin.warehouse.policies import synchronize
from tiffin.warehouse.probes import build_key_filter
from tiffin.warehouse.store import INSERT, Transaction
from tiffin.warehouse.table import Table


def get_retryable_rows(
    tx: Transaction, waiting: Table, *dimensions: Table
) -> DataFrame:
    """Return the rows of `waiting` whose missing key was inserted into any of `dimensions` since the last call."""
    new_keys = []
    for dimension in dimensions:
        cursor = Cursor(waiting.name, dimension.name, 0)
        inserted = tx.changes(dimension, cursor.read(tx)).where(
            F.col("change") == INSERT
        )
        new_keys.append(inserted.select(*dimension.key).toDF("waits_for"))
        cursor.save(tx, tx.state(dimension).revision)
    return build_key_filter(tx, waiting, union_all(new_keys).distinct())(
        tx.read(waiting)
    )


def load_or_defer(
    tx: Transaction,
    load_name: str,
    new_rows: DataFrame,
    *,
    retries: DataFrame,
    resolve: Callable[[DataFrame], DataFrame],
    store: Callable[[DataFrame], int],
    waiting: Table,
    evict_by: Sequence[str],
) -> tuple[int, str | None]:
    """Load the rows whose lookups succeed, and defer the rest to the `waiting` table.

    retries   Rows of `waiting` to retry along with `new_rows`.
    resolve   Adds the lookup columns, the boolean `resolved` and, for unresolved rows, `waits_for`.
    store     Receives all rows and writes those that are valid and resolved.
    evict_by  Key columns on which a matching new row, valid or not, evicts a deferred row.

    Returns the row count from `store` and the maximum `changed` value in `new_rows`.
    """
    candidates = new_rows.withColumn("is_retry", F.lit(False)).unionByName(
        waiting.conform(retries, "true AS is_retry"), allowMissingColumns=True
    )
    batch = materialize_batch(
        tx,
        resolve(candidates),
        retries=F.count_if("is_retry"),
        unresolved=F.count_if(F.col("fault").isNull() & ~F.col("resolved")),
    )
    pending = batch.rows
    if batch.metrics["retries"]:
        incoming = pending.where("NOT is_retry")
        retried = tx.materialize(
            pending.where("is_retry").join(incoming, list(evict_by), "left_anti")
        )
        pending = incoming.unionByName(retried.rows)

    def sync_deferred_rows() -> int:
        existing_rows = tx.read(
            waiting, build_key_filter(tx, waiting, batch.rows.select(*evict_by))
        )
        return synchronize(
            tx,
            waiting,
            filter_valid(pending).where("NOT resolved"),
            scope=existing_rows,
        )

    writes = [lambda: store(pending)]
    if batch.metrics["unresolved"] or tx.state(waiting).parts:
        writes.append(sync_deferred_rows)
    return write_batch(tx, load_name, batch, *writes), batch.metrics["position"]
