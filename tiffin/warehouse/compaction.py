"""Compact tables to keep reads cheap as loads add a new part every few minutes."""

from pyspark.sql import functions as F

from tiffin.warehouse.commits import Part
from tiffin.warehouse.store import INSERT, Snapshot, Transaction
from tiffin.warehouse.table import Table


def compact(
    snapshot: Snapshot,
    table: Table,
    max_parts: int = 32,
    max_superseded_share: float = 0.2,
) -> int:
    """Compact the table's parts in `snapshot` without changing query results. Return the number of rows rewritten.

    The table is fully rewritten only when the fraction of superseded rows exceeds `max_superseded_share`. Until then
    only the most recent parts are merged, so large older parts are rarely rewritten.

    The rewrite can outlast the interval between loads, so as a single transaction it would always hit a commit
    conflict. The data is therefore written first, and a separate transaction swaps it in, ordered before any parts
    committed in the meantime.
    """
    state = snapshot.state(table)
    full_rewrite = (
        sum(part.superseding for part in state.parts)
        > max_superseded_share * state.written_rows
    )
    if full_rewrite:
        old_parts = state.parts
        df = snapshot.read(table).withColumn("change", F.lit(INSERT))
    elif len(state.parts) > max_parts:
        old_parts = _select_parts_to_compact(state.parts, max_parts)
        df = snapshot.read_parts(table, old_parts)
    else:
        return 0

    staging_tx = Transaction(snapshot)
    sort_columns = filter(None, (table.partitioned_by, "revision", "id"))
    rewritten_count = staging_tx.add_part(table, df.orderBy(*sort_columns))
    new_parts = staging_tx.state(table).parts[len(state.parts) :]
    swapped = snapshot.warehouse.transact(
        Transaction.swap_parts,
        table,
        old_parts,
        new_parts,
        state.revision if full_rewrite else 0,
    )
    return rewritten_count if swapped else 0


def _select_parts_to_compact(
    parts: tuple[Part, ...], max_parts: int
) -> tuple[Part, ...]:
    """Select enough recent parts to meet `max_parts`, adding earlier ones until one exceeds the selected row count."""
    start = max_parts - 1
    while start and parts[start - 1].rows <= sum(part.rows for part in parts[start:]):
        start -= 1
    return parts[start:]
