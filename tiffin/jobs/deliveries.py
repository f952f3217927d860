"""Load deliveries, either leniently with order and courier lookups or strictly in all-or-nothing batches."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.entities.current import CurrentState
from tiffin.entities.faults import filter_valid
from tiffin.entities.feeds import DELIVERIES
from tiffin.jobs.common import get_changes_since_cursor
from tiffin.jobs.waiting import load_or_defer, get_retryable_rows
from tiffin.operators.dedup import keep_last, find_duplicate_keys
from tiffin.operators.lookup import flag_found, lookup
from tiffin.operators.prefilter import prefilter
from tiffin.operators.timeline import SkewAwareWindow
from tiffin.session import run_concurrently
from tiffin.warehouse import catalog
from tiffin.warehouse.catalog import DM_DELIVERIES, STRICT_BATCHES, STRICT_DELIVERIES
from tiffin.warehouse.cursors import create_landing_cursor
from tiffin.warehouse.policies import append, synchronize, upsert
from tiffin.warehouse.probes import (
    broadcast_if_small,
    read_matching,
    materialize_if_large,
)
from tiffin.warehouse.store import Transaction

STRICT_CURSOR = create_landing_cursor("strict_deliveries")


def load_deliveries(
    tx: Transaction, current: CurrentState, orders: DataFrame | None = None
) -> int:
    """Upsert changed deliveries that match an order and a courier, and defer unmatched ones for retry.

    If an existing delivery's new record is invalid or unmatched, the row keeps its values and is marked `withdrawn`.
    `orders` holds the distinct `order_key` values to match against and defaults to the order dimension.
    """
    cursor, changes = get_changes_since_cursor(tx, current, "deliveries_to_dds")
    records = changes.records(DELIVERIES, "changed", "content")
    rows_loaded, position = _resolve_and_load(
        tx, records, orders, ["delivery_key"], partial(_upsert_latest, tx)
    )
    cursor.save(tx, position)
    return rows_loaded


def apply_records(
    tx: Transaction, records: DataFrame, orders: DataFrame | None = None
) -> int:
    """Upsert the latest valid, matched record for each delivery.

    `records` may contain multiple records per delivery. Invalid or unmatched ones never mark a delivery `withdrawn`.
    """

    def write_rows(rows: DataFrame) -> int:
        return upsert(
            tx, DM_DELIVERIES, _select_loadable(rows), last_by=["seq"], newer_by=["seq"]
        )

    return _resolve_and_load(tx, records, orders, ["seq"], write_rows)[0]


def _select_loadable(records: DataFrame) -> DataFrame:
    return (
        filter_valid(records)
        .where("resolved")
        .selectExpr("*", "false AS withdrawn", "date(order_ts) AS order_day")
    )


def _upsert_latest(tx: Transaction, records: DataFrame) -> int:
    rows = DM_DELIVERIES.conform(_select_loadable(records))
    if tx.state(DM_DELIVERIES).parts:
        failed_records = records.where("fault IS NOT NULL OR NOT resolved").selectExpr(
            "delivery_key", "seq AS failed_seq"
        )
        existing_rows = tx.read(
            DM_DELIVERIES, prefilter(failed_records.select("delivery_key"))
        )
        withdrawn_rows = existing_rows.join(failed_records, "delivery_key").where(
            "seq < failed_seq"
        )
        rows = rows.union(
            DM_DELIVERIES.conform(withdrawn_rows.withColumn("withdrawn", F.lit(True)))
        )
    return upsert(
        tx, DM_DELIVERIES, rows, newer_by=["seq", "withdrawn"], mostly_new=True
    )


def _resolve_and_load(
    tx: Transaction,
    records: DataFrame,
    orders: DataFrame | None,
    evict_by: Sequence[str],
    write_rows: Callable[[DataFrame], int],
) -> tuple[int, str | None]:
    """Look up each typed record's order and courier, load the matches and defer the rest; see `load_or_defer`."""

    def resolve_references(rows: DataFrame) -> DataFrame:
        rows = materialize_if_large(tx, rows, catalog.DM_COURIERS, catalog.DM_ORDERS)
        couriers = read_matching(tx, catalog.DM_COURIERS, rows).selectExpr(
            "courier_key", "id AS courier_id"
        )
        couriers = broadcast_if_small(tx, catalog.DM_COURIERS, couriers)
        if orders is None:
            order_keys = read_matching(tx, catalog.DM_ORDERS, rows).selectExpr(
                "order_key", "id AS order_id"
            )
        else:
            order_keys = orders.select("order_key")
        joined_rows = flag_found(
            lookup(rows, couriers, "courier_key", "left"),
            order_keys,
            "order_key",
            "has_order",
        )
        missing_key = F.expr(
            "CASE WHEN NOT has_order THEN order_key WHEN courier_id IS NULL THEN courier_key END"
        )
        return joined_rows.withColumns(
            {
                "resolved": F.expr("has_order AND courier_id IS NOT NULL"),
                "waits_for": missing_key,
            }
        )

    pending_table = catalog.UNMATCHED_DELIVERIES
    retries = (
        get_retryable_rows(tx, pending_table, catalog.DM_ORDERS, catalog.DM_COURIERS)
        if orders is None
        else tx.read(pending_table)
    )
    return load_or_defer(
        tx,
        "deliveries",
        records,
        retries=retries,
        resolve=resolve_references,
        store=write_rows,
        waiting=pending_table,
        evict_by=evict_by,
    )


def report_orders_delivered_twice(tx: Transaction) -> int:
    """Report orders with more than one delivery. All of their deliveries remain in the dimension and are paid."""
    return synchronize(
        tx,
        catalog.DUPLICATE_DELIVERY_ORDERS,
        find_duplicate_keys(tx.read(DM_DELIVERIES), ["order_key"]),
    )


def load_strict_batches(tx: Transaction, responses: DataFrame) -> int:
    """Load each new feed pull as a batch, reject batches with any invalid row, and log every batch's outcome.

    Batches are validated independently, so any number of them can be checked and applied in one pass. The result is
    the same as committing or rolling back each batch in order.
    """
    typed_records = DELIVERIES.typed(
        STRICT_CURSOR.next_rows(tx, responses, "landed_ts"), "landed_ts"
    )
    incoming = tx.materialize(typed_records, position=F.max("landed_ts").cast("string"))
    if not incoming.count:
        return 0
    batch_stats = incoming.rows.groupBy("landed_ts").agg(
        F.count("*").alias("rows_read"),
        F.count("fault").alias("faulty_rows"),
        F.min(F.when(F.col("fault").isNotNull(), F.col("seq"))).alias(
            "first_faulty_seq"
        ),
        (F.count("fault") == 0).alias("committed"),
    )
    accepted_rows = lookup(
        incoming.rows, batch_stats.where("committed"), "landed_ts", "left_semi"
    )

    def log_batches() -> int:
        previous_row_count = (
            tx.read(STRICT_BATCHES).agg(F.max("table_rows")).first()[0] or 0
        )
        first_batch_per_key = accepted_rows.groupBy("delivery_key").agg(
            F.min("landed_ts").alias("landed_ts")
        )
        new_keys = first_batch_per_key.join(
            read_matching(tx.base, STRICT_DELIVERIES, accepted_rows),
            "delivery_key",
            "left_anti",
        )
        with_insert_counts = batch_stats.join(
            new_keys.groupBy("landed_ts").count(), "landed_ts", "left"
        )
        batch_log = (
            SkewAwareWindow.of(with_insert_counts, [], ["landed_ts"])
            .running_total("added", F.zeroifnull("count"))
            .rows
        )
        return append(
            tx,
            STRICT_BATCHES,
            batch_log.withColumn("table_rows", F.col("added") + previous_row_count),
        )

    latest_rows = keep_last(accepted_rows, ["delivery_key"], ["landed_ts", "seq"])
    rows_written, _ = run_concurrently(
        tx.spark, lambda: upsert(tx, STRICT_DELIVERIES, latest_rows), log_batches
    )
    STRICT_CURSOR.save(tx, incoming.metrics["position"])
    return rows_written
