"""Streams that incrementally update the payout marts, retracting amounts after cancellations and corrections.

Static tables are read once, when a stream is created. If they have changed since the previous run, the first
micro-batch recomputes the mart from the stored rows to include those that now have a match.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.entities.current import (
    CurrentState,
    filter_closed_orders,
    filter_orders_with_known_dimensions,
)
from tiffin.entities.documents import ORDERS
from tiffin.entities.faults import filter_valid
from tiffin.entities.feeds import DELIVERIES
from tiffin.entities.payments import (
    LINE_ORDER,
    payment_events,
    get_latest_payment_lines,
)
from tiffin.operators.lookup import lookup
from tiffin.operators.scratch import materialize
from tiffin.reports import ledger, settlement
from tiffin.session import run_concurrently
from tiffin.streaming.loads import apply_order_versions
from tiffin.streaming.runner import Stream
from tiffin.warehouse.catalog import (
    COURIER_LEDGER,
    LIVE_DELIVERIES,
    LIVE_ORDERS,
    LIVE_SALE_LINES,
    SETTLEMENT_REPORT,
)
from tiffin.warehouse.policies import upsert
from tiffin.warehouse.store import Transaction
from tiffin.warehouse.totals import TableReader, refresh_totals


def settlement_mart(static: CurrentState) -> Stream:
    """Update the mart from payments and orders, using a snapshot of the restaurants, users and products in `static`.

    Line items are stored even if their order has not arrived, and are counted from the batch in which it does.
    A payment that references a product unknown at arrival time is skipped permanently.
    """
    (restaurants, users, products), fingerprint = _materialize_static_tables(
        static.known_restaurants().select("restaurant_key", "restaurant_name"),
        static.known_users().select("user_key"),
        static.known_products(),
    )

    def compute_totals(read_table: TableReader) -> DataFrame:
        orders = filter_orders_with_known_dimensions(
            filter_closed_orders(read_table(LIVE_ORDERS)), restaurants, users
        )
        return settlement.daily_totals(
            settlement.order_totals(read_table(LIVE_SALE_LINES), orders)
        )

    def process_batch(tx: Transaction, events: DataFrame, orders: DataFrame) -> int:
        lines = get_latest_payment_lines(events, products, settlement.LINE_AMOUNTS)
        run_concurrently(
            tx.spark,
            lambda: upsert(tx, LIVE_SALE_LINES, lines, newer_by=LINE_ORDER),
            lambda: apply_order_versions(tx, orders),
        )
        input_keys = {LIVE_ORDERS: "order_key", LIVE_SALE_LINES: "order_key"}
        with_payout = partial(settlement.with_payout, restaurants=restaurants)
        return refresh_totals(
            tx,
            SETTLEMENT_REPORT,
            input_keys,
            compute_totals,
            with_payout,
            fingerprint=fingerprint,
        )

    return Stream(
        "settlement_mart",
        {"bonus_outbox": payment_events, ORDERS.source: ORDERS.typed_versions},
        process_batch,
    )


def ledger_mart(static: CurrentState) -> Stream:
    """Update the courier ledger from the delivery feed, using a snapshot of the orders and couriers in `static`.

    Each delivery's latest record is stored even if it is invalid or unmatched, because it still supersedes older ones.
    """
    (orders, couriers), fingerprint = _materialize_static_tables(
        static.known_orders().select("order_key"), static.known_couriers()
    )

    def compute_totals(read_table: TableReader) -> DataFrame:
        return ledger.monthly_totals(
            lookup(
                filter_valid(read_table(LIVE_DELIVERIES)),
                orders,
                "order_key",
                "left_semi",
            )
        )

    def with_pay(monthly_totals: DataFrame) -> DataFrame:
        return ledger.with_pay(lookup(monthly_totals, couriers, "courier_key"))

    def process_batch(tx: Transaction, deliveries: DataFrame) -> int:
        upsert(tx, LIVE_DELIVERIES, deliveries, last_by=["seq"], newer_by=["seq"])
        return refresh_totals(
            tx,
            COURIER_LEDGER,
            {LIVE_DELIVERIES: "id"},
            compute_totals,
            with_pay,
            fingerprint=fingerprint,
        )

    return Stream("ledger_mart", {DELIVERIES.source: DELIVERIES.records}, process_batch)


def _materialize_static_tables(*tables: DataFrame) -> tuple[list[DataFrame], str]:
    """Materialize static tables to avoid recomputing them per micro-batch, and return them with a content checksum."""
    write_actions = (
        partial(materialize, df, checksum=F.bit_xor(F.xxhash64(*df.columns)))
        for df in tables
    )
    materialized = run_concurrently(tables[0].sparkSession, *write_actions)
    return [table.rows for table in materialized], " ".join(
        str(table.metrics["checksum"]) for table in materialized
    )
