"""Build the settlement and courier ledger payout marts from the detail layer, in full or incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.entities.current import filter_closed_orders
from tiffin.operators.lookup import lookup
from tiffin.reports import ledger, settlement
from tiffin.warehouse import catalog, views
from tiffin.warehouse.catalog import COURIER_LEDGER, SETTLEMENT_REPORT
from tiffin.warehouse.policies import upsert
from tiffin.warehouse.store import Snapshot, Transaction
from tiffin.warehouse.totals import TableReader, refresh_totals


def build_settlement(tx: Transaction) -> int:
    """Recompute the settlement from the sales fact and its dimensions, and upsert it."""
    totals = _compute_settlement_totals(tx, tx.read)
    return upsert_settlement(
        tx, settlement.with_payout(totals, tx.read(catalog.DM_RESTAURANTS))
    )


def upsert_settlement(tx: Transaction, rows: DataFrame, touch: bool = False) -> int:
    """Upsert measures by restaurant and day, preserving the existing `restaurant_name`. No rows are deleted."""
    return upsert(tx, SETTLEMENT_REPORT, rows, keep=["restaurant_name"], touch=touch)


def build_ledger(tx: Transaction) -> int:
    """Recompute the ledger from the courier fact and upsert it by courier and month."""
    tx.create(COURIER_LEDGER)
    # Fact rows store the name as of load time. Use the latest so a courier renamed mid-month still gets one row.
    latest_name = F.max_by("courier_name", F.struct("revision", "order_ts")).alias(
        "courier_name"
    )
    totals = ledger.monthly_totals(_read_courier_fact(tx.read), (), latest_name)
    return upsert(tx, COURIER_LEDGER, ledger.with_pay(totals))


def update_settlement(tx: Transaction) -> int:
    """Incrementally refresh the settlement from orders changed since the last update, matching a full recompute."""
    return refresh_totals(
        tx,
        SETTLEMENT_REPORT,
        {catalog.DM_ORDERS: "id", catalog.FCT_PRODUCT_SALES: "order_id"},
        lambda read_table: _compute_settlement_totals(tx, read_table),
        lambda totals: settlement.with_payout(totals, tx.read(catalog.DM_RESTAURANTS)),
    )


def update_ledger(tx: Transaction) -> int:
    """Incrementally refresh the ledger from fact rows changed since the last update, matching a full recompute."""
    courier_names = tx.read(catalog.DM_COURIERS).select("courier_key", "courier_name")
    return refresh_totals(
        tx,
        COURIER_LEDGER,
        {catalog.FCT_COURIER_DELIVERIES: "id"},
        lambda read_table: ledger.monthly_totals(_read_courier_fact(read_table)),
        lambda totals: ledger.with_pay(lookup(totals, courier_names, "courier_key")),
    )


def _compute_settlement_totals(
    snapshot: Snapshot, read_table: TableReader
) -> DataFrame:
    closed_orders = filter_closed_orders(
        read_table(catalog.DM_ORDERS)
    ).withColumnsRenamed({"id": "order_id", "order_day": "order_date"})
    order_totals = settlement.order_totals(
        read_table(catalog.FCT_PRODUCT_SALES), closed_orders, "order_id"
    )
    daily_totals = settlement.daily_totals(order_totals, "restaurant_id")
    totals_with_key = views.follow(
        snapshot,
        daily_totals,
        "restaurant_id",
        catalog.DM_RESTAURANTS,
        "restaurant_key",
    )
    return totals_with_key.drop("restaurant_id")


def _read_courier_fact(read_table: TableReader) -> DataFrame:
    return read_table(catalog.FCT_COURIER_DELIVERIES).withColumnRenamed(
        "delivery_price", "delivery_sum"
    )
