"""Load the order dimension, which references the restaurant, user and calendar (one-second grain) dimensions.

Orders are the largest source, so each load reads them once and populates the calendar from the same batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.entities.current import CurrentState
from tiffin.entities.documents import ORDERS
from tiffin.entities.faults import any_null, filter_valid
from tiffin.jobs.calendar import insert_missing_timestamps, with_timestamp_id
from tiffin.jobs.common import (
    get_changes_since_cursor,
    materialize_batch,
    take_until_unresolved,
    write_batch,
)
from tiffin.jobs.waiting import load_or_defer, get_retryable_rows
from tiffin.operators.lookup import lookup
from tiffin.warehouse.catalog import (
    DM_ORDERS,
    DM_RESTAURANTS,
    DM_USERS,
    ORDER_KEYS,
    PENDING_ORDERS,
)
from tiffin.warehouse.cursors import Cursor
from tiffin.warehouse.policies import insert_new, upsert
from tiffin.warehouse.probes import (
    broadcast_if_small,
    read_matching,
    materialize_if_large,
)
from tiffin.warehouse.store import Transaction

ARRIVAL_CURSOR = Cursor("orders_to_dds", "last_loaded_id", start=None)

_ORDER_HEADERS = ORDERS.only("order_status", "restaurant_key", "user_key", "order_date")


def load_orders(
    tx: Transaction, current: CurrentState, known_only: bool = False
) -> int:
    """Upsert changed orders. Orders with a missing restaurant or user are deferred without blocking the load.

    A restaurant or user remains in its dimension after its document becomes invalid, and by default still resolves.
    With `known_only`, its orders are deferred as well.
    """
    cursor, changes = get_changes_since_cursor(tx, current, "orders_to_dds")
    rows_loaded, position = load_or_defer(
        tx,
        "orders",
        changes.documents(_ORDER_HEADERS, "arrival", "changed"),
        retries=(
            tx.read(PENDING_ORDERS)
            if known_only
            else get_retryable_rows(tx, PENDING_ORDERS, DM_RESTAURANTS, DM_USERS)
        ),
        resolve=lambda orders: _lookup_dimension_ids(
            tx, orders, current if known_only else None
        ),
        store=lambda orders: _write_orders(
            tx, filter_valid(orders), filter_valid(orders).where("resolved")
        ),
        waiting=PENDING_ORDERS,
        evict_by=["order_key"],
    )
    cursor.save(tx, position)
    return rows_loaded


def load_orders_until_gap(tx: Transaction, current: CurrentState) -> int:
    """Load orders in arrival order, stopping at the first with a missing restaurant or user.

    The next run resumes from that order. Each order is loaded once, so later updates are ignored; use `load_orders`
    to pick them up.
    """
    new_orders = ARRIVAL_CURSOR.next_rows(
        tx, current.documents(_ORDER_HEADERS, "arrival"), "arrival"
    )
    batch, resolved = take_until_unresolved(
        tx, _lookup_dimension_ids(tx, new_orders), "arrival"
    )
    rows_loaded = write_batch(
        tx,
        "orders",
        batch,
        lambda: _write_orders(tx, filter_valid(batch.rows), resolved.rows),
    )
    ARRIVAL_CURSOR.save(tx, resolved.position)
    return rows_loaded


def assign_order_ids(tx: Transaction, current: CurrentState) -> int:
    """Assign consecutive IDs in arrival order to all orders without one, including invalid orders."""
    cursor, changes = get_changes_since_cursor(tx, current, "order_ids")
    batch = materialize_batch(
        tx, changes.documents(ORDERS.only(), "arrival", "changed")
    )
    cursor.save(tx, batch.metrics["position"])
    return insert_new(
        tx, ORDER_KEYS, batch.rows.select("order_key", "arrival"), id_order=["arrival"]
    )


def _lookup_dimension_ids(
    tx: Transaction, orders: DataFrame, current: CurrentState | None = None
) -> DataFrame:
    """Add `restaurant_id` and `user_id`. `resolved` flags orders with both; `waits_for` holds the first missing key."""
    orders = materialize_if_large(tx, orders, DM_RESTAURANTS, DM_USERS)
    restaurants = read_matching(tx, DM_RESTAURANTS, orders).selectExpr(
        "restaurant_key", "id AS restaurant_id"
    )
    users = read_matching(tx, DM_USERS, orders).selectExpr("user_key", "id AS user_id")
    if current:
        restaurants = restaurants.join(
            current.known_restaurants(), "restaurant_key", "left_semi"
        )
        users = users.join(current.known_users(), "user_key", "left_semi")
    with_restaurant_id = lookup(
        orders,
        broadcast_if_small(tx, DM_RESTAURANTS, restaurants),
        "restaurant_key",
        "left",
    )
    with_dimension_ids = lookup(with_restaurant_id, users, "user_key", "left")
    missing_key = F.expr(
        "CASE WHEN restaurant_id IS NULL THEN restaurant_key WHEN user_id IS NULL THEN user_key END"
    )
    return with_dimension_ids.withColumns(
        {"resolved": ~any_null("restaurant_id", "user_id"), "waits_for": missing_key}
    )


def _write_orders(
    tx: Transaction, valid_orders: DataFrame, resolved_orders: DataFrame
) -> int:
    """Insert missing calendar timestamps for `valid_orders`, then upsert `resolved_orders`."""
    insert_missing_timestamps(tx, valid_orders)
    order_rows = with_timestamp_id(tx, resolved_orders).selectExpr(
        "*", "date(order_date) AS order_day", "order_day AS first_day"
    )
    return upsert(tx, DM_ORDERS, order_rows, keep=["arrival", "first_day"])
