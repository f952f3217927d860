"""Load the insert-only (SCD Type 0) dimensions: restaurants, users, couriers and products."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.entities.current import CurrentState
from tiffin.entities.documents import RESTAURANTS, USERS, menu_entries
from tiffin.entities.faults import filter_valid
from tiffin.entities.feeds import COURIERS
from tiffin.functions.times import OPEN_END_TS, timestamp_ntz_lit, truncate_to_seconds
from tiffin.jobs.common import (
    get_changes_since_cursor,
    quarantine,
    materialize_batch,
    take_until_unresolved,
    write_batch,
)
from tiffin.operators.lookup import flag_found, lookup
from tiffin.session import run_concurrently
from tiffin.warehouse.catalog import (
    DM_COURIERS,
    DM_ORDERS,
    DM_PRODUCTS,
    DM_RESTAURANTS,
    DM_USERS,
)
from tiffin.warehouse.cursors import Cursor
from tiffin.warehouse.policies import append, insert_new, reload
from tiffin.warehouse.probes import read_matching, materialize_if_large
from tiffin.warehouse.store import Transaction
from tiffin.warehouse.table import ConstraintViolation, Table

MENU_ARRIVAL_CURSOR = Cursor("menus_to_dds", "last_loaded_id")


def load_restaurants(tx: Transaction, current: CurrentState) -> int:
    """Insert valid restaurants missing from the dimension, with an open-ended validity period."""
    cursor, changes = get_changes_since_cursor(tx, current, "restaurants_to_dds")
    restaurants = _with_open_validity(
        changes.documents(RESTAURANTS.only("restaurant_name"), "changed")
    )
    return _insert_new_rows(tx, "restaurants", cursor, restaurants, DM_RESTAURANTS)


def reload_restaurants(tx: Transaction, current: CurrentState) -> int:
    """Fully reload the dimension with valid restaurants and their current names, assigning IDs in key order.

    Every restaurant gets a new surrogate key, so this raises `ConstraintViolation` if products or orders still
    reference the old ones.
    """
    if referencing_tables := [
        table.name for table in (DM_PRODUCTS, DM_ORDERS) if tx.state(table).parts
    ]:
        raise ConstraintViolation(
            f"reloading {DM_RESTAURANTS.name} would orphan the rows of {referencing_tables}"
        )
    restaurants = _with_open_validity(current.known_restaurants()).withColumn(
        "active_from", F.col("update_ts")
    )
    return reload(
        tx,
        DM_RESTAURANTS,
        DM_RESTAURANTS.conform(restaurants),
        id_order=["restaurant_key"],
    )


def load_users(tx: Transaction, current: CurrentState) -> int:
    """Insert valid users missing from the dimension. Existing names and logins are never updated."""
    cursor, changes = get_changes_since_cursor(tx, current, "users_to_dds")
    return _insert_new_rows(
        tx, "users", cursor, changes.documents(USERS, "changed"), DM_USERS
    )


def load_couriers(tx: Transaction, current: CurrentState) -> int:
    """Insert valid couriers missing from the dimension. Existing names are never updated."""
    cursor, changes = get_changes_since_cursor(tx, current, "couriers_to_dds")
    return _insert_new_rows(
        tx,
        "couriers",
        cursor,
        changes.records(COURIERS, "changed", "content"),
        DM_COURIERS,
    )


def load_products(tx: Transaction, current: CurrentState) -> int:
    """Insert new products from changed menus, deduplicated by earliest restaurant arrival, then menu position."""
    cursor, changes = get_changes_since_cursor(tx, current, "products_to_dds")
    return _load_menus(
        tx,
        cursor,
        changes.known_restaurants("arrival", "changed"),
        "changed",
        lambda entries: insert_new(
            tx, DM_PRODUCTS, entries, first_by=["arrival", "menu_position"]
        ),
    )


def append_menu_products(tx: Transaction, current: CurrentState) -> int:
    """Append products from the menus of new restaurants, skipping only those loaded before this run.

    Unlike `load_products`, this keeps duplicates within a run and ignores later updates to a restaurant's menu.
    """

    def append_new_products(entries: DataFrame) -> int:
        existing_keys = (
            read_matching(tx, DM_PRODUCTS, entries).select("product_key").distinct()
        )
        return append(
            tx, DM_PRODUCTS, lookup(entries, existing_keys, "product_key", "left_anti")
        )

    new_restaurants = MENU_ARRIVAL_CURSOR.next_rows(
        tx, current.known_restaurants("arrival"), "arrival"
    )
    return _load_menus(
        tx, MENU_ARRIVAL_CURSOR, new_restaurants, "arrival", append_new_products
    )


def _insert_new_rows(
    tx: Transaction, load_name: str, cursor: Cursor, rows: DataFrame, table: Table
) -> int:
    batch = materialize_batch(tx, rows)
    rows_inserted = write_batch(
        tx, load_name, batch, lambda: insert_new(tx, table, filter_valid(batch.rows))
    )
    cursor.save(tx, batch.metrics["position"])
    return rows_inserted


def _load_menus(
    tx: Transaction,
    cursor: Cursor,
    restaurants: DataFrame,
    cursor_column: str,
    write_rows: Callable[[DataFrame], int],
) -> int:
    """Load valid menu entries and quarantine invalid ones.

    The cursor stops before the first restaurant missing from the dimension, so the menu of a restaurant staged after
    the restaurant load ran is not lost.
    """
    restaurants = materialize_if_large(tx, restaurants, DM_RESTAURANTS)
    restaurant_ids = read_matching(tx, DM_RESTAURANTS, restaurants).selectExpr(
        "restaurant_key", "id AS restaurant_id"
    )
    _, resolved = take_until_unresolved(
        tx,
        flag_found(restaurants, restaurant_ids, "restaurant_key", "resolved"),
        cursor_column,
    )
    if not resolved.count:
        return 0
    entries = _with_open_validity(menu_entries(resolved.rows))
    rows_inserted, _ = run_concurrently(
        tx.spark,
        lambda: write_rows(DM_PRODUCTS.conform(filter_valid(entries), "arrival")),
        lambda: quarantine(
            tx, "menu_entries", entries.withColumnRenamed("menu_position", "position")
        ),
    )
    cursor.save(tx, resolved.position)
    return rows_inserted


def _with_open_validity(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "active_from": truncate_to_seconds(F.col("update_ts")),
            "active_to": timestamp_ntz_lit(OPEN_END_TS),
        }
    )
