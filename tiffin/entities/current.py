"""The current state of each business entity, read from staging or directly from the landed tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.entities.documents import (
    ORDERS,
    RESTAURANTS,
    USERS,
    VERSION_ORDER,
    Collection,
    menu_entries,
)
from tiffin.entities.faults import filter_valid
from tiffin.entities.feeds import COURIERS, DELIVERIES, Feed
from tiffin.entities.payments import (
    SALE_MEASURES,
    outbox_events,
    get_latest_payment_lines,
)
from tiffin.functions.times import timestamp_ntz_lit
from tiffin.operators.dedup import keep_last
from tiffin.operators.lookup import lookup
from tiffin.sources.landed import Sources
from tiffin.warehouse.catalog import STG_EVENTS
from tiffin.warehouse.cursors import Cursor, Position, create_landing_cursor
from tiffin.warehouse.store import Snapshot
from tiffin.warehouse.table import Table

CLOSED = "CLOSED"

_TRACKING_AGGREGATES = {"arrival": "min(seq)", "changed": "max(landed_ts)"}


def filter_closed_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_status") == CLOSED)


def filter_orders_with_known_dimensions(
    orders: DataFrame, restaurants: DataFrame, users: DataFrame
) -> DataFrame:
    """Return valid orders with a matching key in both `restaurants` and `users`."""
    matched_orders = lookup(
        filter_valid(orders), restaurants, "restaurant_key", "left_semi"
    )
    return lookup(matched_orders, users, "user_key", "left_semi")


class CurrentState(ABC):
    """Interface for reading one typed row per entity, valid or invalid, with its `fault` column.

    Loads and reports use this interface so they can run on either landed or staged data.
    """

    @abstractmethod
    def documents(self, collection: Collection, *extra_columns: str) -> DataFrame:
        """Return each entity's current version. `extra_columns` accepts `arrival` and the change marker `changed`."""

    @abstractmethod
    def records(self, feed: Feed, *extra_columns: str) -> DataFrame:
        """Return each key's current record. Accepts the extra columns of both `documents` and `Feed.typed`."""

    @abstractmethod
    def events(self) -> DataFrame:
        """Return outbox events with the change marker `changed`. The result may contain duplicates."""

    @abstractmethod
    def change_cursor(self, workflow: str) -> Cursor:
        """Return the cursor that `workflow` uses to track the `changed` column."""

    @abstractmethod
    def changed_after(self, position: Position) -> CurrentState:
        """Return a state limited to documents, records and events changed after a `change_cursor` position."""

    def known_restaurants(self, *extra_columns: str) -> DataFrame:
        return filter_valid(self.documents(RESTAURANTS, *extra_columns))

    def known_users(self) -> DataFrame:
        return filter_valid(self.documents(USERS))

    def known_couriers(self) -> DataFrame:
        return filter_valid(self.records(COURIERS)).select(
            "courier_key", "courier_name"
        )

    def known_products(self) -> DataFrame:
        """Return distinct product keys with a valid entry on a known restaurant's current menu."""
        return (
            filter_valid(menu_entries(self.known_restaurants()))
            .select("product_key")
            .distinct()
        )

    def known_orders(self) -> DataFrame:
        orders = filter_orders_with_known_dimensions(
            self.documents(ORDERS), self.known_restaurants(), self.known_users()
        )
        return orders.select(
            "order_key",
            "order_status",
            "restaurant_key",
            "user_key",
            "order_date",
            "cost",
        )

    def closed_orders(self) -> DataFrame:
        """Return known orders that are closed and therefore due for settlement."""
        return filter_closed_orders(self.known_orders())

    def courier_deliveries(self) -> DataFrame:
        """Return valid deliveries by known couriers, with `courier_name`, whether or not the order is known."""
        return lookup(
            filter_valid(self.records(DELIVERIES)), self.known_couriers(), "courier_key"
        )

    def known_deliveries(self, orders: DataFrame | None = None) -> DataFrame:
        """Return known deliveries with `courier_name` and the order's `restaurant_key`.

        Pass `orders` to reuse an existing DataFrame of known orders.
        """
        orders = self.known_orders() if orders is None else orders
        return lookup(
            self.courier_deliveries(),
            orders.select("order_key", "restaurant_key"),
            "order_key",
        )

    def paid_lines(self, columns: Sequence[str] = SALE_MEASURES) -> DataFrame:
        """Return the latest payment line per order and product. Join with known orders to get the sale lines."""
        return get_latest_payment_lines(self.events(), self.known_products(), columns)


@dataclass(frozen=True)
class Landed(CurrentState):
    """Current state derived from the full landed history. An entity counts as changed whenever a row for it lands."""

    sources: Sources
    after: datetime = datetime.min

    def documents(self, collection: Collection, *extra_columns: str) -> DataFrame:
        typed_df = collection.typed_versions(
            self.sources.table(collection.source), "landed_ts"
        )
        return self._latest(typed_df, collection.key, VERSION_ORDER, extra_columns)

    def records(self, feed: Feed, *extra_columns: str) -> DataFrame:
        feed_columns = (
            name for name in extra_columns if name not in _TRACKING_AGGREGATES
        )
        typed_df = feed.records(
            self.sources.spread(feed.source), "landed_ts", *feed_columns
        )
        return self._latest(typed_df, feed.key, ["seq"], extra_columns)

    def events(self) -> DataFrame:
        events = outbox_events(self.sources.table("bonus_outbox"))
        return self._recent(events.selectExpr("*", "landed_ts AS changed"))

    def change_cursor(self, workflow: str) -> Cursor:
        return create_landing_cursor(workflow)

    def changed_after(self, position: datetime) -> Landed:
        return replace(self, after=position)

    def _latest(
        self,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        extra_columns: Sequence[str],
    ) -> DataFrame:
        required_columns = (
            [*extra_columns, "changed"] if self.after > datetime.min else extra_columns
        )
        tracking_aggs = {
            name: F.expr(expr)
            for name, expr in _TRACKING_AGGREGATES.items()
            if name in required_columns
        }
        return self._recent(
            keep_last(df, [key], order_by, **tracking_aggs).drop("landed_ts")
        )

    def _recent(self, df: DataFrame) -> DataFrame:
        return (
            df.where(F.col("changed") > timestamp_ntz_lit(self.after))
            if self.after > datetime.min
            else df
        )


@dataclass(frozen=True)
class StagedState(CurrentState):
    """Current state parsed from the staging layer. A load reads only the directories written since its last run."""

    snapshot: Snapshot
    after: int = 0

    def documents(self, collection: Collection, *extra_columns: str) -> DataFrame:
        documents = collection.from_json(
            self._read(collection.staged), collection.typed_fields
        )
        return collection.typed(documents, *extra_columns)

    def records(self, feed: Feed, *extra_columns: str) -> DataFrame:
        responses = self._read(feed.staged).withColumnRenamed("object_value", "payload")
        return feed.typed(responses, *extra_columns)

    def events(self) -> DataFrame:
        return self._read(STG_EVENTS).select(*STG_EVENTS.columns, "changed")

    def change_cursor(self, workflow: str) -> Cursor:
        return Cursor(workflow, "last_revision", 0)

    def changed_after(self, position: int) -> StagedState:
        return replace(self, after=position)

    def _read(self, table: Table) -> DataFrame:
        return self.snapshot.read(table, after_revision=self.after).withColumnRenamed(
            "revision", "changed"
        )
