"""Registry of warehouse jobs with their descriptions and dependencies."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame

from tiffin.entities.current import CurrentState, Landed, StagedState
from tiffin.entities.documents import ORDERS, RESTAURANTS, USERS, Collection
from tiffin.entities.feeds import COURIERS, DELIVERIES, Feed
from tiffin.jobs import (
    calendar,
    courier_fact,
    deliveries,
    dimensions,
    history,
    marts,
    orders,
    sales,
    staging,
)
from tiffin.sources.landed import Sources, spread
from tiffin.warehouse import views
from tiffin.warehouse.store import Transaction


@dataclass(frozen=True)
class Run:
    """Input sources and options for a pipeline run.

    job_date        Overwrite only this date's window of the courier fact instead of syncing all changed deliveries.
    source_cursors  Track progress by source IDs and update timestamps, as a live pull must; misses late-arriving rows.
                    By default, jobs track newly landed data and retry skipped payments.
    staged          If true, the detail layer reads from staging; otherwise it reads the landed tables directly.
    known_only      Defer an order while its restaurant or user is invalid, even if the dimension row exists.
    batch_rows      Approximate rows per batch when staging events, documents and feeds. Each batch commits separately.
    started_at      Run start time, used as the upper bound for order timestamps.
    """

    sources: Sources
    job_date: date | None = None
    source_cursors: bool = False
    staged: bool = True
    known_only: bool = False
    batch_rows: int | None = None
    started_at: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )

    def current(self, tx: Transaction) -> CurrentState:
        return StagedState(tx) if self.staged else Landed(self.sources)


LoadFn = Callable[[Transaction, Run], int]


@dataclass(frozen=True)
class Job:
    name: str
    load: LoadFn
    purpose: str


def _from_table(table_name: str, load_fn: Callable[..., int]) -> LoadFn:
    return lambda tx, run: load_fn(tx, run.sources.table(table_name))


def _from_current(load_fn: Callable[[Transaction, CurrentState], int]) -> LoadFn:
    return lambda tx, run: load_fn(tx, run.current(tx))


def _from_warehouse(load_fn: Callable[[Transaction], int]) -> LoadFn:
    return lambda tx, run: load_fn(tx)


def _ingest_outbox(tx: Transaction, run: Run) -> int:
    if run.source_cursors:
        return staging.ingest_outbox(
            tx, run.sources.table("bonus_outbox"), run.batch_rows
        )
    stage_batch = partial(staging.stage_events, tx)
    return staging.ingest_incremental(
        tx, "outbox", run.sources, "bonus_outbox", stage_batch, run.batch_rows
    )


def _ingest_documents(collection: Collection, tx: Transaction, run: Run) -> int:
    if run.source_cursors:
        return staging.ingest_documents(
            tx, collection, run.sources.table(collection.source), run.batch_rows
        )
    stage_batch = partial(staging.stage_documents, tx, collection)
    return staging.ingest_incremental(
        tx, collection.name, run.sources, collection.source, stage_batch, run.batch_rows
    )


def _ingest_feed(feed: Feed, tx: Transaction, run: Run) -> int:
    def stage_batch(responses: DataFrame) -> int:
        return staging.ingest_feed(tx, feed, spread(responses))

    return staging.ingest_incremental(
        tx, feed.name, run.sources, feed.source, stage_batch, run.batch_rows
    )


def _load_strict_deliveries(tx: Transaction, run: Run) -> int:
    incremental_sources = run.sources.since(deliveries.STRICT_CURSOR.read(tx))
    return deliveries.load_strict_batches(
        tx, incremental_sources.spread(DELIVERIES.source)
    )


def _load_orders(tx: Transaction, run: Run) -> int:
    return orders.load_orders(tx, run.current(tx), run.known_only)


def _load_sales(tx: Transaction, run: Run) -> int:
    if run.source_cursors:
        return sales.load_sales(tx, run.current(tx).events())
    return sales.load_payments_incrementally(tx, run.current(tx))


def _load_courier_fact(tx: Transaction, run: Run) -> int:
    if run.job_date:
        return courier_fact.replace_window(
            tx, views.read_payable_deliveries(tx), run.job_date
        )
    return courier_fact.sync_from_dimension(tx)


def _upsert_courier_fact(tx: Transaction, run: Run) -> int:
    return courier_fact.upsert_deliveries(
        tx, views.read_payable_deliveries(tx), from_dimension=True
    )


def _extend_courier_fact(tx: Transaction, run: Run) -> int:
    return courier_fact.extend_after(
        tx,
        views.read_payable_deliveries(tx),
        courier_fact.high_water(tx),
        run.started_at,
    )


_STAGING_JOBS = (
    Job(
        "ingest_ranks",
        _from_table("bonus_ranks", staging.ingest_ranks),
        "stage new bonus ranks",
    ),
    Job(
        "ingest_bonus_users",
        _from_table("bonus_users", staging.ingest_bonus_users),
        "stage users' first accounts",
    ),
    Job("ingest_outbox", _ingest_outbox, "stage new outbox events, each once"),
    Job(
        "ingest_orders",
        partial(_ingest_documents, ORDERS),
        "stage the latest version of changed orders",
    ),
    Job(
        "ingest_restaurants",
        partial(_ingest_documents, RESTAURANTS),
        "stage changed restaurants with their menus",
    ),
    Job(
        "ingest_users",
        partial(_ingest_documents, USERS),
        "stage the latest version of changed users",
    ),
    Job(
        "ingest_couriers",
        partial(_ingest_feed, COURIERS),
        "stage the last response for each courier",
    ),
    Job(
        "ingest_deliveries",
        partial(_ingest_feed, DELIVERIES),
        "stage the last response for each delivery",
    ),
)
_INDEPENDENT_DIMENSION_JOBS = (
    Job(
        "restaurants",
        _from_current(dimensions.load_restaurants),
        "add new restaurants; the first name stays",
    ),
    Job(
        "users",
        _from_current(dimensions.load_users),
        "add new users; the first name and login stay",
    ),
    Job(
        "calendar",
        _from_current(calendar.load_calendar),
        "extend the calendar without loading the orders",
    ),
    Job(
        "couriers",
        _from_current(dimensions.load_couriers),
        "add new couriers; the first name stays",
    ),
    Job(
        "order_ids",
        _from_current(orders.assign_order_ids),
        "number all orders without gaps, in arrival order",
    ),
    Job(
        "reload_restaurants",
        _from_current(dimensions.reload_restaurants),
        "refill the restaurant dimension with current names; refused once products or orders point at it",
    ),
    Job(
        "restaurant_history",
        _from_table(RESTAURANTS.source, history.update_restaurant_history),
        "keep the validity periods of restaurant names",
    ),
    Job(
        "product_history",
        _from_table(RESTAURANTS.source, history.update_product_history),
        "keep the validity periods of product names and prices",
    ),
    Job(
        "strict_deliveries",
        _load_strict_deliveries,
        "load deliveries pull by pull; one faulty row voids its pull",
    ),
)
_DEPENDENT_DIMENSION_JOBS = (
    Job(
        "products",
        _from_current(dimensions.load_products),
        "add the new products on changed menus, once each",
    ),
    Job(
        "orders",
        _load_orders,
        "extend the calendar and upsert changed orders; those without their parties wait",
    ),
    Job(
        "menu_products",
        _from_current(dimensions.append_menu_products),
        "instead of products: append the menus of new restaurants, repeats included",
    ),
    Job(
        "orders_until_gap",
        _from_current(orders.load_orders_until_gap),
        "instead of orders: load each order once, stopping at the first that lacks a restaurant or user",
    ),
)
_ORDER_DETAIL_JOBS = (
    Job(
        "sales",
        _load_sales,
        "load payments into the sales fact, each whole or not at all",
    ),
    Job(
        "deliveries",
        _from_current(deliveries.load_deliveries),
        "upsert deliveries; unmatched ones wait",
    ),
)
_POST_LOAD_JOBS = (
    Job(
        "dead_letters",
        _from_warehouse(sales.replay_dead_letters),
        "retry all payments that were skipped",
    ),
    Job(
        "courier_fact",
        _load_courier_fact,
        "rewrite the fact rows of changed deliveries, or the job date's window",
    ),
    Job(
        "courier_fact_upsert",
        _upsert_courier_fact,
        "instead of courier_fact: upsert all deliveries, deleting none",
    ),
    Job(
        "courier_fact_extend",
        _extend_courier_fact,
        "instead of courier_fact: add deliveries after its latest order",
    ),
    Job(
        "orders_delivered_twice",
        _from_warehouse(deliveries.report_orders_delivered_twice),
        "list the orders with more than one delivery",
    ),
)
_MART_JOBS = (
    Job(
        "settlement",
        _from_warehouse(marts.update_settlement),
        "move the restaurant days of changed orders",
    ),
    Job(
        "ledger",
        _from_warehouse(marts.update_ledger),
        "move the courier months of changed deliveries",
    ),
    Job(
        "settlement_upsert",
        _from_warehouse(marts.build_settlement),
        "instead of settlement: recompute all days and upsert them, deleting none",
    ),
    Job(
        "ledger_upsert",
        _from_warehouse(marts.build_ledger),
        "instead of ledger: recompute all months and upsert them, deleting none",
    ),
    Job(
        "deliveries_held_twice",
        _from_warehouse(courier_fact.report_held_twice),
        "list the deliveries with more than one row in the courier fact",
    ),
)

_LAYERS = (
    _STAGING_JOBS,
    _INDEPENDENT_DIMENSION_JOBS,
    _DEPENDENT_DIMENSION_JOBS,
    _ORDER_DETAIL_JOBS,
    _POST_LOAD_JOBS,
    _MART_JOBS,
)
JOBS = {job.name: job for layer in _LAYERS for job in layer}

# Jobs that process one batch of `Run.batch_rows` rows per call and return 0 once the backlog is empty.
BATCHED_JOBS = {
    f"ingest_{source}"
    for source in ("outbox", "orders", "restaurants", "users", "couriers", "deliveries")
}

_RESTAURANT_LOADS = ("restaurants", "reload_restaurants")
_PRODUCT_LOADS = ("products", "menu_products")
_ORDER_LOADS = ("orders", "orders_until_gap")
_FACT_LOADS = ("courier_fact", "courier_fact_upsert", "courier_fact_extend")
# Upstream dependencies of each job. They apply transitively, even through jobs that are not part of the run.
JOB_DEPENDENCIES = {
    **dict.fromkeys(_RESTAURANT_LOADS, ("ingest_restaurants",)),
    "users": ("ingest_users",),
    "couriers": ("ingest_couriers",),
    **dict.fromkeys(("calendar", "order_ids"), ("ingest_orders",)),
    **dict.fromkeys(_PRODUCT_LOADS, _RESTAURANT_LOADS),
    **dict.fromkeys(_ORDER_LOADS, (*_RESTAURANT_LOADS, "users", "calendar")),
    "sales": ("ingest_outbox", *_PRODUCT_LOADS, *_ORDER_LOADS),
    "deliveries": ("ingest_deliveries", "couriers", *_ORDER_LOADS),
    "dead_letters": ("sales",),
    **dict.fromkeys((*_FACT_LOADS, "orders_delivered_twice"), ("deliveries",)),
    **dict.fromkeys(("settlement", "settlement_upsert"), ("dead_letters",)),
    **dict.fromkeys(("ledger", "ledger_upsert", "deliveries_held_twice"), _FACT_LOADS),
}

_ORDER_DIMENSIONS = ("restaurants", "users", "products", "orders")
# Together, the groups make up a regular run.
JOB_GROUPS = {
    "staging": tuple(job.name for job in _STAGING_JOBS),
    "dimensions": _ORDER_DIMENSIONS,
    "core": (*_ORDER_DIMENSIONS, "sales"),
    "courier_layer": ("couriers", "deliveries", "courier_fact"),
    "marts": ("settlement", "ledger"),
}
