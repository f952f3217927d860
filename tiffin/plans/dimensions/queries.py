"""Load and return each dimension. Most load in two runs split at `cutoff` and report which run inserted each row."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiffin.entities.current import Landed
from tiffin.jobs import deliveries, dimensions, history
from tiffin.jobs.orders import ARRIVAL_CURSOR
from tiffin.plans.replay import CUTOFF, run_jobs_twice, read_landed, run_load_twice
from tiffin.session import run_concurrently
from tiffin.sources.landed import Sources
from tiffin.warehouse import catalog, views
from tiffin.warehouse.policies import insert_new
from tiffin.warehouse.store import Warehouse
from tiffin.warehouse.table import Table

_LOAD_RUN = "first_run AS load_run"
_VALIDITY = ("active_from", "active_to")
# Minimal order dimension for the delivery load, which only needs the keys of orders known in any run.
_KNOWN_ORDERS = Table("dds.known_orders", dict(order_key="string"), key=("order_key",))


def load_dim_restaurants(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Load the restaurant dimension: one row per restaurant, with an open-ended validity period.

    The load is insert-only, so later renames and documents that become invalid have no effect.
    """
    restaurants = run_jobs_twice(
        Sources(spark, source_dir), cutoff, ["restaurants"]
    ).read(catalog.DM_RESTAURANTS)
    return restaurants.selectExpr(
        "restaurant_key", "id", "restaurant_name", *_VALIDITY, _LOAD_RUN
    )


def reload_dim_restaurants(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Truncate and reload an existing restaurant dimension in one commit to pick up current names.

    New IDs are assigned in restaurant key order. Restaurants that no longer have a name are dropped.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.transact(
        dimensions.load_restaurants, read_landed(spark, source_dir, cutoff)
    )
    warehouse.transact(dimensions.reload_restaurants, read_landed(spark, source_dir))
    return warehouse.read(catalog.DM_RESTAURANTS).select(
        "restaurant_key", "id", "restaurant_name", *_VALIDITY
    )


def load_dim_users(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Load the user dimension: one row per user, keeping the first name and login values loaded.

    A user with a missing name or login is quarantined, then inserted by the first run in which both are present.
    """
    users = run_jobs_twice(Sources(spark, source_dir), cutoff, ["users"]).read(
        catalog.DM_USERS
    )
    return users.selectExpr("user_key", "id", "user_name", "user_login", _LOAD_RUN)


def load_dim_couriers(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Load the courier dimension: one row per courier, keeping the name that was loaded first.

    A courier with a missing name is quarantined, then inserted by the first run in which it is present.
    """
    couriers = run_jobs_twice(Sources(spark, source_dir), cutoff, ["couriers"]).read(
        catalog.DM_COURIERS
    )
    return couriers.selectExpr("courier_key", "id", "courier_name", _LOAD_RUN)


def load_dim_timestamps(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Load the time dimension: one row per second with a valid order, split into year, month, day, time and date.

    Existing rows are retained when an order's timestamp changes.
    """
    timestamps = run_jobs_twice(Sources(spark, source_dir), cutoff, ["calendar"]).read(
        catalog.DM_TIMESTAMPS
    )
    return timestamps.selectExpr("ts", "id", *catalog.DM_TIMESTAMPS.values, _LOAD_RUN)


def load_dim_products(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Load the product dimension: one row per product, including products added to a menu later.

    New products are deduplicated by keeping the first menu entry of the earliest-arriving restaurant.
    """
    warehouse = run_jobs_twice(
        Sources(spark, source_dir), cutoff, ["restaurants", "products"]
    )
    return views.products(warehouse.snapshot()).selectExpr(
        "product_key",
        "id",
        "restaurant_key",
        "product_name",
        "product_price",
        *_VALIDITY,
        _LOAD_RUN
    )


def append_menu_products(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Load the product dimension by appending the menus of newly arrived restaurants.

    Only products stored before the run are skipped, so a product that appears twice within a run gets two rows.
    """
    warehouse = run_jobs_twice(
        Sources(spark, source_dir), cutoff, ["restaurants", "menu_products"]
    )
    return views.products(warehouse.snapshot()).selectExpr(
        "restaurant_key",
        "menu_position",
        "product_key",
        "product_name",
        "product_price",
        *_VALIDITY,
        _LOAD_RUN
    )


def load_dim_orders(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Load the order dimension and return each order's latest loadable version, with surrogate keys resolved.

    The restaurant, user and time dimensions are loaded first. An order whose restaurant or user has not arrived is
    deferred to the next run without blocking other orders.
    """
    warehouse = run_jobs_twice(
        Sources(spark, source_dir), cutoff, ["restaurants", "users", "orders"]
    )
    return views.orders(warehouse.snapshot()).select(
        "order_key",
        "id",
        "order_status",
        "user_key",
        "restaurant_key",
        "order_ts",
        "first_run",
    )


def load_orders_until_gap(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Load the order dimension in strict arrival order, inserting each order once.

    A run stops before the first order whose restaurant or user is missing, and the next run resumes there.
    """
    jobs = ["restaurants", "users", "orders_until_gap"]
    warehouse = run_jobs_twice(
        Sources(spark, source_dir), cutoff, jobs, from_zero=ARRIVAL_CURSOR
    )
    return views.orders(warehouse.snapshot()).selectExpr(
        "order_key",
        "arrival AS arrival_seq",
        "order_status",
        "user_key",
        "restaurant_key",
        "order_ts",
        _LOAD_RUN,
    )


def assign_surrogate_keys(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Assign consecutive surrogate keys starting at 1 to all orders, valid or not, in arrival order.

    The second run continues from the maximum stored ID. Existing IDs never change.
    """
    keys = run_jobs_twice(Sources(spark, source_dir), cutoff, ["order_ids"]).read(
        catalog.ORDER_KEYS
    )
    return keys.selectExpr("order_key", "id", _LOAD_RUN)


def load_dim_deliveries(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Load the delivery dimension with each delivery's latest valid record that matched an order and a courier.

    Unmatched deliveries are deferred to the second run. Orders with multiple deliveries are reported, and all of
    their deliveries are retained.
    """

    def load(warehouse: Warehouse, sources: Sources) -> None:
        state = Landed(sources)
        run_concurrently(
            spark,
            lambda: warehouse.transact(dimensions.load_couriers, state),
            lambda: warehouse.transact(insert_new, _KNOWN_ORDERS, state.known_orders()),
        )
        warehouse.transact(
            deliveries.load_deliveries, state, warehouse.read(_KNOWN_ORDERS)
        )

    warehouse = run_load_twice(Sources(spark, source_dir), cutoff, load)
    warehouse.transact(deliveries.report_orders_delivered_twice)
    return views.deliveries(warehouse.snapshot()).select(
        "delivery_key",
        "id",
        "order_key",
        "courier_key",
        *catalog.DELIVERY_VALUE_COLUMNS,
        "first_run"
    )


def strict_load_rollback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load deliveries in strict mode, one batch per feed pull, and report which batches invalid rows rolled back.

    One row per batch, with its row count, first invalid row, commit status and the resulting table size.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.transact(
        deliveries.load_strict_batches,
        Sources(spark, source_dir).spread("delivery_feed"),
    )
    return warehouse.read(catalog.STRICT_BATCHES).select(
        *catalog.STRICT_BATCHES.columns
    )


def restaurant_history(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Build the SCD Type 2 history of restaurant names.

    Validity periods are contiguous. The second run applies late-arriving versions, which can split or merge periods.
    """
    periods = run_jobs_twice(
        Sources(spark, source_dir), cutoff, ["restaurant_history"]
    ).read(catalog.RESTAURANT_HISTORY)
    return periods.select(*catalog.RESTAURANT_HISTORY.columns)


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of product names and prices per restaurant.

    A period ends at the first menu version that changes or removes the product. Re-adding it starts a new period.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.transact(
        history.update_product_history,
        Sources(spark, source_dir).table("restaurant_docs"),
    )
    return warehouse.read(catalog.PRODUCT_HISTORY).select(
        *catalog.PRODUCT_HISTORY.columns
    )
