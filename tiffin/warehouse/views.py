"""Views that join detail-layer tables to their dimensions, exposing source keys alongside surrogate ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.payouts import MONEY
from tiffin.operators.lookup import lookup
from tiffin.operators.prefilter import RowFilter, keep_all
from tiffin.operators.unions import labelled_union
from tiffin.session import create_local_df
from tiffin.warehouse import catalog
from tiffin.warehouse.cursors import read_state_table
from tiffin.warehouse.probes import broadcast_if_small
from tiffin.warehouse.store import Snapshot
from tiffin.warehouse.table import Table

_PAYOUT_COLUMNS = {
    catalog.SETTLEMENT_REPORT: "restaurant_reward_sum",
    catalog.COURIER_LEDGER: "courier_reward_sum",
}


def follow(
    snapshot: Snapshot, df: DataFrame, foreign_key: str, dimension: Table, *columns: str
) -> DataFrame:
    """Enrich `df` with `columns` from the dimension row referenced by `foreign_key`."""
    dimension_df = snapshot.read(dimension).selectExpr(f"id AS {foreign_key}", *columns)
    return lookup(
        df, broadcast_if_small(snapshot, dimension, dimension_df), foreign_key
    )


def products(snapshot: Snapshot) -> DataFrame:
    """Read the product dimension with `restaurant_key`."""
    df = snapshot.read(catalog.DM_PRODUCTS)
    return follow(
        snapshot, df, "restaurant_id", catalog.DM_RESTAURANTS, "restaurant_key"
    )


def orders(snapshot: Snapshot, row_filter: RowFilter = keep_all) -> DataFrame:
    """Read the order dimension with `restaurant_key`, `user_key` and `order_ts`."""
    df = snapshot.read(catalog.DM_ORDERS, row_filter)
    df = follow(snapshot, df, "restaurant_id", catalog.DM_RESTAURANTS, "restaurant_key")
    df = follow(snapshot, df, "user_id", catalog.DM_USERS, "user_key")
    return follow(snapshot, df, "timestamp_id", catalog.DM_TIMESTAMPS, "ts AS order_ts")


def sales(
    snapshot: Snapshot,
    sales_filter: RowFilter = keep_all,
    orders_filter: RowFilter = keep_all,
) -> DataFrame:
    """Read the sales fact table with `product_key` and `order_key`."""
    df = snapshot.read(catalog.FCT_PRODUCT_SALES, sales_filter)
    df = follow(snapshot, df, "product_id", catalog.DM_PRODUCTS, "product_key")
    order_keys_df = snapshot.read(catalog.DM_ORDERS, orders_filter).selectExpr(
        "id AS order_id", "order_key"
    )
    return lookup(df, order_keys_df, "order_id")


def read_sales_with_orders(snapshot: Snapshot) -> DataFrame:
    """Read the sales fact table with `product_key` and each order's key, status, user, restaurant and timestamp."""
    df = follow(
        snapshot,
        snapshot.read(catalog.FCT_PRODUCT_SALES),
        "product_id",
        catalog.DM_PRODUCTS,
        "product_key",
    )
    order_columns = [
        "id AS order_id",
        "order_key",
        "order_status",
        "user_key",
        "restaurant_key",
        "order_ts",
    ]
    return lookup(df, orders(snapshot).selectExpr(*order_columns), "order_id")


def deliveries(snapshot: Snapshot, after_revision: int = 0) -> DataFrame:
    """Read the delivery dimension, or its rows changed after `after_revision`, with `courier_key` and `courier_name`."""
    df = snapshot.read(catalog.DM_DELIVERIES, after_revision=after_revision)
    return follow(
        snapshot, df, "courier_id", catalog.DM_COURIERS, "courier_key", "courier_name"
    )


def read_payable_deliveries(snapshot: Snapshot, after_revision: int = 0) -> DataFrame:
    """Read the `deliveries` that are not withdrawn, with the surrogate id renamed to `delivery_id`."""
    return (
        deliveries(snapshot, after_revision)
        .where("NOT withdrawn")
        .withColumnRenamed("id", "delivery_id")
    )


def register_temp_views(snapshot: Snapshot) -> list[str]:
    """Offer the snapshot's tables to Spark SQL, `dds.dm_orders` as the temporary view `dds_dm_orders` and so on."""
    table_dfs = {
        name: snapshot.read(table)
        for name, table in catalog.TABLES.items()
        if name in snapshot.tables
    }
    table_dfs[catalog.WORKFLOW_STATE.name] = read_state_table(snapshot)
    views = {name.replace(".", "_"): df for name, df in table_dfs.items()}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def summarize_tables(snapshot: Snapshot, tables: Sequence[Table]) -> DataFrame:
    """Return each table's row count and, for marts, the total payout."""

    def read_measures(table: Table) -> DataFrame:
        return snapshot.read(table).selectExpr(
            "1 AS one",
            f"CAST({_PAYOUT_COLUMNS.get(table, 'NULL')} AS {MONEY}) AS payout",
        )

    default_rows = [
        {
            "table_name": table.name,
            "one": 0,
            "payout": 0 if table in _PAYOUT_COLUMNS else None,
        }
        for table in tables
    ]
    measures_df = labelled_union(
        "table_name", {table.name: read_measures(table) for table in tables}
    )
    return (
        measures_df.union(
            create_local_df(
                snapshot.spark, default_rows, "table_name string, one int, payout int"
            )
        )
        .groupBy("table_name")
        .agg(
            F.sum("one").alias("row_count"),
            F.sum("payout").cast(MONEY).alias("payout_sum"),
        )
    )
