"""Compare two warehouses row by row on their natural keys.

Dimensions keep the first version loaded, and a loaded row is retained when its source record becomes invalid. An
incrementally loaded warehouse can therefore drift from a full rebuild, and so can the resulting payouts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tiffin.functions.payouts import MONEY
from tiffin.operators.lookup import flag_found, lookup
from tiffin.operators.scratch import materialize
from tiffin.operators.unions import labelled_union
from tiffin.warehouse import catalog, views
from tiffin.warehouse.probes import broadcast_if_small, build_key_filter
from tiffin.warehouse.store import Snapshot
from tiffin.warehouse.table import Table

_ROW_KEY = ["table_name", "row_key", "second_key"]


def diff_snapshots(stored: Snapshot, rebuilt: Snapshot) -> DataFrame:
    """Return the dimension, fact and mart rows that differ or exist in only one snapshot, with their amounts."""
    mismatched = _find_mismatched_orders(stored, rebuilt)
    left = _normalize_snapshot(stored, mismatched.select("stored_id").dropna()).toDF(
        *_ROW_KEY, "stored", "stored_amount"
    )
    right = _normalize_snapshot(rebuilt, mismatched.select("rebuilt_id").dropna()).toDF(
        *_ROW_KEY, "rebuilt", "rebuilt_amount"
    )
    drift_type = "CASE WHEN rebuilt IS NULL THEN 'only_stored' WHEN stored IS NULL THEN 'only_rebuilt' ELSE 'differs' END"
    return (
        left.join(right, _ROW_KEY, "full")
        .where(
            "stored IS DISTINCT FROM rebuilt OR stored_amount IS DISTINCT FROM rebuilt_amount"
        )
        .selectExpr(
            *_ROW_KEY, f"{drift_type} AS drift", "stored_amount", "rebuilt_amount"
        )
    )


def _find_mismatched_orders(stored: Snapshot, rebuilt: Snapshot) -> DataFrame:
    """Return `stored_id` and `rebuilt_id` for orders that are missing on one side or differ in a value or sale line.

    Orders and their lines make up most of a warehouse, and carrying natural keys through their joins would double their
    size. Instead, surrogate ids are matched on the natural key, and stored rows are remapped to the rebuilt ids.
    """

    def build_id_mapping(dimension: Table, how: str = "inner") -> DataFrame:
        left = stored.read(dimension).selectExpr(*dimension.key, "id AS stored_id")
        right = rebuilt.read(dimension).selectExpr(*dimension.key, "id AS rebuilt_id")
        return left.join(right, list(dimension.key), how).drop(*dimension.key)

    def find_mismatched_ids(
        table: Table, key_columns: Sequence[str], *value_columns: str
    ) -> DataFrame:
        order_id_column, *other_columns = columns = [*key_columns, *value_columns]
        df = stored.read(table).select(columns)
        for column in filter(table.foreign_keys.get, other_columns):
            dimension, _ = table.foreign_keys[column]
            df = _remap_ids(
                df,
                column,
                broadcast_if_small(stored, dimension, build_id_mapping(dimension)),
                "left",
            )
        values_expr = f"struct({', '.join(value_columns)})"
        left = _remap_ids(
            df, order_id_column, order_id_mapping.dropna(), "inner"
        ).selectExpr(*key_columns, f"{values_expr} AS stored")
        joined = left.join(
            rebuilt.read(table).selectExpr(*key_columns, f"{values_expr} AS rebuilt"),
            list(key_columns),
            "full",
        )
        return joined.where("stored IS DISTINCT FROM rebuilt").selectExpr(
            f"{order_id_column} AS rebuilt_id"
        )

    order_id_mapping = materialize(build_id_mapping(catalog.DM_ORDERS, "full")).rows
    header_diffs = find_mismatched_ids(
        catalog.DM_ORDERS,
        ["id"],
        "order_status",
        "restaurant_id",
        "timestamp_id",
        "user_id",
    )
    line_diffs = find_mismatched_ids(
        catalog.FCT_PRODUCT_SALES, ["order_id", "product_id"], "total_sum"
    )
    flagged = flag_found(
        order_id_mapping,
        header_diffs.union(line_diffs).distinct(),
        "rebuilt_id",
        "differs",
    )
    return materialize(
        flagged.where("differs OR stored_id IS NULL OR rebuilt_id IS NULL").drop(
            "differs"
        )
    ).rows


def _remap_ids(
    df: DataFrame, column: str, id_mapping: DataFrame, how: str
) -> DataFrame:
    joined = lookup(
        df.withColumnRenamed(column, "stored_id"), id_mapping, "stored_id", how
    )
    return joined.drop("stored_id").withColumnRenamed("rebuilt_id", column)


def _normalize_snapshot(snapshot: Snapshot, order_ids: DataFrame) -> DataFrame:
    """Union the compared tables into one schema to share a single join. Filter orders and sales to `order_ids`."""
    read = snapshot.read
    order_filter = build_key_filter(
        snapshot, catalog.DM_ORDERS, order_ids.toDF("id"), few=True
    )
    line_filter = build_key_filter(
        snapshot, catalog.FCT_PRODUCT_SALES, order_ids.toDF("order_id"), few=True
    )
    orders = views.orders(snapshot, order_filter)
    sales = views.sales(snapshot, line_filter, order_filter)
    month_expr = "format_string('%04d-%02d', settlement_year, settlement_month)"
    order_columns = ("order_status", "user_key", "restaurant_key", "order_ts")
    product_columns = ("restaurant_key", "product_name", "product_price")
    tables = {
        catalog.DM_RESTAURANTS: _normalize_dimension(
            read(catalog.DM_RESTAURANTS), "restaurant_key", "restaurant_name"
        ),
        catalog.DM_COURIERS: _normalize_dimension(
            read(catalog.DM_COURIERS), "courier_key", "courier_name"
        ),
        catalog.DM_USERS: _normalize_dimension(
            read(catalog.DM_USERS), "user_key", "user_name", "user_login"
        ),
        catalog.DM_PRODUCTS: _normalize_dimension(
            views.products(snapshot), "product_key", *product_columns
        ),
        catalog.DM_ORDERS: _normalize_dimension(orders, "order_key", *order_columns),
        catalog.FCT_PRODUCT_SALES: _normalize_fact(
            sales, "order_key", "product_key", "total_sum"
        ),
    }
    for table, columns in {
        catalog.FCT_COURIER_DELIVERIES: ("delivery_key", "''", "delivery_price"),
        catalog.SETTLEMENT_REPORT: (
            "restaurant_key",
            "string(settlement_date)",
            "restaurant_reward_sum",
        ),
        catalog.COURIER_LEDGER: ("courier_key", month_expr, "courier_reward_sum"),
    }.items():
        tables[table] = _normalize_fact(read(table), *columns)
    return labelled_union(
        "table_name", {table.name: df for table, df in tables.items()}
    )


def _normalize_dimension(df: DataFrame, key: str, *value_columns: str) -> DataFrame:
    return _normalize_fact(df, key, "''", "NULL", *value_columns)


def _normalize_fact(
    df: DataFrame, key: str, second_key: str, amount_expr: str, *value_columns: str
) -> DataFrame:
    string_casts = ", ".join(f"string({column})" for column in value_columns)
    return df.selectExpr(
        f"{key} AS row_key",
        f"{second_key} AS second_key",
        f"array({string_casts})::array<string> AS texts",
        f"CAST({amount_expr} AS {MONEY}) AS amount",
    )
