"""Maintain the SCD Type 2 dimensions, which track validity periods of restaurant names and menu prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.entities.documents import extract_menu_items, get_restaurant_versions
from tiffin.functions.times import OPEN_END_TS, timestamp_ntz_lit
from tiffin.operators.lookup import lookup
from tiffin.operators.prefilter import prefilter
from tiffin.operators.timeline import SkewAwareWindow
from tiffin.warehouse.catalog import (
    PRODUCT_HISTORY,
    RESTAURANT_HISTORY,
    RESTAURANT_NAMES,
)
from tiffin.warehouse.cursors import create_landing_cursor
from tiffin.warehouse.policies import synchronize, upsert
from tiffin.warehouse.probes import build_key_filter
from tiffin.warehouse.store import Transaction

NAMES_CURSOR = create_landing_cursor("restaurant_history")
MENUS_CURSOR = create_landing_cursor("product_history")


def update_restaurant_history(tx: Transaction, documents: DataFrame) -> int:
    """Merge newly landed document versions into the restaurant name history.

    A late-arriving version can split a validity period or merge two, which cannot be determined from the periods
    alone. The name of every version is therefore stored and used to rebuild the periods of each affected restaurant.
    """
    backlog = NAMES_CURSOR.backlog(tx, documents, "landed_ts", row_id="seq")
    NAMES_CURSOR.save(tx, backlog.position)
    last_revision = tx.state(RESTAURANT_NAMES).revision
    names = get_restaurant_versions(backlog.rows, "restaurant_name")
    if not backlog.count or not upsert(tx, RESTAURANT_NAMES, names, newer_by=["seq"]):
        return 0
    changed_keys = (
        tx.changes(RESTAURANT_NAMES, last_revision).select("restaurant_key").distinct()
    )
    names, existing_history = (
        tx.read(table, build_key_filter(tx, table, changed_keys))
        for table in (RESTAURANT_NAMES, RESTAURANT_HISTORY)
    )
    return synchronize(
        tx,
        RESTAURANT_HISTORY,
        build_name_history(RESTAURANT_NAMES.conform(names)),
        scope=existing_history,
    )


def update_product_history(tx: Transaction, documents: DataFrame) -> int:
    """Rebuild the product name and price history for restaurants with newly landed documents."""
    backlog = MENUS_CURSOR.backlog(tx, documents, "landed_ts", row_id="seq")
    if not backlog.count:
        return 0
    MENUS_CURSOR.save(tx, backlog.position)
    existing_history = None
    if tx.state(PRODUCT_HISTORY).parts:
        changed_keys = backlog.rows.select("object_id").distinct()
        documents = lookup(
            prefilter(changed_keys)(documents), changed_keys, "object_id", "left_semi"
        )
        existing_history = tx.read(
            PRODUCT_HISTORY,
            build_key_filter(tx, PRODUCT_HISTORY, changed_keys.toDF("restaurant_key")),
        )
    return synchronize(
        tx,
        PRODUCT_HISTORY,
        build_price_history(get_restaurant_versions(documents, "menu")),
        scope=existing_history,
    )


def build_name_history(names: DataFrame) -> DataFrame:
    """Collapse consecutive versions with the same name into contiguous validity periods, numbered from 1."""
    name = F.col("restaurant_name")
    period_starts = (
        SkewAwareWindow.of(names, ["restaurant_key"], ["update_ts"])
        .previous("former_name", name)
        .where(~name.eqNullSafe(F.col("former_name")))
        .running_total("version_no", F.lit(1))
        .following("renamed_at", F.col("update_ts"))
    )
    return period_starts.rows.select(
        "restaurant_key",
        "version_no",
        name,
        F.col("update_ts").alias("active_from"),
        F.coalesce("renamed_at", timestamp_ntz_lit(OPEN_END_TS)).alias("active_to"),
        F.col("renamed_at").isNull().alias("is_current"),
    )


def build_price_history(menus: DataFrame) -> DataFrame:
    """Collapse consecutive menu versions that list a product with the same name and price into one validity period.

    Each menu item emits +1 at its menu's timestamp and -1 at the next menu's. These deltas cancel out when the item is
    unchanged, so the remaining boundaries alternate between the start and the end of a period.
    """
    menu_periods = (
        SkewAwareWindow.of(menus, ["restaurant_key"], ["update_ts"])
        .following("next_ts", F.col("update_ts"))
        .rows
    )
    item_columns = ["restaurant_key", "product_key", "product_name", "product_price"]
    deltas = extract_menu_items(menu_periods).selectExpr(
        *item_columns, "stack(2, update_ts, 1, next_ts, -1) AS (active_from, step)"
    )
    boundaries = (
        deltas.where("active_from IS NOT NULL")
        .groupBy(*item_columns, "active_from")
        .agg(F.sum("step").alias("step"))
    )
    periods = SkewAwareWindow.of(
        boundaries.where("step != 0"), item_columns, ["active_from"]
    ).following("active_to", F.col("active_from"))
    return periods.rows.where("step = 1").withColumn(
        "active_to", F.coalesce("active_to", timestamp_ntz_lit(OPEN_END_TS))
    )
