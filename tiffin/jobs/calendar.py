"""The calendar dimension: one row for each second in which a valid order was placed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.entities.current import CurrentState
from tiffin.entities.documents import ORDERS
from tiffin.entities.faults import filter_valid
from tiffin.functions.times import time_of_day, truncate_to_seconds
from tiffin.jobs.common import get_changes_since_cursor, materialize_batch
from tiffin.operators.lookup import lookup
from tiffin.warehouse.catalog import DM_TIMESTAMPS
from tiffin.warehouse.policies import insert_new
from tiffin.warehouse.probes import read_matching
from tiffin.warehouse.store import Snapshot, Transaction


def load_calendar(tx: Transaction, current: CurrentState) -> int:
    """Load the calendar dimension from changed orders as a standalone job. The order loads also populate it."""
    cursor, changes = get_changes_since_cursor(tx, current, "timestamps_to_dds")
    orders = changes.documents(ORDERS.only("order_date"), "changed")
    batch = materialize_batch(tx, orders.select("order_date", "fault", "changed"))
    cursor.save(tx, batch.metrics["position"])
    return insert_missing_timestamps(tx, filter_valid(batch.rows)) if batch.count else 0


def insert_missing_timestamps(tx: Transaction, orders: DataFrame) -> int:
    """Insert new `order_date` values, truncated to seconds, into the calendar with their date and time parts."""
    ts = F.col("ts")
    date_parts = {
        "ts_year": F.year(ts),
        "ts_month": F.month(ts),
        "ts_day": F.day(ts),
        "ts_time": time_of_day(ts),
        "ts_date": ts.cast("date"),
    }
    return insert_new(
        tx,
        DM_TIMESTAMPS,
        _with_truncated_ts(orders).select(ts).distinct().withColumns(date_parts),
    )


def with_timestamp_id(snapshot: Snapshot, orders: DataFrame) -> DataFrame:
    """Add `timestamp_id`, the calendar dimension's surrogate key, to each order."""
    orders_with_ts = _with_truncated_ts(orders)
    calendar_df = read_matching(snapshot, DM_TIMESTAMPS, orders_with_ts).selectExpr(
        "ts", "id AS timestamp_id"
    )
    return lookup(orders_with_ts, calendar_df, "ts", "left")


def _with_truncated_ts(orders: DataFrame) -> DataFrame:
    return orders.withColumn("ts", truncate_to_seconds(F.col("order_date")))
