"""The courier service's listings, served from warehouse data.

Use `tiffin.operators.numbering.get_page` and `paginate` for pagination.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.entities.current import CurrentState
from tiffin.entities.documents import ORDERS
from tiffin.entities.faults import filter_valid
from tiffin.entities.feeds import DELIVERIES
from tiffin.functions.times import timestamp_ntz_lit
from tiffin.operators.lookup import lookup
from tiffin.operators.numbering import number_rows


def couriers(current: CurrentState) -> DataFrame:
    return current.known_couriers().selectExpr(
        "courier_key AS object_id", "courier_name AS name"
    )


def restaurants(current: CurrentState) -> DataFrame:
    return current.known_restaurants().selectExpr(
        "restaurant_key AS object_id", "restaurant_name AS name"
    )


def find_busiest_restaurant(current: CurrentState) -> str | None:
    """Return the key of the restaurant with the most valid orders, or None if there are none. Lowest key wins ties."""
    order_counts = (
        filter_valid(current.documents(ORDERS)).groupBy("restaurant_key").count()
    )
    top_row = order_counts.orderBy(F.desc("count"), "restaurant_key").first()
    return top_row.restaurant_key if top_row else None


def deliveries(
    current: CurrentState,
    restaurant: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """List the valid deliveries of valid orders, numbered in `delivery_key` order. Each filter is optional.

    `start` is inclusive and `end` is exclusive, so adjacent ranges never overlap.
    """
    orders = filter_valid(current.documents(ORDERS))
    records = filter_valid(current.records(DELIVERIES))
    if restaurant is not None:
        orders = orders.where(F.col("restaurant_key") == restaurant)
    if start:
        records = records.where(F.col("delivery_ts") >= timestamp_ntz_lit(start))
    if end:
        records = records.where(F.col("delivery_ts") < timestamp_ntz_lit(end))
    output_columns = [
        "restaurant_key",
        "order_key",
        "courier_key",
        "delivery_ts",
        "rate",
        "delivery_sum",
    ]
    joined = lookup(
        records, orders.select("order_key", "restaurant_key"), "order_key"
    ).select("delivery_key", *output_columns)
    return number_rows(joined, ["delivery_key"], "list_position").select(
        "delivery_key", "list_position", *output_columns
    )
