"""Payment events from the outbox, which list the line items sold in each order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.entities.faults import filter_valid
from tiffin.functions.json_fields import TEXT, TIME, Field, decimal, integer
from tiffin.functions.payouts import MONEY
from tiffin.operators.dedup import keep_last
from tiffin.operators.json_objects import JsonColumn
from tiffin.operators.lookup import flag_found

# The bonus system's event type for payments, and the JSON schemas of a payment and its line items.
PAYMENT_TYPE = "bonus_transaction"
LINE_NUMERIC_FIELDS = {
    "quantity": integer("int", non_negative=True),
    "price": decimal(MONEY, non_negative=True),
    "product_cost": decimal(MONEY, non_negative=True),
    "bonus_payment": decimal(MONEY, non_negative=True),
    "bonus_grant": decimal(MONEY, non_negative=True),
}
PAYMENT_JSON = JsonColumn(
    "event_value",
    {
        "user_id": integer("bigint"),
        "order_id": TEXT,
        "order_date": TIME,
        "product_payments": Field(
            lines={"product_id": TEXT, "product_name": TEXT, **LINE_NUMERIC_FIELDS}
        ),
    },
)

SALE_MEASURES = ("quantity", "price", "total_sum", "bonus_payment", "bonus_grant")
# Sort order for deduplicating line items by order and product; the last row is kept.
LINE_ORDER = ("event_id", "line_position")


def outbox_events(outbox: DataFrame) -> DataFrame:
    """Rename outbox columns to their warehouse names, without deduplicating."""
    return outbox.withColumnRenamed("id", "event_id")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by `event_id`. Rows with the same id are identical, so it is safe to keep any of them."""
    return events.dropDuplicates(["event_id"])


def is_payment() -> Column:
    return F.col("event_type") == PAYMENT_TYPE


def payment_events(outbox: DataFrame) -> DataFrame:
    """Filter `outbox_events` to payments, leaving the payload unparsed."""
    return outbox_events(outbox).where(is_payment())


def payments(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Filter `events` to payments, then deduplicate and parse them."""
    return parse_payments(
        deduplicate_events(events.where(is_payment())), *extra_columns
    )


def parse_payments(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse every row as a payment with `lines` and `fault` columns. An invalid line item invalidates the payment.

    `extra_columns` are also kept, and may include columns added by `JsonColumn.parse`.
    """
    return PAYMENT_JSON.parse(events, *extra_columns).selectExpr(
        "event_id",
        "value.user_id AS bonus_user_id",
        "value.order_id AS order_key",
        "value.order_date AS order_ts",
        "value.product_payments AS lines",
        "fault",
        *extra_columns,
    )


def explode_payment_lines(
    payments_df: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Explode line items, keeping the other payment columns. `keep_empty` emits a null line for payments with none."""
    parent_columns = [name for name in payments_df.columns if name != "lines"]
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return payments_df.select(
        *parent_columns, explode("lines").alias("index", "line")
    ).selectExpr(
        *parent_columns,
        "index + 1 AS line_position",
        "line.product_id AS product_key",
        "line.product_name",
        "line.quantity",
        "line.price",
        "line.product_cost AS total_sum",
        "line.bonus_payment",
        "line.bonus_grant",
    )


def match_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Look up each line item's product, setting `unknown_product` to the product key if there is no match."""
    joined_df = flag_found(lines, products, "product_key", "_found")
    return joined_df.withColumn(
        "unknown_product", F.when(~F.col("_found"), F.col("product_key"))
    ).drop("_found")


def count_unknown_lines(lines: DataFrame) -> DataFrame:
    """Add `unknown_lines`, the number of unmatched line items per payment, to the output of `match_products`.

    Each window partition holds only one event's line items. Partitioning by `order_key` as well avoids another
    shuffle when the input was just joined on that key.
    """
    unknown_lines = F.count("unknown_product").over(
        Window.partitionBy("order_key", "event_id")
    )
    return lines.withColumn("unknown_lines", unknown_lines.cast("int"))


def get_latest_payment_lines(
    events: DataFrame, products: DataFrame, columns: Sequence[str] = SALE_MEASURES
) -> DataFrame:
    """Return the latest line item per order and product from valid payments whose products are all in `products`.

    Orders are not looked up, because a missing order affects all of its payments equally.
    """
    joined_df = match_products(
        explode_payment_lines(filter_valid(payments(events))), products
    )
    lines = count_unknown_lines(joined_df).where("unknown_lines = 0")
    keys = ("order_key", "product_key")
    return keep_last(lines.select(*keys, *LINE_ORDER, *columns), keys, LINE_ORDER)
