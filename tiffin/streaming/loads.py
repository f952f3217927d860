"""Streaming loads for staging, dimension and fact tables."""

from functools import partial

from pyspark.sql import DataFrame

from tiffin.entities.documents import ORDERS, USERS, VERSION_ORDER
from tiffin.entities.faults import filter_valid
from tiffin.entities.feeds import DELIVERIES
from tiffin.entities.payments import payment_events
from tiffin.jobs.common import materialize_batch, write_batch
from tiffin.jobs.deliveries import apply_records
from tiffin.jobs.sales import apply_with_retries
from tiffin.jobs.staging import stage_events
from tiffin.operators.dedup import keep_first
from tiffin.streaming.runner import Stream, as_landed
from tiffin.warehouse.catalog import DM_USERS, LIVE_ORDERS
from tiffin.warehouse.policies import upsert
from tiffin.warehouse.store import Transaction


def outbox_staging() -> Stream:
    """Stage each outbox event exactly once, even if it arrives late or is duplicated."""
    return Stream("outbox_staging", {"bonus_outbox": as_landed}, stage_events)


def latest_orders() -> Stream:
    """Maintain the latest version of every order, whether or not it is valid."""
    return Stream(
        "latest_orders", {ORDERS.source: ORDERS.typed_versions}, apply_order_versions
    )


def apply_order_versions(tx: Transaction, orders: DataFrame) -> int:
    return upsert(
        tx, LIVE_ORDERS, orders, last_by=VERSION_ORDER, newer_by=VERSION_ORDER
    )


def user_dimension() -> Stream:
    """Maintain each user's earliest valid version by `seq`, with a stable surrogate key."""

    def process_batch(tx: Transaction, users: DataFrame) -> int:
        batch = materialize_batch(tx, users, "seq")
        earliest_versions = keep_first(filter_valid(batch.rows), DM_USERS.key, ["seq"])
        return write_batch(
            tx,
            "users",
            batch,
            lambda: upsert(tx, DM_USERS, earliest_versions, older_by=["seq"]),
        )

    return Stream("user_dimension", {USERS.source: USERS.typed_versions}, process_batch)


def delivery_dimension(orders: DataFrame | None = None) -> Stream:
    """Maintain each delivery's latest valid record that matches a courier and one of `orders`.

    `orders` defaults to the order dimension. All unmatched records are stored and retried.
    """

    def parse_deliveries(responses: DataFrame) -> DataFrame:
        return DELIVERIES.typed(
            responses.withColumnRenamed("landed_ts", "changed"), "changed", "content"
        )

    return Stream(
        "delivery_dimension",
        {DELIVERIES.source: parse_deliveries},
        partial(apply_records, orders=orders),
    )


def product_sales() -> Stream:
    """Maintain the sales fact table using the order and product dimensions. Skipped payments are retried."""
    return Stream("product_sales", {"bonus_outbox": payment_events}, apply_with_retries)
