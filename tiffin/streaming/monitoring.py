"""Monitoring streams for outbox volume and payment-to-delivery latency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.entities.faults import filter_valid
from tiffin.entities.feeds import DELIVERIES
from tiffin.entities.payments import (
    is_payment,
    deduplicate_events,
    outbox_events,
    payment_events,
    payments,
    parse_payments,
)
from tiffin.functions.payouts import MONEY
from tiffin.functions.times import epoch_seconds, floor_to_minutes, seconds_between
from tiffin.operators.pairs import join_all_pairs
from tiffin.session import run_concurrently
from tiffin.streaming.runner import Stream, as_landed
from tiffin.warehouse.catalog import (
    INGEST_WINDOWS,
    PAYMENT_MATCHES,
    SEEN_EVENTS,
    SEEN_DELIVERIES,
    SEEN_PAYMENTS,
)
from tiffin.warehouse.policies import append, insert_new, upsert
from tiffin.warehouse.probes import read_matching
from tiffin.warehouse.store import Transaction
from tiffin.warehouse.table import Table


def ingest_monitor(window_minutes: int = 15) -> Stream:
    """Aggregate event counts, payment counts and amounts by event-time window. Late events update their own window."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> int:
        events = deduplicate_events(batch_df).withColumns(
            {
                "is_payment": is_payment(),
                "event_value": F.when(is_payment(), F.col("event_value")),
            }
        )
        amount = F.aggregate(
            "lines.product_cost",
            F.lit(0).cast(MONEY),
            lambda total, cost: (total + cost).cast(MONEY),
        )
        derived_cols = {
            "window_start": floor_to_minutes(F.col("event_ts"), window_minutes),
            "is_faulty": F.col("is_payment") & F.col("fault").isNotNull(),
            "amount": F.when(F.col("fault").isNull(), amount).otherwise(0),
        }
        if not insert_new(
            tx,
            SEEN_EVENTS,
            parse_payments(events, "event_ts", "is_payment").withColumns(derived_cols),
        ):
            return 0
        increments = _read_new_rows(tx, SEEN_EVENTS).selectExpr(
            "window_start",
            "1 AS event_count",
            "int(is_payment) AS payments",
            "int(is_faulty) AS faulty_payments",
            "amount AS payment_sum",
            "event_id AS last_event_id",
        )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("event_count", "payments", "faulty_payments", "payment_sum")
        )
        merged = INGEST_WINDOWS.conform(
            read_matching(tx, INGEST_WINDOWS, increments)
        ).unionByName(increments)
        totals = merged.groupBy("window_start").agg(
            *sum_exprs, F.max("last_event_id").alias("last_event_id")
        )
        return upsert(tx, INGEST_WINDOWS, totals)

    return Stream("ingest_monitor", {"bonus_outbox": outbox_events}, process_batch)


def payment_delivery_match(within_minutes: int = 180) -> Stream:
    """Join each valid payment to its order's valid delivery records that occur up to `within_minutes` later.

    Both sides are stored, so they can arrive in any order. A match is written in the batch that completes the pair.
    """

    def process_batch(tx: Transaction, events: DataFrame, responses: DataFrame) -> int:
        valid_payments = filter_valid(payments(events, "event_ts"))
        valid_deliveries = filter_valid(DELIVERIES.typed(responses)).withColumnRenamed(
            "seq", "delivery_seq"
        )
        insert_counts = run_concurrently(
            tx.spark,
            lambda: insert_new(tx, SEEN_PAYMENTS, valid_payments),
            lambda: insert_new(tx, SEEN_DELIVERIES, valid_deliveries),
        )
        if not any(insert_counts):
            return 0
        new_payments = _read_new_rows(tx, SEEN_PAYMENTS)
        new_deliveries = _read_new_rows(tx, SEEN_DELIVERIES)
        candidate_deliveries = read_matching(
            tx, SEEN_DELIVERIES, new_payments, ["order_key"]
        )
        candidate_payments = read_matching(
            tx, SEEN_PAYMENTS, new_deliveries, ["order_key"]
        )
        old_payments = candidate_payments.where(
            F.col("revision") <= tx.base.state(SEEN_PAYMENTS).revision
        )
        pairs = _join_payments_to_deliveries(
            new_payments, candidate_deliveries, within_minutes
        )
        return append(
            tx,
            PAYMENT_MATCHES,
            pairs.unionByName(
                _join_payments_to_deliveries(
                    old_payments, new_deliveries, within_minutes
                )
            ),
        )

    return Stream(
        "payment_delivery_match",
        {"bonus_outbox": payment_events, DELIVERIES.source: as_landed},
        process_batch,
    )


def _read_new_rows(tx: Transaction, table: Table) -> DataFrame:
    return tx.read(table, after_revision=tx.base.state(table).revision)


def _join_payments_to_deliveries(
    payments_df: DataFrame, deliveries_df: DataFrame, within_minutes: int
) -> DataFrame:
    """Range join payments to deliveries. A time bucket in the join key avoids a Cartesian product on hot order keys."""

    def time_bucket(timestamp_col: str) -> Column:
        return F.floor(epoch_seconds(F.col(timestamp_col)) / (within_minutes * 60))

    candidate_buckets = F.explode(
        F.array(time_bucket("event_ts"), time_bucket("event_ts") + 1)
    )
    pairs = join_all_pairs(
        SEEN_PAYMENTS.conform(payments_df).withColumn("slot", candidate_buckets),
        SEEN_DELIVERIES.conform(deliveries_df).withColumn(
            "slot", time_bucket("delivery_ts")
        ),
        ["order_key", "slot"],
    )
    latency_seconds = seconds_between(F.col("event_ts"), F.col("delivery_ts"))
    return pairs.where(latency_seconds.between(0, within_minutes * 60)).withColumn(
        "seconds_to_door", latency_seconds
    )
