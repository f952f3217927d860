"""Reports on how orders and deliveries change from one version to the next."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.entities.current import CLOSED
from tiffin.entities.documents import ORDERS, VERSION_ORDER
from tiffin.entities.faults import filter_valid
from tiffin.entities.feeds import DELIVERIES
from tiffin.functions.payouts import COURIER_MONEY, MONEY
from tiffin.functions.times import seconds_between
from tiffin.operators.dedup import keep_last
from tiffin.operators.scratch import materialize
from tiffin.operators.timeline import SkewAwareWindow


def status_durations(order_documents: DataFrame) -> DataFrame:
    """Compute how long orders spent in the previous status, per restaurant and status transition."""
    versions = _valid_versions(order_documents)
    update_ts = F.col("update_ts")
    status = F.col("order_status")
    transitions = (
        SkewAwareWindow.of(versions, ["order_key"], VERSION_ORDER)
        .following("next_ts", update_ts)
        .where(~update_ts.eqNullSafe(F.col("next_ts")))
        .previous("from_status", status)
        .where(~status.eqNullSafe(F.col("from_status")))
        .previous("from_ts", update_ts)
    )
    duration_seconds = seconds_between(F.col("from_ts"), update_ts)
    return (
        transitions.rows.where("from_status IS NOT NULL")
        .groupBy("restaurant_key", "from_status", status.alias("to_status"))
        .agg(
            F.count("*").alias("transitions"),
            (F.sum(duration_seconds).cast("double") / F.count("*")).alias(
                "mean_seconds"
            ),
            F.max(duration_seconds).cast("double").alias("max_seconds"),
        )
    )


def stale_statuses(order_documents: DataFrame) -> DataFrame:
    """Count the orders per restaurant that an insert-only load would leave in a stale status, with payout impact."""
    versions = _valid_versions(order_documents, "cost")
    orders = keep_last(
        versions,
        ["order_key"],
        VERSION_ORDER,
        loaded_status=F.min_by("order_status", "seq"),
    )
    effect = F.when(F.col("latest_status") == CLOSED, "underpaid").when(
        F.col("loaded_status") == CLOSED, "overpaid"
    )
    return (
        orders.where("loaded_status != order_status")
        .groupBy(
            "restaurant_key",
            "loaded_status",
            F.col("order_status").alias("latest_status"),
        )
        .agg(
            F.count("*").alias("orders_count"),
            F.zeroifnull(F.sum("cost")).cast(MONEY).alias("cost_sum"),
        )
        .withColumn("effect", effect.otherwise("none"))
    )


def delivery_corrections(responses: DataFrame) -> DataFrame:
    """Return valid records whose typed values differ from the delivery's previous valid record. Skip duplicates."""
    records = materialize(filter_valid(DELIVERIES.typed(responses)).drop("fault")).rows
    columns = {
        key: column
        for key, column in sorted(DELIVERIES.columns.items())
        if column != DELIVERIES.key
    }
    with_previous = (
        SkewAwareWindow.of(records, ["delivery_key"], ["seq"])
        .previous("before", F.struct("seq", *columns.values()))
        .rows
    )
    changed_keys = (
        F.when(F.col(column) != F.col(f"before.{column}"), key)
        for key, column in columns.items()
    )
    return with_previous.select(
        "seq",
        "delivery_key",
        F.col("before.seq").alias("previous_seq"),
        F.concat_ws(",", *changed_keys).alias("changed_keys"),
        F.expr("bigint(rate) - before.rate AS rate_delta"),
        F.expr("tip_sum - before.tip_sum").cast(COURIER_MONEY).alias("tip_delta"),
    ).where("changed_keys != ''")


def _valid_versions(order_documents: DataFrame, *extra_columns: str) -> DataFrame:
    orders = filter_valid(ORDERS.typed_versions(order_documents))
    return orders.select(
        "order_key", *VERSION_ORDER, "order_status", "restaurant_key", *extra_columns
    )
