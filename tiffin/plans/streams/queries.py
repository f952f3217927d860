"""Run each streaming pipeline over the landed history and return the table that it maintains.

Each stream reads the landed table directly, in micro-batches with a bounded number of files. It is stopped after the
first micro-batch, and a new query resumes from the checkpoint. Results do not depend on where the restart occurs.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiffin.entities.feeds import DELIVERIES
from tiffin.entities.payments import SALE_MEASURES
from tiffin.jobs import dimensions
from tiffin.jobs.registry import Run
from tiffin.jobs.runner import run_jobs
from tiffin.operators.scratch import materialize
from tiffin.plans.replay import CUTOFF, read_landed
from tiffin.reports.ledger import LEDGER_COLUMNS
from tiffin.session import run_concurrently
from tiffin.sources.files import LandingFolder
from tiffin.sources.landed import SCHEMAS, Sources
from tiffin.streaming import loads, marts, monitoring
from tiffin.streaming.runner import Stream
from tiffin.warehouse import catalog, views
from tiffin.warehouse.store import Snapshot, Warehouse

_FILES_PER_BATCH = 1000


def stream_outbox_to_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage each outbox event exactly once, despite duplicates, out-of-order ids and a restart."""
    snapshot = _replay(loads.outbox_staging(), Warehouse.scratch(spark), source_dir)
    return snapshot.read(catalog.STG_EVENTS).selectExpr(
        "event_id AS id", "event_ts", "event_type", "event_value"
    )


def stream_order_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the latest version of each order, valid or not. A late older version never overwrites a newer one."""
    snapshot = _replay(loads.latest_orders(), Warehouse.scratch(spark), source_dir)
    state_columns = (
        "update_ts",
        "order_status",
        "order_date",
        "restaurant_key",
        "user_key",
        "cost",
    )
    return snapshot.read(catalog.LIVE_ORDERS).selectExpr(
        "order_key", "seq AS source_seq", *state_columns
    )


def stream_user_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each user's first valid version, with a surrogate key that is stable across the restart."""
    snapshot = _replay(loads.user_dimension(), Warehouse.scratch(spark), source_dir)
    return snapshot.read(catalog.DM_USERS).selectExpr(
        "user_key", "id", "seq AS source_seq", "user_name", "user_login"
    )


def stream_delivery_files(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Maintain the delivery dimension from a stream of JSON files in a landing folder.

    The files land in two batches, split at `cutoff`, and the stream is restarted between them.
    Invalid records are quarantined and unmatched ones are kept for retry; neither overwrites a loaded record.
    """
    warehouse = Warehouse.scratch(spark)
    static_state = read_landed(spark, source_dir)
    orders, _ = run_concurrently(
        spark,
        lambda: materialize(static_state.known_orders().select("order_key")).rows,
        lambda: warehouse.transact(dimensions.load_couriers, static_state),
    )
    folder = LandingFolder(
        spark, f"{warehouse.root}/landing", SCHEMAS[DELIVERIES.source]
    )
    for batch in (
        static_state.sources.as_of(cutoff),
        static_state.sources.since(cutoff),
    ):
        folder.land(batch.spread(DELIVERIES.source))
        inputs = {DELIVERIES.source: folder.watch(_FILES_PER_BATCH)}
        loads.delivery_dimension(orders).start(warehouse, inputs).awaitTermination()
    return views.deliveries(warehouse.snapshot()).selectExpr(
        "delivery_key",
        "seq AS source_seq",
        "order_key",
        "courier_key",
        *catalog.DELIVERY_VALUE_COLUMNS,
    )


def stream_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the sales fact from the payment stream, keeping the highest event id regardless of arrival order.

    The dimensions are loaded first. A payment that fails a dimension lookup is dead-lettered.
    """
    warehouse = Warehouse.scratch(spark)
    run_jobs(warehouse, Run(Sources(spark, source_dir), staged=False), ["dimensions"])
    facts = views.sales(_replay(loads.product_sales(), warehouse, source_dir))
    return facts.select("order_key", "product_key", "event_id", *SALE_MEASURES)


def stream_settlement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the settlement mart from payments and order updates, regardless of which arrives first.

    Cancelling an order or changing its date retracts its amounts. A day with no remaining orders is deleted.
    """
    stream = marts.settlement_mart(read_landed(spark, source_dir))
    snapshot = _replay(stream, Warehouse.scratch(spark), source_dir)
    return snapshot.read(catalog.SETTLEMENT_REPORT).select(
        *catalog.SETTLEMENT_REPORT.columns
    )


def stream_courier_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the courier ledger from deliveries and their corrections, including changes of courier or month."""
    snapshot = _replay(
        marts.ledger_mart(read_landed(spark, source_dir)),
        Warehouse.scratch(spark),
        source_dir,
    )
    return snapshot.read(catalog.COURIER_LEDGER).select(*LEDGER_COLUMNS)


def stream_payment_delivery_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each payment to its order's delivery records with a delivery time within three hours.

    Either side may arrive first, with no limit on the delay between them.
    """
    snapshot = _replay(
        monitoring.payment_delivery_match(), Warehouse.scratch(spark), source_dir
    )
    return snapshot.read(catalog.PAYMENT_MATCHES).select(
        *catalog.PAYMENT_MATCHES.columns
    )


def stream_ingest_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate events, payments, invalid payments and payment volume per 15-minute event-time window.

    Late events are counted in their own window, with no lateness limit. Duplicates are counted once.
    """
    snapshot = _replay(
        monitoring.ingest_monitor(), Warehouse.scratch(spark), source_dir
    )
    return snapshot.read(catalog.INGEST_WINDOWS).select(*catalog.INGEST_WINDOWS.columns)


def _replay(stream: Stream, warehouse: Warehouse, source_dir: str) -> Snapshot:
    sources = Sources(warehouse.spark, source_dir)
    inputs = {name: sources.watch(name, _FILES_PER_BATCH) for name in stream.sources}
    stream.run_batches(warehouse, inputs, 1)
    stream.start(warehouse, inputs).awaitTermination()
    return warehouse.snapshot()
