"""Load the sales and courier fact tables, on their own or with their upstream tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.entities.current import Landed
from tiffin.entities.payments import SALE_MEASURES
from tiffin.functions.times import timestamp_ntz_lit
from tiffin.jobs import courier_fact, deliveries, sales
from tiffin.jobs.registry import Run
from tiffin.jobs.runner import run_jobs
from tiffin.operators.lookup import flag_found
from tiffin.operators.scratch import materialize
from tiffin.plans.replay import CUTOFF, run_jobs_twice, read_landed, run_load_twice
from tiffin.session import run_concurrently
from tiffin.sources.landed import Sources
from tiffin.warehouse import catalog, views
from tiffin.warehouse.catalog import FCT_COURIER_DELIVERIES
from tiffin.warehouse.store import Warehouse

_COURIER_FACT_COLUMNS = [
    name
    for name in FCT_COURIER_DELIVERIES.columns
    if not name.endswith(("_id", "_day"))
]


def build_core_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage documents and events, load the five dimensions and the sales fact table, and return the joined result.

    One row per order and product. Orders load in arrival order until one is missing its restaurant or user;
    payments for later orders go to the dead-letter table.
    """
    warehouse = Warehouse.scratch(spark)
    ingest_jobs = [
        "ingest_orders",
        "ingest_restaurants",
        "ingest_users",
        "ingest_outbox",
    ]
    load_jobs = ["restaurants", "users", "products", "orders_until_gap", "sales"]
    run_jobs(warehouse, Run(Sources(spark, source_dir)), [*ingest_jobs, *load_jobs])
    return views.read_sales_with_orders(warehouse.snapshot()).select(
        "order_key",
        "product_key",
        "order_status",
        "user_key",
        "restaurant_key",
        "order_ts",
        *SALE_MEASURES
    )


def load_product_sales(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Load the sales fact table in two runs using an ID cursor, keeping the latest line item per order and product.

    A payment with an unknown order or product is skipped entirely and is not reread once the cursor has passed it.
    """
    options = {
        "from_zero": sales.PAYMENT_CURSOR,
        "source_cursors": True,
        "known_only": True,
    }
    warehouse = run_jobs_twice(Sources(spark, source_dir), cutoff, ["core"], **options)
    fact_df = views.sales(warehouse.snapshot())
    return fact_df.selectExpr(
        "order_key", "product_key", "event_id", *SALE_MEASURES, "last_run AS load_run"
    )


def payment_dead_letters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the valid payments skipped by the sales load, with the reason and the missing revenue.

    `passed_by_cursor` flags those that precede a loaded payment; they can only be recovered by a replay.
    """
    warehouse = Warehouse.scratch(spark)
    cursor = warehouse.transact(
        sales.record_dead_letters, read_landed(spark, source_dir)
    )
    is_passed = F.lit(False) if cursor is None else F.col("event_id") < cursor
    return warehouse.read(catalog.DEAD_LETTERS).select(
        "event_id",
        "order_key",
        "reason",
        "line_count",
        "unknown_lines",
        "amount",
        is_passed.alias("passed_by_cursor"),
    )


def replay_dead_letters(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Load the sales fact table as of `cutoff`, then retry dead-lettered payments against current orders and products.

    A replayed line item never overwrites one from a later payment.
    """
    warehouse = Warehouse.scratch(spark)
    sources = Sources(spark, source_dir)
    run_jobs(warehouse.for_run(1), Run(sources.as_of(cutoff), staged=False), ["core"])
    second_run = warehouse.for_run(2)
    run_jobs(second_run, Run(sources, staged=False), ["dimensions"])
    second_run.transact(sales.replay_dead_letters, Landed(sources))
    return views.sales(warehouse.snapshot()).selectExpr(
        "order_key",
        "product_key",
        "event_id",
        "quantity",
        "total_sum",
        "bonus_payment",
        "bonus_grant",
        "last_run = 2 AS replayed",
    )


def build_courier_layer(
    spark: SparkSession, source_dir: str, job_date: date = CUTOFF
) -> DataFrame:
    """Stage both feeds, load couriers and deliveries, and overwrite the `job_date` window of the courier fact table.

    One row per delivery in the dimension, with `in_fact` indicating whether it was loaded into the fact table.
    """
    warehouse = Warehouse.scratch(spark)
    context = Run(Sources(spark, source_dir), job_date)
    order_keys, _ = run_concurrently(
        spark,
        lambda: materialize(
            Landed(context.sources).known_orders().select("order_key")
        ).rows,
        lambda: run_jobs(
            warehouse, context, ["ingest_couriers", "ingest_deliveries", "couriers"]
        ),
    )
    warehouse.transact(
        lambda tx: deliveries.load_deliveries(tx, context.current(tx), order_keys)
    )
    run_jobs(warehouse, context, ["courier_fact", "orders_delivered_twice"])
    snapshot = warehouse.snapshot()
    fact_keys = snapshot.read(FCT_COURIER_DELIVERIES).select("delivery_key")
    return flag_found(
        views.deliveries(snapshot), fact_keys, "delivery_key", "in_fact"
    ).select(
        "delivery_key",
        "order_key",
        "courier_key",
        "courier_name",
        *catalog.DELIVERY_VALUE_COLUMNS,
        "in_fact"
    )


def replace_courier_fact_window(
    spark: SparkSession, source_dir: str, job_date: date = CUTOFF
) -> DataFrame:
    """Load the courier fact table as of `job_date`, then delete and reinsert the previous day from current data.

    Rows outside the window are unchanged, so a delivery whose date moved into the window is duplicated and reported.
    """
    warehouse = _seed_courier_fact(spark, source_dir, job_date)
    warehouse.for_run(1).transact(courier_fact.report_held_twice)
    warehouse.transact(
        courier_fact.replace_window,
        read_landed(spark, source_dir).known_deliveries(),
        job_date,
    )
    warehouse.transact(courier_fact.report_held_twice)
    return warehouse.read(FCT_COURIER_DELIVERIES).selectExpr(
        *_COURIER_FACT_COLUMNS, "last_run = 2 AS reloaded"
    )


def extend_courier_fact_from_high_water(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = CUTOFF,
    run_time: datetime = datetime(2024, 4, 1),
) -> DataFrame:
    """Load the courier fact table as of `cutoff`, then append deliveries after its order-time high-water mark.

    This is the cheapest incremental strategy, but it misses late arrivals and corrections behind the high-water mark.
    """
    warehouse = _seed_courier_fact(spark, source_dir, cutoff)
    watermark = courier_fact.high_water(warehouse.snapshot())
    warehouse.transact(
        courier_fact.extend_after,
        read_landed(spark, source_dir).known_deliveries(),
        watermark,
        run_time,
    )
    fact_df = warehouse.read(FCT_COURIER_DELIVERIES).selectExpr(
        *_COURIER_FACT_COLUMNS, "last_run AS load_run"
    )
    return fact_df.withColumn("high_water", timestamp_ntz_lit(watermark))


def upsert_courier_fact(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the courier fact table after two full upserts, with the first and last run that wrote each row.

    Corrections are applied regardless of age. Nothing is deleted, so a delivery whose courier or order changed has
    two rows.
    """

    def load(warehouse: Warehouse, sources: Sources) -> None:
        warehouse.transact(
            courier_fact.upsert_deliveries,
            Landed(sources).known_deliveries(),
            touch=True,
        )

    fact_df = run_load_twice(Sources(spark, source_dir), cutoff, load).read(
        FCT_COURIER_DELIVERIES
    )
    return fact_df.select(*_COURIER_FACT_COLUMNS, "first_run", "last_run")


def backfill_courier_fact(
    spark: SparkSession,
    source_dir: str,
    start_date: date = date(2023, 12, 2),
    end_date: date = date(2024, 4, 1),
) -> DataFrame:
    """Backfill the courier fact table as if the daily window job had run each day from `start_date` to `end_date`.

    Each day's job sees only the delivery records that had landed by the end of that day.
    """
    warehouse = Warehouse.scratch(spark)
    state = read_landed(spark, source_dir)
    courier_fact.backfill(
        warehouse, state.sources.spread("delivery_feed"), state, start_date, end_date
    )
    job_date = courier_fact.last_covering_job_date(end_date).alias("job_date")
    return warehouse.read(FCT_COURIER_DELIVERIES).select(
        *_COURIER_FACT_COLUMNS, job_date
    )


def _seed_courier_fact(spark: SparkSession, source_dir: str, as_of: date) -> Warehouse:
    """Load the deliveries known at the start of `as_of` as run 1 and return the scratch warehouse for run 2."""
    warehouse = Warehouse.scratch(spark)
    warehouse.for_run(1).transact(
        courier_fact.upsert_deliveries,
        read_landed(spark, source_dir, as_of).known_deliveries(),
    )
    return warehouse.for_run(2)
