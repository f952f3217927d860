"""Queries for the restaurant settlement and courier ledger marts, including their variants and corrections.

The underlying payout rules are defined in `tiffin.functions.payouts`.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.jobs import closing, courier_fact, marts
from tiffin.jobs.registry import Run
from tiffin.jobs.runner import run_jobs
from tiffin.operators.scratch import materialize
from tiffin.plans.replay import CUTOFF, run_jobs_twice, read_landed
from tiffin.reports import ledger, settlement
from tiffin.reports.ledger import LEDGER_COLUMNS
from tiffin.session import run_concurrently
from tiffin.sources.landed import Sources
from tiffin.warehouse.catalog import (
    COURIER_LEDGER,
    LATEST_COURIER_LEDGER,
    PAYOUT_JOURNAL,
    SETTLEMENT_REPORT,
)
from tiffin.warehouse.policies import synchronize, upsert
from tiffin.warehouse.store import Warehouse


def settlement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return closed orders, revenue, bonuses, the 25% platform fee and the payout per restaurant and day.

    The payout is revenue minus the fee and the amount customers paid with bonuses. The sales fact and its dimensions
    are loaded first, and the mart is built from them.
    """
    warehouse = Warehouse.scratch(spark)
    run_jobs(
        warehouse,
        Run(Sources(spark, source_dir), staged=False),
        ["core", "settlement_upsert"],
    )
    return warehouse.read(SETTLEMENT_REPORT).select(*SETTLEMENT_REPORT.columns)


def upsert_settlement_report(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Build the settlement mart as of `cutoff`, then refresh it by upserting a full recomputation.

    Restaurant names are never updated and no rows are deleted. `outcome` indicates whether the refresh inserted or
    updated a row, found it unchanged, or left it stale because the day no longer has any sales.
    """
    warehouse = _seed_settlement_mart(spark, source_dir, cutoff)
    measures = F.struct(
        *(name for name in SETTLEMENT_REPORT.values if name != "restaurant_name")
    )
    before_df = warehouse.read(SETTLEMENT_REPORT).select("id", measures.alias("before"))
    warehouse.transact(
        marts.upsert_settlement,
        settlement.daily_settlement(read_landed(spark, source_dir)),
        touch=True,
    )
    outcome = (
        F.when(F.col("first_run") == 2, "inserted")
        .when(F.col("last_run") == 1, "stale")
        .when(F.col("before") != measures, "updated")
        .otherwise("unchanged")
    )
    mart_df = warehouse.read(SETTLEMENT_REPORT).join(before_df, "id", "left")
    return mart_df.select(*SETTLEMENT_REPORT.columns, outcome.alias("outcome"))


def settlement_corrections(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Refresh a settlement that was paid on `cutoff` and return the paid days that changed.

    Late payments, cancellations and order date changes insert, update or delete days; only those days are rewritten.
    `reward_delta` is the amount still owed to the restaurant, or an overpayment if negative.
    """
    warehouse = _seed_settlement_mart(spark, source_dir, cutoff)
    paid_df = warehouse.read(SETTLEMENT_REPORT)
    warehouse.transact(
        synchronize,
        SETTLEMENT_REPORT,
        settlement.daily_settlement(read_landed(spark, source_dir)),
    )
    return settlement.find_settlement_corrections(
        paid_df, warehouse.read(SETTLEMENT_REPORT), cutoff
    )


def incremental_settlement_report(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Build the settlement mart in two production runs, updating only the affected days in the second.

    `last_run` identifies those days. A loaded order or payment is retained even if its source later becomes invalid.
    """
    jobs = [
        "ingest_orders",
        "ingest_restaurants",
        "ingest_users",
        "ingest_outbox",
        "core",
        "settlement",
    ]
    warehouse = run_jobs_twice(Sources(spark, source_dir), cutoff, jobs, staged=True)
    return warehouse.read(SETTLEMENT_REPORT).select(
        *SETTLEMENT_REPORT.columns, "last_run"
    )


def restaurant_monthly_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return trading days, orders, customers, payout and cumulative payout per restaurant and month.

    The payout is rounded once per month, so it can differ in the last digit from the sum of the daily settlements.
    """
    return settlement.monthly_statement(read_landed(spark, source_dir))


def courier_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return deliveries, average rating, tiered pay with its minimum, tips and total payout per courier and month.

    The monthly average rating determines the courier's share of the order total, from 5% to 10%. The courier also
    receives 95% of the tips. The courier fact is loaded first, and the mart is built from it.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.transact(
        courier_fact.upsert_deliveries,
        read_landed(spark, source_dir).known_deliveries(),
    )
    warehouse.transact(marts.build_ledger)
    return (
        warehouse.read(COURIER_LEDGER)
        .select(*LEDGER_COLUMNS)
        .orderBy(*COURIER_LEDGER.key)
    )


def incremental_courier_ledger(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Build the ledger mart in two runs, updating only the affected courier months in the second.

    `last_run` identifies those months. A reassigned delivery is removed from its previous courier even if the new one
    has not arrived yet. A delivery with an invalid correction is excluded from pay until a valid one arrives.
    """
    ingest_jobs = [
        f"ingest_{source}"
        for source in ("orders", "restaurants", "users", "couriers", "deliveries")
    ]
    jobs = [*ingest_jobs, "restaurants", "users", "orders", "courier_layer", "ledger"]
    warehouse = run_jobs_twice(Sources(spark, source_dir), cutoff, jobs, staged=True)
    return warehouse.read(COURIER_LEDGER).select(*LEDGER_COLUMNS, "last_run")


def courier_ledger_by_order_ts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ledger with one row per courier and order timestamp.

    The pay tier and guaranteed minimum are applied to each row separately.
    """
    ledger_df = ledger.ledger_by_order_time(
        read_landed(spark, source_dir).known_deliveries()
    )
    return ledger_df.select(LEDGER_COLUMNS[0], "order_ts", *LEDGER_COLUMNS[1:])


def courier_ledger_per_order_floor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the monthly ledger with the minimum pay applied per delivery.

    The monthly average rating still determines the tier, so no courier earns less than in `courier_ledger`.
    """
    return ledger.ledger_with_order_floor(
        read_landed(spark, source_dir).known_deliveries()
    ).select(*LEDGER_COLUMNS)


def courier_ledger_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a ledger keyed by courier only, containing each courier's latest active month."""
    warehouse = Warehouse.scratch(spark)
    monthly_df = ledger.monthly_ledger(
        read_landed(spark, source_dir).known_deliveries()
    )
    warehouse.transact(
        upsert, LATEST_COURIER_LEDGER, monthly_df, last_by=ledger.MONTH_COLUMNS
    )
    return warehouse.read(LATEST_COURIER_LEDGER).select(*LEDGER_COLUMNS)


def courier_pay_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize couriers, their pay and the cost of minimum-pay top-ups per month and pay tier."""
    return ledger.tier_summary(read_landed(spark, source_dir).known_deliveries())


def ledger_restatement(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the courier months that changed after being paid on `cutoff`, with the outstanding amount.

    Includes late-arriving deliveries and corrections to tips, ratings or couriers. Name-only changes are ignored.
    """
    paid_df = ledger.monthly_ledger(
        read_landed(spark, source_dir, cutoff).known_deliveries()
    )
    recomputed_df = ledger.monthly_ledger(
        read_landed(spark, source_dir).known_deliveries()
    )
    return ledger.restatement(paid_df, recomputed_df, cutoff)


def unpaid_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the deliveries excluded from the ledger with the reason for each, to investigate missing courier pay.

    The reason is the validation error of the delivery's current record, or otherwise an unknown courier or order.
    """
    return ledger.find_excluded_deliveries(read_landed(spark, source_dir))


def platform_margin_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the monthly platform margin: restaurant fees plus the platform's share of tips, minus courier pay."""
    state = read_landed(spark, source_dir)
    orders_df = materialize(state.known_orders().drop("user_key", "cost")).rows
    ledger_df = ledger.monthly_ledger(state.known_deliveries(orders_df))
    return settlement.platform_margin(
        settlement.daily_settlement(state, orders_df), ledger_df
    )


def monthly_payout_run(
    spark: SparkSession,
    source_dir: str,
    first_close: date = date(2024, 1, 1),
    last_close: date = date(2024, 4, 1),
) -> DataFrame:
    """Close the books on the first of each month from `first_close` to `last_close` and return the payout journal.

    Each close reads only the data landed by its date. It pays each restaurant and courier their cumulative earnings
    minus previous payouts, so late corrections are settled with the next payout and nothing is paid twice.
    """
    days = (
        first_close + timedelta(offset)
        for offset in range((last_close - first_close).days + 1)
    )
    close_dates = [day for day in days if day.day == 1]

    def build_marts(day: date) -> list[DataFrame]:
        state = read_landed(spark, source_dir, day)
        orders_df = materialize(state.known_orders().drop("user_key", "cost")).rows
        mart_dfs = settlement.daily_settlement(state, orders_df), ledger.monthly_ledger(
            state.known_deliveries(orders_df)
        )
        return [materialize(mart_df).rows for mart_df in mart_dfs]

    warehouse = Warehouse.scratch(spark)
    for day, mart_dfs in zip(
        close_dates,
        run_concurrently(spark, *(partial(build_marts, day) for day in close_dates)),
    ):
        warehouse.transact(closing.close_books, *mart_dfs, day)
    return warehouse.read(PAYOUT_JOURNAL).select(*PAYOUT_JOURNAL.columns)


def _seed_settlement_mart(
    spark: SparkSession, source_dir: str, as_of: date
) -> Warehouse:
    """Write the settlement at the start of day `as_of` as run 1, and return the warehouse ready for run 2."""
    warehouse = Warehouse.scratch(spark)
    warehouse.for_run(1).transact(
        marts.upsert_settlement,
        settlement.daily_settlement(read_landed(spark, source_dir, as_of)),
    )
    return warehouse.for_run(2)
