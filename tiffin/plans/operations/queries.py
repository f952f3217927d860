"""Run, initialize, recover and validate the whole warehouse."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.entities.current import Landed, StagedState
from tiffin.entities.documents import COLLECTIONS
from tiffin.functions.payouts import MONEY
from tiffin.functions.times import timestamp_ntz_lit
from tiffin.jobs import courier_fact, sales
from tiffin.jobs.registry import JOB_GROUPS, JOBS, Run
from tiffin.jobs.runner import create_tables, rebuild, run_jobs
from tiffin.jobs.staging import DOCUMENT_BATCH_ROWS, document_cursor
from tiffin.operators.unions import labelled_union
from tiffin.plans.replay import CUTOFF, run_jobs_twice
from tiffin.quality.drift import diff_snapshots
from tiffin.session import run_concurrently, create_local_df
from tiffin.sources.landed import Sources
from tiffin.warehouse import catalog, constraints, views
from tiffin.warehouse.cursors import import_state, read_state_table
from tiffin.warehouse.store import Snapshot, Transaction, Warehouse
from tiffin.warehouse.table import Table

# Sales cursor used for reporting. Defaults to -1 before the first load.
_REPORTED_CURSOR = replace(sales.PAYMENT_CURSOR, start=-1)


def run_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all jobs from the raw sources to both marts, validate constraints, and return row counts per table.

    Mart rows also include the payout total. `python -m tiffin run` does the same on a persistent warehouse.
    """
    warehouse = Warehouse.scratch(spark)
    run_jobs(warehouse, Run(Sources(spark, source_dir)))
    constraints.validate(warehouse.snapshot(), catalog.LAYER_TABLES)
    return views.summarize_tables(warehouse.snapshot(), catalog.LAYER_TABLES)


def catch_up_warehouse(
    spark: SparkSession,
    source_dir: str,
    batch_rows: int = DOCUMENT_BATCH_ROWS,
    resumed_batch_rows: int = 500_000_000,
) -> DataFrame:
    """Backfill the warehouse in separately committed batches, resuming after a simulated crash.

    Each document ingest commits `batch_rows` rows and crashes in its second batch. A new run resumes in batches of
    `resumed_batch_rows`, followed by all other jobs. The final state matches that of a single unbounded run.

    Returns one row per table and stage: after the crash and after the backfill completes.
    """
    warehouse = Warehouse.scratch(spark)
    sources = Sources(spark, source_dir)
    ingest_jobs = [f"ingest_{collection.name}" for collection in COLLECTIONS]
    initial_context = Run(sources, source_cursors=True, batch_rows=batch_rows)

    def crash_in_second_batch(job_name: str) -> None:
        warehouse.transact(JOBS[job_name].load, initial_context)
        with suppress(InterruptedError):
            JOBS[job_name].load(
                _CrashBeforeCursorSave(warehouse.snapshot()), initial_context
            )

    run_concurrently(
        spark, *(partial(crash_in_second_batch, name) for name in ingest_jobs)
    )
    crash_snapshot = warehouse.snapshot()
    restarted = warehouse.reopened()
    run_jobs(
        restarted, replace(initial_context, batch_rows=resumed_batch_rows), ingest_jobs
    )
    remaining_jobs = {
        name for group in JOB_GROUPS.values() for name in group
    }.difference(ingest_jobs)
    run_jobs(restarted, Run(sources, batch_rows=resumed_batch_rows), remaining_jobs)
    stages = {
        "after_stop": _summarize_progress(
            crash_snapshot, [collection.staged for collection in COLLECTIONS]
        ),
        "caught_up": _summarize_progress(restarted.snapshot(), catalog.LAYER_TABLES),
    }
    return labelled_union("stage", stages)


def overlapping_job_runs(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Run concurrent loads with different inputs, refreshing the marts between commits, without lost updates.

    First, two staging runs execute concurrently, one as of `cutoff` and one on all data. A slow load then writes both
    fact tables from payments landed and deliveries ordered on or after `cutoff`. Before it commits, a fast load commits
    the earlier records and the marts are refreshed. The slow load detects the write conflict and retries.

    Returns one row per table and stage: `between` reflects only the fast load, and `after` reflects both commits.
    """
    warehouse = Warehouse.scratch(spark)
    sources = Sources(spark, source_dir)
    contexts = Run(sources.as_of(cutoff)), Run(sources)
    run_concurrently(
        spark,
        *(
            partial(run_jobs, warehouse.reopened(), context, ["staging"])
            for context in contexts
        ),
    )
    run_jobs(warehouse, Run(sources), ["dimensions", "couriers", "deliveries"])
    stages = {}

    def load_facts(tx: Transaction, early: bool) -> None:
        events = (
            StagedState(tx)
            .events()
            .where((F.col("landed_ts") < timestamp_ntz_lit(cutoff)) == early)
        )
        deliveries = views.read_payable_deliveries(tx).where(
            (F.col("order_day") < cutoff) == early
        )
        load_deliveries = partial(
            courier_fact.upsert_deliveries, tx, deliveries, from_dimension=True
        )
        run_concurrently(
            spark, partial(sales.apply_payments, tx, events), load_deliveries
        )

    def refresh_marts(stage: str) -> None:
        run_jobs(warehouse.reopened(), Run(sources), ["marts"])
        stages[stage] = views.summarize_tables(
            warehouse.snapshot(), catalog.LAYER_TABLES
        )

    def run_slow_load(tx: Transaction) -> None:
        load_facts(tx, early=False)
        if not stages:
            warehouse.reopened().transact(load_facts, early=True)
            refresh_marts("between")

    warehouse.transact(run_slow_load)
    refresh_marts("after")
    return labelled_union("stage", stages)


def warehouse_drift(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the dimension, fact and payout rows that differ between two incremental runs and a full rebuild.

    These rows depend on when the jobs ran. `python -m tiffin drift` lists them for a persistent warehouse.
    """
    sources = Sources(spark, source_dir)
    rebuilt = Warehouse.scratch(spark)
    incremental, _ = run_concurrently(
        spark,
        lambda: run_jobs_twice(sources, cutoff, JOB_GROUPS, staged=True),
        lambda: rebuild(rebuilt, sources),
    )
    return diff_snapshots(incremental.snapshot(), rebuilt.snapshot())


def init_warehouse_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the missing tables in a warehouse that contains only saved cursors.

    Returns one row per table with its definition, whether it was created, and its row count. Existing rows are
    left unchanged.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.transact(import_state, Sources(spark, source_dir).table("workflow_state"))
    created_tables = warehouse.transact(create_tables)
    snapshot = warehouse.snapshot()
    table_metadata = [
        {
            "table_name": name,
            "definition": state.definition,
            "created": name in created_tables,
        }
        for name, state in snapshot.tables.items()
    ]
    counts = views.summarize_tables(
        snapshot, [catalog.TABLES[name] for name in snapshot.tables]
    ).drop("payout_sum")
    state = read_state_table(snapshot).agg(
        F.lit(catalog.WORKFLOW_STATE.name),
        F.lit(catalog.WORKFLOW_STATE.definition),
        F.lit(False),
        F.count("*"),
    )
    tables = create_local_df(
        spark, table_metadata, "table_name string, definition string, created boolean"
    )
    return tables.join(counts, "table_name").union(state)


def check_warehouse_constraints(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Build the warehouse in two incremental runs, then count the stored rows that violate each declared constraint.

    Returns one row per table and constraint. Every count should be 0 regardless of source data quality.
    """
    warehouse = run_jobs_twice(
        Sources(spark, source_dir), cutoff, JOB_GROUPS, staged=True
    )
    return constraints.violations(warehouse.snapshot(), catalog.LAYER_TABLES)


def restart_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate a sales load crash between writing facts and saving the cursor, then restart and rerun the load.

    Returns one row per stage, summarizing the state visible to readers at that point.
    """
    sources = Sources(spark, source_dir)
    cursor_store = Warehouse.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    cursor_store.transact(import_state, sources.table("workflow_state"))
    first_batch_end_id = _REPORTED_CURSOR.read(cursor_store.snapshot())
    run_jobs(warehouse, Run(sources, staged=False), ["dimensions"])
    events = Landed(sources).events()

    stages = {}
    warehouse.transact(
        sales.load_sales, events.where(F.col("event_id") <= first_batch_end_id)
    )
    stages["first_batch"] = warehouse.snapshot()
    with suppress(InterruptedError):
        sales.load_sales(_CrashBeforeCursorSave(warehouse.snapshot()), events)
    stages["after_stop"] = warehouse.snapshot()
    for stage in ("after_restart", "after_rerun"):
        warehouse.reopened().transact(sales.load_sales, events)
        stages[stage] = warehouse.snapshot()
    return labelled_union(
        "stage",
        {stage: _summarize_sales(snapshot) for stage, snapshot in stages.items()},
    )


class _CrashBeforeCursorSave(Transaction):
    """Simulate a killed process: no commit or cleanup, leaving orphaned fact files in the table directory."""

    def save_settings(self, workflow: str, settings: str) -> None:
        raise InterruptedError(f"stopped before saving the cursor of {workflow}")


def _summarize_sales(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(catalog.FCT_PRODUCT_SALES).agg(
        F.count("*").alias("fact_rows"),
        F.zeroifnull(F.sum("total_sum")).cast(MONEY).alias("total_sum"),
        F.lit(_REPORTED_CURSOR.read(snapshot)).cast("bigint").alias("cursor_id"),
    )


def _summarize_progress(snapshot: Snapshot, tables: Sequence[Table]) -> DataFrame:
    """Summarize `tables`, adding the cursor and the sum of `seq` for document staging tables."""
    stats = {
        collection.staged.name: snapshot.read(collection.staged).agg(
            timestamp_ntz_lit(document_cursor(collection).read(snapshot)).alias(
                "cursor_ts"
            ),
            F.zeroifnull(F.sum(F.col("seq").cast("decimal(38,0)"))).alias("seq_sum"),
        )
        for collection in COLLECTIONS
    }
    return views.summarize_tables(snapshot, tables).join(
        labelled_union("table_name", stats), "table_name", "left"
    )
