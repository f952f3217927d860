"""Ingest the sources into the staging layer and report the results."""

from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiffin.entities.documents import (
    COLLECTIONS,
    ORDERS,
    VERSION_ORDER,
    filter_loadable_versions,
)
from tiffin.entities.feeds import FEEDS
from tiffin.functions.payouts import MONEY
from tiffin.jobs import staging
from tiffin.jobs.registry import Run
from tiffin.jobs.runner import run_jobs
from tiffin.operators.dedup import keep_last
from tiffin.operators.unions import labelled_union
from tiffin.plans.replay import CUTOFF, run_jobs_twice
from tiffin.session import run_concurrently, create_local_df
from tiffin.sources.files import LandingFolder
from tiffin.sources.landed import SCHEMAS, Sources
from tiffin.warehouse import catalog, policies
from tiffin.warehouse.cursors import Cursor, import_state
from tiffin.warehouse.store import Transaction, Warehouse
from tiffin.warehouse.table import Table

_ORDER_STATES = Table(
    "stg.order_states",
    dict(
        seq="bigint",
        object_id="string",
        update_ts="timestamp_ntz",
        final_status="string",
        cost=MONEY,
    ),
    key=("object_id",),
    optional=("final_status", "cost"),
)


def ingest_bonus_system(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the bonus ranks, upserting by id, and the bonus users, keeping each user's first account.

    Returns one row per staged rank or user. Ranks with negative terms and accounts without a user are quarantined.
    """
    warehouse = Warehouse.scratch(spark)
    run_jobs(
        warehouse,
        Run(Sources(spark, source_dir)),
        ["ingest_ranks", "ingest_bonus_users"],
    )
    ranks_df = warehouse.read(catalog.STG_RANKS).selectExpr(
        "'rank' AS entity",
        "rank_id AS id",
        "name AS label",
        "bonus_percent",
        "min_payment_threshold",
    )
    users_df = warehouse.read(catalog.STG_BONUS_USERS).selectExpr(
        "'user' AS entity", "account_id AS id", "order_user_id AS label"
    )
    return ranks_df.unionByName(users_df, allowMissingColumns=True)


def ingest_outbox(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Stage outbox events in two runs using an id cursor.

    Returns one unparsed row per staged event, with the run that staged it. Only ids above the cursor are read from
    the source, so an event that arrives after the cursor has passed its id is skipped.
    """
    warehouse = run_jobs_twice(
        Sources(spark, source_dir), cutoff, ["ingest_outbox"], source_cursors=True
    )
    staged_df = warehouse.read(catalog.STG_EVENTS)
    return staged_df.selectExpr(
        "event_id AS id",
        "event_ts",
        "event_type",
        "event_value",
        "first_run AS load_run",
    )


def ingest_order_system(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Stage the latest version of each document as JSON, in two runs using cursors on the update timestamp.

    Returns one row per collection and document, including invalid ones. A document's id is stable across versions.
    """
    jobs = (f"ingest_{collection.name}" for collection in COLLECTIONS)
    snapshot = run_jobs_twice(
        Sources(spark, source_dir), cutoff, jobs, source_cursors=True
    ).snapshot()
    staged_df = labelled_union(
        "collection", {coll.name: snapshot.read(coll.staged) for coll in COLLECTIONS}
    )
    return staged_df.selectExpr(
        "collection",
        "object_id",
        "id",
        "seq AS source_seq",
        "update_ts",
        "object_value",
    )


def ingest_courier_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land both courier feeds as JSON files and stage the latest response per key, couriers first.

    Returns one row per feed and key, with the raw response. Responses without a key are quarantined.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    folders = {
        feed: LandingFolder(
            spark, f"{warehouse.root}/landing/{feed.source}", SCHEMAS[feed.source]
        )
        for feed in FEEDS
    }
    run_concurrently(
        spark,
        *(
            partial(folder.land, sources.spread(feed.source))
            for feed, folder in folders.items()
        ),
    )
    for feed, folder in folders.items():
        warehouse.transact(staging.ingest_feed, feed, folder.read())
    staged_df = labelled_union(
        "feed", {feed.name: warehouse.read(feed.staged) for feed in FEEDS}
    )
    return staged_df.selectExpr(
        "feed", "object_id", "id", "seq AS source_seq", "object_value"
    )


def drain_document_backlog(
    spark: SparkSession, source_dir: str, batch_rows: int = staging.DOCUMENT_BATCH_ROWS
) -> DataFrame:
    """Stage the entire document backlog and return a log of its bounded batches.

    Returns one row per collection and batch: start and end cursor, row count, and total and new document counts. A
    batch is extended to include all rows tied on its last timestamp, because the cursor would otherwise skip them.
    """
    return Warehouse.scratch(spark).transact(
        staging.drain_documents, Sources(spark, source_dir), batch_rows
    )


def advance_cursors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Advance each ingest workflow's cursor and report its old position, pending row count and new position.

    A workflow with a missing or unreadable cursor starts from the beginning. Cursors never move backwards.
    """
    sources = Sources(spark, source_dir)
    workflows = [
        (staging.OUTBOX_CURSOR, "bonus_outbox", "id"),
        (staging.RANKS_CURSOR, "bonus_ranks", "id"),
    ]
    workflows += [
        (staging.document_cursor(collection), collection.source, "update_ts")
        for collection in COLLECTIONS
    ]

    def advance(tx: Transaction, cursor: Cursor, source: str, column: str) -> dict:
        old_position = cursor.read(tx)
        backlog = cursor.backlog(tx, sources.table(source), column)
        cursor.save(tx, backlog.position)
        cursor_type = "ts" if isinstance(old_position, datetime) else "id"
        positions = {
            f"old_{cursor_type}": old_position,
            f"new_{cursor_type}": cursor.read(tx),
        }
        return {"workflow_key": cursor.workflow, "new_rows": backlog.count, **positions}

    warehouse = Warehouse.scratch(spark)
    warehouse.transact(import_state, sources.table("workflow_state"))
    report = run_concurrently(
        spark,
        *(partial(warehouse.transact, advance, *workflow) for workflow in workflows),
    )
    schema = "workflow_key string, new_rows long, old_id long, new_id long, old_ts timestamp_ntz, new_ts timestamp_ntz"
    return create_local_df(spark, report, schema)


def apply_write_policies(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Merge one batch of order versions into three copies of a table, one per conflict policy.

    The table contains the orders as of `cutoff`, and the batch contains all later versions. For each key, `replace`
    keeps the last row of the batch, `keep_first` keeps the first row seen, and `append` keeps every row.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    initial_df = _ORDER_STATES.conform(
        filter_loadable_versions(sources.as_of(cutoff).table(ORDERS.source))
    )
    batch_df = _ORDER_STATES.conform(
        filter_loadable_versions(sources.since(cutoff).table(ORDERS.source))
    )
    writers = {
        "replace": partial(policies.upsert, last_by=["seq"]),
        "keep_first": partial(policies.insert_new, first_by=["seq"]),
        "append": policies.append,
    }
    tables = {
        name: replace(_ORDER_STATES, name=f"{_ORDER_STATES.name}_{name}")
        for name in writers
    }

    def seed_targets(tx: Transaction) -> None:
        target_df = tx.materialize(
            keep_last(initial_df, _ORDER_STATES.key, VERSION_ORDER)
        ).rows
        run_concurrently(
            spark,
            *(
                partial(policies.append, tx, table, target_df)
                for table in tables.values()
            ),
        )

    warehouse.transact(seed_targets)
    run_concurrently(
        spark,
        *(
            partial(warehouse.transact, writers[name], table, batch_df)
            for name, table in tables.items()
        ),
    )
    return labelled_union(
        "policy",
        {name: table.conform(warehouse.read(table)) for name, table in tables.items()},
    )
