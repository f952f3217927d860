"""Ingest the three source systems into the staging layer. The `ingest_` jobs return the number of rows they read."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.entities.documents import (
    COLLECTIONS,
    LOAD_START_TS,
    VERSION_ORDER,
    Collection,
    filter_loadable_versions,
)
from tiffin.entities.faults import any_null, first_fault, filter_valid
from tiffin.entities.feeds import Feed
from tiffin.entities.payments import outbox_events
from tiffin.functions.times import timestamp_ntz_lit
from tiffin.jobs.common import materialize_batch, write_batch
from tiffin.operators.batches import assign_batches
from tiffin.operators.dedup import deduplicate_locally
from tiffin.operators.lookup import lookup
from tiffin.operators.scratch import materialize
from tiffin.operators.unions import labelled_union
from tiffin.session import run_concurrently
from tiffin.sources.landed import Sources
from tiffin.warehouse.catalog import STG_BONUS_USERS, STG_EVENTS, STG_RANKS
from tiffin.warehouse.cursors import Cursor, create_landing_cursor
from tiffin.warehouse.policies import insert_new, upsert
from tiffin.warehouse.store import Transaction

DOCUMENT_BATCH_ROWS = 10_000

OUTBOX_CURSOR = Cursor("outbox_to_stg", "last_loaded_id")
RANKS_CURSOR = Cursor("ranks_to_stg", "last_loaded_id")
BONUS_USERS_CURSOR = Cursor("bonus_users_to_stg", "last_loaded_id")


def document_cursor(collection: Collection) -> Cursor:
    return Cursor(f"{collection.name}_to_stg", "last_loaded_ts", LOAD_START_TS)


def ingest_ranks(tx: Transaction, ranks: DataFrame, limit: int | None = None) -> int:
    """Upsert at most `limit` ranks after the id cursor. Ranks with negative values are rejected."""
    new_ranks = RANKS_CURSOR.next_rows(
        tx, ranks.withColumnRenamed("id", "rank_id"), "rank_id", limit
    )
    fault = first_fault(
        missing_field=any_null(*STG_RANKS.values),
        out_of_range=~F.expr(" AND ".join(STG_RANKS.checks)),
    )
    batch = materialize_batch(tx, new_ranks.withColumn("fault", fault), "rank_id")
    write_batch(
        tx,
        "ranks",
        batch,
        lambda: upsert(tx, STG_RANKS, filter_valid(batch.rows)),
        row_id="rank_id",
    )
    RANKS_CURSOR.save(tx, batch.metrics["position"])
    return batch.count


def ingest_bonus_users(tx: Transaction, users: DataFrame) -> int:
    """Read all accounts and insert the users not yet staged, each with their lowest account id.

    An account may be linked to a user long after creation, so the cursor only records progress and never filters.
    """
    accounts = users.withColumnRenamed("id", "account_id")
    batch = materialize_batch(
        tx,
        accounts.withColumn(
            "fault", first_fault(missing_field=any_null("order_user_id"))
        ),
        "account_id",
    )
    insert_users = partial(
        insert_new,
        tx,
        STG_BONUS_USERS,
        filter_valid(batch.rows),
        first_by=["account_id"],
    )
    write_batch(tx, "bonus_users", batch, insert_users, row_id="account_id")
    BONUS_USERS_CURSOR.save(tx, batch.metrics["position"])
    return batch.count


def stage_events(tx: Transaction, outbox: DataFrame) -> None:
    """Deduplicate the outbox events and insert those not yet staged."""
    insert_new(
        tx, STG_EVENTS, outbox_events(outbox), first_by=["landed_ts"], mostly_new=True
    )


def ingest_outbox(tx: Transaction, outbox: DataFrame, limit: int | None = None) -> int:
    """Stage the events after the id cursor. Late-arriving events whose id the cursor has passed are not read."""
    return OUTBOX_CURSOR.consume(
        tx, OUTBOX_CURSOR.backlog(tx, outbox, "id", limit), partial(stage_events, tx)
    )


def stage_documents(
    tx: Transaction, collection: Collection, documents: DataFrame
) -> None:
    """Upsert the latest version of each document, valid or not, as canonical JSON text.

    Each task first deduplicates nearby versions locally. A document is then shuffled only if it has another version
    elsewhere in the input or already exists in the table.
    """
    versions = filter_loadable_versions(documents).withColumn("arrival", F.col("seq"))
    candidates = tx.materialize(
        deduplicate_locally(versions, ["object_id"], VERSION_ORDER, least="arrival")
    ).rows
    staged = collection.staged.conform(
        candidates.withColumn("object_value", collection.to_json())
    )
    upsert_options = {
        "last_by": VERSION_ORDER,
        "newer_by": VERSION_ORDER,
        "least": ["arrival"],
    }
    upsert(tx, collection.staged, staged, **upsert_options, mostly_new=True)


def ingest_documents(
    tx: Transaction,
    collection: Collection,
    documents: DataFrame,
    limit: int | None = None,
) -> int:
    """Stage the documents updated after the timestamp cursor, optionally capped at `limit` rows plus ties.

    Late-arriving rows whose update timestamp the cursor has passed are not read.
    """
    cursor = document_cursor(collection)
    backlog = cursor.backlog(tx, documents, "update_ts", limit, row_id="seq")
    return cursor.consume(tx, backlog, partial(stage_documents, tx, collection))


def ingest_feed(tx: Transaction, feed: Feed, responses: DataFrame) -> int:
    """Stage the latest response per key verbatim. Responses without a parseable key are quarantined."""
    keyed = feed.key_only.typed(responses, "landed_ts", "payload", "content")
    batch = materialize_batch(
        tx, keyed.withColumnRenamed("payload", "object_value"), "seq"
    )
    records = (
        filter_valid(batch.rows)
        .drop("fault", "content")
        .withColumn("arrival", F.col("seq"))
    )
    upsert_options = {
        "last_by": ["seq"],
        "newer_by": ["seq"],
        "keep": ["arrival"],
        "least": ["arrival"],
    }
    write_batch(
        tx,
        feed.source,
        batch,
        lambda: upsert(tx, feed.staged, records, **upsert_options, mostly_new=True),
    )
    return batch.count


def ingest_incremental(
    tx: Transaction,
    name: str,
    sources: Sources,
    table: str,
    stage: Callable[[DataFrame], object],
    limit: int | None,
) -> int:
    """Call `stage` on the rows landed since the last run: all of them, or `limit` rows plus the rest of their last pull.

    Unlike a cursor on ids or update timestamps, the landing cursor does not miss late-arriving rows.
    """
    cursor = create_landing_cursor(f"{name}_to_stg")
    new_rows = sources.since(cursor.read(tx)).table(table)
    return cursor.consume(
        tx,
        cursor.backlog(tx, new_rows, "landed_ts", limit, row_id=new_rows.columns[0]),
        stage,
    )


def drain_documents(
    tx: Transaction, sources: Sources, limit: int = DOCUMENT_BATCH_ROWS
) -> DataFrame:
    """Ingest the full backlog of every collection, and return a log of the bounded batches it divides into.

    The batches are computed together and staged in one pass, because a Spark job per batch would take hours for a
    backlog that a single job clears in minutes. The staged tables and cursors are the same either way.
    """
    documents = {
        collection: sources.table(collection.source) for collection in COLLECTIONS
    }
    backlogs = {}
    for collection, df in documents.items():
        cursor = document_cursor(collection)
        start_ts = timestamp_ntz_lit(cursor.read(tx)).alias("start")
        backlogs[collection.name] = cursor.next_rows(tx, df, "update_ts").select(
            "object_id", "update_ts", start_ts
        )
    ingest_tasks = (
        partial(ingest_documents, tx, collection, df)
        for collection, df in documents.items()
    )
    return run_concurrently(
        tx.spark,
        lambda: _build_batch_log(labelled_union("collection", backlogs), limit),
        *ingest_tasks,
    )[0]


def _build_batch_log(backlog: DataFrame, limit: int) -> DataFrame:
    batch_keys = ["collection", "batch_no"]
    assignments = materialize(
        assign_batches(backlog, ["collection"], "update_ts", limit)
    ).rows
    batched_rows = lookup(backlog, assignments, ["update_ts", "collection"])
    batch_stats = assignments.groupBy(*batch_keys).agg(
        F.max("update_ts").alias("cursor_after"), F.sum("rows").alias("rows_read")
    )
    previous_cursors = batch_stats.selectExpr(
        "collection", "batch_no + 1 AS batch_no", "cursor_after AS cursor_before"
    )
    object_counts = batched_rows.groupBy(*batch_keys, "start").agg(
        F.count_distinct("object_id").alias("objects")
    )
    first_seen = batched_rows.groupBy("collection", "object_id").agg(
        F.min("batch_no").alias("batch_no")
    )
    new_object_counts = first_seen.groupBy(*batch_keys).agg(
        F.count("*").alias("new_objects")
    )
    return (
        batch_stats.join(object_counts, batch_keys)
        .join(previous_cursors, batch_keys, "left")
        .join(new_object_counts, batch_keys, "left")
        .selectExpr(
            *batch_keys,
            "coalesce(cursor_before, start) AS cursor_before",
            "cursor_after",
            "rows_read",
            "objects",
            "zeroifnull(new_objects) AS new_objects",
        )
    )
