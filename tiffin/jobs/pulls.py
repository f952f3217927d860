"""Ingest directly from live source systems. Each pull is read once and staged by the same job as landed data."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.entities.documents import COLLECTIONS, SOURCE_KEYS, Collection
from tiffin.entities.feeds import COURIERS, DELIVERIES, Feed
from tiffin.functions.times import timestamp_ntz_lit
from tiffin.jobs import staging
from tiffin.operators.numbering import number_rows
from tiffin.session import run_concurrently
from tiffin.sources.live import Connector, PagedService
from tiffin.warehouse.cursors import Cursor
from tiffin.warehouse.store import Transaction, Warehouse

_MIN_ID = -(2**63)


def pull_all(
    warehouse: Warehouse,
    pulled_at: datetime,
    database: Connector | None = None,
    store: Connector | None = None,
    service: PagedService | None = None,
    **delivery_filters: object,
) -> dict[str, int]:
    """Pull all datasets from the given source systems concurrently and return the number of rows read from each."""
    jobs = {}
    if database:
        jobs["ranks"] = partial(warehouse.transact, pull_ranks, database)
        jobs["bonus_users"] = partial(warehouse.transact, pull_bonus_users, database)
        jobs["outbox"] = partial(warehouse.transact, pull_outbox, database, pulled_at)
    if store:
        jobs |= {
            collection.name: partial(
                warehouse.transact, pull_documents, store, collection, pulled_at
            )
            for collection in COLLECTIONS
        }
    if service:
        jobs["couriers"] = partial(
            warehouse.transact, pull_feed, service, COURIERS, pulled_at
        )
        jobs["deliveries"] = partial(
            warehouse.transact,
            pull_feed,
            service,
            DELIVERIES,
            pulled_at,
            **delivery_filters,
        )
    return dict(zip(jobs, run_concurrently(warehouse.spark, *jobs.values())))


def pull_ranks(tx: Transaction, database: Connector) -> int:
    return staging.ingest_ranks(
        tx, database.read_after(tx.spark, "ranks", staging.RANKS_CURSOR.read(tx))
    )


def pull_bonus_users(tx: Transaction, database: Connector) -> int:
    return staging.ingest_bonus_users(
        tx, database.read_after(tx.spark, "users", _MIN_ID)
    )


def pull_outbox(tx: Transaction, database: Connector, pulled_at: datetime) -> int:
    events = tx.materialize(
        database.read_after(tx.spark, "outbox", staging.OUTBOX_CURSOR.read(tx))
    ).rows
    return staging.ingest_outbox(
        tx, events.withColumn("landed_ts", timestamp_ntz_lit(pulled_at))
    )


def pull_documents(
    tx: Transaction, store: Connector, collection: Collection, pulled_at: datetime
) -> int:
    """Pull documents updated after the cursor. Timezone-aware timestamps are read in the session time zone."""
    documents = store.read(tx.spark, collection.name)
    # Cast the bound to the column's type, because casting the column would prevent predicate pushdown.
    lower_bound = timestamp_ntz_lit(staging.document_cursor(collection).read(tx)).cast(
        documents.schema["update_ts"].dataType
    )
    changed_documents = documents.where(
        F.col("update_ts") > lower_bound
    ).withColumnsRenamed({v: k for k, v in SOURCE_KEYS.items()})
    batch = tx.materialize(changed_documents.to(collection.schema))
    if not batch.count:
        return 0
    numbered_rows = number_rows(
        batch.rows, ["update_ts", "object_id"], "position", start=0
    )
    landed_rows = numbered_rows.withColumns(
        _build_landing_metadata(tx, collection, batch.count, pulled_at)
    )
    return staging.ingest_documents(tx, collection, landed_rows)


def pull_feed(
    tx: Transaction,
    service: PagedService,
    feed: Feed,
    pulled_at: datetime,
    **filters: object,
) -> int:
    """Pull all pages of a feed in ID order. Deliveries accept `restaurant_id`, `from_date` and `to_date` filters."""
    entries = service.read(
        tx.spark, feed.name, sort_field="_id", sort_direction="asc", **filters
    )
    return staging.ingest_feed(
        tx,
        feed,
        entries.withColumns(
            _build_landing_metadata(tx, feed, entries.count(), pulled_at)
        ),
    )


def _build_landing_metadata(
    tx: Transaction, source: Collection | Feed, row_count: int, pulled_at: datetime
) -> dict[str, Column]:
    """Build the `seq` and `landed_ts` columns for pulled rows that have a `position` column.

    Reserves `row_count` sequence numbers, so `seq` keeps increasing across pulls.
    """
    seq_cursor = Cursor(f"{source.name}_to_stg", "next_seq", 0)
    start_seq = seq_cursor.read(tx)
    if not start_seq and tx.state(source.staged).parts:
        # Staging was loaded from landed tables, so the first pull must start above their `seq` to take precedence.
        start_seq = tx.read(source.staged).agg(F.max("seq")).first()[0] + 1
    seq_cursor.save(tx, start_seq + row_count)
    return {
        "seq": F.col("position") + start_seq,
        "landed_ts": timestamp_ntz_lit(pulled_at),
    }
