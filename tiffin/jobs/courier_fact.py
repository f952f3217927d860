"""Load the courier fact table, the source of the courier ledger.

A regular run applies changes from the delivery dimension incrementally. Alternative load strategies are a daily window
overwrite, a backfill of those windows, a high-water mark load and a full upsert.

The `deliveries` input must include `courier_name` and comes from the delivery dimension or from
`CurrentState.known_deliveries`.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.entities.current import CurrentState
from tiffin.entities.faults import filter_valid
from tiffin.entities.feeds import DELIVERIES
from tiffin.functions.times import timestamp_ntz_lit
from tiffin.operators.dedup import keep_last, find_duplicate_keys
from tiffin.operators.lookup import lookup
from tiffin.operators.scratch import materialize
from tiffin.warehouse import views
from tiffin.warehouse.catalog import (
    DUPLICATE_DELIVERIES,
    DM_COURIERS,
    DM_DELIVERIES,
    DM_ORDERS,
    FCT_COURIER_DELIVERIES,
)
from tiffin.warehouse.cursors import Cursor
from tiffin.warehouse.policies import replace_where, synchronize, upsert
from tiffin.warehouse.probes import should_broadcast, build_key_filter
from tiffin.warehouse.store import INSERT, Snapshot, Transaction, Warehouse

DIMENSION_CURSOR = Cursor("courier_fact", "last_revision", 0)
_SELF_WRITE_CURSOR = Cursor("courier_fact", "own_revision", 0)
_REPORT_CURSOR = Cursor("deliveries_held_twice", "last_revision", 0)
_DAY = timedelta(days=1)


def upsert_deliveries(
    tx: Transaction,
    deliveries: DataFrame,
    touch: bool = False,
    from_dimension: bool = False,
) -> int:
    """Upsert fact rows keyed by delivery, courier and order, so a reassigned delivery gets a second row.

    With `from_dimension`, the input is already partitioned by day, so new rows can be written without a shuffle.
    """
    by_day = from_dimension and should_broadcast(tx, DM_COURIERS)
    return upsert(
        tx,
        FCT_COURIER_DELIVERIES,
        _build_fact_rows(deliveries),
        touch=touch,
        by_day=by_day,
    )


def sync_from_dimension(tx: Transaction) -> int:
    """Rewrite the fact rows of deliveries that changed in the dimension, regardless of order date.

    A reassigned or withdrawn delivery loses its previous courier's row, which prevents duplicate or invalid payouts.
    As long as this job is the only writer, the fact's day partitions match the dimension's, so only the affected
    partitions are read. In that case newly inserted deliveries have no fact row yet, and their lookup is skipped.
    """
    last_revision = DIMENSION_CURSOR.read(tx)
    dimension_state = tx.state(DM_DELIVERIES)
    if last_revision == dimension_state.revision:
        return 0
    is_sole_writer = (
        _SELF_WRITE_CURSOR.read(tx) == tx.state(FCT_COURIER_DELIVERIES).revision
    )
    changes = tx.changes(DM_DELIVERIES, last_revision)
    if is_sole_writer and dimension_state.rewritten_at <= last_revision:
        changed_keys = (
            changes.where(F.col("change") != INSERT)
            .select("delivery_key", "order_day")
            .distinct()
        )
    else:
        changed_keys = changes.select("delivery_key").distinct()
    scope = None
    if tx.state(FCT_COURIER_DELIVERIES).parts:
        key_filter = build_key_filter(
            tx, FCT_COURIER_DELIVERIES, changed_keys, few=True
        )
        scope = tx.materialize(tx.read(FCT_COURIER_DELIVERIES, key_filter)).rows
    fact_rows = _build_fact_rows(views.read_payable_deliveries(tx, last_revision))
    rows_written = synchronize(
        tx,
        FCT_COURIER_DELIVERIES,
        fact_rows,
        scope,
        by_day=should_broadcast(tx, DM_COURIERS),
    )
    DIMENSION_CURSOR.save(tx, dimension_state.revision)
    if is_sole_writer:
        _SELF_WRITE_CURSOR.save(tx, tx.state(FCT_COURIER_DELIVERIES).revision)
    return rows_written


def replace_window(tx: Transaction, deliveries: DataFrame, job_date: date) -> int:
    """Overwrite rows with `order_ts` between the start of the previous day and the start of `job_date`, inclusive."""
    return replace_where(
        tx,
        FCT_COURIER_DELIVERIES,
        _in_job_windows(job_date, job_date),
        _build_fact_rows(deliveries),
    )


def high_water(snapshot: Snapshot) -> datetime | None:
    """Return the fact table's high-water mark: the maximum `order_ts` in its latest non-empty day partition."""
    fact_rows = snapshot.read(FCT_COURIER_DELIVERIES)
    days = reversed(snapshot.days(FCT_COURIER_DELIVERIES))
    max_timestamps = (
        fact_rows.where(F.col("order_day") == day).agg(F.max("order_ts")).first()[0]
        for day in days
    )
    return next(filter(None, max_timestamps), None)


def extend_after(
    tx: Transaction, deliveries: DataFrame, mark: datetime | None, run_time: datetime
) -> int:
    """Upsert deliveries with `order_ts` after `mark` (see `high_water`), up to and including `run_time`."""
    order_day = F.col("order_day")
    order_ts = F.col("order_ts")
    new_rows = _build_fact_rows(deliveries).where(
        (order_day <= run_time.date()) & (order_ts <= timestamp_ntz_lit(run_time))
    )
    if mark is not None:
        new_rows = new_rows.where(
            (order_day >= mark.date()) & (order_ts > timestamp_ntz_lit(mark))
        )
    return upsert(tx, FCT_COURIER_DELIVERIES, new_rows)


def report_held_twice(tx: Transaction) -> int:
    """Report deliveries with duplicate fact rows, which can result from a date change or a courier reassignment.

    Only deliveries whose rows changed since the last report are recounted.
    """
    last_revision = _REPORT_CURSOR.read(tx)
    fact_state = tx.state(FCT_COURIER_DELIVERIES)
    if last_revision == fact_state.revision:
        return 0
    tables = FCT_COURIER_DELIVERIES, DUPLICATE_DELIVERIES
    if last_revision and fact_state.rewritten_at <= last_revision:
        changed_keys = (
            tx.changes(FCT_COURIER_DELIVERIES, last_revision)
            .select("delivery_key")
            .distinct()
        )
        fact_rows, report_rows = (
            tx.read(table, build_key_filter(tx, table, changed_keys))
            for table in tables
        )
    else:
        fact_rows, report_rows = map(tx.read, tables)
    _REPORT_CURSOR.save(tx, fact_state.revision)
    return synchronize(
        tx,
        DUPLICATE_DELIVERIES,
        find_duplicate_keys(fact_rows, ["delivery_key"]),
        report_rows,
    )


def backfill(
    warehouse: Warehouse,
    responses: DataFrame,
    current: CurrentState,
    first: date,
    last: date,
    days_per_commit: int = 62,
) -> int:
    """Backfill the fact table as if the daily window job had run on each date from `first` to `last`.

    Each date uses the feed as of the end of that day, while orders and couriers come from `current`. The feed is
    parsed once for all dates. Progress is committed every `days_per_commit` dates, and rerunning the same range
    resumes after its last commit.
    """
    cursor = Cursor(
        "courier_fact_backfill", f"{first}..{last}", _start_of_day(first - _DAY)
    )
    if cursor.read(warehouse.snapshot()).date() >= last:
        return 0
    records = lookup(
        filter_valid(_get_latest_daily_records(responses)),
        current.known_couriers(),
        "courier_key",
    )
    records = lookup(records, current.known_orders(), "order_key", "left_semi")
    for id_column, dimension in {
        "delivery_id": DM_DELIVERIES,
        "order_id": DM_ORDERS,
        "courier_id": DM_COURIERS,
    }.items():
        dimension_ids = warehouse.read(dimension).selectExpr(
            *dimension.key, f"id AS {id_column}"
        )
        records = lookup(records, dimension_ids, dimension.key, "left")
    candidates = materialize(
        FCT_COURIER_DELIVERIES.conform(
            _build_fact_rows(records), "landed_on", "replaced_on"
        )
    ).rows

    def backfill_next_batch(tx: Transaction) -> int:
        start = cursor.read(tx).date() + _DAY
        end = min(start + (days_per_commit - 1) * _DAY, last)
        if start > end:
            return 0
        job_date = last_covering_job_date(end)
        is_superseded = F.coalesce(F.col("replaced_on") <= job_date, F.lit(False))
        as_of_rows = candidates.where((F.col("landed_on") <= job_date) & ~is_superseded)
        rows_written = replace_where(
            tx, FCT_COURIER_DELIVERIES, _in_job_windows(start, end), as_of_rows
        )
        cursor.save(tx, _start_of_day(end))
        return rows_written

    total_written = 0
    while cursor.read(warehouse.snapshot()).date() < last:
        total_written += warehouse.transact(backfill_next_batch)
    return total_written


def last_covering_job_date(last: date) -> Column:
    """Return the latest job date whose window contains the fact row, capped at `last`."""
    return F.least(F.date_add("order_day", 1), F.lit(last))


def _get_latest_daily_records(responses: DataFrame) -> DataFrame:
    """Return the latest record per delivery and landing date, with the date it was first superseded (`replaced_on`).

    Deduplicating first limits the window to one row per delivery and day, however often a delivery was resent.
    """
    records = DELIVERIES.records(
        responses.withColumn("landed_on", F.col("landed_ts").cast("date")), "landed_on"
    )
    daily_records = keep_last(
        records.drop("address"), ["delivery_key", "landed_on"], ["seq"]
    )
    newer_records_window = (
        Window.partitionBy("delivery_key")
        .orderBy(F.desc("seq"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_records.withColumn(
        "replaced_on", F.min("landed_on").over(newer_records_window)
    )


def _build_fact_rows(deliveries: DataFrame) -> DataFrame:
    """Add the fact columns, reusing any existing `order_day` so filters on it prune the dimension's partitions."""
    day_exprs = (
        [] if "order_day" in deliveries.columns else ["date(order_ts) AS order_day"]
    )
    return deliveries.selectExpr("*", "delivery_sum AS delivery_price", *day_exprs)


def _in_job_windows(first: date, last: date) -> Column:
    """Return a predicate matching rows in the window of any job date from `first` to `last`."""
    start = first - _DAY
    return F.col("order_day").between(start, last) & F.col("order_ts").between(
        timestamp_ntz_lit(start), timestamp_ntz_lit(last)
    )


def _start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min)
