"""Load the product sales fact and its dead-letter table. A payment's lines are loaded all or nothing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.entities.current import CurrentState
from tiffin.entities.faults import filter_valid
from tiffin.entities.payments import (
    LINE_ORDER,
    count_unknown_lines,
    is_payment,
    match_products,
    deduplicate_events,
    explode_payment_lines,
    payments,
    parse_payments,
)
from tiffin.jobs.common import get_changes_since_cursor, write_batch
from tiffin.jobs.waiting import get_retryable_rows
from tiffin.operators.lookup import flag_found
from tiffin.operators.prefilter import prefilter
from tiffin.operators.scratch import Materialized
from tiffin.sources.landed import spread
from tiffin.warehouse.catalog import (
    DEAD_LETTERS,
    DM_ORDERS,
    DM_PRODUCTS,
    FCT_PRODUCT_SALES,
    STG_EVENTS,
)
from tiffin.warehouse.cursors import Cursor
from tiffin.warehouse.policies import synchronize, upsert
from tiffin.warehouse.probes import (
    build_key_filter,
    read_matching,
    materialize_if_large,
    build_duplicate_key_filters,
)
from tiffin.warehouse.store import Transaction

PAYMENT_CURSOR = Cursor("payments_to_dds", "last_loaded_event_id", start=None)

_ONE_ROW_PER_PAYMENT_FILTER = "line_position IS NULL OR line_position = 1"


def load_sales(tx: Transaction, events: DataFrame) -> int:
    """Load the payments after the id cursor and advance it to the last loaded payment.

    Skipped payments behind the cursor are never read again; `replay_dead_letters` recovers them.
    """
    rows_written, last_loaded_id = apply_payments(
        tx, spread(PAYMENT_CURSOR.next_rows(tx, events, "event_id"))
    )
    PAYMENT_CURSOR.save(tx, last_loaded_id)
    return rows_written


def load_payments_incrementally(tx: Transaction, current: CurrentState) -> int:
    """Load all payments that arrived since the last run, regardless of id, plus any dead letters that now resolve."""
    cursor, changes = get_changes_since_cursor(tx, current, PAYMENT_CURSOR.workflow)
    backlog = cursor.backlog(tx, changes.events(), "changed")
    if not backlog.count and not tx.state(DEAD_LETTERS).parts:
        return 0
    cursor.save(tx, backlog.position)
    return apply_with_retries(tx, backlog.rows)


def apply_with_retries(tx: Transaction, events: DataFrame) -> int:
    """Run `apply_payments` on `events` and on the dead letters whose missing order or product has arrived."""
    retries = get_retryable_rows(tx, DEAD_LETTERS, DM_ORDERS, DM_PRODUCTS)
    if tx.state(DEAD_LETTERS).parts:
        retries = tx.materialize(STG_EVENTS.conform(retries)).rows
    return apply_payments(
        tx, spread(STG_EVENTS.conform(events)).unionByName(STG_EVENTS.conform(retries))
    )[0]


def replay_dead_letters(tx: Transaction, known: CurrentState | None = None) -> int:
    """Retry all dead-lettered payments. If `known` is given, orders and products must also still exist in it."""
    if not tx.state(DEAD_LETTERS).parts:
        return 0
    return apply_payments(tx, STG_EVENTS.conform(tx.read(DEAD_LETTERS)), known)[0]


def apply_payments(
    tx: Transaction, events: DataFrame, known: CurrentState | None = None
) -> tuple[int, int | None]:
    """Upsert the payments whose order and products exist in the dimensions, and dead-letter the other valid ones.

    A stored line is overwritten only by a later event, so the load is idempotent and independent of batch order.
    Returns the number of fact rows written and the maximum id of the loaded payments, including those without lines.
    """
    parsed = materialize_if_large(
        tx, _read_payments(tx, events), DM_ORDERS, DM_PRODUCTS
    )
    orders = read_matching(tx, DM_ORDERS, parsed).selectExpr(
        "order_key", "id AS order_id", "first_day"
    )
    products = read_matching(tx, DM_PRODUCTS, explode_payment_lines(parsed))
    products = products.groupBy("product_key").agg(F.max("id").alias("product_id"))
    if known:
        orders = orders.join(known.known_orders(), "order_key", "left_semi")
        products = products.join(known.known_products(), "product_key", "left_semi")

    batch = _resolve_payments(tx, parsed, orders, products)
    lines = FCT_PRODUCT_SALES.conform(
        batch.rows.where("resolved AND line_position IS NOT NULL")
    )
    writes = [
        lambda: upsert(
            tx,
            FCT_PRODUCT_SALES,
            lines,
            last_by=LINE_ORDER,
            newer_by=LINE_ORDER,
            mostly_new=True,
        )
    ]
    if batch.metrics["skipped"] or tx.state(DEAD_LETTERS).parts:
        writes.append(lambda: _update_dead_letters(tx, batch.rows, events))
    return (
        write_batch(tx, "payments", batch, *writes, row_id="event_id"),
        batch.metrics["last_loaded"],
    )


def record_dead_letters(tx: Transaction, current: CurrentState) -> int | None:
    """Write only the dead letters a full payment load would produce, and return the cursor position it would reach."""
    events = current.events()
    batch = _resolve_payments(
        tx,
        filter_valid(payments(events)),
        current.known_orders().select("order_key"),
        current.known_products(),
    )
    _update_dead_letters(tx, batch.rows, events)
    return batch.metrics["last_loaded"]


def _read_payments(tx: Transaction, events: DataFrame) -> DataFrame:
    """Deduplicate and parse payments, pruning fields that are not stored. Only duplicates are shuffled as raw JSON."""
    payment_events = events.where(is_payment())
    filter_unique, filter_duplicates = build_duplicate_key_filters(
        tx, payment_events.select("event_id")
    )
    parsed = parse_payments(
        filter_unique(payment_events).unionByName(
            deduplicate_events(filter_duplicates(payment_events))
        ),
        "content",
    )
    lines_without_names = F.transform(
        "lines", lambda line: line.withField("product_name", F.lit(""))
    )
    return parsed.withColumn("lines", lines_without_names).drop(
        "bonus_user_id", "order_ts"
    )


def _resolve_payments(
    tx: Transaction, parsed: DataFrame, orders: DataFrame, products: DataFrame
) -> Materialized:
    """Return one row per payment line with a payment-level `resolved` flag. Invalid or empty payments get one row.

    Orders are joined last because that shuffle also co-locates the lines of each payment.
    """
    is_valid = F.col("fault").isNull()
    lines = explode_payment_lines(
        parsed.withColumn("lines", F.when(is_valid, F.col("lines"))), keep_empty=True
    )
    matched = match_products(lines, products).drop(
        "product_key", "product_name", "bonus_user_id", "order_ts"
    )
    enriched = count_unknown_lines(
        flag_found(matched, orders, "order_key", "order_found")
    )
    return tx.materialize(
        enriched.withColumn(
            "resolved", is_valid & F.col("order_found") & (F.col("unknown_lines") == 0)
        ),
        faulty=F.count("fault"),
        skipped=F.count_if(is_valid & ~F.col("resolved")),
        last_loaded=F.max(F.when(F.col("resolved"), F.col("event_id"))),
    )


def _update_dead_letters(
    tx: Transaction, enriched: DataFrame, events: DataFrame
) -> int:
    """Sync the dead-letter table. Re-read the JSON of the few skipped payments to avoid shuffling every payload."""
    skipped = filter_valid(enriched).where("NOT resolved")
    summary = skipped.groupBy(
        "event_id", "order_key", "order_found", "unknown_lines"
    ).agg(
        F.expr("IF(order_found, 'unknown_product', 'unknown_order') AS reason"),
        F.expr("IF(order_found, min(unknown_product), order_key) AS waits_for"),
        F.count("line_position").alias("line_count"),
        # An amount that overflows the column becomes null, since a skipped payment must not fail the load.
        F.zeroifnull(F.sum("total_sum"))
        .try_cast(DEAD_LETTERS.columns["amount"])
        .alias("amount"),
    )
    dead_letters = deduplicate_events(
        prefilter(skipped.where(_ONE_ROW_PER_PAYMENT_FILTER).select("event_id"))(events)
    ).join(summary, "event_id")
    retried = tx.read(
        DEAD_LETTERS,
        build_key_filter(
            tx,
            DEAD_LETTERS,
            enriched.where(_ONE_ROW_PER_PAYMENT_FILTER).select("event_id"),
        ),
    )
    return synchronize(tx, DEAD_LETTERS, dead_letters, scope=retried)
