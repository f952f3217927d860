"""Read, paginate and reshape source rows."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.entities import documents
from tiffin.entities.documents import (
    COLLECTIONS,
    ORDERS,
    RESTAURANTS,
    VERSION_ORDER,
    Collection,
)
from tiffin.entities.faults import filter_valid
from tiffin.entities.feeds import DELIVERIES
from tiffin.entities.payments import (
    deduplicate_events,
    payment_events,
    explode_payment_lines,
    payments,
)
from tiffin.functions.times import truncate_to_seconds
from tiffin.jobs.sales import PAYMENT_CURSOR
from tiffin.jobs.staging import DOCUMENT_BATCH_ROWS, document_cursor
from tiffin.operators.dedup import keep_last
from tiffin.operators.numbering import number_rows, get_page, paginate
from tiffin.operators.scratch import scratch_folder
from tiffin.operators.unions import labelled_union
from tiffin.plans.replay import CUTOFF, read_landed
from tiffin.reports import listings
from tiffin.session import run_concurrently
from tiffin.sources.landed import Sources
from tiffin.warehouse.cursors import import_state
from tiffin.warehouse.store import Snapshot, Warehouse


def scan_payments_since_cursor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the payments after the saved id cursor, numbered in load order.

    This scan is read-only: it does not parse the JSON or advance the cursor.
    """
    sources = Sources(spark, source_dir)
    cursor = replace(PAYMENT_CURSOR, start=-1)
    pending_df = cursor.next_rows(
        _load_saved_state(sources),
        payment_events(sources.table("bonus_outbox")),
        "event_id",
    )
    queue_df = number_rows(
        deduplicate_events(pending_df).select("event_id", "event_ts", "event_value"),
        ["event_id"],
        "position",
    )
    return queue_df.selectExpr(
        "event_id AS id", "position AS queue_position", "event_ts", "event_value"
    )


def scan_document_batch(
    spark: SparkSession, source_dir: str, batch_rows: int = DOCUMENT_BATCH_ROWS
) -> DataFrame:
    """Return each collection's next bounded batch after its saved cursor, numbered by update timestamp.

    The batch is extended to include all rows tied on its last timestamp, because the cursor would otherwise skip them.
    """
    sources = Sources(spark, source_dir)
    state = _load_saved_state(sources)

    def read_next_batch(collection: Collection) -> DataFrame:
        source_df = sources.table(collection.source).select(
            "seq", "object_id", "update_ts"
        )
        batch_df = document_cursor(collection).next_rows(
            state, source_df, "update_ts", batch_rows
        )
        return number_rows(batch_df, VERSION_ORDER, "batch_position")

    batch_dfs = run_concurrently(
        spark, *(partial(read_next_batch, collection) for collection in COLLECTIONS)
    )
    return labelled_union(
        "collection",
        {collection.name: df for collection, df in zip(COLLECTIONS, batch_dfs)},
    )


def page_listings(
    spark: SparkSession,
    source_dir: str,
    limit: int = 50,
    offset: int = 0,
    sort_field: str | None = None,
    direction: str | None = None,
    pages: int | None = None,
) -> DataFrame:
    """Paginate the courier and restaurant listings, sorted by default by id ascending and name descending respectively.

    Returns one row per entry, with its page offset and position in the page. `sort_field` is `object_id` or `name`, and
    `direction` is `asc` or `desc`. Ties are broken by lowest id to keep pages stable. `pages` limits the page count.
    """
    state = read_landed(spark, source_dir)

    def paginate_listing(
        entries_df: DataFrame, default_field: str, default_direction: str
    ) -> DataFrame:
        sort_args = (
            "object_id",
            sort_field or default_field,
            direction or default_direction,
        )
        if pages is not None:
            entries_df = get_page(entries_df, *sort_args, offset + pages * limit)
        return paginate(entries_df, *sort_args, limit, offset)

    couriers_df, restaurants_df = run_concurrently(
        spark,
        lambda: paginate_listing(listings.couriers(state), "object_id", "asc"),
        lambda: paginate_listing(listings.restaurants(state), "name", "desc"),
    )
    return labelled_union(
        "listing", {"couriers": couriers_df, "restaurants": restaurants_df}
    )


def list_deliveries(
    spark: SparkSession,
    source_dir: str,
    restaurant: str | None = None,
    start: date | None = date(2024, 1, 1),
    end: date | None = CUTOFF,
) -> DataFrame:
    """List a restaurant's deliveries from `start` (inclusive) to `end` (exclusive), defaulting to the busiest one.

    Returns one row per valid delivery, numbered in id order. Pass `*` as `restaurant` to include all restaurants.
    """
    state = read_landed(spark, source_dir)
    selected_restaurant = (
        listings.find_busiest_restaurant(state) if restaurant is None else restaurant
    )
    return listings.deliveries(
        state, None if restaurant == "*" else selected_restaurant, start, end
    )


def canonical_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serialize every document row to canonical JSON, so that equal documents produce identical strings.

    Keys are sorted, nulls preserved, timestamps truncated to seconds and numbers written in their shortest plain form.
    """
    sources = Sources(spark, source_dir)
    json_dfs = {
        collection.name: sources.spread(collection.source).select(
            "seq", collection.to_json().alias("object_value")
        )
        for collection in COLLECTIONS
    }
    return labelled_union("collection", json_dfs)


def parse_staged_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the latest version of each order to JSON Lines, then parse the files back into typed columns.

    The round trip loses only fractional seconds. The query fails if a line does not match the declared schema or
    timestamp format.
    """
    versions_df = documents.filter_loadable_versions(
        Sources(spark, source_dir).table(ORDERS.source)
    )
    json_dir = scratch_folder(spark, "staged-orders").path
    keep_last(versions_df, ["object_id"], VERSION_ORDER).select(
        ORDERS.to_json()
    ).write.text(json_dir)
    return ORDERS.read_json_files(spark, json_dir).selectExpr(
        "object_id AS order_key",
        "final_status AS order_status",
        "restaurant.id AS restaurant_key",
        "order_user.id AS user_key",
        "order_date AS order_ts",
        "update_ts",
        "cost",
        "note",
        "array_size(order_items) AS item_count",
    )


def explode_menus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode each restaurant's current menu into one row per entry, with a validity flag.

    An entry is valid (`is_sound`) if it has an id, a name and a non-negative price.
    """
    return documents.menu_entries(
        read_landed(spark, source_dir).documents(RESTAURANTS)
    ).select(
        "restaurant_key",
        "menu_position",
        "product_key",
        "product_name",
        "product_price",
        "category",
        truncate_to_seconds(F.col("update_ts")).alias("active_from"),
        F.col("fault").isNull().alias("is_sound"),
    )


def explode_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode each valid payment into one typed row per line item.

    No lookups or merges are applied, so the result includes lines of unknown orders and lines that were later corrected.
    """
    return explode_payment_lines(
        filter_valid(payments(read_landed(spark, source_dir).events()))
    ).select(
        "event_id",
        "line_position",
        "bonus_user_id",
        "order_key",
        "order_ts",
        "product_key",
        "product_name",
        "price",
        "quantity",
        "total_sum",
        "bonus_payment",
        "bonus_grant",
    )


def parse_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each delivery's current record into warehouse types, listing the keys whose values failed to parse.

    An unparseable value, such as a rating of 4.7 or a decimal comma, becomes null. A missing tip defaults to 0.
    """
    records_df = read_landed(spark, source_dir).records(DELIVERIES, "bad_keys")
    return records_df.select(*DELIVERIES.columns.values(), "bad_keys")


def _load_saved_state(sources: Sources) -> Snapshot:
    warehouse = Warehouse.scratch(sources.spark)
    warehouse.transact(import_state, sources.table("workflow_state"))
    return warehouse.snapshot()
